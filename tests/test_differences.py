"""Comparison of source and detail table by checksums of key ranges."""

import datetime as dt

from ordermill.operators import checksums
from ordermill.plans import differences
from ordermill.session import new_run_folder
from tests.oracle import assert_same

NOON = dt.datetime(2022, 5, 1, 12)
SCHEMA = "order_id long, city string, status string, amount double, create_time timestamp_ntz"


def rows(spark, values):
    return spark.createDataFrame([(i, city, status, amount, NOON) for i, city, status, amount in values], SCHEMA)


def test_differences_match_sql(spark, root, con_for):
    assert_same(differences.source_detail_differences(spark, root), con_for(root), differences.SOURCE_DETAIL_DIFFERENCES_SQL)


def test_unpaired_rows_and_the_ranges_that_hold_them(spark):
    nan = float("nan")
    same = [(i * 700, "Ulm", "paid", nan if i % 5 else None) for i in range(-3, 3000)]
    source = same + [(5, None, "x", 1.0)] * 3 + [(2_000_000, "Ulm", "paid", 1.0), (9_000_000, "a", None, 1.0), (None, "Ulm", "paid", 1.0)]
    detail = same + [(5, None, "x", 1.0), (2_000_000, "Ulm ", "paid", 1.0), (9_000_000, None, "a", 1.0), (-99, "Ulm", "paid", 1.0)]
    report = f"{new_run_folder(spark, 't-ranges')}/ranges"
    found = differences.compare_detail(rows(spark, source), rows(spark, detail), report).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 2, 0), (2_000_000, 1, 1), (9_000_000, 1, 1), (None, 1, 0), (-99, 0, 1)], key=str)
    ranges = spark.read.parquet(report).collect()
    width = checksums.WIDTH
    assert sorted((r.range_lo for r in ranges if not r.agrees), key=str) == sorted(
        [None, -width, 0, 2_000_000 // width * width, 9_000_000 // width * width], key=str)
    assert sum(r.source_rows for r in ranges) == len(source) and sum(r.detail_rows for r in ranges) == len(detail)


def test_only_differing_ranges_are_read_again(spark):
    path = new_run_folder(spark, "t-scan")
    rows(spark, [(i, "Ulm", "paid", 1.0) for i in range(300_000)]).write.parquet(path)
    held = spark.read.parquet(path)
    nodes, cover = checksums.differing_ranges(checksums.checksum_leaves(held, held.filter("order_id != 150000"), "order_id"))
    lo = 150_000 // checksums.WIDTH * checksums.WIDTH
    assert cover == [(lo // checksums.WIDTH, lo // checksums.WIDTH)]
    again = checksums.in_ranges(held, "order_id", nodes, cover)
    assert again.count() == checksums.WIDTH
    assert f"GreaterThanOrEqual(order_id,{lo})" in again._jdf.queryExecution().executedPlan().toString()


def test_equal_and_empty_tables(spark):
    one, none = rows(spark, [(1, "Ulm", "paid", 1.0)]), rows(spark, [])
    for left, right, want in ((one, one, []), (none, none, []), (one, none, [(1, 1, 0)]), (none, one, [(1, 0, 1)])):
        found = differences.compare_detail(left, right, f"{new_run_folder(spark, 't-equal')}/ranges").collect()
        assert [tuple(r) for r in found] == want
