"""Extraction semantics on hand-made edge rows, error bounds, time zones and pushdown."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ordermill.operators import audit, extract
from ordermill.operators.summary import daily_order_summary, to_detail
from ordermill.plans import loads, reports
from ordermill.plans.progress import RunLog
from ordermill.schemas import ORDER_SCHEMA
from ordermill.session import new_run_folder
from ordermill.sources.sinks import ParquetSink
from ordermill.sources.tables import LayeredTable, read_table

T = dt.datetime
AS_OF = T(2022, 3, 14, 10, 0, 0)


@pytest.fixture(scope="module")
def edges(spark):
    # Made-up orders for the test: each sits on an edge of a rule or a slice.
    rows = [
        (1, "unpaid", 1, "Alton", 9.99, T(2022, 3, 12, 0, 0, 0)),
        (2, "unpaid", 2, "Alton", 10.00, T(2022, 3, 12, 0, 0, 0)),
        (3, "paid", 3, "Alton", 19.99, T(2022, 3, 12, 23, 59, 59)),
        (4, "paid", 4, "Alton", 1000.00, T(2022, 3, 12, 12, 0, 0)),
        (5, "paid", 5, "Alton", 20.01, T(2022, 3, 13, 0, 0, 0)),
        (49999, "cancel", 6, "Brook", 30.00, T(2022, 3, 11, 23, 59, 59)),
        (50000, "shipping", 7, "Brook", 5.00, T(2022, 3, 13, 8, 0, 0)),
        (100000, "finished", 10, "西安", 40.50, T(2022, 3, 14, 0, 0, 0)),
        (200000, "finished", 8, "Brook", 50.00, T(2022, 3, 13, 9, 0, 0)),
    ]
    full = []
    for oid, status, goods, city, amount, created in rows:
        updated = created if status == "unpaid" else created + dt.timedelta(minutes=5)
        full.append((oid, "user0@example.com", status, goods, city, amount, created, updated))
    return spark.createDataFrame(full, ORDER_SCHEMA)


def ids(df):
    return sorted(r[0] for r in df.select("order_id").collect())


def test_detail_rule(edges):
    assert ids(to_detail(edges)) == [2, 3, 4, 5, 49999, 100000, 200000]


def test_summary_group(edges):
    s = daily_order_summary(to_detail(edges))
    assert s.count() == 6
    row = s.filter((F.col("status") == "paid") & (F.col("city") == "Alton")
                   & (F.col("create_date") == dt.date(2022, 3, 12))).first()
    assert (row["order_count"], row["good_count"]) == (2, 7)
    assert abs(row["amount"] - 1019.99) < 1e-9


def test_since_midnight(edges):
    assert ids(to_detail(extract.since_midnight(edges, AS_OF))) == [100000]


def test_day_windows_and_audit(edges):
    rows = extract.day_windows(edges, T(2022, 3, 12), AS_OF)
    assert ids(to_detail(rows)) == [2, 3, 4, 5, 200000]
    a = {r["window_start"].date(): (r["rows_read"], r["rows_written"])
         for r in audit.audit_by_window(edges, T(2022, 3, 12), AS_OF).collect()}
    assert a == {dt.date(2022, 3, 12): (4, 3), dt.date(2022, 3, 13): (3, 2)}


def test_id_chunks(edges):
    assert ids(to_detail(extract.id_chunks(edges, "order_id", 0, 50000))) == [2, 3, 4, 5, 49999, 100000, 200000]
    gap = extract.chunks_before_gap(edges, "order_id", 0, 50000)
    assert ids(to_detail(gap)) == [2, 3, 4, 5, 49999, 100000]
    first = extract.first_empty_chunk(edges, "order_id", 0, 50000).first()
    assert (first["first_empty_chunk"], first["first_missing_id"], first["rows_before"]) == (3, 150000, 8)
    chunks = {r["chunk"]: (r["rows_read"], r["rows_written"])
              for r in audit.audit_by_chunk(edges, "order_id", 0, 50000).collect()}
    assert chunks == {0: (6, 5), 1: (1, 0), 2: (1, 1), 3: (0, 0), 4: (1, 1)}


def test_resume(spark, edges):
    run = new_run_folder(spark, "t-edge-resume")
    to_detail(edges.filter(F.col("order_id").isin(2, 3, 4))).write.parquet(f"{run}/target")
    target = LayeredTable(spark, [f"{run}/target"], f"{run}/own")
    assert ids(loads.resume_load(edges, target)) == [5, 49999, 100000, 200000]
    target2 = LayeredTable(spark, [f"{run}/target"], f"{run}/own2")
    assert ids(loads.resume_load(edges, target2, inclusive=True)) == [4, 5, 49999, 100000, 200000]


def test_bookmark_runs(spark, edges):
    run = new_run_folder(spark, "t-edge-bookmark")
    log = RunLog(spark, f"{run}/runs")
    sink = ParquetSink(f"{run}/wh", name="warehouse")
    r1 = loads.bookmarked_load(spark, edges.filter(F.col("order_id") <= 50000), [sink], log, "j", "src")
    r2 = loads.bookmarked_load(spark, edges, [sink], log, "j", "src")
    r3 = loads.bookmarked_load(spark, edges, [sink], log, "j", "src")
    assert (r1["rows_written"], r2["rows_written"], r3["rows_written"]) == (5, 2, 0)
    assert (r1["hi"], r2["hi"], r3["hi"]) == (50000, 200000, 200000)
    assert log.position("j") == 200000
    assert ids(sink.read(spark)) == [2, 3, 4, 5, 49999, 100000, 200000]


def test_bookmark_pushes_range_to_scan(spark):
    root = f"{__import__('os').environ['TEST_DATA_DIR']}/sf0.001"
    df = extract.after_position(read_table(spark, root, "shop_orders"), 100, "order_id", upto=500)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(order_id,100)" in plan


def _rank_ok(values, v, q, tol):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below - tol * n <= q * n <= at_or_below + tol * n


def test_approx_quantiles_within_rank_error(spark, root):
    out = reports.approx_amount_quantiles_by_city(spark, root).collect()
    detail = read_table(spark, root, "detail_target").filter(~F.isnan("amount")).select("city", "amount")
    by_city = {}
    for r in detail.collect():
        by_city.setdefault(r["city"], []).append(r["amount"])
    assert len(out) == len(by_city)
    for r in out:
        values = by_city[r["city"]]
        assert r["orders"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert _rank_ok(values, v, q, 0.01)


def test_approx_distinct_within_error(spark, root):
    est = {(r["city"], r["create_date"]): r["buyers_estimate"]
           for r in reports.approx_distinct_buyers_by_city_day(spark, root).collect()}
    exact = {(r["city"], r["create_date"]): r["buyers"]
             for r in reports.distinct_buyers_by_city_day(spark, root).collect()}
    assert est.keys() == exact.keys()
    close = sum(1 for k, c in exact.items() if abs(est[k] - c) <= 0.1 * c)
    assert close >= 0.95 * len(exact)
    assert all(abs(est[k] - c) <= max(0.25 * c, 2) for k, c in exact.items())


def test_dst_gap_value_is_not_shifted(spark):
    from ordermill.functions import epoch_millis, wall_clock_text
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2022-03-13 02:30:00",)], "t string").select(
            F.col("t").cast("timestamp_ntz").alias("ts"))
        r = df.select(epoch_millis("ts").alias("ms"), wall_clock_text("ts").alias("txt")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r["ms"] == 1647138600000 and r["txt"] == "2022-03-13 02:30:00"


def test_rule_flags_on_odd_rows(spark, edges):
    from ordermill.operators.quality import flag_order_violations, violation_counts
    base = dict(order_id=7, user_mail="user0@example.com", status="paid", good_count=1, city="Alton",
                amount=12.0, create_time=T(2022, 3, 12, 1), update_time=T(2022, 3, 12, 1, 5))
    # Made-up rows for the test: each breaks one declared rule.
    odd = [dict(base, order_id=900001, city=None),
           dict(base, order_id=900002, city="C" * 21),
           dict(base, order_id=900003, amount=float("nan")),
           dict(base, order_id=2)]
    rows = edges.unionByName(spark.createDataFrame(odd, ORDER_SCHEMA))
    flags = {r["order_id"]: r for r in flag_order_violations(rows).collect()}
    assert flags[900001]["has_null"] and not flags[900001]["too_long"]
    assert flags[900002]["too_long"] and not flags[900002]["has_null"]
    assert flags[900003]["nan_amount"]
    assert flags[2]["repeated_id"] and not flags[3]["repeated_id"]
    counts = {r["rule"]: r["rows"] for r in violation_counts(rows).collect()}
    assert len(counts) == 13
    assert (counts["null_city"], counts["long_city"], counts["nan_amount"], counts["repeated_id"]) == (1, 1, 1, 2)


def test_detail_job_strategies(spark, edges):
    run = new_run_folder(spark, "t-dispatch")
    day = ParquetSink(f"{run}/day", partition_by=("create_date",))
    loads.run_detail_job(spark, edges, "day_window", [day], start=T(2022, 3, 12), as_of=AS_OF)
    assert ids(day.read(spark)) == [2, 3, 4, 5, 200000]
    chunk = ParquetSink(f"{run}/chunk")
    loads.run_detail_job(spark, edges, "id_chunk", [chunk], step=50000, stop_at_gap=True)
    assert ids(chunk.read(spark)) == [2, 3, 4, 5, 49999, 100000]
    mid = ParquetSink(f"{run}/mid")
    loads.run_detail_job(spark, edges, "since_midnight", [mid], as_of=AS_OF)
    assert ids(mid.read(spark)) == [100000]
    res = ParquetSink(f"{run}/res")
    to_detail(edges.filter(F.col("order_id").isin(2, 3, 4))).write.parquet(res.path)
    loads.run_detail_job(spark, edges, "resume", [res])
    assert ids(res.read(spark)) == [2, 3, 4, 5, 49999, 100000, 200000]
    bm = ParquetSink(f"{run}/bm")
    out = loads.run_detail_job(spark, edges, "bookmark", [bm], log=RunLog(spark, f"{run}/runs"), job="j")
    assert out["rows_written"] == 7
