"""Tie rules on hand-made rows: latest versions, top-k ties, empty positions."""

import datetime as dt

from ordermill.operators.analytics import top_cities_by_day
from ordermill.operators.runlog import committed_positions, pending_ranges
from ordermill.operators.versions import latest_version
from ordermill.plans.reports import TOP_CITIES_BY_DAY_SQL
from ordermill.schemas import DETAIL_SCHEMA, ORDER_SCHEMA, RUN_LOG_SCHEMA
from tests.oracle import assert_same, duck

T = dt.datetime(2022, 3, 12, 8)
D = dt.date(2022, 3, 12)


def test_latest_version_tie_order(spark):
    # Made-up versions of order 1 sharing the latest update_time; status decides, NULL lowest.
    rows = [(1, "m", "paid", 1, "X", 10.0, T, T), (1, "m", None, 1, "Z", 10.0, T, T),
            (1, "m", "shipping", 1, "A", 10.0, T, T), (1, "m", "zzz", 1, "A", 10.0, T - dt.timedelta(1), T - dt.timedelta(1)),
            # order 2: same status, city breaks the tie by code point ("Z" < "a").
            (2, "m", "paid", 1, "Z", 10.0, T, T), (2, "m", "paid", 1, "a", 10.0, T, T),
            # order 3: equal text, NaN amount is the greatest.
            (3, "m", "paid", 1, "X", 10.0, T, T), (3, "m", "paid", 1, "X", float("nan"), T, T)]
    out = {r["order_id"]: r for r in latest_version(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()}
    assert out[1]["status"] == "shipping"
    assert out[2]["city"] == "a"
    assert out[3]["amount"] != out[3]["amount"]


def test_top_cities_keep_ties_at_fifth(spark):
    # Made-up revenues: c5, c6 and c7 tie at fifth place; NaN amounts are left out.
    revenue = {"c1": 90, "c2": 80, "c3": 70, "c4": 60, "c5": 50, "c6": 50, "c7": 50, "c8": 10}
    rows = [(i, "m", "paid", 1, city, float(v), T, T, D) for i, (city, v) in enumerate(revenue.items())]
    rows.append((99, "m", "paid", 1, "c8", float("nan"), T, T, D))
    out = {r["city"]: r["rank"] for r in top_cities_by_day(spark.createDataFrame(rows, DETAIL_SCHEMA)).collect()}
    assert out == {"c1": 1, "c2": 2, "c3": 3, "c4": 4, "c5": 5, "c6": 5, "c7": 5}


def test_top_cities_count_amounts_of_any_size(spark, tmp_path):
    # Made-up amounts: some are infinite or too large for a decimal, and two of c3 only as a sum.
    amounts = {"c1": [float("inf"), 5.0], "c2": [1e30, 7.0], "c3": [9e27, 9e27], "c4": [0.1, 0.2], "c5": [0.3], "c6": [float("nan")], "c7": [-1e30]}
    rows = [(i, "m", "paid", 1, city, v, T, T, D) for i, (city, v) in enumerate((c, v) for c, vs in amounts.items() for v in vs)]
    got = top_cities_by_day(spark.createDataFrame(rows, DETAIL_SCHEMA))
    assert {r["city"]: (r["revenue"], r["rank"]) for r in got.collect()} == {
        "c1": (float("inf"), 1), "c2": (1e30, 2), "c3": (1.8e28, 3), "c4": (0.3, 4), "c5": (0.3, 4)}
    con, table = duck(str(tmp_path)), spark.createDataFrame(rows, DETAIL_SCHEMA).toArrow()
    con.register("given", table)
    con.execute("CREATE TABLE detail_target AS SELECT * FROM given")
    assert_same(got, con, TOP_CITIES_BY_DAY_SQL)


def test_positions_and_pending_ranges(spark):
    # Made-up run log: job a has a failed run above its position, job b never committed.
    f = dt.datetime(2022, 3, 12, 9)
    runs = [(1, "a", "s", "k", "committed", 0, 10, 10, 8, T, f),
            (2, "a", "s", "k", "committed", 10, None, 0, 0, T, f),
            (3, "a", "s", "k", "failed", 10, 20, 10, None, T, f),
            (4, "a", "s", "k", "pending", 10, 5, None, None, T, None),
            (5, "b", "s", "k", "running", 0, 7, None, None, T, None)]
    df = spark.createDataFrame(runs, RUN_LOG_SCHEMA)
    pos = {r["job"]: (r["position"], r["committed_runs"]) for r in committed_positions(df).collect()}
    assert pos == {"a": (10, 2), "b": (None, 0)}
    assert sorted(r["run_id"] for r in pending_ranges(df).collect()) == [3, 5]
