"""Slices of a backfill are disjoint and together equal one full scan."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.operators import extract
from ordermill.schemas import ORDER_SCHEMA
from ordermill.sources.tables import read_declared

IDS = st.lists(st.one_of(st.none(), st.integers(min_value=-10**6, max_value=10**6)), max_size=40)


def _orders(spark, ids):
    # Made-up orders for the test: only order_id and create_time vary.
    base = dt.datetime(2022, 3, 10)
    rows = [(i, None, "paid", 1, "c", 20.0, base + dt.timedelta(hours=(k * 7) % 200), base)
            for k, i in enumerate(ids)]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(ids=IDS, step=st.integers(min_value=1, max_value=5000), n=st.integers(min_value=1, max_value=12))
def test_chunks_and_buckets_cover_each_row_once(spark, ids, step, n):
    df = _orders(spark, ids)
    chunked = extract.id_chunks(df, "order_id", 0, step)
    lo_hi = chunked.select("order_id", (F.col("chunk") * step).alias("lo")).collect()
    assert all(r["lo"] <= r["order_id"] < r["lo"] + step for r in lo_hi)
    assert len(lo_hi) == sum(1 for i in ids if i is not None and i >= 0)
    buckets = extract.hash_buckets(df, "order_id", n).groupBy("bucket").count().collect()
    assert sum(r["count"] for r in buckets) == len(ids)
    assert all(0 <= r["bucket"] < n for r in buckets)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(ids=IDS, hours=st.integers(min_value=1, max_value=48))
def test_windows_partition_the_range(spark, ids, hours):
    df = _orders(spark, ids)
    start, as_of = dt.datetime(2022, 3, 11), dt.datetime(2022, 3, 16, 9)
    rows = extract.day_windows(df, start, as_of, dt.timedelta(hours=hours)).collect()
    for r in rows:
        assert r["window_start"] <= r["create_time"] < r["window_end"]
    full = df.filter((F.col("create_time") >= start) & (F.col("create_time") < dt.datetime(2022, 3, 16))).count()
    assert len(rows) == full


def test_declared_read_rejects_other_types(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.createDataFrame([(1, "x")], "order_id int, user_mail string").write.parquet(path)
    with pytest.raises(ValueError, match="order_id is int"):
        read_declared(spark, path, ORDER_SCHEMA)
