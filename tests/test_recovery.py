"""Loads into two sinks that fail between them; tables whose source gains a column; equal ranges of a database table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermill.operators.summary import to_detail
from ordermill.plans import loads
from ordermill.plans.progress import RunLog
from ordermill.schemas import ORDER_SCHEMA
from ordermill.session import new_run_folder
from ordermill.sources.sinks import ParquetSink
from tests.oracle import assert_same

NOON = dt.datetime(2022, 6, 20, 12)


def test_two_sinks_match_sql(spark, root, con_for):
    assert_same(loads.two_sink_load_recovery(spark, root), con_for(root), loads.TWO_SINK_LOAD_RECOVERY_SQL)


def orders(spark, rows):
    return spark.createDataFrame([(i, None, status, 1, "Ulm", amount, NOON, NOON) for i, status, amount in rows], ORDER_SCHEMA)


@pytest.mark.parametrize("strategy", ["bookmark", "since_midnight", "day_window", "id_chunk", "resume"])
def test_failure_between_sinks(spark, strategy):
    run = new_run_folder(spark, "t-two")
    sinks = [ParquetSink(f"{run}/a", name="a"), ParquetSink(f"{run}/b", partition_by=("create_date",), name="b")]
    params = {"as_of": dt.datetime(2022, 6, 20 if strategy == "since_midnight" else 21, 10)} if strategy != "bookmark" else {"log": RunLog(spark, f"{run}/runs")}
    source = orders(spark, [(1, "paid", 20.0), (1, "paid", 20.0), (2, "paid", 9.0), (3, "paid", float("nan"))])
    with pytest.raises(loads.SinkFailure):
        loads.run_detail_job(spark, source, strategy, sinks, fail_after="a", **params)
    later = source.union(orders(spark, [(4, "paid", 10.0)]))
    for rows, want in ((source, [1, 1, 3]), (source, [1, 1, 3]), (later, [1, 1, 3, 4])):
        loads.run_detail_job(spark, rows, strategy, sinks, **params)
        assert [sorted(r.order_id for r in s.read(spark).collect()) for s in sinks] == [want, want]


def test_only_missing_rows_are_written_again(spark):
    sink = ParquetSink(f"{new_run_folder(spark, 't-missing')}/a")
    schema, nan = "a string, b string, c double", float("nan")
    rows = [(None, "x", nan), ("x", None, 0.0), ("x", None, 0.0), (None, None, None)]
    sink.append(spark.createDataFrame(rows, schema))
    files = sorted(sink.read(spark).inputFiles())
    assert sink.append_missing(spark.createDataFrame([*rows[:3], (None, None, None)], schema), F.lit(True)).collect() == []
    assert sorted(sink.read(spark).inputFiles()) == files
    more = sink.append_missing(spark.createDataFrame([*rows, ("x", None, -0.0), ("y", None, 0.0)], schema), F.lit(True)).collect()
    assert sorted(r.a for r in more) == ["x", "y"] and sink.read(spark).count() == 6
