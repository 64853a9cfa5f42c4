"""Loads that continue from a stored position, with hand-written rows."""

import datetime as dt

import pytest

from ordermill.plans.positions import PositionLog, load_changed_orders
from ordermill.schemas import ORDER_SCHEMA
from ordermill.session import new_run_folder
from ordermill.sources.sinks import ParquetSink


def _orders(spark, *rows):
    at = dt.datetime(2022, 5, 1)
    return spark.createDataFrame([(i, "a@example.com", s, 1, "Ulm", 20.0, at, at + dt.timedelta(minutes=m)) for i, s, m in rows], ORDER_SCHEMA)


def _setup(spark):
    run = new_run_folder(spark, "t-positions")
    keys = _orders(spark).select("update_time", "order_id").schema
    return ParquetSink(f"{run}/detail"), PositionLog(spark, f"{run}/log", keys)


def _loaded(spark, sink):
    return sorted((r.order_id, r.status, r.load_run) for r in sink.read(spark).collect())


def test_runs_load_new_orders_and_later_changes_once(spark):
    sink, log = _setup(spark)
    first = _orders(spark, (1, "unpaid", 0), (2, "unpaid", 0), (2, "unpaid", 0))
    later = first.union(_orders(spark, (1, "paid", 5), (3, "unpaid", 0)))
    for seen in (first, later, later):
        load_changed_orders(seen, sink, log)
    assert _loaded(spark, sink) == [(1, "paid", 2), (1, "unpaid", 1), (2, "unpaid", 1), (2, "unpaid", 1), (3, "unpaid", 2)]
    assert (log.last().run, log.last().hi.order_id) == (3, 1)


def test_a_retry_repeats_the_recorded_range(spark):
    sink, log = _setup(spark)
    orders = _orders(spark, (1, "unpaid", 0), (2, "unpaid", 0), (2, "unpaid", 0))

    class HalfWritten(ParquetSink):
        def append(self, df):
            super().append(df.dropDuplicates(["order_id"]))
            raise OSError("connection lost")

    with pytest.raises(OSError):
        load_changed_orders(orders, HalfWritten(sink.path), log)
    load_changed_orders(orders.union(_orders(spark, (3, "unpaid", 1))), sink, log)
    assert _loaded(spark, sink) == [(1, "unpaid", 1), (2, "unpaid", 1), (2, "unpaid", 1)]
    load_changed_orders(orders.union(_orders(spark, (3, "unpaid", 1))), sink, log)
    assert _loaded(spark, sink)[-1] == (3, "unpaid", 2)


def test_nothing_to_load(spark):
    sink, log = _setup(spark)
    assert load_changed_orders(_orders(spark), sink, log).hi is None and sink.read(spark) is None
