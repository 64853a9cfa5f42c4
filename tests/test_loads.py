"""Load jobs: results against SQL, reruns, retries and resume behaviour."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ordermill.plans import loads
from ordermill.plans.progress import RunLog
from ordermill.session import new_run_folder
from ordermill.sources.sinks import CatalogSink, JdbcSink, ParquetSink
from ordermill.sources.tables import LayeredTable, read_table
from tests.oracle import assert_same

CASES = [
    (loads.bookmarked_detail_load, loads.BOOKMARKED_DETAIL_LOAD_SQL),
    (loads.since_midnight_detail_load, loads.SINCE_MIDNIGHT_DETAIL_LOAD_SQL),
    (loads.day_window_backfill_load, loads.DAY_WINDOW_BACKFILL_LOAD_SQL),
    (loads.id_chunk_backfill_load, loads.ID_CHUNK_BACKFILL_LOAD_SQL),
    (loads.id_chunk_backfill_stop_at_gap, loads.ID_CHUNK_BACKFILL_STOP_AT_GAP_SQL),
    (loads.resume_detail_load, loads.RESUME_DETAIL_LOAD_SQL),
    (loads.resume_detail_load_inclusive, loads.RESUME_DETAIL_LOAD_INCLUSIVE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_load_matches_sql(spark, root, con_for, query, sql):
    assert_same(query(spark, root), con_for(root), sql)


def test_bookmark_second_run_writes_nothing(spark, root):
    run = new_run_folder(spark, "t-bookmark")
    log = RunLog(spark, f"{run}/runs", history=read_table(spark, root, "load_runs"))
    sink = ParquetSink(f"{run}/wh", name="warehouse")
    src = read_table(spark, root, "shop_orders")
    first = loads.bookmarked_load(spark, src, [sink], log, "orders_to_wh", "shop_orders")
    n = sink.read(spark).count()
    assert first["rows_written"] == n
    assert log.position("orders_to_wh") == src.agg(F.max("order_id")).first()[0]
    second = loads.bookmarked_load(spark, src, [sink], log, "orders_to_wh", "shop_orders")
    assert second["run_id"] is None and sink.read(spark).count() == n


def test_failure_between_sinks_leaves_each_row_once(spark, root):
    out = {r["sink"]: r for r in loads.failure_between_sinks_recovery(spark, root).collect()}
    assert set(out) == {"warehouse", "lake"}
    for r in out.values():
        assert r["extra_rows"] == 0 and r["missing_rows"] == 0 and r["rows"] == r["expected_rows"]


def test_backfill_rerun_keeps_each_row_once(spark, root):
    run = new_run_folder(spark, "t-rerun")
    src = read_table(spark, root, "orders_ex")
    day = ParquetSink(f"{run}/day", partition_by=("create_date",))
    chunk = ParquetSink(f"{run}/chunk")
    for _ in range(2):
        loads.day_window_backfill(src, day)
        loads.id_chunk_backfill(src, chunk, step=1000)
    want_day = src.filter((F.col("create_time") >= "2022-03-12") & (F.col("create_time") < "2022-07-01")
                          & (F.col("amount") >= 10)).count()
    assert day.read(spark).count() == want_day
    assert chunk.read(spark).count() == src.filter((F.col("order_id") >= 0) & (F.col("amount") >= 10)).count()


def test_resume_second_run_appends_nothing(spark, root):
    run = new_run_folder(spark, "t-resume")
    target = LayeredTable(spark, [f"{root}/detail_target.parquet"], f"{run}/appends")
    src = read_table(spark, root, "orders_ex")
    loads.resume_load(src, target)
    assert loads.resume_load(src, target).count() == 0


def test_resume_into_empty_target_takes_everything(spark, root):
    run = new_run_folder(spark, "t-resume-empty")
    src = read_table(spark, root, "orders_ex")
    empty = src.limit(0).withColumn("create_date", F.to_date("create_time"))
    empty.write.parquet(f"{run}/empty")
    target = LayeredTable(spark, [f"{run}/empty"], f"{run}/appends")
    assert loads.resume_load(src, target).count() == src.filter(F.col("amount") >= 10).count()


def test_bookmark_without_cache_loads_the_same(spark, root):
    run = new_run_folder(spark, "t-bookmark-nocache")
    src = read_table(spark, root, "shop_orders")
    a, b = ParquetSink(f"{run}/a", name="a"), ParquetSink(f"{run}/b", name="b")
    out = loads.bookmarked_load(spark, src, [a, b], RunLog(spark, f"{run}/runs"), "j", "s", persist_batch=False)
    assert a.read(spark).count() == b.read(spark).count() == out["rows_written"]


DAY = dt.datetime(2022, 4, 1, 12)
SCHEMA = "order_id long, status string, amount double, create_time timestamp_ntz, update_time timestamp_ntz"
PAID, SENT = (1, "paid", 20.0, DAY, DAY), (1, "shipping", 20.0, DAY, DAY + dt.timedelta(hours=1))
TWICE, SMALL, LATER = (2, "paid", 30.0, DAY, DAY), (3, "paid", 5.0, DAY, DAY), (4, "paid", 40.0, DAY + dt.timedelta(days=1), DAY)


def _orders(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def _held(sink, spark):
    return sorted(tuple(r)[:5] for r in sink.read(spark).select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect())


def _sinks(run):
    name = uuid.uuid4().hex[:10]
    return {"parquet": ParquetSink(f"{run}/wh", partition_by=("create_date",)), "catalog": CatalogSink(f"orders_{name}"),
            "jdbc": JdbcSink(url=f"jdbc:derby:memory:l{name};create=true", table="order_dwd", column_types="status VARCHAR(20)")}


@pytest.mark.parametrize("kind", ["parquet", "catalog", "jdbc"])
@pytest.mark.parametrize("strategy", ["day_window", "id_chunk"])
def test_backfill_rerun_adds_new_versions_and_missing_repeats(spark, kind, strategy):
    run = new_run_folder(spark, "t-versions")
    sink, audit = _sinks(run)[kind], ParquetSink(f"{run}/audit")
    load = {"day_window": lambda rows: loads.day_window_backfill(rows, sink, dt.datetime(2022, 4, 1), dt.datetime(2022, 4, 3), audit_sink=audit),
            "id_chunk": lambda rows: loads.id_chunk_backfill(rows, sink, step=3, audit_sink=audit)}[strategy]
    load(_orders(spark, PAID, TWICE, SMALL))
    assert _held(sink, spark) == [PAID, TWICE]
    for _ in range(2):
        load(_orders(spark, PAID, SENT, TWICE, TWICE, SMALL, LATER))
        assert _held(sink, spark) == [PAID, SENT, TWICE, TWICE, LATER]
    # three runs: two rows, then three more, then none
    assert audit.read(spark).agg(F.sum("rows_written")).first()[0] == 5


def test_retry_fills_a_partly_written_sink_to_the_row(spark):
    run = new_run_folder(spark, "t-partly")
    first, second = ParquetSink(f"{run}/a", name="a"), ParquetSink(f"{run}/b", name="b")
    log = RunLog(spark, f"{run}/runs")
    with pytest.raises(loads.SinkFailure):
        loads.bookmarked_load(spark, _orders(spark, PAID, TWICE, TWICE), [first, second], log, "j", "s", fail_after="a")
    second.append(loads.to_detail(_orders(spark, TWICE)))  # as after a write that was cut off
    result = loads.bookmarked_load(spark, _orders(spark, PAID, SENT, TWICE, TWICE), [first, second], log, "j", "s")
    assert _held(first, spark) == _held(second, spark) == [PAID, SENT, TWICE, TWICE]
    assert result["rows_written"] == 4


@pytest.mark.parametrize("strategy", ["bookmark", "since_midnight", "day_window", "id_chunk", "resume"])
def test_every_strategy_fills_every_sink(spark, strategy):
    run = new_run_folder(spark, "t-strategies")
    sinks = list(_sinks(run).values())
    for sink in sinks[::-1] if strategy == "resume" else []:
        sink.append(loads.to_detail(_orders(spark, PAID)))
    loads.run_detail_job(spark, _orders(spark, PAID, TWICE, SMALL, LATER), strategy, sinks[::-1], log=RunLog(spark, f"{run}/runs"),
                         as_of=dt.datetime(2022, 4, 1, 15) if strategy == "since_midnight" else dt.datetime(2022, 4, 3))
    for sink in sinks:
        assert _held(sink, spark) == [PAID, TWICE, LATER]


def test_resume_with_nothing_new_and_without_a_target(spark):
    run = new_run_folder(spark, "t-nothing")
    target = LayeredTable(spark, [f"{run}/missing"], f"{run}/appends")
    assert loads.resume_load(_orders(spark).limit(0), target).count() == 0
    assert loads.resume_load(_orders(spark, PAID, SMALL), target).count() == 1
    assert loads.resume_load(_orders(spark, PAID, SMALL), target).count() == 0
