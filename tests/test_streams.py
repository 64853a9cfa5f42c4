"""Streaming jobs: final results against SQL, and restarts from a checkpoint."""

import pytest
from pyspark.sql import functions as F

from ordermill import streaming
from ordermill.session import new_run_folder
from ordermill.sources.sinks import ParquetSink
from ordermill.sources.topic import read_topic_stream
from ordermill.streaming.jobs import consume_orders
from tests.oracle import assert_same

CASES = [
    (streaming.orders_to_topic, streaming.ORDERS_TO_TOPIC_SQL),
    (streaming.stream_detail_to_parquet, streaming.STREAM_DETAIL_TO_PARQUET_SQL),
    (streaming.stream_daily_summary, streaming.STREAM_DAILY_SUMMARY_SQL),
    (streaming.stream_hourly_order_counts, streaming.STREAM_HOURLY_ORDER_COUNTS_SQL),
    (streaming.stream_order_upsert, streaming.STREAM_ORDER_UPSERT_SQL),
    (streaming.stream_buyer_sessions, streaming.STREAM_BUYER_SESSIONS_SQL),
    (streaming.stream_late_order_audit, streaming.STREAM_LATE_ORDER_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_matches_sql(spark, root, con_for, query, sql):
    assert_same(query(spark, root), con_for(root), sql)


def test_topic_to_order_table(spark, root, con_for):
    from ordermill.plans.messages import COMPLETE_ORDERS_SQL
    out = streaming.topic_to_order_table(spark, root)
    assert out.filter(F.col("order_id").isNull()).count() == 0
    assert out.select("order_id").distinct().count() == out.count()
    sql = f"""SELECT user_mail, status, good_count, city, amount, create_time, update_time, creator_id
              FROM ({COMPLETE_ORDERS_SQL})"""
    assert_same(out.drop("order_id"), con_for(root), sql)


def _write_part(msgs, folder, parts, i):
    part = msgs.filter(F.pmod(F.col("offset"), F.lit(parts)) == i)
    part.coalesce(1).write.mode("append").parquet(folder)


def test_consume_restart_neither_loses_nor_repeats(spark, root):
    run = new_run_folder(spark, "t-restart")
    msgs = spark.read.parquet(f"{root}/order_messages.parquet")
    topic = f"{run}/topic"
    for i in (0, 1):
        _write_part(msgs, topic, 4, i)

    def consume():
        stream = read_topic_stream(spark, capture_folder=topic, capture_files="*.parquet",
                                   max_files_per_trigger=1)
        consume_orders(stream, ParquetSink(f"{run}/order"), ParquetSink(f"{run}/quarantine"), f"{run}/ck").awaitTermination()

    consume()
    for i in (2, 3):
        _write_part(msgs, topic, 4, i)
    consume()
    consume()
    orders = spark.read.parquet(f"{run}/order")
    bad = spark.read.parquet(f"{run}/quarantine")
    assert orders.count() + bad.count() == msgs.count()
    assert orders.select("order_id").distinct().count() == orders.count()


def test_summary_restart_gives_same_table(spark, root):
    from ordermill.streaming.jobs import complete_order_stream
    from ordermill.streaming.upsert import upsert_stream
    run = new_run_folder(spark, "t-summary-restart")
    msgs = spark.read.parquet(f"{root}/order_messages.parquet")
    topic = f"{run}/topic"

    def step():
        orders = complete_order_stream(read_topic_stream(spark, capture_folder=topic,
                                                         capture_files="*.parquet", max_files_per_trigger=1))
        changes = (orders.filter(F.col("amount") >= 10).withColumn("create_date", F.to_date("create_time"))
                   .groupBy("status", "city", "create_date")
                   .agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("amount")))
        q = upsert_stream(changes, f"{run}/summary", f"{run}/ck", "create_date")
        q.awaitTermination()

    for i in range(4):
        _write_part(msgs, topic, 4, i)
        step()
    from ordermill.streaming.upsert import current_rows
    got = current_rows(spark, f"{run}/summary", ["status", "city", "create_date"])
    assert got.groupBy("status", "city", "create_date").count().filter("count > 1").count() == 0
    assert got.agg(F.sum("order_count")).first()[0] == streaming.stream_daily_summary(spark, root) \
        .agg(F.sum("order_count")).first()[0]


def test_topic_stream_reads_a_folder_table(spark, root):
    run = new_run_folder(spark, "t-folder-topic")
    msgs = spark.read.parquet(f"{root}/order_messages.parquet")
    msgs.repartition(3).write.parquet(f"{run}/tables/order_messages.parquet")
    out = streaming.stream_detail_to_parquet(spark, f"{run}/tables")
    assert out.count() == streaming.stream_detail_to_parquet(spark, root).count() > 0


def test_order_upsert_restart_gives_same_table(spark, root):
    from ordermill.streaming.jobs import current_orders, upsert_orders
    run = new_run_folder(spark, "t-upsert-restart")
    msgs = spark.read.parquet(f"{root}/order_messages.parquet")
    topic = f"{run}/topic"
    for i in range(3):
        _write_part(msgs, topic, 3, i)
        q = upsert_orders(read_topic_stream(spark, capture_folder=topic, max_files_per_trigger=1),
                          f"{run}/orders", f"{run}/ck")
        q.awaitTermination()
    got = sorted(map(repr, current_orders(spark, f"{run}/orders").collect()))
    assert got == sorted(map(repr, streaming.stream_order_upsert(spark, root).collect()))


def test_same_offset_of_two_topics_is_two_orders_and_a_replay_adds_nothing(spark):
    run = new_run_folder(spark, "t-two-topics")
    # messages made up for this test; the offset is beyond 2^40
    text = ('{"user_mail": "a@example.com", "status": "paid", "good_count": 1, "city": "Ulm", "amount": 12.5, '
            '"create_time": "2022-05-01 10:00:00", "update_time": "2022-05-01 10:01:00"}')
    rows = [(t, p, o, v) for t in ("x", "y") for p, o, v in ((0, 1 << 40, text), (1, 0, text), (1, 1, "no order"))]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v string").select(
        F.lit(None).cast("binary").alias("key"), F.encode("v", "UTF-8").alias("value"), "topic", "partition", "offset",
        F.lit("2022-05-01 10:02:00").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    msgs.write.parquet(f"{run}/topic")
    sinks = ParquetSink(f"{run}/order"), ParquetSink(f"{run}/quarantine")
    for checkpoint in ("first", "again"):  # without its checkpoint, the stream starts over
        consume_orders(read_topic_stream(spark, capture_folder=f"{run}/topic"), *sinks, f"{run}/{checkpoint}").awaitTermination()
    orders, bad = (s.read(spark).collect() for s in sinks)
    assert sorted((r.topic, r.partition, r.offset) for r in orders) == [("x", 0, 1 << 40), ("x", 1, 0), ("y", 0, 1 << 40), ("y", 1, 0)]
    assert sorted((r.topic, r.partition, r.offset, r.reason) for r in bad) == [("x", 1, 1, "not_json"), ("y", 1, 1, "not_json")]
    assert sorted(r.order_id for r in orders) == [1, 2, 4, 5]


@pytest.mark.parametrize("query", [q for q, _ in CASES[1:]] + [streaming.topic_to_order_table], ids=lambda q: q.__name__)
def test_streams_over_an_empty_topic(spark, root, query):
    run = new_run_folder(spark, "t-empty-topic")
    spark.read.parquet(f"{root}/order_messages.parquet").limit(0).write.parquet(f"{run}/order_messages.parquet")
    spark.read.parquet(f"{root}/summary_publications.parquet").write.parquet(f"{run}/summary_publications.parquet")
    assert query(spark, run).count() == 0
