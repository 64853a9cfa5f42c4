"""Streaming jobs over the order topic.

Each job reads the topic as a stream from its earliest offsets, keeps its
progress (and any aggregation state) in a checkpoint, and runs until the
available messages are consumed.  A restart from the checkpoint resumes where
the last committed micro-batch ended.  The ``name(spark, root)`` functions
read the captured topic ``root/order_messages.parquet`` and return the sink
read back after the stream has consumed it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordermill.functions.messages import encode_order_json, parse_order_messages
from ordermill.operators.messages import message_detail
from ordermill.operators.sequence import sessions
from ordermill.plans.messages import COMPLETE_ORDERS_SQL
from ordermill.plans.sqltext import with_plain_amounts
from ordermill.schemas import MESSAGE_ORDER_COLUMNS, MESSAGE_ORDER_SCHEMA, ORDER_SCHEMA
from ordermill.session import new_run_folder
from ordermill.sources.sinks import ParquetSink, Sink
from ordermill.sources.tables import read_table
from ordermill.sources.topic import read_table_stream, read_topic_stream, write_topic_stream
from ordermill.streaming.upsert import current_rows, upsert_stream

ORDER_TOPIC = "shop-orders"


def await_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def captured_topic(spark: SparkSession, root: str, **options) -> DataFrame:
    """The captured order topic of a table folder, as a stream."""
    return read_topic_stream(spark, capture_path=f"{root.rstrip('/')}/order_messages.parquet", **options)


def complete_order_stream(messages: DataFrame) -> DataFrame:
    """Complete orders from a message stream, with their position and arrival time."""
    parsed = parse_order_messages(messages)
    return parsed.filter(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "timestamp", *MESSAGE_ORDER_COLUMNS)


# ---------------------------------------------------------------- publish

def publish_orders(orders: DataFrame, checkpoint: str, topic: str = ORDER_TOPIC, **target):
    """Publish each order row as a keyless flat JSON message."""
    value = F.encode(encode_order_json(orders, orders.columns), "UTF-8")
    return write_topic_stream(orders.select(F.lit(None).cast("binary").alias("key"), value.alias("value")),
                              checkpoint, topic=topic, **target)


READ_BACK_SCHEMA = ("order_id BIGINT, user_mail STRING, status STRING, good_count INT, city STRING, "
                    "amount DOUBLE, create_time STRING, update_time STRING")


def orders_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publish every shop_orders row to the order topic and read the messages back."""
    run = new_run_folder(spark, "to-topic")
    orders = read_table_stream(spark, f"{root.rstrip('/')}/shop_orders.parquet", ORDER_SCHEMA)
    await_end(publish_orders(orders, f"{run}/checkpoint", capture_folder=f"{run}/topic"))
    captured = spark.read.parquet(f"{run}/topic")
    parsed = F.from_json(F.col("value").cast("string"), READ_BACK_SCHEMA, {"allowNonNumericNumbers": "true"})
    return captured.select(parsed.alias("m")).select("m.*")


ORDERS_TO_TOPIC_SQL = with_plain_amounts("""
SELECT order_id, user_mail, status, good_count, city, amount,
       strftime(create_time, '%Y-%m-%d %H:%M:%S') AS create_time,
       strftime(update_time, '%Y-%m-%d %H:%M:%S') AS update_time
FROM shop_orders
""")


# ---------------------------------------------------------------- consume

POSITION = ["topic", "partition", "offset"]


def _not_held(rows: DataFrame, sink: Sink, lo: int, hi: int) -> DataFrame:
    """The rows whose message position ``sink`` lacks; all positions lie between offsets ``lo`` and ``hi``."""
    held = sink.read(rows.sparkSession)
    if held is None:
        return rows
    return rows.join(held.filter(F.col("offset").between(lo, hi)).select(*POSITION), POSITION, "left_anti")


def store_parsed(batch: DataFrame, orders: Sink, quarantine: Sink | None, highest: int | None = None) -> int | None:
    """Add parsed messages to the order table and the quarantine, except those whose position they hold; returns the highest order id given out.

    ``highest`` is the highest id in use; by default it is read from the table.
    Without a quarantine, messages that are no order are left out.
    """
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # one row per topic partition
        spans = batch.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), (F.max("offset") - F.min("offset") + 1).alias("n"))
        lo, hi, width = spans.agg(F.min("lo"), F.max(F.col("lo") + F.col("n") - 1), F.sum("n")).first()
        if lo is None:
            return highest
        if highest is None:
            held = orders.read(batch.sparkSession)
            highest = held and held.agg(F.max("order_id")).first()[0] or 0
        up_to_here = F.sum("n").over(Window.orderBy("topic", "partition"))
        first_ids = spans.select("topic", "partition", "lo", (F.lit(highest + 1) + up_to_here - F.col("n")).alias("first_id"))
        good = _not_held(batch.filter(F.col("reason").isNull()).select(*POSITION, *MESSAGE_ORDER_COLUMNS), orders, lo, hi)
        orders.append(good.join(first_ids, ["topic", "partition"])
                      .select((F.col("first_id") + F.col("offset") - F.col("lo")).alias("order_id"), *MESSAGE_ORDER_COLUMNS, *POSITION))
        if quarantine is not None:
            text = F.when(~F.col("reason").isin("null_value", "bad_utf8"), F.col("value_text"))
            quarantine.append(_not_held(batch.filter(F.col("reason").isNotNull()).select(*POSITION, "reason", text.alias("value_text")),
                                        quarantine, lo, hi))
        return highest + width
    finally:
        batch.unpersist()


def consume_orders(messages: DataFrame, orders: Sink, quarantine: Sink, checkpoint: str):
    """Start a stream that inserts complete orders into one sink and keeps the rejected messages in another.

    Each micro-batch is parsed once.  Both outputs carry the message's topic,
    partition and offset, and a batch that runs again adds only the positions an
    output lacks, so a restart neither loses nor repeats a message.  New rows
    get order ids above the highest in the table, in order of partition and
    offset.  One consumer at a time may write to a table.
    """
    highest = None

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal highest
        highest = store_parsed(batch, orders, quarantine, highest)

    return (parse_order_messages(messages).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def topic_to_order_table(spark: SparkSession, root: str) -> DataFrame:
    """Consume the topic into the operational order table; quarantine incomplete messages."""
    run = new_run_folder(spark, "from-topic")
    await_end(consume_orders(captured_topic(spark, root), ParquetSink(f"{run}/order"), ParquetSink(f"{run}/quarantine"), f"{run}/checkpoint"))
    schema = StructType([StructField("order_id", LongType()), *MESSAGE_ORDER_SCHEMA.fields])
    return read_landed(spark, f"{run}/order", schema)


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a stream wrote to ``path``; no rows if no message qualified and nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def stream_detail_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Land complete orders passing the amount rule as Parquet split by create_date."""
    run = new_run_folder(spark, "stream-detail")
    detail = message_detail(complete_order_stream(captured_topic(spark, root)).select(*MESSAGE_ORDER_COLUMNS))
    await_end(detail.writeStream.format("parquet").partitionBy("create_date").option("path", f"{run}/detail")
           .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    return read_landed(spark, f"{run}/detail", detail.schema).select(*MESSAGE_ORDER_COLUMNS, "create_date")


STREAM_DETAIL_TO_PARQUET_SQL = with_plain_amounts(f"""
SELECT user_mail, status, good_count, city, amount, create_time, update_time, creator_id,
       CAST(create_time AS DATE) AS create_date
FROM ({COMPLETE_ORDERS_SQL}) WHERE amount >= 10
""")


# ---------------------------------------------------------------- stateful

def stream_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Keep the daily summary current from the topic stream."""
    run = new_run_folder(spark, "stream-summary")
    detail = message_detail(complete_order_stream(captured_topic(spark, root)))
    changes = (detail.groupBy("status", "city", "create_date")
               .agg(F.count(F.lit(1)).alias("order_count"),
                    F.sum("good_count").cast("bigint").alias("good_count"),
                    F.sum("amount").alias("amount")))
    await_end(upsert_stream(changes, f"{run}/summary", f"{run}/checkpoint", "create_date"))
    return current_rows(spark, f"{run}/summary", ["status", "city", "create_date"], changes.schema).select(
        "status", "city", "order_count", "good_count", "amount", "create_date")


STREAM_DAILY_SUMMARY_SQL = with_plain_amounts(f"""
SELECT status, city, count(*) AS order_count, CAST(sum(good_count) AS BIGINT) AS good_count,
       sum(amount) AS amount, CAST(create_time AS DATE) AS create_date
FROM ({COMPLETE_ORDERS_SQL}) WHERE amount >= 10 GROUP BY status, city, CAST(create_time AS DATE)
""")


def stream_hourly_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amount per status in tumbling hours of update_time, from the stream.

    No watermark: every order counts however late it arrives, and the state
    holds one row per (hour, status).
    """
    run = new_run_folder(spark, "stream-hourly")
    orders = complete_order_stream(captured_topic(spark, root))
    changes = (orders.groupBy(F.window("update_time", "1 hour").alias("w"), "status")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
               .select(F.col("w.start").alias("window_start"), "status", "orders", "amount",
                       F.to_date(F.col("w.start")).alias("window_date")))
    await_end(upsert_stream(changes, f"{run}/hourly", f"{run}/checkpoint", "window_date"))
    return current_rows(spark, f"{run}/hourly", ["window_start", "status"], changes.schema).select(
        "window_start", "status", "orders", "amount")


STREAM_HOURLY_ORDER_COUNTS_SQL = with_plain_amounts(f"""
SELECT date_trunc('hour', update_time) AS window_start, status, count(*) AS orders, sum(amount) AS amount
FROM ({COMPLETE_ORDERS_SQL}) GROUP BY ALL
""")


def late_orders_by_day(orders: DataFrame, publications: DataFrame) -> DataFrame:
    """Per creation day: orders, and those that arrived after the day's summary was first published.

    ``orders`` may be a stream.  The publication log has a row per day and
    publication, and the state one row per day, whatever the number of orders.
    """
    first = publications.groupBy("create_date").agg(F.min("published_at").alias("first_published_at"))
    after = F.unix_micros("timestamp") - F.unix_micros("first_published_at")
    late = F.coalesce(after > 0, F.lit(False))
    return (orders.join(first, "create_date", "left").groupBy("create_date")
            .agg(F.min("first_published_at").alias("first_published_at"), F.count(F.lit(1)).alias("orders"),
                 F.count_if(late).alias("late_orders"), F.sum(F.when(late, F.col("amount")).otherwise(0.0)).alias("late_amount"),
                 F.floor(F.max(F.when(late, after)) / 1_000_000).alias("max_late_seconds")))


def stream_late_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many orders of each day reached the topic after the day's summary was out."""
    run = new_run_folder(spark, "stream-late-orders")
    detail = message_detail(complete_order_stream(captured_topic(spark, root)))
    changes = late_orders_by_day(detail, read_table(spark, root, "summary_publications"))
    await_end(upsert_stream(changes, f"{run}/days", f"{run}/checkpoint"))
    return current_rows(spark, f"{run}/days", ["create_date"], changes.schema)


STREAM_LATE_ORDER_AUDIT_SQL = with_plain_amounts(f"""
WITH first AS (SELECT create_date, min(published_at) AS first_published_at FROM summary_publications GROUP BY create_date),
o AS (SELECT CAST(create_time AS DATE) AS create_date, amount, epoch_us("timestamp") AS arrived
      FROM ({COMPLETE_ORDERS_SQL}) WHERE amount >= 10)
SELECT create_date, first_published_at, count(*) AS orders,
       count(*) FILTER (WHERE arrived > epoch_us(first_published_at)) AS late_orders,
       coalesce(sum(amount) FILTER (WHERE arrived > epoch_us(first_published_at)), 0) AS late_amount,
       max((arrived - epoch_us(first_published_at)) // 1000000) FILTER (WHERE arrived > epoch_us(first_published_at)) AS max_late_seconds
FROM o LEFT JOIN first USING (create_date) GROUP BY create_date, first_published_at
""")

ORDER_KEY = ["user_mail", "creator_id"]
ORDER_FIELDS = ["status", "good_count", "city", "amount", "create_time", "update_time"]
# Which message of an order wins: latest update, then later arrival, higher partition, higher offset.
MESSAGE_ORDER = ["update_time", "timestamp", "partition", "offset"]


def latest_per_order(rows: DataFrame) -> DataFrame:
    """One row per (user_mail, creator_id): its winning message's fields and ordering columns."""
    others = [c for c in ORDER_FIELDS if c not in MESSAGE_ORDER]
    return rows.groupBy(*ORDER_KEY).agg(F.max(F.struct(*MESSAGE_ORDER, *others)).alias("v")).select(*ORDER_KEY, "v.*")


def upsert_orders(messages: DataFrame, path: str, checkpoint: str):
    """Start a stream appending each batch's latest message per order to the order change table.

    Stateless: every micro-batch reduces its own messages and appends them, so
    no state grows with the number of orders.  The current table is
    :func:`current_orders`; a replayed batch appends identical rows.
    """
    orders = complete_order_stream(messages).filter(F.col("creator_id").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        latest_per_order(batch).write.mode("append").parquet(path)

    return (orders.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_orders(spark: SparkSession, path: str) -> DataFrame:
    """The current order table: the winning row per order over the whole change table."""
    return latest_per_order(spark.read.parquet(path)).select(*ORDER_KEY, *ORDER_FIELDS)


def stream_order_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Keep one current row per (user_mail, creator_id) from the topic stream."""
    run = new_run_folder(spark, "stream-upsert")
    await_end(upsert_orders(captured_topic(spark, root), f"{run}/orders", f"{run}/checkpoint"))
    return current_orders(spark, f"{run}/orders")


STREAM_ORDER_UPSERT_SQL = with_plain_amounts(f"""
SELECT user_mail, creator_id, status, good_count, city, amount, create_time, update_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_mail, creator_id
                               ORDER BY update_time DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({COMPLETE_ORDERS_SQL}) WHERE creator_id IS NOT NULL) WHERE rn = 1
""")


def stream_buyer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Buyer sessions (30 minutes without an order ends one) over the whole stream.

    The stream lands complete orders exactly once; sessions are then cut
    over everything landed, so an order arriving days late still joins the
    session it belongs to.
    """
    run = new_run_folder(spark, "stream-sessions")
    landed = complete_order_stream(captured_topic(spark, root)).select("user_mail", "update_time")
    await_end(landed.writeStream.format("parquet").option("path", f"{run}/orders")
           .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    return sessions(read_landed(spark, f"{run}/orders", landed.schema), "user_mail", "update_time", 30)


STREAM_BUYER_SESSIONS_SQL = with_plain_amounts(f"""
WITH o AS (SELECT user_mail, update_time,
                  lag(update_time) OVER (PARTITION BY user_mail ORDER BY update_time) AS prev
           FROM ({COMPLETE_ORDERS_SQL})),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR update_time - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_mail ORDER BY update_time
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM o)
SELECT user_mail, min(update_time) AS session_start, max(update_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS orders
FROM s GROUP BY user_mail, sid
""")
