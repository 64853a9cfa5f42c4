"""Orders saved from the quarantine of the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.messages import INCOMPLETE, numbers_from_text, parse_order_messages
from ordermill.plans.messages import COMPLETE_ORDERS_SQL, MESSAGE_CHECKS_SQL
from ordermill.schemas import MESSAGE_ORDER_COLUMNS, MESSAGE_ORDER_SCHEMA
from ordermill.session import new_run_folder
from ordermill.sources.sinks import ParquetSink, Sink
from ordermill.streaming.jobs import POSITION, await_end, captured_topic, consume_orders, store_parsed


def replay_quarantine(quarantined: DataFrame, orders: Sink, left: Sink) -> None:
    """Insert quarantined messages whose only fault is a number sent as text into ``orders``; write all others to ``left``.

    ``quarantined`` is what ``consume_orders`` keeps.  ``left`` is the next
    quarantine table, with every message as it was.  Positions that ``orders``
    holds aren't inserted again, so a second run adds no order; each run needs
    a ``left`` of its own.
    """
    values = quarantined.filter(F.col("reason") == INCOMPLETE).select(*POSITION, F.encode("value_text", "UTF-8").alias("value"))
    store_parsed(parse_order_messages(numbers_from_text(values)), orders, None)
    held = orders.read(quarantined.sparkSession)
    left.append(quarantined if held is None else quarantined.join(held.select(*POSITION), POSITION, "left_anti"))


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Consume the topic, then repair quarantined messages whose numbers were sent as text and load them as orders."""
    run = new_run_folder(spark, "replay")
    orders, quarantine = ParquetSink(f"{run}/order"), ParquetSink(f"{run}/quarantine")
    await_end(consume_orders(captured_topic(spark, root), orders, quarantine, f"{run}/checkpoint"))
    quarantined = quarantine.read(spark)
    if quarantined is None:
        return spark.createDataFrame([], "topic string, partition int, offset long").join(spark.createDataFrame([], MESSAGE_ORDER_SCHEMA))
    replay_quarantine(quarantined, orders, ParquetSink(f"{run}/quarantine-left"))
    return orders.read(spark).join(quarantined.select(*POSITION), POSITION, "left_semi").select(*POSITION, *MESSAGE_ORDER_COLUMNS)


_NUMBER_SQL = r"""CASE WHEN json_type(value_text, '$.{0}') = 'VARCHAR'
  AND regexp_full_match(json_extract_string(value_text, '$.{0}'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  THEN '"{0}": ' || json_extract_string(value_text, '$.{0}') END"""
QUARANTINE_REPLAY_SQL = f"""
WITH rejected AS (SELECT * FROM ({MESSAGE_CHECKS_SQL}) WHERE reason = 'incomplete'),
numbers AS (SELECT *, concat_ws(', ', {", ".join(_NUMBER_SQL.format(f) for f in ("good_count", "amount", "creator_id"))}) AS found FROM rejected),
repaired AS (SELECT topic, "partition", "offset", "timestamp", encode(CAST(json_merge_patch(value_text, '{{' || found || '}}') AS VARCHAR)) AS value
             FROM numbers WHERE found <> '')
SELECT * EXCLUDE ("timestamp") FROM ({COMPLETE_ORDERS_SQL.replace("FROM order_messages", "FROM repaired")})
"""
