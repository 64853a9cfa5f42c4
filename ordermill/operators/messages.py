"""Operators over captured topic messages (Kafka source columns).

Messages carry ``key, value, topic, partition, offset, timestamp,
timestampType``.  ``(topic, partition, offset)`` identifies a message.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import instant_to_wall_clock, meets_min_amount, seconds_between, wall_clock_text
from ordermill.functions.messages import parse_order_messages, value_text
from ordermill.schemas import MESSAGE_ORDER_COLUMNS

POSITION = ["topic", "partition", "offset"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Readable text, position, and arrival time as epoch millis and UTC text."""
    return messages.select(*POSITION, value_text("value").alias("value_text"),
                           F.unix_millis("timestamp").alias("ts_millis"),
                           wall_clock_text(instant_to_wall_clock("timestamp")).alias("ts_text"))


def with_parsed_orders(messages: DataFrame) -> DataFrame:
    """Messages with ``reason`` (NULL when complete) and the parsed order fields."""
    return parse_order_messages(messages)


def complete_orders(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Complete-order messages as rows of the order fields plus ``keep`` columns."""
    parsed = with_parsed_orders(messages).filter(F.col("reason").isNull())
    return parsed.select(*(keep or []), *MESSAGE_ORDER_COLUMNS)


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages that cannot become an order, with the first reason that applies."""
    return (with_parsed_orders(messages).filter(F.col("reason").isNotNull())
            .select(*POSITION, "reason",
                    F.when(F.col("reason").isin("null_value", "bad_utf8"), F.lit(None))
                    .otherwise(F.col("value_text")).alias("value_text")))


def retry_groups(messages: DataFrame) -> DataFrame:
    """One row per distinct non-NULL value: its first arrival and how often it was sent.

    Copies are equal value bytes; the first is the earliest arrival, then the
    lower partition, then the lower offset.  The aggregate is partial before
    the shuffle on the value, so a value sent many times is combined early.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "topic"))
    return (messages.filter(F.col("value").isNotNull())
            .groupBy("value")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("_first.topic").alias("topic"), F.col("_first.partition").alias("partition"),
                    F.col("_first.offset").alias("offset"), "copies"))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, distinct offsets and offsets missing."""
    return (messages.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count_distinct("offset").alias("messages"))
            .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")))


def arrival_lag(messages: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per (topic, partition): complete orders, largest lag and orders over an hour late.

    Lag is arrival instant minus ``update_time`` read as UTC, in whole seconds.
    """
    orders = complete_orders(messages, keep=["topic", "partition", "timestamp"])
    lag = seconds_between(instant_to_wall_clock("timestamp"), F.col("update_time"))
    return (orders.withColumn("_lag", lag).groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("orders"), F.max("_lag").alias("max_lag_seconds"),
                 F.count_if(F.col("_lag") > late_seconds).alias("late_orders")))


def message_detail(orders: DataFrame) -> DataFrame:
    """Complete orders kept by the amount rule, with ``create_date``."""
    return orders.filter(meets_min_amount()).withColumn("create_date", F.to_date("create_time"))



JSON_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def json_fields(text: str | None) -> list[dict[str, str]] | None:
    """Name and JSON type of every top-level field; None unless ``text`` is exactly one JSON object.

    Of a name given twice, the last value counts.
    """
    def refuse(token: str):
        raise ValueError(f"{token} is not JSON")

    try:
        found = json.loads(text or "", parse_int=float, parse_constant=refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    # half a surrogate pair has no UTF-8 form
    return [{"field": name.encode("utf-8", "replace").decode(), "json_type": JSON_TYPES[type(value)]} for name, value in found.items()]


def field_inventory(messages: DataFrame, declared: list[str]) -> DataFrame:
    """Every top-level field of the messages with its JSON types, how many messages have it, and when."""
    @F.pandas_udf("array<struct<field: string, json_type: string>>")
    def fields(texts: pd.Series) -> pd.Series:
        return texts.map(json_fields)

    return (messages.select("timestamp", F.inline(fields(value_text("value"))))
            .groupBy("field", "json_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .withColumn("declared", F.col("field").isin(*declared)))
