"""Column lists and schemas of the order tables.

The operational ``order`` table has eight columns; the extended ``order_ex``
table adds ``sub_id``; detail tables add ``create_date``; the summary has six
columns in a fixed order.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

# The operational order table, in declared order.
ORDER_COLUMNS = ["order_id", "user_mail", "status", "good_count", "city",
                 "amount", "create_time", "update_time"]
ORDER_EX_COLUMNS = ORDER_COLUMNS + ["sub_id"]
SUMMARY_COLUMNS = ["status", "city", "order_count", "good_count", "amount",
                   "create_date"]

ORDER_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("user_mail", StringType()),
    StructField("status", StringType()),
    StructField("good_count", IntegerType()),
    StructField("city", StringType()),
    StructField("amount", DoubleType()),
    StructField("create_time", TimestampNTZType()),
    StructField("update_time", TimestampNTZType()),
])

ORDER_EX_SCHEMA = StructType(ORDER_SCHEMA.fields + [StructField("sub_id", LongType())])

DETAIL_SCHEMA = StructType(ORDER_SCHEMA.fields + [StructField("create_date", DateType())])
DETAIL_EX_SCHEMA = StructType(ORDER_EX_SCHEMA.fields + [StructField("create_date", DateType())])

SUMMARY_SCHEMA = StructType([
    StructField("status", StringType()),
    StructField("city", StringType()),
    StructField("order_count", LongType()),
    StructField("good_count", LongType()),
    StructField("amount", DoubleType()),
    StructField("create_date", DateType()),
])

# Columns of a captured message topic, as Spark's Kafka source yields them.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Fields of one order message: the order without its id, plus creator_id.
MESSAGE_ORDER_SCHEMA = StructType([
    StructField("user_mail", StringType()),
    StructField("status", StringType()),
    StructField("good_count", IntegerType()),
    StructField("city", StringType()),
    StructField("amount", DoubleType()),
    StructField("create_time", TimestampNTZType()),
    StructField("update_time", TimestampNTZType()),
    StructField("creator_id", LongType()),
])
MESSAGE_ORDER_COLUMNS = MESSAGE_ORDER_SCHEMA.fieldNames()

# Run log of bookmarked loads: one row per run and state.
RUN_LOG_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("job", StringType()),
    StructField("source", StringType()),
    StructField("sink", StringType()),
    StructField("state", StringType()),
    StructField("lo_key", LongType()),
    StructField("hi_key", LongType()),
    StructField("rows_read", LongType()),
    StructField("rows_written", LongType()),
    StructField("started_at", TimestampNTZType()),
    StructField("finished_at", TimestampNTZType()),
])
