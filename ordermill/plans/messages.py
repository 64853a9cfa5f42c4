"""Batch jobs over captured order-topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import messages
from ordermill.plans.sqltext import with_plain_amounts
from ordermill.schemas import MESSAGE_ORDER_COLUMNS
from ordermill.sources.tables import read_table

# Message text and its reason for not being an order (NULL when complete).
MESSAGE_CHECKS_SQL = with_plain_amounts(r"""
SELECT * EXCLUDE (j),
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN value_text IS NULL THEN 'bad_utf8'
       WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
       WHEN NOT coalesce(
            json_type(j, '$.user_mail') = 'VARCHAR'
        AND json_type(j, '$.status') = 'VARCHAR'
        AND json_type(j, '$.city') = 'VARCHAR'
        AND json_type(j, '$.good_count') IN ('BIGINT', 'UBIGINT')
        AND json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(j, '$.create_time') = 'VARCHAR'
        AND json_type(j, '$.update_time') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(j, '$.create_time'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND regexp_full_match(json_extract_string(j, '$.update_time'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND try_strptime(json_extract_string(j, '$.create_time'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
        AND try_strptime(json_extract_string(j, '$.update_time'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
        AND coalesce(json_type(j, '$.creator_id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT'),
            false) THEN 'incomplete'
  END AS reason
FROM (SELECT *, CASE WHEN coalesce(json_valid(value_text), false) THEN value_text END AS j
      FROM (SELECT *, try(decode(value)) AS value_text FROM order_messages))
""")

# Complete-order messages with their parsed fields.
COMPLETE_ORDERS_SQL = with_plain_amounts(f"""
SELECT topic, "partition", "offset", "timestamp",
       json_extract_string(value_text, '$.user_mail') AS user_mail,
       json_extract_string(value_text, '$.status') AS status,
       CAST(json_extract(value_text, '$.good_count') AS INTEGER) AS good_count,
       json_extract_string(value_text, '$.city') AS city,
       CAST(json_extract(value_text, '$.amount') AS DOUBLE) AS amount,
       CAST(json_extract_string(value_text, '$.create_time') AS TIMESTAMP) AS create_time,
       CAST(json_extract_string(value_text, '$.update_time') AS TIMESTAMP) AS update_time,
       CAST(json_extract(value_text, '$.creator_id') AS BIGINT) AS creator_id
FROM ({MESSAGE_CHECKS_SQL}) WHERE reason IS NULL
""")


def topic_message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each captured message as text with its position and arrival time."""
    return messages.decode_messages(read_table(spark, root, "order_messages"))


TOPIC_MESSAGE_DECODE_SQL = """
SELECT topic, "partition", "offset", try(decode(value)) AS value_text,
       epoch_us("timestamp") // 1000 AS ts_millis,
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS ts_text
FROM order_messages
"""


def malformed_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot become an order, with the reason."""
    return messages.quarantined(read_table(spark, root, "order_messages"))


MALFORMED_MESSAGE_QUARANTINE_SQL = with_plain_amounts(f"""
SELECT topic, "partition", "offset", reason, value_text FROM ({MESSAGE_CHECKS_SQL}) WHERE reason IS NOT NULL
""")


def message_retry_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One message per distinct value, first arrival, with the number of copies."""
    return messages.retry_groups(read_table(spark, root, "order_messages"))


MESSAGE_RETRY_DEDUP_SQL = """
SELECT topic, "partition", "offset", copies FROM (
  SELECT topic, "partition", "offset", count(*) OVER (PARTITION BY value) AS copies,
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM order_messages WHERE value IS NOT NULL) WHERE rn = 1
"""


def message_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, distinct offsets and offsets missing."""
    return messages.offset_gaps(read_table(spark, root, "order_messages"))


MESSAGE_OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM order_messages GROUP BY ALL
"""


def message_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: complete orders, largest arrival lag, orders over an hour late."""
    return messages.arrival_lag(read_table(spark, root, "order_messages"))


MESSAGE_ARRIVAL_LAG_SQL = with_plain_amounts(f"""
SELECT topic, "partition", count(*) AS orders, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS late_orders
FROM (SELECT *, CAST(trunc((epoch_us("timestamp") - epoch_us(update_time)) / 1000000) AS BIGINT) AS lag
      FROM ({COMPLETE_ORDERS_SQL}))
GROUP BY ALL
""")


def topic_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Fields that messages really carry, with their JSON types, to notice what the declared schema hides."""
    return messages.field_inventory(read_table(spark, root, "order_messages"), MESSAGE_ORDER_COLUMNS)


TOPIC_FIELD_INVENTORY_SQL = """
WITH objects AS (
  SELECT "timestamp", CAST(value_text AS JSON) AS j
  FROM (SELECT "timestamp", try(decode(value)) AS value_text FROM order_messages)
  WHERE coalesce(json_valid(value_text), false) AND json_type(CASE WHEN json_valid(value_text) THEN value_text END) = 'OBJECT'),
fields AS (SELECT "timestamp", j, unnest(json_keys(j)) AS field FROM objects)
SELECT field,
       CASE json_type(j, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       field IN ('user_mail', 'status', 'good_count', 'city', 'amount', 'create_time', 'update_time', 'creator_id') AS declared
FROM fields GROUP BY ALL
"""
