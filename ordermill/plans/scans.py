"""Reads of the source and detail tables as a load would plan them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import audit, extract
from ordermill.plans.sqltext import with_plain_amounts
from ordermill.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from ordermill.sources.tables import read_declared, read_table, table_path

CHUNK_STEP = 50000
BACKFILL_START = dt.datetime(2022, 3, 12)
BACKFILL_AS_OF = dt.datetime(2022, 7, 1, 10, 0, 0)


def order_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The order table in full under its declared eight-column schema."""
    return read_declared(spark, table_path(root, "shop_orders"), ORDER_SCHEMA)


ORDER_TABLE_SCAN_SQL = with_plain_amounts("""
SELECT order_id, user_mail, status, good_count, city, amount, create_time, update_time FROM shop_orders
""")


def source_key_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest order id, row count and distinct ids of the source."""
    so = read_table(spark, root, "shop_orders")
    return so.agg(F.min("order_id").alias("min_id"), F.max("order_id").alias("max_id"),
                  F.count(F.lit(1)).alias("row_count"),
                  F.count_distinct("order_id").alias("distinct_ids"))


SOURCE_KEY_BOUNDS_SQL = with_plain_amounts("""
SELECT min(order_id) AS min_id, max(order_id) AS max_id, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_ids FROM shop_orders
""")


def hash_bucketed_scan(spark: SparkSession, root: str) -> DataFrame:
    """The order table as ten disjoint buckets of order_id."""
    so = read_table(spark, root, "shop_orders").select(*ORDER_COLUMNS)
    return extract.hash_buckets(so, "order_id", 10)


HASH_BUCKETED_SCAN_SQL = with_plain_amounts("""
SELECT order_id, user_mail, status, good_count, city, amount, create_time, update_time,
       CAST(coalesce(abs(order_id % 10), 0) AS INTEGER) AS bucket FROM shop_orders
""")


def detail_days_readback(spark: SparkSession, root: str,
                         first: str = "2022-04-01", last: str = "2022-04-30") -> DataFrame:
    """Detail rows whose creation date falls in one month, both ends included."""
    detail = read_table(spark, root, "detail_target")
    return detail.filter(F.col("create_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


DETAIL_DAYS_READBACK_SQL = with_plain_amounts("""
SELECT * FROM detail_target WHERE create_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'
""")


def ordered_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` source orders by order id, then update time.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps its
    own first ``n`` rows and only those reach the final merge, so no full sort.
    Remaining columns break ties so the preview repeats exactly.
    """
    so = read_table(spark, root, "shop_orders").select(*ORDER_COLUMNS)
    keys = ["order_id", "update_time", "status", "city", "user_mail", "amount", "good_count", "create_time"]
    return so.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


ORDERED_PREVIEW_SQL = with_plain_amounts("""
SELECT order_id, user_mail, status, good_count, city, amount, create_time, update_time FROM shop_orders
ORDER BY order_id NULLS FIRST, update_time NULLS FIRST, status NULLS FIRST, city NULLS FIRST,
         user_mail NULLS FIRST, amount NULLS FIRST, good_count NULLS FIRST, create_time NULLS FIRST
LIMIT 10
""")


def high_watermark(spark: SparkSession, root: str) -> DataFrame:
    """The highest order id already in the detail table (NULL when empty)."""
    return read_table(spark, root, "detail_target").agg(F.max("order_id").alias("max_id"))


HIGH_WATERMARK_SQL = "SELECT max(order_id) AS max_id FROM detail_target"


def id_chunk_first_gap(spark: SparkSession, root: str) -> DataFrame:
    """Where a chunk loop that stops at the first empty 50,000-id chunk would stop."""
    return extract.first_empty_chunk(read_table(spark, root, "orders_ex"), "order_id", 0, CHUNK_STEP)


ID_CHUNK_FIRST_GAP_SQL = with_plain_amounts(f"""
WITH chunks AS (SELECT DISTINCT order_id // {CHUNK_STEP} AS c FROM orders_ex WHERE order_id >= 0),
first AS (SELECT min(k) AS k FROM (SELECT 0 AS k UNION ALL SELECT c + 1 FROM chunks)
          WHERE k NOT IN (SELECT c FROM chunks))
SELECT CAST(k AS BIGINT) AS first_empty_chunk, CAST(k * {CHUNK_STEP} AS BIGINT) AS first_missing_id,
       CAST((SELECT count(*) FROM orders_ex WHERE order_id >= 0 AND order_id < k * {CHUNK_STEP}) AS BIGINT)
         AS rows_before
FROM first
""")


def load_audit_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and kept per day window of the backfill, empty days included."""
    return audit.audit_by_window(read_table(spark, root, "orders_ex"), BACKFILL_START, BACKFILL_AS_OF)


LOAD_AUDIT_BY_DAY_SQL = with_plain_amounts("""
WITH days AS (SELECT d AS window_start, d + INTERVAL 1 DAY AS window_end
              FROM range(TIMESTAMP '2022-03-12', TIMESTAMP '2022-07-01', INTERVAL 1 DAY) t(d))
SELECT window_start, window_end,
       count(o.create_time) AS rows_read,
       count(o.create_time) FILTER (WHERE o.amount >= 10) AS rows_written
FROM days LEFT JOIN orders_ex o
  ON o.create_time >= days.window_start AND o.create_time < days.window_end
GROUP BY ALL
""")


def load_audit_by_chunk(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and kept per 50,000-id chunk up to the highest id, empty chunks included."""
    return audit.audit_by_chunk(read_table(spark, root, "orders_ex"), "order_id", 0, CHUNK_STEP)


LOAD_AUDIT_BY_CHUNK_SQL = with_plain_amounts(f"""
WITH counted AS (SELECT order_id // {CHUNK_STEP} AS chunk, count(*) AS rows_read,
                        count(*) FILTER (WHERE amount >= 10) AS rows_written
                 FROM orders_ex WHERE order_id >= 0 GROUP BY 1),
chunks AS (SELECT range AS chunk FROM range(0, (SELECT max(chunk) + 1 FROM counted)))
SELECT CAST(chunks.chunk AS BIGINT) AS chunk, CAST(chunks.chunk * {CHUNK_STEP} AS BIGINT) AS chunk_lo,
       CAST(coalesce(rows_read, 0) AS BIGINT) AS rows_read,
       CAST(coalesce(rows_written, 0) AS BIGINT) AS rows_written
FROM chunks LEFT JOIN counted USING (chunk)
""")
