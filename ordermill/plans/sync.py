"""Reports that compare the detail table with its source, and current-version summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import reconcile, summary
from ordermill.operators.versions import latest_order_ex_version
from ordermill.plans.sqltext import with_plain_amounts
from ordermill.sources.tables import read_table

# Latest version of each extended order: latest update_time, then the greatest
# status, city, mail, amount and sub_id (NULL lowest).
LATEST_ORDERS_EX_SQL = with_plain_amounts("""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC NULLS LAST,
      status DESC NULLS LAST, city DESC NULLS LAST, user_mail DESC NULLS LAST, amount DESC NULLS LAST,
      sub_id DESC NULLS LAST, good_count DESC NULLS LAST, create_time DESC NULLS LAST) AS rn
  FROM orders_ex) WHERE rn = 1
""")

# The detail table's own latest row per order id.
LATEST_DETAIL_SQL = with_plain_amounts("""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC NULLS LAST,
      status DESC NULLS LAST, city DESC NULLS LAST, user_mail DESC NULLS LAST, amount DESC NULLS LAST,
      sub_id DESC NULLS LAST, create_date DESC NULLS LAST, good_count DESC NULLS LAST,
      create_time DESC NULLS LAST) AS rn
  FROM detail_target) WHERE rn = 1
""")


def _inputs(spark, root):
    return read_table(spark, root, "orders_ex"), read_table(spark, root, "detail_target")


def stale_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    """Loaded orders whose source changed after loading."""
    return reconcile.stale_rows(*_inputs(spark, root))


STALE_DETAIL_ROWS_SQL = with_plain_amounts(f"""
SELECT t.order_id, t.update_time AS target_update, s.update_time AS source_update,
       t.status AS target_status, s.status AS source_status
FROM ({LATEST_DETAIL_SQL}) t JOIN ({LATEST_ORDERS_EX_SQL}) s USING (order_id)
WHERE s.update_time > t.update_time
""")


def missing_detail_ids(spark: SparkSession, root: str) -> DataFrame:
    """Source orders below the target's high watermark that the target lacks."""
    return reconcile.missing_below_watermark(*_inputs(spark, root))


MISSING_DETAIL_IDS_SQL = with_plain_amounts("""
SELECT order_id, CAST(min(create_time) AS DATE) AS create_date FROM orders_ex
WHERE order_id <= (SELECT max(order_id) FROM detail_target) AND amount >= 10
  AND order_id NOT IN (SELECT order_id FROM detail_target)
GROUP BY order_id
""")


def detail_reconciliation_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per creation day: orders expected, loaded, missing and unexpected."""
    return reconcile.reconcile_by_day(*_inputs(spark, root))


DETAIL_RECONCILIATION_BY_DAY_SQL = with_plain_amounts(f"""
WITH e AS (SELECT order_id, CAST(create_time AS DATE) AS d FROM ({LATEST_ORDERS_EX_SQL}) WHERE amount >= 10),
l AS (SELECT order_id, create_date AS d FROM ({LATEST_DETAIL_SQL})),
x AS (SELECT e.d AS create_date, 1 AS expected, 0 AS loaded,
             CASE WHEN l.order_id IS NULL THEN 1 ELSE 0 END AS missing, 0 AS unexpected
      FROM e LEFT JOIN l USING (order_id)
      UNION ALL
      SELECT l.d, 0, 1, 0, CASE WHEN e.order_id IS NULL THEN 1 ELSE 0 END
      FROM l LEFT JOIN e USING (order_id))
SELECT create_date, CAST(sum(expected) AS BIGINT) AS expected, CAST(sum(loaded) AS BIGINT) AS loaded,
       CAST(sum(missing) AS BIGINT) AS missing, CAST(sum(unexpected) AS BIGINT) AS unexpected
FROM x GROUP BY create_date
""")


def deduplicated_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary counting each order once, in its current source version."""
    current = reconcile.current_source_detail(read_table(spark, root, "orders_ex"))
    return summary.daily_order_summary(current)


DEDUPLICATED_DAILY_SUMMARY_SQL = with_plain_amounts(f"""
SELECT status, city, count(order_id) AS order_count, CAST(sum(good_count) AS BIGINT) AS good_count,
       sum(amount) AS amount, CAST(create_time AS DATE) AS create_date
FROM ({LATEST_ORDERS_EX_SQL}) WHERE amount >= 10
GROUP BY status, city, CAST(create_time AS DATE)
""")


def late_updated_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose latest version was last changed on a later day than created."""
    cur = latest_order_ex_version(read_table(spark, root, "orders_ex"))
    cd, ud = F.to_date("create_time"), F.to_date("update_time")
    return (cur.filter(ud > cd)
            .select("order_id", "status", cd.alias("create_date"), ud.alias("update_date"),
                    F.datediff(ud, cd).cast("int").alias("days_late")))


LATE_UPDATED_ORDERS_SQL = with_plain_amounts(f"""
SELECT order_id, status, CAST(create_time AS DATE) AS create_date, CAST(update_time AS DATE) AS update_date,
       CAST(CAST(update_time AS DATE) - CAST(create_time AS DATE) AS INTEGER) AS days_late
FROM ({LATEST_ORDERS_EX_SQL}) WHERE CAST(update_time AS DATE) > CAST(create_time AS DATE)
""")


def detail_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows stored more than once, identical in every column, with their copy count.

    Reruns and overlapping loads into an append-only table leave such copies;
    they inflate every count and sum built on the table.
    """
    detail = read_table(spark, root, "detail_target")
    return (detail.groupBy(*detail.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select("order_id", "create_date", "update_time", "status", "copies"))


DETAIL_DUPLICATE_ROWS_SQL = with_plain_amounts("""
SELECT order_id, create_date, update_time, status, copies FROM (
  SELECT *, count(*) AS copies FROM detail_target GROUP BY ALL) WHERE copies > 1
""")


def summary_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per creation day, the detail table's orders and revenue against the current source's.

    The loaded side counts every stored row; the current side counts each
    order once, in its latest source version passing the amount rule.  The
    gap shows what copies, stale versions and missing loads do to a summary.
    NaN amounts are left out of both revenues.
    """
    detail = read_table(spark, root, "detail_target")
    current = reconcile.current_source_detail(read_table(spark, root, "orders_ex"))

    def per_day(df, prefix):
        usable = F.when(~F.isnan("amount"), F.col("amount"))
        return df.groupBy("create_date").agg(F.count(F.lit(1)).alias(f"{prefix}_orders"),
                                             F.coalesce(F.sum(usable), F.lit(0.0)).alias(f"{prefix}_amount"))

    both = per_day(detail, "loaded").join(per_day(current, "current"), "create_date", "full")
    both = both.fillna(0, ["loaded_orders", "current_orders"]).fillna(0.0, ["loaded_amount", "current_amount"])
    return both.select("create_date", "loaded_orders", "current_orders",
                       (F.col("loaded_orders") - F.col("current_orders")).alias("order_gap"),
                       "loaded_amount", "current_amount",
                       (F.col("loaded_amount") - F.col("current_amount")).alias("amount_gap"))


SUMMARY_DRIFT_BY_DAY_SQL = with_plain_amounts(f"""
WITH l AS (SELECT create_date, count(*) AS n, coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS a
           FROM detail_target GROUP BY 1),
c AS (SELECT CAST(create_time AS DATE) AS create_date, count(*) AS n,
             coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS a
      FROM ({LATEST_ORDERS_EX_SQL}) WHERE amount >= 10 GROUP BY 1)
SELECT coalesce(l.create_date, c.create_date) AS create_date,
       coalesce(l.n, 0) AS loaded_orders, coalesce(c.n, 0) AS current_orders,
       coalesce(l.n, 0) - coalesce(c.n, 0) AS order_gap,
       coalesce(l.a, 0.0) AS loaded_amount, coalesce(c.a, 0.0) AS current_amount,
       coalesce(l.a, 0.0) - coalesce(c.a, 0.0) AS amount_gap
FROM l FULL JOIN c ON l.create_date = c.create_date
""")
