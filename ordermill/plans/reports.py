"""Reports over the detail table and the order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import analytics, summary, versions, sequence
from ordermill.plans.sqltext import with_plain_amounts
from ordermill.sources.tables import read_table


def city_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders, goods and revenue per city and creation date, all statuses."""
    return analytics.city_daily_revenue(read_table(spark, root, "detail_target"))


CITY_DAILY_REVENUE_SQL = with_plain_amounts("""
SELECT city, create_date, count(*) AS orders,
       CAST(coalesce(sum(good_count), 0) AS BIGINT) AS goods,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS amount,
       count(*) FILTER (WHERE isnan(amount)) AS nan_rows
FROM detail_target GROUP BY city, create_date
""")


def status_mix_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of each normalized status among the day's detail rows."""
    return analytics.status_mix_by_day(read_table(spark, root, "detail_target"))


STATUS_MIX_BY_DAY_SQL = with_plain_amounts("""
SELECT create_date, status, orders, orders / sum(orders) OVER (PARTITION BY create_date) AS share
FROM (SELECT create_date, lower(trim(status)) AS status, count(*) AS orders
      FROM detail_target GROUP BY ALL)
""")


def summary_with_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary with (city, date), date and grand-total subtotals."""
    detail = read_table(spark, root, "detail_target")
    return summary.summary_rollups(summary.daily_order_summary(detail))


SUMMARY_WITH_ROLLUPS_SQL = with_plain_amounts("""
SELECT CAST(3 - (grouping(status) + grouping(city) + grouping(create_date)) AS INTEGER) AS level,
       status, city, create_date, count(order_id) AS order_count,
       CAST(sum(good_count) AS BIGINT) AS good_count, sum(amount) AS amount
FROM detail_target GROUP BY ROLLUP (create_date, city, status)
""")


def top_cities_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The five cities with the highest revenue on each creation date, ties kept."""
    return analytics.top_cities_by_day(read_table(spark, root, "detail_target"))


TOP_CITIES_BY_DAY_SQL = with_plain_amounts("""
SELECT create_date, city, revenue, CAST(rank AS INTEGER) AS rank FROM (
  SELECT create_date, city, coalesce(CAST(exact AS DOUBLE), total) AS revenue,
         rank() OVER (PARTITION BY create_date ORDER BY coalesce(CAST(exact AS DOUBLE), total) DESC, exact DESC NULLS LAST) AS rank
  FROM (SELECT create_date, city, sum(amount) AS total,
               CASE WHEN coalesce(max(size), 0) < 1e28
                    THEN coalesce(sum(CAST(CASE WHEN size < 1e28 THEN amount END AS DECIMAL(38, 10))), 0) END AS exact
        FROM (SELECT create_date, city, CASE WHEN NOT isnan(amount) THEN amount END AS amount,
                     sum(CASE WHEN NOT isnan(amount) THEN abs(amount) END) OVER (PARTITION BY create_date, city) AS size
              FROM detail_target WHERE city IS NOT NULL)
        GROUP BY create_date, city))
WHERE rank <= 5
""")


def buyer_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Orders and spend per buyer and creation date."""
    return analytics.buyer_daily_activity(read_table(spark, root, "detail_target"))


BUYER_DAILY_ACTIVITY_SQL = with_plain_amounts("""
SELECT user_mail, create_date, count(*) AS orders,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS amount
FROM detail_target WHERE user_mail IS NOT NULL GROUP BY ALL
""")


def distinct_buyers_by_city_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct buyers per city and creation date."""
    return analytics.distinct_buyers(read_table(spark, root, "detail_target"))


DISTINCT_BUYERS_BY_CITY_DAY_SQL = with_plain_amounts("""
SELECT city, create_date, count(DISTINCT user_mail) AS buyers FROM detail_target GROUP BY ALL
""")


def approx_distinct_buyers_by_city_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per city and creation date (HyperLogLog++, 2% standard error)."""
    return analytics.approx_distinct_buyers(read_table(spark, root, "detail_target"))


def approx_amount_quantiles_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per city."""
    return analytics.approx_amount_quantiles(read_table(spark, root, "detail_target"))


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Orders and average amount by hour of day of creation."""
    return analytics.hour_of_day_profile(read_table(spark, root, "detail_target"))


HOUR_OF_DAY_PROFILE_SQL = with_plain_amounts("""
SELECT CAST(hour(create_time) AS INTEGER) AS hour, count(*) AS orders,
       avg(amount) FILTER (WHERE NOT isnan(amount)) AS avg_amount
FROM detail_target GROUP BY ALL
""")


def order_status_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from creation to last update, per stored status."""
    return analytics.order_status_latency(read_table(spark, root, "detail_target"))


ORDER_STATUS_LATENCY_SQL = with_plain_amounts("""
SELECT status, count(*) AS orders, avg(epoch(update_time) - epoch(create_time)) AS avg_seconds,
       CAST(max(trunc(epoch(update_time) - epoch(create_time))) AS BIGINT) AS max_seconds
FROM detail_target GROUP BY ALL
""")


def cancel_rate_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Share of cancelled orders per city."""
    return analytics.cancel_rate_by_city(read_table(spark, root, "detail_target"))


CANCEL_RATE_BY_CITY_SQL = with_plain_amounts("""
SELECT city, count(*) AS orders, count(*) FILTER (WHERE lower(trim(status)) = 'cancel') AS cancelled,
       (count(*) FILTER (WHERE lower(trim(status)) = 'cancel')) / count(*) AS cancel_rate
FROM detail_target GROUP BY ALL
""")


def running_city_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily and cumulative revenue per city."""
    return analytics.running_city_revenue(read_table(spark, root, "detail_target"))


RUNNING_CITY_REVENUE_SQL = with_plain_amounts("""
SELECT city, create_date, day_amount,
       sum(day_amount) OVER (PARTITION BY city ORDER BY create_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
FROM (SELECT city, create_date,
             coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS day_amount
      FROM detail_target WHERE city IS NOT NULL GROUP BY ALL)
""")


def amount_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Source orders per amount band, every band listed."""
    return analytics.amount_band_counts(read_table(spark, root, "shop_orders"))


AMOUNT_BAND_COUNTS_SQL = with_plain_amounts("""
WITH bands(band) AS (VALUES ('negative'), ('under_10'), ('10_to_100'), ('100_to_1000'),
                            ('1000_up'), ('nan'), ('null')),
counted AS (
  SELECT CASE WHEN amount IS NULL THEN 'null' WHEN isnan(amount) THEN 'nan'
              WHEN amount < 0 THEN 'negative' WHEN amount < 10 THEN 'under_10'
              WHEN amount < 100 THEN '10_to_100' WHEN amount < 1000 THEN '100_to_1000'
              ELSE '1000_up' END AS band, count(*) AS rows
  FROM shop_orders GROUP BY 1)
SELECT band, CAST(coalesce(rows, 0) AS BIGINT) AS rows FROM bands LEFT JOIN counted USING (band)
""")


def order_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """One current row per order id of the export."""
    return versions.latest_version(read_table(spark, root, "shop_orders"))


LATEST_SHOP_ORDERS_SQL = with_plain_amounts("""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC NULLS LAST,
      status DESC NULLS LAST, city DESC NULLS LAST, user_mail DESC NULLS LAST, amount DESC NULLS LAST,
      good_count DESC NULLS LAST, create_time DESC NULLS LAST) AS rn
  FROM shop_orders) WHERE rn = 1
""")

ORDER_LATEST_VERSION_SQL = LATEST_SHOP_ORDERS_SQL


def duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids held by several export rows: rows, versions, first and last update."""
    return versions.duplicate_ids(read_table(spark, root, "shop_orders"))


DUPLICATE_ORDER_IDS_SQL = with_plain_amounts("""
SELECT order_id, sum(n) AS rows, count(*) AS versions, min(update_time) AS first_update,
       max(update_time) AS last_update
FROM (SELECT order_id, user_mail, status, good_count, city, amount, create_time, update_time,
             count(*) AS n FROM shop_orders GROUP BY ALL)
GROUP BY order_id HAVING sum(n) > 1
""")


def buyer_order_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's current orders numbered in time, with the gap since the previous one."""
    current = versions.latest_version(read_table(spark, root, "shop_orders"))
    return sequence.order_sequence(current.filter(F.col("user_mail").isNotNull()))


BUYER_ORDER_SEQUENCE_SQL = with_plain_amounts(f"""
SELECT order_id, user_mail,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       CAST(epoch(create_time) - epoch(lag(create_time) OVER w) AS BIGINT) AS seconds_since_prev
FROM ({LATEST_SHOP_ORDERS_SQL}) WHERE user_mail IS NOT NULL
WINDOW w AS (PARTITION BY user_mail ORDER BY create_time, order_id)
""")


def buyer_retention_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of the buyers who first ordered in one month that order again in each later month."""
    return analytics.buyer_retention(read_table(spark, root, "shop_orders"))


BUYER_RETENTION_BY_MONTH_SQL = """
WITH months AS (SELECT DISTINCT user_mail, CAST(date_trunc('month', create_time) AS DATE) AS order_month
                FROM shop_orders WHERE user_mail IS NOT NULL),
cohorts AS (SELECT user_mail, min(order_month) AS cohort_month FROM months GROUP BY user_mail),
sizes AS (SELECT cohort_month, count(*) AS cohort_buyers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, order_month, cohort_buyers, count(*) AS active_buyers, count(*) / cohort_buyers AS retention
FROM months JOIN cohorts USING (user_mail) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_buyers
"""
