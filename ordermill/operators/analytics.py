"""Reports over the detail table: revenue, buyers, status mix, timing.

Revenue sums leave NaN amounts out.  Reports that rank or accumulate first
aggregate to one row per (city, day) and only then apply a window, so the
window sorts a few rows per city rather than every order of a hot city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import is_nan, normalized_text, seconds_between
from ordermill.functions.clock import exact_seconds_between


def _usable_amount():
    return F.when(~is_nan("amount"), F.col("amount"))


def _revenue():
    return F.coalesce(F.sum(_usable_amount()), F.lit(0.0))


def city_daily_revenue(detail: DataFrame) -> DataFrame:
    """Orders, goods, revenue and NaN-amount rows per (city, create_date)."""
    return (detail.groupBy("city", "create_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("good_count"), F.lit(0)).cast("bigint").alias("goods"),
                 _revenue().alias("amount"),
                 F.count_if(is_nan("amount")).alias("nan_rows")))


def status_mix_by_day(detail: DataFrame) -> DataFrame:
    """Each normalized status's share of a day's rows."""
    counts = (detail.groupBy("create_date", normalized_text("status").alias("status"))
              .agg(F.count(F.lit(1)).alias("orders")))
    day_total = F.sum("orders").over(Window.partitionBy("create_date"))
    return counts.withColumn("share", F.col("orders") / day_total)


def top_cities_by_day(detail: DataFrame, k: int = 5) -> DataFrame:
    """Cities ranked by revenue within each day; ties share a rank, all kept.

    Revenue is summed as an exact decimal so equal revenues tie whatever the
    order rows arrive in, then reported as a double.  A city whose amounts don't
    fit that decimal, infinite ones included, is summed and ranked as a double.
    """
    amount = _usable_amount()
    fits = F.coalesce(F.sum(F.abs(amount)), F.lit(0.0)) < 1e28
    exact = F.coalesce(F.try_sum(amount.try_cast("decimal(38,10)")), F.lit(0).cast("decimal(38,10)"))
    revenue = (detail.filter(F.col("city").isNotNull())
               .groupBy("create_date", "city")
               .agg(F.when(fits, exact).alias("_exact"), F.sum(amount).alias("_sum"))
               .withColumn("revenue", F.coalesce(F.col("_exact").cast("double"), "_sum")))
    rank = F.rank().over(Window.partitionBy("create_date").orderBy(F.col("revenue").desc(), F.col("_exact").desc_nulls_last()))
    return (revenue.withColumn("rank", rank.cast("int"))
            .filter(F.col("rank") <= k)
            .select("create_date", "city", "revenue", "rank"))


def buyer_daily_activity(detail: DataFrame) -> DataFrame:
    """Orders and spend per (buyer, create_date)."""
    return (detail.filter(F.col("user_mail").isNotNull())
            .groupBy("user_mail", "create_date")
            .agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("amount")))


def distinct_buyers(detail: DataFrame) -> DataFrame:
    """Exact distinct buyers per (city, create_date).

    Spark plans the distinct count as an aggregate on (city, day, buyer) first,
    shuffled on all three, so a hot city spreads over many tasks.
    """
    return (detail.groupBy("city", "create_date")
            .agg(F.count_distinct("user_mail").alias("buyers")))


def approx_distinct_buyers(detail: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per (city, create_date).

    Sketches merge map-side, so no buyer list ever gathers in one task.
    """
    return (detail.groupBy("city", "create_date")
            .agg(F.approx_count_distinct("user_mail", rsd).cast("bigint").alias("buyers_estimate")))


def approx_amount_quantiles(detail: DataFrame, quantiles=(0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Per city: count of usable amounts and approximate quantiles of them.

    ``percentile_approx`` keeps a mergeable summary per group with rank error
    about 1/accuracy and always returns a value that occurs in the data.
    """
    q = (detail.filter(F.col("amount").isNotNull() & ~is_nan("amount"))
         .groupBy("city")
         .agg(F.count(F.lit(1)).alias("orders"),
              F.percentile_approx("amount", list(quantiles), accuracy).alias("_q")))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select("city", "orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def hour_of_day_profile(detail: DataFrame) -> DataFrame:
    """Orders and mean usable amount by wall-clock hour of creation."""
    return (detail.groupBy(F.hour("create_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), F.avg(_usable_amount()).alias("avg_amount")))


def order_status_latency(detail: DataFrame) -> DataFrame:
    """Seconds from creation to last update, per stored status."""
    latency = exact_seconds_between("update_time", "create_time")
    return (detail.groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(latency).cast("double").alias("avg_seconds"),
                 F.max(seconds_between("update_time", "create_time")).alias("max_seconds")))


def cancel_rate_by_city(detail: DataFrame) -> DataFrame:
    """Share of rows per city whose normalized status is ``cancel``."""
    return (detail.groupBy("city")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(normalized_text("status") == "cancel").alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("orders")))


def running_city_revenue(detail: DataFrame) -> DataFrame:
    """Daily revenue per city and its running total over the city's days."""
    daily = (detail.filter(F.col("city").isNotNull())
             .groupBy("city", "create_date")
             .agg(_revenue().alias("day_amount")))
    upto = (Window.partitionBy("city").orderBy("create_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_amount", F.sum("day_amount").over(upto))


AMOUNT_BANDS = ["negative", "under_10", "10_to_100", "100_to_1000", "1000_up", "nan", "null"]


def amount_band_counts(orders: DataFrame) -> DataFrame:
    """Rows per amount band, every band listed, empty ones with 0."""
    a = F.col("amount")
    band = (F.when(a.isNull(), "null").when(F.isnan(a), "nan").when(a < 0, "negative")
            .when(a < 10, "under_10").when(a < 100, "10_to_100")
            .when(a < 1000, "100_to_1000").otherwise("1000_up"))
    counts = orders.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("rows"))
    spark = orders.sparkSession
    bands = spark.createDataFrame([(b,) for b in AMOUNT_BANDS], "band string")
    return (bands.join(counts, "band", "left")
            .select("band", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def buyer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and month of any order: buyers of the cohort, those who ordered, and their share.

    Orders are reduced to one row per buyer and month first, so a buyer's window
    holds a row per month at most.
    """
    months = (orders.filter(F.col("user_mail").isNotNull())
              .select("user_mail", F.trunc("create_time", "month").alias("order_month")).distinct())
    cohort = F.min("order_month").over(Window.partitionBy("user_mail"))
    active = (months.withColumn("cohort_month", cohort).groupBy("cohort_month", "order_month")
              .agg(F.count(F.lit(1)).alias("active_buyers")))
    # every buyer of a cohort ordered in its own month
    everyone = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_buyers", everyone)
            .select("cohort_month", "order_month", "cohort_buyers", "active_buyers",
                    (F.col("active_buyers") / F.col("cohort_buyers")).alias("retention")))
