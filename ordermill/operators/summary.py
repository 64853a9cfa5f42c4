"""Daily order summaries: orders, goods and revenue per status, city and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import meets_min_amount, with_create_date
from ordermill.schemas import SUMMARY_COLUMNS


def to_detail(df: DataFrame, minimum: float = 10.0) -> DataFrame:
    """The detail-layer rule: add ``create_date`` and keep ``amount >= minimum``.

    Every source column passes through unchanged, so columns the source adds
    later reach the detail table too.
    """
    return with_create_date(df).filter(meets_min_amount("amount", minimum))


def daily_order_summary(detail: DataFrame) -> DataFrame:
    """Per (status, city, create_date): row count with an order id, goods and amount.

    Text groups exactly as stored; NULL keys form their own groups.  The amount
    is a plain double sum, so one NaN makes the group's amount NaN.  Spark plans
    a partial hash aggregate before the shuffle, so a hot city is combined on
    each executor first.
    """
    return (detail.groupBy("status", "city", "create_date")
            .agg(F.count("order_id").alias("order_count"),
                 F.sum("good_count").cast("bigint").alias("good_count"),
                 F.sum("amount").alias("amount"))
            .select(*SUMMARY_COLUMNS))


def summary_rollups(summary: DataFrame) -> DataFrame:
    """Subtotals of a daily summary: per (city, date), per date and in total.

    Rolls up the already-aggregated summary rather than the detail rows, so the
    expansion into four grouping levels runs on one row per group instead of
    one per order.  ``level`` is 3 for (status, city, date), 2 for (city, date),
    1 for date and 0 for the grand total; it tells a subtotal from a NULL key.
    The grand total is there even if the summary is empty.
    """
    spark = summary.sparkSession
    nothing = spark.range(1).select(*[F.lit(0 if f.name == "order_count" else None).cast(f.dataType).alias(f.name) for f in summary.schema], F.lit(0).alias("_real"))
    rolled = (summary.withColumn("_real", F.lit(1)).union(nothing).rollup("create_date", "city", "status")
              .agg(F.sum("order_count").cast("bigint").alias("order_count"),
                   F.sum("good_count").cast("bigint").alias("good_count"),
                   F.sum("amount").alias("amount"), F.max("_real").alias("_real"),
                   F.grouping_id().alias("_gid")))
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.withColumn("level", level).filter("_real = 1 or level = 0").select("level", "status", "city", "create_date",
                         "order_count", "good_count", "amount")
