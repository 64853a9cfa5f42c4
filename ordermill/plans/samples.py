"""Small records from which large tables can be estimated: samples of orders and sketches of buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions import calendar_date, meets_min_amount
from ordermill.operators.versions import latest_version
from ordermill.session import new_run_folder
from ordermill.sources.tables import read_table

#: Registers of a buyer sketch, as a power of two: a standard error of 0.8 percent in at most 16 KB, less for few buyers.
SKETCH = 14


def priorities(rows: DataFrame, weight: str = "amount", key: str = "order_id") -> DataFrame:
    """Add ``priority``: the weight divided by a number between 0 and 1 that depends on the key alone."""
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) + 1) / F.lit(float(1 << 53))
    return rows.withColumn("priority", F.col(weight) / chance)


def highest(rows: DataFrame, group: str, k: int, key: str = "order_id") -> DataFrame:
    """The ``k`` + 1 rows of highest priority in every group.

    This is all that a sample needs to know of its rows: the highest of two such
    sets are those of their rows together, so days can be sampled piece by piece.
    """
    order = Window.partitionBy(group).orderBy(F.desc("priority"), key)
    return rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)


def weighted_sample(top: DataFrame, group: str, k: int, weight: str = "amount") -> DataFrame:
    """Draw ``k`` rows of every group from its ``highest`` and add ``stands_for`` (priority sampling).

    ``stands_for`` is the row's weight or, if higher, the highest priority that
    wasn't drawn.  Its sum over the drawn rows of any kind estimates the summed
    weight of all rows of that kind without bias.
    """
    left_out = F.max(F.when(F.col("place") == k + 1, F.col("priority"))).over(Window.partitionBy(group))
    return (top.withColumn("stands_for", F.greatest(F.col(weight), F.coalesce(left_out, F.col(weight))))
            .filter(F.col("place") <= k).drop("place", "priority"))


def weighted_order_sample(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """A repeatable sample of a hundred orders a day for audits, large amounts more likely."""
    orders = latest_version(read_table(spark, root, "shop_orders"))
    orders = orders.filter(meets_min_amount() & (F.col("amount") < float("inf"))).withColumn("create_date", calendar_date("create_time"))
    drawn = weighted_sample(highest(priorities(orders), "create_date", k), "create_date", k)
    return drawn.select("create_date", "order_id", "status", "city", "amount", "stands_for")


def buyer_records(detail: DataFrame) -> DataFrame:
    """One record per city and day: ``buyers``, a sketch of the distinct buyers, which can be merged with others."""
    return detail.groupBy("city", "create_date").agg(F.hll_sketch_agg("user_mail", F.lit(SKETCH)).alias("buyers"))


def monthly_reach(records: DataFrame) -> DataFrame:
    """Estimated buyers per city and month, and how many of them also bought there in the month before."""
    by_month = records.groupBy("city", F.trunc("create_date", "month").alias("month")).agg(F.hll_union_agg("buyers").alias("now"))
    shifted = (by_month.select("city", "month", "now", F.lit(None).cast("binary").alias("before"))
               .union(by_month.select("city", F.add_months("month", 1), F.lit(None).cast("binary"), "now"))
               .groupBy("city", "month").agg(F.max("now").alias("now"), F.max("before").alias("before")).filter("now is not null"))
    size = F.hll_sketch_estimate
    both = size("now") + size("before") - size(F.hll_union("now", "before"))
    return shifted.select("city", "month", size("now").alias("buyers"),
                          F.greatest(F.lit(0), F.coalesce(both, F.lit(0))).cast("bigint").alias("returning"))


def stored_buyer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct and returning buyers per city and month from one stored record per city and day."""
    path = f"{new_run_folder(spark, 'buyer-records')}/order_buyers"
    records = buyer_records(read_table(spark, root, "detail_target"))
    records.write.parquet(path)
    return monthly_reach(spark.read.schema(records.schema).parquet(path))
