"""The daily summary kept by signed changes of orders.

Every change of an order takes the order's previous values out of the group they
were in and puts the new values into theirs, so a batch costs only what it
changes and the summary is never computed anew.  Two tables are kept, both by
appending: ``orders`` has each order's current row as of every batch that changed
it, and ``groups`` the running totals of each group after every batch that
touched it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions import calendar_date, meets_min_amount
from ordermill.session import new_run_folder
from ordermill.sources.sinks import ParquetSink
from ordermill.sources.tables import read_table

ORDER = ["user_mail", "creator_id"]
GROUP = ["status", "city", "create_date"]
#: Of two rows of an order the later one is current; equal times go by these.
RANKING = ["update_time", "batch_id", "status", "city", "good_count", "amount", "create_time"]

#: What a group adds up.  Amounts are summed as decimals, which can be taken back exactly; those that don't fit are kept apart.
_TOO_LARGE = "try_cast(amount as decimal(38,10)) is null and amount < double('infinity')"
TOTALS = {
    "order_count": ("bigint", "1"),
    "with_goods": ("bigint", "if(good_count is null, 0, 1)"),
    "goods": ("bigint", "good_count"),
    "exact": ("decimal(38,10)", "try_cast(amount as decimal(38,10))"),
    "others": ("bigint", f"if({_TOO_LARGE}, 1, 0)"),
    "other_sum": ("double", f"if({_TOO_LARGE}, amount, 0D)"),
    "infinite": ("bigint", "if(amount = double('infinity'), 1, 0)"),
    "nans": ("bigint", "if(isnan(amount), 1, 0)"),
}


def _amount() -> Column:
    """The sum of a group's amounts as a double; NULL for an empty group."""
    finite = F.col("exact").cast("double") + F.when(F.col("others") > 0, F.col("other_sum")).otherwise(0.0)
    return (F.when(F.col("order_count") == 0, None).when(F.col("nans") > 0, float("nan"))
            .when(F.col("infinite") > 0, float("inf")).otherwise(finite))


class SummaryFeed:
    """The tables ``orders`` and ``groups`` below ``folder``; one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.orders, self.groups = ParquetSink(f"{folder}/orders"), ParquetSink(f"{folder}/groups")

    def apply(self, changes: DataFrame) -> None:
        """Take in all batches of ``changes`` after the last one applied; earlier ones change nothing.

        ``orders`` is written last and tells how far the tables go.  After a
        failure the same changes are worked out again, and what ``groups`` has of
        them already isn't added twice.
        """
        held = self.orders.read(self.spark)
        last = held and held.agg(F.max("as_of")).first()[0]
        new = changes if last is None else changes.filter(F.col("batch_id") > last)
        versions = self._versions(new, held)
        steps = self.spark.read.schema(versions.schema).parquet(self._kept(versions))
        totals = self._totals(steps)
        self.groups.append_missing(totals, F.lit(True) if last is None else F.col("batch_id") > last)
        self.orders.append(steps.filter("is_new").select(*ORDER, F.col("batch_id").alias("as_of"), "now"))

    def _kept(self, df: DataFrame) -> str:
        path = new_run_folder(self.spark, "order-versions")
        df.write.parquet(path)
        return path

    def _versions(self, new: DataFrame, held: DataFrame | None) -> DataFrame:
        """Each order's current row after every new batch that changed it (``now``), with the one before (``old``)."""
        best = new.groupBy(*ORDER, "batch_id").agg(F.max(F.struct(*RANKING)).alias("row")).withColumn("is_new", F.lit(True))
        if held is not None:
            touched = new.select(*ORDER).distinct()
            before = held.join(touched, ORDER, "left_semi").groupBy(*ORDER).agg(F.max("as_of").alias("batch_id"), F.max("now").alias("row"))
            best = best.unionByName(before.withColumn("is_new", F.lit(False)))
        by_batch = Window.partitionBy(*ORDER).orderBy("batch_id")
        return (best.withColumn("now", F.max("row").over(by_batch.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("old", F.lag("now").over(by_batch))
                .filter("is_new and (old is null or now != old)").select(*ORDER, "batch_id", "old", "now", "is_new"))

    def _totals(self, steps: DataFrame) -> DataFrame:
        """The totals of every group after each batch that touched it."""
        columns = [c for c in RANKING if c != "batch_id"]

        def side(name: str, sign: int) -> DataFrame:
            rows = steps.select("batch_id", *[F.col(f"{name}.{c}").alias(c) for c in columns], F.lit(sign).alias("sign"), *ORDER)
            return rows.filter(meets_min_amount()).withColumn("create_date", calendar_date("create_time"))

        moved = side("now", 1).union(side("old", -1))
        # an order that leaves a group and enters it again with the same values doesn't touch it
        values = ["good_count", "amount"]
        moved = (moved.groupBy(*ORDER, "batch_id", *GROUP, *values).agg(F.sum("sign").alias("sign")).filter("sign != 0"))
        signed = [F.coalesce(F.sum(F.col("sign") * F.expr(value)), F.lit(0)).cast(kind).alias(name) for name, (kind, value) in TOTALS.items()]
        deltas = moved.groupBy("batch_id", *GROUP).agg(*signed).withColumn("is_new", F.lit(True))
        held = self.groups.read(self.spark)
        if held is not None:
            first = steps.agg(F.min("batch_id")).first()[0]
            earlier = held.filter(F.col("batch_id") < first) if first is not None else held.limit(0)
            deltas = deltas.unionByName(latest_totals(earlier).withColumn("is_new", F.lit(False)))
        so_far = Window.partitionBy(*GROUP).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
        return deltas.select("batch_id", *GROUP, *[F.sum(name).over(so_far).cast(kind).alias(name) for name, (kind, _) in TOTALS.items()], "is_new").filter("is_new").drop("is_new")

    def published(self) -> DataFrame:
        """One row per batch and group it touched, with the group's values after the batch."""
        return _presented(self.groups.read(self.spark), "batch_id")

    def summary(self) -> DataFrame:
        """The current summary: every group that holds orders."""
        return _presented(latest_totals(self.groups.read(self.spark))).filter("order_count > 0")


def latest_totals(groups: DataFrame) -> DataFrame:
    latest = groups.groupBy(*GROUP).agg(F.max_by(F.struct("batch_id", *TOTALS), "batch_id").alias("t"))
    return latest.select("t.batch_id", *GROUP, *[f"t.{name}" for name in TOTALS])


def _presented(groups: DataFrame, *first: str) -> DataFrame:
    return groups.select(*first, *GROUP, "order_count", F.when(F.col("with_goods") > 0, F.col("goods")).alias("good_count"), _amount().alias("amount"))


def summary_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Keep the daily summary from batches of order changes; after each batch, the groups it changed."""
    feed = SummaryFeed(spark, new_run_folder(spark, "summary-feed"))
    feed.apply(read_table(spark, root, "order_changes"))
    return feed.published()
