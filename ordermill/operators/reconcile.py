"""Compare the detail table with its source and bring them together.

All comparisons are joins on ``order_id`` after each side is reduced to one
row per id, so every join is one-to-one and shuffles at most one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import calendar_date, meets_min_amount
from ordermill.operators.versions import TIE_ORDER, latest_order_ex_version, latest_version


def _keep():
    return F.coalesce(meets_min_amount(), F.lit(False))


def latest_target_rows(detail: DataFrame) -> DataFrame:
    """The detail table's own latest row per order id (repeated rows collapse)."""
    return latest_version(detail, tie_order=TIE_ORDER + ["sub_id", "create_date"]
                          if "sub_id" in detail.columns else TIE_ORDER + ["create_date"])


def current_source_detail(orders_ex: DataFrame) -> DataFrame:
    """Latest source version of each order that passes the amount rule, with its date."""
    return (latest_order_ex_version(orders_ex).filter(_keep())
            .withColumn("create_date", calendar_date("create_time")))


def stale_rows(orders_ex: DataFrame, detail: DataFrame) -> DataFrame:
    """Loaded orders whose latest source version is newer than the loaded row."""
    t = latest_target_rows(detail).select("order_id", F.col("update_time").alias("target_update"),
                                          F.col("status").alias("target_status"))
    s = latest_order_ex_version(orders_ex).select("order_id", F.col("update_time").alias("source_update"),
                                                  F.col("status").alias("source_status"))
    return (t.join(s, "order_id")
            .filter(F.col("source_update") > F.col("target_update"))
            .select("order_id", "target_update", "source_update", "target_status", "source_status"))


def missing_below_watermark(orders_ex: DataFrame, detail: DataFrame) -> DataFrame:
    """Source orders at or below the target's highest id, passing the rule, not loaded."""
    hi = detail.agg(F.max("order_id")).scalar()
    candidates = (orders_ex.filter((F.col("order_id") <= hi) & _keep())
                  .groupBy("order_id").agg(F.min("create_time").alias("_first")))
    loaded = detail.select("order_id").distinct()
    return (candidates.join(loaded, "order_id", "left_anti")
            .select("order_id", calendar_date("_first").alias("create_date")))


def reconcile_by_day(orders_ex: DataFrame, detail: DataFrame) -> DataFrame:
    """Per creation day: ids expected, loaded, missing from and unexpected in the target."""
    expected = current_source_detail(orders_ex).select("order_id", F.col("create_date").alias("exp_date"))
    loaded = latest_target_rows(detail).select("order_id", F.col("create_date").alias("load_date"))
    both = expected.join(loaded, "order_id", "full")
    def on_day(date: str, expected, loaded, missing, unexpected):
        return F.when(F.col(date).isNotNull(), F.struct(
            F.col(date).alias("create_date"), F.lit(expected).alias("expected"), F.lit(loaded).alias("loaded"),
            missing.cast("int").alias("missing"), unexpected.cast("int").alias("unexpected")))

    # an order counts on the day it is expected and on the day it is loaded
    days = F.array(on_day("exp_date", 1, 0, F.col("load_date").isNull(), F.lit(False)),
                   on_day("load_date", 0, 1, F.lit(False), F.col("exp_date").isNull()))
    return (both.select(F.inline(F.array_compact(days))).groupBy("create_date")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("expected", "loaded", "missing", "unexpected")]))


def merge_detail(orders_ex: DataFrame, detail: DataFrame) -> DataFrame:
    """The detail table after merging current source orders by order id.

    A passing source version replaces or adds the order; otherwise the
    target's own latest row stays.  Nothing is deleted.  Applying the merge to
    its own result changes nothing.
    """
    cols = detail.columns
    src = current_source_detail(orders_ex).select(*cols)
    tgt = latest_target_rows(detail)
    kept = tgt.join(src.select("order_id"), "order_id", "left_anti")
    return src.unionByName(kept.select(*cols))


def new_orders_only(orders_ex: DataFrame, detail: DataFrame) -> DataFrame:
    """Current passing source versions of ids the target does not hold at all."""
    held = detail.select("order_id").distinct()
    return current_source_detail(orders_ex).join(held, "order_id", "left_anti")
