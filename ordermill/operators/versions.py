"""Current versions of orders: one row per order id from a table with repeats.

An export can hold exact copies and several versions of one order.  The latest
version has the latest ``update_time``; ties go to the greatest status, then
city, then mail, then amount (text by code point, NULL lowest), then the
optional extra keys.  The maximum of one struct in that order does this in one
aggregate with a partial step before the shuffle on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIE_ORDER = ["update_time", "status", "city", "user_mail", "amount"]


def latest_version(df: DataFrame, key: str = "order_id",
                   tie_order: list[str] | None = None) -> DataFrame:
    """One row per ``key`` holding its latest version, columns as in ``df``."""
    order = list(tie_order or TIE_ORDER)
    rest = [c for c in df.columns if c not in order and c != key]
    ranking = F.struct(*[F.col(c) for c in order + rest])
    picked = df.groupBy(key).agg(F.max(ranking).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c != key]) \
        .select(*df.columns)


def latest_order_ex_version(orders_ex: DataFrame) -> DataFrame:
    """Latest version of each extended order; ``sub_id`` breaks the last ties."""
    return latest_version(orders_ex, tie_order=TIE_ORDER + ["sub_id"])


def duplicate_ids(df: DataFrame, key: str = "order_id",
                  compare: list[str] | None = None) -> DataFrame:
    """Ids held by more than one row: rows, distinct versions, first and last update.

    Two aggregates instead of a distinct count: rows are first collapsed to
    distinct versions (NULL equal to NULL), then counted per id.
    """
    cols = compare or df.columns
    per_version = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_version.groupBy(key)
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("update_time").alias("first_update"),
                 F.max("update_time").alias("last_update"))
            .filter(F.col("rows") > 1))
