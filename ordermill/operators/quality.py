"""Data-quality checks against the operational table's declared rules.

The rules: no NULL in any of the eight columns, ``user_mail`` and ``city`` at
most 20 characters, ``status`` at most 10, ``order_id`` unique, and no NaN
amount.  Lengths count Unicode characters, spaces included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import is_nan, normalized_text, seconds_between
from ordermill.functions.clock import exact_seconds_between
from ordermill.schemas import ORDER_COLUMNS

TEXT_LIMITS = {"user_mail": 20, "city": 20, "status": 10}


def _too_long(name: str) -> F.Column:
    return F.coalesce(F.length(name) > TEXT_LIMITS[name], F.lit(False))


def flag_order_violations(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Add ``has_null``, ``too_long``, ``repeated_id`` and ``nan_amount`` flags.

    ``repeated_id`` joins the rows with the ids held more than once.  Those ids
    are counted with a partial aggregate, so many copies of one id are combined
    on each executor first, and adaptive execution splits the join partition of
    a heavily copied id instead of sending all its rows to one task.
    """
    has_null = F.lit(False)
    for c in ORDER_COLUMNS:
        has_null = has_null | F.col(c).isNull()
    too_long = _too_long("user_mail") | _too_long("city") | _too_long("status")
    repeated_ids = (orders.filter(F.col(key).isNotNull()).groupBy(key)
                    .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                    .select(key, F.lit(True).alias("_repeated")))
    repeated = F.coalesce(F.col("_repeated"), F.lit(False))
    return (orders.join(repeated_ids, key, "left").select(*orders.columns, "_repeated")
            .withColumn("has_null", has_null)
            .withColumn("too_long", too_long)
            .withColumn("repeated_id", repeated)
            .withColumn("nan_amount", is_nan("amount"))
            .drop("_repeated"))


def violation_verdict() -> F.Column:
    """``'quarantine'`` for a flagged row, ``'clean'`` otherwise."""
    bad = F.col("has_null") | F.col("too_long") | F.col("repeated_id") | F.col("nan_amount")
    return F.when(bad, F.lit("quarantine")).otherwise(F.lit("clean"))


RULES = ["null_order_id", "null_user_mail", "null_status", "null_good_count", "null_city",
         "null_amount", "null_create_time", "null_update_time", "long_user_mail",
         "long_city", "long_status", "nan_amount", "repeated_id"]


def violation_counts(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows breaking each rule, one row per rule, zeros included.

    Row rules are counted in one pass with ``count_if`` and unpivoted; the
    repeated-id rule sums per-id counts above one from a separate aggregate.
    """
    checks = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ORDER_COLUMNS]
    checks += [F.count_if(_too_long(c)).alias(f"long_{c}") for c in ("user_mail", "city", "status")]
    checks.append(F.count_if(is_nan("amount")).alias("nan_amount"))
    row_rules = orders.agg(*checks)
    names = [r for r in RULES if r != "repeated_id"]
    stacked = row_rules.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("rows")) for n in names
    ])).alias("r")).select("r.rule", "r.rows")
    repeated = (orders.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                     .cast("bigint").alias("rows"))
                .select(F.lit("repeated_id").alias("rule"), "rows"))
    return stacked.unionByName(repeated)


def city_variant_groups(orders: DataFrame) -> DataFrame:
    """City names stored in several spellings differing only in case or outer spaces.

    Rows are counted per stored spelling first, so the grouping by normal form
    runs over the few distinct spellings rather than over every order.
    """
    spellings = (orders.filter(F.col("city").isNotNull())
                 .groupBy("city").agg(F.count(F.lit(1)).alias("_n")))
    return (spellings.groupBy(normalized_text("city").alias("city_key"))
            .agg(F.array_sort(F.collect_list("city")).alias("spellings"),
                 F.sum("_n").cast("bigint").alias("rows"))
            .filter(F.size("spellings") > 1))


def create_time_rule_breaks(orders: DataFrame) -> DataFrame:
    """Rows breaking the feed's timing rule.

    ``unpaid`` orders are updated when created; any other status is updated
    1 to 10 whole minutes after creation.
    """
    gap = exact_seconds_between("update_time", "create_time")
    allowed = F.array(*[F.lit(60 * m).cast("decimal(20,6)") for m in range(1, 11)])
    ok = F.when(F.col("status") == "unpaid", gap == 0).otherwise(F.array_contains(allowed, gap))
    return (orders.filter(~F.coalesce(ok, F.lit(False)))
            .select("order_id", "status", "create_time", "update_time",
                    seconds_between("update_time", "create_time").alias("gap_seconds")))


def id_gaps(orders: DataFrame, key: str = "order_id", block: int = 1 << 20) -> DataFrame:
    """Holes between neighbouring distinct ids: start, end and width.

    Ids are cut into blocks of ``block`` values, and ``lead`` runs inside each
    block.  Every block then counts as one span from its first to its last id,
    and spans are compared the same way in blocks of ``block`` times as many
    values, so no window grows with the table.
    """
    ids = orders.select(F.col(key).alias("lo"), F.col(key).alias("hi")).filter(F.col("lo").isNotNull()).distinct()
    spans, gaps = ids, None
    for width in (block, block ** 2, block ** 3, None):
        part = F.lit(0) if width is None else F.expr(f"(lo - pmod(lo, {width})) div {width}")
        spans = spans.withColumn("part", part)
        following = F.lead("lo").over(Window.partitionBy("part").orderBy("lo"))
        found = spans.select("hi", following.alias("nxt")).filter(F.col("nxt") - F.col("hi") > 1)
        gaps = found if gaps is None else gaps.unionByName(found)
        spans = spans.groupBy("part").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).select("lo", "hi")
    return gaps.select((F.col("hi") + 1).alias("gap_start"), (F.col("nxt") - 1).alias("gap_end"),
                       (F.col("nxt") - F.col("hi") - 1).alias("width"))
