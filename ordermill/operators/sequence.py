"""Per-buyer ordering of orders: sequence numbers, gaps and sessions.

A buyer can hold a large share of all orders, so nothing here sorts one
buyer's orders in a single task.  Orders are cut into hourly buckets per
buyer; row numbers and neighbours are taken inside each (buyer, hour), and a
per-bucket summary (one row per buyer and hour) carries the offsets and the
previous bucket's last order across bucket edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import seconds_between
from ordermill.functions.clock import exact_seconds_between


def _bucketed(df: DataFrame, who: str, when: str, bucket_seconds: int) -> DataFrame:
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return df.withColumn("_bkt", F.floor(exact_seconds_between(when, epoch) / bucket_seconds))


def order_sequence(df: DataFrame, who: str = "user_mail", when: str = "create_time",
                   tie: str = "order_id", bucket_seconds: int = 3600) -> DataFrame:
    """Number each buyer's rows by (``when``, ``tie``) and give seconds since the previous row.

    Returns ``tie``, ``who``, ``order_seq`` (from 1) and ``seconds_since_prev``
    (NULL for a buyer's first row).
    """
    b = _bucketed(df.select(who, when, tie), who, when, bucket_seconds)
    inner = Window.partitionBy(who, "_bkt").orderBy(when, tie)
    b = (b.withColumn("_rn", F.row_number().over(inner))
         .withColumn("_prev", F.lag(when).over(inner)))
    # Summarised from the windowed rows: already partitioned by (buyer, bucket),
    # so the aggregate needs no shuffle and the input is computed once.
    buckets = b.groupBy(who, "_bkt").agg(F.max("_rn").alias("_n"), F.max(when).alias("_last"))
    across = Window.partitionBy(who).orderBy("_bkt")
    buckets = (buckets
               .withColumn("_before", F.coalesce(F.sum("_n").over(across.rowsBetween(
                   Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_prev_last", F.lag("_last").over(across))
               .select(who, "_bkt", "_before", "_prev_last"))
    joined = b.join(buckets, [who, "_bkt"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    return joined.select(tie, who, (F.col("_before") + F.col("_rn")).cast("int").alias("order_seq"),
                         seconds_between(F.col(when), prev).alias("seconds_since_prev"))


def sessions(df: DataFrame, who: str = "user_mail", when: str = "update_time",
             gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions of each buyer: runs of rows less than ``gap_minutes`` apart.

    Returns ``who``, ``session_start`` (first time), ``session_end`` (last time
    plus the gap) and ``orders``.  Rows at the same instant always share a
    session, so each (buyer, time) is first collapsed to one row with its
    count: a partial aggregate that also leaves no ties for the windows.  A
    time starts a session when the buyer's previous time is ``gap_minutes`` or
    more earlier; session ids are a running count of starts, computed with the
    same bucket scheme as :func:`order_sequence`.
    """
    gap_s = gap_minutes * 60
    times = df.groupBy(who, when).agg(F.count(F.lit(1)).alias("_n"))
    b = _bucketed(times, who, when, bucket_seconds)
    inner = Window.partitionBy(who, "_bkt").orderBy(when)
    b = b.withColumn("_prev", F.lag(when).over(inner))
    buckets = b.groupBy(who, "_bkt").agg(F.max(when).alias("_last"))  # no shuffle: see order_sequence
    across = Window.partitionBy(who).orderBy("_bkt")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(across)).drop("_last")
    b = b.join(buckets, [who, "_bkt"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    starts = prev.isNull() | (exact_seconds_between(F.col(when), prev) >= gap_s)
    b = b.withColumn("_start", starts.cast("int"))
    # Running count of session starts: within the bucket, then offset by earlier buckets.
    inner_all = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_k", F.sum("_start").over(inner_all))
    per_bucket = b.groupBy(who, "_bkt").agg(F.sum("_start").alias("_s"))
    per_bucket = per_bucket.withColumn("_off", F.coalesce(F.sum("_s").over(
        across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_s")
    b = b.join(per_bucket, [who, "_bkt"]).withColumn("_sid", F.col("_off") + F.col("_k"))
    return (b.groupBy(who, "_sid")
            .agg(F.min(when).alias("session_start"), F.max(when).alias("_end"),
                 F.sum("_n").alias("orders"))
            .select(who, "session_start",
                    F.timestamp_add("MINUTE", F.lit(gap_minutes), F.col("_end")).alias("session_end"),
                    "orders"))
