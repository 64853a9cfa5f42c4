"""Incremental and chunked extraction as filters on the source.

Every strategy is a range filter with literal or scalar-subquery bounds, so on
Parquet it reaches the scan as a pushed filter (row groups outside the range
are skipped) and on JDBC it becomes the ``WHERE`` clause.  Slices of a
backfill are a computed column of one read, not one read per slice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import meets_min_amount, ntz
from ordermill.session import checkpoint_root
from ordermill.functions.clock import exact_seconds_between

DAY = dt.timedelta(days=1)


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def midnight(as_of) -> dt.datetime:
    """Midnight that starts the day of ``as_of``."""
    t = _as_datetime(as_of)
    return dt.datetime(t.year, t.month, t.day)


def after_position(df: DataFrame, position: Column | int | None, key: str = "order_id",
                   upto: Column | int | None = None) -> DataFrame:
    """Rows with ``key`` above ``position`` (all rows when it is NULL), up to ``upto``."""
    pos = position if isinstance(position, Column) else F.lit(position)
    cond = pos.isNull() | (F.col(key) > pos)
    if upto is not None:
        cond = cond & (F.col(key) <= (upto if isinstance(upto, Column) else F.lit(upto)))
    return df.filter(cond)


def after_composite_position(df: DataFrame, keys: list[str], position: list) -> DataFrame:
    """Rows whose key tuple is greater than ``position``, compared left to right.

    Written as an OR of range conjunctions, which Parquet and JDBC both push
    down; the first key's range alone already prunes row groups.
    """
    cond = None
    for i in range(len(keys)):
        term = None
        for j in range(i):
            eq = F.col(keys[j]) == _literal(position[j])
            term = eq if term is None else term & eq
        gt = F.col(keys[i]) > _literal(position[i])
        term = gt if term is None else term & gt
        cond = term if cond is None else cond | term
    return df.filter(cond)


def up_to_composite_position(df: DataFrame, keys: list[str], position: list) -> DataFrame:
    """Rows whose key tuple is at most ``position``, compared left to right; the first key's bound is pushed down."""
    whole = F.struct(*keys) <= F.struct(*[_literal(v).alias(k) for k, v in zip(keys, position)])
    return df.filter((F.col(keys[0]) <= _literal(position[0])) & whole)


def _literal(value) -> Column:
    if isinstance(value, (dt.datetime, dt.date)):
        return ntz(value)
    return F.lit(value)


def since_midnight(df: DataFrame, as_of, column: str = "create_time") -> DataFrame:
    """Rows created at or after midnight of ``as_of``; no upper bound."""
    return df.filter(F.col(column) >= ntz(midnight(as_of)))


def day_windows(df: DataFrame, start, as_of, step: dt.timedelta = DAY,
                column: str = "create_time") -> DataFrame:
    """Rows in ``[start, midnight(as_of))`` with their window's start and end.

    Windows are half-open ``[start + i*step, start + (i+1)*step)``; the last is
    clamped to midnight of ``as_of``.  One range filter reads them all.
    """
    lo, hi = _as_datetime(start), midnight(as_of)
    step_s = int(step.total_seconds())
    rows = df.filter((F.col(column) >= ntz(lo)) & (F.col(column) < ntz(hi)))
    index = F.floor(exact_seconds_between(column, ntz(lo)) / step_s)
    window_start = F.timestamp_add("SECOND", index * step_s, ntz(lo))
    window_end = F.least(F.timestamp_add("SECOND", (index + 1) * step_s, ntz(lo)), ntz(hi))
    return rows.withColumn("window_start", window_start).withColumn("window_end", window_end)


def window_calendar(spark, start, as_of, step: dt.timedelta = DAY) -> DataFrame:
    """Every window from ``start`` to midnight of ``as_of``, empty ones included."""
    lo, hi = _as_datetime(start), midnight(as_of)
    step_s = int(step.total_seconds())
    n = max(0, -(-int((hi - lo).total_seconds()) // step_s))
    idx = spark.range(n).withColumnRenamed("id", "_i")
    return idx.select(F.timestamp_add("SECOND", F.col("_i") * step_s, ntz(lo)).alias("window_start"),
                      F.least(F.timestamp_add("SECOND", (F.col("_i") + 1) * step_s, ntz(lo)),
                              ntz(hi)).alias("window_end"))


def id_chunks(df: DataFrame, key: str = "order_id", start: int = 0, step: int = 50000) -> DataFrame:
    """Rows with ``key >= start`` and their chunk ``(key - start) div step``."""
    offset = F.col(key) - F.lit(start)
    chunk = ((offset - F.pmod(offset, F.lit(step))) / F.lit(step)).cast("bigint")
    return df.filter(F.col(key) >= start).withColumn("chunk", chunk)


def chunk_counts(df: DataFrame, key: str = "order_id", start: int = 0, step: int = 50000) -> DataFrame:
    """Rows read and rows passing the amount rule per non-empty chunk."""
    return (id_chunks(df.select(key, "amount"), key, start, step).groupBy("chunk")
            .agg(F.count(F.lit(1)).alias("rows_read"),
                 F.count_if(F.coalesce(meets_min_amount(), F.lit(False))).alias("rows_written")))


def first_empty_chunk(df: DataFrame, key: str = "order_id", start: int = 0,
                      step: int = 50000) -> DataFrame:
    """Where a loop over chunks that stops at the first empty one would stop.

    One row: the first empty chunk number, its first id, and the rows before
    it.  Found from the per-chunk counts alone: the first empty chunk is 0 if
    chunk 0 is empty, else the smallest ``c + 1`` over present chunks ``c``
    whose successor is absent (an anti join over chunk numbers).  The chunk
    list is as long as the key range divided by ``step``, not the row count.
    """
    spark = df.sparkSession
    # One row per non-empty chunk, used by several subqueries below: written to
    # the checkpoint folder once, so the key column is scanned once.
    checkpoint_root(spark)
    counts = chunk_counts(df, key, start, step).checkpoint()
    present = counts.select("chunk")
    candidates = (present.select((F.col("chunk") + 1).alias("chunk"))
                  .unionByName(spark.range(1).select(F.lit(0).cast("bigint").alias("chunk"))))
    first = candidates.join(present, "chunk", "left_anti").agg(F.min("chunk").alias("k"))
    k = first.select("k").scalar()
    before = counts.filter(F.col("chunk") < k).agg(F.sum("rows_read").alias("n"))
    return first.select(
        F.col("k").alias("first_empty_chunk"),
        (F.col("k") * step + start).cast("bigint").alias("first_missing_id"),
        F.coalesce(before.select("n").scalar(), F.lit(0)).cast("bigint").alias("rows_before"))


def chunks_before_gap(df: DataFrame, key: str = "order_id", start: int = 0,
                      step: int = 50000) -> DataFrame:
    """Rows of the chunks a stop-at-first-empty-chunk loop would load."""
    stop = first_empty_chunk(df, key, start, step).select("first_missing_id").scalar()
    return df.filter((F.col(key) >= start) & (F.col(key) < stop))


def above_watermark(df: DataFrame, target: DataFrame, key: str = "order_id",
                    inclusive: bool = False) -> DataFrame:
    """Rows above the target's highest key; all rows when the target is empty.

    ``inclusive=True`` keeps rows equal to the highest key, which loads the
    boundary row again.  The maximum is a scalar subquery run once.
    """
    hi = target.agg(F.max(key)).scalar()
    cmp = F.col(key) >= hi if inclusive else F.col(key) > hi
    return df.filter(hi.isNull() | cmp)


def hash_buckets(df: DataFrame, key: str = "order_id", n: int = 10) -> DataFrame:
    """Tag rows with bucket ``abs(key % n)``; a NULL key goes to bucket 0."""
    return df.withColumn("bucket", F.coalesce(F.abs(F.col(key) % n), F.lit(0)).cast("int"))
