"""Load audits: rows read and rows kept per slice, empty slices included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import meets_min_amount
from ordermill.operators.extract import chunk_counts, day_windows, id_chunks, window_calendar, DAY
from ordermill.session import checkpoint_root


def _kept():
    return F.count_if(F.coalesce(meets_min_amount(), F.lit(False)))


def _with_written(counts: DataFrame, slices: DataFrame, by: str) -> DataFrame:
    """``counts`` with ``rows_written`` taken from the rows of ``slices``."""
    return counts.drop("rows_written").join(slices.groupBy(by).agg(F.count(F.lit(1)).alias("rows_written")), by, "left")


def audit_by_window(df: DataFrame, start, as_of, step=DAY, column: str = "create_time",
                    written: DataFrame | None = None) -> DataFrame:
    """Per window of a day backfill: rows read and rows written.

    ``written`` holds the rows that a load added; without it, every row passing
    the amount rule counts as written.
    """
    counts = (day_windows(df.select(column, "amount"), start, as_of, step, column)
              .groupBy("window_start")
              .agg(F.count(F.lit(1)).alias("rows_read"), _kept().alias("rows_written")))
    if written is not None:
        counts = _with_written(counts, day_windows(written.select(column), start, as_of, step, column), "window_start")
    calendar = window_calendar(df.sparkSession, start, as_of, step)
    return (calendar.join(counts, "window_start", "left")
            .select("window_start", "window_end",
                    F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                    F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written")))


def audit_by_chunk(df: DataFrame, key: str = "order_id", start: int = 0, step: int = 50000,
                   written: DataFrame | None = None) -> DataFrame:
    """Per id chunk up to the chunk of the highest key: rows read and written (see ``audit_by_window``).

    Only the highest chunk number reaches the driver; ``spark.range`` then
    generates the chunk list across partitions, so a wide key range is not
    built in one task.
    """
    checkpoint_root(df.sparkSession)
    counts = chunk_counts(df, key, start, step).checkpoint()
    top = counts.agg(F.max("chunk")).first()[0]
    if written is not None:
        counts = _with_written(counts, id_chunks(written.select(key), key, start, step), "chunk")
    calendar = df.sparkSession.range(0 if top is None else top + 1).withColumnRenamed("id", "chunk")
    return (calendar.join(counts, "chunk", "left")
            .select("chunk", (F.col("chunk") * step + start).cast("bigint").alias("chunk_lo"),
                    F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                    F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written")))
