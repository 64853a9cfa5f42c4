"""Jobs over the change table of the current-order stream: status history and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.session import new_run_folder
from ordermill.sources.tables import read_table

ORDER = ["user_mail", "creator_id"]


def status_periods(changes: DataFrame) -> DataFrame:
    """One row per order and period in one status, with ``valid_from`` and ``valid_to`` (NULL while it lasts).

    Of several changes at one instant the one of the latest batch counts, then
    the greatest status.
    """
    moments = changes.groupBy(*ORDER, "update_time").agg(F.max(F.struct("batch_id", "status")).alias("last"))
    by_time = Window.partitionBy(*ORDER).orderBy("valid_from")
    steps = moments.select(*ORDER, F.col("last.status").alias("status"), F.col("update_time").alias("valid_from"))
    begins = steps.withColumn("before", F.lag("status").over(by_time)).filter(~F.col("status").eqNullSafe(F.col("before")))
    return begins.select(*ORDER, "status", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """When every order entered and left each status, so that any past day can be reported."""
    return status_periods(read_table(spark, root, "order_changes"))


ORDER_STATUS_HISTORY_SQL = """
WITH moments AS (
  SELECT user_mail, creator_id, update_time, status,
         row_number() OVER (PARTITION BY user_mail, creator_id, update_time ORDER BY batch_id DESC, status DESC) AS rn
  FROM order_changes),
steps AS (
  SELECT *, lag(status) OVER (PARTITION BY user_mail, creator_id ORDER BY update_time) AS before FROM moments WHERE rn = 1)
SELECT user_mail, creator_id, status, update_time AS valid_from,
       lead(update_time) OVER (PARTITION BY user_mail, creator_id ORDER BY update_time) AS valid_to
FROM steps WHERE before IS NULL OR before <> status
"""


def compact_changes(changes: DataFrame, path: str) -> DataFrame:
    """Write the current row of every order to ``path`` and return them.

    Current is the latest ``update_time``, then the latest batch; rows that tie
    beyond that are ranked by their other columns, so reruns agree.
    """
    order = ["update_time", "batch_id"]
    rest = [c for c in changes.columns if c not in (*ORDER, *order)]
    current = changes.groupBy(*ORDER).agg(F.max(F.struct(*order, *rest)).alias("row")).select(*ORDER, "row.*")
    current.select(*changes.columns).write.parquet(path)
    return changes.sparkSession.read.schema(changes.schema).parquet(path)


def superseded_by_batch(changes: DataFrame, current: DataFrame) -> DataFrame:
    """Per batch: its rows, those whose order is current in a later batch, and those that compaction drops."""
    counts = changes.groupBy(*ORDER, "batch_id").agg(F.count(F.lit(1)).alias("n"))
    held = counts.join(current.select(*ORDER, F.col("batch_id").alias("current_batch")), ORDER)
    kept = (F.col("current_batch") == F.col("batch_id")).cast("int")
    return held.groupBy("batch_id").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("current_batch") > F.col("batch_id"), F.col("n")).otherwise(0)).alias("superseded_rows"),
        F.sum(F.col("n") - kept).alias("dropped_rows"))


def change_table_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact the change table to one row per order, and report what each batch loses by it."""
    changes = read_table(spark, root, "order_changes")
    return superseded_by_batch(changes, compact_changes(changes, new_run_folder(spark, "compacted-changes")))


CHANGE_TABLE_COMPACTION_SQL = """
WITH ranked AS (
  SELECT batch_id, first_value(batch_id) OVER latest AS current_batch, row_number() OVER latest AS rn FROM order_changes
  WINDOW latest AS (PARTITION BY user_mail, creator_id ORDER BY update_time DESC, batch_id DESC))
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE current_batch > batch_id) AS superseded_rows,
       count(*) FILTER (WHERE rn > 1) AS dropped_rows
FROM ranked GROUP BY batch_id
"""
