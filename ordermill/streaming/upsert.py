"""Keep a table current from a streaming aggregate's changed rows, by appending.

A streaming aggregation in ``update`` mode emits, per micro-batch, the full
current value of every group that changed.  Each batch is appended to a
change table with its batch id; the current table is the latest row per
group (highest batch id).  Nothing is rewritten or deleted, each batch costs
only its own rows, and replaying a batch after a restart appends rows equal to
the ones it already wrote, so the current table ends the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def append_changes(batch: DataFrame, batch_id: int, path: str, partition_col: str | None = None) -> None:
    """Append one micro-batch of changed groups, tagged with its batch id."""
    rows = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    writer = rows.write.mode("append")
    if partition_col:
        # Changed groups of one batch are few per partition value: hash them to
        # a fixed number of tasks so each value gets one file and the tasks
        # write their folders in parallel.
        tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer = rows.repartition(tasks, partition_col).write.mode("append").partitionBy(partition_col)
    writer.parquet(path)


def current_rows(spark: SparkSession, path: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """The latest appended row of each group (partial aggregate, then one shuffle by key).

    ``schema`` is that of the changes; a table to which only empty batches were
    appended cannot be read without it.
    """
    reader = spark.read if schema is None else spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType())]))
    log = reader.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def upsert_stream(changes: DataFrame, path: str, checkpoint: str, partition_col: str | None = None):
    """Start a stream appending each batch of changed groups to the change table at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, batch_id, path, partition_col)

    return (changes.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
