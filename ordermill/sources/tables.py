"""Parquet tables addressed by folder and name.

A table named ``t`` in folder ``root`` lives at ``root/t.parquet`` (a file or a
folder of part files).  Reads are lazy; filters and column choices made later
reach the Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet under a declared schema and fail on any mismatch.

    The declared columns are selected in declared order; a column that is
    missing, or stored under another type, raises ``ValueError`` before any
    data is read.  Extra stored columns are left out.
    """
    stored = spark.read.parquet(path)
    problems = []
    for field in schema.fields:
        if field.name not in stored.columns:
            problems.append(f"missing column {field.name}")
        elif stored.schema[field.name].dataType != field.dataType:
            problems.append(f"{field.name} is {stored.schema[field.name].dataType.simpleString()}"
                            f", declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{path}: " + "; ".join(problems))
    return stored.select(*schema.fieldNames())


class LayeredTable:
    """A table read as one DataFrame over several Parquet locations, appended in one.

    ``base`` locations are read but never written (a snapshot someone else
    owns); appends go to ``own``, each into its own ``load_id`` partition, so
    the rows of one append are found by partition pruning, never by comparing
    whole tables.  Reading lists the locations that exist, so a table whose own
    folder is still empty reads as its base alone.
    """

    def __init__(self, spark: SparkSession, base: list[str], own: str):
        self.spark, self.base, self.own = spark, list(base), own

    def _stored(self, path: str) -> DataFrame | None:
        """The rows at ``path``; None if it does not exist or holds no file yet."""
        try:
            return self.spark.read.parquet(path)
        except Exception as err:
            if any(x in str(err) for x in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
                return None
            raise

    def own_rows(self) -> DataFrame | None:
        return self._stored(self.own)

    def read(self) -> DataFrame | None:
        """All rows; None if no location exists."""
        frames = [f for f in map(self._stored, self.base) if f is not None]
        own = self.own_rows()
        if own is not None:
            frames.append(own.drop("load_id"))
        out = None
        for f in frames:
            out = f if out is None else out.unionByName(f)
        return out

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the appended rows as stored."""
        load_id = uuid.uuid4().hex
        df.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id").parquet(self.own)
        # a declared schema: an append of no rows leaves no file to take it from
        stored = self.spark.read.schema(StructType([*df.schema.fields, StructField("load_id", StringType())])).parquet(self.own)
        return stored.filter(F.col("load_id") == load_id).drop("load_id")
