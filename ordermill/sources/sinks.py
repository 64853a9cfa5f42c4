"""Sinks a load writes to: Parquet folders, catalog tables and JDBC tables.

Every sink can append a DataFrame, read itself back, and append only the rows
it lacks.  The last compares whole rows and counts repeats, so a retry after a
partly committed write, or a rerun after new versions arrived, leaves each
source row once in each sink.
Sinks only ever add files; replacing a table is done by publishing a new
version (see ``ordermill.plans.warehouse.publish_version``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.session import new_run_folder


def _range(df: DataFrame, key: str, lo, hi) -> DataFrame:
    cond = F.col(key) <= F.lit(hi)
    if lo is not None:
        cond = cond & (F.col(key) > F.lit(lo))
    return df.filter(cond)


def _differing(df: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """The rows of both whose number of equal rows in ``df`` is above that in ``held``; None if there are none.

    Rows are counted by a 128-bit hash, so that only these are shuffled whole.
    """
    def hashed(rows: DataFrame) -> DataFrame:
        # a hash passes over nulls, so it also takes in which columns are null
        values = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
        return rows.withColumns({"_h": F.xxhash64(*values), "_g": F.xxhash64(F.lit(1), *values)})

    df, held = hashed(df), hashed(held)
    counts = df.select("_h", "_g", F.lit(1).alias("n")).union(held.select("_h", "_g", F.lit(-1).alias("n")))
    path = new_run_folder(df.sparkSession, "differing-rows")
    counts.groupBy("_h", "_g").agg(F.sum("n").alias("n")).filter("n > 0").select("_h", "_g").write.parquet(path)
    more = df.sparkSession.read.schema("_h long, _g long").parquet(path)
    if more.isEmpty():
        return None
    return tuple(rows.join(more, ["_h", "_g"], "left_semi").drop("_h", "_g") for rows in (df, held))


class Sink:
    """What all sinks share, given their ``read`` and ``append``."""

    def keys_in_range(self, spark: SparkSession, key: str, lo, hi) -> DataFrame | None:
        held = self.read(spark)
        return None if held is None else _range(held, key, lo, hi).select(key).distinct()

    def append_missing(self, df: DataFrame, condition) -> DataFrame:
        """Append the rows of ``df`` that are not among the sink's rows meeting ``condition``, and return them.

        Rows are equal if all columns are, NULL and NaN included; of a row that
        ``df`` holds three times and the sink once, two are added.  Where the
        sink has no row in the range, ``df`` itself is appended and returned
        without a comparison.
        """
        spark = df.sparkSession
        held = self.read(spark)
        if held is not None:
            held = held.filter(condition)
        if held is None or held.isEmpty():
            self.append(df)
            return df
        same = [(F.col(f.name) if f.name in held.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in df.schema]
        differing = _differing(df, held.select(*same))
        if differing is None:
            return df.limit(0)
        path = new_run_folder(spark, "missing-rows")
        differing[0].exceptAll(differing[1]).write.parquet(path)
        rows = spark.read.schema(df.schema).parquet(path)
        self.append(rows)
        return rows


@dataclass
class ParquetSink(Sink):
    """A Parquet folder, optionally split into one sub-folder per value of ``partition_by``.

    ``rebalance_by`` asks adaptive execution for evenly sized output files per
    partition value instead of one small file per task and day.
    """

    path: str
    partition_by: tuple[str, ...] = ()
    name: str = "parquet"

    def append(self, df: DataFrame) -> None:
        writer = self._shaped(df).write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path)

    def _shaped(self, df: DataFrame) -> DataFrame:
        if self.partition_by:
            return df.hint("rebalance", *self.partition_by)
        return df

    def read(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            return None


def add_new_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    """Give catalog table ``table`` the columns of ``schema`` that it lacks; its older rows hold NULL there."""
    known = {c.lower() for c in spark.table(table).columns}
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")


@dataclass
class CatalogSink(Sink):
    """A table found by its catalog name, created on the first append.

    Columns that the rows have and the table lacks are added to the table;
    those that only the table has are NULL in the new rows.
    """

    table: str
    partition_by: tuple[str, ...] = ()
    name: str = "catalog"

    def append(self, df: DataFrame) -> None:
        spark = df.sparkSession
        if spark.catalog.tableExists(self.table):
            add_new_columns(spark, self.table, df.schema)
            held = {c.lower() for c in df.columns}
            df.select(*[F.col(f.name) if f.name.lower() in held else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in spark.table(self.table).schema]).write.insertInto(self.table)
        else:
            writer = df.write.mode("append").format("parquet")
            if self.partition_by:
                writer = writer.partitionBy(*self.partition_by)
            writer.saveAsTable(self.table)

    def read(self, spark: SparkSession) -> DataFrame | None:
        return spark.table(self.table) if spark.catalog.tableExists(self.table) else None


@dataclass
class JdbcSink(Sink):
    """A database table written and read through Spark's JDBC data source.

    ``column_types`` sets the created table's column types (for example wide
    ``VARCHAR`` instead of a database's default ``CLOB``).  ``text_columns``
    are stored as text and cast back on read, for values such as NaN that
    the database's numeric types cannot hold.  Writes use ``batchsize`` row
    batches and at most ``num_partitions`` concurrent connections.
    """

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    column_types: str | None = None
    text_columns: dict[str, str] = field(default_factory=dict)
    batchsize: int = 10000
    num_partitions: int = 8
    name: str = "jdbc"

    def _options(self) -> dict:
        return {"url": self.url, **self.properties}

    def append(self, df: DataFrame) -> None:
        out = df
        for c in self.text_columns:
            out = out.withColumn(c, F.col(c).cast("string"))
        writer = (out.write.format("jdbc").options(**self._options()).option("dbtable", self.table)
                  .option("batchsize", self.batchsize).option("numPartitions", self.num_partitions)
                  .mode("append"))
        if self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types)
        writer.save()

    def read(self, spark: SparkSession, query: str | None = None) -> DataFrame | None:
        reader = (spark.read.format("jdbc").options(**self._options())
                  .option("preferTimestampNTZ", "true"))
        reader = reader.option("query", query) if query else reader.option("dbtable", self.table)
        try:
            df = reader.load()
        except Exception as err:
            if "does not exist" in str(err) or "not found" in str(err).lower():
                return None
            raise
        for c, t in self.text_columns.items():
            if c in df.columns:
                df = df.withColumn(c, F.col(c).cast(t))
        return df
