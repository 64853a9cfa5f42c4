"""Detail files split by day and, within a day, by city and order id at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ordermill.operators.summary import to_detail
from ordermill.session import new_run_folder
from ordermill.sources.tables import read_table

#: Rows that a file should hold.
FILE_ROWS = 1_000_000
#: A day with this many rows or more is cut into at least this many bands of cities.
LARGE_DAY, BANDS = 10_000, 5


def with_tile(detail: DataFrame) -> DataFrame:
    """Add ``tile``, the file of its day that each row belongs to.

    A day is cut into bands of neighbouring cities with about equal rows, and
    each band into parts by order id, in proportion to its rows.  With b bands
    a city is in about 1/b of the files, and so is an order.  A city is never cut
    by a band; one with very many rows only has more parts.
    """
    cities = detail.groupBy("create_date", "city").agg(F.count("*").alias("n"))
    day, so_far = Window.partitionBy("create_date"), Window.partitionBy("create_date").orderBy("city")
    rows = F.sum("n").over(day)
    bands = F.when(rows < LARGE_DAY, 1).otherwise(F.greatest(F.lit(BANDS), F.ceil(F.sqrt(rows / FILE_ROWS))))
    placed = (cities.withColumn("bands", bands).withColumn("day_rows", rows)
              .withColumn("band", F.floor((F.sum("n").over(so_far) - F.col("n") / 2) * F.col("bands") / F.col("day_rows")).cast("int")))
    in_band = detail.join(placed.select("create_date", F.col("city").alias("_city"), "band", "bands", "day_rows"),
                          (detail["create_date"] == placed["create_date"]) & F.col("city").eqNullSafe(F.col("_city"))).drop(placed["create_date"])
    quantiles = F.percentile_approx("order_id", [i / 1000 for i in range(1, 1000)], 10000)
    borders = (in_band.groupBy("create_date", "band").agg(quantiles.alias("q"), F.count("*").alias("n"), F.first("bands").alias("bands"), F.first("day_rows").alias("day_rows"))
               .withColumn("parts", F.least(F.lit(1000), F.greatest(F.lit(1), F.round(F.col("n") * F.col("bands") ** 2 / F.col("day_rows")))).cast("int"))
               .select("create_date", "band", F.expr("transform(sequence(1, parts), i -> if(i < parts, q[cast(i * 1000 / parts as int) - 1], null))").alias("borders")))
    part = F.size(F.filter("borders", lambda border: border <= F.col("order_id")))
    return (in_band.drop("bands", "day_rows").join(borders, ["create_date", "band"])
            .withColumn("tile", (F.col("band") * 1000 + part).cast("int")).select(*detail.columns, "tile"))


def write_clustered(detail: DataFrame, path: str) -> None:
    """Write the rows split by ``create_date`` and ``tile``, one file for each, sorted by city and order id."""
    (with_tile(detail).repartition("create_date", "tile").sortWithinPartitions("create_date", "tile", "city", "order_id")
     .write.partitionBy("create_date", "tile").parquet(path))


def clustered_detail_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the detail rows of shop_orders clustered by city and order; the bounds of every file."""
    path = f"{new_run_folder(spark, 'clustered')}/order_dwd"
    detail = to_detail(read_table(spark, root, "shop_orders"))
    write_clustered(detail, path)
    schema = StructType([*detail.schema.fields, StructField("tile", IntegerType())])
    files = (spark.read.schema(schema).parquet(path).groupBy("create_date", F.col("_metadata.file_path").alias("file"))
             .agg(F.count("*").alias("rows"), F.min("order_id").alias("id_lo"), F.max("order_id").alias("id_hi"),
                  F.min("city").alias("city_lo"), F.max("city").alias("city_hi")))
    number = F.row_number().over(Window.partitionBy("create_date").orderBy("file"))
    return files.select("create_date", number.alias("file_no"), "rows", "id_lo", "id_hi", "city_lo", "city_hi")
