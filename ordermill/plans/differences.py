"""Orders whose rows differ between the source and the detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import checksums
from ordermill.operators.summary import to_detail
from ordermill.plans.sqltext import with_plain_amounts
from ordermill.session import new_run_folder
from ordermill.sources.tables import read_table


def compare_detail(expected: DataFrame, loaded: DataFrame, report: str, key: str = "order_id") -> DataFrame:
    """Per key with rows that have no equal partner in the other table: ``missing_rows`` and ``surplus_rows``.

    Checksums of key ranges tell first where the tables differ, and only those
    ranges are compared row by row.  The folder ``report`` gets one row per range
    that holds rows: ``range_lo`` and ``range_hi`` (its first key and the one
    after its last), the rows on both sides and ``agrees``.
    """
    spark = expected.sparkSession
    loaded = loaded.select(*expected.columns)
    width = checksums.WIDTH
    folder = f"{report}-checksums"
    checksums.checksum_leaves(expected, loaded, key).write.parquet(folder)
    leaves = spark.read.parquet(folder)
    keyed = F.col("node") != checksums.NO_KEY
    (leaves.select(F.when(keyed, F.col("node") * width).alias("range_lo"), F.when(keyed, (F.col("node") + 1) * width).alias("range_hi"),
                   F.col("left_rows").cast("bigint").alias("source_rows"), F.col("right_rows").cast("bigint").alias("detail_rows"),
                   (~checksums.differs()).alias("agrees")).write.parquet(report))
    nodes, cover = checksums.differing_ranges(leaves)
    found = checksums.unpaired_rows(*(checksums.in_ranges(df, key, nodes, cover) for df in (expected, loaded)))
    return found.groupBy(key).agg(F.sum(F.greatest("surplus", F.lit(0))).alias("missing_rows"),
                                  F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("surplus_rows"))


def source_detail_differences(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose detail rows differ from orders_ex in any column or in number, for repairs."""
    report = f"{new_run_folder(spark, 'differences')}/ranges"
    return compare_detail(to_detail(read_table(spark, root, "orders_ex")), read_table(spark, root, "detail_target"), report)


SOURCE_DETAIL_DIFFERENCES_SQL = with_plain_amounts("""
WITH expected AS (SELECT *, CAST(create_time AS DATE) AS create_date FROM orders_ex WHERE amount >= 10),
paired AS (
  SELECT order_id, sum(n) AS surplus FROM (
    SELECT *, 1 AS n FROM expected UNION ALL BY NAME SELECT *, -1 AS n FROM detail_target)
  GROUP BY order_id, user_mail, status, good_count, city, amount, create_time, update_time, sub_id, create_date)
SELECT order_id, CAST(sum(greatest(surplus, 0)) AS BIGINT) AS missing_rows, CAST(sum(greatest(-surplus, 0)) AS BIGINT) AS surplus_rows
FROM paired WHERE surplus != 0 GROUP BY order_id
""")
