"""Sets of id ranges: which ids a list of half-open ranges leaves open, and which rows lie in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that begin within so many ids of each other are swept in one task.
SWEEP = 1 << 24


def open_ranges(covered: DataFrame, lo: int, hi: int) -> DataFrame:
    """The unbroken stretches ``[range_lo, range_hi)`` of ``[lo, hi)`` that no row of ``covered`` holds.

    ``covered`` has ``lo`` and ``hi``, the end itself excluded; its ranges may
    overlap, adjoin, repeat or be empty.  A sweep over their beginnings keeps the
    highest end so far: where the next range begins above it, ids are open.  The
    sweep runs in blocks of ids, each told the highest end before it.
    """
    spark = covered.sparkSession
    ends = spark.createDataFrame([(lo, lo), (hi, hi)], "lo long, hi long")  # the limits, as empty ranges
    inside = covered.select(F.greatest("lo", F.lit(lo)).cast("bigint").alias("lo"), F.least("hi", F.lit(hi)).cast("bigint").alias("hi"))
    swept = inside.filter("lo < hi").union(ends).withColumn("block", F.floor((F.col("lo") - lo) / SWEEP))
    order = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = swept.groupBy("block").agg(F.max("hi").alias("top")).select("block", F.max("top").over(order).alias("before"))  # one row a block
    within = Window.partitionBy("block").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    reached = swept.join(blocks, "block").withColumn("reached", F.greatest(F.max("hi").over(within), "before"))
    return reached.filter("reached < lo").select(F.col("reached").alias("range_lo"), F.col("lo").alias("range_hi"))


def cell_of(key: str, width: int) -> Column:
    return F.floor(F.col(key) / width)


def with_range(df: DataFrame, ranges: DataFrame, key: str, width: int) -> DataFrame:
    """The rows whose key lies in one of the disjoint ``ranges``, with its ``range_lo``.

    Rows meet the ranges that touch their block of ``width`` ids, not all ranges.
    """
    cells = ranges.select("range_lo", "range_hi", F.explode(F.sequence(cell_of("range_lo", width), F.floor((F.col("range_hi") - 1) / width))).alias("cell"))
    rows = df.withColumn("cell", cell_of(key, width))
    return (rows.join(cells, "cell").filter((F.col(key) >= F.col("range_lo")) & (F.col(key) < F.col("range_hi")))
            .select(*df.columns, "range_lo"))
