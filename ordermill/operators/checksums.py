"""Find the key ranges in which two tables differ, by a tree of checksums.

A checksum sums up the rows of a key range, whatever their order, and counts
repeats.  Ranges of ``WIDTH`` keys are the leaves of a tree in which every node
sums up 16 below it.  Two tables are compared from the top down: only nodes below
one that differs are looked at, so equal parts of the tables cost next to nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import new_run_folder

WIDTH = 1024
#: Children of a node, as a power of two.
FAN_OUT = 4
#: Ranges that are given to the scan as a filter.
PUSHED = 64
#: The range of rows without a key.
NO_KEY = -(1 << 62)
_SIDES = ("left", "right")
_SUMS = [f"{side}_{what}" for side in _SIDES for what in ("rows", "sum_a", "sum_b")]


def range_of(key: str, width: int = WIDTH) -> Column:
    return F.coalesce(F.floor(F.col(key) / F.lit(width)), F.lit(NO_KEY)).cast("bigint")


def row_hashes(columns: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row; equal rows have equal ones, NULL and NaN included.

    The hash passes over NULLs, so where they stand is hashed as well.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)") for seed in (1, 2)]


def checksum_leaves(left: DataFrame, right: DataFrame, key: str, width: int = WIDTH) -> DataFrame:
    """``node`` and the row count and checksums of both tables for every range that holds rows.

    Both tables must have the same columns.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        one, two = row_hashes(df.columns)
        measures = {f"{name}_rows": F.lit(1).cast("decimal(38,0)"), f"{name}_sum_a": one, f"{name}_sum_b": two}
        return df.select(range_of(key, width).alias("node"), *[measures.get(c, F.lit(0).cast("decimal(38,0)")).alias(c) for c in _SUMS])

    return _summed(side(left, "left").union(side(right.select(*left.columns), "right")), F.col("node"))


def _summed(nodes: DataFrame, node: Column) -> DataFrame:
    return nodes.groupBy(node.alias("node")).agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in _SUMS])


def differs() -> Column:
    """True for a node whose checksums aren't the same in both tables."""
    return reduce(lambda a, b: a | b, [F.col(f"left_{what}") != F.col(f"right_{what}") for what in ("rows", "sum_a", "sum_b")])


def _kept(df: DataFrame, label: str) -> DataFrame:
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def differing_ranges(leaves: DataFrame) -> tuple[DataFrame, list[tuple[int, int]]]:
    """The leaves that differ (``node``), and up to ``PUSHED`` ranges (first node, last node) that hold them all."""
    levels = [leaves]
    while levels[-1].limit(PUSHED + 1).count() > PUSHED:
        levels.append(_kept(_summed(levels[-1], F.shiftright("node", FAN_OUT)), "checksums"))
    found, cover = None, []
    for height in range(len(levels) - 1, -1, -1):
        level = levels[height]
        if found is not None:
            below = found.select(F.col("node").alias("parent"))
            level = level.join(below, F.shiftright("node", FAN_OUT) == F.col("parent"), "left_semi")
        found = _kept(level.filter(differs()).select("node"), "differing")
        some = [r.node for r in found.limit(PUSHED + 1).collect()]
        if len(some) <= PUSHED:  # the lowest level with few enough nodes gives the closest cover
            cover = sorted((node << FAN_OUT * height, (node + 1 << FAN_OUT * height) - 1) for node in some)
    return found, cover


def in_ranges(df: DataFrame, key: str, nodes: DataFrame, cover: list[tuple[int, int]], width: int = WIDTH) -> DataFrame:
    """The rows of ``df`` in the ranges ``nodes``; ``cover`` lets the scan skip what lies outside."""
    if not cover:
        return df.limit(0)
    near = [F.col(key).isNull() if hi * width < -(1 << 63) else F.col(key).between(lo * width, (hi + 1) * width - 1) for lo, hi in cover]
    return df.filter(reduce(lambda a, b: a | b, near)).join(nodes, range_of(key, width) == F.col("node"), "left_semi")


def unpaired_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other, with ``surplus``: positive for ``left``, negative for ``right``."""
    both = left.withColumn("surplus", F.lit(1)).union(right.select(*left.columns).withColumn("surplus", F.lit(-1)))
    return both.groupBy(*left.columns).agg(F.sum("surplus").alias("surplus")).filter("surplus != 0")
