"""Rows parted by a list of ids before they are joined with it.

A join shuffles all rows of both sides.  Where the rows hold long texts and the
list names few of them, a bitmap of the list's hashed ids keeps most texts out.
It takes two to four bytes for each id of the list, once in every executor, and
the texts stay in the JVM: no Python worker reads them only to drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots for each listed id, at least.  Of rows with other ids, at most one in so many passes as listed.
SLOTS = 16
#: Slots in one of the bitmaps that Spark builds.
BITMAP = 1 << 15


def parted(rows: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Those ``rows`` whose ``column`` may be in the same column of ``ids``, and those where it isn't for certain."""
    slots = max(BITMAP, 1 << (SLOTS * ids.count()).bit_length())
    slot = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(slots))
    # Spark counts the slots of a bitmap from 1
    bitmaps = (ids.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bitmap"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    place = F.bitmap_bit_position(slot + 1)
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (rows.withColumn("bitmap", F.bitmap_bucket_number(slot + 1)).join(F.broadcast(bitmaps), "bitmap", "left")
              .withColumn("listed", F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))))
    return marked.filter("listed").select(rows.columns), marked.filter("not listed").select(rows.columns)
