"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint of 64 bits is cut into two halves.  If two fingerprints differ in
at most two bits, one half differs in at most one, so the two agree on that half
once the differing bit is deleted.  Every half is therefore indexed whole and with
each of its bits deleted, an equality join brings candidates together, and a bit
count verifies them.

Where very many fingerprints share a half, as those of a large group of near
copies do, comparing all of them would grow with the square of the group.  Their
links come from the whole fingerprint instead: each is listed under itself and
under the 64 values that differ from it in one bit.  Two fingerprints meet under
some value exactly if they differ in at most two bits, and at most 65 fingerprints
meet under any value, all of them linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrow_text import pieces
from ordermill.llm.components import components
from ordermill.llm.stored import stored

SHINGLE = 3
SEED = 42
#: Fingerprints that share a half are compared with each other up to this number.
BUCKET = 64


def shingle_hashes(text: str | None, k: int = SHINGLE) -> np.ndarray:
    """XXH64 of every ``k`` words in a row; of all words if there are fewer."""
    words = (text or "").encode().lower().split()
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - k + 1)] if len(words) else ends
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends[min(k, len(words)) - 1:].tolist())),
                       np.uint64, len(starts))


def _majority(hashes: np.ndarray) -> int:
    """The 64-bit value, signed, whose bits are those set in over half of ``hashes``."""
    counts = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        part = hashes[lo:lo + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, k: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every row; texts without words have fingerprint 0."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = [_majority(shingle_hashes(text.as_py(), k)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(sign, "doc_id long, fingerprint long")


def half_variants(prints: DataFrame) -> DataFrame:
    """Both halves of every fingerprint, whole and with each bit deleted: ``key``, ``whole`` and ``deleted``, the bit's value."""
    bit = "cast(v % 33 - 1 as int)"  # -1 deletes nothing: the shift then gives a bit that no half has
    return (prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(65))).alias("v"))
            .withColumn("half", F.expr("shiftrightunsigned(fingerprint, cast(32 * (v div 33) as int)) & 4294967295"))
            .select("fingerprint", F.expr(f"(half & ~shiftleft(1L, {bit})) | shiftleft(cast(v as long), 32)").alias("key"),
                    F.expr("v % 33 = 0").alias("whole"), F.expr(f"(half & shiftleft(1L, {bit})) != 0").alias("deleted")))


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all that differ in at most two bits.

    Fingerprints in small groups are linked pair by pair; those that share a
    half with very many others are linked to the smallest of each meeting.
    """
    variants = half_variants(prints)
    sizes = stored(variants.groupBy("key").agg(F.count("*").alias("n"), F.min("deleted").alias("lo"), F.max("deleted").alias("hi"), F.first("whole").alias("w"))
                   .filter("n > 1 and (w or lo != hi)").select("key", "n"), "sizes")
    members = stored(variants.join(sizes, "key"), "members")
    small = members.filter(F.col("n") <= BUCKET)
    a, b = (small.select("key", "whole", F.col("fingerprint").alias(name), F.col("deleted").alias(f"{name}_deleted")) for name in "ab")
    close = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2) & (F.col("a") < F.col("b"))
    pairs = (a.join(b.drop("whole"), "key").filter(close & (F.col("whole") | (F.col("a_deleted") != F.col("b_deleted"))))
             .select("a", "b"))
    crowded = members.filter(F.col("n") > BUCKET).select("fingerprint").distinct()
    meetings = (crowded.select("fingerprint", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("v"))
                .groupBy(F.expr("fingerprint ^ if(v < 0, 0L, shiftleft(1L, v))").alias("near"))
                .agg(F.collect_list("fingerprint").alias("all")).filter(F.size("all") > 1))
    return pairs.union(meetings.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).filter("a != b"))


def simhash_components(docs: DataFrame, k: int = SHINGLE) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are lower-cased (A-Z only) and cut at white space.  A bit of the
    fingerprint is 1 if it is set in over half the hashes of all ``k`` words in a
    row, repeats included; a shorter text has one hash, one without words the
    fingerprint 0.  Fingerprints that differ in at most two bits are linked, and
    ``component_id`` is the smallest doc_id that links lead to.  Null, empty and
    blank texts thus fall together.  A row without doc_id takes part, and gets a
    null component only if no linked row has an id.

    ``docs`` needs doc_id and text; other columns are ignored.
    """
    signed = stored(fingerprints(docs, k), "fingerprints")
    prints = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints")
    linked = components(near_links(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    rooted = stored(prints.join(linked, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    # stored, so that the joins below can split a fingerprint or component with very many rows
    least = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "least")
    found = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "found")
    return signed.join(found, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
