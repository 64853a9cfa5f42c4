"""Fingerprints that survive edits: winnowed hashes of byte runs.

Every ``GRAM`` bytes in a row are hashed.  Of each ``WINDOW`` hashes in a row
the smallest is kept, the rightmost one on a tie, with its position.  Two texts
that share ``GRAM + WINDOW - 1`` bytes therefore share a kept hash (Schleimer,
Wilkerson and Aiken, 2003).  A text too short for that keeps its smallest hash.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.arrow_text import _BYTE_VALUES, buffer_of, pieces, powers

GRAM, WINDOW = 12, 12


def winnow(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) of all texts in order, their byte positions, and where those of each text begin."""
    data, offsets = buffer_of(texts)
    n, lengths = len(data), np.diff(offsets)
    if not n:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(lengths) + 1, np.int64)
    up, down = powers(n + 1)
    sums = np.zeros(n + GRAM + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:n + 1])
    ends = np.arange(GRAM, n + GRAM)
    short = np.flatnonzero((lengths > 0) & (lengths < GRAM))
    ends[offsets[:-1][short]] = offsets[1:][short]
    np.minimum(ends, n, out=ends)
    keys = ((sums[ends] - sums[:n]) * down[:n]) * np.uint64(0xD6E8FEB86659FD93)
    # hash above, distance to the end below: the smallest key is the rightmost of the smallest hashes
    keys = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, 0, -1, dtype=np.uint64)
    least, width = keys, 1
    while 2 * width <= WINDOW:
        least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
        width *= 2
    rest = WINDOW - width
    least = np.minimum(least[:len(least) - rest], least[rest:]) if len(least) > rest else least[:0]
    grams = np.where(lengths >= GRAM, lengths - GRAM + 1, np.minimum(lengths, 1))
    full = grams >= WINDOW
    windows = np.where(full, grams - WINDOW + 1, np.minimum(grams, 1))
    begins = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(begins[-1]) + np.repeat(offsets[:-1] - begins[:-1], windows)
    kept = np.empty(len(at), np.uint64)
    whole = np.repeat(full, windows)
    kept[whole] = least[at[whole]]
    for d in np.flatnonzero(~full & (grams > 0)):
        kept[begins[d]] = keys[offsets[d]:offsets[d] + grams[d]].min()
    new = np.ones(len(kept), bool)
    np.not_equal(kept[1:], kept[:-1], out=new[1:])
    kept, first = kept[new], np.concatenate([[0], np.cumsum(new)])[begins]
    places = n - (kept & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return (kept >> np.uint64(32)).astype(np.uint32), places - np.repeat(offsets[:-1], np.diff(first)), first


def fingerprint_text(hashes: np.ndarray, places: np.ndarray) -> str:
    """Base64 of all hashes as little-endian 32-bit integers, then one byte for each: how far it is behind the one before.

    Kept hashes are never more than ``WINDOW`` apart, so a byte holds the distance.
    """
    return base64.b64encode(hashes.astype("<u4").tobytes() + np.diff(places, prepend=0).astype(np.uint8).tobytes()).decode()


def read_fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and byte positions of a fingerprint."""
    data = base64.b64decode(text)
    n = len(data) // 5
    return np.frombuffer(data, "<u4", n), np.cumsum(np.frombuffer(data, np.uint8, offset=4 * n), dtype=np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets of sorted distinct hashes; two empty ones are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return common / (len(a) + len(b) - common)


def with_neighbour(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) dealt out in ranges of doc_id, each sorted and followed by the first row of the next.

    Columns: ``part``, ``extra`` (1 for the row that follows), doc_id, text.
    The last range is followed by the first row of all.  Only one range border
    per task is known to the driver.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("double").alias("at"))
    borders = sorted(set(ids.approxQuantile("at", [i / parts for i in range(1, parts)], 0.25 / parts)))
    cut = Bucketizer(splits=[-float("inf"), *borders, float("inf")], inputCol="at", outputCol="part") if borders else None
    rows = docs.withColumn("at", F.col("doc_id").cast("double"))
    rows = cut.transform(rows) if cut else rows.withColumn("part", F.lit(0.0))
    firsts = rows.groupBy("part").agg(F.min("doc_id").alias("doc_id"))
    before = Window.orderBy("part")
    firsts = firsts.select("doc_id", F.coalesce(F.lag("part").over(before), F.max("part").over(before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("also"))
    rows = rows.join(F.broadcast(firsts), "doc_id", "left")  # one row per range
    here, there = (F.struct(F.col(c).alias("part"), F.lit(x).alias("extra")) for c, x in (("part", 0), ("also", 1)))
    return (rows.withColumn("to", F.explode(F.when(F.col("also").isNull(), F.array(here)).otherwise(F.array(here, there))))
            .select("to.part", "to.extra", "doc_id", "text").repartition(parts, "part").sortWithinPartitions("part", "extra", "doc_id", "text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and tell how alike they are.

    The edit replaces the last quarter of the text's characters by the first
    ones of the next document in order of doc_id; the last document takes the
    first one's.  Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, and kept_chars, the characters that
    both texts start with.

    A null text counts as empty.  Empty texts have an empty fingerprint and are
    alike.  Rows with the same doc_id follow each other by text.  Columns other
    than doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def compare(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        edited, keeps = [], []
        for text, after in zip(texts, texts[1:]):
            cut = len(text) // 4
            edited.append(text[:len(text) - cut] + after[:cut])
            keeps.append(len(text) - cut)
        hashes, places, first = winnow(pa.array(texts + edited, pa.large_string()))
        sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        prints = [fingerprint_text(hashes[a:b], places[a:b]) for a, b in zip(first[:-1], first[1:])]
        n = len(edited)
        return pa.RecordBatch.from_arrays([
            pa.array(ids[:n], pa.int64()), pa.array([len(t) for t in texts[:n]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(prints[:n], pa.string()), pa.array(prints[n + 1:], pa.string()),
            pa.array([likeness(a, b) for a, b in zip(sets, sets[n + 1:])]), pa.array([likeness(a, b) for a, b in zip(sets[:n], sets[1:])]),
            pa.array(keeps, pa.int64())], names=columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[str] = []
        part, closed = None, False
        for batch in pieces(batches, "text", 1 << 20):
            for where, extra, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if where != part:
                    ids, texts, part, closed = [], [], where, False
                if closed:
                    continue
                ids.append(doc_id)
                texts.append(text)
                if extra:
                    yield compare(ids, texts)
                    closed = True
            if not closed and len(texts) > 1:
                yield compare(ids, texts)
                ids, texts = ids[-1:], texts[-1:]

    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "kept_chars"]
    return with_neighbour(docs).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
                                                " near_edited double, near_next double, kept_chars long")
