"""Token ids in directly addressable files.

An id is cut into chunks of eight bits.  The first level holds the lowest chunk
of every id, and a bitmap tells which ids go on; the second level holds the next
chunk of those alone, and so on.  A directory of ranks, one count for every
``RANK_STEP`` bits, leads from a position on one level to the position on the
next, so any token is read in a few steps, without decoding others.

A file set is a Parquet folder.  Each row is one segment: the documents it
holds, in order, and the levels of their ids.  Spark's committer publishes the
folder, so a lost executor leaves no half-written file behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.arrow_text import Words, buffer_of, pieces
from ordermill.session import new_run_folder

RANK_STEP = 512
#: Text per segment, about half a million tokens.
SEGMENT_BYTES = 1 << 20
#: Distinct words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 2_000_000

SEGMENTS = ("shard int, segment int, tokens long, doc_ids array<bigint>, lengths array<int>,"
            " levels array<binary>, bitmaps array<binary>, ranks array<binary>")


# ---- directly addressable codes

def encode_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, continuation bitmaps and rank directories of ``ids`` (below 2^32)."""
    rest = np.asarray(ids, np.uint32)
    levels, bitmaps, ranks = [], [], []
    while True:
        levels.append((rest & 255).astype(np.uint8).tobytes())
        more = rest > 255
        if not more.any():
            return levels, bitmaps, ranks
        bits = np.packbits(more, bitorder="little")
        steps = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64)
        bitmaps.append(bits.tobytes())
        ranks.append(np.concatenate([[0], np.cumsum(steps)[:-1]]).astype("<u4").tobytes())
        rest = rest[more] >> 8


def decode_levels(levels: list[bytes], bitmaps: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    out = np.zeros(0, np.uint32)
    for k in range(len(levels) - 1, -1, -1):
        here = np.frombuffer(levels[k], np.uint8).astype(np.uint32)
        if k < len(levels) - 1:
            more = np.unpackbits(np.frombuffer(bitmaps[k], np.uint8), count=len(here), bitorder="little").astype(bool)
            here[more] |= out << 8
        out = here
    return out


def token_at(levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes], position: int) -> int:
    """One id of a segment, read without decoding the others."""
    value = 0
    for k, level in enumerate(levels):
        value |= level[position] << (8 * k)
        if k == len(bitmaps) or not bitmaps[k][position >> 3] >> (position & 7) & 1:
            break
        step = position // RANK_STEP
        bits = np.frombuffer(bitmaps[k], np.uint8)[step * RANK_STEP // 8:(position >> 3) + 1]
        before = np.unpackbits(bits, bitorder="little")[:position - step * RANK_STEP].sum()
        position = int(np.frombuffer(ranks[k], "<u4", 1, step * 4)[0]) + int(before)
    return value


# ---- tokenizer

_GAP, _LETTER, _OTHER = np.zeros((3, 256), bool)
_GAP[[*range(9, 14), 32]] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_OTHER[[*range(33, 65), *range(91, 97), *range(123, 127)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

class WordEncoder:
    """Ids of whole texts from a tokenizer that drops white space and never joins across it.

    Each distinct word goes through the tokenizer once and its ids are
    remembered.  A letter followed by a symbol or digit ends a token too, so
    words are cut there.  Texts with a special token's brackets are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.lower = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.keys, self.begins, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: Words, which: np.ndarray, keys: np.ndarray) -> None:
        if len(self.keys) + len(keys) > KNOWN_WORDS:
            self.forget()
        raw = words.data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(words.start[which].tolist(), words.end[which].tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        begins = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, counts.sum())])
        order = np.argsort(keys := np.concatenate([self.keys, keys]), kind="stable")
        self.keys = keys[order]
        self.begins = np.concatenate([self.begins, begins])[order]
        self.counts = np.concatenate([self.counts, counts])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of ids of each text."""
        whole = pc.fill_null(pc.match_substring(texts, "<|"), False).to_numpy(zero_copy_only=False)
        data, offsets = buffer_of(texts)
        if self.lower:
            data = _LOWER[data]
        n = len(data)
        space, change = _GAP[data], np.zeros(n + 1, bool)
        change[1:n] = (space[1:] != space[:-1]) | (_LETTER[data[:-1]] & _OTHER[data[1:]])
        change[offsets] = True
        words = Words.at(data, offsets, np.flatnonzero(change[:n] & ~space), np.flatnonzero(change[1:] & ~space) + 1)
        keys, which, back = np.unique(words.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        if len(self.keys):
            new = self.keys[np.minimum(at, len(self.keys) - 1)] != keys
        if new.any():
            if len(self.keys) + new.sum() > KNOWN_WORDS:
                self.forget()
                new[:] = True
            self._learn(words, which[new], keys[new])
            at = np.searchsorted(self.keys, keys)
        at = at[back]
        counts = self.counts[at]
        ends = np.cumsum(counts)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[at] - (ends - counts), counts)]
        sums = np.concatenate([[0], ends])[words.first]
        if not whole.any():
            return ids, np.diff(sums)
        parts = [ids[a:b] for a, b in zip(sums[:-1], sums[1:])]
        for d in np.flatnonzero(whole):
            parts[d] = np.array(self.tokenizer.encode(texts[int(d)].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


# ---- files

def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode the whole text of every row of ``docs`` and write all ids to ``path`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has only ``end_id``, which follows every document.  Rows that
    share a doc_id are ordered by text.  ``tokenizer`` is the path of a
    vocabulary whose pre-tokenizer drops white space; every executor must see it.
    An empty table gives an empty file set.  Memory grows with the longest text.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        shard, encode = TaskContext.get().partitionId(), encoder(tokenizer).encode
        for number, batch in enumerate(pieces(batches, "text", SEGMENT_BYTES)):
            ids, counts = encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            levels, bitmaps, ranks = encode_levels(ids)
            row = {"shard": shard, "segment": number, "tokens": len(ids), "doc_ids": batch.column("doc_id").to_pylist(),
                   "lengths": (counts + 1).tolist(), "levels": levels, "bitmaps": bitmaps, "ranks": ranks}
            yield pa.RecordBatch.from_pylist([row], schema=schema)

    schema = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("tokens", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                        ("levels", pa.list_(pa.binary())), ("bitmaps", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(segments, SEGMENTS).write.mode("errorifexists").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: doc_id, start (ids before it in the whole set), n_tokens and ids_crc32.

    The checksum is the unsigned CRC-32 of the ids as little-endian 32-bit
    integers, taken from what the files hold.
    """
    from pyspark.sql import Window
    stored = spark.read.schema(SEGMENTS).parquet(path)
    # first the few rows of one per shard, then segments inside their own shard
    shards = stored.groupBy("shard").agg(F.sum("tokens").alias("all"))
    shards = shards.select("shard", (F.sum("all").over(Window.orderBy("shard")) - F.col("all")).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("segment")
    starts = (stored.select("shard", "segment", (F.sum("tokens").over(within) - F.col("tokens")).alias("before"))
              .join(shards, "shard").select("shard", "segment", (F.col("before") + F.col("shard_start")).alias("start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = memoryview(decode_levels(row["levels"], row["bitmaps"]).astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                begins = ends - row["lengths"]
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["shard"], np.int32)), pa.array(np.full(n, row["segment"], np.int32)),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(begins), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    names=["shard", "segment", "doc_id", "offset", "n_tokens", "ids_crc32"])

    read = stored.select("shard", "segment", "doc_ids", "lengths", "levels", "bitmaps").mapInArrow(
        documents, "shard int, segment int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return (read.join(starts, ["shard", "segment"])
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write ``docs`` to a new file set in the session's shared folder and return what it holds, one row per document."""
    path = new_run_folder(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer, end_id)
    return read_token_files(docs.sparkSession, path)
