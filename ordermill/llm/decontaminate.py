"""Passages of evaluation items inside documents.

A document is searched in windows as long as an item, laid wherever the two
share a word shingle; elsewhere their similarity is zero.  Every window and item
has a 64-bit SimHash of its words.  An index over blocks of the hash, with each
block also listed with any one bit changed, returns all items of the window's
length whose hash differs in at most ``RADIUS`` bits.  Those pairs are then
compared exactly, by the weighted Jaccard similarity of their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.stored import stored

WORDS = 5
BLOCKS = 8
#: Two hashes this near differ in at most one bit in at least one of the blocks.
RADIUS = 2 * BLOCKS - 1
#: Item shingles that may be sent to all tasks (about 32 bytes each); more are joined by a shuffle.
SENT_SHINGLES = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters, digits and anything outside ASCII."""
    plain = F.regexp_replace(F.lower(text), r"^[\x00-/:-`{-\x7F]+|[\x00-/:-`{-\x7F]+$", "")
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, r"[\x00-/:-`{-\x7F]+"))


def _shingle(words: str, at: str, k: int) -> Column:
    return F.xxhash64(*[F.expr(f"get({words}, {at} + {i})") for i in range(k)])


def _simhash(rows: DataFrame, keys: list[str], words: str) -> DataFrame:
    """``keys`` and ``simhash``: bit b is set if over half the words have hashes with bit b."""
    majority = ("aggregate(sequence(0, 63), 0L, (sum, b) -> sum | if(2 * size(filter(hashes, h -> getbit(h, b) = 1)) > size(hashes), shiftleft(1L, b), 0L))")
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return rows.select(*keys, hashes.alias("hashes")).select(*keys, F.expr(majority).alias("simhash"))


def _blocks(simhash: str) -> Column:
    """The hash in blocks: structs of the block's number and value."""
    width = 64 // BLOCKS
    return F.array(*[F.struct(F.lit(b).alias("block"), F.shiftrightunsigned(simhash, b * width).bitwiseAND(F.lit((1 << width) - 1)).alias("value")) for b in range(BLOCKS)])


def contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold an item's text: doc_id, item_id, ``start`` (word number), ``n_words`` and ``similarity``.

    One row per document and item, at the window that is most alike.  ``docs``
    needs doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Shingles are five words; an item with fewer words is one shingle.
    A null text, or one without words, matches nothing.
    """
    tests = stored(items.select("item_id", words_of(F.col("text")).alias("words")).withColumn("n", F.size("words")).filter("n > 0"), "items")
    found = None
    for k in sorted(r.k for r in tests.select(F.least(F.lit(WORDS), "n").alias("k")).distinct().collect()):
        here = tests.filter(F.least(F.lit(WORDS), F.col("n")) == k)
        seeds = stored(here.select("words", "n", F.explode(F.expr(f"sequence(0, n - {k})")).alias("shift"))
                       .select(_shingle("words", "shift", k).alias("h"), "n", "shift").distinct(), "seeds")
        if seeds.count() <= SENT_SHINGLES:
            seeds = F.broadcast(seeds)
        places = (docs.select("doc_id", words_of(F.col("text")).alias("w")).filter(F.size("w") >= k)
                  .select("doc_id", "w", F.explode(F.expr(f"sequence(0, size(w) - {k})")).alias("at"))
                  .select("doc_id", "w", "at", _shingle("w", "at", k).alias("h")))
        start = F.greatest(F.col("at") - F.col("shift"), F.lit(0))
        windows = (places.join(seeds, "h").select("doc_id", start.alias("start"), "n", F.array_join(F.slice("w", start + 1, F.col("n")), " ").alias("passage"))
                   .distinct())
        part = _matches(stored(windows, "windows"), here, k, similarity)
        found = part if found is None else found.union(part)
    if found is None:
        return docs.select("doc_id", F.lit(None).cast("long").alias("item_id"), F.lit(0).alias("start"), F.lit(0).alias("n_words"), F.lit(0.0).alias("similarity")).limit(0)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n"))
    return (found.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.back")).alias("start"), F.col("best.n").alias("n_words"), "best.similarity"))


def _matches(windows: DataFrame, items: DataFrame, k: int, similarity: float) -> DataFrame:
    # a passage that many documents share is compared once
    passages = stored(windows.select("passage", "n").distinct().withColumn("words", F.split("passage", " ")), "passages")
    hashed = _simhash(passages, ["passage", "n"], "words").select("passage", "n", "simhash", F.inline(_blocks("simhash")))
    near = F.array(F.lit(0).cast("long"), *[F.lit(1 << b).cast("long") for b in range(64 // BLOCKS)])
    index = (_simhash(items, ["item_id", "n"], "words").select("item_id", "n", F.col("simhash").alias("own"), F.inline(_blocks("simhash")))
             .select("item_id", "n", "own", "block", "value", F.explode(near).alias("flip"))
             .select("item_id", "n", "own", "block", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    pairs = (hashed.join(index, ["n", "block", "value"]).filter(F.bit_count(F.col("simhash").bitwiseXOR(F.col("own"))) <= RADIUS)
             .select("passage", "n", "item_id").distinct())

    def shingles(rows: DataFrame, key: str) -> DataFrame:
        return (rows.select(key, "words", F.explode(F.expr(f"sequence(0, greatest(size(words) - {k}, 0))")).alias("at"))
                .select(key, _shingle("words", "at", k).alias("h")).groupBy(key, "h").agg(F.count("*").alias("weight")))

    weights = shingles(items, "item_id").withColumnRenamed("weight", "item_weight")
    sizes = items.select("item_id", F.greatest(F.col("n") - k + 1, F.lit(1)).alias("item_size"))
    common = (pairs.join(shingles(passages, "passage"), "passage").join(weights, ["item_id", "h"])
              .groupBy("passage", "n", "item_id").agg(F.sum(F.least("weight", "item_weight")).alias("common")).join(sizes, "item_id"))
    own = F.greatest(F.size(F.split("passage", " ")) - k + 1, F.lit(1))
    alike = common.withColumn("similarity", F.col("common") / (own + F.col("item_size") - F.col("common"))).filter(F.col("similarity") >= similarity)
    return windows.join(alike.select("passage", "n", "item_id", "similarity"), ["passage", "n"]).select("doc_id", "item_id", "start", "n", "similarity")


def without_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no item's text, with all columns."""
    return docs.join(contaminated(docs, items, similarity).select("doc_id").distinct(), "doc_id", "left_anti")
