"""Phrases whose words stand together far more often than chance, per language.

Every task indexes its texts as word numbers in a pair of Burrows-Wheeler
transforms, one read forwards and one backwards.  A phrase is an interval in each.
The symbols of an interval tell which words extend the phrase on that side and how
often, and their order gives the longer phrase's interval on the other side, so
all phrases up to three words are counted by extending intervals, left first and
then right.  The counts of the shards are added up, and the collocations are chosen
from the sums.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.arrow_text import pieces
from ordermill.llm.stored import stored

#: Words of one shard; its arrays take about 30 bytes a word.  Larger shards find more repeats before the shuffle.
SHARD = 1 << 23
#: A byte that no UTF-8 text holds marks the gap between two pieces of text.
GAP = b"\xff"
_BYTES = bytes(255 if c in b".,;:!?\n\v\f\r" else ord(chr(c).lower()) if c < 128 else c for c in range(256))


def words_and_gaps(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, with ``GAP`` wherever no phrase may run on."""
    return (text or "").encode().translate(_BYTES).replace(GAP, b" \xff ").split()


def numbering() -> defaultdict:
    """Numbers words as they are looked up; ``GAP`` is 0."""
    numbers = defaultdict(count(1).__next__)
    numbers[GAP] = 0
    return numbers


class PhraseIndex:
    """A text of word numbers, 0 for gaps, as Burrows-Wheeler transforms in both directions.

    Rotations are sorted by their first two symbols only, which is all that
    phrases of up to three words need.
    """

    def __init__(self, text: np.ndarray):
        text = np.concatenate([[0], text, [0]], dtype=np.int32)
        self.forwards, self.backwards = self._transform(text), self._transform(text[::-1])
        self.counts = np.bincount(text)

    @staticmethod
    def _transform(text: np.ndarray) -> np.ndarray:
        pairs = text.astype(np.int64)
        pairs <<= 32
        pairs |= np.roll(text, -1)
        return np.roll(text, 1)[np.argsort(pairs, kind="stable")]

    @staticmethod
    def extend(transform: np.ndarray, start: np.ndarray, n: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
        """All extensions of the intervals that begin at ``start`` and hold ``n`` rows.

        ``other`` is where the same phrases begin in the other transform.
        Returns for each longer phrase the interval it comes from, the new word,
        its count and where it begins in the other transform.
        """
        begins = np.cumsum(n) - n
        rows = np.repeat((start - begins).astype(np.int32), n)
        rows += np.arange(len(rows), dtype=np.int32)
        pairs = np.repeat(np.arange(len(n)) << 32, n)  # interval and word; worked on in place, as this is the largest array
        pairs |= transform[rows]
        del rows
        pairs.sort()
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        times, found = np.diff(first, append=len(pairs)), pairs[first]
        source, word = found >> 32, found & 0xFFFFFFFF
        at = other[source] + np.cumsum(times) - times - begins[source]  # smaller words come first there
        held = word > 0
        return source[held], word[held], times[held], at[held]

    def phrases(self) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Word numbers, place by place, and counts of all phrases of one, two and three words."""
        begins = np.cumsum(self.counts) - self.counts
        one = np.flatnonzero(self.counts[1:]) + 1
        yield [one], self.counts[one]
        source, left, n, at = self.extend(self.forwards, begins[one], self.counts[one], begins[one])
        yield [left, one[source]], n
        longer, right, times, _ = self.extend(self.backwards, at, n, at)
        yield [left[longer], one[source[longer]], right], times


def phrase_counts(docs: DataFrame) -> DataFrame:
    """``key`` and ``n`` of all phrases up to three words, one row per shard that holds them.

    The key is the phrase, a tab and the language, which makes small rows for the
    shuffle.  The empty phrase counts all words.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, texts, held = numbering(), defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            names = pa.array(list(numbers), pa.binary()).cast(pa.string(), safe=False)
            for lang, parts in texts.items():
                index = PhraseIndex(np.concatenate(parts))
                total = int(index.counts[1:].sum())
                yield pa.RecordBatch.from_arrays([pa.array([f"\t{lang}"]), pa.array([total])], names=["key", "n"])
                for words, n in index.phrases():
                    for lo in range(0, len(n), 1 << 17):
                        columns = [names.take(pa.array(w[lo:lo + (1 << 17)])) for w in words]
                        keys = pc.binary_join_element_wise(pc.binary_join_element_wise(*columns, " "), lang, "\t")
                        yield pa.RecordBatch.from_arrays([keys, pa.array(n[lo:lo + (1 << 17)])], names=["key", "n"])

        for batch in pieces(batches, "text"):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                words = words_and_gaps(text.as_py())
                texts[lang].append(np.fromiter(map(numbers.__getitem__, [*words, GAP]), np.int32, len(words) + 1))
                held += len(words) + 1
            if held >= SHARD:
                yield from flush()
                numbers, texts, held = numbering(), defaultdict(list), 0
        yield from flush()

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(tally, "key string, n long")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of every language: lang, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has two or three words within a piece of text, between marks of
    punctuation or line ends, and occurs ``least`` times or more (``a``).  Cut in
    two, its parts occur ``l`` and ``r`` times, and the score is a * a / (l * r)
    in millionths, rounded down; the cut with the lowest score counts, the
    earliest of equals.  A phrase is left out if a longer one that occurs often
    enough has its words in a row and at least ``inside`` percent of its
    occurrences.  ``n`` counts all words of the language.  Equal scores go by
    count, then by phrase.

    ``docs`` needs text and lang; other columns are ignored.  A null text has no
    words, a null lang counts as ``und``, and repeated rows count each time.
    """
    # the shards have counted already: another partial sum before the shuffle would find next to nothing to add up
    sums = phrase_counts(docs).repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
    phrase = F.substring_index("key", "\t", 1)
    often = stored(sums.filter((F.col("n") >= least) | F.col("key").startswith("\t"))
                   .select(F.expr("substring(key, locate('\t', key) + 1)").alias("lang"), phrase.alias("phrase"), "n"), "phrases")
    words = F.split("phrase", " ")
    phrases = often.filter(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    part = lambda begin, length: F.array_join(F.slice("words", begin, length), " ")
    cuts = (phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest")))
    for name, side in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(often.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = F.expr("(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0)))"
                   " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = (cuts.withColumn("score", exact).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    longer = (phrases.filter(F.size("words") == 3).select("lang", "a", F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    best = (scored.join(longer, ["lang", "phrase"], "left").filter(F.expr(f"longer is null or 100 * longer < {inside} * a"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))
    totals = often.filter("phrase = ''").select("lang", "n")  # one row per language
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
