"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long, with the
counts of what followed them.  A text is coded byte by byte with the statistics
frozen: the longest known context predicts the next byte, or an escape, with the
share of new bytes it has seen, leads to the next shorter context.  The language
that needs the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrow_text import buffer_of, pieces
from ordermill.llm.stored import stored

ORDER = 3
#: Symbols of the trees: 0 for anything but letters, 1 for rare bytes, then the commonest bytes of letters.
SYMBOLS = 40
#: Texts longer than so many bytes are scored as if they were that long, so that scores below 1 stay possible.
SURE_BYTES = 24
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


@dataclass
class LanguageModel:
    key: int
    languages: list[str]
    symbols: np.ndarray
    codes: list[np.ndarray]
    counts: list[np.ndarray]

    def bits(self) -> np.ndarray:
        """Bits for the last of every four symbols, a row per run of four and a column per language."""
        out = np.empty((SYMBOLS**(ORDER + 1), len(self.languages)), np.float32)
        for k, (codes, counts) in enumerate(zip(self.codes, self.counts)):
            cost = np.full(1, np.log2(SYMBOLS), np.float32)
            for order in range(ORDER + 1):
                # what followed each context of this length; longer runs end with shorter ones
                table = np.bincount(codes % SYMBOLS**(order + 1), counts, SYMBOLS**(order + 1)).astype(np.float32).reshape(-1, SYMBOLS)
                seen, kinds = table.sum(axis=1, keepdims=True), (table > 0).sum(axis=1, keepdims=True)
                with np.errstate(divide="ignore", invalid="ignore"):
                    known, escape = np.log2(seen + kinds) - np.log2(table), np.where(seen > 0, np.log2(seen + kinds) - np.log2(kinds), 0)
                lower = np.broadcast_to(cost, (1, SYMBOLS)) if order == 0 else np.tile(cost, (SYMBOLS, 1))
                cost = np.where(table > 0, known, escape + lower).astype(np.float32)
            out[:, k] = cost.reshape(-1)
        return out


def _runs(texts: pa.Array, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last four symbols at every position as one number, and where each text begins."""
    data, offsets = buffer_of(pc.utf8_lower(texts))
    coded = symbols[data]
    held = coded > 0
    held[1:] |= coded[:-1] > 0  # one gap between words, however long
    begins = np.concatenate([[0], np.cumsum(held)])[offsets]
    coded = coded[held].astype(np.int32)
    out, back, first = coded.copy(), coded, begins[:-1][np.diff(begins) > 0]
    for step in range(1, ORDER + 1):
        back = np.concatenate([[0], back[:-1]]).astype(np.int32)
        back[first] = 0  # a text starts after a gap
        out += back * SYMBOLS**step
    return out, begins


def fit_languages(docs: DataFrame, max_rows: int = 3_000) -> LanguageModel:
    """Learn from ``docs`` with doc_id, text and lang; rows without text or lang are left out.

    About ``max_rows`` documents of each language are used, chosen by a hash of
    their id, so the trees have a bounded size.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), "lang").filter("text is not null and lang is not null")
    sizes = docs.groupBy("lang").count()
    rows = stored(docs.join(F.broadcast(sizes), "lang")  # one row per language
                  .filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < 1_000_000 * max_rows).select("lang", "text"), "languages")

    def count(symbols: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "text"):
                langs = batch.column("lang")
                for lang in pc.unique(langs).to_pylist():
                    texts = batch.column("text").filter(pc.equal(langs, lang))
                    codes = buffer_of(pc.utf8_lower(texts))[0] if symbols is None else _runs(texts, symbols)[0]
                    codes, n = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int32)), pa.array(n)], names=["lang", "code", "n"])
        return rows.mapInArrow(run, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "code"])

    found = count(None)
    symbols = np.where(_LETTER, 1, 0).astype(np.uint8)
    found = found[_LETTER[found["code"].to_numpy(np.int64)]]
    share = (found["n"] / found.groupby("lang")["n"].transform("sum")).groupby(found["code"]).sum()
    common = share.sort_index().sort_values(ascending=False, kind="stable").index[:SYMBOLS - 2]
    symbols[common.to_numpy(np.int64)] = np.arange(2, 2 + len(common))
    grams = count(symbols)
    languages = sorted(grams["lang"].unique())
    parts = [grams[grams["lang"] == x] for x in languages]
    return LanguageModel(hash((tuple(languages), len(grams), int(grams["n"].sum()))), languages, symbols,
                         [p["code"].to_numpy(np.int64) for p in parts], [p["n"].to_numpy(np.float64) for p in parts])


_tables: dict[int, np.ndarray] = {}


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    ``und`` with score 0 where the text is null or has no letter, or nothing
    was learned.  Equal code lengths go to the first language by name.  Columns
    other than doc_id and text are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model.key not in _tables:
            _tables.clear()
            _tables[model.key] = model.bits()
        bits = _tables[model.key]
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in pieces(batches, "text"):
            texts = batch.column("text")
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            runs, begins = _runs(texts, model.symbols)
            counts = np.diff(begins)
            held = np.flatnonzero(letters & (counts > 0)) if model.languages else np.zeros(0, np.int64)
            best, score = np.full(len(counts), len(model.languages)), np.zeros(len(counts))
            if len(held):
                sums = np.add.reduceat(bits[runs], begins[:-1][counts > 0], axis=0)[(np.cumsum(counts > 0) - 1)[held]].astype(np.float64)
                best[held] = sums.argmin(axis=1)
                sums *= (np.minimum(counts[held], SURE_BYTES) / counts[held])[:, None]
                score[held] = 1 / np.exp2(sums.min(axis=1, keepdims=True) - sums).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(predict, "doc_id long, lang_pred string, score double")
