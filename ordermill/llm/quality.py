"""Quality of a text, learned from labelled documents.

Every word, number and run of symbols has a sparse random index vector drawn
from its hash.  The vector of a word is the sum of the index vectors that stood
near it in the labelled texts (random indexing), so words used alike get like
vectors.  A document is the mean of its words' vectors, with the length of the
mean index vector, which grows when few words make up the text.  A network with
one hidden layer scores that, and a temperature fitted on rows it was not
trained on turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrow_text import CLASSES, Words, buffer_of, mix, pieces
from ordermill.llm.stored import stored

WIDTH, SLOTS, MARKS, REACH = 32, 1 << 14, 4, 2
#: Words pooled at once, which bounds memory for texts of any length.
PIECE = 1 << 19
#: Random index vectors: the places of each word slot's marks and their signs.
_DRAWN = mix(np.arange(SLOTS * MARKS, dtype=np.uint64)).reshape(SLOTS, MARKS)
PLACES = (_DRAWN % np.uint64(WIDTH)).astype(np.int64)
SIGNS = np.where(_DRAWN >> np.uint64(63), 1, -1).astype(np.float32)
INDEX = np.zeros((SLOTS, WIDTH), np.float32)
np.add.at(INDEX, (np.arange(SLOTS)[:, None], PLACES), SIGNS)


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def raw(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.mean) / self.scale
        return np.maximum(x @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(features) / self.temperature, -30, 30).astype(np.float64)))


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(*buffer_of(texts), CLASSES)
    return (words.hash % np.uint64(SLOTS)).astype(np.int64), words.first


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of features per text; all zeros for a text without words."""
    slots, first = _slots(texts)
    counts = np.diff(first)
    held = np.flatnonzero(counts)
    out = np.zeros((len(counts), WIDTH + 2), np.float32)
    if len(held):
        n = counts[held, None]
        out[held, :WIDTH] = np.add.reduceat(vectors[slots], first[held], axis=0) / n
        own = np.add.reduceat(INDEX[slots], first[held], axis=0) / n
        out[held, WIDTH] = np.log(np.maximum((own * own).sum(axis=1), 1e-9))
        out[held, WIDTH + 1] = np.log1p(counts[held])
    return out


def word_vectors(texts: DataFrame, parts: int = 8) -> np.ndarray:
    """Unit vectors of all word slots from the neighbours they have in ``texts``, added up in ``parts`` tasks."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * WIDTH)
        for batch in pieces(batches, "text"):
            slots, first = _slots(batch.column("text"))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for step in range(1, REACH + 1):
                near = text[step:] == text[:-step]
                a, b = slots[step:][near], slots[:-step][near]
                for one, other in ((a, b), (b, a)):
                    for mark in range(MARKS):
                        total += np.bincount(one * WIDTH + PLACES[other, mark], SIGNS[other, mark], SLOTS * WIDTH)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype("<f4").tobytes()])], names=["sums"])

    rows = texts.select("text").repartition(parts).mapInArrow(gather, "sums binary").collect()
    sums = np.sum([np.frombuffer(r.sums, "<f4") for r in rows], axis=0, dtype=np.float64).reshape(SLOTS, WIDTH)
    return (sums / np.maximum(np.sqrt((sums * sums).sum(axis=1, keepdims=True)), 1e-9)).astype(np.float32)


def _features(texts: DataFrame, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE):
            rows = [r.tobytes() for r in pooled(batch.column("text"), vectors)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())], names=["doc_id", "label", "x"])

    rows = texts.select("doc_id", "label", "text").mapInArrow(pool, "doc_id long, label int, x binary").toPandas().sort_values(["doc_id", "x"])
    return np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, WIDTH + 2), rows["label"].to_numpy(np.float32)


def _train(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, hidden: int = 24, epochs: int = 60) -> QualityModel:
    rng = np.random.default_rng(11)
    order = rng.permutation(len(y))
    held, used = order[:len(y) // 5], order[len(y) // 5:]
    mean, scale = x[used].mean(axis=0), x[used].std(axis=0) + 1e-3
    weights = [rng.normal(0, 0.2, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.2, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    share, z, step = y[used].mean(), (x - mean) / scale, 0
    importance = np.where(y > 0, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3)) ** 0.5
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            step += 1
            inner = np.maximum(z[rows] @ weights[0] + weights[1], 0)
            p = 1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30)))
            error = (p - y[rows]) * importance[rows] / len(rows)
            back = np.outer(error, weights[2]) * (inner > 0)
            slopes = [z[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ error + 1e-4 * weights[2], np.array([error.sum()])]
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, mean, scale, weights[0], weights[1], weights[2], float(weights[3][0]))
    if len(held):
        raw, target = model.raw(x[held]), y[held]
        loss = lambda t: np.logaddexp(0, np.where(target > 0, -raw, raw) / t).mean()
        model.temperature = float(min(np.geomspace(0.2, 20, 60), key=loss))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> QualityModel | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, ``label`` 0 or 1).

    At most about ``max_rows`` labelled rows are used, chosen by a hash of their
    id, so what is gathered here has a fixed size.  None if there is no label
    or only one kind of it.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label")).dropna()
    total = labels.count()
    if not total:
        return None
    chosen = lambda c: F.pmod(F.xxhash64(c), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_rows / total))
    picked = F.broadcast(labels.filter(chosen(F.col("doc_id"))))  # max_rows bounds it
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(texts.filter(chosen(F.col("doc_id"))).join(picked, "doc_id"), "labelled")
    vectors = word_vectors(rows)
    x, y = _features(rows, vectors)
    return _train(x, y, vectors) if 0 < y.sum() < len(y) else None


def quality_scores(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and ``score``, the chance that a text is good, for every row of ``docs``.

    A null text counts as empty and gets the score of a text without words.
    Without a model every score is 0.5.  Columns other than doc_id and text are
    ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE):
            values = model.score(pooled(batch.column("text"), model.vectors)) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all columns and in one pass over the texts."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE):
            if model:
                batch = batch.filter(pa.array(model.score(pooled(batch.column("text"), model.vectors)) >= least))
            yield batch

    return docs.mapInArrow(keep, docs.schema)


def fold_of(doc_id: Column, folds: int) -> Column:
    """A fixed split of documents: the CRC-32 of the id's text modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))
