"""Ranked search: the documents with the highest inner product with each query text.

A document is a sparse vector with one whole number per term, growing with the
term's frequency and falling with the document's length; a query gives each of
its terms a weight that falls with the number of documents holding it.  Every
task arranges its documents as ball trees: a node knows the centroid of its
documents and the radius around it that holds them all.  No document below a node
can score more than query * centroid + |query| * radius, so a search that takes
the most promising node first leaves out whole subtrees once it knows enough good
documents.  The bounds are rounded up, and what reaches a leaf is scored exactly in
whole numbers: the result is the same as that of scoring every document.

Queries are handled in blocks of bounded size; each block meets all documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordermill.llm.arrow_text import WORD_CLASSES, pieces
from ordermill.llm.stored import stored

#: Terms of queries, repeats in different queries included, that one pass over the documents handles.
PASS_TERMS = 1 << 18
#: Terms of queries that are searched for together in a tree; more take turns.
TREE_TERMS = 1 << 13
#: Documents of one tree, and of one leaf.
TREE, LEAF = 4096, 128
#: No real id: stands for a null doc_id inside a task.
NO_ID = np.iinfo(np.int64).min

_TERM_BYTES = bytes(ord(chr(c).lower()) if c < 128 and WORD_CLASSES[c] else c if WORD_CLASSES[c] else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case, as UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and each of its ``term``s once; rows that share an id are one item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = [sorted(set(terms_of(text.as_py()))) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))),
                 pa.array([x for terms in found for x in terms], pa.binary())], names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", F.col("text").cast("string").alias("text")).mapInArrow(split, f"item_id {kind}, term binary").distinct()


def vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term: doc_id, ``n``, its number of terms, and ``terms`` and ``counts`` of those in ``numbers``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sizes, terms, counts, begins = [], [], [], [0]
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = [(numbers[word], n) for word, n in Counter(words).items() if word in numbers]
                terms.extend(t for t, _ in found)
                counts.extend(n for _, n in found)
                sizes.append(len(words))
                begins.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>").filter("n > 0")


class Vectors:
    """Documents as sparse vectors: the values ``value`` of documents ``row`` in columns ``col``, sorted by row."""

    def __init__(self, row: np.ndarray, col: np.ndarray, value: np.ndarray, n: int, width: int):
        self.row, self.col, self.value, self.n, self.width = row, col, value, n, width
        self.norm = np.bincount(row, value * value, n)

    def take(self, rows: np.ndarray) -> "Vectors":
        """The documents ``rows``, numbered anew in that order."""
        place = np.full(self.n, -1)
        place[rows] = np.arange(len(rows))
        held = place[self.row] >= 0
        return Vectors(place[self.row[held]], self.col[held], self.value[held], len(rows), self.width)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.col], self.n)

    def distance(self, vector: np.ndarray) -> np.ndarray:
        """From every document to ``vector``, at most a tiny part too small."""
        return np.sqrt(np.maximum(self.norm - 2 * self.dot(vector) + vector @ vector, 0))

    def dense(self, i: int) -> np.ndarray:
        out = np.zeros(self.width)
        out[self.col[self.row == i]] = self.value[self.row == i]
        return out


class BallTree:
    """Nodes in parallel lists; ``below`` has a node's two children, ``rows`` the documents of a leaf."""

    def __init__(self, docs: Vectors, leaf: int = LEAF):
        self.centroid, self.support, self.radius, self.below, self.rows, self.held = [], [], [], [], [], []
        self.leaf = leaf
        self._add(docs, np.arange(docs.n))

    def _add(self, docs: Vectors, rows: np.ndarray) -> int:
        node = len(self.centroid)
        centroid = np.bincount(docs.col, docs.value, docs.width) / docs.n
        away = docs.distance(centroid)
        # squares of this size lose their last digits when they are subtracted: allow for that
        self.radius.append(math.sqrt(away.max() ** 2 + 1e-12 * (docs.norm.max() + centroid @ centroid)))
        self.centroid.append(centroid)
        self.support.append(np.bincount(docs.col, minlength=docs.width) > 0)
        self.below.append(())
        self.rows.append(rows)
        self.held.append(docs)
        if docs.n > self.leaf and away.max() > 0:
            one = docs.dense(int(away.argmax()))
            other = docs.dense(int(docs.distance(one).argmax()))
            order = np.argsort(docs.dot(one - other), kind="stable")  # halves, also where many documents are equal
            self.rows[node] = self.held[node] = None
            self.below[node] = tuple(self._add(docs.take(part), rows[part]) for part in np.array_split(order, 2))
        return node


class Search:
    """The best ``top`` documents so far for some queries, given as weights (queries x terms)."""

    def __init__(self, weights: np.ndarray, top: int):
        self.weights, self.top = weights, top
        self.query, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        #: A document must beat these to enter a full list; nothing with score 0 enters any.
        self.least, self.last = np.zeros(len(weights)), np.full(len(weights), NO_ID)
        self.scored = 0

    def offer(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        held = rank < self.top
        self.query, self.score, self.doc = query[held], score[held], doc[held]
        full = rank == self.top - 1
        self.least[query[full]], self.last[query[full]] = score[full], doc[full]

    def run(self, docs: Vectors, ids: np.ndarray) -> None:
        """Take in all documents of a tree that belong among the best."""
        tree = BallTree(docs)
        centroids, support = np.array(tree.centroid).T, np.array(tree.support, float).T
        bound = self.weights @ centroids + np.sqrt((self.weights ** 2) @ support) * np.array(tree.radius)
        bound = bound * (1 + 1e-9) + 1
        waiting = [(0.0, 0)]
        while waiting:
            _, node = heapq.heappop(waiting)
            open_ = np.flatnonzero(bound[:, node] >= np.maximum(self.least, 1))
            if not len(open_):
                continue
            for child in tree.below[node]:
                heapq.heappush(waiting, (-float((bound[open_, child] - self.least[open_]).max()), child))
            if not tree.below[node]:
                self._score(open_, tree.held[node], ids[tree.rows[node]], tree.support[node])

    def _score(self, queries: np.ndarray, docs: Vectors, ids: np.ndarray, support: np.ndarray) -> None:
        columns = np.flatnonzero(support)
        table = np.zeros((len(columns), docs.n))
        table[np.searchsorted(columns, docs.col), docs.row] = docs.value
        # whole numbers below 2^53, so that the sums are exact in doubles too
        scores = self.weights[np.ix_(queries, columns)] @ table
        self.scored += scores.size
        least, last = self.least[queries][:, None], self.last[queries][:, None]
        q, d = np.nonzero((scores > least) | ((scores == least) & (ids < last)))
        if len(q):
            self.offer(queries[q], scores[q, d].astype(np.int64), ids[d])


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of up to ``TREE``."""
    held, n = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, TREE - n)
            held, n, batch = [*held, part], n + part.num_rows, batch.slice(part.num_rows)
            if n == TREE:
                yield pa.Table.from_batches(held)
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _best(docs: DataFrame, items: list, top: int) -> DataFrame:
    """The best documents of every task for ``items``, pairs of an item_id and its terms."""
    numbers = {term: i for i, term in enumerate(sorted({bytes(t) for _, terms in items for t in terms}))}
    held = stored(vectors(docs, numbers), "vectors")
    n_docs, n_terms = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers))
    for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most PASS_TERMS rows
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    groups, room = [], 0  # items that are searched for together
    for i, (_, terms) in enumerate(items):
        if not groups or len(terms) > room:
            groups.append([])
            room = TREE_TERMS
        groups[-1].append(i)
        room -= len(terms)
    queries = [np.array([numbers[bytes(t)] for t in terms], np.int64) for _, terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for group in groups:
            columns = np.unique(np.concatenate([queries[i] for i in group]))
            table = np.zeros((len(group), len(columns)))
            for k, i in enumerate(group):
                table[k, np.searchsorted(columns, queries[i])] = weights[queries[i]]
            found.append((Search(table, top), columns))
        for part in _trees(batches):
            size = part["n"].to_numpy()
            counts, terms = (part[c].combine_chunks() for c in ("counts", "terms"))
            row = np.repeat(np.arange(len(size)), counts.value_lengths().to_numpy())
            tf, term = counts.flatten().to_numpy().astype(np.int64), terms.flatten().to_numpy()
            m = 100 - 50 + (50 * size * n_docs) // n_terms
            value = ((1_000_000_000 * tf) // (1000 * tf + 20 * m[row])).astype(float)
            ids = part["doc_id"].fill_null(int(NO_ID)).to_numpy()
            for one, columns in found:
                place = np.minimum(np.searchsorted(columns, term), len(columns) - 1)
                known = columns[place] == term
                rows, at = np.unique(row[known], return_inverse=True)  # documents without any of the terms stay out
                if len(rows):
                    one.run(Vectors(at, place[known], value[known], len(rows), len(columns)), ids[rows])
        for (one, _), group in zip(found, groups):
            which = pa.array(np.array(group)[one.query], pa.int32())
            yield pa.RecordBatch.from_arrays([which, pa.array(one.doc, pa.int64(), mask=one.doc == NO_ID), pa.array(one.score)],
                                             names=["item", "doc_id", "score"])

    return held.mapInArrow(search, "item int, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents of every item.

    Equal scores go by ascending doc_id, null first; documents without any term
    of an item aren't listed for it.  An item without terms has no rows, and
    rows of ``items`` that share an item_id, null included, count as one item.
    Each row of ``docs`` is a document of its own, also if ids repeat.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored.
    """
    spark = docs.sparkSession
    terms = stored(item_terms(items), "item-terms")
    passes = math.ceil(terms.count() / PASS_TERMS)
    of_item = StructType([items.schema["item_id"]])
    found = spark.createDataFrame([], StructType([*of_item, StructField("doc_id", LongType()), StructField("score", LongType())]))
    for i in range(passes):
        block = (terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
                 .groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms")).collect())  # about PASS_TERMS terms
        if block:
            names = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(block)], StructType([StructField("item", LongType()), *of_item]))
            best = _best(docs, [(row.item_id, row.terms) for row in block], top)
            found = found.union(best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
