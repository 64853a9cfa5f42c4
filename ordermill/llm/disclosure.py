"""Personal data in texts, and words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
A word can reveal such an entity too, if it hardly ever stands anywhere else.
Counts over the whole corpus tell how sure a reader of the word could be of the
entity next to it; words above a threshold are personal data as well and are
taken out with the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrow_text import Words, buffer_of, pieces
from ordermill.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")
#: Words looked at on either side of an entity, and characters they are sought in.
NEAR_WORDS, NEAR_CHARS = 8, 160
#: Slots of the filter that tells tasks which words may be of interest; its size is fixed.
FILTER_BITS = 1 << 22


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all entities, in order; matches of one kind don't overlap."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            after = domain.end()
            found.append((start, 0, after))
        at = text.find("@", max(at + 1, after))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _neighbours(text: str, start: int, end: int) -> list[str]:
    """Words near a span, lower-cased."""
    before = [m.group().lower() for m in _WORD.finditer(text, max(0, start - NEAR_CHARS), start)][-NEAR_WORDS:]
    return before + [m.group().lower() for m in _WORD.finditer(text, end, end + NEAR_CHARS)][:NEAR_WORDS]


def _scan(docs: DataFrame) -> DataFrame:
    """Per document its ``content``, its entities, and each word near one of them once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = batch.column("text")
            maybe = pc.fill_null(pc.match_substring_regex(texts, "@|[0-9][^a-zA-Z]*[0-9]"), False).to_numpy(zero_copy_only=False)
            spans, counts, near = [""] * len(texts), np.zeros((4, len(texts)), np.int64), [{} for _ in range(len(texts))]
            for d in np.flatnonzero(maybe).tolist():
                text = texts[d].as_py()
                found = base_spans(text)
                spans[d] = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in found)
                for a, k, b in found:
                    counts[k, d] += 1
                    near[d].update(dict.fromkeys((w, text[a:b]) for w in _neighbours(text, a, b)))
            pairs = pa.array([[{"word": w, "entity": e} for w, e in found] for found in near], near_type)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), *map(pa.array, counts), pa.array(spans, pa.string()), pairs], names=names)

    near_type = pa.list_(pa.struct([("word", pa.string()), ("entity", pa.string())]))
    names = ["doc_id", "content", *(f"n_{k}" for k in KINDS), "spans", "near"]
    return docs.mapInArrow(run, f"doc_id long, content long, {', '.join(f'n_{k} long' for k in KINDS)}, spans string, near array<struct<word: string, entity: string>>")


def _filter_of(words: DataFrame) -> np.ndarray:
    """A bitmap of the hashes of ``words.key``, built on the executors."""
    slot = F.pmod(F.col("key"), F.lit(FILTER_BITS))
    rows = words.select((slot / 32).cast("long").alias("at"), F.expr(f"shiftleft(1L, cast(pmod(key, {FILTER_BITS}) % 32 as int))").alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).collect()
    out = np.zeros(FILTER_BITS // 32, "<u4")
    for r in rows:
        out[r["at"]] = r["bits"]
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def _key(words: pa.Array) -> np.ndarray:
    """Word hashes as the scans below compute them."""
    return Words(*buffer_of(words)).hash.view(np.int64)


def _known_words(batch: pa.RecordBatch, wanted: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts, which of them the filter lets through, the text that each of those is in, and the offsets of the texts."""
    data, offsets = buffer_of(pc.utf8_lower(batch.column("text")))
    words = Words(data, offsets)
    held = np.flatnonzero(wanted[words.hash.view(np.int64) % FILTER_BITS])
    return words, held, np.searchsorted(words.first, held, side="right") - 1, offsets


def _distinct_texts(docs: DataFrame, repeated: np.ndarray) -> DataFrame:
    """Each text once.  Only texts that the filter ``repeated`` lets through, by ``content``, are shuffled to find their copies."""
    def those(copied: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(repeated[batch.column("content").to_numpy() % FILTER_BITS] == copied))

        return docs.select("content", "text").mapInArrow(run, "content long, text string")

    return those(False).union(those(True).dropDuplicates(["content"]))


def _text_counts(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``key`` and ``n``, the number of texts that hold the word, for words that the filter lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, held, text, _ = _known_words(batch, wanted)
            keys = words.hash.view(np.int64)[held]
            order = np.lexsort((text, keys))
            keys, text = keys[order], text[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
            keys, n = np.unique(keys[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _places(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """doc_id and position of every occurrence of the words that the filter lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, held, text, offsets = _known_words(batch, wanted)
            if len(held):
                # code points start at bytes other than 10xxxxxx
                points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                base = points[offsets[text]]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), pa.array(words.hash.view(np.int64)[held]), pa.array(points[words.start[held]] - base),
                                                  pa.array(points[words.end[held]] - base)], names=["doc_id", "key", "start", "end"])

    return docs.mapInArrow(run, "doc_id long, key long, start long, end long")


def revealing_words(docs: DataFrame, scanned: DataFrame, certainty: float, contexts: int) -> DataFrame:
    """Words that name an entity with at least ``certainty``: word, ``key``, ``sure`` and ``bits``.

    ``docs`` has text and ``content``, a hash of it; ``scanned`` has content and
    ``near``, pairs of word and entity.  Everything is counted in distinct texts:
    copies of a text prove nothing, and a phrase in many texts counts for each.
    The certainty is the share of the word's texts in which it stands near the
    entity; a pair needs ``contexts`` such texts.  ``bits`` is the information
    the word gives about the entity.
    """
    near = scanned.select("content", F.inline("near")).distinct()
    pairs = near.groupBy("word", "entity").agg(F.count("*").alias("together")).filter(F.col("together") >= contexts)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_key(batch.column("word")))], names=[*batch.schema.names, "key"])

    pairs = stored(pairs.select("word", "entity", "together").mapInArrow(key, "word string, entity string, together long, key long"), "pairs")
    if pairs.isEmpty():
        return pairs.select("word", "key", F.lit(0.0).alias("sure"), F.lit(0.0).alias("bits"))
    repeated = scanned.groupBy(F.col("content").alias("key")).count().filter("count > 1")
    totals = _text_counts(_distinct_texts(docs, _filter_of(repeated)), _filter_of(pairs))
    entities = near.select("entity", "content").distinct().groupBy("entity").agg(F.count("*").alias("seen"))
    everything = scanned.select("content").distinct().count()
    sure = F.least(F.col("together") / F.col("n"), F.lit(1.0))
    return (pairs.join(totals, "key").join(entities, "entity").withColumn("sure", sure).filter(F.col("sure") >= certainty)
            .groupBy("word", "key").agg(F.max("sure").alias("sure"), F.max(F.log2(F.col("sure") * everything / F.col("seen"))).alias("bits")))


def personal_data(docs: DataFrame, certainty: float = 0.5, contexts: int = 3) -> DataFrame:
    """Per row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone, n_term, base_sha256 and ``spans``.

    ``spans`` lists kind:start:end, by start and then kind, in code points with
    the end excluded.  The kinds are those of entities, then ``term`` for words
    that reveal one (see ``revealing_words``).  ``base_sha256`` is the hash of
    the list without terms.  A null text is empty.  ``docs`` needs doc_id and
    text; other columns are ignored.  Rows that share a doc_id share its terms.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("content", F.xxhash64(F.coalesce("text", F.lit(""))))
    scanned = stored(_scan(docs), "entities")
    words = stored(revealing_words(docs, scanned, certainty, contexts), "revealing")
    base = scanned.drop("near", "content").withColumn("base_sha256", F.sha2(F.col("spans").cast("binary"), 256))
    if words.isEmpty():
        return base.select("doc_id", *(f"n_{k}" for k in KINDS), F.lit(0).cast("long").alias("n_term"), "base_sha256", "spans")
    places = _places(docs, _filter_of(words)).join(words.select("key").distinct(), "key")
    terms = places.distinct().groupBy("doc_id").agg(F.count("*").alias("n_term"), F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")).alias("terms"))
    order = F.transform(F.filter(F.split("spans", ","), lambda s: s != ""), lambda s: F.struct(
        F.split(s, ":")[1].cast("long").alias("start"), (F.array_position(F.array(*map(F.lit, KINDS)), F.split(s, ":")[0]) - 1).cast("int").alias("kind"), F.split(s, ":")[2].cast("long").alias("end")))
    names = F.array(*map(F.lit, (*KINDS, TERM)))
    merged = F.array_join(F.transform(F.array_sort(F.concat(order, "terms")), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    return (base.join(terms, "doc_id", "left").select("doc_id", *(f"n_{k}" for k in KINDS), F.coalesce("n_term", F.lit(0)).alias("n_term"), "base_sha256",
                                                      F.when(F.col("terms").isNull(), F.col("spans")).otherwise(merged).alias("spans")))


def sanitised(text: str, spans: str) -> str:
    """``text`` with every span replaced by its kind, like ``<email>``; terms are removed.  Spans that overlap are replaced as one."""
    out, at = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",") if s):
        if int(start) >= at:
            out += [text[at:int(start)], "" if kind == TERM else f"<{kind}>"]
        at = max(at, int(end))
    return "".join(out) + text[at:]


def sanitised_documents(docs: DataFrame, certainty: float = 0.5, contexts: int = 3) -> DataFrame:
    """The rows of ``docs``, with all columns, personal data and revealing words taken out of ``text`` (see ``personal_data``).

    Every row gets the spans of its own text, whether its doc_id is repeated or
    null.  A null text stays null.  No documents give no rows.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else sanitised(t, s) for t, s in zip(texts, spans)], dtype=object)

    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    text = F.col("doc").getField("text").cast("string")
    found = personal_data(rows.select(F.col("row").alias("doc_id"), text.alias("text")), certainty, contexts).select(F.col("doc_id").alias("row"), "spans")
    return rows.join(found, "row").select(*[clean(text, F.col("spans")).alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
