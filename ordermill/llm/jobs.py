"""Corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

The tables are documents (doc_id, text, lang, source), labels (doc_id, quality),
pages (page_id, url) and benchmark (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import ball_search, collocations, decontaminate, disclosure, jaccard_join, language, mixing, quality, simhash, token_files, url_filter, winnowing
from ordermill.sources.tables import read_table

#: Verdict, host with its subdomains, and start of the path.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
VOCABULARY = "word_bpe_49k.json"


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold the text of a benchmark item, with the place and the similarity."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return url_filter.judged(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "blocked")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return jaccard_join.jaccard_groups(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and return each document's place in them, read from the files.

    ``tokenizer`` is a vocabulary file; by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names.
    """
    return token_files.tokenized(read_table(spark, folder, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = quality.fold_of(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.filter(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a third of them is held out from learning."""
    docs, held_out = read_table(spark, folder, "documents"), quality.fold_of(F.col("doc_id"), 3) == 1
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, labels.filter(~held_out))
    return quality.quality_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return winnowing.edited_fingerprints(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mixed_copies(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, as spans."""
    return disclosure.personal_data(read_table(spark, folder, "documents"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document that near-equal fingerprints lead to."""
    return simhash.simhash_components(read_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that share the most with each benchmark item, best first."""
    return ball_search.ranked(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand strongest collocations of every language."""
    return collocations.collocations(read_table(spark, folder, "documents"))
