"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, folder), where folder holds the tables labels and
benchmark, and returns the documents that it leaves.  ``run`` writes every
result to the session's shared folder before the next stage reads it, so a
failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import decontaminate, jaccard_join, mixing, quality, token_files
from ordermill.llm.jobs import VOCABULARY
from ordermill.llm.stored import stored
from ordermill.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the labelled ones among them."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.good_documents(docs, quality.fit_quality(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_items(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents; returns the place of each in them."""
    return token_files.tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
