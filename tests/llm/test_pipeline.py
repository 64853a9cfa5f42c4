import os

import pytest

import corpus_pipeline
from ordermill.llm.stored import stored
from ordermill.sources.tables import read_table


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary file")
def test_stages_keep_the_columns_and_end_in_token_files(spark, root):
    docs = read_table(spark, root, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs, before = stored(stage(spark, docs, root), "stage"), left
        left = docs.count()
        assert left > 0
        if name in ("quality", "near copies", "benchmark text"):
            assert left < before, name
        if stage is not corpus_pipeline.write_tokens:
            assert docs.columns == columns, name
    assert left == before and {"doc_id", "start", "n_tokens", "ids_crc32"} <= set(docs.columns)
