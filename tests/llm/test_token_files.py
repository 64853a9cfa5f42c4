import os
import zlib

import numpy as np
import pytest

from ordermill.llm.token_files import decode_levels, encode_levels, token_at, tokenized
from tests.llm.helpers import frame

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("top", [1, 256, 50_000, 2**32])
def test_codes_round_trip_and_single_tokens(top):
    ids = np.random.default_rng(1).integers(0, top, 3000).astype(np.uint32)
    levels, bitmaps, ranks = encode_levels(ids)
    assert (decode_levels(levels, bitmaps) == ids).all()
    assert all(token_at(levels, bitmaps, ranks, i) == ids[i] for i in range(0, 3000, 7))


def test_no_ids():
    levels, bitmaps, _ = encode_levels(np.zeros(0, np.uint32))
    assert len(decode_levels(levels, bitmaps)) == 0


@pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="no vocabulary file")
def test_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer
    odd = ["Plain words, twice: plain words.", None, "", "   ", "It's 3.14% of 1,000!", "été naïve ÉCOLE 日本語 emoji 👍🏽", "a<|endoftext|>b", "tab\tnew\nline\x00nul\u00a0nbsp\u2003em\u0085nel",
           "don't we'll I'M they'RE", "x" * 5000, "e\u0301 combining \u1e9b\u0323", "İstanbul ǅ ß", "word " * 3000, "a1b2c3 A-b_c", "'s 'S ''ll"]
    rows = [(i * 3 - 5, t) for i, t in enumerate(odd)] + [(500, "same id"), (500, "same id")]
    got = sorted(tokenized(frame(spark, rows[::-1]), VOCABULARY).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    assert len(got) == len(rows)
    for (doc_id, text), row in zip(rows, got):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


@pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="no vocabulary file")
def test_no_documents(spark):
    assert tokenized(frame(spark, []), VOCABULARY).collect() == []
