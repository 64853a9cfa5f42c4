import random

import pytest

from ordermill.llm.quality import fit_quality, good_documents, quality_scores
from tests.llm.helpers import frame, sentence


def texts(n, seed):
    """Invented prose, and junk of few words and many symbols."""
    rng = random.Random(seed)
    for i in range(n):
        yield i, " ".join(sentence(rng, rng.randrange(20, 200), 300) if i % 2 else rng.choices(["buy", "now", "$$$", "click", "!!!", "99"], k=rng.randrange(20, 200)))


def test_held_out_texts(spark):
    docs, labels = [*texts(300, 1)], [(i, i % 2) for i in range(300)] + [(5, None), (None, 1)]
    model = fit_quality(frame(spark, docs), frame(spark, labels, "doc_id long, label int"))
    rows = [*texts(300, 2), (900, None), (901, ""), (902, "wab " * 200_000)]
    got = {r.doc_id: r.score for r in quality_scores(frame(spark, rows), model).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(300)) >= 290
    assert got[900] == pytest.approx(got[901])
    kept = {r.doc_id for r in good_documents(frame(spark, rows), model).collect()}
    assert kept == {i for i, s in got.items() if s >= 0.5}


def test_without_labels(spark):
    model = fit_quality(frame(spark, [(1, "x")]), frame(spark, [], "doc_id long, label int"))
    assert model is None
    assert [r.score for r in quality_scores(frame(spark, [(1, "x")]), model).collect()] == [0.5]
    assert good_documents(frame(spark, [(1, "x")]), model).count() == 1
