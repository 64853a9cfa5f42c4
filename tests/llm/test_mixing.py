import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from ordermill.llm.mixing import mixed, mixed_copies

SCHEMA = "doc_id long, text string, source string, size string"


def documents(seed=2):
    rng = random.Random(seed)
    lengths = [0, 1, 3, 10, 40, 40, 41, 200, 900]
    rows = []
    for source, n in (("a", 2000), ("B", 150), (None, 60), ("é", 90), ("z", 300), ("", 200)):
        rows += [(len(rows) + i, "w " * rng.choice(lengths), source, "mine") for i in range(n)]
    return rows + [(90000, None, "a", None), (90001, "  x\x0by", "B", None)]


def targets(rows):
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    left, open_ones, out = Fraction(sum(sizes.values())), set(order), {}
    while open_ones:
        share = left / sum(weight[s] for s in open_ones)
        full = {s for s in open_ones if share * weight[s] > 3 * sizes[s]}
        if not full:
            return sizes, out | {s: share * weight[s] for s in open_ones}
        for s in full:
            out[s] = Fraction(3 * sizes[s])
            left -= out[s]
        open_ones -= full
    return sizes, out


def test_sources_reach_their_targets(spark):
    rows = documents()
    sizes, want = targets(rows)
    source = {d: s for d, _, s, _ in rows}
    frame = spark.createDataFrame(rows, SCHEMA)
    got = mixed_copies(frame).collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(float(want[s]))
        assert 0 <= r.taken <= 3 * r.size
        taken[s] += r.taken
    for s, t in want.items():
        assert abs(taken[s] - t) <= 0.01 * t + 1, s
    assert sorted(got) == sorted(mixed_copies(frame.repartition(7)).collect())
    mix = mixed(frame)
    assert mix.columns == frame.columns
    assert mix.count() == sum(r.copies for r in got)


def test_no_words_and_no_documents(spark):
    assert [r.taken for r in mixed_copies(spark.createDataFrame([(1, None, None, None), (2, " ", "a", None)], SCHEMA)).collect()] == [0, 0]
    assert mixed_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_the_mix_takes_every_row_as_often_as_told(spark):
    """Rows without doc_id, rows that share one, and columns named like those of the operator."""
    rng = random.Random(6)
    rows = [(None if d % 5 == 0 else d // 2, " ".join(["w"] * rng.randrange(0, 30)), [None, "", "a", "b"][d % 4], d, "x", "y") for d in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies long, size string, key string")
    told = Counter()
    for r in mixed_copies(docs).collect():
        told[r.doc_id, r.size] += r.copies
    got = mixed(docs)
    assert got.columns == docs.columns
    taken = got.collect()
    assert Counter((r.doc_id, len(r.text.split())) for r in taken) == +told
    assert any(r.doc_id is None for r in taken) and {tuple(r) for r in taken} <= set(rows)
