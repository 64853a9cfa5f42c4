import math
import random
import re
from collections import Counter

from ordermill.llm import ball_search
from ordermill.llm.ball_search import ranked
from tests.llm.helpers import frame, sentence


def by_hand(docs, items, top):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(d, Counter(terms(text))) for d, text in docs if terms(text)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item in sorted({i for i, _ in items}):
        query, scores = {t for i, text in items if i == item for t in terms(text)}, []
        for d, counts in held:
            m = 50 + 50 * sum(counts.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in query if counts[t])
            if score:
                scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return out


def texts():
    rng = random.Random(2)
    docs = [(d, " ".join(sentence(rng, rng.choice([1, 5, 50, 400]), 600))) for d in range(400)]
    docs += [(1000 + k, docs[7][1]) for k in range(70)]  # more equal documents than are listed
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, "Äther ÄTHER x_y 42"), (2004, docs[3][1].upper())]
    items = [(f"i{k}", " ".join(docs[k][1].split()[:30])) for k in range(12)]
    items += [("odd", "äther 42 Y"), ("null", None), ("blank", " "), ("i3", docs[9][1]), ("absent", "zzz")]
    rng.shuffle(docs)
    return docs, items


def test_ranks_match_brute_force(spark, monkeypatch):
    docs, items = texts()
    want = by_hand(docs, items, 50)
    for tree, leaf, terms, whole in ((4096, 128, 1 << 13, 1 << 18), (100, 4, 40, 200)):
        for name, value in (("TREE", tree), ("LEAF", leaf), ("TREE_TERMS", terms), ("PASS_TERMS", whole)):
            monkeypatch.setattr(ball_search, name, value)
        rows = ranked(frame(spark, docs), frame(spark, items, "item_id string, text string")).collect()
        assert sorted(map(tuple, rows)) == want


def test_subtrees_are_left_out():
    import numpy as np
    rng = np.random.default_rng(4)
    group = np.repeat(np.arange(32), 64)  # documents of 32 topics with terms of their own
    row, col = np.repeat(np.arange(len(group)), 5), (group[:, None] * 10 + rng.integers(0, 10, (len(group), 5))).ravel()
    docs = ball_search.Vectors(*np.unique(np.stack([row, col]), axis=1), np.full(len(np.unique(row * 1000 + col)), 100.0), len(group), 320)
    weights = np.zeros((1, 320))
    weights[0, 20:30] = 7
    search = ball_search.Search(weights, 5)
    search.run(docs, np.arange(len(group)))
    assert len(search.doc) == 5 and search.scored < len(group) / 4


def test_documents_without_id_and_empty_tables(spark):
    items = frame(spark, [(1, "one two")], "item_id long, text string")
    rows = ranked(frame(spark, [(None, "one"), (5, "one"), (5, "one"), (6, "other")]), items).collect()
    assert [(r.rank, r.doc_id) for r in sorted(rows)] == [(1, None), (2, 5), (3, 5)]
    assert ranked(frame(spark, []), items).collect() == []
    assert ranked(frame(spark, [(1, "one")]), frame(spark, [], "item_id long, text string")).collect() == []
