import random
import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import collocations as module
from ordermill.llm.collocations import PhraseIndex, collocations
from tests.llm.helpers import frame

SCHEMA = "text string, lang string, n long"


def by_hand(docs, least=10, top=2000):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in often.items():
        if any(100 * b >= 50 * a for p, b in often.items() if len(p) == 4 and len(words) == 2 and p[0] == lang and tuple(words) in (p[1:3], p[2:4])):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]], k) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for l, r, k in cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
            for lang, rows in sorted(found.items()) for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]


def texts():
    rng = random.Random(8)
    vocabulary = ["the", "Of", "new", "york", "times", "São", "paulo", "x\x1cy", "an", "émigré", "to", "be"]
    docs = []
    for lang in ("aa", "bb", None):
        for _ in range(60):
            words = rng.choices(vocabulary, weights=range(1, 13), k=rng.choice([0, 1, 2, 30, 200]))
            text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for w in words)
            docs.append((text + "in spite of " * rng.choice([0, 2]), lang))
    return docs + [(None, "aa"), ("", None), (" .\n", "cc"), ("once only", "dd"), ("same words " * 3000, "ee"), ("same words " * 3000, "ee")]


@pytest.mark.parametrize("shard", [50, 1 << 20])
def test_ranks_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD", shard)
    docs = texts()
    for top in (2000, 3):
        rows = collocations(frame(spark, [(*row, 1) for row in docs], SCHEMA), top=top).collect()
        assert sorted(map(tuple, rows)) == by_hand(docs, top=top)


def test_intervals_count_every_phrase():
    text = np.random.default_rng(1).integers(0, 5, 3000)
    want = Counter(tuple(text[i:i + k]) for k in (1, 2, 3) for i in range(len(text) - k + 1) if all(text[i:i + k]))
    got = {tuple(map(int, p)): int(n) for words, counts in PhraseIndex(text).phrases() for *p, n in zip(*words, counts)}
    assert got == want


def test_no_documents(spark):
    assert collocations(frame(spark, [], SCHEMA)).collect() == []
