"""All addresses and numbers here are made up."""

import hashlib
import random
import re

from ordermill.llm.disclosure import KINDS, base_spans, personal_data, sanitised, sanitised_documents
from tests.llm.helpers import frame, sentence


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def by_hand(text):
    """Plain searches with the patterns of each kind."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
    return sorted(found)


def test_base_spans_match_the_patterns():
    rng = random.Random(8)
    pieces = ["@", ".", "-", " ", "+", "(", "é", "a", "b.c", "x@y.z", "1", "25", "300", "1.2.3.4", "4111 1111 1111 1111", "+49 (30) 123-45678", "%", "_", "٣", "\n", "00", "0000000000", "18"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert base_spans(text) == by_hand(text), text


def documents():
    rng = random.Random(1)
    rows = []
    for d in range(60):
        words = sentence(rng, 40, 60)
        if d < 6:
            words[20:20] = ["zorblatt", "zo@firm.example"]
        rows.append((d, "É " + " ".join(words)))
    return rows + [(100, None), (100, None), (101, ""), (102, "10.0.0.1 " * 20_000)]


def test_words_that_name_an_entity_are_found(spark):
    rows = documents()
    got = personal_data(frame(spark, [(*r, "x") for r in rows], "doc_id long, text string, spans string")).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        text = texts[r.doc_id] or ""
        base = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in by_hand(text))
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("term")) == base
        # its neighbours are chance words, so the word stands in several contexts
        terms = {text[int(a):int(b)] for k, a, b in (s.split(":") for s in r.spans.split(",") if s) if k == "term"}
        assert ("zorblatt" in terms) == (r.doc_id < 6)
        if r.doc_id < 6:
            clean = sanitised(text, r.spans)
            assert "zorblatt" not in clean and "firm" not in clean and "<email>" in clean


def terms_of(spark, texts):
    """The terms found in each text."""
    got = personal_data(frame(spark, list(enumerate(texts)))).collect()
    return {r.doc_id: {texts[r.doc_id][int(a):int(b)] for k, a, b in (s.split(":") for s in r.spans.split(",") if s) if k == "term"} for r in got}


def test_copies_of_a_text_hide_no_name(spark):
    rng = random.Random(2)
    texts = [" ".join([*sentence(rng, 20), "zorblatt", "zo@firm.example", *sentence(rng, 20)]) for _ in range(6)]
    found = terms_of(spark, texts + texts[:1] * 7)
    assert len(found) == 13 and all("zorblatt" in terms for terms in found.values())


def test_copies_of_a_text_prove_nothing(spark):
    rng = random.Random(3)
    texts = [" ".join([*sentence(rng, 20), "zorblatt", "zo@firm.example", *sentence(rng, 20)]) for _ in range(2)]
    assert not any(terms_of(spark, texts * 5).values())


def test_a_signature_under_many_texts_counts_for_each(spark):
    rng = random.Random(4)
    letters = [" ".join([*sentence(rng, 40), "regards zorblatt zo@firm.example"]) for _ in range(30)]
    others = [" ".join([*sentence(rng, 40), "regards"]) for _ in range(40)]
    found = terms_of(spark, letters + others)
    assert all(("zorblatt" in terms) == (d < 30) and "regards" not in terms for d, terms in found.items())


def test_no_documents(spark):
    assert personal_data(frame(spark, [])).collect() == []


def test_overlapping_spans_leave_nothing():
    assert sanitised("abcdefg", "email:0:3,phone:2:5,term:5:6") == "<email>g"


def test_documents_without_personal_data(spark):
    """Rows with a repeated or no doc_id keep their own text."""
    rng = random.Random(5)
    texts = [" ".join([*sentence(rng, 10), "zorblatt", "zo@firm.example", *sentence(rng, 10)]) for _ in range(6)]
    rows = [(None if i % 2 else 7, t, i, "x") for i, t in enumerate([*texts, "plain words", None, ""])]
    got = sorted(sanitised_documents(frame(spark, rows, "doc_id long, text string, row long, spans string")).collect(), key=lambda r: r.row)
    want = [t.replace("zorblatt", "").replace("zo@firm.example", "<email>") for t in texts] + ["plain words", None, ""]
    assert [tuple(r) for r in got] == [(d, w, i, x) for (d, _, i, x), w in zip(rows, want)]
