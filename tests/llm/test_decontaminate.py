import random
from collections import Counter

import pytest

from ordermill.llm.decontaminate import contaminated, without_items
from tests.llm.helpers import frame, sentence


def shingles(words, k):
    return Counter(tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1)))


def by_hand(docs, items, least=0.8):
    """Best weighted similarity of every item with every window of its length."""
    found = {}
    for d, text in docs:
        words = (text or "").lower().split()
        for i, item in items:
            own = (item or "").lower().split()
            if not own:
                continue
            k = min(5, len(own))
            want = shingles(own, k)
            for at in range(max(1, len(words) - len(own) + 1)):
                window = words[at:at + len(own)]
                if len(window) < k:
                    continue
                have = shingles(window, k)
                common = sum((want & have).values())
                likeness = common / sum((want | have).values())
                if likeness >= least:
                    found[d, i] = max(found.get((d, i), 0), likeness)
    return found


def test_every_passage_is_found_and_nothing_else(spark):
    rng = random.Random(3)
    items = [(i, " ".join(sentence(rng, rng.choice([3, 8, 20, 60, 120])))) for i in range(30)]
    docs = []
    for d in range(80):
        words = sentence(rng, rng.randrange(0, 300))
        if d % 2:
            held = rng.choice(items)[1].split()
            if d % 4 == 1 and len(held) > 50:
                held[rng.randrange(len(held))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = held
        docs.append((d, " ".join(words).capitalize()))
    docs += [(100, None), (101, ""), (102, items[0][1]), (102, items[0][1])]
    items += [(50, None), (51, "  "), (52, items[3][1])]
    got = {(r.doc_id, r.item_id): r.similarity for r in contaminated(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect()}
    assert got == pytest.approx(by_hand(docs, items))
    assert len(got) > 40


def test_clean_documents_keep_all_columns(spark):
    docs = frame(spark, [(1, "one two three four five six", "x"), (2, "quite another text with no such passage", "y"), (3, None, "z")],
                 "doc_id long, text string, item_id string")
    items = frame(spark, [(7, "One, two; three four FIVE six!")], "item_id long, text string")
    assert sorted(map(tuple, without_items(docs, items).select("doc_id", "item_id").collect())) == [(2, "y"), (3, "z")]


def test_nothing_to_compare(spark):
    docs, items = frame(spark, [(1, "a b c d e f")]), frame(spark, [], "item_id long, text string")
    assert contaminated(docs, items).collect() == []
    assert contaminated(docs.limit(0), frame(spark, [(1, "a b c d e f")], "item_id long, text string")).collect() == []
