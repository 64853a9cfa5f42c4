import hashlib
import random

import pyarrow as pa

from ordermill.llm.winnowing import GRAM, WINDOW, edited_fingerprints, fingerprint_text, read_fingerprint, winnow
from tests.llm.helpers import frame


def texts(seed=4):
    rng = random.Random(seed)
    return ["".join(rng.choices("abc dé", k=n)) for n in (0, 1, 5, 31, 32, 33, 126, 127, 128, 500, 3000)] + ["a" * 400]


def test_kept_hashes_match_brute_force():
    rows = texts()
    hashes, places, first = winnow(pa.array(rows, pa.large_string()))
    for d, text in enumerate(rows):
        data = text.encode()
        grams = [data[i:i + GRAM] for i in range(max(len(data) - GRAM + 1, min(len(data), 1)))]
        # hashes of single grams, from texts of one gram each
        values = winnow(pa.array(grams, pa.large_binary()))[0].tolist()
        kept = []
        for lo in range(max(1, len(values) - WINDOW + 1)) if values else []:
            part = values[lo:lo + WINDOW]
            least = min(part)
            at = lo + max(i for i, v in enumerate(part) if v == least)
            if not kept or kept[-1] != (least, at):
                kept.append((least, at))
        a, b = first[d], first[d + 1]
        assert list(zip(hashes[a:b].tolist(), places[a:b].tolist())) == kept, len(text)


def test_shared_passages_share_a_hash():
    rng = random.Random(9)
    shared = "".join(rng.choices("abcdefg", k=GRAM + WINDOW - 1))
    sides = [x + shared + y for x, y in (("one side ", " tail"), ("quite another start, ", ""))]
    hashes, _, first = winnow(pa.array(sides, pa.large_string()))
    assert set(hashes[:first[1]].tolist()) & set(hashes[first[1]:].tolist())


def test_a_copied_sentence_is_seen():
    sentence = "The ferry leaves at nine."
    sides = [f"We were told: {sentence} So we went to bed early and slept well.", f"{sentence} Nobody had bought a ticket, as it turned out on the pier."]
    hashes, _, first = winnow(pa.array(sides, pa.large_string()))
    assert set(hashes[:first[1]].tolist()) & set(hashes[first[1]:].tolist())


def test_short_texts_survive_an_edit(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices("abcdefghij klmnop", k=n))) for i, n in enumerate(range(32, 127))]
    got = edited_fingerprints(frame(spark, rows)).collect()
    assert len(got) == len(rows) and all(r.near_edited > 0 for r in got)


def test_fingerprints_can_be_read():
    hashes, places, first = winnow(pa.array(texts(), pa.large_string()))
    for a, b in zip(first[:-1], first[1:]):
        read = read_fingerprint(fingerprint_text(hashes[a:b], places[a:b]))
        assert [x.tolist() for x in read] == [hashes[a:b].tolist(), places[a:b].tolist()]


def test_edits(spark):
    rows = [(i * 2, t) for i, t in enumerate(texts())] + [(100, None), (101, "same " * 100), (102, "same " * 100), (103, "long text " * 100_000)]
    got = {r.doc_id: r for r in edited_fingerprints(frame(spark, rows[::-1])).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest(), doc_id
        assert 0 <= got[doc_id].near_edited <= 1
    assert got[101].near_next == 1 and got[101].fingerprint == got[102].fingerprint
    assert got[100].fingerprint == got[0].fingerprint == ""


def test_one_and_no_document(spark):
    assert [r.near_next for r in edited_fingerprints(frame(spark, [(7, "alone " * 50)])).collect()] == [1.0]
    assert edited_fingerprints(frame(spark, [])).collect() == []
