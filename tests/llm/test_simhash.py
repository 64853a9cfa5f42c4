import random
import re

import xxhash

from ordermill.llm import simhash
from ordermill.llm.simhash import near_links, simhash_components
from tests.llm.helpers import frame, sentence


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components_by_hand(prints):
    """The smallest id that links of at most two bits lead to, for every id."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if root[j] < root[i] and (prints[i] ^ prints[j]).bit_count() <= 2:
                    root[i], changed = root[j], True
    return root


def texts():
    rng = random.Random(11)
    docs = []
    for _ in range(25):
        base = sentence(rng, rng.choice([1, 2, 3, 40, 300, 900]))
        for _ in range(rng.choice([1, 2, 6])):
            words = list(base)
            if len(words) > 30:
                words[rng.randrange(len(words))] = "changed"
            docs.append((len(docs) + 5, " ".join(words)))
    return docs + [(900, None), (901, ""), (902, " \t\n"), (903, docs[0][1].upper()), (904, "Ünï x\x1cy Ä b")]


def test_components_match_brute_force(spark):
    docs = texts()
    prints = {d: fingerprint_by_hand(text) for d, text in docs}
    want = components_by_hand(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(frame(spark, docs)).collect()}
    assert got == {d: (f"{prints[d]:016x}", want[d]) for d in prints}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_links_within_crowds_join_all_that_are_close(spark, monkeypatch):
    rng = random.Random(3)
    prints = set()
    for _ in range(4):  # crowds around a common value, and a few apart from them
        centre = rng.getrandbits(64)
        for _ in range(60):
            prints.add(centre ^ sum(1 << rng.randrange(64) for _ in range(rng.choice([0, 1, 2, 3, 4]))) & (1 << 64) - 1)
    prints |= {rng.getrandbits(64) for _ in range(50)}
    byid = {signed(p): p for p in prints}
    want = components_by_hand(byid)
    for bucket in (1, 8, 64):
        monkeypatch.setattr(simhash, "BUCKET", bucket)
        links = near_links(frame(spark, [(p,) for p in byid], "fingerprint long")).collect()
        assert all((byid[r.a] ^ byid[r.b]).bit_count() <= 2 for r in links)
        root = {i: i for i in byid}

        def top(i):
            while root[i] != i:
                i = root[i]
            return i
        for r in links:
            x, y = sorted((top(r.a), top(r.b)))
            root[y] = x
        assert {i: top(i) for i in byid} == want


def test_rows_without_id_and_repeated_rows(spark):
    rows = simhash_components(frame(spark, [(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "quite another text here")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 7), (7, 7), (7, 7)]


def test_no_documents(spark):
    assert simhash_components(frame(spark, [])).collect() == []
