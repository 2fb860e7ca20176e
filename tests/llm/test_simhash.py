import random

import numpy as np
import xxhash

from folio.llm import simhash
from folio.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, near):
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if near(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprints_equal_their_definition():
    for text in [None, "", "one", "One two", "a b c", "A b C d é " * 30, "x " * 40_000]:
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_tiles_find_the_groups_of_a_full_comparison(monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    rng = random.Random(0)
    seeds = [rng.getrandbits(64) for _ in range(8)]
    values = sorted({s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for s in seeds for _ in range(5)})
    want = plain_groups(values, lambda a, b: (a ^ b).bit_count() <= 2)
    groups = simhash.link_tiles(np.array(values, np.uint64), 2)
    assert len(set(groups)) == len(set(want.values()))
    assert len({(g, want[v]) for g, v in zip(groups, values)}) == len(set(groups))


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200), (200, 300)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {300: 200}


def test_near_copies_form_groups(spark):
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(400)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(base)] + [(100 + i, t + " end") for i, t in enumerate(base)]
    rows += [(200 + i, base[0]) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = plain_groups(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for i, p in sorted(prints.items()):
        first.setdefault(want[p], i)
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: first[want[p]] for i, p in prints.items()}


def test_odd_rows(docs, no_docs):
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 6, 7, 8]
    assert simhash.near_duplicates(no_docs).count() == 0
