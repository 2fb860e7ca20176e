import random

import pytest

from folio.llm.periodic_runs import collapse, find_runs, periodic_runs


def plain_runs(words, repeats, least):
    """Every stretch with every period, keeping the smallest period of each."""
    best = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, repeats * period):
                best.setdefault((start, end), period)
            start = end - period + 1
    return sorted((s, e - s, p) for (s, e), p in best.items())


@pytest.mark.parametrize("letters, repeats, least", [(1, 4, 6), (2, 4, 6), (2, 3, 3), (3, 3, 4), (4, 3, 6)])
def test_equals_trying_every_period(letters, repeats, least):
    rng = random.Random(letters)
    for _ in range(300):
        words = [rng.randrange(letters) for _ in range(rng.randrange(60))]
        part = words[:rng.randrange(1, 9)]
        words = words + part * rng.randrange(9) + part[:1] + words[5:9]
        runs = find_runs(words, repeats, least)
        assert list(map(tuple, runs.tolist())) == plain_runs(words, repeats, least)
        dropped = {i for s, n, p in runs.tolist() for i in range(s + p, s + n)}
        assert collapse(words, runs) == [w for i, w in enumerate(words) if i not in dropped]


def test_long_repeats():
    """A text of one word, and a long period inside other words."""
    assert find_runs(["a"] * 20_000).tolist() == [[0, 20_000, 1]]
    period = list(range(1000))
    assert find_runs([-1, -2, *period * 5, -3]).tolist() == [[2, 5000, 1000]]


def test_odd_rows(spark, docs, no_docs):
    got = {r["doc_id"]: (r["runs"], r["collapsed"]) for r in periodic_runs(docs).collect()}
    assert got[3] == got[4] == got[5] == ([], "")
    assert got[7] == ([(0, 50_000, 1)], "word")
    assert got[1][1] == docs.where("doc_id = 1").first()["text"]
    assert periodic_runs(no_docs).count() == 0
