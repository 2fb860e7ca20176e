import random
from collections import Counter

import numpy as np
import pytest

from folio.llm import substrings
from folio.llm.substrings import ReferenceIndex, drop_repeats, repeated_windows


def plain_kept(texts, window):
    """What stays of each text when all windows are counted."""
    texts = [(t or "").split() for t in texts]
    counts = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    kept = []
    for t in texts:
        gone = {j for i in range(len(t) - window + 1) if counts[tuple(t[i:i + window])] > 1 for j in range(i, i + window)}
        kept.append((len(t), len(gone), " ".join(w for i, w in enumerate(t) if i not in gone)))
    return kept


def corpus(rng, letters, n):
    """Made-up texts that share passages of all lengths, some of them whole copies."""
    word = lambda: str(rng.randrange(letters))
    passages = [[word() for _ in range(rng.randrange(3, 40))] for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [word() for _ in range(rng.randrange(25))] for _ in range(5)]
        texts.append(" ".join(w for p in parts for w in p[rng.randrange(3):]))
    return texts + texts[:n // 5] + [texts[0]] * 5


def test_parsing_finds_all_repeated_windows():
    rng = random.Random(1)
    for _ in range(200):
        window, letters = rng.randrange(1, 9), rng.choice([1, 2, 4, 20])
        texts = [np.array([rng.randrange(letters) for _ in range(rng.randrange(1, 40))], np.uint64) for _ in range(4)]
        index = ReferenceIndex(texts)
        places = repeated_windows(index, index.starts, np.array(list(map(len, texts))), window)
        counts = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
        want = {int(s) + i for s, t in zip(index.starts, texts) for i in range(len(t) - window + 1)
                if counts[tuple(t[i:i + window])] > 1}
        assert set(places.tolist()) == want


@pytest.mark.parametrize("letters, window, block, held", [(1000, 9, 2000, 20_000), (1000, 9, 3, 10), (3, 12, 20, 50), (60, 2, 2000, 100)])
def test_equals_counting_all_windows(spark, monkeypatch, letters, window, block, held):
    """Crowded anchors, blocks beside each other, and words of few kinds."""
    monkeypatch.setattr(substrings, "BLOCK_PIECES", block)
    monkeypatch.setattr(substrings, "HELD_PIECES", held)
    texts = corpus(random.Random(letters), letters, 60)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in drop_repeats(docs, window).collect()}
    assert got == dict(enumerate(plain_kept(texts, window)))
    assert 0 < sum(n for _, n, _ in got.values()) < sum(n for n, *_ in got.values())


def test_passages_that_repeat_within_one_piece(spark):
    """One word over and over, and a line said twice that overlaps itself, each in a text of its own."""
    others = lambda name: " ".join(f"{name}{i}" for i in range(30))
    texts = [f"{others('a')} {'so ' * 38} {others('b')}", f"{others('c')} {'now and then ' * 14} {others('d')}", others("e")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r["n_words"], r["n_removed"], r["kept"]) for r in drop_repeats(docs).sort("doc_id").collect()]
    assert got == plain_kept(texts, 35) and got[0][1] == 38 and got[1][1] == 42


def test_odd_rows(spark, docs, no_docs):
    got = sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in drop_repeats(docs).collect())
    assert got == [(1, 14, 0), (2, 14, 0), (3, 0, 0), (4, 0, 0), (5, 0, 0), (6, 11, 0), (7, 50_000, 50_000),
                   (7, 50_000, 50_000), (8, 1, 0)]
    assert set(docs.columns) < set(drop_repeats(docs).columns)
    assert drop_repeats(no_docs).count() == 0
