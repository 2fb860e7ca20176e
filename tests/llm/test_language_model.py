import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from folio.llm.elias_fano import EliasFano, encode
from folio.llm.language_model import DISCOUNT, score_texts, train_trigrams


@pytest.mark.parametrize("top, n", [(1, 50), (10, 300), (2 ** 20, 500), (2 ** 63, 400), (5, 1), (0, 3)])
def test_elias_fano_reads_and_searches(top, n):
    rng = np.random.default_rng(top % 97)
    values = np.sort(rng.integers(0, top, n, np.uint64, endpoint=True))
    coded = EliasFano(encode(values, "v"), "v")
    assert (coded[np.arange(n)] == values).all()
    asked = np.concatenate([values, rng.integers(0, top, 200, np.uint64, endpoint=True), values + np.uint64(1)])
    assert (coded.successor(asked) == np.searchsorted(values, asked)).all()


def plain_scores(texts, asked):
    split = lambda t: (t or "").lower().split() + [None]
    words, pairs, triples = Counter(), Counter(), Counter()
    for t in texts:
        words.update(split(t))
        pairs.update(zip([None, *split(t)], split(t)))
        triples.update(zip([None, *split(t)], split(t), split(t)[1:]))
    total, types = sum(words.values()), len(words)
    left = defaultdict(lambda: 1.0)
    for (a, _), n in pairs.items():
        left[a] -= (n - DISCOUNT) / words[a]
    for (a, b, _), n in triples.items():
        left[a, b] -= (n - DISCOUNT) / pairs[a, b]
    single = lambda w: (words[w] + 1) / (total + types + 1)
    two = lambda a, w: (max(pairs[a, w] - DISCOUNT, 0) / words[a] if a in words else 0) + left[a] * single(w)
    three = lambda a, b, w: (max(triples[a, b, w] - DISCOUNT, 0) / pairs[a, b] if pairs[a, b] else 0) + left[a, b] * two(b, w)
    return [(len(split(t)), sum(w in words for w in split(t)), sum(math.log10(single(w)) for w in split(t)),
             math.log10(two(None, split(t)[0]))
             + sum(math.log10(three(*x)) for x in zip([None, *split(t)], split(t), split(t)[1:]))) for t in asked]


def test_scores_equal_their_definition(spark, docs, no_docs):
    texts = ["the cat sat on the mat", "the cat ran", "the dog sat on the cat", None, "", "A a a a"] * 2
    train = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    rows = docs.orderBy("doc_id").collect()
    for model_texts, model in ((texts, train_trigrams(train)), ([], train_trigrams(no_docs))):
        got = score_texts(docs, model).orderBy("doc_id").collect()
        for row, want in zip(got, plain_scores(model_texts, [r["text"] for r in rows])):
            assert (row["n_tokens"], row["n_known"]) == want[:2]
            assert row["base_score"] == pytest.approx(want[2])
            assert row["score"] == pytest.approx(want[3])
    again = score_texts(train, train_trigrams(train)).collect()
    assert [r["score"] for r in again] == pytest.approx([w[3] for w in plain_scores(texts, [r["text"] for r in again])])


def test_pairs_and_triples_seen_once_count(spark):
    train = spark.createDataFrame([("red green blue",), ("pink green grey",), ("blue red",), ("grey pink",)], "text string")
    asked = spark.createDataFrame([(1, "red green blue"), (2, "red green grey"), (3, "red grey green")], "id int, text string")
    score = {r["id"]: r["score"] for r in score_texts(asked, train_trigrams(train)).collect()}
    assert score[1] > score[2] > score[3]


def test_model_is_not_copied_through_the_driver(spark, docs):
    before = set(spark.sparkContext.listFiles)
    assert train_trigrams(docs).files
    assert set(spark.sparkContext.listFiles) == before
