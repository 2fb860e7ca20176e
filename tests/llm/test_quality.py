import random

from folio.llm.quality import features, fit_quality, keep_good, score_quality


def rows(n, seed):
    """Made-up prose (1) and made-up shouting or stuttering (0)."""
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choice(["ka", "lo", "mi", "ten", "ur"]) for _ in range(3)) for _ in range(rng.randrange(5, 60))]
        kind = rng.randrange(4)
        text = " ".join(words)
        yield i, [text, text, text.upper() + "!!", " ".join(w for w in words for _ in range(9))][kind], int(kind < 2)


def test_held_out_accuracy(spark):
    train = spark.createDataFrame(list(rows(400, 0)), "doc_id long, text string, quality int")
    score = fit_quality(train, train.select("doc_id", "quality"))
    held_out = list(rows(200, 1))
    assert sum((score(t) >= 0.7) == bool(q) for _, t, q in held_out) >= 195
    kept = keep_good(train.drop("quality"), train.select("doc_id", "quality"))
    assert kept.columns == ["doc_id", "text"] and 150 < kept.count() < 250


def test_runs_of_a_word_are_features():
    assert {0, 1, 2} <= set(features("so so so so")) and not {0, 1, 2} & set(features("so it is so"))


def test_odd_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (6, 1), (7, 0), (8, None), (None, 0), (99, 1)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(scored) == docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert fit_quality(docs, labels.where("quality = 1"))("any") == 1.0
    assert fit_quality(no_docs, labels)(None) == 1.0
