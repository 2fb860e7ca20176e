import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm import topk


def brute(rows, queries, k):
    want = set()
    for q, x in queries:
        best = sorted((-int(np.dot(x, y)), i) for i, y in rows if i != q)[:k]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return want


@pytest.mark.parametrize("bins, top", [(4, 3), (1024, 40), (64, 100_000)])
def test_equals_sorting_all_scores(spark, monkeypatch, bins, top):
    monkeypatch.setattr(topk, "BINS", bins)
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-top, top, 5).tolist()) for i in range(150)] + [(i, [top] * 5) for i in range(150, 220)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_scores(vectors, vectors.where("vec_id % 20 = 0"), 4)
    assert set(map(tuple, got.collect())) == brute(rows, [r for r in rows if r[0] % 20 == 0], 4)


def test_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 5)
    rows = [(i, [i % 7, i % 5]) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert set(map(tuple, topk.top_scores(vectors, vectors.where("vec_id < 17"), 3).collect())) == brute(rows, rows[:17], 3)


def test_odd_rows(spark):
    rows = [(0, [0.5, 1.0]), (1, [0.999, -0.001]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 0.0]), (6, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, e array<float>").select(
        "vec_id", topk.quantised(F.col("e")).alias("vector"), F.lit(0).alias("score"))
    got = topk.top_scores(vectors, vectors, 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 6, 384 * 256), (0, 2, 1, 128 * 255 - 256), (1, 1, 6, 254 * 256),
                                       (1, 2, 0, 128 * 255 - 256), (6, 1, 0, 384 * 256), (6, 2, 1, 254 * 256)]
    assert topk.top_scores(vectors.limit(0), vectors.limit(0)).count() == 0
