import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm.clustering import OrchardSearch, assign_clusters, embedding_clusters, fit_centroids


def plain_nearest(points, centroids):
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def plain_clusters(rows, clusters, rounds):
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids, points = np.array([v for _, v in order[:clusters]]), np.array([v for _, v in rows])
    for _ in range(rounds):
        nearest, _ = plain_nearest(points, centroids)
        for c in set(nearest.tolist()):
            centroids[c] = points[nearest == c].sum(axis=0) // (nearest == c).sum()
    return centroids


@pytest.mark.parametrize("span, width, k", [(2, 2, 9), (3, 1, 12), (50, 6, 20), (1, 3, 1)])
def test_search_equals_comparing_with_all(span, width, k):
    """Small spans give many ties and equal centroids."""
    rng = np.random.default_rng(span)
    points, centroids = rng.integers(-span, span + 1, (500, width)), rng.integers(-span, span + 1, (k, width))
    for got, want in zip(OrchardSearch(centroids).nearest(points), plain_nearest(points, centroids)):
        assert (got == want).all()


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-9, 9, 4).tolist()) for i in range(200)] + [(i, [1, 2, 3, 4]) for i in range(200, 300)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("cluster", F.lit("old"))
    centroids = fit_centroids(vectors, 7)
    assert (centroids == plain_clusters(rows, 7, 3)).all()
    nearest, distance = plain_nearest(np.array([v for _, v in rows]), centroids)
    got = {r["vec_id"]: (r["cluster"], r["distance"]) for r in assign_clusters(vectors, centroids).collect()}
    assert got == {i: (int(nearest[i]), int(distance[i])) for i in range(300)}


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (None, [9, 9])], "vec_id long, vector array<long>")
    assert fit_centroids(vectors, 16, rounds=1).tolist() == [[6, 6], [5, 5]]
    assert fit_centroids(vectors, 16).tolist() == [[9, 9], [5, 5]]
    none = vectors.limit(0)
    assert assign_clusters(none, fit_centroids(none)).count() == 0


def test_all_embeddings(spark, tmp_path):
    """Vectors of another length, or with null or non-finite components, take no part."""
    rng = np.random.default_rng(4)
    good = [(i, rng.normal(0, 0.1, 64).tolist()) for i in range(60)]
    odd = [(90, None), (91, []), (92, [0.1] * 63), (93, [None] + [0.1] * 63), (94, [float("nan")] + [0.1] * 63),
           (95, [float("inf")] + [0.1] * 63)]
    spark.createDataFrame(good + odd, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [(i, np.floor(np.array(v) * 64).astype(int).tolist()) for i, v in good]
    centroids = plain_clusters(rows, 16, 3)
    nearest, distance = plain_nearest(np.array([v for _, v in rows]), centroids)
    want = {(i, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()),
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for i, c, d in zip(range(60), nearest, distance)}
    assert set(map(tuple, embedding_clusters(spark, str(tmp_path)).collect())) == want
