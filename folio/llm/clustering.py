"""K-means over integer vectors, each assigned by Orchard's search."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.frames import checkpointed
from folio.llm.topk import quantised
from folio.sources.tables import read_table

CLUSTERS = 16
ROUNDS = 3
SEED = 1
COMPONENTS = 64
# Vectors searched at once in a task.
BLOCK = 4096


class OrchardSearch:
    """Nearest centroid without comparing with all of them.

    Each centroid knows the others in order of their distance from it. A search
    walks down the list of the best centroid so far and moves to another list
    when that one's centroid is closer. It stops where the list goes on beyond
    twice the distance to the best one, as nothing further out can be closer.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.lists, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's centroid and squared distance; ties go to the smaller number."""
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, 0] = True
        place = np.zeros(len(points), np.int64)
        left = np.arange(len(points))
        while len(left := left[place[left] < len(self.centroids)]):
            # Squared distances: twice as far is four times as much. What is exactly as far can still tie.
            left = left[self.apart[best[left], place[left]] <= 4 * distance[left]]
            other = self.lists[best[left], place[left]]
            place[left] += 1
            new = ~visited[left, other]
            at, other = left[new], other[new]
            visited[at, other] = True
            found = ((points[at] - self.centroids[other]) ** 2).sum(axis=1)
            closer = (found < distance[at]) | (found == distance[at]) & (other < best[at])
            at = at[closer]
            best[at], distance[at], place[at] = other[closer], found[closer], 0
        return best, distance


def _points(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per cluster the sum of its vectors, with their number behind it."""
    search, width = OrchardSearch(centroids), centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), width + 1), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                points = _points(batch.column(0).slice(start, BLOCK), width)
                np.add.at(sums, search.nearest(points)[0], np.column_stack([points, np.ones(len(points), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "part"])

    parts = vectors.select("vector").mapInArrow(run, "place bigint, part bigint")
    sums = np.zeros((len(centroids), width + 1), np.int64)
    for row in parts.groupBy("place").agg(F.sum("part").alias("total")).collect():
        sums.flat[row["place"]] = row["total"]
    return sums


def fit_centroids(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> np.ndarray:
    """Centroids of ``vectors`` (``vec_id``, ``vector``: integers, all of one length, none null).

    They start as the vectors whose ids have the smallest SHA-256 together with
    ``seed``; vectors without an id start none. In each round every non-empty
    cluster's centroid becomes the floor of its vectors' mean. Fewer vectors
    than ``clusters`` give as many centroids, none give none. Distances and sums
    are exact for components below 2 ** 27 in size.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").select(order.alias("place"), "vector").orderBy("place", "vector").limit(clusters)
    centroids = np.array([r["vector"] for r in first.collect()], np.int64)
    for _ in range(rounds if len(centroids) else 0):
        sums = _cluster_sums(vectors, centroids)
        held = sums[:, -1] > 0
        centroids[held] = sums[held, :-1] // sums[held, -1:]
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector; no rows without centroids."""
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false")
    search, kind = OrchardSearch(centroids), vectors.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                cluster, distance = search.nearest(_points(part.column(1), centroids.shape[1]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "vector").mapInArrow(run, f"vec_id {kind}, cluster int, distance bigint")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen clusters of all embeddings, with each cluster's spread and a digest of its centroid."""
    vectors = (read_table(spark, root, "embeddings").where(F.size("embedding") == COMPONENTS)
               .select("vec_id", quantised(F.col("embedding"), 64.0).alias("vector")).where("vector is not null"))
    centroids = fit_centroids(vectors)
    assigned = checkpointed(assign_clusters(vectors, centroids))
    spread = {r["cluster"]: r["spread"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    rows = [(c, s, sum(spread.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
            for c, s in spread.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
