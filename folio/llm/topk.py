"""Exact search for the k highest inner products, by histogram selection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.frames import checkpointed
from folio.sources.tables import read_table

# Queries held by every task at once, candidates scored at once, and histogram bins per query.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 1024
BINS = 1024


def quantised(vector: Column, scale: float = 256.0) -> Column:
    """floor(scale * x) of every component; null if a component is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of one width; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _scores(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, exact: type, report, schema: str) -> DataFrame:
    """Score all ``rows`` against a block of queries and hand blocks of scores to ``report``."""
    turned = queries.T.astype(exact)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CANDIDATE_BLOCK):
                part = batch.slice(start, CANDIDATE_BLOCK)
                names = part.column(0).to_numpy(zero_copy_only=False)
                scores = (_matrix(part.column(1), len(turned)).astype(exact) @ turned).astype(np.int64)
                yield from report(names, scores, names[:, None] != ids[None, :])

    return rows.mapInArrow(run, schema)


def _kth_scores(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, exact: type, k: int, reach: np.ndarray) -> np.ndarray:
    """Each query's k-th highest score, or the lowest possible one if there are fewer candidates.

    Scores lie within -reach..reach. Every round counts, over all rows, the
    scores in equal bins of the range that is left, and goes on in the bin that
    holds the k-th.
    """
    low, high, wanted = -reach, reach.copy(), np.full(len(ids), k)
    while (low < high).any():
        width = (high - low) // BINS + 1

        def count(names, scores, others, low=low, high=high, width=width):
            query = np.nonzero(hits := (others & (scores >= low) & (scores <= high)))[1]
            bins = ((high - scores) // width)[hits]
            places, counts = np.unique(query * BINS + bins, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts)], names=["place", "n"])

        upto = Window.partitionBy("query").orderBy("place")
        need = F.element_at(F.lit(wanted.tolist()), (F.col("query") + 1).cast("int"))
        ends = (_scores(rows, ids, queries, exact, count, "place bigint, n bigint")
                .groupBy("place").agg(F.sum("n").alias("n"))
                .withColumn("query", F.floor(F.col("place") / BINS))
                .withColumn("above", F.sum("n").over(upto) - F.col("n"))
                .where((F.col("above") < need) & (F.col("above") + F.col("n") >= need))
                .select("query", F.pmod("place", F.lit(BINS)).alias("bin"), "above").toPandas())
        at, bins = ends["query"].to_numpy(np.int64), ends["bin"].to_numpy(np.int64)
        few = np.ones(len(ids), bool)
        few[at] = False
        wanted[at] -= ends["above"].to_numpy(np.int64)
        top = high[at] - bins * width[at]
        low[at], high[at] = np.maximum(low[at], top - width[at] + 1), top
        high[few] = low[few]
    return low


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates of ``vectors`` with the highest inner product for each query.

    Both have ``vec_id`` and an integer array ``vector``; null ones take no
    part. Rows with the query's own id are no candidates, and a repeated query
    is asked once. Ties go to the smaller ``vec_id``; a repeated candidate
    counts as often as it stands there. Queries are taken in blocks of bounded
    size, each against all vectors. Returns ``query_id``, ``rank``, ``vec_id``
    and ``score``.
    """
    rows = vectors.select("vec_id", "vector").where("vector is not null and vec_id is not null")
    asked = checkpointed(queries.select("vec_id", "vector").where("vector is not null and vec_id is not null")
                         .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    span = rows.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.max(F.size("vector"))).first()
    largest, width = int(span[0] or 0), int(span[1] or 0)
    blocks = -(-asked.count() // QUERY_BLOCK)
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        if not len(part):
            continue
        ids, matrix = part["vec_id"].to_numpy(), _matrix(part["vector"].combine_chunks(), width)
        reach = np.abs(matrix).sum(axis=1) * largest
        exact = np.float64 if reach.max() < 2 ** 53 else np.int64
        least = _kth_scores(rows, ids, matrix, exact, k, reach)

        def best(names, scores, others, ids=ids, least=least):
            place, query = np.nonzero(others & (scores >= least))
            values = scores[place, query]
            order = np.lexsort((names[place], -values, query))
            query, place, values = query[order], place[order], values[order]
            first = np.searchsorted(query, query)
            top = np.arange(len(query)) - first < k
            yield pa.RecordBatch.from_arrays([pa.array(ids[query[top]]), pa.array(names[place[top]]), pa.array(values[top])],
                                             names=["query_id", "vec_id", "score"])

        hits = _scores(rows, ids, matrix, exact, best, "query_id bigint, vec_id bigint, score bigint")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = rows.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_scores(vectors, vectors.where("vec_id % 50 = 0"))
