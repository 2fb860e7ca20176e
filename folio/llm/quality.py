"""A quality classifier: a support vector machine on Naive Bayes features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.frames import add_columns, in_fold
from folio.sources.tables import read_table

BINS = 1 << 16
# The classifier is fitted on at most this many labelled documents, those with the smallest hashes.
SAMPLE_ROWS = 12_000
ACCEPTED = 0.7
PIECE = 1 << 20
# Lengths of runs of one repeated word that are features of their own.
RUNS = 4
EPOCHS = 12
COST = 1.0


def features(text: str | None) -> np.ndarray:
    """The hashed byte trigrams of a text and its runs of one repeated word, as sorted bins."""
    seen = np.zeros(BINS, bool)
    data = (text or "").encode("utf-8", "surrogatepass")
    for start in range(0, len(data), PIECE):
        piece = data[start:start + PIECE + 2]
        codes = np.frombuffer(b" " + piece + b" ", np.uint8).astype(np.uint32)
        mixed = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(0x9E3779B1)
        seen[mixed >> np.uint32(16)] = True
        words = piece.split()
        again = np.fromiter(map(bytes.__eq__, words, words[1:]), bool, max(0, len(words) - 1))
        for run in range(RUNS):
            if not again.any():
                break
            seen[run] = True
            again = again[1:] & again[:-1]
    return np.flatnonzero(seen)


def fit_svm(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float = COST) -> np.ndarray:
    """Weights of a linear hinge-loss model on scaled indicators, by dual coordinate descent.

    Row vectors hold the class log-count ratios of their bins at length 1. The
    last weight is the bias. Rows of the rarer class cost more, so that both
    classes weigh the same.
    """
    weights = np.zeros(len(ratios) + 1)
    scaled = [np.append(ratios[r] / max(np.linalg.norm(ratios[r]), 1e-9), 1.0) for r in rows]
    places = [np.append(r, len(ratios)) for r in rows]
    limits = np.where(signs > 0, cost * len(signs) / (2 * (signs > 0).sum()), cost * len(signs) / (2 * (signs < 0).sum()))
    duals = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[places[i]] @ scaled[i]) - 1
            dual = min(max(duals[i] - gradient / 2, 0.0), limits[i])
            if dual != duals[i]:
                weights[places[i]] += (dual - duals[i]) * signs[i] * scaled[i]
                duals[i] = dual
    return weights


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of the good class (Platt's fit)."""
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    aim, x = np.where(good, high, low), np.stack([margins, np.ones_like(margins)])
    fit = np.array([2.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(fit @ x, -30, 30)))
        fit = fit - np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - aim) + 1e-3 * fit)
    return max(float(fit[0]), 1e-3), float(fit[1])


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id",
                sample_rows: int = SAMPLE_ROWS) -> Callable[[str | None], float]:
    """Learn a score from 0 to 1 from ``labels`` (``key``, ``quality`` 0 or 1).

    At most ``sample_rows`` labelled documents are used. A fifth of them is kept
    from the first fit to turn its margins into probabilities. With labels of
    one class only, or none, every text scores that class's share, or 1.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col(key).isNotNull()).select(key, "quality")
              .orderBy(F.xxhash64(key), key, "quality").limit(sample_rows))
    marked = docs.select(key, "text").join(F.broadcast(sample), key).drop(key)
    found = add_columns(marked, ["text"], "bins array<int>", lambda texts: [[features(t) for t in texts]]).drop("text")
    table = found.toArrow()
    good = np.array(table["quality"].to_pylist(), bool)
    if good.all() or not good.any():
        share = float(good.mean()) if len(good) else 1.0
        return lambda text: share
    rows = [row.values.to_numpy() for row in table["bins"]]
    order = sorted(range(len(rows)), key=lambda i: (len(rows[i]), rows[i].tobytes(), good[i]))
    rows, good = [rows[i] for i in order], good[order]
    sums = np.ones((2, BINS))
    for row, sign in zip(rows, good):
        sums[int(sign), row] += 1
    ratios = np.log(sums[1] / sums[1].sum()) - np.log(sums[0] / sums[0].sum())
    signs = np.where(good, 1.0, -1.0)
    apart = np.arange(len(rows)) % 5 == 0
    if len(set(signs[~apart])) < 2 or len(set(signs[apart])) < 2:
        apart[:] = False
    first = fit_svm([r for r, a in zip(rows, apart) if not a], signs[~apart], ratios)
    held = apart if apart.any() else ~apart
    slope, offset = _logistic(np.array([_margin(r, first, ratios) for r, h in zip(rows, held) if h]), good[held])
    weights = fit_svm(rows, signs, ratios).astype(np.float32)
    ratios = ratios.astype(np.float32)

    def score(text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(slope * _margin(features(text), weights, ratios) + offset, -30, 30))))

    return score


def _margin(row: np.ndarray, weights: np.ndarray, ratios: np.ndarray) -> float:
    scaled = ratios[row]
    return float(weights[row] @ scaled / max(np.linalg.norm(scaled), 1e-9) + weights[-1])


def score_quality(docs: DataFrame, score: Callable[[str | None], float], column: str = "score") -> DataFrame:
    """Add each text's quality score; null counts as empty, and an existing ``column`` is replaced."""
    return add_columns(docs, ["text"], f"{column} double", lambda texts: [[score(t) for t in texts]])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learned from three quarters of the labelled ones."""
    docs, held_out = read_table(spark, root, "documents"), in_fold("doc_id", 4, 2)
    score = fit_quality(docs, read_table(spark, root, "labels").where(~held_out))
    return (score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), score).drop("text")
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """Drop the documents that score below ``accepted``."""
    scored = score_quality(docs, fit_quality(docs, labels), "_quality")
    return scored.where(F.col("_quality") >= accepted).select(*docs.columns)
