"""Statistical risk factors and sector inference from return co-movement.

Principal factors are found by subspace (block power) iteration on the return
covariance without ever forming it: each step is two distributed products,
X V (grouped by date) and X^T U (grouped by security), over the long table of
demeaned returns. Only k x k matrices (k factors) reach the driver, for the
orthonormalisation and the final rotation.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.gold import usable_price

N_FACTORS = 3
ITERATIONS = 12
MIN_RETURNS = 63


def demeaned_returns(sec_returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """(ticker, trade_date, x): each security's returns minus its mean, for
    securities with at least ``min_returns`` returns. Missing days count as 0."""
    r = sec_returns.where(F.col("daily_return").isNotNull())
    stats = r.groupBy("ticker").agg(F.avg("daily_return").alias("_mu"), F.count("*").alias("_n"))
    return (r.join(stats.where(F.col("_n") >= min_returns), "ticker")
            .select("ticker", "trade_date", (F.col("daily_return") - F.col("_mu")).alias("x")))


def _gram(v: DataFrame, k: int) -> np.ndarray:
    """V^T V as a k x k array (aggregated on executors)."""
    a = v.select("ticker", F.col("k").alias("i"), F.col("v").alias("vi"))
    b = v.select("ticker", F.col("k").alias("j"), F.col("v").alias("vj"))
    rows = a.join(b, "ticker").groupBy("i", "j").agg(F.sum(F.col("vi") * F.col("vj")).alias("g"))
    g = np.zeros((k, k))
    for row in rows.collect():
        g[row.i, row.j] = row.g
    return g


def _mix(v: DataFrame, m: np.ndarray) -> DataFrame:
    """Right-multiply the T x k matrix V (long form) by the small k x k matrix m."""
    k = m.shape[0]
    wide = v.groupBy("ticker").agg(*[F.sum(F.when(F.col("k") == i, F.col("v"))).alias(f"_c{i}")
                                     for i in range(k)])
    cols = []
    for j in range(k):
        expr = sum((F.coalesce(F.col(f"_c{i}"), F.lit(0.0)) * float(m[i, j]) for i in range(k)),
                   F.lit(0.0))
        cols.append(F.struct(F.lit(j).alias("k"), expr.alias("v")))
    return wide.select("ticker", F.inline(F.array(*cols)))


def _orthonormalise(v: DataFrame, k: int) -> DataFrame:
    g = _gram(v, k)
    lower = np.linalg.cholesky(g + 1e-300 * np.eye(len(g)))
    return _mix(v, np.linalg.inv(lower).T)


def principal_risk_factors(sec_returns: DataFrame, n_factors: int = N_FACTORS,
                           iterations: int = ITERATIONS,
                           min_returns: int = MIN_RETURNS) -> DataFrame:
    """Leading eigenvectors of the security return covariance.

    Rows: (factor, ticker, loading, eigenvalue, explained_share), factor 1 the
    largest. Each loading vector has unit length and a positive sum. A security
    with fewer than ``min_returns`` returns has one row with its ticker alone.
    """
    x = demeaned_returns(sec_returns, min_returns).persist()
    n_dates = x.select("trade_date").distinct().count()
    denom = float(max(n_dates - 1, 1))
    total_var = x.agg(F.sum(F.col("x") * F.col("x"))).first()[0] / denom
    tickers = x.select("ticker").distinct()
    v = tickers.select("ticker", F.explode(F.sequence(F.lit(0), F.lit(n_factors - 1))).alias("k"))
    v = v.withColumn("v", (F.xxhash64("ticker", "k") % 1000003).cast("double") / 1000003.0)
    v = _orthonormalise(v, n_factors).checkpoint()

    def scores(vv: DataFrame) -> DataFrame:
        return (x.join(vv, "ticker").groupBy("trade_date", "k")
                .agg(F.sum(F.col("x") * F.col("v")).alias("u")))

    for _ in range(iterations):
        u = scores(v)
        w = (x.join(u, "trade_date").groupBy("ticker", "k")
             .agg((F.sum(F.col("x") * F.col("u")) / denom).alias("v")))
        v = _orthonormalise(w, n_factors).checkpoint()
    # Rayleigh-Ritz: rotate the subspace to the eigenvectors of V^T C V.
    u = scores(v)
    ua = u.select("trade_date", F.col("k").alias("i"), F.col("u").alias("ui"))
    ub = u.select("trade_date", F.col("k").alias("j"), F.col("u").alias("uj"))
    h = np.zeros((n_factors, n_factors))
    for row in (ua.join(ub, "trade_date").groupBy("i", "j")
                .agg(F.sum(F.col("ui") * F.col("uj")).alias("s")).collect()):
        h[row.i, row.j] = row.s / denom
    vals, vecs = np.linalg.eigh(h)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    rotated = _mix(v, vecs)
    sign = rotated.groupBy("k").agg(F.when(F.sum("v") < 0, -1.0).otherwise(1.0).alias("_s"))
    eig = F.element_at(F.array(*[F.lit(float(e)) for e in vals]), F.col("k") + 1)
    out = (rotated.join(F.broadcast(sign), "k")
           .select((F.col("k") + 1).cast("int").alias("factor"), "ticker",
                   (F.col("v") * F.col("_s")).alias("loading"), eig.alias("eigenvalue"),
                   (eig / F.lit(total_var)).alias("explained_share")))
    x.unpersist()
    too_short = sec_returns.select("ticker").distinct().join(tickers, "ticker", "left_anti")
    return out.unionByName(too_short, allowMissingColumns=True)


def canonical_sectors(sectors: DataFrame) -> DataFrame:
    """(ticker, sector) with spelling variants (case, surrounding spaces) merged
    into the most common trimmed spelling; NULL sectors dropped."""
    s = sectors.where(F.col("sector").isNotNull()).select(
        "ticker", F.trim("sector").alias("_label"))
    spell = (s.groupBy(F.lower("_label").alias("_key"), "_label").count()
             .groupBy("_key").agg(F.max(F.struct("count", F.col("_label"))).alias("_best")))
    return (s.withColumn("_key", F.lower("_label")).join(spell, "_key")
            .select("ticker", F.col("_best._label").alias("sector")))


def sector_indexes(sec_returns: DataFrame, labelled: DataFrame) -> DataFrame:
    """Equal-weight return of each sector's classified members per date, beside
    that of all classified tickers (``market_return``)."""
    members = sec_returns.where(F.col("daily_return").isNotNull()).join(labelled, "ticker")
    market = members.groupBy("trade_date").agg(F.avg("daily_return").alias("market_return"))
    return (members.groupBy("sector", "trade_date").agg(F.avg("daily_return").alias("index_return"))
            .join(market, "trade_date"))


def infer_sectors(sec_returns: DataFrame, labelled: DataFrame, targets: DataFrame,
                  min_obs: int = 20) -> DataFrame:
    """Predict each target ticker's sector from its returns.

    Chosen is the sector whose index correlates most with the ticker once the
    market's return is taken from both. With fewer than ``min_obs`` shared
    returns it is the one whose returns lie nearest. Ties go by sector name.
    """
    idx = sector_indexes(sec_returns, labelled)
    r = (sec_returns.where(F.col("daily_return").isNotNull())
         .join(targets.select("ticker").distinct(), "ticker"))
    own, index, market = F.col("daily_return"), F.col("index_return"), F.col("market_return")
    scored = (r.join(idx, "trade_date").groupBy("ticker", "sector")
              .agg(F.corr(own - market, index - market).alias("_corr"),
                   F.avg((own - index) * (own - index)).alias("_distance"),
                   F.count("*").cast("int").alias("n_obs"))
              .withColumn("correlation", F.when((F.col("n_obs") >= min_obs) & ~F.isnan("_corr"), F.col("_corr"))))
    # Rounded, so that the order in which returns were added cannot decide a tie.
    w = Window.partitionBy("ticker").orderBy(F.round("correlation", 9).desc_nulls_last(),
                                             F.round("_distance", 12), "sector")
    return (scored.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("ticker", F.col("sector").alias("predicted_sector"), "correlation", "n_obs"))


def infer_missing_sectors(sec_returns: DataFrame, holdings: DataFrame,
                          sectors: DataFrame) -> DataFrame:
    """Predicted sector for each held ticker the sector table lacks or leaves NULL.

    A ticker without returns in common with any sector has a NULL sector
    and the ``reason`` ``no_returns``.
    """
    labelled = canonical_sectors(sectors)
    held = holdings.select("ticker").distinct()
    targets = held.join(labelled, "ticker", "left_anti")
    found = targets.join(infer_sectors(sec_returns, labelled, targets), "ticker", "left")
    return found.withColumn("reason", F.when(F.col("predicted_sector").isNull(), "no_returns"))


def weekly_returns(closes: DataFrame) -> DataFrame:
    """Each ticker's return against its previous usable weekly close (the highest of repeated ones)."""
    usable = (closes.where(usable_price()).groupBy("ticker", "trade_date")
              .agg(F.max("adj_close").alias("adj_close")))
    before = F.lag("adj_close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    return usable.select("ticker", "trade_date", (F.col("adj_close") / before - 1).alias("daily_return"))


def sector_inference_holdout(sec_returns: DataFrame, sectors: DataFrame, fraction: float = 0.2,
                             seed: int = 0) -> DataFrame:
    """Predict every classified ticker's sector from the tickers of other folds.

    About ``fraction`` of the tickers are hidden at a time. Labels are compared
    in lower case without surrounding spaces. A ticker without returns has a
    NULL prediction, which counts as wrong.
    """
    folds = max(2, round(1 / fraction))
    label = F.lower(F.trim("sector"))
    labelled = (sectors.where(label != "")
                .select("ticker", label.alias("sector"),
                        F.pmod(F.xxhash64("ticker", F.lit(seed)), F.lit(folds)).alias("_fold")).checkpoint())
    found = reduce(DataFrame.unionByName, [
        infer_sectors(sec_returns, labelled.where(F.col("_fold") != k).drop("_fold"),
                      labelled.where(F.col("_fold") == k)) for k in range(folds)])
    return (labelled.join(found, "ticker", "left")
            .select("ticker", "sector", "predicted_sector",
                    F.coalesce(F.col("sector") == F.col("predicted_sector"), F.lit(False)).alias("correct")))
