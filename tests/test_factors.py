"""Principal factors against numpy on returns with a planted factor structure, and
held-out accuracy of sector inference."""

import numpy as np
from pyspark.sql import functions as F

from folio.operators import factors


def _returns(spark, n_days=150, n_sec=24, seed=11):
    rng = np.random.default_rng(seed)
    f = rng.normal(0, 0.02, size=(n_days, 2)) * np.array([2.0, 1.0])
    groups = np.arange(n_sec) % 2
    load = np.where(groups[:, None] == np.arange(2)[None, :], 1.0, 0.1)
    r = f @ load.T + rng.normal(0, 0.004, size=(n_days, n_sec))
    rows = [(f"S{j:02d}", int(i), float(r[i, j])) for i in range(n_days) for j in range(n_sec)]
    df = (spark.createDataFrame(rows, "ticker string, d int, daily_return double")
          .select("ticker", F.date_add(F.lit("2024-01-01").cast("date"), F.col("d"))
                  .alias("trade_date"), "daily_return"))
    return df, r, groups


def test_principal_factors_match_numpy(spark):
    df, r, _ = _returns(spark)
    df = df.union(df.where("ticker = 'S00'").limit(5).withColumn("ticker", F.lit("NEW")))
    out = factors.principal_risk_factors(df, n_factors=2, iterations=30, min_returns=10)
    x = r - r.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    got = out.where("factor is not null").collect()
    for k in (1, 2):
        v = np.array([row.loading for row in sorted((g for g in got if g.factor == k),
                                                    key=lambda g: g.ticker)])
        e = vecs[:, order[k - 1]]
        e = e if e.sum() >= 0 else -e
        assert abs(abs(float(v @ e)) - 1) < 1e-6
        ev = [g.eigenvalue for g in got if g.factor == k][0]
        assert abs(ev - vals[order[k - 1]]) / vals[order[k - 1]] < 1e-6


    assert [(g.ticker, g.loading) for g in out.where("factor is null").collect()] == [("NEW", None)]


def test_every_unclassified_holding_gets_a_row(spark):
    df, _, groups = _returns(spark)
    sectors = spark.createDataFrame(
        [(f"S{j:02d}", ["Alpha", "Beta"][g]) for j, g in enumerate(groups) if j > 1] + [("S01", None)],
        "ticker string, sector string")
    held = spark.createDataFrame([("S00",), ("S01",), ("S02",), ("NEW",), ("S00",)], "ticker string")
    got = {r.ticker: (r.predicted_sector, r.reason)
           for r in factors.infer_missing_sectors(df, held, sectors).collect()}
    assert got == {"S00": ("Alpha", None), "S01": ("Beta", None), "NEW": (None, "no_returns")}


def test_sector_inference_held_out(spark):
    df, _, groups = _returns(spark)
    sectors = spark.createDataFrame(
        [(f"S{j:02d}", ["Alpha", "beta "][g], None) for j, g in enumerate(groups)],
        "ticker string, sector string, industry string")
    got = factors.sector_inference_holdout(df, sectors, fraction=0.34).collect()
    assert len(got) == len(groups) and all(r.correct for r in got)
    assert {r.sector for r in got} == {"alpha", "beta"}
