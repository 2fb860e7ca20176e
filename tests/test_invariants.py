"""Laws the attribution and period reports must satisfy on the landed tables."""

import math

import pytest
from pyspark.sql import functions as F

from folio.operators import kpi, periods
from folio.plans.layers import Layers


@pytest.fixture(scope="module")
def layers(spark, odd):
    return Layers(spark, odd)


def test_compounded_period_returns_equal_cumulative(layers):
    for grain in ("month", "year"):
        p = periods.period_performance(layers.performance, grain)
        comp = p.groupBy("portfolio_id").agg(
            (F.exp(F.sum(F.log1p("period_return"))) - 1).alias("c"))
        last = layers.performance.groupBy("portfolio_id").agg(
            F.max_by("cumulative_return", "trade_date").alias("cum"))
        j = comp.join(last, "portfolio_id")
        assert j.where(F.abs(F.col("c") - F.col("cum")) > 1e-9).count() == 0


def test_scaling_quantities_scales_values_only(spark, layers):
    scaled = layers.silver_holdings.withColumn("quantity", F.col("quantity") * 3)
    from folio.operators import gold
    pos = gold.position_fact(scaled, layers.price_fact, layers.dim_portfolio,
                             layers.dim_security, layers.dim_date)
    v3 = kpi.portfolio_value_daily(pos).select("portfolio_id", "trade_date",
                                               F.col("portfolio_value").alias("v3"))
    j = layers.values.join(v3, ["portfolio_id", "trade_date"])
    assert j.count() == layers.values.count()
    assert j.where(F.abs(F.col("v3") / F.col("portfolio_value") - 3) > 1e-12).count() == 0


def test_later_dates_leave_earlier_kpis_unchanged(spark, layers):
    lo, hi = layers.performance.agg(F.min("trade_date"), F.max("trade_date")).first()
    cut = lo + (hi - lo) / 2
    early = kpi.performance_from_values(layers.values.where(F.col("trade_date") <= cut),
                                        kpi.benchmark_prices(layers.price_fact))
    full = layers.performance.where(F.col("trade_date") <= cut)
    a = {(r.portfolio_id, r.trade_date): r for r in early.collect()}
    for r in full.collect():
        e = a[(r.portfolio_id, r.trade_date)]
        for c in ("daily_return", "vol_21d_ann", "beta_63d", "max_drawdown_to_date"):
            x, y = getattr(r, c), getattr(e, c)
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-15)
