"""Plan shape: date filters prune Silver partitions, KPIs stay JVM-side, and the
position fact is shuffled once by portfolio for all KPI windows."""

import contextlib
import io

from pyspark.sql import functions as F

from folio.plans import jobs, reports
from folio.plans.layers import Layers


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_silver_date_filter_prunes_partitions(spark, sf_small):
    wh = jobs.fresh_warehouse(spark, "test-prune")
    jobs.build_silver_prices(spark.read.parquet(f"{sf_small}/eod_bars.parquet"), wh)
    silver = jobs.read_silver_prices(spark, wh)
    day = silver.agg(F.max("trade_date")).first()[0]
    one = silver.where(F.col("trade_date") == F.lit(day))
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(trade_date" in plan
    assert f"(trade_date#" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert one.count() == silver.where(F.col("trade_date") == F.lit(day)).count() > 0


def test_performance_plan_is_jvm_side_and_shuffles_positions_once(spark, sf_small):
    perf = Layers(spark, sf_small).performance
    plan = _plan(perf)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # One shuffle of the position rows by portfolio and date serves the valued-date check and the
    # daily aggregate; only daily values are then shuffled by portfolio, once for every KPI window.
    above, _, below = plan.partition("position_value")
    shuffles = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(portfolio_id" in line]
    assert sum("trade_date" in s for s in shuffles) == 1
    assert above.count("hashpartitioning(portfolio_id") == 1


def _portfolio_shuffles(plan: str) -> list[str]:
    return [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(portfolio_id" in line]


def test_sector_performance_shuffles_positions_by_date_only(spark, sf_small):
    shuffles = _portfolio_shuffles(_plan(reports.sector_performance(spark, sf_small)))
    assert not any("security_id" in s for s in shuffles)
    assert sum("trade_date" in s for s in shuffles) == 1


def test_top_contributors_shuffle_positions_by_date_and_by_security_once(spark, sf_small):
    shuffles = _portfolio_shuffles(_plan(reports.top_contributors_monthly(spark, sf_small)))
    assert sum("security_id" in s for s in shuffles) == sum("trade_date" in s for s in shuffles) == 1


def test_price_scan_reads_only_needed_columns(spark, sf_small):
    L = Layers(spark, sf_small)
    plan = _plan(L.silver_prices.select("ticker", "trade_date", "adj_close"))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "divCash" not in scan and "adjOpen" not in scan and "landed_at" not in scan
