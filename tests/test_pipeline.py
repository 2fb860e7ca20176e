"""Writing jobs: reruns change nothing; daily and restatement runs equal rebuilds."""

from pyspark.sql import functions as F

from folio.operators import ingest
from folio.plans import jobs, pipeline, runs
from folio.plans.layers import Layers
from folio.sources.tables import read_table
from tests.compare import diff_rows, rows_of_spark

KPIS = ["portfolio_id", "trade_date", "portfolio_value", "daily_return", "cumulative_return",
        "vol_21d_ann", "vol_63d_ann", "drawdown", "max_drawdown_to_date", "beta_63d"]


def test_backfill_rerun_and_restart_leave_tables_unchanged(spark, sf_small):
    wh = jobs.fresh_warehouse(spark, "test-backfill")
    bars = read_table(spark, sf_small, "eod_bars")
    raw = read_table(spark, sf_small, "portfolio_holdings")
    pipeline.run_backfill(spark, wh, bars, raw, through="dimensions")   # a stop midway
    first = rows_of_spark(pipeline.run_backfill(spark, wh, bars, raw))  # restart
    silver = rows_of_spark(jobs.read_silver_prices(spark, wh))
    again = jobs.fresh_warehouse(spark, "test-backfill-rerun")
    pipeline.run_backfill(spark, again, bars, raw)
    second = rows_of_spark(pipeline.run_backfill(spark, again, bars, raw, run_ts=
                                                 "2025-01-01T00:00:00Z"))
    assert diff_rows(first, second, rel=0, abs_tol=0) is None
    assert diff_rows(silver, rows_of_spark(jobs.read_silver_prices(spark, again)),
                     rel=0, abs_tol=0) is None
    ref = Layers(spark, sf_small).performance
    assert diff_rows(first, rows_of_spark(ref)) is None
    counts = {(r.dataset, r.stage): r.row_count for r in spark.read.parquet(wh.layer_counts)
              .collect()}
    assert counts[("prices", "raw")] == (counts[("prices", "rejected")]
                                         + counts[("prices", "duplicate")]
                                         + counts[("prices", "silver")])


def test_restatement_equals_rebuild_on_corrected_bronze(spark, sf_small):
    got = runs.restate_corrections(spark, sf_small).select(*KPIS)
    bars = pipeline.upsert_bronze_bars(read_table(spark, sf_small, "eod_bars"),
                                       read_table(spark, sf_small, "bar_corrections"))
    want = Layers(spark, sf_small, bars=bars).performance.select(*KPIS)
    assert diff_rows(rows_of_spark(got), rows_of_spark(want)) is None


def test_daily_catch_up_equals_rebuild_on_union(spark, sf_small):
    got = runs.run_daily(spark, sf_small).select(*KPIS)
    p = read_table(spark, sf_small, "eod_payloads")
    day = p.agg(F.max("date")).first()[0]
    landed = ingest.land_payload_bars(ingest.explode_payload_bars(p)).where(
        F.col("trade_date") <= day)
    bars = read_table(spark, sf_small, "eod_bars").select(*landed.columns).unionByName(landed)
    want = Layers(spark, sf_small, bars=bars).performance.select(*KPIS)
    assert diff_rows(rows_of_spark(got), rows_of_spark(want)) is None
