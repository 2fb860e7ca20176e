"""The nightly run: all that arrived since the last one, taken into every table.

Landed bars, daily responses and corrections are kept apart, so that a price
follows from the same records whatever night each of them arrived: the
backfilled and daily ones, except where a key was corrected, and its latest
correction there. Keys whose figures may be out of date are noted before
anything is written and crossed out at the end. A run that stopped is made good
by the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio import schemas
from folio.operators import ingest, quality, silver
from folio.plans import jobs, pipeline
from folio.plans.jobs import Warehouse
from folio.plans.pipeline import PRICE_KEY
from folio.sources import catalog, sinks

RECORD_KEY = ["trade_date", "ticker"]
# Above any trade date in ISO text.
ALL_DATES = "9999-12-31"


def _note_stale(spark: SparkSession, wh: Warehouse, keys: DataFrame) -> None:
    """Add (ticker, trade_date) keys to those whose figures may be out of date."""
    noted = stale_keys(spark, wh).unionByName(keys.select(*PRICE_KEY).where("ticker is not null and trade_date is not null"))
    sinks.write_snapshot(noted.distinct().checkpoint(), wh.stale_keys)


def stale_keys(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Keys that a run has begun to change; none after a finished run."""
    return jobs.read_or_empty(spark, wh.stale_keys, "ticker string, trade_date date")


def _own_dates(records: DataFrame) -> DataFrame:
    """The (ticker, date) keys of landed records, by their folder and by their own date."""
    dates = F.array(silver.iso_date("trade_date"), silver.iso_date(F.substring("date", 1, 10)))
    return records.select("ticker", F.explode(dates).alias("trade_date")).distinct()


def land_corrections(spark: SparkSession, wh: Warehouse, corrections: DataFrame) -> None:
    """Keep the latest correction of each key and put it in place of the key's Bronze records."""
    dates = [r[0] for r in corrections.select("trade_date").distinct().collect()]
    if not dates:
        return
    earlier = jobs.read_or_empty(spark, wh.bronze_corrections, jobs.BRONZE_STORE_SCHEMA).where(F.col("trade_date").isin(dates))
    columns = schemas.BRONZE_BAR_COLUMNS
    latest = pipeline.latest_corrections(earlier.select(*columns).unionByName(corrections.select(*columns))).checkpoint()
    stored = jobs.read_bronze_store(spark, wh).where(F.col("trade_date").isin(dates))
    replaced = stored.join(latest.select(*RECORD_KEY), RECORD_KEY, "left_semi")
    _note_stale(spark, wh, _own_dates(replaced.unionByName(latest)))
    for path in (wh.bronze_bars, wh.bronze_corrections):
        sinks.upsert_partitions(latest, path, RECORD_KEY, ["trade_date"], schema=jobs.BRONZE_STORE_SCHEMA)


def current_records(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The bar records that count: landed bars and those of daily responses, each
    corrected key with its latest correction alone."""
    corrected = jobs.read_or_empty(spark, wh.bronze_corrections, jobs.BRONZE_STORE_SCHEMA).select(*RECORD_KEY)
    daily = pipeline.landed_records(spark, wh, ALL_DATES).join(corrected, RECORD_KEY, "left_anti")
    return jobs.read_bronze_store(spark, wh).unionByName(daily.select(*schemas.BRONZE_BAR_COLUMNS))


def _quarantine(spark: SparkSession, wh: Warehouse, payloads: DataFrame, corrections: DataFrame, holdings: DataFrame,
                run_id: str) -> None:
    """Set rejected records, bodies and holdings aside with their reasons."""
    health = ingest.payload_health(payloads).where(F.col("status").isin("invalid_json", "not_list"))
    records = corrections.select(*schemas.BRONZE_BAR_COLUMNS).unionByName(
        ingest.land_payload_bars(ingest.explode_payload_bars(payloads)))
    for name, rejected in (("nightly_payloads", health), ("nightly_price_rows", quality.rejected_price_rows(records)),
                           ("nightly_holding_rows", quality.rejected_holding_rows(holdings))):
        sinks.write_run(rejected, wh.quarantine(name), "run_id", run_id)


def _record_counts(spark: SparkSession, wh: Warehouse, run_id: str) -> None:
    """Rows per table after this run."""
    tables = {"bronze_bars": jobs.read_bronze_store(spark, wh), "silver_prices": jobs.read_silver_prices(spark, wh),
              "silver_holdings": jobs.read_silver_holdings(spark, wh),
              **{name: jobs.read_gold(spark, wh, name) for name in catalog.GOLD_TABLES}}
    counts = [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name, df in tables.items()]
    sinks.write_run(reduce(DataFrame.unionByName, counts), wh.path("audit", "nightly_counts"), "run_id", run_id)


def run_nightly(spark: SparkSession, wh: Warehouse, payloads: DataFrame, corrections: DataFrame, holdings: DataFrame,
                run_ts) -> DataFrame:
    """Take newly arrived responses, corrections and holdings into a built warehouse.

    The warehouse needs its bars in the Bronze store (:func:`pipeline.land_bronze`), and
    no other job may update its prices, as only this one knows which keys are corrected.
    Ids in Gold stay; only dates with a changed price are rewritten, and
    only figures that depend on them. Run again with the same input after a stop,
    it completes what is missing. Returns the performance fact.
    """
    run_id = jobs.run_id_of(run_ts)
    left_over = stale_keys(spark, wh).checkpoint()
    pipeline.land_requests(spark, wh, payloads, lambda keys: _note_stale(
        spark, wh, keys.select("ticker", silver.iso_date("trade_date").alias("trade_date"))))
    land_corrections(spark, wh, corrections)

    stale = stale_keys(spark, wh).checkpoint()
    records = (current_records(spark, wh).withColumn("_date", silver.iso_date(F.substring("date", 1, 10)))
               .join(stale.withColumnRenamed("trade_date", "_date"), ["ticker", "_date"], "left_semi").drop("_date"))
    rows = silver.silver_prices(records, run_ts).checkpoint()
    # A key whose bar is as it was changes nothing, unless an earlier run stopped after writing it.
    before = jobs.read_silver_prices(spark, wh).join(stale, PRICE_KEY, "left_semi").select(*rows.columns[:-2])
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(before[c]) for c in before.columns])
    changed = (rows.join(before, same, "left_anti").select(*PRICE_KEY)
               .unionByName(before.select(*PRICE_KEY).join(rows, PRICE_KEY, "left_anti")).unionByName(left_over).distinct().checkpoint())
    pipeline._register(spark, wh)
    dates = pipeline._apply_silver_changes(spark, wh, rows.join(changed, PRICE_KEY, "left_semi"),
                                           changed.join(rows, PRICE_KEY, "left_anti"))
    if dates:
        pipeline._refresh_dimensions(spark, wh, keep_ids=True, dates=dates)
        pipeline._refresh_positions_and_performance(spark, wh, dates, changed)
    if holdings.limit(1).count():
        pipeline.add_snapshots(spark, wh, holdings, run_ts)
    _quarantine(spark, wh, payloads, corrections, holdings, run_id)
    _record_counts(spark, wh, run_id)
    sinks.write_snapshot(stale.limit(0), wh.stale_keys)
    return jobs.read_gold(spark, wh, "fact_portfolio_performance_daily")
