"""Named jobs over a folder of landed tables, each run into a fresh warehouse.

Each function takes a session and the folder holding the landed tables,
builds what it names in a new warehouse under the shared checkpoint folder,
and returns the table it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio import schemas
from folio.operators import factors, ingest, quality, silver
from folio.plans import export, jobs, nightly, pipeline
from folio.plans.jobs import Warehouse, fresh_warehouse
from folio.plans.layers import DEFAULT_RUN_TS
from folio.sources import catalog, sinks
from folio.sources.tables import read_table


def _backfill(spark: SparkSession, root: str, label: str, through: str | None = None,
              land: bool = False) -> Warehouse:
    """Build a fresh warehouse from the landed tables; with ``land`` the bars are
    first landed into its Bronze store and the build reads them from there."""
    wh = fresh_warehouse(spark, label)
    bars = read_table(spark, root, "eod_bars")
    if land:
        pipeline.land_bronze(spark, wh, bars)
        bars = jobs.read_bronze_store(spark, wh)
    pipeline.run_backfill(spark, wh, bars, read_table(spark, root, "portfolio_holdings"),
                          DEFAULT_RUN_TS, through=through)
    return wh


def build_silver_prices(spark: SparkSession, root: str) -> DataFrame:
    """Bronze-to-Silver price job; returns Silver prices as written."""
    wh = _backfill(spark, root, "silver-prices", through="silver_prices")
    return jobs.read_silver_prices(spark, wh)


def build_silver_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Bronze-to-Silver holdings job; returns Silver holdings as written."""
    wh = fresh_warehouse(spark, "silver-holdings")
    jobs.build_silver_holdings(read_table(spark, root, "portfolio_holdings"), wh)
    catalog.register_silver(spark, wh.path("silver"), wh.silver_database)
    return jobs.read_silver_holdings(spark, wh)


def build_market_price_fact(spark: SparkSession, root: str) -> DataFrame:
    wh = _backfill(spark, root, "price-fact", through="price_fact")
    return jobs.read_gold(spark, wh, "fact_market_price_daily")


def _dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    wh = _backfill(spark, root, name.replace("_", "-"), through="dimensions")
    return jobs.read_gold(spark, wh, name)


def build_dim_security(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, "dim_security")


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, "dim_date")


def build_dim_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, "dim_portfolio")


def build_position_fact(spark: SparkSession, root: str) -> DataFrame:
    wh = _backfill(spark, root, "positions", through="positions")
    return jobs.read_gold(spark, wh, "fact_portfolio_position_daily")


def build_performance_fact(spark: SparkSession, root: str) -> DataFrame:
    """Builds Gold with a performance table first created without its KPI
    columns, which the load then adds."""
    wh = fresh_warehouse(spark, "performance")
    catalog.create_gold_tables(spark, wh.path("gold"), wh.database, with_kpis=False)
    pipeline.run_backfill(spark, wh, read_table(spark, root, "eod_bars"),
                          read_table(spark, root, "portfolio_holdings"), DEFAULT_RUN_TS,
                          through="performance")
    return jobs.read_gold(spark, wh, "fact_portfolio_performance_daily")


def run_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The full build; returns the performance fact."""
    wh = _backfill(spark, root, "backfill")
    return jobs.read_gold(spark, wh, "fact_portfolio_performance_daily")


def run_daily(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Build Gold from the bars and the responses requested before ``day``
    (default: the latest trade date that the responses carry), then add those of
    ``day`` in a daily run; returns the performance fact."""
    wh = fresh_warehouse(spark, "daily")
    payloads, bars = read_table(spark, root, "eod_payloads"), read_table(spark, root, "eod_bars")
    if day is None:
        day = (ingest.explode_payload_bars(payloads)
               .agg(F.max(silver.iso_date("trade_date"))).first()[0])
    pipeline.land_requests(spark, wh, payloads.where(F.col("date") < F.lit(str(day))))
    records = pipeline.landed_records(spark, wh, day).select(*schemas.BRONZE_BAR_COLUMNS)
    pipeline.run_backfill(spark, wh, bars.select(*schemas.BRONZE_BAR_COLUMNS).unionByName(records),
                          read_table(spark, root, "portfolio_holdings"), DEFAULT_RUN_TS,
                          through="performance")
    jobs.build_silver_prices(bars, wh, DEFAULT_RUN_TS, whole=True, table="silver_backfill_prices")
    return pipeline.run_daily(spark, wh, payloads, day)


def restate_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Backfill, then apply the late bar corrections; returns the performance fact."""
    wh = _backfill(spark, root, "restate", land=True)
    return pipeline.restate_corrections(spark, wh, read_table(spark, root, "bar_corrections"))


def upsert_bronze_bars(spark: SparkSession, root: str) -> DataFrame:
    """Land eod_bars as Bronze, merge the corrections into it; returns Bronze."""
    wh = fresh_warehouse(spark, "upsert-bronze")
    pipeline.land_bronze(spark, wh, read_table(spark, root, "eod_bars"))
    latest = pipeline.latest_corrections(read_table(spark, root, "bar_corrections"))
    sinks.upsert_partitions(latest, wh.bronze_bars, ["trade_date", "ticker"], ["trade_date"],
                            schema=jobs.BRONZE_STORE_SCHEMA)
    return jobs.read_bronze_store(spark, wh)


def rejected_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the rejected bar records of this run; returns them."""
    wh = fresh_warehouse(spark, "rejects")
    bars = read_table(spark, root, "eod_bars")
    rid = jobs.run_id_of(DEFAULT_RUN_TS)
    sinks.write_run(quality.rejected_price_rows(bars), wh.quarantine("rejected_price_rows"),
                    "run_id", rid)
    return (spark.read.parquet(wh.quarantine("rejected_price_rows"))
            .where(F.col("run_id") == rid).select(*schemas.BRONZE_BAR_COLUMNS, "reasons"))


def rejected_holding_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the rejected holdings rows of this run; returns them."""
    wh = fresh_warehouse(spark, "rejects")
    rid = jobs.run_id_of(DEFAULT_RUN_TS)
    rows = quality.rejected_holding_rows(read_table(spark, root, "portfolio_holdings"))
    sinks.write_run(rows, wh.quarantine("rejected_holding_rows"), "run_id", rid)
    return (spark.read.parquet(wh.quarantine("rejected_holding_rows"))
            .where(F.col("run_id") == rid)
            .select("portfolio_name", "as_of_date", "ticker", "quantity", "reasons"))


def current_raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Keep one current body per (date, ticker) under date=..., replacing only the
    keys present; returns the kept bodies."""
    wh = fresh_warehouse(spark, "raw-payloads")
    cur = ingest.current_raw_payloads(read_table(spark, root, "eod_payloads"))
    sinks.upsert_partitions(cur.select("ticker", "payload", "landed_at", "landings", "date"),
                            wh.bronze_payloads, ["date", "ticker"], ["date"])
    return (spark.read.parquet(wh.bronze_payloads)
            .select(F.col("date").cast("string"), "ticker", "payload", "landed_at", "landings"))


def request_audit(spark: SparkSession, root: str) -> DataFrame:
    """Write one audit record per request key beside the bodies (replaced on
    rerun); returns them."""
    wh = fresh_warehouse(spark, "audit")
    audit = ingest.request_audit(read_table(spark, root, "eod_payloads"))
    sinks.write_partitions(audit, wh.bronze_audit, ["partition_date"])
    cols = ["source", "endpoint", "ticker", "partition_date", "requested_startDate",
            "requested_endDate", "ingested_at_utc", "payload_bytes", "landings"]
    return (spark.read.parquet(wh.bronze_audit)
            .select(*[F.col(c).cast("string") if c == "partition_date" else F.col(c)
                      for c in cols]))


def land_payload_bars(spark: SparkSession, root: str) -> DataFrame:
    """Land the bars of the daily responses as bar records by trade_date; returns them."""
    wh = fresh_warehouse(spark, "land-bars")
    landed = ingest.land_payload_bars(
        ingest.explode_payload_bars(read_table(spark, root, "eod_payloads")))
    sinks.upsert_partitions(landed, wh.path("bronze", "daily_bars"), ["trade_date", "ticker"],
                            ["trade_date"], schema=jobs.BRONZE_STORE_SCHEMA)
    return (spark.read.schema(jobs.BRONZE_STORE_SCHEMA).parquet(wh.path("bronze", "daily_bars"))
            .select(*schemas.BRONZE_BAR_COLUMNS))


def plan_requests(spark: SparkSession, root: str) -> DataFrame:
    """Plan the requests of all runs, with a report of the rejected ones; returns the requests."""
    return jobs.plan_requests(read_table(spark, root, "ingest_runs"), fresh_warehouse(spark, "plan"))


def explode_payload_bars(spark: SparkSession, root: str) -> DataFrame:
    """One row per bar of each current daily response, with a report of the bodies that hold no list."""
    return jobs.explode_payload_bars(read_table(spark, root, "eod_payloads"),
                                     fresh_warehouse(spark, "explode-bars"))


def _plan(spark: SparkSession, root: str, wh: Warehouse, mode: str) -> DataFrame:
    return jobs.plan_requests(read_table(spark, root, "ingest_runs").where(F.col("mode") == mode), wh)


def ingest_daily_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Daily ingest: plan the daily runs' requests, answer them from the archive
    of landed responses, keep each body under (date, ticker) with an audit
    record. Returns one row per request with its outcome."""
    wh = fresh_warehouse(spark, "daily-ingest")
    plan = _plan(spark, root, wh, "daily")
    responses = ingest.replay_responses(plan, read_table(spark, root, "eod_payloads")).checkpoint()
    bodies = ingest.responses_to_payloads(responses, landed_at=DEFAULT_RUN_TS)
    sinks.upsert_partitions(bodies.select("ticker", "payload", "landed_at", "date"),
                            wh.bronze_payloads, ["date", "ticker"], ["date"],
                            schema=jobs.PAYLOAD_STORE_SCHEMA)
    stored = jobs.read_payload_store(spark, wh)
    sinks.write_partitions(ingest.request_audit(stored), wh.bronze_audit, ["partition_date"])
    return responses.select("run_id", "ticker", "request_start", "status", "error",
                            F.octet_length("payload").cast("bigint").alias("payload_bytes"))


def ingest_backfill_bars(spark: SparkSession, root: str) -> DataFrame:
    """Range backfill: plan each backfill run's requests (benchmark included),
    answer each from the archive of landed bar records, and land one record per
    bar under its trade date. Returns the landed records."""
    wh = fresh_warehouse(spark, "backfill-ingest")
    plan = _plan(spark, root, wh, "backfill")
    responses = ingest.bars_to_responses(plan, read_table(spark, root, "eod_bars"))
    bars = ingest.explode_backfill_responses(responses)
    best = ingest.land_payload_bars(bars)
    sinks.upsert_partitions(best, wh.bronze_bars, ["trade_date", "ticker"], ["trade_date"],
                            schema=jobs.BRONZE_STORE_SCHEMA)
    return jobs.read_bronze_store(spark, wh)


def fetch_daily_responses(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every planned daily request from the recorded answers of the vendor and
    land the bodies; returns each request's outcome with size and digest of its body."""
    wh = fresh_warehouse(spark, "fetch")
    requests = (_plan(spark, root, wh, "daily")
                .select(F.col("request_start").alias("request_date"), "ticker").distinct())
    requests = ingest.with_recorded_answers(requests, read_table(spark, root, "vendor_answers"))
    fetched = jobs.land_daily_responses(requests, ingest.recorded_answer, wh, backoff_s=0)
    return fetched.select("request_date", "ticker", "outcome", "attempts", "status",
                          F.octet_length("body").cast("bigint").alias("payload_bytes"),
                          F.sha2("body", 256).alias("payload_sha256"), "error")


def add_portfolio_snapshots(spark: SparkSession, root: str, since: str = "2024-01-01") -> DataFrame:
    """Build Gold from the snapshots before ``since``, then take in the later ones as
    a delivery; returns the performance fact by portfolio name and as_of_date."""
    wh = fresh_warehouse(spark, "add-snapshots")
    raw = read_table(spark, root, "portfolio_holdings")
    later = F.coalesce(silver.iso_date("as_of_date") >= F.lit(since).cast("date"), F.lit(False))
    pipeline.run_backfill(spark, wh, read_table(spark, root, "eod_bars"), raw.where(~later), DEFAULT_RUN_TS,
                          through="performance")
    performance = pipeline.add_snapshots(spark, wh, raw.where(later))
    return (performance.join(jobs.read_gold(spark, wh, "dim_portfolio"), "portfolio_id")
            .select("portfolio_name", "as_of_date", *[c for c in performance.columns
                                                      if c not in ("portfolio_id", "date_id")]))


def restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """Apply the late bar corrections to a built warehouse; returns the performance
    rows that this changes, with the figures before and after."""
    wh = _backfill(spark, root, "impact", land=True)
    before = jobs.read_gold(spark, wh, "fact_portfolio_performance_daily").checkpoint()
    after = pipeline.restate_corrections(spark, wh, read_table(spark, root, "bar_corrections"))
    return quality.restatement_impact(before, after)


def sector_inference_holdout(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Predict each classified ticker's sector from the weekly closes of tickers not
    hidden with it, and record the run's accuracy; returns the predictions."""
    wh = fresh_warehouse(spark, "sector-holdout")
    found = factors.sector_inference_holdout(factors.weekly_returns(read_table(spark, root, "weekly_closes")),
                                             read_table(spark, root, "security_sectors"), fraction, seed).checkpoint()
    sinks.write_run(found.agg(F.count("*").alias("labelled"), F.avg(F.col("correct").cast("int")).alias("accuracy")),
                    wh.path("audit", "sector_accuracy"), "run_id", f"{fraction}-{seed}")
    return found


def fetch_backfill_bars(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every planned range request from the recorded answers of the vendor and land
    the bars; returns each request's outcome with its number of bars."""
    wh = fresh_warehouse(spark, "fetch-backfill")
    requests = _plan(spark, root, wh, "backfill").withColumn("request_date", F.col("request_end"))
    requests = ingest.with_recorded_answers(requests, read_table(spark, root, "vendor_answers"), most=5)
    requests = ingest.with_archived_bars(requests, read_table(spark, root, "eod_bars"))
    fetched = jobs.land_backfill_responses(requests, ingest.recorded_range_answer, wh, retries=4, backoff_s=0)
    return fetched.select("run_id", "ticker", "request_start", "request_end", "outcome", "attempts",
                          F.col("status").alias("last_status"), "bars", "error")


def export_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build Gold and export it as load files; returns the number of rows per table."""
    return export.export_to_warehouse(spark, _backfill(spark, root, "export"))


def run_nightly(spark: SparkSession, root: str, since: str = "2024-01-01", nights: int = 3) -> DataFrame:
    """Build Gold from the bars and the snapshots before ``since``, then take in daily
    responses, corrections and later snapshots as they arrived, over several nights;
    returns the performance fact by portfolio name and as_of_date."""
    wh = fresh_warehouse(spark, "nightly")
    payloads, corrections = read_table(spark, root, "eod_payloads"), read_table(spark, root, "bar_corrections")
    raw = read_table(spark, root, "portfolio_holdings").withColumn("_day", silver.iso_date("as_of_date"))
    later = F.coalesce(F.col("_day") >= F.lit(since).cast("date"), F.lit(False))
    pipeline.land_bronze(spark, wh, read_table(spark, root, "eod_bars"))
    pipeline.run_backfill(spark, wh, jobs.read_bronze_store(spark, wh), raw.where(~later).drop("_day"), DEFAULT_RUN_TS,
                          through="performance")

    def arrivals(df: DataFrame, column: str) -> list[DataFrame]:
        """``df`` in as many parts as there are nights, in order of ``column``."""
        seconds = F.unix_timestamp(F.col(column).cast("timestamp"))
        first, last = df.agg(F.min(seconds), F.max(seconds)).first()
        night = F.floor((seconds - F.lit(first or 0)) * nights / F.lit((last or 0) - (first or 0) + 1))
        return [df.where(night == i) for i in range(nights)]

    landed = arrivals(payloads, "landed_at"), arrivals(corrections, "landed_at")
    for i, (bodies, corrected, delivered) in enumerate(zip(*landed, arrivals(raw.where(later), "_day"))):
        nightly.run_nightly(spark, wh, bodies, corrected, delivered.drop("_day"), f"2025-01-{i + 2:02d}T00:00:00Z")
    performance = jobs.read_gold(spark, wh, "fact_portfolio_performance_daily")
    return (performance.join(jobs.read_gold(spark, wh, "dim_portfolio"), "portfolio_id")
            .select("portfolio_name", "as_of_date", *[c for c in performance.columns if c not in ("portfolio_id", "date_id")]))
