"""Jobs that write the layers: Silver builds, Gold loads, quarantine and counts.

A ``Warehouse`` names the folders of one deployment. Every write is an
idempotent overwrite (dynamic by date partition, or whole-table for the
dimensions), so rerunning a step, or a whole job after a stop, leaves the same
tables. Later steps read what earlier steps wrote rather than recomputing it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio import schemas
from folio.operators import gold, ingest, kpi, quality, silver
from folio.plans.layers import DEFAULT_RUN_TS
from folio.session import new_run_dir, prepare_for_folders
from folio.sources import catalog, sinks

BAR_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one deployment, rooted at ``root`` (a shared folder)."""

    root: str
    database: str = "gold"
    silver_database: str = "silver"

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_bars(self) -> str:
        return self.path("bronze", "eod_bars")

    @property
    def bronze_payloads(self) -> str:
        return self.path("bronze", "eod_payloads")

    @property
    def bronze_responses(self) -> str:
        return self.path("bronze", "daily_responses")

    @property
    def bronze_corrections(self) -> str:
        return self.path("bronze", "corrections")

    @property
    def stale_keys(self) -> str:
        return self.path("state", "stale_keys")

    @property
    def current_export(self) -> str:
        return self.path("export", "current")

    @property
    def request_dates(self) -> str:
        return self.path("bronze", "request_dates")

    @property
    def request_bars(self) -> str:
        return self.path("bronze", "request_bars")

    @property
    def window_state(self) -> str:
        return self.path("state", "performance")

    @property
    def bronze_audit(self) -> str:
        return self.path("bronze", "request_meta")

    def silver(self, name: str) -> str:
        return self.path("silver", name)

    def gold(self, name: str) -> str:
        return self.path("gold", name)

    def quarantine(self, name: str) -> str:
        return self.path("quarantine", name)

    @property
    def rejected_runs(self) -> str:
        return self.path("audit", "rejected_runs")

    @property
    def layer_counts(self) -> str:
        return self.path("audit", "layer_counts")

    @property
    def steps(self) -> str:
        return self.path("_steps")


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new, empty warehouse under the shared checkpoint folder, with its own
    catalog databases."""
    prepare_for_folders(spark)
    root = new_run_dir(spark, label)
    tag = re.sub(r"[^a-z0-9]", "_", root.rsplit("-", 1)[-1].lower())
    return Warehouse(root, database=f"gold_{tag}", silver_database=f"silver_{tag}")


def run_id_of(run_ts) -> str:
    return re.sub(r"[^0-9A-Za-z]", "", str(run_ts))


# -- Readers of written layers ------------------------------------------------

def read_silver_prices(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return (spark.read.schema(catalog._reorder(schemas.SILVER_PRICES, "trade_date"))
            .parquet(wh.silver("silver_market_price_daily"))
            .select(*[f.name for f in schemas.SILVER_PRICES.fields]))


def read_silver_holdings(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return (spark.read.schema(catalog._reorder(schemas.SILVER_HOLDINGS, "as_of_date"))
            .parquet(wh.silver("silver_portfolio_holdings"))
            .select(*[f.name for f in schemas.SILVER_HOLDINGS.fields]))


def read_gold(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    schema, part = catalog.GOLD_TABLES[name]
    df = spark.read.schema(catalog._reorder(schema, part)).parquet(wh.gold(name))
    return df.select(*[f.name for f in schema.fields])


BRONZE_STORE_SCHEMA = catalog._reorder(schemas.BRONZE_BAR, "trade_date")
PAYLOAD_STORE_SCHEMA = catalog._reorder(schemas.RAW_PAYLOAD, "date")


def read_bronze_store(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Landed bar records of the warehouse (Parquet under trade_date=...; the
    folder value is text, as it may be an impossible date)."""
    return (spark.read.schema(BRONZE_STORE_SCHEMA).parquet(wh.bronze_bars)
            .select(*schemas.BRONZE_BAR_COLUMNS))


def read_payload_store(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Raw daily bodies of the warehouse, one current body per (date, ticker) landing."""
    return (spark.read.schema(PAYLOAD_STORE_SCHEMA).parquet(wh.bronze_payloads)
            .select("date", "ticker", "payload", "landed_at"))


REQUEST_DATES_SCHEMA = "ticker string, trade_dates array<string>, date string"
REQUEST_BARS_SCHEMA = ", ".join(["request_date string", "ticker string", "pos int", *(f"{f} string" for f in ingest.BAR_TEXT_FIELDS),
                                 "landed_at timestamp", "trade_date string"])


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    stored = sinks.read_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def read_request_dates(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The trade dates that the current body of each daily request carries, by requested day."""
    return read_or_empty(spark, wh.request_dates, REQUEST_DATES_SCHEMA)


def read_request_bars(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The bars in the current bodies of all daily requests, by trade date."""
    return read_or_empty(spark, wh.request_bars, REQUEST_BARS_SCHEMA)


def save_window_state(spark: SparkSession, wh: Warehouse) -> None:
    """Keep what the next day's KPIs need, derived from all performance rows."""
    performance = read_gold(spark, wh, "fact_portfolio_performance_daily")
    last = performance.agg(F.max("trade_date")).first()[0]
    benchmark = kpi.benchmark_prices(read_gold(spark, wh, "fact_market_price_daily"))
    state = kpi.window_state(performance, benchmark).withColumn("after_date", F.lit(last).cast("date"))
    sinks.replace_table(state, wh.window_state, ["after_date"])


def window_state_before(spark: SparkSession, wh: Warehouse, day) -> DataFrame | None:
    """The latest state from before ``day``, unless there is none or a later day is in already."""
    stored = sinks.read_or_none(spark, wh.window_state)
    days = [] if stored is None else sorted(r[0] for r in stored.select("after_date").distinct().collect())
    if not days or days[0] >= day or days[-1] > day:
        return None
    return stored.where(F.col("after_date") == max(d for d in days if d < day)).drop("after_date")


def read_silver_backfill(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Silver rows of the backfilled records alone (what daily landings merge with)."""
    return (spark.read.schema(catalog._reorder(schemas.SILVER_PRICES, "trade_date"))
            .parquet(wh.silver("silver_backfill_prices"))
            .select(*[f.name for f in schemas.SILVER_PRICES.fields]))


# -- Silver -------------------------------------------------------------------

def build_silver_prices(bars: DataFrame, wh: Warehouse, run_ts=DEFAULT_RUN_TS,
                        source: str = silver.DEFAULT_SOURCE, whole: bool = False,
                        table: str = "silver_market_price_daily") -> None:
    """Type, validate, dedupe and stamp landed bars; write Silver by trade_date,
    replacing only the dates present, or the ``whole`` table."""
    write = sinks.replace_table if whole else sinks.write_partitions
    write(silver.silver_prices_by_date(bars, run_ts, source), wh.silver(table), ["trade_date"], dealt=True)


def build_silver_holdings(raw: DataFrame, wh: Warehouse, run_ts=DEFAULT_RUN_TS,
                          whole: bool = False) -> None:
    """Clean and validate raw holdings; write the name id table whole and the
    holdings by as_of_date. The validated rows feed both writes, so they are
    persisted for the job."""
    valid = (raw.transform(silver.standardize_holdings).transform(silver.valid_holdings)
             .persist())
    ids = silver.silver_portfolio_ids(valid)
    sinks.write_snapshot(ids, wh.silver("silver_dim_portfolio"))
    ids = sinks.read_or_none(raw.sparkSession, wh.silver("silver_dim_portfolio"))
    rows = silver.silver_holdings(raw, run_ts, ids)
    write = sinks.replace_table if whole else sinks.write_partitions
    write(rows, wh.silver("silver_portfolio_holdings"), ["as_of_date"])
    valid.unpersist()


def quarantine_rejects(bars: DataFrame, raw_holdings: DataFrame, wh: Warehouse, run_ts) -> None:
    """Write rejected price and holdings rows, with reasons, partitioned by run."""
    rid = run_id_of(run_ts)
    sinks.write_run(quality.rejected_price_rows(bars), wh.quarantine("rejected_price_rows"),
                    "run_id", rid)
    sinks.write_run(quality.rejected_holding_rows(raw_holdings),
                    wh.quarantine("rejected_holding_rows"), "run_id", rid)


# -- Gold ---------------------------------------------------------------------

def create_gold(spark: SparkSession, wh: Warehouse) -> None:
    """Create the database and six Gold tables if absent, then add KPI columns."""
    catalog.create_gold_tables(spark, wh.path("gold"), wh.database)
    catalog.add_kpi_columns(spark, f"{wh.database}.fact_portfolio_performance_daily")


def load_price_fact(spark: SparkSession, wh: Warehouse, start=None, end=None) -> None:
    fact = gold.market_price_fact(read_silver_prices(spark, wh))
    if start is not None:
        fact = fact.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        fact = fact.where(F.col("trade_date") <= F.lit(end).cast("date"))
    # Silver's files hold a date each, so reading them deals the rows out by date.
    sinks.replace_table(fact, wh.gold("fact_market_price_daily"), ["trade_date"], dealt=True)


def rebuild_dimensions(spark: SparkSession, wh: Warehouse) -> None:
    """Replace the three dimensions as a whole from the written facts and Silver."""
    fact = read_gold(spark, wh, "fact_market_price_daily")
    sinks.write_snapshot(gold.dim_security(fact), wh.gold("dim_security"))
    sinks.write_snapshot(gold.dim_date(fact), wh.gold("dim_date"))
    sinks.write_snapshot(gold.dim_portfolio(read_silver_holdings(spark, wh)),
                         wh.gold("dim_portfolio"))


def gold_positions(spark: SparkSession, wh: Warehouse, prices: DataFrame | None = None,
                   portfolios: DataFrame | None = None) -> DataFrame:
    """Positions from the written tables, dealt out by date for writing."""
    fact = read_gold(spark, wh, "fact_market_price_daily") if prices is None else prices
    series = gold.position_series(read_silver_holdings(spark, wh), fact,
                                  read_gold(spark, wh, "dim_portfolio") if portfolios is None else portfolios,
                                  read_gold(spark, wh, "dim_security"),
                                  read_gold(spark, wh, "dim_date"))
    return gold.position_rows(series.hint("rebalance", "_block"))


def load_positions(spark: SparkSession, wh: Warehouse) -> None:
    sinks.replace_table(gold_positions(spark, wh), wh.gold("fact_portfolio_position_daily"),
                        ["trade_date"], dealt=True)


def performance_from_gold(spark: SparkSession, wh: Warehouse,
                          benchmark: str = kpi.BENCHMARK) -> DataFrame:
    positions = read_gold(spark, wh, "fact_portfolio_position_daily")
    fact = read_gold(spark, wh, "fact_market_price_daily")
    return kpi.performance_fact(positions, fact, benchmark)


def load_performance(spark: SparkSession, wh: Warehouse) -> None:
    sinks.replace_table(performance_from_gold(spark, wh),
                        wh.gold("fact_portfolio_performance_daily"), ["trade_date"])
    save_window_state(spark, wh)


def record_layer_counts(spark: SparkSession, wh: Warehouse, bars: DataFrame,
                        raw_holdings: DataFrame, run_ts) -> None:
    """Row counts per layer for this run (raw = rejected + duplicate + kept)."""
    counts = quality.reconcile_layers(
        bars, raw_holdings, read_silver_prices(spark, wh),
        read_gold(spark, wh, "fact_market_price_daily"), read_silver_holdings(spark, wh),
        read_gold(spark, wh, "fact_portfolio_position_daily"),
        read_gold(spark, wh, "dim_portfolio"))
    sinks.write_run(counts, wh.layer_counts, "run_id", run_id_of(run_ts))


# -- Ingest -------------------------------------------------------------------

def plan_requests(runs: DataFrame, wh: Warehouse) -> DataFrame:
    """The requests of ``runs``. Rejected runs are written with their reasons to
    the warehouse's audit folder; if every run was rejected, the job fails."""
    sinks.write_snapshot(ingest.rejected_runs(runs), wh.rejected_runs)
    plan = ingest.plan_requests(runs)
    ingest.require_requests(plan, runs)
    return plan


def explode_payload_bars(payloads: DataFrame, wh: Warehouse) -> DataFrame:
    """The bars of all current responses. Bodies that are not a JSON list are
    written with what is wrong to quarantine and don't stop the job."""
    health = ingest.payload_health(payloads)
    sinks.write_snapshot(health.where(F.col("status").isin("invalid_json", "not_list")),
                         wh.quarantine("payloads"))
    return ingest.explode_payload_bars(payloads)


def land_daily_responses(requests: DataFrame, ask, wh: Warehouse, run_ts=DEFAULT_RUN_TS, **limits) -> DataFrame:
    """Fetch daily requests and land the bodies, byte for byte, with their audit records.

    The run's outcome ('failed' if any request failed) is recorded last, in the
    warehouse's audit folder. Returns one row per request.
    """
    spark = requests.sparkSession
    fetched = ingest.fetch_responses(requests, ask, **limits).checkpoint()
    landed = fetched.where(F.col("outcome") == "landed").select(
        "ticker", F.col("body").alias("payload"), F.lit(run_ts).cast("timestamp").alias("landed_at"),
        F.date_format("request_date", "yyyy-MM-dd").alias("date"))
    sinks.upsert_partitions(landed, wh.bronze_responses, ["date", "ticker"], ["date"],
                            schema="ticker string, payload binary, landed_at timestamp, date string")
    sinks.write_partitions(ingest.request_audit(landed), wh.bronze_audit, ["partition_date"])
    record_fetch(fetched, wh, run_id_of(run_ts))
    return fetched


# Parts in which requests are fetched and kept.
FETCH_WAVES = 4


def fetch_in_waves(requests: DataFrame, ask, path: str, key: list[str], waves: int = FETCH_WAVES, **limits) -> DataFrame:
    """Fetch requests wave by wave, keeping each wave's answers under ``path``.

    After a stop, a rerun asks only for the waves that are missing. Returns what
    :func:`folio.operators.ingest.fetch_responses` does, as kept.
    """
    spark = requests.sparkSession
    kept = sinks.read_or_none(spark, path)
    done = set() if kept is None else {r[0] for r in kept.select("wave").distinct().collect()}
    dealt = requests.withColumn("_wave", F.pmod(F.xxhash64(*key), F.lit(waves))).checkpoint()
    for wave in range(waves):
        fetched = ingest.fetch_responses(dealt.where(F.col("_wave") == wave).drop("_wave"), ask, key=key, **limits)
        if wave not in done:
            sinks.write_run(fetched, path, "wave", wave)
    return spark.read.schema(fetched.schema).parquet(path)


def land_backfill_responses(requests: DataFrame, ask, wh: Warehouse, run_ts=DEFAULT_RUN_TS, **limits) -> DataFrame:
    """Fetch range requests and land one record per bar under its trade date.

    A request that fails doesn't stop the others; the run's outcome ('failed' if
    any did) is recorded after landing. Returns one row per request, with its
    number of ``bars``.
    """
    key = ["run_id", "ticker", "request_start", "request_end"]
    rid = run_id_of(run_ts)
    fetched = fetch_in_waves(requests, ask, wh.path("fetched", f"backfill-{rid}"), key, retry_all=True, **limits)
    bodies = fetched.withColumn("payload", F.col("body").cast("string"))
    bars = ingest.explode_backfill_responses(bodies.where(F.col("outcome") == "landed").select(
        "ticker", "payload", F.lit("ok").alias("status"), F.lit(run_ts).cast("timestamp").alias("landed_at")))
    sinks.upsert_partitions(ingest.land_payload_bars(bars), wh.bronze_bars, ["trade_date", "ticker"], ["trade_date"],
                            schema=BRONZE_STORE_SCHEMA)
    record_fetch(fetched, wh, f"backfill-{rid}")
    return bodies.withColumn("bars", F.coalesce(F.json_array_length("payload"), F.lit(0))).drop("payload", "body")


def record_fetch(fetched: DataFrame, wh: Warehouse, run_id: str) -> None:
    """Record how many requests of a run failed, and the run as failed if any did."""
    n_failed = F.count(F.when(F.col("outcome") == "failed", 1))
    sinks.write_run(fetched.agg(F.count("*").alias("requests"), n_failed.alias("failed"),
                                F.when(n_failed > 0, "failed").otherwise("succeeded").alias("outcome")),
                    wh.path("audit", "fetch_runs"), "run_id", run_id)
