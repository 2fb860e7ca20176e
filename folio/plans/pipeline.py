"""Run modes: full backfill, daily increment and restatement of corrected bars.

All three end in the same Gold tables a full rebuild would give. The daily run
and the restatement touch only what changed: the Silver and fact partitions
of affected dates, the positions of those dates, and the performance rows of
affected portfolios from their earliest changed date on (every later return,
rolling window and running peak depends on it, so each affected portfolio's
series is recomputed from its whole position history). A day after all others
needs no history: its rows follow from a saved state of each portfolio.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio import schemas
from folio.operators import gold, ingest, kpi, quality, silver
from folio.plans import jobs
from folio.plans.jobs import Warehouse
from folio.plans.layers import DEFAULT_RUN_TS
from folio.sources import bronze, catalog, sinks

PRICE_KEY = ["ticker", "trade_date"]


# -- Step manifest (restart without redoing finished steps) -------------------

FINISHED = "finished"


def _done_steps(spark: SparkSession, wh: Warehouse, run_key: str) -> set[str]:
    """Steps of a run that stopped before its end; none once a run has finished."""
    m = sinks.read_or_none(spark, wh.steps)
    if m is None:
        return set()
    done: set[str] = set()
    for step, _ in sorted(m.where(F.col("run_key") == run_key).select("step", "finished_at").collect(),
                          key=lambda r: r.finished_at):
        done = set() if step == FINISHED else done | {step}
    return done


def _input_key(*inputs: DataFrame) -> str:
    """Names the files that a run reads, so that only a run over the same ones is resumed."""
    files = "\n".join(f for df in inputs for f in sorted(df.inputFiles()))
    return hashlib.sha256(files.encode()).hexdigest()[:16]


def _mark(spark: SparkSession, wh: Warehouse, run_key: str, step: str) -> None:
    (spark.createDataFrame([(run_key, step, dt.datetime.now(dt.timezone.utc))],
                           "run_key string, step string, finished_at timestamp")
     .coalesce(1).write.mode("append").parquet(wh.steps))


def _register(spark: SparkSession, wh: Warehouse) -> None:
    catalog.register_silver(spark, wh.path("silver"), wh.silver_database)
    jobs.create_gold(spark, wh)


# -- Backfill -------------------------------------------------------------------

def land_bronze(spark: SparkSession, wh: Warehouse, bars: DataFrame) -> None:
    """Land bar records into the warehouse's Bronze store (Parquet by trade_date),
    replacing the dates present; restatements merge corrections into it."""
    sinks.write_partitions(bars.select(*schemas.BRONZE_BAR_COLUMNS), wh.bronze_bars,
                           ["trade_date"])


def keep_backfilled_silver(spark: SparkSession, wh: Warehouse) -> None:
    """Keep a copy of Silver as built from backfilled records alone, which daily
    landings are merged with (once, before the first daily run)."""
    if sinks.read_or_none(spark, wh.silver("silver_backfill_prices")) is None:
        sinks.write_partitions(jobs.read_silver_prices(spark, wh),
                               wh.silver("silver_backfill_prices"), ["trade_date"])


BACKFILL_STEPS = ["silver_prices", "price_fact", "silver_holdings", "dimensions", "positions",
                  "performance", "quarantine", "layer_counts"]


def run_backfill(spark: SparkSession, wh: Warehouse, bars: DataFrame, raw_holdings: DataFrame,
                 run_ts=DEFAULT_RUN_TS, start=None, end=None, through: str | None = None
                 ) -> DataFrame:
    """Raw bars and holdings to Silver, dimensions and the three Gold facts.

    Each step replaces its tables as a whole and is recorded in a manifest;
    after a stop, a rerun with the same arguments and input files skips finished
    steps and redoes the rest, giving the same tables as one uninterrupted run.
    A run after a finished one starts anew. ``start`` and ``end`` limit the price
    fact, and what follows from it, but not Silver. Returns the performance
    fact as written.
    """
    key = f"backfill|{jobs.run_id_of(run_ts)}|{start}|{end}|{_input_key(bars, raw_holdings)}"
    done = _done_steps(spark, wh, key)
    catalog.create_database(spark, wh.database)
    work = {
        "silver_prices": lambda: jobs.build_silver_prices(bars, wh, run_ts, whole=True),
        "price_fact": lambda: jobs.load_price_fact(spark, wh, start, end),
        "silver_holdings": lambda: jobs.build_silver_holdings(raw_holdings, wh, run_ts, whole=True),
        "dimensions": lambda: jobs.rebuild_dimensions(spark, wh),
        "positions": lambda: jobs.load_positions(spark, wh),
        "performance": lambda: jobs.load_performance(spark, wh),
        "quarantine": lambda: jobs.quarantine_rejects(bars, raw_holdings, wh, run_ts),
        "layer_counts": lambda: jobs.record_layer_counts(spark, wh, bars, raw_holdings, run_ts),
    }
    steps = [(name, work[name]) for name in BACKFILL_STEPS]
    for name, step in steps:
        if name not in done:
            step()
            _mark(spark, wh, key, name)
        if name == through:
            break
    else:
        _mark(spark, wh, key, FINISHED)
    _register(spark, wh)
    if through is not None and BACKFILL_STEPS.index(through) < BACKFILL_STEPS.index("performance"):
        return None
    return jobs.read_gold(spark, wh, "fact_portfolio_performance_daily")


def build_from_files(spark: SparkSession, wh: Warehouse, bars_path: str, responses_path: str, holdings_path: str,
                     run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Build all tables from the files that ingestion leaves.

    ``bars_path`` holds JSON records by ``trade_date=``, ``responses_path`` whole
    bodies by ``date=/ticker=`` beside their audit records, and ``holdings_path``
    CSV files. Each file is parsed once: its records are landed in the
    warehouse's Bronze store, from which the build and later restatements read.
    Records that are no JSON and bodies that are no list of bars go to quarantine
    and don't stop the build. Returns the performance fact.
    """
    bars = bronze.read_bronze_bars(spark, bars_path)
    sinks.write_run(bars.where(F.col(bronze.CORRUPT).isNotNull()),
                    wh.quarantine("unreadable_bars"), "run_id", jobs.run_id_of(run_ts))
    bodies = jobs.explode_payload_bars(bronze.read_raw_payloads(spark, responses_path).drop("body").checkpoint(), wh)
    land_bronze(spark, wh, bars.where(F.col(bronze.CORRUPT).isNull()).select(*schemas.BRONZE_BAR_COLUMNS)
                .unionByName(ingest.land_payload_bars(bodies)))
    return run_backfill(spark, wh, jobs.read_bronze_store(spark, wh), bronze.read_holdings_csv(spark, holdings_path), run_ts)


# -- Shared incremental machinery -----------------------------------------------

def _dates(df: DataFrame, col: str = "trade_date") -> list:
    """Distinct dates of a change set (bounded by the calendar) as a list."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def _files(spark: SparkSession, path: str, schema) -> set[str]:
    table = sinks.read_or_none(spark, path, schema)
    return set() if table is None else set(table.inputFiles())


def _rewrite_partitions(spark: SparkSession, table: str, path: str, schema, part: str,
                        old_scope: DataFrame | None, new_rows: DataFrame, dates: list, dealt: bool = False) -> None:
    """Replace the given date partitions with ``kept old rows + new_rows``;
    partitions left with no rows are cleared. Without old rows, ``new_rows`` must
    not read the table."""
    cols = [f.name for f in schema.fields]
    merged = new_rows.select(*cols)
    if old_scope is not None:
        merged = old_scope.select(*cols).unionByName(merged)
    before = _files(spark, path, schema)
    sinks.write_partitions(merged, path, [part], dealt=dealt)
    catalog.recover_partitions(spark, table)
    # A date that was written has no earlier file left.
    left = {file.rsplit("/", 2)[1] for file in before & _files(spark, path, schema)}
    empty = [d for d in dates if f"{part}={d.isoformat()}" in left]
    if empty:
        sinks.clear_partitions(spark, table, part, [d.isoformat() for d in empty])


def _in_dates(df: DataFrame, dates: list, col: str = "trade_date") -> DataFrame:
    return df.where(F.col(col).isin(dates))


def _apply_silver_changes(spark: SparkSession, wh: Warehouse, new_rows: DataFrame,
                          removed_keys: DataFrame) -> list:
    """Replace Silver rows of the changed keys (new rows, or removal when a key
    has no valid record left) and reload the price fact for those dates.
    Returns the affected dates."""
    changed = new_rows.select(*PRICE_KEY).unionByName(removed_keys.select(*PRICE_KEY)).distinct()
    changed = changed.checkpoint()
    dates = _dates(changed)
    if not dates:
        return []
    silver_table = f"{wh.silver_database}.silver_market_price_daily"
    old = _in_dates(jobs.read_silver_prices(spark, wh), dates)
    kept = old.join(changed, PRICE_KEY, "left_anti")
    _rewrite_partitions(spark, silver_table, wh.silver("silver_market_price_daily"),
                        catalog._reorder(schemas.SILVER_PRICES, "trade_date"), "trade_date",
                        kept, new_rows, dates)
    fact_rows = gold.market_price_fact(_in_dates(jobs.read_silver_prices(spark, wh), dates))
    _rewrite_partitions(spark, f"{wh.database}.fact_market_price_daily",
                        wh.gold("fact_market_price_daily"),
                        catalog._reorder(schemas.FACT_MARKET_PRICE, "trade_date"), "trade_date",
                        None, fact_rows, dates, dealt=True)
    return dates


def _refresh_dimensions(spark: SparkSession, wh: Warehouse, keep_ids: bool, dates: list) -> bool:
    """Bring the security and date dimensions up to date with the price fact.

    ``keep_ids``: existing ids stay and the new keys of ``dates`` are appended.
    Otherwise they are rebuilt by rank. Returns True when an existing key's id changed (or a
    key disappeared), which invalidates facts keyed by id.
    """
    fact = jobs.read_gold(spark, wh, "fact_market_price_daily")
    shifted = False
    for name, key, builder in (("dim_security", "ticker", gold.dim_security),
                               ("dim_date", "trade_date", gold.dim_date)):
        id_col = "security_id" if name == "dim_security" else "date_id"
        old = jobs.read_gold(spark, wh, name).checkpoint()
        if keep_ids:
            new = gold.append_ids(old, _in_dates(fact, dates).select(key), [key], id_col)
        else:
            new = builder(fact)
        new = new.select(id_col, key).checkpoint()
        moved = (old.join(new.withColumnRenamed(id_col, "_new"), key, "left")
                 .where(F.col("_new").isNull() | (F.col("_new") != F.col(id_col))))
        shifted = shifted or moved.limit(1).count() > 0
        sinks.write_snapshot(new, wh.gold(name))
    return shifted


def _refresh_positions_and_performance(spark: SparkSession, wh: Warehouse, dates: list,
                                       changed_tickers: DataFrame) -> None:
    """Rewrite positions of the affected dates, then the performance rows of the
    portfolios that depend on a changed price, from each one's earliest such date."""
    pos_table = f"{wh.database}.fact_portfolio_position_daily"
    fact = jobs.read_gold(spark, wh, "fact_market_price_daily")
    new_pos = jobs.gold_positions(spark, wh, _in_dates(fact, dates))
    _rewrite_partitions(spark, pos_table, wh.gold("fact_portfolio_position_daily"),
                        catalog._reorder(schemas.FACT_POSITION, "trade_date"), "trade_date",
                        None, new_pos, dates, dealt=True)
    state = jobs.window_state_before(spark, wh, dates[0]) if len(dates) == 1 else None
    if state is not None:
        _add_day(spark, wh, dates[0], state)
        return
    snaps = gold.snapshot_holdings(jobs.read_silver_holdings(spark, wh),
                                   jobs.read_gold(spark, wh, "dim_portfolio"))
    first_change = kpi.affected_portfolios(changed_tickers, snaps).checkpoint()
    if first_change.limit(1).count() == 0:
        return
    positions = jobs.read_gold(spark, wh, "fact_portfolio_position_daily")
    mine = positions.join(first_change.select("portfolio_id"), "portfolio_id", "left_semi")
    perf_new = (kpi.performance_fact(mine, fact).join(first_change, "portfolio_id")
                .where(F.col("trade_date") >= F.col("_from")).drop("_from"))
    perf_new = perf_new.checkpoint()
    start = min(r[0] for r in first_change.select(F.min("_from")).collect())
    perf_path = wh.gold("fact_portfolio_performance_daily")
    old = jobs.read_gold(spark, wh, "fact_portfolio_performance_daily").where(
        F.col("trade_date") >= F.lit(start))
    stale = old.join(first_change, "portfolio_id").where(F.col("trade_date") >= F.col("_from"))
    touched = sorted(set(_dates(stale)) | set(_dates(perf_new)))
    if not touched:
        return
    old_touched = _in_dates(old, touched)
    kept = old_touched.join(first_change, "portfolio_id", "left").where(
        F.col("_from").isNull() | (F.col("trade_date") < F.col("_from"))).drop("_from")
    _rewrite_partitions(spark, f"{wh.database}.fact_portfolio_performance_daily", perf_path,
                        catalog._reorder(schemas.FACT_PERFORMANCE, "trade_date"), "trade_date",
                        kept, perf_new, touched)
    jobs.save_window_state(spark, wh)


def _add_day(spark: SparkSession, wh: Warehouse, day, state: DataFrame) -> None:
    """Write the performance rows of a day after all others from the state before it."""
    positions = _in_dates(jobs.read_gold(spark, wh, "fact_portfolio_position_daily"), [day])
    benchmark = kpi.benchmark_prices(_in_dates(jobs.read_gold(spark, wh, "fact_market_price_daily"), [day]))
    rows, after = kpi.next_day(state, kpi.portfolio_value_daily(positions), benchmark)
    _rewrite_partitions(spark, f"{wh.database}.fact_portfolio_performance_daily", wh.gold("fact_portfolio_performance_daily"),
                        catalog._reorder(schemas.FACT_PERFORMANCE, "trade_date"), "trade_date", None, rows, [day])
    sinks.write_run(after, wh.window_state, "after_date", day)


def _full_gold_refresh(spark: SparkSession, wh: Warehouse) -> None:
    jobs.load_positions(spark, wh)
    jobs.load_performance(spark, wh)


# -- Daily --------------------------------------------------------------------

def land_requests(spark: SparkSession, wh: Warehouse, payloads: DataFrame,
                  note: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Land daily responses: raw bodies, audit records and the bars of each request.

    A request's current body decides its bars, so a later one, even an error,
    takes the earlier bars away. Reads and writes only the days in ``payloads``.
    Returns the (ticker, trade_date) keys, as text, that the requests carried
    before or carry now; ``note`` gets them before their bars are written.
    """
    sinks.upsert_partitions(payloads.select("ticker", "payload", "landed_at", "date"),
                            wh.bronze_payloads, ["date", "ticker", "landed_at"], ["date"],
                            schema=jobs.PAYLOAD_STORE_SCHEMA)
    days = [r[0] for r in payloads.select("date").distinct().collect()]
    cur = jobs.read_payload_store(spark, wh).where(F.col("date").isin(days))
    sinks.write_partitions(ingest.request_audit(cur), wh.bronze_audit, ["partition_date"])
    bars = ingest.explode_payload_bars(cur).checkpoint()
    carried = bars.groupBy(F.col("request_date").alias("date"), "ticker").agg(F.collect_set("trade_date").alias("trade_dates"))
    now = cur.select("date", "ticker").distinct().join(carried, ["date", "ticker"], "left").select("ticker", "trade_dates", "date")
    before = jobs.read_request_dates(spark, wh).where(F.col("date").isin(days))
    keys = (before.unionByName(now).select("ticker", F.explode("trade_dates").alias("trade_date")).distinct().checkpoint())
    if note is not None:
        note(keys)
    # Bars of other requests for these trade dates stay.
    dates = _dates(keys)
    stored = jobs.read_request_bars(spark, wh)
    merged = (_in_dates(stored, dates).where(~F.col("request_date").isin(days)).unionByName(bars.select(*stored.columns)).checkpoint())
    sinks.write_partitions(merged, wh.request_bars, ["trade_date"])
    for date in set(dates) - set(_dates(merged)):
        sinks.empty_partition(merged, wh.request_bars, "trade_date", date)
    sinks.write_partitions(now.checkpoint(), wh.request_dates, ["date"])
    return keys


def landed_records(spark: SparkSession, wh: Warehouse, through, dates: list | None = None) -> DataFrame:
    """One bar record per (trade_date, ticker) from all landed requests, up to a trade
    date; with ``dates``, only the records of these are read."""
    rows = jobs.read_request_bars(spark, wh).where(F.col("trade_date") <= F.lit(str(through)))
    return ingest.land_payload_bars(rows if dates is None else _in_dates(rows, dates))


def run_daily(spark: SparkSession, wh: Warehouse, payloads: DataFrame, day,
              run_ts=DEFAULT_RUN_TS, source: str = silver.DEFAULT_SOURCE,
              since=None) -> DataFrame:
    """Add the daily responses requested on ``day`` (and, when ``since`` is
    given, on the days after ``since`` up to ``day``, to catch up) to Silver
    and Gold.

    Silver takes, per key, the preferred of the backfilled Silver row and the
    landed record; a key that a replaced body has left without either goes.
    Dimensions keep their ids and append new keys. Returns the performance fact.
    """
    keep_backfilled_silver(spark, wh)
    day = dt.date.fromisoformat(str(day))
    lo = day if since is None else dt.date.fromisoformat(str(since)) + dt.timedelta(days=1)
    days = [(lo + dt.timedelta(days=i)).isoformat() for i in range((day - lo).days + 1)]
    touched = land_requests(spark, wh, payloads.where(F.col("date").isin(days)))
    touched = touched.where(F.col("trade_date") <= F.lit(day.isoformat()))
    records = landed_records(spark, wh, day, _dates(touched)).join(touched, ["ticker", "trade_date"], "left_semi")
    landed_silver = silver.silver_prices(records, run_ts, source)
    keys = (touched.select("ticker", silver.iso_date("trade_date").alias("trade_date"))
            .where("ticker is not null and trade_date is not null").checkpoint())
    backfilled = (_in_dates(jobs.read_silver_backfill(spark, wh), _dates(keys))
                  .join(keys, PRICE_KEY, "left_semi"))
    combined = silver.dedupe_prices(backfilled.unionByName(landed_silver)).checkpoint()
    _register(spark, wh)
    dates = _apply_silver_changes(spark, wh, combined, keys.join(combined, PRICE_KEY, "left_anti"))
    if dates:
        shifted = _refresh_dimensions(spark, wh, keep_ids=True, dates=dates)
        if shifted:
            _full_gold_refresh(spark, wh)
        else:
            _refresh_positions_and_performance(spark, wh, dates, keys)
    return jobs.read_gold(spark, wh, "fact_portfolio_performance_daily")


# -- New snapshots ---------------------------------------------------------------

def add_snapshots(spark: SparkSession, wh: Warehouse, raw_holdings: DataFrame,
                  run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Take newly delivered holdings into a built warehouse.

    A snapshot that is there already keeps its id and rows. Each table gets only
    the snapshots it lacks, so a rerun after a stop completes the delivery and a
    repeated one changes nothing. Rejected rows go to quarantine under the
    delivery's run. Returns the performance fact.
    """
    sinks.write_run(quality.rejected_holding_rows(raw_holdings), wh.quarantine("rejected_delivered_holdings"),
                    "run_id", jobs.run_id_of(run_ts))
    snapshot = ["portfolio_name", "as_of_date"]
    valid = raw_holdings.transform(silver.standardize_holdings).transform(silver.valid_holdings)
    names = spark.read.parquet(wh.silver("silver_dim_portfolio"))
    names = gold.append_ids(names, valid, ["portfolio_name"], "portfolio_id").checkpoint()
    sinks.write_snapshot(names, wh.silver("silver_dim_portfolio"))
    there = jobs.read_silver_holdings(spark, wh).select(*snapshot).distinct()
    sinks.append_partitions(silver.silver_holdings(raw_holdings, run_ts, names)
                            .join(there, snapshot, "left_anti").checkpoint(),
                            wh.silver("silver_portfolio_holdings"), ["as_of_date"])

    delivered = valid.select(*snapshot).distinct()
    portfolios = gold.append_ids(jobs.read_gold(spark, wh, "dim_portfolio"), delivered, snapshot,
                                 "portfolio_id").checkpoint()
    sinks.write_snapshot(portfolios, wh.gold("dim_portfolio"))
    mine = portfolios.join(delivered, snapshot, "left_semi").checkpoint()

    def lacking(table: str) -> DataFrame:
        ids = jobs.read_gold(spark, wh, table).select("portfolio_id").distinct()
        return mine.join(ids, "portfolio_id", "left_anti")

    fact = jobs.read_gold(spark, wh, "fact_market_price_daily")
    positions = jobs.gold_positions(spark, wh, fact, lacking("fact_portfolio_position_daily").checkpoint())
    sinks.append_partitions(positions, wh.gold("fact_portfolio_position_daily"), ["trade_date"], dealt=True)
    new = (jobs.read_gold(spark, wh, "fact_portfolio_position_daily")
           .join(lacking("fact_portfolio_performance_daily"), "portfolio_id", "left_semi"))
    sinks.append_partitions(kpi.performance_fact(new, fact).checkpoint(),
                            wh.gold("fact_portfolio_performance_daily"), ["trade_date"])
    jobs.save_window_state(spark, wh)
    _register(spark, wh)
    return jobs.read_gold(spark, wh, "fact_portfolio_performance_daily")


# -- Restatement ----------------------------------------------------------------

def latest_corrections(corrections: DataFrame) -> DataFrame:
    """One record per corrected (trade_date, ticker): the latest landing, ties by
    the greatest adjClose text, then the greatest close text."""
    best = (corrections.groupBy("trade_date", "ticker")
            .agg(F.max(F.struct("landed_at", "adjClose", "close",
                                *[c for c in schemas.BRONZE_BAR_COLUMNS
                                  if c not in ("trade_date", "ticker", "landed_at", "adjClose",
                                               "close")])).alias("_b")))
    return best.select("trade_date", "ticker",
                       *[F.col(f"_b.{c}").alias(c) for c in schemas.BRONZE_BAR_COLUMNS
                         if c not in ("trade_date", "ticker")]).select(*schemas.BRONZE_BAR_COLUMNS)


def upsert_bronze_bars(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrected Bronze: every record whose (trade_date, ticker) has no correction,
    plus the latest correction of each corrected key. A NULL ticker is a key of
    its own."""
    latest = latest_corrections(corrections)
    keys = latest.select("trade_date", "ticker")
    cond = bars.trade_date.eqNullSafe(keys.trade_date) & bars.ticker.eqNullSafe(keys.ticker)
    return (bars.join(keys, cond, "left_anti").select(*schemas.BRONZE_BAR_COLUMNS)
            .unionByName(latest))


def restate_corrections(spark: SparkSession, wh: Warehouse, corrections: DataFrame,
                        run_ts=DEFAULT_RUN_TS, source: str = silver.DEFAULT_SOURCE) -> DataFrame:
    """Apply late or corrected bars to a built warehouse.

    Corrected keys replace their Bronze records (other tickers of the date
    stay); the Silver rows of every (ticker, date) those records feed are
    recomputed from the remaining records; then prices, dimensions, positions
    and the performance rows of affected portfolios follow. Restating twice
    changes nothing. Returns the performance fact.
    """
    latest = latest_corrections(corrections).checkpoint()
    old_bronze = jobs.read_bronze_store(spark, wh)
    keys = latest.select("trade_date", "ticker")
    replaced = old_bronze.join(keys, old_bronze.trade_date.eqNullSafe(keys.trade_date)
                               & old_bronze.ticker.eqNullSafe(keys.ticker), "left_semi")
    # Silver keys fed by replaced or new records (a record's Silver date is its own date).
    fed = (silver.valid_prices(silver.standardize_prices(replaced.unionByName(latest)))
           .select(*PRICE_KEY).distinct().checkpoint())
    sinks.upsert_partitions(latest, wh.bronze_bars, ["trade_date", "ticker"], ["trade_date"],
                            schema=jobs.BRONZE_STORE_SCHEMA)
    bronze = jobs.read_bronze_store(spark, wh)
    records = (bronze.withColumn("_d", silver.iso_date(F.substring("date", 1, 10)))
               .join(fed.withColumnRenamed("trade_date", "_d"), ["ticker", "_d"], "left_semi")
               .drop("_d"))
    new_rows = silver.silver_prices(records, run_ts, source).checkpoint()
    removed = fed.join(new_rows.select(*PRICE_KEY), PRICE_KEY, "left_anti")
    _register(spark, wh)
    dates = _apply_silver_changes(spark, wh, new_rows, removed)
    if not dates:
        return jobs.read_gold(spark, wh, "fact_portfolio_performance_daily")
    # Keep the backfilled Silver in step when daily runs have started from it.
    if sinks.read_or_none(spark, wh.silver("silver_backfill_prices")) is not None:
        backfilled = _in_dates(jobs.read_silver_backfill(spark, wh), dates)
        _rewrite_partitions(spark, f"{wh.silver_database}.silver_backfill_prices",
                            wh.silver("silver_backfill_prices"),
                            catalog._reorder(schemas.SILVER_PRICES, "trade_date"), "trade_date",
                            backfilled.join(fed, PRICE_KEY, "left_anti"), new_rows, dates)
    shifted = _refresh_dimensions(spark, wh, keep_ids=False, dates=dates)
    if shifted:
        _full_gold_refresh(spark, wh)
    else:
        _refresh_positions_and_performance(spark, wh, dates, fed)
    return jobs.read_gold(spark, wh, "fact_portfolio_performance_daily")
