"""Named reports over a folder of landed tables.

Each function takes a session and the folder holding the landed tables
(``<root>/<table>.parquet``) and returns a lazily planned DataFrame. Jobs that
write tables (Silver builds, Gold loads, ingests, restatements) are in
:mod:`folio.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import (attribution, corporate, factors, gold, history, holdings, ingest, kpi,
                             periods, quality, risk, statements)
from folio.plans.layers import Layers

# -- Silver and Gold tables ---------------------------------------------------

def silver_prices(spark: SparkSession, root: str) -> DataFrame:
    """Silver prices: one typed, validated bar per (ticker, trade_date)."""
    return Layers(spark, root).silver_prices


def silver_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Silver holdings: one cleaned holding per (portfolio, as_of_date, ticker)."""
    return Layers(spark, root).silver_holdings


def silver_portfolio_ids(spark: SparkSession, root: str) -> DataFrame:
    """One int id per valid portfolio name, dense in binary name order."""
    return Layers(spark, root).portfolio_ids


def market_price_fact(spark: SparkSession, root: str) -> DataFrame:
    """The Gold price fact: Silver prices that can value a position."""
    return Layers(spark, root).price_fact


def dim_security(spark: SparkSession, root: str) -> DataFrame:
    """The security dimension: priced tickers numbered in ticker order."""
    return Layers(spark, root).dim_security


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension (trading calendar): priced dates numbered in date order."""
    return Layers(spark, root).dim_date


def dim_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """The portfolio dimension: one id per (name, as_of_date) snapshot."""
    return Layers(spark, root).dim_portfolio


def position_fact(spark: SparkSession, root: str) -> DataFrame:
    """The position fact: each holding valued on each fully priced date."""
    return Layers(spark, root).positions


def performance_fact(spark: SparkSession, root: str) -> DataFrame:
    """The daily performance fact per portfolio snapshot."""
    return Layers(spark, root).performance


def dimension_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each Gold dimension."""
    L = Layers(spark, root)
    return quality.dimension_counts({"dim_security": L.dim_security, "dim_date": L.dim_date,
                                     "dim_portfolio": L.dim_portfolio})


def enrich_securities(spark: SparkSession, root: str) -> DataFrame:
    """Sector and industry of each security, 'Unknown' where missing."""
    L = Layers(spark, root)
    return gold.enrich_securities(L.dim_security, L.sectors)


def align_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every security on the trading calendar with carried-forward prices."""
    return Layers(spark, root).aligned_prices


def _performance_with(L: Layers, prices: DataFrame, since: str) -> DataFrame:
    values = kpi.portfolio_value_daily(L.positions_with(prices, since))
    return kpi.performance_from_values(values, kpi.benchmark_prices(prices, L.benchmark))


def performance_carry(spark: SparkSession, root: str) -> DataFrame:
    """Performance with missing prices carried from each security's last price."""
    L = Layers(spark, root)
    return _performance_with(L, L.aligned_prices.select("ticker", "trade_date", "adj_close"),
                             "as_of")


def performance_full_history(spark: SparkSession, root: str) -> DataFrame:
    """Performance of each snapshot's basket over the whole price history."""
    L = Layers(spark, root)
    return _performance_with(L, L.price_fact, "all")


def portfolio_value_daily(spark: SparkSession, root: str) -> DataFrame:
    """Value and number of positions per snapshot and valued date."""
    L = Layers(spark, root)
    return (L.values.join(L.dim_portfolio, "portfolio_id")
            .select("portfolio_id", "portfolio_name", "as_of_date", "trade_date",
                    "portfolio_value", "n_positions"))


def benchmark_returns(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark's return over the same two dates as each portfolio's return."""
    L = Layers(spark, root)
    return kpi.benchmark_returns(L.values, L.price_fact, L.benchmark)


def security_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each security's return against its previous usable price."""
    return Layers(spark, root).security_returns.select(*kpi.SECURITY_RETURN_COLUMNS)


# -- Attribution --------------------------------------------------------------

def position_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each position's share of its portfolio's value per valued date."""
    L = Layers(spark, root)
    return attribution.position_weights(L.positions, L.dim_security)


def return_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Each position's part of its portfolio's daily return."""
    L = Layers(spark, root)
    return attribution.return_contribution(L.positions, L.dim_security)


def sector_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's value and percentage of portfolio value per date."""
    L = Layers(spark, root)
    return attribution.sector_exposure(L.positions, gold.enrich_securities(L.dim_security,
                                                                           L.sectors))


def sector_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's daily and cumulative return and contribution per portfolio."""
    L = Layers(spark, root)
    return attribution.sector_performance(L.positions, gold.enrich_securities(L.dim_security,
                                                                              L.sectors))


def monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Closing value, return and worst drawdown per portfolio and month."""
    return periods.period_performance(Layers(spark, root).performance, "month")


def annual_performance(spark: SparkSession, root: str) -> DataFrame:
    """Closing value, return and worst drawdown per portfolio and year."""
    return periods.period_performance(Layers(spark, root).performance, "year")


def top_contributors_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The three securities adding most to each portfolio's monthly return."""
    L = Layers(spark, root)
    return attribution.top_contributors_monthly(
        attribution.return_contribution(L.positions, L.dim_security))


def concentration_daily(spark: SparkSession, root: str) -> DataFrame:
    """Positions, largest weight and Herfindahl index per portfolio and date."""
    L = Layers(spark, root)
    return attribution.concentration_daily(attribution.position_weights(L.positions,
                                                                        L.dim_security))


# -- Holdings comparisons -----------------------------------------------------

def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tickers added, removed or re-sized between consecutive snapshots of a name."""
    return holdings.snapshot_changes(Layers(spark, root).silver_holdings)


def holding_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot pairs with exact Jaccard similarity of ticker sets at or above 0.5."""
    L = Layers(spark, root)
    return holdings.holding_overlap(L.silver_holdings, L.dim_portfolio)


def holding_overlap_minhash(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot pairs with MinHash-estimated Jaccard similarity at or above 0.5."""
    L = Layers(spark, root)
    return holdings.holding_overlap_minhash(L.silver_holdings, L.dim_portfolio)


# -- Risk ---------------------------------------------------------------------

def portfolio_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line of return and risk figures per portfolio over its history."""
    return risk.portfolio_risk_summary(Layers(spark, root).performance_frame)


def benchmark_relative_performance(spark: SparkSession, root: str) -> DataFrame:
    """Excess return, cumulative excess and 63-day tracking error per snapshot."""
    return risk.benchmark_relative(Layers(spark, root).performance_frame)


def security_risk_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per security: volatility, and beta and correlation against the benchmark."""
    L = Layers(spark, root)
    return risk.security_risk_stats(L.security_returns, L.price_fact, L.benchmark)


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Return correlation of co-held securities with at least 63 shared moves."""
    L = Layers(spark, root)
    return risk.return_correlation(L.security_returns, L.silver_holdings, L.dim_security)


def historical_var(spark: SparkSession, root: str) -> DataFrame:
    """One-day 95% historical VaR and expected shortfall per portfolio."""
    return risk.historical_var(Layers(spark, root).performance)


def worst_days(spark: SparkSession, root: str) -> DataFrame:
    """The five worst daily returns of each portfolio."""
    return risk.worst_days(Layers(spark, root).performance)


def drawdown_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Peak, trough, recovery and depth of each drawdown of each portfolio."""
    return risk.drawdown_episodes(Layers(spark, root).performance)


def ewma_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Exponentially weighted (lambda 0.94) annualised volatility per portfolio."""
    return risk.ewma_volatility(Layers(spark, root).performance)


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate return percentiles per portfolio for quick screening."""
    return risk.approx_return_quantiles(Layers(spark, root).performance)


def principal_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    """Leading eigenvectors of the security return covariance and loadings."""
    return factors.principal_risk_factors(Layers(spark, root).security_returns)


def infer_missing_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sectors for held tickers the sector table cannot classify."""
    L = Layers(spark, root)
    return factors.infer_missing_sectors(L.security_returns, L.silver_holdings, L.sectors)


# -- Data quality -------------------------------------------------------------

def price_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last trade date and row count of Silver prices."""
    return quality.price_coverage(Layers(spark, root).silver_prices)


def prices_on_date(spark: SparkSession, root: str, day=quality.DEFAULT_SPOT_DAY) -> DataFrame:
    """Spot check: every ticker's adjusted close on one date, by ticker."""
    return quality.prices_on(Layers(spark, root).silver_prices, day)


def latest_prices(spark: SparkSession, root: str, ticker: str = "SPY", n: int = 5) -> DataFrame:
    """Spot check: the newest adjusted closes of one ticker, newest first."""
    return quality.latest_prices(Layers(spark, root).silver_prices, ticker, n)


def rejected_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed bar records excluded or unusable, with their reasons."""
    return quality.rejected_price_rows(Layers(spark, root).bars)


def rejected_holding_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw holdings rows excluded or unusable, with their reasons."""
    return quality.rejected_holding_rows(Layers(spark, root).raw_holdings)


def gold_tables(L: Layers) -> dict[str, DataFrame]:
    return {"fact_market_price_daily": L.price_fact, "dim_security": L.dim_security,
            "dim_date": L.dim_date, "dim_portfolio": L.dim_portfolio,
            "fact_portfolio_position_daily": L.position_rows,
            "fact_portfolio_performance_daily": L.performance}


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of the Gold tables' keys, NOT NULLs, lengths and links."""
    return quality.constraint_violations(gold_tables(Layers(spark, root)))


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per layer: raw = rejected + duplicate + kept."""
    L = Layers(spark, root)
    return quality.reconcile_layers(L.bars, L.raw_holdings, L.silver_prices, L.price_fact,
                                    L.silver_holdings, L.positions, L.dim_portfolio)


def missing_prices(spark: SparkSession, root: str) -> DataFrame:
    """Held (snapshot, ticker, date) cells with no usable price."""
    L = Layers(spark, root)
    return quality.missing_prices(L.silver_holdings, L.dim_portfolio, L.price_fact, L.dim_date)


def missing_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Held tickers the sector table cannot classify, with their holders."""
    L = Layers(spark, root)
    return quality.missing_sectors(L.silver_holdings, L.sectors)


def ohlc_inconsistencies(spark: SparkSession, root: str) -> DataFrame:
    """Silver bars whose open, high, low and close contradict each other."""
    return quality.ohlc_inconsistencies(Layers(spark, root).silver_prices)


def stale_prices(spark: SparkSession, root: str) -> DataFrame:
    """Runs of five or more unchanged adjusted closes (a stuck feed)."""
    return quality.stale_prices(Layers(spark, root).price_fact)


def price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of calendar dates inside a ticker's history with no usable price."""
    L = Layers(spark, root)
    return quality.price_gaps(L.security_returns, L.dim_date)


def price_jump_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Daily adjusted-close moves beyond 25% for review."""
    return quality.price_jump_outliers(Layers(spark, root).security_returns)


def adjustment_basis_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Bar keys whose landed records disagree on the adjusted close."""
    return quality.adjustment_basis_conflicts(Layers(spark, root).bars)


def corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Dividends and splits found in the kept price history."""
    return corporate.corporate_actions(Layers(spark, root).bars)


def recompute_adjusted_close(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted close rebuilt from close, dividends and splits, vs the vendor's."""
    return corporate.recompute_adjusted_close(Layers(spark, root).bars)


def approx_distinct_tickers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of priced tickers per date (HLL sketches)."""
    return quality.approx_distinct_tickers_daily(Layers(spark, root).price_fact)


def backfill_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per backfill request: trading days expected, landed and missing."""
    L = Layers(spark, root)
    plan = ingest.plan_requests(L.table("ingest_runs")).where(F.col("mode") == "backfill")
    return quality.backfill_completeness(plan, L.silver_prices, L.dim_date)


# -- Ingest reports -----------------------------------------------------------

def normalize_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Clean distinct symbols per requested run, with mention counts."""
    return ingest.normalize_tickers(Layers(spark, root).table("ingest_runs"))


def request_audit(spark: SparkSession, root: str) -> DataFrame:
    """One traceability record per landed daily request."""
    return ingest.request_audit(Layers(spark, root).table("eod_payloads"))


def current_raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The current raw body per (date, ticker) request, byte for byte."""
    return ingest.current_raw_payloads(Layers(spark, root).table("eod_payloads"))


def land_payload_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar record per (trade_date, ticker) from the daily responses."""
    return ingest.land_payload_bars(
        ingest.explode_payload_bars(Layers(spark, root).table("eod_payloads")))


def payload_health(spark: SparkSession, root: str) -> DataFrame:
    """Each current daily response classified: bars, empty, invalid JSON, not a list."""
    return ingest.payload_health(Layers(spark, root).table("eod_payloads"))


def audit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Request keys with a body but no audit record, or the reverse."""
    L = Layers(spark, root)
    return ingest.audit_gaps(L.table("eod_payloads"), L.table("request_meta"))


def late_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Daily responses first landed more than a day after their date."""
    return ingest.late_payloads(Layers(spark, root).table("eod_payloads"))


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed bar records per ticker and in total."""
    return ingest.ingest_counts(Layers(spark, root).bars)


def layout_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Daily-response prices against backfilled prices, key by key."""
    L = Layers(spark, root)
    payloads = L.table("eod_payloads")
    landed = ingest.land_payload_bars(ingest.explode_payload_bars(payloads))
    return quality.layout_agreement(Layers(spark, root, bars=landed).silver_prices,
                                    L.silver_prices, payloads)


def rejected_runs(spark: SparkSession, root: str) -> DataFrame:
    """Requested ingest runs that produce no requests, each with its reason."""
    return ingest.rejected_runs(Layers(spark, root).table("ingest_runs"))


def quarterly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Closing value, return and worst drawdown per snapshot and calendar quarter."""
    return periods.period_performance(Layers(spark, root).performance, "quarter")


def weekly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Return, closing value and worst drawdown of each snapshot per ISO week."""
    return periods.weekly_performance(Layers(spark, root).performance)


def position_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each position's weight has moved since its snapshot's first valued date."""
    L = Layers(spark, root)
    return attribution.position_drift(attribution.position_weights(L.positions, L.dim_security))


def risk_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Each security's share of its portfolio's volatility."""
    L = Layers(spark, root)
    return attribution.risk_contribution(L.positions, L.dim_security)


def dividend_income(spark: SparkSession, root: str) -> DataFrame:
    """Cash dividends on each snapshot's holdings since its as_of_date."""
    L = Layers(spark, root)
    return corporate.dividend_income(corporate.corporate_actions(L.bars),
                                     gold.snapshot_holdings(L.silver_holdings, L.dim_portfolio))


def linked_portfolio_performance(spark: SparkSession, root: str) -> DataFrame:
    """One performance series per portfolio name, linked over its snapshots."""
    L = Layers(spark, root)
    return kpi.linked_performance(L.performance, L.dim_portfolio)


def stress_replay(spark: SparkSession, root: str) -> DataFrame:
    """Return of each snapshot's basket in each past fall of the benchmark."""
    L = Layers(spark, root)
    falls = risk.benchmark_falls(L.price_fact, L.benchmark).checkpoint()
    days = falls.select(F.explode(F.array("peak_date", "trough_date")).alias("trade_date")).distinct()
    prices = L.price_fact.join(days, "trade_date", "left_semi")
    return risk.stress_replay(kpi.portfolio_value_daily(L.positions_with(prices, "all")), L.dim_portfolio, falls)


def monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Opening value, dividends, closing value and total return of each snapshot per month,
    at unadjusted prices."""
    L = Layers(spark, root)
    held = gold.snapshot_holdings(L.silver_holdings, L.dim_portfolio)
    return statements.monthly_statements(statements.unadjusted_values(corporate.kept_bars(L.bars), held),
                                         corporate.dividend_income(corporate.corporate_actions(L.bars), held))


def money_weighted_returns(spark: SparkSession, root: str) -> DataFrame:
    """What the money in each named portfolio earned, beside its time-weighted return."""
    L = Layers(spark, root)
    return statements.money_weighted_returns(kpi.linked_series(L.performance, L.dim_portfolio))


def price_history_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Every price version, with the time from which and until which it was in force."""
    L = Layers(spark, root)
    return history.price_history(L.bars, L.table("bar_corrections"))
