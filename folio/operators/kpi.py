"""Portfolio value and the daily performance KPIs.

Positions are aggregated to one value per (portfolio, date) first, so every
KPI window holds one portfolio's dates (bounded by the calendar) and all
windows share one partitioning and order: ``portfolio_id`` by ``trade_date``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import bounded_broadcast, ordered_sum
from folio.operators.gold import MAX_CALENDAR_ROWS

BENCHMARK = "SPY"
TRADING_DAYS = 252
VOL_WINDOWS = (21, 63)
BETA_WINDOW = 63


def by_portfolio() -> Window:
    return Window.partitionBy("portfolio_id").orderBy("trade_date")


def running() -> Window:
    return by_portfolio().rowsBetween(Window.unboundedPreceding, 0)


def trailing(n: int) -> Window:
    return by_portfolio().rowsBetween(1 - n, 0)


def portfolio_value_daily(positions: DataFrame) -> DataFrame:
    """One row per (portfolio, valued date): summed position value and position count.

    The sum adds the day's position values in ascending order, so the value is
    the same bit for bit whatever the partitioning.
    """
    return (positions.groupBy("portfolio_id", "date_id", "trade_date")
            .agg(ordered_sum("position_value").alias("portfolio_value"),
                 F.count("*").cast("int").alias("n_positions")))


def benchmark_prices(prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """The benchmark's (trade_date, benchmark_close): one series, bounded by the calendar."""
    series = (prices.where(F.col("ticker") == benchmark)
              .select("trade_date", F.col("adj_close").alias("benchmark_close")))
    return bounded_broadcast(series, MAX_CALENDAR_ROWS)


def with_returns(values: DataFrame, benchmark: DataFrame | None = None) -> DataFrame:
    """Add daily_return, and when a benchmark is given, benchmark_close and
    benchmark_return over the same two dates as the portfolio's own return."""
    w = by_portfolio()
    out = values.withColumn("daily_return",
                            F.col("portfolio_value") / F.lag("portfolio_value").over(w) - 1)
    if benchmark is not None:
        out = (out.join(benchmark, "trade_date", "left")
               .withColumn("benchmark_return",
                           F.col("benchmark_close") / F.lag("benchmark_close").over(w) - 1))
    return out


def rolling_volatility(r: str, n: int, periods: int = TRADING_DAYS):
    """Sample stdev of the last n returns, annualised; NULL unless all n exist."""
    w = trailing(n)
    return F.when(F.count(r).over(w) == n, F.stddev_samp(r).over(w) * math.sqrt(periods))


def rolling_beta(r: str, m: str, n: int = BETA_WINDOW):
    """Least-squares slope of r on m over the last n rows.

    NULL unless n returns exist and at least ceil(2n/3) complete pairs; a
    constant benchmark has zero variance and gives NULL too.
    """
    w = trailing(n)
    return F.when((F.count(r).over(w) == n) & (F.regr_count(r, m).over(w) >= math.ceil(2 * n / 3)),
                  F.regr_slope(r, m).over(w))


def performance_frame(values: DataFrame, benchmark: DataFrame, vol_windows=VOL_WINDOWS,
                      beta_window: int = BETA_WINDOW) -> DataFrame:
    """Performance KPIs plus the benchmark's close and return, in one window pass.

    Window lengths are parameters; the Gold fact uses 21 and 63 days for
    volatility and 63 for beta, and the column names follow the lengths.
    """
    run = running()
    base = with_returns(values, benchmark).select(
        "portfolio_id", "date_id", "trade_date", "portfolio_value", "daily_return",
        "benchmark_close", "benchmark_return",
        (F.col("portfolio_value") / F.first("portfolio_value").over(run) - 1)
        .alias("cumulative_return"),
        (F.col("portfolio_value") / F.max("portfolio_value").over(run) - 1).alias("drawdown"))
    return base.select(
        "portfolio_id", "date_id", "trade_date", "portfolio_value", "daily_return",
        "cumulative_return",
        *[rolling_volatility("daily_return", n).alias(f"vol_{n}d_ann") for n in vol_windows],
        "drawdown",
        F.min("drawdown").over(run).alias("max_drawdown_to_date"),
        rolling_beta("daily_return", "benchmark_return", beta_window)
        .alias(f"beta_{beta_window}d"),
        "benchmark_close", "benchmark_return")


PERFORMANCE_COLUMNS = ["portfolio_id", "date_id", "trade_date", "portfolio_value",
                       "daily_return", "cumulative_return", "vol_21d_ann", "vol_63d_ann",
                       "drawdown", "max_drawdown_to_date", "beta_63d"]


def performance_from_values(values: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The eleven-column performance fact from daily values and a benchmark series."""
    return performance_frame(values, benchmark).select(*PERFORMANCE_COLUMNS)


def performance_fact(positions: DataFrame, prices: DataFrame,
                     benchmark: str = BENCHMARK) -> DataFrame:
    """Daily value, returns, rolling volatility, drawdowns and beta per snapshot."""
    return performance_from_values(portfolio_value_daily(positions),
                                   benchmark_prices(prices, benchmark))


def affected_portfolios(changed: DataFrame, snapshots: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """From which date on (``_from``) each portfolio's KPIs can differ after prices changed.

    ``changed`` has the (ticker, trade_date) of the prices, ``snapshots`` what each
    portfolio holds (:func:`folio.operators.gold.snapshot_holdings`). A price
    counts for the portfolios that hold it; the benchmark's counts for all, as
    every beta follows from it.
    """
    held = changed.join(snapshots, "ticker").select("portfolio_id", "as_of_date", "trade_date")
    first = changed.where(F.col("ticker") == benchmark).agg(F.min("trade_date")).first()[0]
    if first is not None:
        everyone = snapshots.select("portfolio_id", "as_of_date").distinct()
        held = held.unionByName(everyone.withColumn("trade_date", F.greatest(F.lit(first), "as_of_date")))
    return held.where("trade_date >= as_of_date").groupBy("portfolio_id").agg(F.min("trade_date").alias("_from"))


# -- The next day from saved state -----------------------------------------------

KEPT_RETURNS = max(*VOL_WINDOWS, BETA_WINDOW) - 1


def window_state(performance: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What the KPIs of a portfolio's next day depend on: its first, highest and last
    value, worst drawdown, and latest returns beside the benchmark's."""
    rows = with_returns(performance.select("portfolio_id", "trade_date", "portfolio_value", "drawdown"), benchmark)
    days = F.array_sort(F.collect_list(F.struct("trade_date", "portfolio_value", "benchmark_close",
                                                F.struct("daily_return", "benchmark_return").alias("returns"))))
    last = F.element_at("_days", -1)
    return (rows.groupBy("portfolio_id").agg(days.alias("_days"), F.max("portfolio_value").alias("peak"),
                                             F.min("drawdown").alias("worst"))
            .select("portfolio_id", F.col("_days")[0]["portfolio_value"].alias("first_value"), "peak", "worst",
                    last["portfolio_value"].alias("last_value"), last["benchmark_close"].alias("last_benchmark"),
                    F.slice("_days.returns", F.greatest(F.size("_days") - KEPT_RETURNS + 1, F.lit(1)), KEPT_RETURNS)
                    .alias("returns")))


def _sum(values):
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _covariance(a, b):
    """Sum of the products of two arrays' differences from their means."""
    mean_a, mean_b = _sum(a) / F.size(a), _sum(b) / F.size(b)
    return _sum(F.zip_with(a, b, lambda x, y: (x - mean_a) * (y - mean_b)))


def next_day(state: DataFrame, values: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The performance rows of one new day, and the state after it.

    ``values`` are that day's portfolio values (:func:`portfolio_value_daily`).
    Portfolios without one keep their state; those without a state begin.
    """
    value, close = F.col("portfolio_value"), F.col("benchmark_close")
    new = (state.join(values.join(benchmark, "trade_date", "left"), "portfolio_id", "full")
           .withColumn("_r", value / F.col("last_value") - 1).withColumn("_m", close / F.col("last_benchmark") - 1)
           .withColumn("_first", F.coalesce("first_value", value)).withColumn("_peak", F.greatest("peak", value))
           .withColumn("_drawdown", value / F.col("_peak") - 1)
           .withColumn("_all", F.concat(F.coalesce("returns", F.array().cast(state.schema["returns"].dataType)),
                                        F.array(F.struct(F.col("_r").alias("daily_return"), F.col("_m").alias("benchmark_return"))))))

    def latest(n):
        """The last n returns, or null if there are fewer."""
        rows = F.slice("_all", F.greatest(F.size("_all") - n + 1, F.lit(1)), n)
        return F.when((F.size(rows) == n) & F.forall(rows, lambda p: p["daily_return"].isNotNull()), rows)

    def volatility(n):
        r = F.transform(latest(n), lambda p: p["daily_return"])
        return F.sqrt(_covariance(r, r) / (n - 1)) * math.sqrt(TRADING_DAYS)

    pairs = F.filter(latest(BETA_WINDOW), lambda p: p["benchmark_return"].isNotNull())
    r, m = F.transform(pairs, lambda p: p["daily_return"]), F.transform(pairs, lambda p: p["benchmark_return"])
    beta = F.when(F.size(pairs) >= math.ceil(2 * BETA_WINDOW / 3), F.try_divide(_covariance(r, m), _covariance(m, m)))
    rows = new.where(value.isNotNull()).select(
        "portfolio_id", "date_id", "trade_date", "portfolio_value", F.col("_r").alias("daily_return"),
        (value / F.col("_first") - 1).alias("cumulative_return"),
        *[volatility(n).alias(f"vol_{n}d_ann") for n in VOL_WINDOWS], F.col("_drawdown").alias("drawdown"),
        F.least("worst", "_drawdown").alias("max_drawdown_to_date"), beta.alias(f"beta_{BETA_WINDOW}d"))
    kept = F.slice("_all", F.greatest(F.size("_all") - KEPT_RETURNS + 1, F.lit(1)), KEPT_RETURNS)
    after = new.select("portfolio_id", F.col("_first").alias("first_value"), F.col("_peak").alias("peak"),
                       F.least("worst", "_drawdown").alias("worst"), F.coalesce(value, "last_value").alias("last_value"),
                       F.when(value.isNull(), F.col("last_benchmark")).otherwise(close).alias("last_benchmark"),
                       F.when(value.isNull(), F.col("returns")).otherwise(kept).alias("returns"))
    return rows, after


def benchmark_returns(values: DataFrame, prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Each portfolio's daily return beside the benchmark's over the same two dates."""
    return (with_returns(values, benchmark_prices(prices, benchmark))
            .select("portfolio_id", "trade_date", "daily_return", "benchmark_close",
                    "benchmark_return"))


def security_price_changes(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each ticker's usable price beside its previous one: dates, prices, return
    and the number of calendar dates skipped in between."""
    cal = bounded_broadcast(calendar.select("date_id", "trade_date"), MAX_CALENDAR_ROWS)
    w = Window.partitionBy("ticker").orderBy("trade_date")
    px = fact.select("ticker", "trade_date", "adj_close").join(cal, "trade_date")
    return px.select(
        "ticker", "trade_date", "adj_close",
        F.lag("trade_date").over(w).alias("prev_date"),
        F.lag("adj_close").over(w).alias("prev_adj_close"),
        (F.col("adj_close") / F.lag("adj_close").over(w) - 1).alias("daily_return"),
        (F.col("date_id") - F.lag("date_id").over(w) - 1).cast("int").alias("gap_days"))


SECURITY_RETURN_COLUMNS = ["ticker", "trade_date", "adj_close", "prev_date", "daily_return",
                           "gap_days"]


def security_daily_returns(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each ticker's return against its previous usable price date."""
    return security_price_changes(fact, calendar).select(*SECURITY_RETURN_COLUMNS)


def linked_series(performance: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Value and return of the snapshot in force per portfolio name and date.

    A snapshot is in force from its first valued date until one with a later
    as_of_date is first valued. On that day the series takes the old snapshot's
    return, and ``replaced_value`` is what that one was worth.
    """
    newer = (Window.partitionBy("portfolio_name").orderBy(F.col("as_of_date").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    spans = (performance.groupBy("portfolio_id").agg(F.min("trade_date").alias("_from"))
             .join(portfolios, "portfolio_id")
             .withColumn("_until", F.min("_from").over(newer))
             .where(F.col("_until").isNull() | (F.col("_from") < F.col("_until"))))
    in_force = F.col("_until").isNull() | (F.col("trade_date") < F.col("_until"))
    # The day of a change has two rows: the new snapshot's, still without a return, and the old one's.
    return (performance.select("portfolio_id", "trade_date", "portfolio_value", "daily_return")
            .join(spans, "portfolio_id")
            .where(in_force | (F.col("trade_date") == F.col("_until")))
            .groupBy("portfolio_name", "trade_date")
            .agg(F.max(F.when(in_force, F.col("as_of_date"))).alias("as_of_date"),
                 F.max(F.when(in_force, F.col("portfolio_value"))).alias("portfolio_value"),
                 F.max("daily_return").alias("daily_return"),
                 F.max(F.when(~in_force, F.col("portfolio_value"))).alias("replaced_value")))


def linked_performance(performance: DataFrame, portfolios: DataFrame) -> DataFrame:
    """One performance series per portfolio name across its snapshots, in which a
    change of holdings is neither gain nor loss."""
    run = (Window.partitionBy("portfolio_name").orderBy("trade_date")
           .rowsBetween(Window.unboundedPreceding, 0))
    growth = F.product(1 + F.coalesce("daily_return", F.lit(0.0))).over(run)
    return (linked_series(performance, portfolios).withColumn("_growth", growth)
            .select("portfolio_name", "trade_date", "as_of_date", "portfolio_value", "daily_return",
                    (F.col("_growth") - 1).alias("cumulative_return"),
                    (F.col("_growth") / F.max("_growth").over(run) - 1).alias("drawdown")))
