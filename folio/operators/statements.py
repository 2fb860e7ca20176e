"""Account statements in actual money, and what the money in a portfolio earned."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import is_finite, ordered_sum
from folio.operators.gold import split_popular, usable_price

# Growth is found to within this share of itself, and between it and its inverse.
PRECISION = 1e-15


def unadjusted_values(kept: DataFrame, snapshots: DataFrame) -> DataFrame:
    """What each snapshot was worth at unadjusted closes, on dates when every holding has one.

    ``kept`` has one bar per (ticker, trade_date) with its split factor;
    ``snapshots`` a row per holding. Shares follow the splits after the
    as_of_date, so a split alone changes no value.
    """
    factor = F.col("split_factor")
    splits = (kept.where(is_finite(factor) & (factor > 0) & (factor != 1)).groupBy("ticker")
              .agg(F.array_sort(F.collect_list(F.struct("trade_date", "split_factor"))).alias("_splits")))
    held = (snapshots.select("portfolio_id", "as_of_date", "ticker", "quantity")
            .withColumn("_n", F.count("*").over(Window.partitionBy("portfolio_id"))))
    held, prices = split_popular(held, kept.where(usable_price("close")).select("ticker", "trade_date", "close"))
    held = held.join(splits, "ticker", "left")
    since = F.filter("_splits", lambda s: (s.trade_date > F.col("as_of_date")) & (s.trade_date <= F.col("trade_date")))
    shares = F.coalesce(F.aggregate(since, F.col("quantity"), lambda n, s: n * s.split_factor), F.col("quantity"))
    return (held.join(prices, ["ticker", "_part"]).where(F.col("trade_date") >= F.col("as_of_date"))
            .groupBy("portfolio_id", "trade_date")
            .agg(ordered_sum(shares * F.col("close")).alias("value"), F.count("*").alias("_priced"), F.max("_n").alias("_n"))
            .where(F.col("_priced") == F.col("_n")).select("portfolio_id", "trade_date", "value"))


def monthly_statements(values: DataFrame, dividends: DataFrame) -> DataFrame:
    """Opening value, dividends, closing value and total return per snapshot and month.

    A month opens with the value at which the snapshot's previous statement
    closed; the first one with that of its first valued date. Dividends count
    from the day after the opening value on, so each is in one statement.
    """
    series = Window.partitionBy("portfolio_id").orderBy("month_start")
    months = (values.groupBy("portfolio_id", F.trunc("trade_date", "month").alias("month_start"))
              .agg(F.min(F.struct("trade_date", "value")).alias("_first"), F.max(F.struct("trade_date", "value")).alias("_last"))
              .withColumn("_open", F.coalesce(F.lag("_last").over(series), F.col("_first"))))
    paid = dividends.groupBy("portfolio_id", "trade_date").agg(ordered_sum("income").alias("_income"))
    in_month = ((months.portfolio_id == paid.portfolio_id) & (paid.trade_date > F.col("_open.trade_date"))
                & (paid.trade_date <= F.col("_last.trade_date")))
    # Months without dividends stay, with a sum of 0.
    return (months.join(paid, in_month, "left").groupBy(months.portfolio_id, "month_start", "_open", "_last")
            .agg(ordered_sum("_income").alias("dividends"))
            .select("portfolio_id", "month_start", F.col("_last.trade_date").alias("closing_date"),
                    F.col("_open.value").alias("opening_value"), "dividends", F.col("_last.value").alias("closing_value"),
                    ((F.col("_last.value") + F.col("dividends")) / F.col("_open.value") - 1).alias("total_return")))


def money_weighted_returns(series: DataFrame) -> DataFrame:
    """The rate that the money in each portfolio earned, beside its time-weighted return.

    ``series`` is :func:`folio.operators.kpi.linked_series`. Where one snapshot
    takes over from another, the difference of their values was added or
    withdrawn. A flow is weighted by the part of the whole span for which it was
    invested. Names valued on one date only have no return.
    """
    day = Window.partitionBy("portfolio_name").orderBy("trade_date")
    before = F.coalesce("replaced_value", F.lag("portfolio_value").over(day))
    flow = F.when(F.col("as_of_date") != F.lag("as_of_date").over(day), F.col("portfolio_value") - before)
    ends = F.struct("trade_date", "portfolio_value")
    names = (series.withColumn("_flow", flow).groupBy("portfolio_name")
             .agg(F.min(ends).alias("_first"), F.max(ends).alias("_last"), F.product(1 + F.coalesce("daily_return", F.lit(0.0))).alias("_growth"),
                  F.array_sort(F.collect_list(F.when(F.col("_flow").isNotNull(), F.struct("trade_date", "_flow")))).alias("_flows"))
             .where(F.col("_first.trade_date") < F.col("_last.trade_date")))
    last = F.col("_last.trade_date")
    weight = lambda f: F.date_diff(last, f.trade_date) / F.date_diff(last, F.col("_first.trade_date"))
    terms = names.select(
        "portfolio_name", F.col("_first.trade_date").alias("first_date"), last.alias("last_date"),
        F.aggregate("_flows", F.lit(0.0), lambda total, f: total + f._flow).alias("net_flow"),
        F.col("_first.portfolio_value").alias("opening"), F.col("_last.portfolio_value").alias("closing"),
        F.transform("_flows", lambda f: f._flow).alias("flows"), F.transform("_flows", weight).alias("weights"),
        (F.col("_growth") - 1).alias("time_weighted_return"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = [money_weighted_rate(r["opening"], r["closing"], r["flows"], r["weights"])
                     for r in batch.select(["opening", "closing", "flows", "weights"]).to_pylist()]
            kept = batch.select(["portfolio_name", "first_date", "last_date", "net_flow"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(rates, pa.float64()), batch.column("time_weighted_return")],
                                             names=[*kept.schema.names, "money_weighted_return", "time_weighted_return"])

    return terms.mapInArrow(solve, "portfolio_name string, first_date date, last_date date, net_flow double, "
                                   "money_weighted_return double, time_weighted_return double")


def money_weighted_rate(opening: float, closing: float, flows: list[float], weights: list[float]) -> float | None:
    """The r > -1 nearest 0 with opening * (1 + r) + sum of flow * (1 + r) ** weight = closing.

    Weights lie in [0, 1). Intervals of growth 1 + r are searched from 1
    outwards. As every power grows with its base, the ends of an interval bound
    the balance and its slope on all of it: intervals without a solution are
    dropped, those with a steady slope bisected, others halved. None if no
    growth solves it.
    """
    if not flows:
        return closing / opening - 1
    terms = [(opening, 1.0), *zip(flows, weights), (-closing, 0.0)]

    def balance(x: float) -> float:
        return sum(c * x ** w for c, w in terms)

    def ranges(lo: float, hi: float) -> tuple[float, float, float, float]:
        values, slopes = [0.0, 0.0], [0.0, 0.0]
        for c, w in terms:
            ends = sorted((c * lo ** w, c * hi ** w))
            steep = sorted((c * w * lo ** (w - 1), c * w * hi ** (w - 1)))
            values = [values[0] + ends[0], values[1] + ends[1]]
            slopes = [slopes[0] + steep[0], slopes[1] + steep[1]]
        return *values, *slopes

    best, waiting = None, [(0.0, PRECISION, 1.0), (0.0, 1.0, 1 / PRECISION)]
    while waiting:
        distance, lo, hi = heapq.heappop(waiting)
        if best is not None and distance >= abs(best - 1):
            break
        least, most, flattest, steepest = ranges(lo, hi)
        if least > 0 or most < 0:
            continue
        middle = (lo + hi) / 2
        steady = flattest > 0 or steepest < 0
        if steady and balance(lo) * balance(hi) > 0:
            continue
        if steady or hi - lo <= PRECISION * hi:
            rising = balance(hi) >= balance(lo)
            while lo < middle < hi:
                lo, hi = (lo, middle) if (balance(middle) >= 0) == rising else (middle, hi)
                middle = (lo + hi) / 2
            best = middle if best is None or abs(middle - 1) < abs(best - 1) else best
            continue
        for a, b in ((lo, middle), (middle, hi)):
            heapq.heappush(waiting, (max(a - 1, 1 - b, 0.0), a, b))
    return None if best is None else best - 1
