"""Dividends, splits and the adjusted close they imply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import is_finite, iso_date, text_double, text_long
from folio.operators import silver
from folio.operators.gold import usable_price


def kept_bars(bars: DataFrame) -> DataFrame:
    """The one record per (ticker, trade_date) the Silver price build keeps, with
    its dividend and split parsed (missing or unparseable count as 0 and 1)."""
    typed = bars.select(
        F.col("ticker").cast("string").alias("ticker"),
        iso_date(F.substring("date", 1, 10)).alias("trade_date"),
        *[text_double(c).alias(a) for c, a in
          [("open", "open"), ("high", "high"), ("low", "low"), ("close", "close"),
           ("adjClose", "adj_close")]],
        text_long("volume").alias("volume"),
        text_long("adjVolume").alias("adj_volume"),
        F.coalesce(text_double("divCash"), F.lit(0.0)).alias("div_cash"),
        F.coalesce(text_double("splitFactor"), F.lit(1.0)).alias("split_factor"))
    return silver.dedupe_prices(silver.valid_prices(typed),
                                extra=("div_cash", "split_factor"))


def corporate_actions(bars: DataFrame) -> DataFrame:
    """Dividends and splits in the kept price history, one row per ticker and date."""
    return (kept_bars(bars)
            .where((F.col("div_cash") > 0) | (F.col("split_factor") != 1))
            .select("ticker", "trade_date", "div_cash", "split_factor", "close"))


def recompute_adjusted_close(bars: DataFrame) -> DataFrame:
    """Rebuild the adjusted close from raw close, dividends and splits.

    Walking back from a ticker's last date, each later date j scales earlier
    prices by (1 - div_j / close_(j-1)) / split_j. The product over all later
    dates is taken as exp of a suffix sum of logs (total minus running sum), with
    the sign and zero factors counted separately, so one sorted pass suffices.
    """
    k = (kept_bars(bars).where(usable_price())
         .where(F.col("close").isNotNull() & (F.col("close") > 0)))
    w = Window.partitionBy("ticker").orderBy("trade_date")
    whole = Window.partitionBy("ticker")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    step = F.try_divide(1 - F.try_divide(F.col("div_cash"), F.lag("close").over(w)),
                        F.col("split_factor"))
    g = k.withColumn("_g", step)
    parts = g.select(
        "*",
        F.when(F.col("_g") != 0, F.log(F.abs("_g"))).otherwise(0.0).alias("_lg"),
        F.when(F.col("_g") < 0, 1).otherwise(0).alias("_neg"),
        F.when(F.col("_g") == 0, 1).otherwise(0).alias("_zero"),
        F.when(F.col("_g").isNull() & F.lag("close").over(w).isNotNull(), 1)
        .otherwise(0).alias("_undef"))

    def after(c):
        return F.sum(c).over(whole) - F.sum(c).over(upto)

    factor = (F.when(after("_undef") > 0, F.lit(None).cast("double"))
              .when(after("_zero") > 0, F.lit(0.0))
              .otherwise(F.exp(after("_lg"))
                         * F.when(after("_neg") % 2 == 1, -1.0).otherwise(1.0)))
    out = parts.select("ticker", "trade_date", "close", "adj_close",
                       (F.col("close") * factor).alias("recomputed_adj_close"))
    return out.withColumn("rel_diff", F.col("recomputed_adj_close") / F.col("adj_close") - 1)


def dividend_income(actions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Cash dividends on each snapshot's holdings after its as_of_date.

    ``snapshots`` has a row per holding (portfolio_id, as_of_date, ticker,
    quantity). Shares follow the splits up to and including the dividend's
    date; a split factor that is not finite and above 0 leaves them unchanged.
    """
    def positive(c):
        return is_finite(F.col(c)) & (F.col(c) > 0)

    since = (Window.partitionBy("portfolio_id", "ticker").orderBy("trade_date")
             .rowsBetween(Window.unboundedPreceding, 0))
    later = (snapshots.join(actions.select("ticker", "trade_date", "div_cash", "split_factor"), "ticker")
             .where(F.col("trade_date") > F.col("as_of_date")))
    factor = F.when(positive("split_factor"), F.col("split_factor")).otherwise(1.0)
    return (later.withColumn("shares", F.col("quantity") * F.product(factor).over(since))
            .where(positive("div_cash"))
            .select("portfolio_id", "ticker", "trade_date", "shares", "div_cash",
                    (F.col("shares") * F.col("div_cash")).alias("income")))
