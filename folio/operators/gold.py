"""Silver to Gold: the price fact, the three dimensions and the position fact.

The position fact is the only large Gold table: holdings times trading dates.
It is built by joining holdings to prices on ticker, with widely held tickers
split over several tasks, then keeping a snapshot's date only when every holding
is priced that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import bounded_broadcast, dense_ids, is_finite

# The trading calendar is bounded by the number of trading days in the price
# history (about 252 a year); anything beyond this is not a calendar.
MAX_CALENDAR_ROWS = 200_000

# Most rows of a dimension that is broadcast to be joined with positions: an id and a short text each.
MAX_DIMENSION_ROWS = 1_000_000

# Snapshots holding one ticker that are valued in one task, and the most tickers held more widely than that
# whose number of parts is broadcast.
HOLDERS_PER_PART = 5_000
MAX_SPLIT_TICKERS = 100_000

FACT_PRICE_COLUMNS = ["trade_date", "ticker", "open", "high", "low", "close", "adj_close",
                      "volume", "adj_volume", "ingested_at_utc", "source_system"]


def usable_price(c="adj_close"):
    """A price that can value a position: finite and above 0."""
    return is_finite(F.col(c)) & (F.col(c) > 0)


def market_price_fact(silver: DataFrame) -> DataFrame:
    """Silver prices whose adjusted close can value a position (finite and above 0)."""
    return silver.where(usable_price()).select(*FACT_PRICE_COLUMNS)


def dim_security(fact: DataFrame) -> DataFrame:
    """Every priced ticker, numbered 1..n in binary ticker order."""
    return dense_ids(fact.select("ticker").distinct(), ["ticker"], "security_id")


def dim_date(fact: DataFrame) -> DataFrame:
    """Every priced date, numbered 1..n in date order: the trading calendar."""
    return dense_ids(fact.select("trade_date").distinct(), ["trade_date"], "date_id")


def dim_portfolio(holdings: DataFrame) -> DataFrame:
    """One id per snapshot (name, as_of_date), in name then date order."""
    snaps = holdings.select("portfolio_name", "as_of_date").distinct()
    return dense_ids(snaps, ["portfolio_name", "as_of_date"], "portfolio_id")


def append_ids(existing: DataFrame, keys: DataFrame, key_cols: list[str], id_col: str) -> DataFrame:
    """Keep existing ids and number new keys after the current maximum, in key order."""
    new = keys.select(*key_cols).distinct().join(existing.select(*key_cols), key_cols, "left_anti")
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = dense_ids(new, key_cols, "_n")
    added = numbered.select((F.lit(top) + F.col("_n")).cast("int").alias(id_col), *key_cols)
    return existing.select(id_col, *key_cols).unionByName(added)


def snapshot_holdings(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Silver holdings of finite quantity, tagged with the Gold snapshot id."""
    return (holdings.where(is_finite(F.col("quantity")))
            .select("portfolio_name", "as_of_date", "ticker", "quantity")
            .join(portfolios, ["portfolio_name", "as_of_date"])
            .select("portfolio_id", "portfolio_name", "as_of_date", "ticker", "quantity"))


def split_popular(snaps: DataFrame, prices: DataFrame, holders: int = HOLDERS_PER_PART) -> tuple[DataFrame, DataFrame]:
    """Deal the snapshots that hold a popular ticker out to parts, each with a copy of its prices.

    Both results have a column ``_part`` to join on beside ``ticker``. A ticker
    held by up to ``holders`` snapshots has one part.
    """
    parts = F.ceil(F.count("*") / holders).cast("int").alias("_parts")
    popular = bounded_broadcast(snaps.groupBy("ticker").agg(parts).where("_parts > 1"), MAX_SPLIT_TICKERS)
    n = F.coalesce("_parts", F.lit(1))
    return (snaps.join(popular, "ticker", "left").withColumn("_part", F.pmod(F.hash("portfolio_id"), n)).drop("_parts"),
            prices.join(popular, "ticker", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), n - 1))).drop("_parts"))


def position_fact(holdings: DataFrame, prices: DataFrame, portfolios: DataFrame,
                  securities: DataFrame, calendar: DataFrame, since: str = "as_of") -> DataFrame:
    """Value each snapshot's holdings on each trading date where all are priced.

    ``prices`` has (ticker, trade_date, adj_close): usable prices, or carried
    ones from :func:`align_prices`. ``since='as_of'`` values from each
    snapshot's as_of_date on; ``since='all'`` over the whole calendar.
    The output is hash partitioned by snapshot and date, so that neither a large
    portfolio nor a popular ticker makes a large task, and summing a day's
    positions needs no further shuffle.
    """
    snaps = snapshot_holdings(holdings, portfolios)
    snaps = snaps.withColumn("_n", F.count("*").over(Window.partitionBy("portfolio_id")))
    priced = (prices.select("ticker", "trade_date", "adj_close")
              .join(securities.select("security_id", "ticker"), "ticker")
              .join(bounded_broadcast(calendar.select("date_id", "trade_date"),
                                      MAX_CALENDAR_ROWS), "trade_date"))
    snaps, priced = split_popular(snaps, priced)
    cond = [snaps.ticker == priced.ticker, snaps._part == priced._part]
    if since == "as_of":
        cond.append(priced.trade_date >= snaps.as_of_date)
    elif since != "all":
        raise ValueError(f"since must be 'as_of' or 'all', not {since!r}")
    cand = snaps.join(priced, cond).select(
        "portfolio_id", "security_id", "date_id", "trade_date", "as_of_date", "quantity",
        "adj_close", (F.col("quantity") * F.col("adj_close")).alias("position_value"), "_n")
    day = Window.partitionBy("portfolio_id", "trade_date")
    return (cand.withColumn("_priced", F.count("*").over(day))
            .where(F.col("_priced") == F.col("_n"))
            .drop("_priced", "_n"))


# Calendar dates in one block of a holding's prices: the bits of a bigint.
BLOCK_DATES = 64


def position_series(holdings: DataFrame, prices: DataFrame, portfolios: DataFrame,
                    securities: DataFrame, calendar: DataFrame) -> DataFrame:
    """The positions of :func:`position_fact` from each as_of_date on, a row per holding and block of dates.

    Dates, their ids and prices stand in arrays, which :func:`position_rows`
    turns into rows. Shuffling these takes little more than the prices, and
    ``_block`` brings a date's positions together.
    """
    snaps = snapshot_holdings(holdings, portfolios)
    snaps = snaps.withColumn("_n", F.count("*").over(Window.partitionBy("portfolio_id")))
    place = F.col("date_id") - 1
    days = F.array_sort(F.collect_list(F.struct("date_id", "trade_date", "adj_close")))
    blocks = (prices.select("ticker", "trade_date", "adj_close")
              .join(bounded_broadcast(calendar.select("date_id", "trade_date"), MAX_CALENDAR_ROWS), "trade_date")
              .groupBy("ticker", F.floor(place / BLOCK_DATES).cast("int").alias("_block"))
              .agg(days.alias("_days"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % BLOCK_DATES).cast("int")))
                   .alias("_priced"), F.max("trade_date").alias("_last"))
              .join(securities.select("security_id", "ticker"), "ticker")
              .select("ticker", "security_id", "_block", "_priced", "_last", F.col("_days.date_id").alias("date_ids"),
                      F.col("_days.trade_date").alias("trade_dates"), F.col("_days.adj_close").alias("adj_closes")))
    snaps, blocks = split_popular(snaps, blocks)
    # A date is valued if it is priced in all of the snapshot's holdings.
    valued = (snaps.join(blocks.select("ticker", "_part", "_block", "_priced", "_last"), ["ticker", "_part"])
              .where("_last >= as_of_date").groupBy("portfolio_id", "_n", "_block")
              .agg(F.count("*").alias("_held"), F.bit_and("_priced").alias("_valued"))
              .where("_held = _n and _valued != 0").select("portfolio_id", "_block", "_valued"))
    return (snaps.join(valued, "portfolio_id").join(blocks, ["ticker", "_part", "_block"])
            .select("portfolio_id", "security_id", "as_of_date", "quantity", "_block", "_valued",
                    "date_ids", "trade_dates", "adj_closes"))


def position_rows(series: DataFrame) -> DataFrame:
    """A row per position and valued date from :func:`position_series`."""
    day = F.inline(F.arrays_zip(F.col("date_ids").alias("date_id"), F.col("trade_dates").alias("trade_date"),
                                F.col("adj_closes").alias("adj_close")))
    bit = F.call_function("shiftright", F.col("_valued"), ((F.col("date_id") - 1) % BLOCK_DATES).cast("int"))
    return (series.select("portfolio_id", "security_id", "as_of_date", "quantity", "_valued", day)
            .where((bit.bitwiseAND(F.lit(1)) == 1) & (F.col("trade_date") >= F.col("as_of_date")))
            .select("portfolio_id", "security_id", "date_id", "trade_date", "as_of_date", "quantity", "adj_close",
                    (F.col("quantity") * F.col("adj_close")).alias("position_value")))


def align_prices(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each ticker on the shared calendar from its first usable price on.

    A missing date carries the latest earlier price (``is_carried`` true,
    ``price_date`` its origin). Each price row covers the calendar ids up to
    the ticker's next price, so the only shuffle is the per-ticker window over
    the price rows themselves; the bounded calendar is broadcast.
    """
    cal = bounded_broadcast(calendar.select("date_id", "trade_date"), MAX_CALENDAR_ROWS)
    last_id = calendar.agg(F.max("date_id")).first()[0]
    px = fact.select("ticker", F.col("trade_date").alias("price_date"), "adj_close").join(
        cal.withColumnRenamed("trade_date", "price_date"), "price_date")
    w = Window.partitionBy("ticker").orderBy("date_id")
    spans = px.withColumn("_end", F.coalesce(F.lead("date_id").over(w) - 1, F.lit(last_id)))
    return (spans.select("ticker", "price_date", "adj_close", "date_id",
                         F.explode(F.sequence("date_id", "_end")).alias("_cover"))
            .join(cal.withColumnRenamed("date_id", "_cover"), "_cover")
            .select("ticker", "trade_date", "adj_close", "price_date",
                    (F.col("_cover") != F.col("date_id")).alias("is_carried")))


def enrich_securities(securities: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sector and industry per security; 'Unknown' where missing or NULL.

    Matching is exact on ticker; sector text is kept as given.
    """
    s = sectors.select("ticker", "sector", "industry")
    return (securities.join(s, "ticker", "left")
            .select("security_id", "ticker",
                    F.coalesce("sector", F.lit("Unknown")).alias("sector"),
                    F.coalesce("industry", F.lit("Unknown")).alias("industry")))
