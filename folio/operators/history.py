"""Every version of a price with the time it was in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import iso_date, text_double

RECORD = ["trade_date", "ticker"]
PRICE_KEY = ["ticker", "trade_date"]


def _versions(records: DataFrame) -> DataFrame:
    """Landed records as (folder, ticker, own date, adjusted close), those that Silver takes."""
    return (records.select(F.col("trade_date").alias("folder"), "ticker", iso_date(F.substring("date", 1, 10)).alias("trade_date"),
                           text_double("adjClose").alias("adj_close"), "_from", "_to")
            .where("ticker is not null and trade_date is not null and adj_close is not null"))


def price_history(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """The adjusted close of each (ticker, trade_date) by the time it was known.

    At any moment a key's price is the highest adjusted close among the records
    in force: backfilled ones until their (folder, ticker) is first corrected,
    then its latest correction. A row is the longest period with one price;
    ``known_to``, outside the period, is NULL while the price holds. Between two
    periods without a record in force the key has no row.
    """
    first = corrections.groupBy(*RECORD).agg(F.min("landed_at").alias("_to"))
    # Runs that deliver the same price again collapse before anything is joined.
    delivered = _versions(bars.withColumns({"_from": F.col("landed_at"), "_to": F.lit(None).cast("timestamp")}))
    delivered = (delivered.groupBy("folder", "ticker", "trade_date", "adj_close").agg(F.min("_from").alias("_from"))
                 .join(first.withColumnRenamed("trade_date", "folder"), ["folder", "ticker"], "left"))
    # Of corrections landed together, the one that a restatement takes.
    latest = (corrections.groupBy(*RECORD, "landed_at").agg(F.max(F.struct("adjClose", "close", "date")).alias("_c"))
              .withColumn("_to", F.lead("landed_at").over(Window.partitionBy(*RECORD).orderBy("landed_at"))))
    corrected = _versions(latest.select(*RECORD, "_c.date", "_c.adjClose", F.col("landed_at").alias("_from"), "_to"))

    columns = [*PRICE_KEY, "adj_close", "_from", "_to"]
    in_force = delivered.select(*columns).unionByName(corrected.select(*columns)).where("_to is null or _from < _to")
    keys = in_force.groupBy(*PRICE_KEY).agg(F.collect_set(F.struct("adj_close", "_from", "_to")).alias("_v"))
    moments = F.array_sort(F.array_distinct(F.array_compact(
        F.concat(F.transform("_v", lambda v: v._from), F.transform("_v", lambda v: v._to)))))
    at = keys.select(*PRICE_KEY, "_v", F.explode(moments).alias("known_from"))
    live = F.filter("_v", lambda v: (v._from <= F.col("known_from")) & (v._to.isNull() | (v._to > F.col("known_from"))))
    priced = at.select(*PRICE_KEY, "known_from", F.array_max(F.transform(live, lambda v: v.adj_close)).alias("adj_close"))
    order = Window.partitionBy(*PRICE_KEY).orderBy("known_from")
    changes = (priced.withColumn("_same", F.col("adj_close").eqNullSafe(F.lag("adj_close").over(order)))
               .where(~F.col("_same")))
    return (changes.withColumn("known_to", F.lead("known_from").over(order)).where(F.col("adj_close").isNotNull())
            .select(*PRICE_KEY, "known_from", "known_to", "adj_close"))


def prices_as_known(history: DataFrame, moment) -> DataFrame:
    """The prices that Silver held at ``moment``, from :func:`price_history`."""
    t = F.lit(moment).cast("timestamp")
    return (history.where((F.col("known_from") <= t) & (F.col("known_to").isNull() | (F.col("known_to") > t)))
            .select(*PRICE_KEY, "adj_close"))
