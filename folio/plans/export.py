"""Export of the Gold tables as files for a warehouse with narrower text columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import bounded_broadcast
from folio.plans import jobs
from folio.plans.jobs import Warehouse
from folio.sources import catalog, sinks

# Most UTF-8 bytes that the warehouse's columns take.
TICKER_BYTES = 20
NAME_BYTES = 100
# Most refused snapshots that are sent to the tasks that read the facts, instead of shuffling these.
MAX_SENT_SNAPSHOTS = 200_000


def refused_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of each Gold table that the warehouse would refuse, with a ``reason``.

    A snapshot that has a position in a refused ticker goes with all its rows, as
    its value could not be explained by what is left.
    """
    def long_ticker(df: DataFrame) -> DataFrame:
        return df.where(F.octet_length("ticker") > TICKER_BYTES).withColumn("reason", F.lit("ticker_too_long"))

    prices, securities = long_ticker(tables["fact_market_price_daily"]), long_ticker(tables["dim_security"])
    positions, portfolios = tables["fact_portfolio_position_daily"], tables["dim_portfolio"]
    holders = (positions.join(securities, "security_id", "left_semi").select("portfolio_id").distinct()
               .withColumn("_holds", F.lit(True)))
    reason = (F.when(F.octet_length("portfolio_name") > NAME_BYTES, "name_too_long").when(F.col("_holds"), "holds_refused_ticker"))
    snapshots = (portfolios.join(holders, "portfolio_id", "left").withColumn("reason", reason)
                 .where("reason is not null").drop("_holds").checkpoint())
    why = bounded_broadcast(snapshots.select("portfolio_id", "reason"), MAX_SENT_SNAPSHOTS)
    return {"fact_market_price_daily": prices, "dim_security": securities,
            "dim_date": tables["dim_date"].withColumn("reason", F.lit("")).limit(0), "dim_portfolio": snapshots,
            "fact_portfolio_position_daily": positions.join(why, "portfolio_id"),
            "fact_portfolio_performance_daily": tables["fact_portfolio_performance_daily"].join(why, "portfolio_id")}


def export_to_warehouse(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Write load files of the six Gold tables and set refused rows aside.

    The files are Parquet, which keeps every text as it is and null apart from
    empty, with the columns in declared order. Each export has a folder of its
    own and replaces the earlier one as a whole when, at the end, it is named the
    current one. Returns the number of rows per table.
    """
    tables = {name: jobs.read_gold(spark, wh, name) for name in catalog.GOLD_TABLES}
    refused = refused_rows(tables)
    left_out = bounded_broadcast(refused["dim_portfolio"].select("portfolio_id"), MAX_SENT_SNAPSHOTS)
    folder = wh.path("export", uuid.uuid4().hex)
    counts = []
    for name, df in tables.items():
        if "portfolio_id" in df.columns:
            kept = df.join(left_out, "portfolio_id", "left_anti")
        else:
            kept = df.where(F.octet_length("ticker") <= TICKER_BYTES) if "ticker" in df.columns else df
        sinks.write_snapshot(kept.select(*df.columns), f"{folder}/load/{name}")
        sinks.write_snapshot(refused[name].select(*df.columns, "reason"), f"{folder}/refused/{name}")
        exported, excluded = (spark.read.parquet(f"{folder}/{part}/{name}").count() for part in ("load", "refused"))
        counts.append((name, df.count(), exported, excluded))
    rows = spark.createDataFrame(counts, "table_name string, gold_rows bigint, exported_rows bigint, excluded_rows bigint")
    sinks.write_snapshot(rows.withColumn("folder", F.lit(folder)), wh.current_export)
    return rows


def read_export(spark: SparkSession, wh: Warehouse, table: str, part: str = "load") -> DataFrame:
    """A table of the current export, or with ``part='refused'`` what was set aside."""
    folder = spark.read.parquet(wh.current_export).select("folder").first()[0]
    return spark.read.parquet(f"{folder}/{part}/{table}")
