"""Reading the landed input tables (one Parquet data set per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ["eod_bars", "bar_corrections", "eod_payloads", "request_meta", "ingest_runs",
                "portfolio_holdings", "security_sectors"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
