"""Catalog tables: Silver registered by name, Gold created with its declared columns.

Parquet tables have no identity columns, enforced keys or MERGE; keys are
checked by :func:`folio.operators.quality.constraint_violations`, ids are
assigned by ranking, and merges are partition rewrites.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from folio import schemas


def _ddl(schema, skip=()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                     if f.name not in skip)


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def register_table(spark: SparkSession, name: str, location: str, schema,
                   partitioned_by: str | None = None) -> None:
    """Create an external Parquet table over ``location`` if absent and pick up
    its partition folders."""
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{part} "
              f"LOCATION '{location}'")
    if partitioned_by:
        recover_partitions(spark, name)


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Bring the partitions of ``name`` in line with its folders; a table with no folder yet has none."""
    try:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    except Exception as exc:
        if "does not exist" not in str(exc):
            raise


SILVER_TABLES = {
    "silver_market_price_daily": (schemas.SILVER_PRICES, "trade_date"),
    "silver_portfolio_holdings": (schemas.SILVER_HOLDINGS, "as_of_date"),
    "silver_dim_portfolio": (schemas.SILVER_PORTFOLIO_IDS, None),
    "silver_backfill_prices": (schemas.SILVER_PRICES, "trade_date"),
}

GOLD_TABLES = {
    "fact_market_price_daily": (schemas.FACT_MARKET_PRICE, "trade_date"),
    "dim_security": (schemas.DIM_SECURITY, None),
    "dim_date": (schemas.DIM_DATE, None),
    "dim_portfolio": (schemas.DIM_PORTFOLIO, None),
    "fact_portfolio_position_daily": (schemas.FACT_POSITION, "trade_date"),
    "fact_portfolio_performance_daily": (schemas.FACT_PERFORMANCE, "trade_date"),
}


def _reorder(schema, partitioned_by):
    # Partition columns come last in a partitioned data source table.
    from pyspark.sql import types as T
    if not partitioned_by:
        return schema
    fields = [f for f in schema.fields if f.name != partitioned_by]
    fields += [f for f in schema.fields if f.name == partitioned_by]
    return T.StructType(fields)


def register_silver(spark: SparkSession, root: str, database: str = "silver") -> None:
    """Make the Silver folders under ``root`` queryable by name."""
    create_database(spark, database)
    for name, (schema, part) in SILVER_TABLES.items():
        register_table(spark, f"{database}.{name}", f"{root}/{name}", _reorder(schema, part), part)


def create_gold_tables(spark: SparkSession, root: str, database: str = "gold",
                       with_kpis: bool = True) -> None:
    """Create the six Gold tables if absent (performance optionally without the
    KPI columns, which :func:`add_kpi_columns` adds)."""
    create_database(spark, database)
    for name, (schema, part) in GOLD_TABLES.items():
        if name == "fact_portfolio_performance_daily" and not with_kpis:
            from pyspark.sql import types as T
            schema = T.StructType([f for f in schema.fields if f.name not in schemas.KPI_COLUMNS])
        register_table(spark, f"{database}.{name}", f"{root}/{name}", _reorder(schema, part), part)


def add_kpi_columns(spark: SparkSession, table: str) -> list[str]:
    """Add the six nullable KPI doubles to ``table``, skipping any already there.
    Existing rows read NULL for them. Returns the columns added."""
    have = {c.name for c in spark.catalog.listColumns(table)}
    missing = [c for c in schemas.KPI_COLUMNS if c not in have]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(c + ' double' for c in missing)})")
    return missing
