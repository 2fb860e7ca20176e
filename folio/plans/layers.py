"""Lazy wiring of the layers over one set of landed tables.

``Layers`` holds the DataFrame of each stage (Silver, dimensions, facts) as a
lazily built plan, so a report asks for what it needs and Catalyst prunes the
rest. Stages that several later steps share (the price fact, Silver holdings
and the three dimensions) are persisted (memory, spilling to disk) the first
time they are needed: each is computed once, later plans read it, and the
size checks before broadcasting a dimension read materialised rows. A lost
executor's blocks are recomputed from the short lineage above them. Reports over
the same tables share these stages. Those of the latest tables stay; earlier ones
are released, and computed again if one of their reports is still read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from folio.operators import gold, kpi, silver
from folio.sources.tables import read_table

# Lineage time stamped on Silver rows when the caller gives none: fixed, so
# reruns give identical tables.
DEFAULT_RUN_TS = "2025-01-01T00:00:00Z"


# Sets of landed tables whose persisted stages stay in a session at a time.
KEPT_TABLES = 2
_persisted: dict[tuple, list[DataFrame]] = {}


class Layers:
    """Silver and Gold over the landed tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS,
                 source: str = silver.DEFAULT_SOURCE, bars: DataFrame | None = None,
                 benchmark: str = kpi.BENCHMARK):
        self.spark = spark
        self.root = root
        self.run_ts = run_ts
        self.source = source
        self.benchmark = benchmark
        self._bars = bars

    def _persist(self, df: DataFrame) -> DataFrame:
        session = self.spark.sparkContext.applicationId
        tables = (session, self.root, str(self.run_ts), self.source, self._bars)
        # The latest tables stand last.
        frames = _persisted[tables] = _persisted.pop(tables, [])
        if not df.storageLevel.useMemory:
            frames.append(df.persist())
        for old in list(_persisted)[:-KEPT_TABLES]:
            for frame in _persisted.pop(old):
                if old[0] == session:
                    frame.unpersist()
        return df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def bars(self) -> DataFrame:
        return self._bars if self._bars is not None else self.table("eod_bars")

    @cached_property
    def raw_holdings(self) -> DataFrame:
        return self.table("portfolio_holdings")

    @cached_property
    def silver_prices(self) -> DataFrame:
        return silver.silver_prices(self.bars, self.run_ts, self.source)

    @cached_property
    def valid_holdings(self) -> DataFrame:
        return self.raw_holdings.transform(silver.standardize_holdings).transform(
            silver.valid_holdings)

    @cached_property
    def portfolio_ids(self) -> DataFrame:
        return silver.silver_portfolio_ids(self.valid_holdings)

    @cached_property
    def silver_holdings(self) -> DataFrame:
        return self._persist(silver.silver_holdings(self.raw_holdings, self.run_ts, self.portfolio_ids))

    @cached_property
    def price_fact(self) -> DataFrame:
        return self._persist(gold.market_price_fact(self.silver_prices))

    @cached_property
    def dim_security(self) -> DataFrame:
        return self._persist(gold.dim_security(self.price_fact))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._persist(gold.dim_date(self.price_fact))

    @cached_property
    def dim_portfolio(self) -> DataFrame:
        return self._persist(gold.dim_portfolio(self.silver_holdings))

    @cached_property
    def aligned_prices(self) -> DataFrame:
        return gold.align_prices(self.price_fact, self.dim_date)

    def positions_with(self, prices: DataFrame, since: str = "as_of") -> DataFrame:
        return gold.position_fact(self.silver_holdings, prices, self.dim_portfolio,
                                  self.dim_security, self.dim_date, since)

    @cached_property
    def positions(self) -> DataFrame:
        return self.positions_with(self.price_fact)

    @cached_property
    def position_rows(self) -> DataFrame:
        """The rows of :attr:`positions` in no useful order, for less shuffling than to bring a date's together."""
        return gold.position_rows(gold.position_series(self.silver_holdings, self.price_fact, self.dim_portfolio,
                                                       self.dim_security, self.dim_date))

    @cached_property
    def values(self) -> DataFrame:
        return kpi.portfolio_value_daily(self.positions)

    @cached_property
    def performance_frame(self) -> DataFrame:
        """Performance KPIs with the benchmark's close and return alongside."""
        return kpi.performance_frame(
            self.values, kpi.benchmark_prices(self.price_fact, self.benchmark))

    @cached_property
    def performance(self) -> DataFrame:
        return self.performance_frame.select(*kpi.PERFORMANCE_COLUMNS)

    @cached_property
    def security_returns(self) -> DataFrame:
        return kpi.security_price_changes(self.price_fact, self.dim_date)

    @cached_property
    def sectors(self) -> DataFrame:
        return self.table("security_sectors")
