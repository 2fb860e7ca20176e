"""Calendar-period summaries of the performance fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAINS = {"week": "week", "month": "month", "quarter": "quarter", "year": "year"}


def period_performance(performance: DataFrame, grain: str = "month") -> DataFrame:
    """Closing value, return against the previous period's close, worst drawdown
    and valued days per portfolio and period. The first period's return is taken
    from the portfolio's first value."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    start = f"{grain}_start" if grain in ("month", "year") else "period_start"
    per = (performance.withColumn(start, F.to_date(F.date_trunc(GRAINS[grain], "trade_date")))
           .groupBy("portfolio_id", start)
           .agg(F.max("trade_date").alias("closing_date"),
                F.max_by("portfolio_value", "trade_date").alias("closing_value"),
                F.min_by("portfolio_value", "trade_date").alias("_opening_value"),
                F.min("drawdown").alias("worst_drawdown"),
                F.count("*").cast("int").alias("n_days")))
    w = Window.partitionBy("portfolio_id").orderBy(start)
    base = F.coalesce(F.lag("closing_value").over(w),
                      F.first("_opening_value").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return per.select("portfolio_id", start, "closing_date", "closing_value",
                      (F.col("closing_value") / base - 1).alias("period_return"),
                      "worst_drawdown", "n_days")


def weekly_performance(performance: DataFrame) -> DataFrame:
    """:func:`period_performance` by ISO week, Monday to Sunday.

    A week belongs to the year of its Thursday, so one that spans a year end is
    one row.
    """
    thursday = F.date_add("period_start", 3)
    return period_performance(performance, "week").select(
        "portfolio_id", F.col("period_start").alias("week_start"), F.year(thursday).alias("iso_year"),
        F.weekofyear("period_start").alias("iso_week"), "closing_date", "closing_value",
        "period_return", "worst_drawdown", "n_days")
