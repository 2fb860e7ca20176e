"""Reports with results worked out by hand on a few made-up prices and holdings."""

import datetime as dt

import pytest

from folio.operators import kpi
from folio.plans import jobs, pipeline
from tests.compare import diff_rows, rows_of_spark
from tests.helpers import bar, bars_df, holdings_df


def day(n):
    return dt.date(2024, 1, n)


def test_linked_series_takes_the_old_holdings_return_on_a_change(spark):
    values = spark.createDataFrame(
        [(1, day(2), 100.0, None), (1, day(3), 110.0, 0.1), (1, day(4), 121.0, 0.1), (1, day(5), 60.5, -0.5),
         (2, day(4), 5000.0, None), (2, day(5), 2500.0, -0.5)],
        "portfolio_id int, trade_date date, portfolio_value double, daily_return double")
    names = spark.createDataFrame([(1, "P", day(1)), (2, "P", day(4)), (3, "P", day(9))],
                                  "portfolio_id int, portfolio_name string, as_of_date date")
    got = {r.trade_date.day: r for r in kpi.linked_performance(values, names).collect()}
    assert [(d, got[d].as_of_date.day, got[d].portfolio_value, got[d].daily_return) for d in sorted(got)] == [
        (2, 1, 100.0, None), (3, 1, 110.0, 0.1), (4, 4, 5000.0, 0.1), (5, 4, 2500.0, -0.5)]
    assert got[5].cumulative_return == pytest.approx(-0.395) and got[5].drawdown == pytest.approx(-0.5)


def test_delivered_snapshots_join_what_is_there(spark):
    days = ["2024-01-08", "2024-01-09", "2024-01-10"]
    bars = bars_df(spark, [bar(t, d, str(10 + i)) for i, d in enumerate(days) for t in ("AAA", "BBB", "SPY")])
    first = [("P", days[0], "AAA", "1"), ("Q", days[0], "BBB", "2")]
    later = [("A", days[1], "AAA", "3"), ("P", days[1], "BBB", "4"), ("P", days[1], "BBB", "none")]
    wh = jobs.fresh_warehouse(spark, "test-delivery")
    before = rows_of_spark(pipeline.run_backfill(spark, wh, bars, holdings_df(spark, first)))
    after = rows_of_spark(pipeline.add_snapshots(spark, wh, holdings_df(spark, later)))
    ids = {(r.portfolio_name, str(r.as_of_date)): r.portfolio_id
           for r in jobs.read_gold(spark, wh, "dim_portfolio").collect()}
    assert ids == {("P", days[0]): 1, ("Q", days[0]): 2, ("A", days[1]): 3, ("P", days[1]): 4}
    assert set(before) < set(after) and len(after) == 10
    again = rows_of_spark(pipeline.add_snapshots(spark, wh, holdings_df(spark, later + first)))
    assert diff_rows(after, again) is None
