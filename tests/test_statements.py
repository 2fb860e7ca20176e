"""Statements in actual money and money-weighted returns, on hand-worked rows."""

import datetime as dt
import random

import pytest

from folio.operators import corporate, kpi, statements
from tests.compare import rows_of_spark
from tests.helpers import bar, bars_df

D = dt.date


def test_statement_follows_split_and_dividend(spark):
    bars = bars_df(spark, [
        bar("AAA", "2024-01-30", "9", close="100"), bar("AAA", "2024-01-31", "9", close="110"),
        bar("AAA", "2024-02-01", "9", close="55", split="2"), bar("AAA", "2024-02-02", "9", close="54", div="1"),
        bar("AAA", "2024-02-05", "9", close="0")])
    held = spark.createDataFrame([(1, D(2024, 1, 30), "AAA", 3.0)], "portfolio_id int, as_of_date date, ticker string, quantity double")
    values = statements.unadjusted_values(corporate.kept_bars(bars), held)
    income = corporate.dividend_income(corporate.corporate_actions(bars), held)
    assert sorted(rows_of_spark(statements.monthly_statements(values, income))) == [
        (1, D(2024, 1, 1), D(2024, 1, 31), 300.0, 0.0, 330.0, pytest.approx(0.1)),
        (1, D(2024, 2, 1), D(2024, 2, 2), 330.0, 6.0, 324.0, pytest.approx(0.0))]


def test_money_added_before_a_fall_earns_less(spark):
    perf = spark.createDataFrame(
        [(1, D(2024, 1, 1), 100.0, None), (1, D(2024, 1, 6), 120.0, 0.2), (2, D(2024, 1, 6), 300.0, None), (2, D(2024, 1, 11), 150.0, -0.5),
         (3, D(2024, 1, 1), 10.0, None), (3, D(2024, 1, 2), 12.0, 0.2), (4, D(2024, 1, 1), 5.0, None)],
        "portfolio_id int, trade_date date, portfolio_value double, daily_return double")
    names = spark.createDataFrame([(1, "grown", D(2024, 1, 1)), (2, "grown", D(2024, 1, 5)), (3, "still", D(2024, 1, 1)), (4, "new", D(2024, 1, 1))],
                                  "portfolio_id int, portfolio_name string, as_of_date date")
    grown, still = sorted(rows_of_spark(statements.money_weighted_returns(kpi.linked_series(perf, names))))
    assert grown[:4] == ("grown", D(2024, 1, 1), D(2024, 1, 11), 180.0)
    x = 1 + grown[4]
    assert 100 * x + 180 * x ** 0.5 == pytest.approx(150)
    assert grown[5] == pytest.approx(-0.4)
    assert still[3:] == (0.0, pytest.approx(0.2), pytest.approx(0.2))


def test_rate_is_the_solution_nearest_zero():
    def balance(x, opening, closing, flows, weights):
        return opening * x + sum(c * x ** w for c, w in zip(flows, weights)) - closing

    assert statements.money_weighted_rate(100, 110, [], []) == pytest.approx(0.1)
    rng = random.Random(5)
    for _ in range(300):
        n = rng.randint(1, 5)
        flows = [rng.uniform(-300, 300) for _ in range(n)]
        args = (100.0, rng.uniform(1, 300), flows, [rng.choice([0.0, rng.uniform(0, 0.9)]) for _ in range(n)])
        if balance(1e-9, *args) > 0:
            continue  # nearly all was lost, or more withdrawn than there was
        x = 1 + statements.money_weighted_rate(*args)
        assert balance(x, *args) == pytest.approx(0, abs=1e-8 * max(1, x))
        reach = abs(x - 1)
        steps = [1 + reach * (i / 500 - 1) * 0.999 for i in range(1001)]
        signs = {balance(s, *args) > 0 for s in steps if s > 0}
        assert len(signs) == 1


def test_statements_value_each_date_once(spark, capsys):
    # Values and dividends made up for the test; the second month has no dividend.
    day = dt.date.fromisoformat
    values = spark.createDataFrame([(1, day("2024-01-02"), 10.0), (1, day("2024-01-31"), 11.0), (1, day("2024-02-01"), 22.0)],
                                   "portfolio_id int, trade_date date, value double")
    dividends = spark.createDataFrame([(1, day("2024-01-02"), 5.0), (1, day("2024-01-03"), 1.0)],
                                      "portfolio_id int, trade_date date, income double")
    months = statements.monthly_statements(values, dividends)
    months.explain()
    assert sum("Scan" in line and "value#" in line for line in capsys.readouterr().out.splitlines()) == 1
    assert [(r.opening_value, r.dividends, r.closing_value) for r in months.orderBy("month_start").collect()] == [
        (10.0, 1.0, 11.0), (11.0, 0.0, 22.0)]
