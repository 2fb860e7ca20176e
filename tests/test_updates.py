"""Jobs that update existing tables end where a full rebuild would."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio.functions.ids import dense_ids
from folio.functions.parse import text_double
from folio.operators import kpi
from folio.plans import jobs, pipeline
from tests.compare import diff_rows, rows_of_spark
from tests.helpers import bar, bars_df, holdings_df

DAYS = ["2024-01-08", "2024-01-09", "2024-01-10", "2024-01-11", "2024-01-12"]
FACT = "fact_portfolio_performance_daily"


@pytest.fixture
def wh(spark):
    return jobs.fresh_warehouse(spark, "test-updates")


@pytest.fixture(scope="module")
def holdings(spark):
    return holdings_df(spark, [("P", DAYS[0], "AAA", "10"), ("P", DAYS[0], "BBB", "1")])


def some_bars(days, **changed):
    """Made-up prices of two shares and the benchmark."""
    return [bar(t, d, changed.get(t, str(100 + i))) for i, d in enumerate(days) for t in ("AAA", "BBB", "SPY")]


def saved(spark, wh, name, rows):
    path = wh.path("inputs", name)
    bars_df(spark, rows).write.parquet(path)
    return spark.read.parquet(path)


def rebuilt(spark, rows, holdings):
    other = jobs.fresh_warehouse(spark, "test-rebuild")
    return rows_of_spark(pipeline.run_backfill(spark, other, bars_df(spark, rows), holdings))


def test_second_backfill_takes_new_input(spark, wh, holdings):
    assert pipeline.run_backfill(spark, wh, saved(spark, wh, "a", some_bars(DAYS[:3])), holdings).count() == 3
    assert pipeline.run_backfill(spark, wh, saved(spark, wh, "b", some_bars(DAYS)), holdings).count() == 5
    fewer = pipeline.run_backfill(spark, wh, bars_df(spark, some_bars(DAYS[1:3])), holdings)
    assert diff_rows(rows_of_spark(fewer), rebuilt(spark, some_bars(DAYS[1:3]), holdings)) is None


def test_range_limits_the_price_fact_only(spark, wh, holdings):
    got = pipeline.run_backfill(spark, wh, bars_df(spark, some_bars(DAYS)), holdings, start=DAYS[1], end=DAYS[2])
    assert got.count() == 2 and jobs.read_silver_prices(spark, wh).count() == 15
    counts = {(r.dataset, r.stage): r.row_count for r in spark.read.parquet(wh.layer_counts).collect()}
    assert counts["prices", "duplicate"] == 0


def test_restatement_withdraws_a_date(spark, wh, holdings):
    rows = some_bars(DAYS)
    pipeline.land_bronze(spark, wh, bars_df(spark, rows))
    pipeline.run_backfill(spark, wh, bars_df(spark, rows), holdings)
    gone = [bar(t, DAYS[2], None, landed=dt.datetime(2025, 1, 1)) for t in ("AAA", "BBB", "SPY")]
    got = pipeline.restate_corrections(spark, wh, bars_df(spark, gone))
    want = rebuilt(spark, [r for r in rows if r[0] != DAYS[2]], holdings)
    assert diff_rows(rows_of_spark(got), want) is None


def test_a_corrected_benchmark_reaches_every_portfolio(spark, wh, holdings, monkeypatch):
    """Betas follow the benchmark, also of portfolios that don't hold it. Made-up prices over enough days for a beta."""
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(70)]
    rows = [bar(t, d, str(100 + (i * k) % 7)) for i, d in enumerate(days) for t, k in (("AAA", 3), ("BBB", 5), ("SPY", 2))]
    pipeline.land_bronze(spark, wh, bars_df(spark, rows))
    pipeline.run_backfill(spark, wh, bars_df(spark, rows), holdings)
    new = bar("SPY", days[66], "150", landed=dt.datetime(2025, 1, 1))
    got = pipeline.restate_corrections(spark, wh, bars_df(spark, [new]))
    want = rebuilt(spark, [r for r in rows if (r[0], r[1]) != (days[66], "SPY")] + [new], holdings)
    assert diff_rows(rows_of_spark(got), want) is None
    # The next day follows from the saved state, twice with the same result, without earlier positions.
    day = (dt.date(2024, 1, 1) + dt.timedelta(days=70)).isoformat()
    bodies = spark.createDataFrame([payload(day, t, 103, 1) for t in ("AAA", "BBB", "SPY")],
                                   "date string, ticker string, payload string, landed_at timestamp")
    monkeypatch.setattr(kpi, "performance_fact", None)
    for _ in range(2):
        got = rows_of_spark(pipeline.run_daily(spark, wh, bodies, day))
    monkeypatch.undo()
    rows = [r for r in rows if (r[0], r[1]) != (days[66], "SPY")] + [new] + [bar(t, day, "103") for t in ("AAA", "BBB", "SPY")]
    assert diff_rows(got, rebuilt(spark, rows, holdings)) is None


def payload(day, ticker, price, landed):
    body = "error" if price is None else f'[{{"date": "{day}T00:00:00.000Z", "close": {price}, "adjClose": {price}}}]'
    return day, ticker, body, dt.datetime(2024, 2, landed)


def test_daily_run_follows_a_replaced_body(spark, wh, holdings):
    pipeline.run_backfill(spark, wh, bars_df(spark, some_bars(DAYS[:4])), holdings)
    schema = "date string, ticker string, payload string, landed_at timestamp"
    first = [payload(DAYS[4], t, 110, 1) for t in ("AAA", "BBB", "SPY")]
    assert pipeline.run_daily(spark, wh, spark.createDataFrame(first, schema), DAYS[4]).count() == 5
    again = spark.createDataFrame([payload(DAYS[4], "BBB", None, 2)], schema)
    assert pipeline.run_daily(spark, wh, again, DAYS[4]).count() == 4
    late = spark.createDataFrame([payload(DAYS[4], "BBB", 120, 3)], schema)
    got = rows_of_spark(pipeline.run_daily(spark, wh, late, DAYS[4]))
    bars = some_bars(DAYS[:4]) + [bar("AAA", DAYS[4], "110"), bar("BBB", DAYS[4], "120"), bar("SPY", DAYS[4], "110")]
    assert diff_rows(got, rebuilt(spark, bars, holdings)) is None


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_dense_ids_do_not_need_a_reused_exchange(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ids = dense_ids(spark.range(600_000).select(F.sha1(F.col("id").cast("string")).alias("k")), ["k"], "n", 16)
        assert ids.agg(F.countDistinct("n"), F.min("n"), F.max("n")).first() == (600_000, 1, 600_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["12", " 1.5 ", "1e2", "-.5", "3.", "NaN", "12d", "1.5f", "0x1p3", "1,000", "abc", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(text_double("t")).collect()]
    assert got[:5] == [12.0, 1.5, 100.0, -0.5, 3.0] and got[5] != got[5] and got[6:] == [None] * 7
