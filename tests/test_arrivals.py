"""Fetching with kept progress, the warehouse export and the nightly run, on small made-up rows."""

import datetime as dt

import pytest

from folio.plans import export, jobs, nightly, pipeline
from folio.sources import catalog
from tests.compare import rows_of_spark
from tests.helpers import bar, bars_df, holdings_df

PERFORMANCE = "fact_portfolio_performance_daily"


def _performance(spark, wh):
    rows = jobs.read_gold(spark, wh, PERFORMANCE).join(jobs.read_gold(spark, wh, "dim_portfolio"), "portfolio_id")
    return sorted(rows_of_spark(rows.drop("portfolio_id", "date_id")), key=str)


def test_export_sets_aside_what_the_warehouse_refuses(spark):
    long_ticker, name = "T" * 21, ' a, "b"\n c'
    bars = bars_df(spark, [bar(t, "2024-01-02", "10") for t in ("AAA", long_ticker)])
    held = holdings_df(spark, [("p" + name, "2024-01-02", "AAA", "1"), ("é" * 51, "2024-01-02", "AAA", "1"),
                               ("holder", "2024-01-02", long_ticker, "1"), (" ", "2024-01-02", "AAA", "1")])
    wh = jobs.fresh_warehouse(spark, "export")
    pipeline.run_backfill(spark, wh, bars, held, through="performance")
    for _ in range(2):
        counts = {r[0]: tuple(r[1:]) for r in export.export_to_warehouse(spark, wh).collect()}
        assert counts == {"fact_market_price_daily": (2, 1, 1), "dim_security": (2, 1, 1), "dim_date": (1, 1, 0),
                          "dim_portfolio": (4, 2, 2), "fact_portfolio_position_daily": (4, 2, 2), PERFORMANCE: (4, 2, 2)}
    assert {r.portfolio_name for r in export.read_export(spark, wh, "dim_portfolio").collect()} == {"p" + name, ""}
    refused = export.read_export(spark, wh, "dim_portfolio", "refused").collect()
    assert {r.portfolio_name: r.reason for r in refused} == {"é" * 51: "name_too_long", "holder": "holds_refused_ticker"}


def test_export_does_not_shuffle_positions_to_find_refused_ones(spark, capsys):
    schemas_of = {name: schema for name, (schema, _) in catalog.GOLD_TABLES.items()}
    refused = export.refused_rows({name: spark.createDataFrame([], schema).checkpoint() for name, schema in schemas_of.items()})
    for name in ("fact_portfolio_position_daily", "fact_portfolio_performance_daily"):
        capsys.readouterr()
        refused[name].explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_nightly_run_completes_one_that_stopped(spark, monkeypatch):
    days = ["2024-01-02", "2024-01-03", "2024-01-04"]
    bars = bars_df(spark, [bar(t, d, str(10 + i)) for t in ("AAA", "SPY") for i, d in enumerate(days)])
    held = holdings_df(spark, [("one", "2024-01-02", "AAA", "2")])
    later = holdings_df(spark, [("two", "2024-01-03", "SPY", "1")])
    body = '[{"date": "%s", "adjClose": 20, "close": 20}]'
    landed = dt.datetime(2024, 12, 1)
    payloads = spark.createDataFrame([("2024-01-05", t, body % "2024-01-05", landed) for t in ("AAA", "SPY")]
                                     + [("2024-01-03", "AAA", body % "2024-01-03", landed)],
                                     "date string, ticker string, payload string, landed_at timestamp")
    corrections = bars_df(spark, [bar("AAA", "2024-01-03", "5", landed=landed), bar("SPY", "2024-01-04", "9", landed=landed)])
    wh = jobs.fresh_warehouse(spark, "nightly")
    pipeline.land_bronze(spark, wh, bars)
    pipeline.run_backfill(spark, wh, jobs.read_bronze_store(spark, wh), held, through="performance")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "_refresh_positions_and_performance", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            nightly.run_nightly(spark, wh, payloads, corrections, later, "2025-01-02T00:00:00Z")
    assert nightly.stale_keys(spark, wh).count() > 0
    nightly.run_nightly(spark, wh, payloads, corrections, later, "2025-01-02T00:00:00Z")
    assert nightly.stale_keys(spark, wh).count() == 0
    got = _performance(spark, wh)

    # The corrected day keeps its correction, though a response brought another price for it.
    final = bars_df(spark, [bar("AAA", d, p) for d, p in zip([*days, "2024-01-05"], ("10", "5", "12", "20"))]
                    + [bar("SPY", d, p) for d, p in zip([*days, "2024-01-05"], ("10", "11", "9", "20"))])
    rebuilt = jobs.fresh_warehouse(spark, "rebuilt")
    pipeline.run_backfill(spark, rebuilt, final, held.unionByName(later), through="performance")
    assert got == _performance(spark, rebuilt)
    nothing = [df.limit(0) for df in (payloads, corrections, later)]
    nightly.run_nightly(spark, wh, *nothing, "2025-01-03T00:00:00Z")
    assert _performance(spark, wh) == got
