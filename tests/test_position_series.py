"""Positions shuffled as series of prices against the position fact."""

from folio.operators import gold
from folio.plans import jobs
from folio.plans.layers import Layers


def test_series_give_the_position_fact(spark, sf_small, odd):
    for root in (sf_small, odd):
        L = Layers(spark, root)
        series = gold.position_series(L.silver_holdings, L.price_fact, L.dim_portfolio, L.dim_security, L.dim_date)
        got, want = gold.position_rows(series), L.positions
        got = got.select(*want.columns)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < want.count()


def test_written_positions_are_not_shuffled_one_by_one(spark, sf_small, capsys):
    wh = jobs.fresh_warehouse(spark, "test-series")
    L = Layers(spark, sf_small)
    for table, name in ((L.price_fact, "fact_market_price_daily"), (L.dim_security, "dim_security"),
                        (L.dim_date, "dim_date"), (L.dim_portfolio, "dim_portfolio")):
        table.write.parquet(wh.gold(name))
    L.silver_holdings.write.parquet(wh.silver("silver_portfolio_holdings"))
    jobs.gold_positions(spark, wh).explain()
    above_rows, _, below = capsys.readouterr().out.partition("Generate inline")
    assert below and "Exchange" not in above_rows
