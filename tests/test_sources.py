"""Readers of the raw layouts, partition sinks and catalog tables, on files the
tests write into a fresh temporary folder."""

import datetime as dt
import os
import tempfile

import pyarrow.dataset as ds
from folio.plans import jobs, pipeline
from folio.sources import catalog


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_build_from_files_keeps_what_it_cannot_read(spark):
    """Made-up files: a bar that is no JSON, a body that is no list, blank CSV lines, and tickers that look like values."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    record = '{{"ticker":"{}","date":"2024-01-{}T00:00:00.000Z","adjClose":"{}","landed_at":"2024-02-01T00:00:00.000000Z"}}\n'
    for day, price in (("09", 10), ("10", 11)):
        _write(f"{root}/bars/trade_date=2024-01-{day}/part.json", record.format("TRUE", day, price) + record.format("1E5", day, 5))
    _write(f"{root}/bars/trade_date=2024-01-11/part.json", '{"ticker": "TR\n')
    for ticker, body in (("TRUE", '[{"date":"2024-01-11","adjClose":12}]'), ("1E5", '[{"date":"2024-01-11","adjClose":5}]'),
                         ("NAN", '{"detail":"not found"}')):
        _write(f"{root}/responses/date=2024-01-11/ticker={ticker}/payload.json", body)
        _write(f"{root}/responses/date=2024-01-11/ticker={ticker}/request_meta.json", "{}")
    _write(f"{root}/holdings/p.csv", "portfolio_name,as_of_date,ticker,quantity\n\nGrowth,2024-01-09,TRUE,1e1\nGrowth,2024-01-09,1E5, 2 \n")
    wh = jobs.fresh_warehouse(spark, "from-files")
    rows = pipeline.build_from_files(spark, wh, f"{root}/bars", f"{root}/responses", f"{root}/holdings").sort("trade_date").collect()
    assert [r.portfolio_value for r in rows] == [110.0, 120.0, 130.0]
    assert [r.trade_date for r in spark.read.parquet(wh.quarantine("unreadable_bars")).collect()] == ["2024-01-11"]
    assert [(r.ticker, r.status) for r in spark.read.parquet(wh.quarantine("payloads")).collect()] == [("NAN", "not_list")]
