"""Builders of small inputs for tests."""

from __future__ import annotations

import datetime as dt

from folio import schemas


def bar(ticker, day, adj, close=None, volume="100", open_=None, landed=None, folder=None,
        div="0", split="1", adj_volume=None):
    """A landed bar record as text fields (values made up for the test)."""
    close = adj if close is None else close
    rec = {"trade_date": folder or day[:10], "ticker": ticker,
           "date": day if "T" in day or len(day) != 10 else f"{day}T00:00:00.000Z",
           "open": open_, "high": None, "low": None, "close": close, "volume": volume,
           "adjOpen": None, "adjHigh": None, "adjLow": None, "adjClose": adj,
           "adjVolume": adj_volume if adj_volume is not None else volume,
           "divCash": div, "splitFactor": split,
           "landed_at": landed or dt.datetime(2024, 11, 18, 1, 0, 0)}
    return tuple(rec[c] for c in schemas.BRONZE_BAR_COLUMNS)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BRONZE_BAR)


def holdings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.HOLDINGS_CSV)
