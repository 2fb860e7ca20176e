"""Table schemas of the three layers.

Bronze fields are declared as text so that a bad value is reported rather than
lost to type inference; Silver and Gold are fixed by these types.
"""

from pyspark.sql import types as T

S, D, DT, L, I, TS, B = (T.StringType(), T.DoubleType(), T.DateType(), T.LongType(),
                         T.IntegerType(), T.TimestampType(), T.BooleanType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


# Vendor bar fields, in the order records are landed.
BAR_FIELDS = ["date", "open", "high", "low", "close", "volume", "adjOpen", "adjHigh",
              "adjLow", "adjClose", "adjVolume", "divCash", "splitFactor"]

# One landed bar record (layout B): folder date, ticker, vendor fields, landing time.
BRONZE_BAR = _struct(("trade_date", S), ("ticker", S), *[(f, S) for f in BAR_FIELDS],
                     ("landed_at", TS))
BRONZE_BAR_COLUMNS = [f.name for f in BRONZE_BAR.fields]

# One raw daily response (layout A).
RAW_PAYLOAD = _struct(("date", S), ("ticker", S), ("payload", S), ("landed_at", TS))

# A bar object inside a response body; numbers are kept as the text written.
PAYLOAD_BAR = T.ArrayType(_struct(*[(f, S) for f in BAR_FIELDS]))

REQUEST_META = _struct(("source", S), ("endpoint", S), ("ticker", S), ("partition_date", S),
                       ("requested_startDate", S), ("requested_endDate", S),
                       ("ingested_at_utc", S))

HOLDINGS_CSV = _struct(("portfolio_name", S), ("as_of_date", S), ("ticker", S), ("quantity", S))

SILVER_PRICES = _struct(("ticker", S), ("trade_date", DT), ("open", D), ("high", D), ("low", D),
                        ("close", D), ("adj_close", D), ("volume", L), ("adj_volume", L),
                        ("ingested_at_utc", TS), ("source_system", S))

SILVER_HOLDINGS = _struct(("portfolio_id", I), ("portfolio_name", S), ("as_of_date", DT),
                          ("ticker", S), ("quantity", D), ("source", S), ("ingested_at", TS))

SILVER_PORTFOLIO_IDS = _struct(("portfolio_id", I), ("portfolio_name", S))

FACT_MARKET_PRICE = _struct(("trade_date", DT), ("ticker", S), ("open", D), ("high", D),
                            ("low", D), ("close", D), ("adj_close", D), ("volume", L),
                            ("adj_volume", L), ("ingested_at_utc", TS), ("source_system", S))

DIM_SECURITY = _struct(("security_id", I), ("ticker", S))
DIM_DATE = _struct(("date_id", I), ("trade_date", DT))
DIM_PORTFOLIO = _struct(("portfolio_id", I), ("portfolio_name", S), ("as_of_date", DT))

FACT_POSITION = _struct(("portfolio_id", I), ("security_id", I), ("date_id", I),
                        ("trade_date", DT), ("as_of_date", DT), ("quantity", D),
                        ("adj_close", D), ("position_value", D))

KPI_COLUMNS = ["cumulative_return", "vol_21d_ann", "vol_63d_ann", "drawdown",
               "max_drawdown_to_date", "beta_63d"]

FACT_PERFORMANCE = _struct(("portfolio_id", I), ("date_id", I), ("trade_date", DT),
                           ("portfolio_value", D), ("daily_return", D),
                           *[(c, D) for c in KPI_COLUMNS])

# Declared keys, NOT NULL columns and text lengths of the Gold tables.
GOLD_KEYS = {
    "fact_market_price_daily": ["trade_date", "ticker"],
    "dim_security": ["security_id"],
    "dim_date": ["date_id"],
    "dim_portfolio": ["portfolio_id"],
    "fact_portfolio_position_daily": ["portfolio_id", "security_id", "date_id"],
    "fact_portfolio_performance_daily": ["portfolio_id", "date_id"],
}
GOLD_UNIQUE = {
    "dim_security": ["ticker"],
    "dim_date": ["trade_date"],
    "dim_portfolio": ["portfolio_name", "as_of_date"],
}
GOLD_NOT_NULL = {
    "fact_market_price_daily": ["trade_date", "ticker", "adj_close"],
    "dim_security": ["security_id", "ticker"],
    "dim_date": ["date_id", "trade_date"],
    "dim_portfolio": ["portfolio_id", "portfolio_name", "as_of_date"],
    "fact_portfolio_position_daily": ["portfolio_id", "security_id", "date_id", "as_of_date",
                                      "quantity", "adj_close", "position_value"],
    "fact_portfolio_performance_daily": ["portfolio_id", "date_id", "trade_date",
                                         "portfolio_value"],
}
GOLD_LENGTHS = {
    "fact_market_price_daily": {"ticker": 20, "source_system": 50},
    "dim_security": {"ticker": 20},
    "dim_portfolio": {"portfolio_name": 100},
}
GOLD_LINKS = {
    "fact_portfolio_position_daily": {"portfolio_id": "dim_portfolio",
                                      "security_id": "dim_security", "date_id": "dim_date"},
    "fact_portfolio_performance_daily": {"portfolio_id": "dim_portfolio", "date_id": "dim_date"},
}
