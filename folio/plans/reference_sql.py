"""Reference SQL for the named queries, for DuckDB over the landed tables.

Each query is stated directly from its definition, over views named after the
landed tables (``eod_bars``, ``portfolio_holdings``, ...), so tests can compare
the Spark plans with an independent engine. Shared stages are common table
expressions chained below; each constant is one complete statement.
"""

from __future__ import annotations

# Lineage values the Spark jobs stamp by default.
RUN_TS = "TIMESTAMP '2025-01-01 00:00:00'"
SOURCE = "'eod_vendor'"
ISO = r"'\d{4}-\d{2}-\d{2}'"


def _date(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, {ISO}) "
            f"THEN try_strptime({expr}, '%Y-%m-%d')::DATE END")


def _num(col: str) -> str:
    return f"TRY_CAST(trim({col}) AS DOUBLE)"


def _whole(col: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(trim({col}) AS DOUBLE)) AS BIGINT)"


PREFERENCE = ("adj_close DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, "
              "adj_volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, "
              "low DESC NULLS LAST")

CTE = {
    "bars_typed": f"""
SELECT ticker, {_date("substr(date, 1, 10)")} AS trade_date,
       {_num("open")} AS open, {_num("high")} AS high, {_num("low")} AS low,
       {_num("close")} AS close, {_num('"adjClose"')} AS adj_close,
       {_whole("volume")} AS volume, {_whole('"adjVolume"')} AS adj_volume,
       coalesce({_num('"divCash"')}, 0.0) AS div_cash,
       coalesce({_num('"splitFactor"')}, 1.0) AS split_factor
FROM eod_bars""",
    "bars_valid": """
SELECT * FROM bars_typed
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND adj_close IS NOT NULL""",
    "bars_kept": f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
      ORDER BY {PREFERENCE}, div_cash DESC, split_factor DESC) AS rn
  FROM bars_valid) WHERE rn = 1""",
    "silver_prices": f"""
SELECT ticker, trade_date, open, high, low, close, adj_close, volume, adj_volume,
       {RUN_TS} AS ingested_at_utc, {SOURCE} AS source_system
FROM bars_kept""",
    "fact": """
SELECT trade_date, ticker, open, high, low, close, adj_close, volume, adj_volume,
       ingested_at_utc, source_system
FROM silver_prices WHERE isfinite(adj_close) AND adj_close > 0""",
    "h_clean": f"""
SELECT trim(NULLIF(portfolio_name, '')) AS portfolio_name, {_date("as_of_date")} AS as_of_date,
       NULLIF(upper(trim(ticker)), '') AS ticker,
       TRY_CAST(trim(NULLIF(quantity, '')) AS DOUBLE) AS quantity
FROM portfolio_holdings""",
    "h_valid": """
SELECT * FROM h_clean
WHERE portfolio_name IS NOT NULL AND as_of_date IS NOT NULL AND ticker IS NOT NULL
  AND quantity IS NOT NULL AND quantity > 0""",
    "silver_ids": """
SELECT CAST(row_number() OVER (ORDER BY portfolio_name) AS INTEGER) AS portfolio_id,
       portfolio_name
FROM (SELECT DISTINCT portfolio_name FROM h_valid)""",
    "silver_holdings": f"""
SELECT i.portfolio_id, h.portfolio_name, h.as_of_date, h.ticker, max(h.quantity) AS quantity,
       'portfolio_csv' AS source, {RUN_TS} AS ingested_at
FROM h_valid h JOIN silver_ids i USING (portfolio_name)
GROUP BY i.portfolio_id, h.portfolio_name, h.as_of_date, h.ticker""",
    "dim_security": """
SELECT CAST(row_number() OVER (ORDER BY ticker) AS INTEGER) AS security_id, ticker
FROM (SELECT DISTINCT ticker FROM fact)""",
    "dim_date": """
SELECT CAST(row_number() OVER (ORDER BY trade_date) AS INTEGER) AS date_id, trade_date
FROM (SELECT DISTINCT trade_date FROM fact)""",
    "dim_portfolio": """
SELECT CAST(row_number() OVER (ORDER BY portfolio_name, as_of_date) AS INTEGER) AS portfolio_id,
       portfolio_name, as_of_date
FROM (SELECT DISTINCT portfolio_name, as_of_date FROM silver_holdings)""",
    "snap": """
SELECT d.portfolio_id, d.portfolio_name, h.as_of_date, h.ticker, h.quantity
FROM silver_holdings h
JOIN dim_portfolio d ON d.portfolio_name = h.portfolio_name AND d.as_of_date = h.as_of_date
WHERE isfinite(h.quantity)""",
    "snap_size": "SELECT portfolio_id, count(*) AS n FROM snap GROUP BY portfolio_id",
    "cand": """
SELECT s.portfolio_id, sec.security_id, dd.date_id, f.trade_date, s.as_of_date, s.quantity,
       f.adj_close, s.quantity * f.adj_close AS position_value,
       count(*) OVER (PARTITION BY s.portfolio_id, f.trade_date) AS priced
FROM snap s
JOIN fact f ON f.ticker = s.ticker AND f.trade_date >= s.as_of_date
JOIN dim_security sec ON sec.ticker = f.ticker
JOIN dim_date dd ON dd.trade_date = f.trade_date""",
    "positions": """
SELECT c.portfolio_id, c.security_id, c.date_id, c.trade_date, c.as_of_date, c.quantity,
       c.adj_close, c.position_value
FROM cand c JOIN snap_size z USING (portfolio_id) WHERE c.priced = z.n""",
    "vals": """
SELECT portfolio_id, date_id, trade_date, sum(position_value) AS portfolio_value,
       CAST(count(*) AS INTEGER) AS n_positions
FROM positions GROUP BY portfolio_id, date_id, trade_date""",
    "bench": "SELECT trade_date, adj_close AS benchmark_close FROM fact WHERE ticker = 'SPY'",
    "perf_base": """
SELECT v.portfolio_id, v.date_id, v.trade_date, v.portfolio_value, b.benchmark_close,
       v.portfolio_value / lag(v.portfolio_value) OVER w - 1 AS daily_return,
       b.benchmark_close / lag(b.benchmark_close) OVER w - 1 AS benchmark_return,
       v.portfolio_value / first_value(v.portfolio_value) OVER w - 1 AS cumulative_return,
       v.portfolio_value / max(v.portfolio_value) OVER w - 1 AS drawdown
FROM vals v LEFT JOIN bench b USING (trade_date)
WINDOW w AS (PARTITION BY v.portfolio_id ORDER BY v.trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
    "perf_all": """
SELECT portfolio_id, date_id, trade_date, portfolio_value, daily_return, cumulative_return,
  CASE WHEN count(daily_return) OVER w21 = 21
       THEN stddev_samp(daily_return) OVER w21 * sqrt(252) END AS vol_21d_ann,
  CASE WHEN count(daily_return) OVER w63 = 63
       THEN stddev_samp(daily_return) OVER w63 * sqrt(252) END AS vol_63d_ann,
  drawdown, min(drawdown) OVER w AS max_drawdown_to_date,
  CASE WHEN count(daily_return) OVER w63 = 63
        AND regr_count(daily_return, benchmark_return) OVER w63 >= 42
        AND regr_sxx(daily_return, benchmark_return) OVER w63 > 0
       THEN regr_slope(daily_return, benchmark_return) OVER w63 END AS beta_63d,
  benchmark_close, benchmark_return
FROM perf_base
WINDOW w AS (PARTITION BY portfolio_id ORDER BY trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w21 AS (PARTITION BY portfolio_id ORDER BY trade_date
               ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
       w63 AS (PARTITION BY portfolio_id ORDER BY trade_date
               ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)""",
    "perf": """
SELECT portfolio_id, date_id, trade_date, portfolio_value, daily_return, cumulative_return,
       vol_21d_ann, vol_63d_ann, drawdown, max_drawdown_to_date, beta_63d FROM perf_all""",
    "enriched": """
SELECT d.security_id, d.ticker, coalesce(s.sector, 'Unknown') AS sector,
       coalesce(s.industry, 'Unknown') AS industry
FROM dim_security d LEFT JOIN security_sectors s ON s.ticker = d.ticker""",
    "vprev": """
SELECT portfolio_id, trade_date, portfolio_value,
       lag(trade_date) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS prev_date,
       lag(portfolio_value) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS prev_value
FROM vals""",
    "contrib": """
SELECT p.portfolio_id, p.security_id, s.ticker, p.trade_date,
       (p.position_value - q.position_value) / v.prev_value AS contribution
FROM positions p
JOIN vprev v ON v.portfolio_id = p.portfolio_id AND v.trade_date = p.trade_date
JOIN positions q ON q.portfolio_id = p.portfolio_id AND q.security_id = p.security_id
                AND q.trade_date = v.prev_date
JOIN dim_security s ON s.security_id = p.security_id""",
    "weights": """
SELECT p.portfolio_id, p.security_id, s.ticker, p.trade_date, p.position_value,
       p.position_value / v.portfolio_value AS weight
FROM positions p JOIN dim_security s USING (security_id)
JOIN vals v ON v.portfolio_id = p.portfolio_id AND v.trade_date = p.trade_date""",
    "sdr": """
SELECT f.ticker, f.trade_date, f.adj_close,
       lag(f.trade_date) OVER w AS prev_date, lag(f.adj_close) OVER w AS prev_adj_close,
       f.adj_close / lag(f.adj_close) OVER w - 1 AS daily_return,
       CAST(dd.date_id - lag(dd.date_id) OVER w - 1 AS INTEGER) AS gap_days
FROM fact f JOIN dim_date dd USING (trade_date)
WINDOW w AS (PARTITION BY f.ticker ORDER BY f.trade_date)""",
    "payload_current": """
SELECT date, ticker, payload, landed_at, landings FROM (
  SELECT *, row_number() OVER (PARTITION BY date, ticker ORDER BY landed_at DESC, payload DESC) AS rn,
         count(*) OVER (PARTITION BY date, ticker) AS landings
  FROM eod_payloads) WHERE rn = 1""",
    "nt": """
SELECT run_id, upper(trim(t)) AS ticker, CAST(count(*) AS INTEGER) AS n_mentions
FROM (SELECT run_id, unnest(string_split(tickers, ',')) AS t FROM ingest_runs)
WHERE upper(trim(t)) <> '' GROUP BY run_id, upper(trim(t))""",
    "runs_ok": f"""
SELECT r.run_id, r.mode, {_date("r.start_date")} AS s, {_date("r.end_date")} AS e
FROM ingest_runs r
WHERE {_date("r.start_date")} IS NOT NULL AND {_date("r.end_date")} IS NOT NULL
  AND {_date("r.end_date")} >= {_date("r.start_date")}
  AND r.mode IN ('daily', 'backfill')
  AND EXISTS (SELECT 1 FROM nt WHERE nt.run_id = r.run_id)
  AND (r.mode <> 'backfill' OR EXISTS (SELECT 1 FROM nt WHERE nt.run_id = r.run_id
                                                          AND nt.ticker = 'SPY'))""",
    "plan": """
SELECT o.run_id, o.mode, nt.ticker, CAST(d AS DATE) AS request_start, CAST(d AS DATE) AS request_end
FROM (SELECT run_id, mode, unnest(generate_series(s::TIMESTAMP, e::TIMESTAMP, INTERVAL 1 DAY)) AS d
      FROM runs_ok WHERE mode = 'daily') o JOIN nt USING (run_id)
UNION ALL
SELECT o.run_id, o.mode, nt.ticker, o.s, o.e FROM runs_ok o JOIN nt USING (run_id)
WHERE o.mode = 'backfill'""",
}

ORDER = list(CTE)


def _with(select: str, *extra: tuple[str, str], recursive: bool = False) -> str:
    """All shared stages (DuckDB skips unreferenced ones) plus ``extra`` stages."""
    parts = [f"{name} AS ({CTE[name].strip()})" for name in ORDER]
    parts += [f"{name} AS ({body.strip()})" for name, body in extra]
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + ",\n".join(parts) + "\n" + select.strip()


PERF_COLS = ("portfolio_id, date_id, trade_date, portfolio_value, daily_return, "
             "cumulative_return, vol_21d_ann, vol_63d_ann, drawdown, max_drawdown_to_date, beta_63d")


def _period(unit: str, col: str) -> str:
    return _with(f"""
SELECT m.portfolio_id, m.{col}, m.closing_date, m.closing_value,
       m.closing_value / coalesce(lag(m.closing_value) OVER (PARTITION BY m.portfolio_id
                                                             ORDER BY m.{col}),
                                  f.first_value) - 1 AS period_return,
       m.worst_drawdown, m.n_days
FROM m JOIN f USING (portfolio_id)""",
        ("m", f"""SELECT portfolio_id, date_trunc('{unit}', trade_date)::DATE AS {col},
                  max(trade_date) AS closing_date,
                  arg_max(portfolio_value, trade_date) AS closing_value,
                  min(drawdown) AS worst_drawdown, CAST(count(*) AS INTEGER) AS n_days
                  FROM perf GROUP BY 1, 2"""),
        ("f", "SELECT portfolio_id, arg_min(portfolio_value, trade_date) AS first_value "
              "FROM perf GROUP BY 1"))


BUILD_SILVER_PRICES = _with("SELECT * FROM silver_prices")
BUILD_SILVER_HOLDINGS = _with("SELECT * FROM silver_holdings")
SILVER_PORTFOLIO_IDS = _with("SELECT * FROM silver_ids")
BUILD_MARKET_PRICE_FACT = _with("SELECT * FROM fact")
BUILD_DIM_SECURITY = _with("SELECT * FROM dim_security")
BUILD_DIM_DATE = _with("SELECT * FROM dim_date")
BUILD_DIM_PORTFOLIO = _with("SELECT * FROM dim_portfolio")
DIMENSION_COUNTS = _with("""
SELECT 'dim_security' AS dimension, count(*) AS row_count FROM dim_security
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_portfolio', count(*) FROM dim_portfolio""")
BUILD_POSITION_FACT = _with("SELECT * FROM positions")
BUILD_PERFORMANCE_FACT = _with("SELECT * FROM perf")
PORTFOLIO_VALUE_DAILY = _with("""
SELECT v.portfolio_id, d.portfolio_name, d.as_of_date, v.trade_date, v.portfolio_value,
       v.n_positions
FROM vals v JOIN dim_portfolio d USING (portfolio_id)""")
BENCHMARK_RETURNS = _with("""
SELECT portfolio_id, trade_date, daily_return, benchmark_close, benchmark_return FROM perf_base""")
SECURITY_DAILY_RETURNS = _with("""
SELECT ticker, trade_date, adj_close, prev_date, daily_return, gap_days FROM sdr""")
POSITION_WEIGHTS = _with("SELECT * FROM weights")
RETURN_CONTRIBUTION = _with("SELECT * FROM contrib")
SECTOR_EXPOSURE = _with("""
SELECT p.portfolio_id, p.trade_date, e.sector, sum(p.position_value) AS sector_value,
       100 * sum(p.position_value) / max(v.portfolio_value) AS exposure_pct,
       CAST(count(*) AS INTEGER) AS n_positions
FROM positions p JOIN enriched e USING (security_id)
JOIN vals v ON v.portfolio_id = p.portfolio_id AND v.trade_date = p.trade_date
GROUP BY p.portfolio_id, p.trade_date, e.sector""")
SECTOR_PERFORMANCE = _with("""
SELECT sv.portfolio_id, sv.sector, sv.trade_date, sv.s AS sector_value,
       sv.s / lag(sv.s) OVER ws - 1 AS sector_return,
       sv.s / first_value(sv.s) OVER ws - 1 AS sector_cumulative_return,
       (sv.s - lag(sv.s) OVER ws) / v.prev_value AS contribution
FROM sv JOIN vprev v ON v.portfolio_id = sv.portfolio_id AND v.trade_date = sv.trade_date
WINDOW ws AS (PARTITION BY sv.portfolio_id, sv.sector ORDER BY sv.trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
    ("sv", """SELECT p.portfolio_id, e.sector, p.trade_date, sum(p.position_value) AS s
              FROM positions p JOIN enriched e USING (security_id) GROUP BY 1, 2, 3"""))
MONTHLY_PERFORMANCE = _period("month", "month_start")
ANNUAL_PERFORMANCE = _period("year", "year_start")
TOP_CONTRIBUTORS_MONTHLY = _with("""
SELECT portfolio_id, month_start, CAST(rank AS INTEGER) AS rank, ticker, total_contribution FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id, month_start
                               ORDER BY total_contribution DESC, ticker) AS rank
  FROM (SELECT portfolio_id, date_trunc('month', trade_date)::DATE AS month_start, security_id,
               ticker, sum(contribution) AS total_contribution
        FROM contrib GROUP BY 1, 2, 3, 4)) WHERE rank <= 3""")
CONCENTRATION_DAILY = _with("""
SELECT portfolio_id, trade_date, CAST(count(*) AS INTEGER) AS n_positions,
       max(weight) AS max_weight, sum(weight * weight) AS hhi,
       first(ticker ORDER BY weight DESC, ticker) AS top_ticker
FROM weights GROUP BY portfolio_id, trade_date""")
ENRICH_SECURITIES = _with("SELECT * FROM enriched")
PRICE_COVERAGE = _with("""
SELECT min(trade_date) AS min_dt, max(trade_date) AS max_dt, count(*) AS total_rows
FROM silver_prices""")
PRICES_ON_DATE = _with("""
SELECT ticker, adj_close FROM silver_prices WHERE trade_date = DATE '2024-01-10' ORDER BY ticker""")
LATEST_PRICES = _with("""
SELECT trade_date, adj_close FROM silver_prices WHERE ticker = 'SPY'
ORDER BY trade_date DESC LIMIT 5""")
NORMALIZE_TICKERS = _with("SELECT * FROM nt")
PLAN_REQUESTS = _with("SELECT * FROM plan")
INGEST_COUNTS = """
SELECT ticker, false AS is_total, count(*) AS records, count(DISTINCT trade_date) AS distinct_dates,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM eod_bars GROUP BY ticker
UNION ALL
SELECT NULL, true, count(*), count(DISTINCT trade_date), min(landed_at), max(landed_at)
FROM eod_bars"""
AUDIT_GAPS = """
SELECT coalesce(p.date, m.date) AS date, coalesce(p.ticker, m.ticker) AS ticker,
       CASE WHEN m.date IS NULL THEN 'audit' ELSE 'payload' END AS missing
FROM (SELECT DISTINCT date, ticker FROM eod_payloads) p
FULL JOIN (SELECT DISTINCT partition_date AS date, ticker FROM request_meta) m
  ON p.date = m.date AND p.ticker = m.ticker
WHERE p.date IS NULL OR m.date IS NULL"""
LATE_PAYLOADS = f"""
SELECT d AS date, ticker, first_landed_at,
       CAST(datediff('day', d, CAST(timezone('UTC', first_landed_at) AS DATE)) - 1 AS INTEGER)
         AS days_late
FROM (SELECT {_date("date")} AS d, ticker, min(landed_at) AS first_landed_at
      FROM eod_payloads GROUP BY date, ticker)
WHERE d IS NOT NULL AND datediff('day', d, CAST(timezone('UTC', first_landed_at) AS DATE)) > 1"""
CURRENT_RAW_PAYLOADS = _with("SELECT * FROM payload_current")
REQUEST_AUDIT = _with("""
SELECT 'eod_vendor' AS source,
       'https://eod.example.invalid/daily/' || lower(ticker) || '/prices' AS endpoint,
       ticker, date AS partition_date, date AS "requested_startDate", date AS "requested_endDate",
       strftime(timezone('UTC', landed_at), '%Y-%m-%dT%H:%M:%SZ') AS ingested_at_utc,
       CAST(strlen(payload) AS BIGINT) AS payload_bytes, CAST(landings AS BIGINT) AS landings
FROM payload_current""")
MISSING_SECTORS = _with("""
SELECT h.ticker, CASE WHEN s.ticker IS NULL THEN 'no_row' ELSE 'null_sector' END AS reason,
       count(DISTINCT (h.portfolio_name, h.as_of_date)) AS n_snapshots
FROM silver_holdings h LEFT JOIN security_sectors s ON s.ticker = h.ticker
WHERE s.ticker IS NULL OR s.sector IS NULL
GROUP BY h.ticker, s.ticker""")
OHLC_INCONSISTENCIES = _with("""
SELECT ticker, trade_date, issue, open, high, low, close FROM (
  SELECT *, 'missing_ohlc' AS issue FROM silver_prices
   WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
  UNION ALL SELECT *, 'non_positive' FROM silver_prices
   WHERE isnan(open) OR open <= 0 OR isnan(high) OR high <= 0 OR isnan(low) OR low <= 0
      OR isnan(close) OR close <= 0
  UNION ALL SELECT *, 'low_above_high' FROM silver_prices
   WHERE NOT isnan(low) AND NOT isnan(high) AND low > high
  UNION ALL SELECT *, 'open_outside' FROM silver_prices
   WHERE NOT isnan(open) AND ((NOT isnan(low) AND open < low) OR (NOT isnan(high) AND open > high))
  UNION ALL SELECT *, 'close_outside' FROM silver_prices
   WHERE NOT isnan(close) AND ((NOT isnan(low) AND close < low)
                               OR (NOT isnan(high) AND close > high)))""")
STALE_PRICES = _with("""
SELECT ticker, min(trade_date) AS run_start, max(trade_date) AS run_end,
       CAST(count(*) AS INTEGER) AS n_days, min(adj_close) AS adj_close
FROM (SELECT *, sum(chg) OVER (PARTITION BY ticker ORDER BY trade_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
      FROM (SELECT ticker, trade_date, adj_close,
                   CASE WHEN lag(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date)
                             = adj_close THEN 0 ELSE 1 END AS chg
            FROM fact))
GROUP BY ticker, grp HAVING count(*) >= 5""")
PRICE_GAPS = _with("""
SELECT s.ticker, a.trade_date AS gap_start, b.trade_date AS gap_end, s.gap_days AS missing_days
FROM sdr s JOIN dim_date c ON c.trade_date = s.trade_date
JOIN dim_date a ON a.date_id = c.date_id - s.gap_days
JOIN dim_date b ON b.date_id = c.date_id - 1
WHERE s.gap_days > 0""")
PRICE_JUMP_OUTLIERS = _with("""
SELECT ticker, trade_date, prev_date, prev_adj_close, adj_close, daily_return FROM sdr
WHERE daily_return IS NOT NULL AND abs(daily_return) > 0.25""")
ADJUSTMENT_BASIS_CONFLICTS = _with("""
SELECT ticker, trade_date, CAST(count(*) AS INTEGER) AS n_records,
       CAST(count(DISTINCT adj_close) AS INTEGER) AS n_values,
       min(adj_close) AS min_adj_close, max(adj_close) AS max_adj_close,
       max(adj_close) / min(adj_close) - 1 AS rel_spread
FROM bars_valid WHERE isfinite(adj_close) AND adj_close > 0
GROUP BY ticker, trade_date HAVING count(DISTINCT adj_close) >= 2""")
CORPORATE_ACTIONS = _with("""
SELECT ticker, trade_date, div_cash, split_factor, close FROM bars_kept
WHERE div_cash > 0 OR split_factor <> 1""")
WORST_DAYS = _with("""
SELECT portfolio_id, CAST(rank AS INTEGER) AS rank, trade_date, daily_return, drawdown FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY daily_return, trade_date) AS rank
  FROM perf WHERE daily_return IS NOT NULL) WHERE rank <= 5""")
HISTORICAL_VAR = _with("""
SELECT portfolio_id, CAST(max(n) AS INTEGER) AS n_returns, -max(daily_return) AS var_95,
       -avg(daily_return) AS es_95
FROM (SELECT portfolio_id, daily_return,
             row_number() OVER (PARTITION BY portfolio_id ORDER BY daily_return) AS rk,
             count(*) OVER (PARTITION BY portfolio_id) AS n
      FROM perf WHERE daily_return IS NOT NULL)
WHERE n >= 20 AND rk <= ceil(round(0.05 * n, 9))
GROUP BY portfolio_id""")
PORTFOLIO_RISK_SUMMARY = _with("""
SELECT portfolio_id, min(trade_date) AS first_date, max(trade_date) AS last_date,
       CAST(count(*) AS INTEGER) AS n_days,
       arg_max(cumulative_return, trade_date) AS total_return,
       CASE WHEN count(daily_return) >= 2 THEN stddev_samp(daily_return) * sqrt(252) END
         AS ann_volatility,
       min(drawdown) AS max_drawdown,
       CASE WHEN regr_count(daily_return, benchmark_return) >= 2
             AND regr_sxx(daily_return, benchmark_return) > 0
            THEN regr_slope(daily_return, benchmark_return) END AS beta,
       min(daily_return) AS worst_day
FROM perf_all GROUP BY portfolio_id""")
BENCHMARK_RELATIVE_PERFORMANCE = _with("""
SELECT portfolio_id, trade_date, excess_return, benchmark_cumulative,
       cumulative_return - benchmark_cumulative AS cumulative_excess,
       CASE WHEN count(excess_return) OVER w63 = 63
            THEN stddev_samp(excess_return) OVER w63 * sqrt(252) END AS tracking_error_63d
FROM (SELECT portfolio_id, trade_date, cumulative_return,
             daily_return - benchmark_return AS excess_return,
             benchmark_close / first_value(benchmark_close) OVER (
               PARTITION BY portfolio_id ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS benchmark_cumulative
      FROM perf_all)
WINDOW w63 AS (PARTITION BY portfolio_id ORDER BY trade_date
               ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)""")
SECURITY_RISK_STATS = _with("""
SELECT ticker, CAST(count(daily_return) AS INTEGER) AS n_returns,
       CASE WHEN count(daily_return) >= 2 THEN stddev_samp(daily_return) * sqrt(252) END
         AS ann_volatility,
       CAST(regr_count(daily_return, m) AS INTEGER) AS n_pairs,
       CASE WHEN regr_count(daily_return, m) >= 2 AND regr_sxx(daily_return, m) > 0
             AND regr_syy(daily_return, m) > 0 THEN regr_slope(daily_return, m) END AS beta,
       CASE WHEN regr_count(daily_return, m) >= 2 AND regr_sxx(daily_return, m) > 0
             AND regr_syy(daily_return, m) > 0 THEN corr(daily_return, m) END AS correlation
FROM (SELECT s.ticker, s.daily_return, b1.benchmark_close / b0.benchmark_close - 1 AS m
      FROM sdr s LEFT JOIN bench b1 ON b1.trade_date = s.trade_date
      LEFT JOIN bench b0 ON b0.trade_date = s.prev_date
      WHERE s.ticker <> 'SPY')
GROUP BY ticker HAVING count(daily_return) > 0""")
DRAWDOWN_EPISODES = _with("""
SELECT portfolio_id, peak_date, trough_date, recovery_date, depth, n_days FROM (
  SELECT portfolio_id, grp,
         max(CASE WHEN drawdown >= 0 THEN trade_date END) AS peak_date,
         arg_min(CASE WHEN drawdown < 0 THEN trade_date END,
                 CASE WHEN drawdown < 0 THEN (portfolio_value, trade_date) END) AS trough_date,
         min(CASE WHEN drawdown < 0 THEN drawdown END) AS depth,
         CAST(count(CASE WHEN drawdown < 0 THEN 1 END) AS INTEGER) AS n_days,
         lead(max(CASE WHEN drawdown >= 0 THEN trade_date END))
           OVER (PARTITION BY portfolio_id ORDER BY grp) AS recovery_date
  FROM (SELECT *, sum(CASE WHEN drawdown >= 0 THEN 1 ELSE 0 END) OVER (
                    PARTITION BY portfolio_id ORDER BY trade_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM perf)
  GROUP BY portfolio_id, grp) WHERE n_days > 0""")
SNAPSHOT_CHANGES = _with("""
SELECT coalesce(o.portfolio_name, n.portfolio_name) AS portfolio_name,
       coalesce(o.from_date, n.from_date) AS from_date, coalesce(o.to_date, n.to_date) AS to_date,
       coalesce(o.ticker, n.ticker) AS ticker, o.quantity AS old_quantity,
       n.quantity AS new_quantity,
       CASE WHEN o.quantity IS NULL THEN 'added' WHEN n.quantity IS NULL THEN 'removed'
            WHEN isnan(o.quantity) OR isnan(n.quantity) OR o.quantity <> n.quantity THEN 'changed'
            ELSE 'unchanged' END AS change
FROM o FULL JOIN n ON o.portfolio_name = n.portfolio_name AND o.from_date = n.from_date
                  AND o.ticker = n.ticker""",
    ("pairs", """SELECT * FROM (SELECT portfolio_name, as_of_date AS from_date,
                 lead(as_of_date) OVER (PARTITION BY portfolio_name ORDER BY as_of_date) AS to_date
                 FROM (SELECT DISTINCT portfolio_name, as_of_date FROM silver_holdings))
                 WHERE to_date IS NOT NULL"""),
    ("o", """SELECT p.portfolio_name, p.from_date, p.to_date, h.ticker, h.quantity FROM pairs p
             JOIN silver_holdings h ON h.portfolio_name = p.portfolio_name
                                   AND h.as_of_date = p.from_date"""),
    ("n", """SELECT p.portfolio_name, p.from_date, p.to_date, h.ticker, h.quantity FROM pairs p
             JOIN silver_holdings h ON h.portfolio_name = p.portfolio_name
                                   AND h.as_of_date = p.to_date"""))
HOLDING_OVERLAP = _with("""
SELECT c.a AS portfolio_id_a, c.b AS portfolio_id_b, CAST(c.k AS INTEGER) AS n_common,
       CAST(x.n + y.n - c.k AS INTEGER) AS n_union, c.k / (x.n + y.n - c.k) AS jaccard
FROM (SELECT s.portfolio_id AS a, t.portfolio_id AS b, count(*) AS k
      FROM sets s JOIN sets t ON s.ticker = t.ticker AND s.portfolio_id < t.portfolio_id
      GROUP BY 1, 2) c
JOIN sz x ON x.portfolio_id = c.a JOIN sz y ON y.portfolio_id = c.b
WHERE c.k / (x.n + y.n - c.k) >= 0.5""",
    ("sets", """SELECT DISTINCT d.portfolio_id, h.ticker FROM silver_holdings h
                JOIN dim_portfolio d ON d.portfolio_name = h.portfolio_name
                                    AND d.as_of_date = h.as_of_date"""),
    ("sz", "SELECT portfolio_id, count(*) AS n FROM sets GROUP BY 1"))
MISSING_PRICES = _with("""
SELECT s.portfolio_id, s.portfolio_name, s.as_of_date, s.ticker, dd.trade_date,
       s.ticker NOT IN (SELECT ticker FROM dim_security) AS never_priced
FROM snap s JOIN dim_date dd ON dd.trade_date >= s.as_of_date
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.ticker = s.ticker AND f.trade_date = dd.trade_date)""")
BACKFILL_COMPLETENESS = _with("""
SELECT p.run_id, p.ticker, p.request_start, p.request_end,
       CAST((SELECT count(*) FROM dim_date d WHERE d.trade_date BETWEEN p.request_start
             AND p.request_end) AS INTEGER) AS expected_days,
       CAST((SELECT count(*) FROM dim_date d JOIN silver_prices s ON s.trade_date = d.trade_date
             WHERE s.ticker = p.ticker AND d.trade_date BETWEEN p.request_start AND p.request_end)
            AS INTEGER) AS landed_days,
       CAST((SELECT count(*) FROM dim_date d WHERE d.trade_date BETWEEN p.request_start
             AND p.request_end) - (SELECT count(*) FROM dim_date d JOIN silver_prices s
             ON s.trade_date = d.trade_date WHERE s.ticker = p.ticker
             AND d.trade_date BETWEEN p.request_start AND p.request_end) AS INTEGER) AS missing_days
FROM plan p WHERE p.mode = 'backfill'""")
ALIGN_PRICES = _with("""
SELECT t.ticker, d.trade_date, f.adj_close, f.trade_date AS price_date,
       f.trade_date <> d.trade_date AS is_carried
FROM (SELECT ticker, min(trade_date) AS first_date FROM fact GROUP BY ticker) t
JOIN dim_date d ON d.trade_date >= t.first_date
ASOF JOIN fact f ON f.ticker = t.ticker AND f.trade_date <= d.trade_date""")
PERFORMANCE_FULL_HISTORY = BUILD_PERFORMANCE_FACT.replace(
    "JOIN fact f ON f.ticker = s.ticker AND f.trade_date >= s.as_of_date",
    "JOIN fact f ON f.ticker = s.ticker")
RECONCILE_LAYERS = _with("""
SELECT 'prices' AS dataset, 'raw' AS stage, (SELECT count(*) FROM eod_bars) AS row_count
UNION ALL SELECT 'prices', 'rejected', (SELECT count(*) FROM bars_typed) - (SELECT count(*) FROM bars_valid)
UNION ALL SELECT 'prices', 'duplicate', (SELECT count(*) FROM bars_valid) - (SELECT count(*) FROM silver_prices)
UNION ALL SELECT 'prices', 'silver', (SELECT count(*) FROM silver_prices)
UNION ALL SELECT 'prices', 'unusable', (SELECT count(*) FROM silver_prices) - (SELECT count(*) FROM fact)
UNION ALL SELECT 'prices', 'gold', (SELECT count(*) FROM fact)
UNION ALL SELECT 'holdings', 'raw', (SELECT count(*) FROM portfolio_holdings)
UNION ALL SELECT 'holdings', 'rejected', (SELECT count(*) FROM h_clean) - (SELECT count(*) FROM h_valid)
UNION ALL SELECT 'holdings', 'duplicate', (SELECT count(*) FROM h_valid) - (SELECT count(*) FROM silver_holdings)
UNION ALL SELECT 'holdings', 'silver', (SELECT count(*) FROM silver_holdings)
UNION ALL SELECT 'holdings', 'non_finite', (SELECT count(*) FROM silver_holdings WHERE NOT isfinite(quantity))
UNION ALL SELECT 'holdings', 'gold', (SELECT count(*) FROM silver_holdings h JOIN dim_portfolio d
    ON d.portfolio_name = h.portfolio_name AND d.as_of_date = h.as_of_date
    WHERE d.portfolio_id IN (SELECT portfolio_id FROM positions))""")
UPSERT_BRONZE_BARS = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date, ticker
                                 ORDER BY landed_at DESC, "adjClose" DESC, close DESC) AS rn
    FROM bar_corrections) WHERE rn = 1)
SELECT * FROM eod_bars b WHERE NOT EXISTS (
  SELECT 1 FROM latest l WHERE l.trade_date = b.trade_date
                           AND l.ticker IS NOT DISTINCT FROM b.ticker)
UNION ALL SELECT * FROM latest"""

FIELDS = ["date", "open", "high", "low", "close", "volume", "adjOpen", "adjHigh", "adjLow",
          "adjClose", "adjVolume", "divCash", "splitFactor"]
ELEMENTS = ("elems", """
SELECT date AS request_date, ticker, landed_at, CAST(pos AS INTEGER) AS pos,
       json_extract(payload, '$[' || pos || ']') AS elem
FROM (SELECT *, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS pos FROM payload_current
      WHERE json_valid(payload) AND json_type(payload) = 'ARRAY')""")
EXPLODED = ("exploded", f"""
SELECT request_date, ticker, pos, substr(json_extract_string(elem, '$.date'), 1, 10) AS trade_date,
       {", ".join(f"json_extract_string(elem, '$.{f}') AS \"{f}\"" for f in FIELDS)}, landed_at
FROM elems WHERE length(json_extract_string(elem, '$.date')) >= 10""")
EXPLODE_PAYLOAD_BARS = _with("SELECT * FROM exploded", ELEMENTS, EXPLODED)
LAND_PAYLOAD_BARS = _with(f"""
SELECT trade_date, ticker, {", ".join(f'"{f}"' for f in FIELDS)}, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY landed_at DESC, pos DESC)
         AS rn FROM exploded) WHERE rn = 1""", ELEMENTS, EXPLODED)
PAYLOAD_HEALTH = _with("""
SELECT c.date, c.ticker, s.status,
       CASE WHEN s.status IN ('bars', 'empty') THEN CAST(json_array_length(c.payload) AS INTEGER) END
         AS n_bars,
       CASE WHEN s.status = 'bars' THEN CAST((SELECT count(*) FROM elems e
            WHERE e.request_date = c.date AND e.ticker = c.ticker
              AND coalesce(json_type(e.elem, '$.adjClose'), 'NULL') IN ('NULL', 'VARCHAR'))
            AS INTEGER) END AS n_bad_bars,
       CAST(strlen(c.payload) AS BIGINT) AS payload_bytes, CAST(c.landings AS BIGINT) AS landings,
       k.first_landed_at, k.last_landed_at
FROM payload_current c
JOIN (SELECT date, ticker, CASE WHEN NOT json_valid(payload) THEN 'invalid_json'
                                WHEN json_type(payload) <> 'ARRAY' THEN 'not_list'
                                WHEN json_array_length(payload) = 0 THEN 'empty'
                                ELSE 'bars' END AS status FROM payload_current) s
  USING (date, ticker)
JOIN (SELECT date, ticker, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
      FROM eod_payloads GROUP BY date, ticker) k USING (date, ticker)""", ELEMENTS)
EWMA_VOLATILITY = _with("""
SELECT portfolio_id, trade_date, daily_return, sqrt(252 * s) AS ewma_vol_ann FROM rec""",
    ("rk", """SELECT portfolio_id, trade_date, daily_return,
              row_number() OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS k
              FROM perf WHERE daily_return IS NOT NULL"""),
    ("rec", """SELECT portfolio_id, k, trade_date, daily_return, daily_return * daily_return AS s
               FROM rk WHERE k = 1
               UNION ALL
               SELECT rk.portfolio_id, rk.k, rk.trade_date, rk.daily_return,
                      0.94 * rec.s + 0.06 * rk.daily_return * rk.daily_return
               FROM rec JOIN rk ON rk.portfolio_id = rec.portfolio_id AND rk.k = rec.k + 1"""),
    recursive=True)

POSITION_DRIFT = _with("""
SELECT w.portfolio_id, w.security_id, w.ticker, w.trade_date, s.weight AS start_weight, w.weight,
       w.weight - s.weight AS drift
FROM weights w
JOIN (SELECT portfolio_id, min(trade_date) AS d FROM vals GROUP BY portfolio_id) f USING (portfolio_id)
JOIN weights s ON s.portfolio_id = w.portfolio_id AND s.security_id = w.security_id AND s.trade_date = f.d""")
RISK_CONTRIBUTION = _with("""
SELECT c.portfolio_id, c.security_id, c.ticker, CAST(count(*) AS INTEGER) AS n_returns,
  CASE WHEN max(daily_return) > min(daily_return)
       THEN covar_samp(contribution, daily_return) / var_samp(daily_return) END AS risk_share,
  CASE WHEN max(daily_return) > min(daily_return)
       THEN covar_samp(contribution, daily_return) / stddev_samp(daily_return) * sqrt(252) END AS volatility_part
FROM contrib c JOIN perf p ON p.portfolio_id = c.portfolio_id AND p.trade_date = c.trade_date
GROUP BY c.portfolio_id, c.security_id, c.ticker HAVING count(*) >= 2""")
DIVIDEND_INCOME = _with("""
SELECT s.portfolio_id, s.ticker, a.trade_date, s.quantity * product(b.f) AS shares, a.div_cash,
       s.quantity * product(b.f) * a.div_cash AS income
FROM snap s
JOIN bars_kept a ON a.ticker = s.ticker AND a.trade_date > s.as_of_date AND isfinite(a.div_cash) AND a.div_cash > 0
JOIN (SELECT ticker, trade_date,
             CASE WHEN isfinite(split_factor) AND split_factor > 0 THEN split_factor ELSE 1 END AS f
      FROM bars_kept) b
  ON b.ticker = s.ticker AND b.trade_date > s.as_of_date AND b.trade_date <= a.trade_date
GROUP BY s.portfolio_id, s.ticker, a.trade_date, a.div_cash, s.quantity""")
LINKED_PORTFOLIO_PERFORMANCE = _with("""
SELECT portfolio_name, trade_date, as_of_date, portfolio_value, daily_return, g - 1 AS cumulative_return,
       g / max(g) OVER (PARTITION BY portfolio_name ORDER BY trade_date) - 1 AS drawdown
FROM (SELECT *, product(1 + coalesce(daily_return, 0)) OVER (PARTITION BY portfolio_name ORDER BY trade_date) AS g
      FROM linked)""", ("named", """
SELECT d.portfolio_name, d.as_of_date, v.portfolio_id, v.trade_date, v.portfolio_value,
       min(v.trade_date) OVER (PARTITION BY v.portfolio_id) AS first_date
FROM vals v JOIN dim_portfolio d USING (portfolio_id)"""), ("in_force", """
SELECT *, lag(trade_date) OVER w AS p, lag(portfolio_id) OVER w AS s, lag(portfolio_value) OVER w AS was
FROM named n
WHERE as_of_date = (SELECT max(m.as_of_date) FROM named m
                    WHERE m.portfolio_name = n.portfolio_name AND m.first_date <= n.trade_date)
WINDOW w AS (PARTITION BY portfolio_name ORDER BY trade_date)"""), ("linked", """
SELECT i.portfolio_name, i.trade_date, i.as_of_date, i.portfolio_value, v.portfolio_value / i.was - 1 AS daily_return
FROM in_force i LEFT JOIN vals v ON v.portfolio_id = i.s AND v.trade_date = i.trade_date"""))
MONTHLY_STATEMENTS = _with("""
SELECT m.portfolio_id, m.month_start, m.closing_date, m.opening_value, coalesce(sum(i.income), 0) AS dividends,
       m.closing_value, (m.closing_value + coalesce(sum(i.income), 0)) / m.opening_value - 1 AS total_return
FROM statement m
LEFT JOIN income i ON i.portfolio_id = m.portfolio_id AND i.trade_date > m.opening_date AND i.trade_date <= m.closing_date
GROUP BY m.portfolio_id, m.month_start, m.closing_date, m.opening_value, m.closing_value""", ("splits", """
SELECT ticker, trade_date, CASE WHEN isfinite(close) AND close > 0 THEN close END AS close, div_cash,
       CASE WHEN isfinite(split_factor) AND split_factor > 0 THEN split_factor ELSE 1 END AS f
FROM bars_kept"""), ("held", """
SELECT s.portfolio_id, b.trade_date, b.close, b.div_cash, s.as_of_date, s.quantity
         * product(CASE WHEN b.trade_date > s.as_of_date THEN b.f ELSE 1 END)
           OVER (PARTITION BY s.portfolio_id, s.ticker ORDER BY b.trade_date) AS shares
FROM snap s JOIN splits b ON b.ticker = s.ticker AND b.trade_date >= s.as_of_date"""), ("income", """
SELECT portfolio_id, trade_date, shares * div_cash AS income
FROM held WHERE trade_date > as_of_date AND isfinite(div_cash) AND div_cash > 0"""), ("worth", """
SELECT h.portfolio_id, h.trade_date, sum(h.shares * h.close) AS value
FROM held h JOIN snap_size z USING (portfolio_id)
GROUP BY h.portfolio_id, h.trade_date, z.n HAVING count(h.close) = z.n"""), ("statement", """
SELECT portfolio_id, month_start, closing_date, closing_value,
       coalesce(lag(closing_date) OVER w, first_date) AS opening_date,
       coalesce(lag(closing_value) OVER w, first_value) AS opening_value
FROM (SELECT portfolio_id, date_trunc('month', trade_date)::DATE AS month_start, max(trade_date) AS closing_date,
             max_by(value, trade_date) AS closing_value, min(trade_date) AS first_date,
             min_by(value, trade_date) AS first_value
      FROM worth GROUP BY ALL)
WINDOW w AS (PARTITION BY portfolio_id ORDER BY month_start)"""))
# Silver is judged anew at each moment at which a record landed that could change the key.
PRICE_HISTORY_AS_KNOWN = f"""
WITH records AS (
  SELECT false AS corrects, trade_date AS folder, ticker, date, "adjClose", close, landed_at FROM eod_bars
  UNION ALL SELECT true, trade_date, ticker, date, "adjClose", close, landed_at FROM bar_corrections),
typed AS (SELECT *, {_date("substr(date, 1, 10)")} AS day, {_num('"adjClose"')} AS price FROM records),
valid AS (SELECT * FROM typed WHERE ticker IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL),
moments AS (
  SELECT DISTINCT v.ticker, v.day, r.landed_at AS t
  FROM (SELECT DISTINCT ticker, day, folder FROM valid) v JOIN records r USING (ticker, folder)),
silver AS (
  SELECT m.ticker, m.day, m.t, max(v.price) AS price
  FROM moments m LEFT JOIN valid v ON v.ticker = m.ticker AND v.day = m.day AND v.landed_at <= m.t
    AND NOT EXISTS (SELECT 1 FROM bar_corrections c
                    WHERE c.trade_date = v.folder AND c.ticker = v.ticker AND c.landed_at <= m.t
                      AND (NOT v.corrects OR (c.landed_at, coalesce(c."adjClose", ''), coalesce(c.close, ''))
                                           > (v.landed_at, coalesce(v."adjClose", ''), coalesce(v.close, ''))))
  GROUP BY m.ticker, m.day, m.t),
changes AS (
  SELECT * FROM (SELECT *, lag(price) OVER (PARTITION BY ticker, day ORDER BY t) AS was FROM silver)
  WHERE price IS DISTINCT FROM was)
SELECT ticker, day AS trade_date, t AS known_from, known_to, price AS adj_close
FROM (SELECT *, lead(t) OVER (PARTITION BY ticker, day ORDER BY t) AS known_to FROM changes) WHERE price IS NOT NULL"""
FETCH_DAILY_RESPONSES = _with("""
SELECT r.d AS request_date, r.ticker, CASE WHEN l.status = 200 THEN 'landed' ELSE 'failed' END AS outcome,
  CAST(coalesce(l.k, 0) AS INTEGER) AS attempts, l.status,
  CASE WHEN l.status = 200 THEN coalesce(octet_length(l.body), 0) END AS payload_bytes,
  CASE WHEN l.status = 200 THEN sha256(coalesce(l.body, ''::BLOB)) END AS payload_sha256,
  CASE WHEN l.k IS NULL THEN 'no answer' WHEN l.status IS NULL THEN 'no connection'
       WHEN l.status <> 200 THEN 'status ' || l.status || ': ' || left(coalesce(try(decode(l.body)), ''), 500) END AS error
FROM (SELECT DISTINCT request_start AS d, ticker FROM plan WHERE mode = 'daily') r
LEFT JOIN (SELECT date, ticker, max(k) AS k, 
                  max_by(struct_pack(s := status, b := body), k).s AS status,
                  max_by(struct_pack(s := status, b := body), k).b AS body
           FROM turns WHERE final_before = 0 AND refused_before <= 5 AND k <= 9 GROUP BY date, ticker) l
  ON l.date = strftime(r.d, '%Y-%m-%d') AND l.ticker = r.ticker""", ("turns", """
SELECT *, row_number() OVER w AS k,
  coalesce(sum(CASE WHEN status IS NOT NULL AND status NOT IN (429, 500, 502, 503, 504) THEN 1 ELSE 0 END)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS final_before,
  coalesce(sum(CASE WHEN status IS NULL THEN 1 ELSE 0 END)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS refused_before
FROM vendor_answers WINDOW w AS (PARTITION BY date, ticker ORDER BY answer_id)"""))
ADD_PORTFOLIO_SNAPSHOTS = _with("""
SELECT d.portfolio_name, d.as_of_date, p.* EXCLUDE (portfolio_id, date_id)
FROM perf p JOIN dim_portfolio d USING (portfolio_id)""")
# The records that a nightly run leaves current stand in for the backfilled ones.
RUN_NIGHTLY = ADD_PORTFOLIO_SNAPSHOTS.replace("WITH ", f"""WITH
arrived AS (SELECT * FROM eod_bars UNION ALL BY NAME SELECT * FROM ({LAND_PAYLOAD_BARS})),
current_bars AS ({UPSERT_BRONZE_BARS.replace("eod_bars", "arrived")}),
""", 1).replace("AS split_factor\nFROM eod_bars", "AS split_factor\nFROM current_bars")
FETCH_BACKFILL_BARS = _with("""
SELECT r.run_id, r.ticker, r.request_start, r.request_end, CASE WHEN a.ok THEN 'landed' ELSE 'failed' END AS outcome,
  CAST(a.attempts AS INTEGER) AS attempts, CASE WHEN a.ok THEN 200 ELSE a.status END AS last_status,
  CAST(CASE WHEN a.ok THEN (SELECT count(DISTINCT b.trade_date) FROM eod_bars b
     WHERE b.ticker = r.ticker AND length(b.trade_date) = 10 AND b.trade_date >= strftime(r.request_start, '%Y-%m-%d')
       AND b.trade_date <= strftime(r.request_end, '%Y-%m-%d')) ELSE 0 END AS INTEGER) AS bars,
  CASE WHEN a.ok THEN NULL WHEN a.status IS NULL THEN 'no connection'
       ELSE 'status ' || a.status || ': ' || left(coalesce(try(decode(a.body)), ''), 500) END AS error
FROM (SELECT * FROM plan WHERE mode = 'backfill') r JOIN answered a USING (run_id, ticker)""", ("turns", """
SELECT *, row_number() OVER (PARTITION BY date, ticker ORDER BY answer_id) AS k FROM vendor_answers"""), ("answered", """
SELECT p.run_id, p.ticker, coalesce(min(t.k) FILTER (t.status = 200), least(count(t.k) + 1, 5)) AS attempts,
       coalesce(min(t.k) FILTER (t.status = 200), count(t.k) + 1) <= 5
         AND (count(t.k) < 5 OR count(*) FILTER (t.status = 200) > 0) AS ok,
       max(t.status) FILTER (t.k = 5) AS status, max(t.body) FILTER (t.k = 5) AS body
FROM plan p LEFT JOIN turns t ON t.ticker = p.ticker AND t.date = strftime(p.request_end, '%Y-%m-%d') AND t.k <= 5
WHERE p.mode = 'backfill' GROUP BY p.run_id, p.ticker"""))
EXPORT_TO_WAREHOUSE = _with("""
SELECT table_name, count(*) AS gold_rows, count(*) FILTER (NOT out) AS exported_rows, count(*) FILTER (out) AS excluded_rows
FROM (SELECT 'fact_market_price_daily' AS table_name, strlen(ticker) > 20 AS out FROM fact
      UNION ALL SELECT 'dim_security', strlen(ticker) > 20 FROM dim_security
      UNION ALL SELECT 'dim_date', false FROM dim_date
      UNION ALL SELECT 'dim_portfolio', portfolio_id IN (FROM refused) FROM dim_portfolio
      UNION ALL SELECT 'fact_portfolio_position_daily', portfolio_id IN (FROM refused) FROM positions
      UNION ALL SELECT 'fact_portfolio_performance_daily', portfolio_id IN (FROM refused) FROM perf)
GROUP BY table_name""", ("refused", """
SELECT portfolio_id FROM dim_portfolio WHERE strlen(portfolio_name) > 100
UNION SELECT p.portfolio_id FROM positions p JOIN dim_security s USING (security_id) WHERE strlen(s.ticker) > 20"""))

ORACLES = {
    "build_silver_prices": BUILD_SILVER_PRICES,
    "build_silver_holdings": BUILD_SILVER_HOLDINGS,
    "silver_portfolio_ids": SILVER_PORTFOLIO_IDS,
    "build_market_price_fact": BUILD_MARKET_PRICE_FACT,
    "build_dim_security": BUILD_DIM_SECURITY,
    "build_dim_date": BUILD_DIM_DATE,
    "build_dim_portfolio": BUILD_DIM_PORTFOLIO,
    "dimension_counts": DIMENSION_COUNTS,
    "build_position_fact": BUILD_POSITION_FACT,
    "build_performance_fact": BUILD_PERFORMANCE_FACT,
    "run_backfill": BUILD_PERFORMANCE_FACT,
    "portfolio_value_daily": PORTFOLIO_VALUE_DAILY,
    "benchmark_returns": BENCHMARK_RETURNS,
    "security_daily_returns": SECURITY_DAILY_RETURNS,
    "position_weights": POSITION_WEIGHTS,
    "return_contribution": RETURN_CONTRIBUTION,
    "sector_exposure": SECTOR_EXPOSURE,
    "sector_performance": SECTOR_PERFORMANCE,
    "monthly_performance": MONTHLY_PERFORMANCE,
    "annual_performance": ANNUAL_PERFORMANCE,
    "top_contributors_monthly": TOP_CONTRIBUTORS_MONTHLY,
    "concentration_daily": CONCENTRATION_DAILY,
    "enrich_securities": ENRICH_SECURITIES,
    "price_coverage": PRICE_COVERAGE,
    "prices_on_date": PRICES_ON_DATE,
    "latest_prices": LATEST_PRICES,
    "normalize_tickers": NORMALIZE_TICKERS,
    "plan_requests": PLAN_REQUESTS,
    "ingest_counts": INGEST_COUNTS,
    "audit_gaps": AUDIT_GAPS,
    "late_payloads": LATE_PAYLOADS,
    "current_raw_payloads": CURRENT_RAW_PAYLOADS,
    "request_audit": REQUEST_AUDIT,
    "missing_sectors": MISSING_SECTORS,
    "ohlc_inconsistencies": OHLC_INCONSISTENCIES,
    "stale_prices": STALE_PRICES,
    "price_gaps": PRICE_GAPS,
    "price_jump_outliers": PRICE_JUMP_OUTLIERS,
    "adjustment_basis_conflicts": ADJUSTMENT_BASIS_CONFLICTS,
    "corporate_actions": CORPORATE_ACTIONS,
    "worst_days": WORST_DAYS,
    "historical_var": HISTORICAL_VAR,
    "portfolio_risk_summary": PORTFOLIO_RISK_SUMMARY,
    "benchmark_relative_performance": BENCHMARK_RELATIVE_PERFORMANCE,
    "security_risk_stats": SECURITY_RISK_STATS,
    "drawdown_episodes": DRAWDOWN_EPISODES,
    "snapshot_changes": SNAPSHOT_CHANGES,
    "holding_overlap": HOLDING_OVERLAP,
    "missing_prices": MISSING_PRICES,
    "backfill_completeness": BACKFILL_COMPLETENESS,
    "align_prices": ALIGN_PRICES,
    "performance_full_history": PERFORMANCE_FULL_HISTORY,
    "reconcile_layers": RECONCILE_LAYERS,
    "upsert_bronze_bars": UPSERT_BRONZE_BARS,
    "explode_payload_bars": EXPLODE_PAYLOAD_BARS,
    "land_payload_bars": LAND_PAYLOAD_BARS,
    "payload_health": PAYLOAD_HEALTH,
    "ewma_volatility": EWMA_VOLATILITY,
    "position_drift": POSITION_DRIFT,
    "risk_contribution": RISK_CONTRIBUTION,
    "dividend_income": DIVIDEND_INCOME,
    "linked_portfolio_performance": LINKED_PORTFOLIO_PERFORMANCE,
    "monthly_statements": MONTHLY_STATEMENTS,
    "price_history_as_known": PRICE_HISTORY_AS_KNOWN,
    "fetch_backfill_bars": FETCH_BACKFILL_BARS,
    "export_to_warehouse": EXPORT_TO_WAREHOUSE,
    "run_nightly": RUN_NIGHTLY,
    "fetch_daily_responses": FETCH_DAILY_RESPONSES,
    "add_portfolio_snapshots": ADD_PORTFOLIO_SNAPSHOTS,
}
