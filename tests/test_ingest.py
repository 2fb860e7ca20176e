import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio.operators import ingest
from folio.plans import jobs


def _runs(spark, rows):
    return spark.createDataFrame(rows, "run_id long, mode string, tickers string, "
                                       "start_date string, end_date string")


def test_plan_requests_rules(spark):
    runs = _runs(spark, [
        (1, "daily", " aaa ,BBB,,aaa", "2024-01-12", "2024-01-15"),   # Friday to Monday
        (2, "backfill", "aaa, spy ", "2024-01-12", "2024-01-15"),
        (3, "backfill", "AAA", "2024-01-12", "2024-01-15"),           # no benchmark
        (4, "daily", " , ", "2024-01-12", "2024-01-15"),              # no tickers
        (5, "daily", "AAA", "2024-01-15", "2024-01-12"),              # end before start
        (6, "daily", "AAA", "2024-02-30", "2024-03-01"),              # bad date
    ])
    plan = ingest.plan_requests(runs)
    by_run = {}
    for r in plan.collect():
        by_run.setdefault(r.run_id, []).append(r)
    assert len(by_run[1]) == 8 and len(by_run[2]) == 2
    assert set(by_run) == {1, 2}
    assert {r.ticker for r in by_run[2]} == {"AAA", "SPY"}
    reasons = {r.run_id: r.reason for r in ingest.rejected_runs(runs).collect()}
    assert reasons == {3: "no_benchmark", 4: "no_tickers", 5: "end_before_start", 6: "bad_date"}
    n = {(r.run_id, r.ticker): r.n_mentions for r in ingest.normalize_tickers(runs).collect()}
    assert n[(1, "AAA")] == 2 and (4, "") not in n


def test_fetch_retries_and_reports_failures(spark):
    day = dt.date(2024, 1, 10)
    # A vendor made up for the test: the statuses it answers with, one after another.
    script = {"AAA": [200], "SLOW": [503, None, 429, 200], "GONE": [404, 200], "DOWN": [None] * 20, "BUSY": [500] * 20,
              "MUTE": [], "STOP": [503]}

    def ask(request, attempt):
        statuses = script[request["ticker"]]
        return (statuses[attempt], b"\xe9t\xe9" if statuses[attempt] else None) if attempt < len(statuses) else None

    req = spark.createDataFrame([(day, t) for t in script], "request_date date, ticker string")
    out = {r.ticker: r for r in ingest.fetch_responses(req, ask, sleep=lambda s: None).collect()}
    assert {t: (r.outcome, r.attempts, r.status) for t, r in out.items()} == {
        "AAA": ("landed", 1, 200), "SLOW": ("landed", 4, 200), "GONE": ("failed", 1, 404), "DOWN": ("failed", 6, None),
        "BUSY": ("failed", 9, 500), "MUTE": ("failed", 0, None), "STOP": ("failed", 1, 503)}
    assert bytes(out["AAA"].body) == b"\xe9t\xe9" and out["AAA"].error is None
    assert "404" in out["GONE"].error and out["GONE"].body is None


def test_payload_health_and_explode(spark):
    ts = dt.datetime(2024, 11, 2, 1, 0)
    # Response bodies made up for the test, including broken ones.
    rows = [
        ("2024-11-01", "AAA", '[{"date":"2024-11-01T00:00:00.000Z","close":12.5,'
                              '"adjClose":"n/a","volume":100,"extra":1}]', ts),
        ("2024-11-01", "BBB", '[]', ts),
        ("2024-11-01", "CCC", '[{"date":"2024-11-01T00:00:00.000Z","clo', ts),
        ("2024-11-01", "DDD", '{"detail":"Error: ticker not found"}', ts),
        ("2024-11-01", "EEE", '[{"date":"2024","close":1}, {"date":"2024-11-01T00:00:00.000Z",'
                              '"close":2,"adjClose":2}]', ts),
        ("2024-11-01", "EEE", '[]', ts - dt.timedelta(days=1)),
    ]
    p = spark.createDataFrame(rows, "date string, ticker string, payload string, "
                                    "landed_at timestamp")
    h = {r.ticker: r for r in ingest.payload_health(p).collect()}
    assert h["AAA"].status == "bars" and h["AAA"].n_bad_bars == 1
    assert h["BBB"].status == "empty" and h["BBB"].n_bars == 0
    assert h["CCC"].status == "invalid_json" and h["CCC"].n_bars is None
    assert h["DDD"].status == "not_list"
    assert h["EEE"].landings == 2 and h["EEE"].n_bars == 2
    e = {(r.ticker, r.pos): r for r in ingest.explode_payload_bars(p).collect()}
    assert set(e) == {("AAA", 0), ("EEE", 1)}
    assert e[("AAA", 0)].close == "12.5" and e[("AAA", 0)].adjClose == "n/a"
    assert e[("AAA", 0)].volume == "100" and e[("AAA", 0)].trade_date == "2024-11-01"


def test_request_audit_and_late_payloads(spark):
    rows = [("2024-11-01", "AAA", "[]", dt.datetime(2024, 11, 1, 23, 0, 5, 900000)),
            ("2024-11-01", "AAA", "[]", dt.datetime(2024, 11, 5, 1, 0)),
            ("2024-11-01", "BBB", "[]", dt.datetime(2024, 11, 4, 1, 0))]
    p = spark.createDataFrame(rows, "date string, ticker string, payload string, "
                                    "landed_at timestamp")
    a = {r.ticker: r for r in ingest.request_audit(p).collect()}
    assert a["AAA"].landings == 2 and a["AAA"].ingested_at_utc == "2024-11-05T01:00:00Z"
    assert a["AAA"].payload_bytes == 2 and a["AAA"].endpoint.endswith("/aaa/prices")
    late = {r.ticker: r.days_late for r in ingest.late_payloads(p).collect()}
    assert late == {"BBB": 2}


def test_rejected_runs_are_reported_and_stop_a_run_without_requests(spark):
    runs = _runs(spark, [(1, "daily", "AAA", "2024-01-12", "2024-01-12"),
                         (2, "daily", "AAA", "2024-02-30", "2024-03-01")])
    wh = jobs.fresh_warehouse(spark, "test-plan")
    assert [r.run_id for r in jobs.plan_requests(runs, wh).collect()] == [1]
    assert [(r.run_id, r.reason) for r in spark.read.parquet(wh.rejected_runs).collect()] == [(2, "bad_date")]
    with pytest.raises(ValueError):
        jobs.plan_requests(runs.where("run_id = 2"), wh)


def test_bodies_without_a_list_are_reported_beside_the_bars(spark):
    at = dt.datetime(2024, 1, 11)
    # Bodies made up for the test, two of them deliberately broken.
    p = spark.createDataFrame([("2024-01-10", "AAA", '[{"date":"2024-01-10T00:00:00Z","close":1}]', at),
                               ("2024-01-10", "BBB", '{"detail":"no such symbol"}', at),
                               ("2024-01-10", "CCC", "<html>", at)],
                              "date string, ticker string, payload string, landed_at timestamp")
    wh = jobs.fresh_warehouse(spark, "test-bodies")
    assert [r.ticker for r in jobs.explode_payload_bars(p, wh).collect()] == ["AAA"]
    bad = {r.ticker: r.status for r in spark.read.parquet(wh.quarantine("payloads")).collect()}
    assert bad == {"BBB": "not_list", "CCC": "invalid_json"}


def test_requests_are_fetched_by_several_tasks(spark):
    requests = spark.range(200).select(F.lit(dt.date(2024, 1, 8)).alias("request_date"), F.col("id").cast("string").alias("ticker"))
    fetched = ingest.fetch_responses(requests.coalesce(1), lambda request, attempt: (200, b"[]"))
    assert fetched.where("outcome = 'landed'").select("ticker").distinct().count() == 200
    assert fetched.select(F.spark_partition_id()).distinct().count() > 10
