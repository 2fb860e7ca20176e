"""Ingest: from requested runs to landed raw responses and bar records.

Runs are planned into request rows, fetched in parallel on executors through a
caller-supplied fetcher, landed byte for byte under (date, ticker) with an
audit record (daily layout), or exploded into one bar record per (trade_date,
ticker) (backfill layout). Reports on the landed responses live here too.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from folio import schemas
from folio.functions import iso_date, utc_date, utc_iso_seconds

BENCHMARK = "SPY"
DEFAULT_AUDIT_SOURCE = "eod_vendor"
# Where a daily request for a ticker is addressed; {ticker} is lower case.
ENDPOINT_TEMPLATE = "https://eod.example.invalid/daily/{ticker}/prices"
RUN_MODES = ("daily", "backfill")
BAR_TEXT_FIELDS = schemas.BAR_FIELDS


# -- Runs to requests ---------------------------------------------------------

def normalize_tickers(runs: DataFrame) -> DataFrame:
    """Clean distinct upper-case symbols per run, with how often each was typed."""
    items = runs.select("run_id", F.explode(F.split("tickers", ",")).alias("_item"))
    return (items.select("run_id", F.upper(F.trim("_item")).alias("ticker"))
            .where(F.col("ticker") != "")
            .groupBy("run_id", "ticker").agg(F.count("*").cast("int").alias("n_mentions")))


def _run_checks(runs: DataFrame) -> DataFrame:
    syms = (normalize_tickers(runs).groupBy("run_id")
            .agg(F.count("*").alias("_n_tickers"),
                 F.max(F.col("ticker") == BENCHMARK).alias("_has_benchmark")))
    start, end = iso_date(F.col("start_date")), iso_date(F.col("end_date"))
    reason = (F.when(start.isNull() | end.isNull(), F.lit("bad_date"))
              .when(end < start, F.lit("end_before_start"))
              .when(F.coalesce(F.col("_n_tickers"), F.lit(0)) == 0, F.lit("no_tickers"))
              .when(~F.col("mode").isin(*RUN_MODES), F.lit("unknown_mode"))
              .when((F.col("mode") == "backfill") & ~F.coalesce("_has_benchmark", F.lit(False)),
                    F.lit("no_benchmark")))
    return runs.join(syms, "run_id", "left").select(
        "run_id", "mode", "tickers", "start_date", "end_date",
        start.alias("_start"), end.alias("_end"), reason.alias("reason"))


def rejected_runs(runs: DataFrame) -> DataFrame:
    """Requested runs that give no requests, with the reason."""
    return (_run_checks(runs).where(F.col("reason").isNotNull())
            .select("run_id", "mode", "tickers", "start_date", "end_date", "reason"))


def plan_requests(runs: DataFrame) -> DataFrame:
    """Request rows per accepted run: daily runs a row per ticker and calendar day
    (weekends included), backfill runs a row per ticker for the whole range."""
    ok = _run_checks(runs).where(F.col("reason").isNull())
    per_ticker = ok.join(normalize_tickers(runs).select("run_id", "ticker"), "run_id")
    daily = (per_ticker.where(F.col("mode") == "daily")
             .select("run_id", "mode", "ticker",
                     F.explode(F.sequence("_start", "_end")).alias("request_start"))
             .withColumn("request_end", F.col("request_start")))
    backfill = (per_ticker.where(F.col("mode") == "backfill")
                .select("run_id", "mode", "ticker", F.col("_start").alias("request_start"),
                        F.col("_end").alias("request_end")))
    return daily.unionByName(backfill)


def require_requests(plan: DataFrame, runs: DataFrame) -> None:
    """Fail when every requested run was rejected."""
    if plan.limit(1).count() == 0 and runs.limit(1).count() > 0:
        raise ValueError("every requested ingest run was rejected; see rejected_runs()")


# -- Fetching -----------------------------------------------------------------

TRANSIENT = (429, 500, 502, 503, 504)
ERROR_CHARS = 500
FETCH_SCHEMA = "outcome string, attempts int, status bigint, body binary, error string"

# A vendor's answer: HTTP status (None: no connection) and the bytes received.
Answer = tuple[int | None, bytes | None]


def fetch_responses(requests: DataFrame, ask: Callable[[dict, int], Answer | None], retries: int = 8,
                    connection_retries: int = 5, backoff_s: float = 1.0,
                    sleep: Callable[[float], None] = time.sleep, tasks: int = 64,
                    key: Sequence[str] = ("request_date", "ticker"), retry_all: bool = False) -> DataFrame:
    """Fetch each request, named by its columns ``key``, on executors; one row each.

    ``ask(request, attempt)`` gets the request's columns and the attempt's number
    from 0, and returns the answer, or None when there is none to be had.
    Transient statuses and failed connections are retried with exponential
    backoff, at most ``retries`` times, of which ``connection_retries`` after
    failed connections; with ``retry_all`` every other status is. A request that fails has ``outcome`` 'failed' and an
    ``error``, and does not stop the others. Requests are dealt out to ``tasks``
    tasks, which wait side by side. Land the result before reusing it: a retried
    task fetches again.
    """
    schema = StructType([requests.schema[name] for name in key] + StructType.fromDDL(FETCH_SCHEMA).fields)
    types = to_arrow_schema(schema)

    def fetch(request: dict) -> dict:
        result = {name: request[name] for name in key} | {"outcome": "failed", "attempts": 0, "status": None,
                                                          "body": None, "error": "no answer"}
        refused = 0
        for attempt in range(retries + 1):
            answer = ask(request, attempt)
            if answer is None:
                break
            status, body = answer
            result |= {"attempts": attempt + 1, "status": status}
            if status == 200:
                return result | {"outcome": "landed", "body": body or b"", "error": None}
            text = (body or b"").decode("utf-8", "replace")[:ERROR_CHARS]
            result["error"] = f"status {status}: {text}" if status is not None else "no connection"
            refused += status is None
            final = status is not None and status not in TRANSIENT and not retry_all
            if final or refused > connection_retries:
                break
            if attempt < retries:
                sleep(backoff_s * 2 ** attempt)
        return result

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([fetch(r) for r in batch.to_pylist()], schema=types)

    return requests.repartition(tasks, *key).mapInArrow(run, schema)


def with_recorded_answers(requests: DataFrame, answers: DataFrame, most: int = 9) -> DataFrame:
    """Add to each request the first ``most`` answers recorded for its date and ticker, in order."""
    turn = F.row_number().over(Window.partitionBy("date", "ticker").orderBy("answer_id"))
    taken = (answers.withColumn("_turn", turn).where(F.col("_turn") <= most).groupBy("date", "ticker")
             .agg(F.array_sort(F.collect_list(F.struct("_turn", "status", "body"))).alias("answers")))
    return (requests.withColumn("date", F.date_format("request_date", "yyyy-MM-dd"))
            .join(taken, ["date", "ticker"], "left").drop("date"))


def recorded_answer(request: dict, attempt: int) -> Answer | None:
    """Answers from the record that :func:`with_recorded_answers` added, for :func:`fetch_responses`."""
    answers = request["answers"] or []
    return (answers[attempt]["status"], answers[attempt]["body"]) if attempt < len(answers) else None


def recorded_range_answer(request: dict, attempt: int) -> Answer:
    """Answers from the record while it lasts, then with the request's ``payload``."""
    answers = request["answers"] or []
    status, body = (answers[attempt]["status"], answers[attempt]["body"]) if attempt < len(answers) else (200, None)
    return status, request["payload"].encode() if status == 200 else body


def with_archived_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Add to each range request the ``payload`` that an archive of landed records answers:
    the latest record of each trade date in the range, as a JSON list.

    The records of a ticker are gathered once, at most one for each trade date,
    whatever number of requests asks for them.
    """
    fields = ["trade_date", *BAR_TEXT_FIELDS]
    latest = (bars.where(F.length("trade_date") == 10).groupBy("ticker", "trade_date")
              .agg(F.max(F.struct("landed_at", *BAR_TEXT_FIELDS)).alias("_b")).select("ticker", "trade_date", "_b.*"))
    archive = latest.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_bars"))
    lo, hi = (F.date_format(c, "yyyy-MM-dd") for c in ("request_start", "request_end"))
    sent = F.filter("_bars", lambda b: (b.trade_date >= lo) & (b.trade_date <= hi))
    return (requests.join(archive, "ticker", "left")
            .withColumn("payload", F.coalesce(F.to_json(sent), F.lit("[]"))).drop("_bars"))


def replay_responses(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Answer daily requests from previously landed responses (a re-landing from the
    archive). A request with no archived body becomes an error row."""
    cur = current_raw_payloads(payloads).select(
        F.col("date").alias("_d"), F.col("ticker").alias("_t"), "payload")
    joined = requests.join(cur, (F.date_format("request_start", "yyyy-MM-dd") == F.col("_d"))
                           & (F.col("ticker") == F.col("_t")), "left")
    return joined.select(
        "run_id", "mode", "ticker", "request_start", "request_end", "payload",
        F.when(F.col("payload").isNotNull(), "ok").otherwise("error").alias("status"),
        F.when(F.col("payload").isNull(), "no archived response").alias("error"),
        F.lit(1).alias("attempts"))


# -- Daily layout: raw bodies and audit records -------------------------------

def current_landing(payloads: DataFrame) -> DataFrame:
    """Per (date, ticker): the latest landing (ties by greatest payload) and counts."""
    return (payloads.groupBy("date", "ticker")
            .agg(F.max(F.struct("landed_at", "payload")).alias("_cur"),
                 F.count("*").alias("landings"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"))
            .select("date", "ticker", F.col("_cur.payload").alias("payload"),
                    F.col("_cur.landed_at").alias("landed_at"), "landings",
                    "first_landed_at", "last_landed_at"))


def current_raw_payloads(payloads: DataFrame) -> DataFrame:
    """One current body per (date, ticker), kept byte for byte."""
    return current_landing(payloads).select("date", "ticker", "payload", "landed_at", "landings")


def responses_to_payloads(responses: DataFrame, landed_at=None) -> DataFrame:
    """Successful daily responses as raw payload rows keyed by (date, ticker)."""
    ts = F.current_timestamp() if landed_at is None else F.lit(landed_at).cast("timestamp")
    return (responses.where(F.col("status") == "ok")
            .select(F.date_format("request_start", "yyyy-MM-dd").alias("date"), "ticker",
                    "payload", ts.alias("landed_at")))


def request_audit(payloads: DataFrame, source: str = DEFAULT_AUDIT_SOURCE,
                  endpoint_template: str = ENDPOINT_TEMPLATE) -> DataFrame:
    """One traceability record per landed request key, judged on its current landing."""
    cur = current_landing(payloads)
    prefix, suffix = endpoint_template.split("{ticker}")
    return cur.select(
        F.lit(source).alias("source"),
        F.concat(F.lit(prefix), F.lower("ticker"), F.lit(suffix)).alias("endpoint"),
        "ticker", F.col("date").alias("partition_date"),
        F.col("date").alias("requested_startDate"), F.col("date").alias("requested_endDate"),
        utc_iso_seconds("landed_at").alias("ingested_at_utc"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.col("landings").cast("bigint"))


# -- From bodies to bar records -----------------------------------------------

def explode_payload_bars(payloads: DataFrame) -> DataFrame:
    """A row per bar of each current response, tagged with the requested ticker.

    Bodies that are not a JSON array of objects give no rows (see
    :func:`payload_health`); elements with a date shorter than 10 characters
    are skipped. Fields are kept as text.
    """
    cur = current_landing(payloads)
    parsed = cur.select("date", "ticker", "landed_at",
                        F.from_json("payload", schemas.PAYLOAD_BAR,
                                    {"mode": "PERMISSIVE"}).alias("_bars"),
                        F.json_array_length("payload").alias("_len"))
    rows = parsed.where(F.col("_len").isNotNull()).select(
        "date", "ticker", "landed_at", F.posexplode("_bars").alias("pos", "_bar"))
    return (rows.where(F.length("_bar.date") >= 10)
            .select(F.col("date").alias("request_date"), "ticker",
                    F.col("pos").cast("int"), F.substring("_bar.date", 1, 10).alias("trade_date"),
                    *[F.col(f"_bar.{f}").alias(f) for f in BAR_TEXT_FIELDS], "landed_at"))


def land_payload_bars(exploded: DataFrame) -> DataFrame:
    """One bar record per (trade_date, ticker): latest landing, then highest position."""
    fields = ["trade_date", "ticker", *BAR_TEXT_FIELDS, "landed_at"]
    best = (exploded.groupBy("trade_date", "ticker")
            .agg(F.max(F.struct("landed_at", "pos", *[F.col(f) for f in BAR_TEXT_FIELDS]))
                 .alias("_b")))
    return best.select("trade_date", "ticker",
                       *[F.col(f"_b.{f}").alias(f) for f in BAR_TEXT_FIELDS],
                       F.col("_b.landed_at").alias("landed_at")).select(*fields)


def payload_health(payloads: DataFrame) -> DataFrame:
    """Classify each current response: bars, empty, invalid_json or not_list."""
    cur = current_landing(payloads)
    v = F.try_parse_json("payload")
    kind = F.schema_of_variant(F.col("_v"))
    elems = F.try_variant_get(F.col("_v"), "$", "array<variant>")

    def bad(e):
        a = F.try_variant_get(e, "$.adjClose", "variant")
        return a.isNull() | F.is_variant_null(a) | (F.schema_of_variant(a) == "STRING")

    status = (F.when(F.col("_v").isNull(), "invalid_json")
              .when(~kind.startswith("ARRAY"), "not_list")
              .when(F.size(elems) == 0, "empty").otherwise("bars"))
    return cur.withColumn("_v", v).select(
        "date", "ticker", status.alias("status"),
        F.when(status.isin("bars", "empty"), F.size(elems)).cast("int").alias("n_bars"),
        F.when(status == "bars", F.size(F.filter(elems, bad))).cast("int").alias("n_bad_bars"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.col("landings").cast("bigint"), "first_landed_at", "last_landed_at")


def audit_gaps(payloads: DataFrame, meta: DataFrame) -> DataFrame:
    """Request keys with a body but no audit record, or an audit record but no body."""
    p = payloads.select("date", "ticker").distinct().withColumn("_p", F.lit(True))
    m = (meta.select(F.col("partition_date").alias("date"), "ticker").distinct()
         .withColumn("_m", F.lit(True)))
    both = p.join(m, ["date", "ticker"], "full")
    return (both.where(F.col("_p").isNull() | F.col("_m").isNull())
            .select("date", "ticker",
                    F.when(F.col("_m").isNull(), "audit").otherwise("payload").alias("missing")))


def late_payloads(payloads: DataFrame) -> DataFrame:
    """Keys first landed more than one UTC calendar day after their requested date."""
    first = (payloads.groupBy("date", "ticker").agg(F.min("landed_at").alias("first_landed_at"))
             .withColumn("_d", iso_date(F.col("date"))).where(F.col("_d").isNotNull()))
    lag_days = F.datediff(utc_date("first_landed_at"), F.col("_d"))
    return (first.where(lag_days > 1)
            .select(F.col("_d").alias("date"), "ticker", "first_landed_at",
                    (lag_days - 1).cast("int").alias("days_late")))


# -- Backfill layout ----------------------------------------------------------

def ingest_counts(bars: DataFrame) -> DataFrame:
    """Landed bar records per ticker as stored, plus one total row."""
    return (bars.rollup("ticker")
            .agg(F.count("*").alias("records"),
                 F.count_distinct("trade_date").alias("distinct_dates"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"),
                 F.grouping("ticker").alias("_g"))
            .select("ticker", (F.col("_g") == 1).alias("is_total"), "records", "distinct_dates",
                    "first_landed_at", "last_landed_at"))


def explode_backfill_responses(responses: DataFrame) -> DataFrame:
    """Bars of backfill responses (JSON arrays), tagged with the requested ticker.

    Partition date is the first 10 characters of the bar's date; shorter dates
    are skipped. Bodies that are not arrays give no rows.
    """
    ok = responses.where(F.col("status") == "ok")
    parsed = ok.select("ticker", F.from_json("payload", schemas.PAYLOAD_BAR).alias("_bars"),
                       F.json_array_length("payload").alias("_len"),
                       F.col("landed_at") if "landed_at" in responses.columns
                       else F.current_timestamp().alias("landed_at"))
    rows = parsed.where(F.col("_len").isNotNull()).select(
        "ticker", "landed_at", F.posexplode("_bars").alias("pos", "_bar"))
    return (rows.where(F.length("_bar.date") >= 10)
            .select(F.substring("_bar.date", 1, 10).alias("trade_date"), "ticker", "pos",
                    *[F.col(f"_bar.{f}").alias(f) for f in BAR_TEXT_FIELDS], "landed_at"))


def bars_to_responses(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Answer backfill requests from an archive of landed bar records: each request
    gets the archive's current bar per date in its range, as one JSON body."""
    cur = (bars.groupBy("trade_date", "ticker")
           .agg(F.max(F.struct("landed_at", *[F.col(f) for f in BAR_TEXT_FIELDS])).alias("_b"))
           .select("trade_date", "ticker", "_b.*"))
    d = iso_date(F.substring("date", 1, 10))
    hits = requests.join(cur.withColumn("_d", d),
                         (requests.ticker == cur.ticker) & (F.col("_d") >= F.col("request_start"))
                         & (F.col("_d") <= F.col("request_end")), "left")
    bodies = (hits.groupBy("run_id", "mode", requests.ticker, "request_start", "request_end")
              .agg(F.sort_array(F.collect_list(F.when(F.col("date").isNotNull(),
                                                      F.struct("date", *[F.col(f) for f in BAR_TEXT_FIELDS[1:]]))))
                   .alias("_bars"),
                   F.max("landed_at").alias("landed_at")))
    return bodies.select("run_id", "mode", "ticker", "request_start", "request_end",
                         F.to_json("_bars").alias("payload"), F.lit("ok").alias("status"),
                         F.lit(None).cast("string").alias("error"), F.lit(1).alias("attempts"),
                         "landed_at")
