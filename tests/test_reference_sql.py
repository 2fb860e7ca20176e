"""Each named report against its DuckDB reference SQL, on clean and dirty tables."""

import pytest

from folio.plans import reference_sql, reports, runs
from tests.compare import diff_rows, duck, rows_of_duck, rows_of_spark

# Reports computed in memory; the writing jobs are covered in test_pipeline.
REPORTS = [n for n in reference_sql.ORACLES if hasattr(reports, n)]
JOBS = ["build_silver_holdings", "upsert_bronze_bars", "plan_requests", "explode_payload_bars",
        "fetch_daily_responses", "fetch_backfill_bars", "add_portfolio_snapshots", "export_to_warehouse", "run_nightly"]


@pytest.fixture(scope="module")
def cons(sf_small, odd):
    return {sf_small: duck(sf_small), odd: duck(odd)}


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
@pytest.mark.parametrize("name", REPORTS + JOBS)
def test_matches_reference_sql(spark, cons, request, folder, name):
    root = request.getfixturevalue(folder)
    fn = getattr(reports, name, None) or getattr(runs, name)
    df = fn(spark, root)
    got = rows_of_spark(df)
    want = rows_of_duck(cons[root], reference_sql.ORACLES[name], df.columns)
    assert diff_rows(got, want) is None, diff_rows(got, want)
