"""Set-similarity joins against a brute-force all-pairs computation on small sets."""

import itertools
import random

import pytest

from folio.operators import holdings


def _sets(spark, seed=3, n=60):
    rnd = random.Random(seed)
    universe = [f"T{i:03d}" for i in range(40)]
    popular = universe[:5]
    sets = {}
    for i in range(n):
        k = rnd.randint(2, 12)
        s = set(rnd.sample(universe, k)) | set(rnd.sample(popular, 2))
        sets[i + 1] = s
    sets[n + 1] = set(sets[1])          # exact copies of one set
    sets[n + 2] = set(sets[1])
    sets[n + 3] = set(list(sets[2])[:-1]) | {"T039"}
    rows = [(f"P{i:03d}", "2024-01-10", t, 1.0) for i, s in sets.items() for t in s]
    h = spark.createDataFrame(rows, "portfolio_name string, as_of_date string, ticker string, "
                                    "quantity double").selectExpr(
        "portfolio_name", "to_date(as_of_date) as as_of_date", "ticker", "quantity")
    dims = spark.createDataFrame([(i, f"P{i:03d}") for i in sets],
                                 "portfolio_id int, portfolio_name string").selectExpr(
        "portfolio_id", "portfolio_name", "to_date('2024-01-10') as as_of_date")
    return sets, h, dims


def _exact(sets, t):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= t:
            out[(a, b)] = j
    return out


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_exact_overlap_matches_brute_force(spark, threshold):
    sets, h, dims = _sets(spark)
    got = {(r.portfolio_id_a, r.portfolio_id_b): r.jaccard
           for r in holdings.holding_overlap(h, dims, threshold).collect()}
    want = _exact(sets, threshold)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8])
def test_minhash_overlap_within_tolerance(spark, threshold):
    sets, h, dims = _sets(spark)
    got = {(r.portfolio_id_a, r.portfolio_id_b): r.est_jaccard
           for r in holdings.holding_overlap_minhash(h, dims, threshold).collect()}
    exact = _exact(sets, 0.0)
    for k, v in exact.items():
        if v >= threshold + 0.1:
            assert k in got, k
        if v < threshold - 0.1:
            assert k not in got, k
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.1
        if sets[k[0]] == sets[k[1]]:
            assert est == 1.0
