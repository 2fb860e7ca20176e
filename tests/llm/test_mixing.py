import random

import pytest

from folio.llm.mixing import mix, plan_mix, source_targets


def filled(weights, sizes, cap=3.0):
    """Share by weight, cap, and share the excess again, until nothing is above its cap."""
    targets, open_, rest = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        level = rest / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > cap * sizes[s]}
        if not over:
            return targets | {s: level * weights[s] for s in open_}
        targets |= {s: cap * sizes[s] for s in over}
        rest -= sum(cap * sizes[s] for s in over)
        open_ -= over
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([1, 10, 100, 5000]) for i in range(9)}
    weights = {s: float(rng.choice([1, 2, 5])) for s in sizes}
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert got == pytest.approx(filled(weights, sizes))


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    rng = random.Random(1)
    rows = [(i, "w " * int(rng.paretovariate(1.1) * 20), f"s{i % 6}" if i % 3 else "hot") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = plan_mix(docs).toPandas()
    assert (plan["copies"] <= 3).all() and len(plan) == 900
    plan["taken"] = plan["size"] * plan["copies"]
    for (_, target), part in plan.groupby(["source_size", "target"]):
        assert part["taken"].sum() == pytest.approx(target, rel=0.01)
    assert sorted(map(tuple, plan[["doc_id", "copies"]].values)) == sorted(
        (r["doc_id"], r["copies"]) for r in plan_mix(docs.repartition(7)).collect())


def test_odd_rows(docs, no_docs):
    plan = plan_mix(docs).collect()
    assert len(plan) == docs.count()
    assert {r["size"] for r in plan if r["doc_id"] in (3, 4, 5)} == {0}
    assert mix(docs).columns == docs.columns
    assert plan_mix(no_docs).count() == 0 and mix(no_docs).count() == 0
