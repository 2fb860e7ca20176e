import pytest
from pyspark.sql import functions as F

from folio.llm.sharding import assign_shards, rendezvous_shard, shard_report


def test_a_new_shard_only_takes_rows(spark):
    keys = spark.range(20_000)
    moved = keys.select(rendezvous_shard(F.col("id"), [1] * 8).alias("a"), rendezvous_shard(F.col("id"), [1] * 9).alias("b"))
    assert moved.where("a <> b and b <> 8").count() == 0
    assert moved.where("b = 8").count() == pytest.approx(20_000 / 9, rel=0.1)


def test_shards_fill_by_weight(spark):
    counts = dict(spark.range(20_000).groupBy(rendezvous_shard(F.col("id"), [1, 3]).alias("s")).count().collect())
    assert counts[1] == pytest.approx(15_000, rel=0.05)


def test_slots_have_no_gaps(spark):
    docs = spark.range(5_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    slots = shard_report(docs).groupBy("shard").agg(F.count("*"), F.countDistinct("slot"), F.min("slot"), F.max("slot") + 1)
    assert all(n == d == top and low == 0 for _, n, d, low, top in slots.collect())


def test_odd_rows(docs, no_docs):
    report = shard_report(docs).collect()
    assert len(report) == docs.count()
    assert {r["size"] for r in report if r["doc_id"] in (3, 4)} == {1}
    assert assign_shards(docs.withColumn("doc_id", F.lit(None).cast("long"))).select("shard").distinct().count() == 1
    assert shard_report(no_docs).count() == 0
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("doc_id"), [1, 0])
