"""Sharding by weighted rendezvous hashing of a record key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.sources.tables import read_table

# Records that share one ordering task, when slots are numbered.
ROWS_PER_TASK = 500_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based) whose weighted hash of ``key`` is the highest.

    Every shard draws u in (0, 1) from the key and its own number and bids
    -weight / ln(u); a key goes to the highest bid. Adding a shard or raising a
    weight moves keys only into that shard. A null key is one more key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")
    key = F.coalesce(key.cast("string"), F.lit("\0"))
    bids = []
    for shard, weight in enumerate(weights):
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        bids.append(F.struct((F.lit(-float(weight)) / F.ln(draw)).alias("bid"), F.lit(-shard).alias("no")))
    best = F.greatest(*bids) if len(bids) > 1 else bids[0]
    return (-best["no"]).cast("int")


def number_slots(df: DataFrame, group: str, key: str, ties: Sequence[str], slot: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in many tasks per group.

    Rows are dealt to buckets by the hash of ``key``; counts per bucket give
    each bucket its first slot, and rows are ordered only within a bucket.
    """
    buckets = max(1, -(-df.select(group).count() // ROWS_PER_TASK))
    buckets *= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy(group, "_bucket").count()
              .select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    within = Window.partitionBy(group, "_bucket").orderBy(key, *ties)
    return (dealt.withColumn("_row", F.row_number().over(within) - 1)
            .join(firsts, [group, "_bucket"])
            .withColumn(slot, F.col("_first") + F.col("_row")).drop("_bucket", "_first", "_row"))


def assign_shards(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = (1.0,) * 8) -> DataFrame:
    """Add ``shard`` to ``docs``; an existing column of that name is replaced.

    The key and the weights alone decide, so equal rows share a shard and text
    may be null, empty or long.
    """
    return docs.withColumn("shard", rendezvous_shard(F.col(key), weights))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of eight, its slot there, and its shard if there were nine.

    Size is the text's UTF-8 bytes plus 1. A null text counts as empty.
    """
    return shard_report(read_table(spark, root, "documents"))


def shard_report(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, size, checksum, ``shard``, ``slot`` and ``grown_shard`` of each document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = assign_shards(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), weights=(1.0,) * shards)
    return number_slots(rows, "shard", "doc_id", ["text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"),
        rendezvous_shard(F.col("doc_id"), (1.0,) * (shards + 1)).alias("grown_shard"))
