"""Mixing sources to target weights with hash thresholds.

Each source's share of the mix is filled by whole documents: all of them as
often as the target holds the source completely, and once more those whose
hash lies below a threshold. The threshold comes from histograms of words by
hash bucket, refined only inside the bucket where the budget ends, so no
document is ever sorted. What the first document beyond the threshold is too
long for goes to smaller ones, below further thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.joins import bounded_broadcast
from folio.llm.frames import checkpointed
from folio.sources.tables import read_table

# A document's hash has LEVELS digits of DIGIT_BITS bits; one histogram per digit.
DIGIT_BITS = 12
LEVELS = 5
# How often what is left of a budget is filled with smaller documents.
REFILLS = 2
WORD = r"[^\x20\x09-\x0D]+"
# Rules per source are broadcast up to this many sources and joined by shuffle beyond.
BROADCAST_SOURCES = 100_000


def ranked_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the distinct ``source`` values, in code point order with null last, repeating weights."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, cycle))
    return sources.select("source", F.element_at(
        weights, ((F.row_number().over(order) - 1) % len(cycle) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    All words together are shared by weight. A source stops at ``max_repeats``
    times its size and the excess is shared again by weight. With sources in
    order of size per weight, the capped ones come first, so one running sum
    finds the level at which the rest is shared.
    """
    cap = F.col("source_size") * F.lit(max_repeats)
    total = Window.partitionBy()
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(total) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onward)
    return (sizes.withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") <= cap, F.col("_level"))).over(total))
            .withColumn("target", F.coalesce(F.least(cap, F.col("_level") * F.col("weight")), cap).cast("double"))
            .drop("_level"))


def _digit(level: int) -> Column:
    return F.shiftrightunsigned(F.col("hash"), DIGIT_BITS * (LEVELS - 1 - level)).bitwiseAND((1 << DIGIT_BITS) - 1)


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """The hash at which each source's documents exceed its ``budget`` of words.

    ``rows`` hold ``source``, ``size`` and a ``hash`` of LEVELS digits. Each
    level sums sizes by source and digit among the rows that share the digits
    found so far, and keeps the digit in which the budget ends. Returns
    ``_source``, the ``threshold``, the words ``left`` below it, and the size
    that stands at the threshold; no row for a source that stays within budget.
    """
    found = budgets.select(F.col("source").alias("_source"), F.col("budget"), F.lit(0).cast("long").alias("prefix"))
    order = Window.partitionBy("_source").orderBy("digit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for level in range(LEVELS):
        above = DIGIT_BITS * (LEVELS - level)
        inside = rows.join(found, rows["source"].eqNullSafe(found["_source"])
                           & (F.shiftrightunsigned(F.col("hash"), above) == F.col("prefix")))
        buckets = (inside.groupBy("_source", _digit(level).alias("digit"))
                   .agg(F.sum("size").alias("size"), F.first("budget").alias("budget"), F.first("prefix").alias("prefix"))
                   .withColumn("upto", F.sum("size").over(order)))
        ends = F.when(F.col("upto") > F.col("budget"), F.struct(
            "digit", (F.col("budget") - F.col("upto") + F.col("size")).alias("budget"), "size"))
        found = (buckets.groupBy("_source").agg(F.min(ends).alias("end"), F.first("prefix").alias("prefix"))
                 .where(F.col("end").isNotNull())
                 .select("_source", F.col("end.budget").alias("budget"), F.col("end.size").alias("end_size"),
                         (F.col("prefix") * (1 << DIGIT_BITS) + F.col("end.digit")).alias("prefix")))
        found = bounded_broadcast(checkpointed(found), BROADCAST_SOURCES)
    return found.select(F.col("_source"), F.col("prefix").alias("threshold"), F.col("budget").alias("left"), "end_size")


def fill_budgets(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """The steps that fill each source's ``budget`` of words with whole documents.

    A step takes the documents whose hash is below its ``threshold`` and whose
    size is at most its ``limit`` (null: any size). The document that ends a
    step is too long for the words left, so the next step goes on from there
    with those that are not. The last one takes that document too if this comes
    closer to the budget. Returns ``_source`` and ``steps``.
    """
    found = hash_thresholds(rows, budgets).withColumn(
        "steps", F.array(F.struct("threshold", F.lit(None).cast("long").alias("limit"))))
    for _ in range(REFILLS):
        smaller = (rows.join(found, F.col("source").eqNullSafe(F.col("_source")))
                   .where("hash >= threshold and size > 0 and size <= left").select(*rows.columns))
        more = hash_thresholds(smaller, found.select(F.col("_source").alias("source"), F.col("left").alias("budget")))
        more = more.select(F.col("_source").alias("_also"), F.col("threshold").alias("next"),
                           F.col("left").alias("rest"), F.col("end_size").alias("next_size"))
        threshold = F.coalesce("next", F.lit(1 << DIGIT_BITS * LEVELS))
        found = bounded_broadcast(checkpointed(found.join(more, F.col("_source").eqNullSafe(F.col("_also")), "left").select(
            "_source", threshold.alias("threshold"), F.coalesce("rest", F.lit(0)).cast("double").alias("left"),
            F.coalesce("next_size", F.lit(0)).alias("end_size"),
            F.concat("steps", F.array(F.struct(threshold.alias("threshold"), F.floor("left").alias("limit")))).alias("steps"))),
            BROADCAST_SOURCES)
    closer = (F.col("left") * 2 > F.col("end_size")).cast("long")
    last = F.struct((F.col("threshold") + closer).alias("threshold"), F.element_at("steps", -1)["limit"].alias("limit"))
    return found.select("_source", F.concat("steps", F.array(last)).alias("steps"))


def plan_mix(docs: DataFrame, key: str = "doc_id", weights: DataFrame | None = None,
             max_repeats: float = 3.0) -> DataFrame:
    """How often each document goes into the mix.

    Returns ``key``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``. ``weights`` has ``source`` and ``weight``; by default sources
    weigh 5, 2, 1 in turn. Null text has no words; a null source is a source;
    repeated keys share a hash and so a decision; a source without words has
    target 0. The keys' hashes decide, so reruns agree.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = checkpointed(docs.select(
        F.col(key), "source", words.alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 64 - DIGIT_BITS * LEVELS).alias("hash")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sized = sizes.join(ranked_weights(sizes.select("source")).withColumnRenamed("source", "_source"),
                           F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    else:
        sized = sizes.join(weights.select(F.col("source").alias("_source"), "weight"),
                           F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    targets = checkpointed(source_targets(sized, max_repeats)
                           .withColumn("rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                           .withColumn("budget", F.col("target") - F.col("rounds") * F.col("source_size")))
    same = F.col("source").eqNullSafe(F.col("_source"))
    steps = fill_budgets(rows, targets.where("budget > 0").select("source", "budget"))
    rules = checkpointed(targets.join(steps, same, "left").select(
        F.col("source").alias("_source"), "source_size", "target", "rounds", "steps"))
    once_more = F.coalesce(F.exists("steps", lambda step: (F.col("hash") < step["threshold"]) & (
        step["limit"].isNull() | F.col("size").between(1, step["limit"]))), F.lit(False))
    return (rows.join(bounded_broadcast(rules, BROADCAST_SOURCES), same)
            .select(key, "size", "source_size", "target",
                    (F.col("rounds") + once_more.cast("long")).cast("int").alias("copies")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words that each document gives to the mix of all sources, repeats counted."""
    return plan_mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame, key: str = "doc_id", weights: DataFrame | None = None) -> DataFrame:
    """The mix itself: ``docs`` with each document as often as :func:`plan_mix` says."""
    copies = plan_mix(docs, key, weights).groupBy(F.col(key).alias("_key")).agg(F.max("copies").alias("_copies"))
    return (docs.join(copies.where("_copies > 0"), F.col(key).eqNullSafe(F.col("_key")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*(docs[c] for c in docs.columns)))
