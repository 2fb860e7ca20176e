"""Comparisons between holdings snapshots: changes over time and overlap.

Overlap is a set-similarity join. Emitting every pair of snapshots that share
a ticker would be quadratic in the holders of a popular ticker, so the exact
join uses prefix filtering (only a few of each set's rarest tickers generate
candidates) and the approximate one uses MinHash banding. Snapshots with
identical ticker sets are collapsed to one set before either join, so a group
of copies costs one set plus its own (inherent) output pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


OVERLAP_THRESHOLD = 0.5
MINHASH_SIGNATURE = 480
# Chance that banding misses a pair whose similarity is MINHASH_MARGIN above the threshold.
MINHASH_MISS = 1e-9
MINHASH_MARGIN = 0.1


def snapshot_changes(holdings: DataFrame) -> DataFrame:
    """Tickers added, removed, changed or unchanged between consecutive snapshots
    of each portfolio name."""
    h = holdings.select("portfolio_name", "as_of_date", "ticker", "quantity")
    w = Window.partitionBy("portfolio_name").orderBy("as_of_date")
    pairs = (h.select("portfolio_name", "as_of_date").distinct()
             .select("portfolio_name", F.col("as_of_date").alias("from_date"),
                     F.lead("as_of_date").over(w).alias("to_date"))
             .where(F.col("to_date").isNotNull()))
    old = (pairs.join(h.withColumnRenamed("as_of_date", "from_date"),
                      ["portfolio_name", "from_date"])
           .withColumnRenamed("quantity", "old_quantity"))
    new = (pairs.join(h.withColumnRenamed("as_of_date", "to_date"), ["portfolio_name", "to_date"])
           .withColumnRenamed("quantity", "new_quantity"))
    both = old.join(new, ["portfolio_name", "from_date", "to_date", "ticker"], "full")
    o, n = F.col("old_quantity"), F.col("new_quantity")
    change = (F.when(o.isNull(), "added").when(n.isNull(), "removed")
              .when(F.isnan(o) | F.isnan(n) | (o != n), "changed").otherwise("unchanged"))
    return both.select("portfolio_name", "from_date", "to_date", "ticker", "old_quantity",
                       "new_quantity", change.alias("change"))


def snapshot_sets(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Distinct (portfolio_id, ticker) of each snapshot, ids from the portfolio dimension."""
    return (holdings.select("portfolio_name", "as_of_date", "ticker").distinct()
            .join(portfolios, ["portfolio_name", "as_of_date"])
            .select("portfolio_id", "ticker"))


def _distinct_sets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse identical ticker sets: (set_id, tickers) sets and (portfolio_id, set_id) owners.

    A set is identified by two independent 64-bit hashes of its sorted tickers
    (forward and reversed), so no global numbering pass is needed. The keyed
    sets feed several joins, so they are checkpointed (computed once, lineage cut).
    """
    keyed = (members.groupBy("portfolio_id")
             .agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))
             .withColumn("set_id", F.struct(F.xxhash64("tickers").alias("h1"),
                                            F.xxhash64(F.reverse("tickers")).alias("h2")))
             .checkpoint())
    return (keyed.select("set_id", "tickers").dropDuplicates(["set_id"]),
            keyed.select("portfolio_id", "set_id"))


def _expand_pairs(set_pairs: DataFrame, owners: DataFrame, cols: list[str],
                  identical: DataFrame) -> DataFrame:
    """Turn pairs of distinct sets into pairs of snapshots, adding pairs inside a set."""
    a = owners.select(F.col("set_id").alias("set_a"), F.col("portfolio_id").alias("id_a"))
    b = owners.select(F.col("set_id").alias("set_b"), F.col("portfolio_id").alias("id_b"))
    across = set_pairs.join(a, "set_a").join(b, "set_b").select(
        F.least("id_a", "id_b").alias("portfolio_id_a"),
        F.greatest("id_a", "id_b").alias("portfolio_id_b"), *cols)
    o2 = owners.select("set_id", F.col("portfolio_id").alias("portfolio_id_b"))
    within = (owners.withColumnRenamed("portfolio_id", "portfolio_id_a").join(o2, "set_id")
              .where(F.col("portfolio_id_a") < F.col("portfolio_id_b"))
              .join(identical, "set_id").select("portfolio_id_a", "portfolio_id_b", *cols))
    return across.unionByName(within)


def holding_overlap(holdings: DataFrame, portfolios: DataFrame,
                    threshold: float = OVERLAP_THRESHOLD) -> DataFrame:
    """Exact Jaccard similarity of snapshot ticker sets, pairs at or above ``threshold``.

    Prefix filter: order tickers from rarest to most common; a set of size n
    only needs its first n - ceil(t * n) + 1 tickers as candidate keys, since
    two sets with Jaccard >= t must share one of them. Sizes prune further
    (|B| >= t |A|). Candidates are then verified by exact intersection counts.
    """
    sets, owners = _distinct_sets(snapshot_sets(holdings, portfolios))
    members = sets.select("set_id", F.explode("tickers").alias("ticker")).checkpoint()
    freq = members.groupBy("ticker").agg(F.count("*").alias("_df"))
    ranked = members.join(freq, "ticker")
    sized = ranked.withColumn("_n", F.count("*").over(Window.partitionBy("set_id")))
    pos = F.row_number().over(Window.partitionBy("set_id").orderBy("_df", "ticker"))
    prefix_len = F.col("_n") - F.ceil(F.lit(threshold) * F.col("_n") - F.lit(1e-9)) + 1
    prefix = sized.withColumn("_pos", pos).where(F.col("_pos") <= prefix_len)
    pa = prefix.select(F.col("set_id").alias("set_a"), "ticker", F.col("_n").alias("n_a"))
    pb = prefix.select(F.col("set_id").alias("set_b"), "ticker", F.col("_n").alias("n_b"))
    cands = (pa.join(pb, "ticker").where(F.col("set_a") < F.col("set_b"))
             .where((F.col("n_b") >= F.lit(threshold) * F.col("n_a") - 1e-9)
                    & (F.col("n_a") >= F.lit(threshold) * F.col("n_b") - 1e-9))
             .select("set_a", "set_b", "n_a", "n_b").distinct())
    ma = members.select(F.col("set_id").alias("set_a"), "ticker")
    mb = members.select(F.col("set_id").alias("set_b"), "ticker")
    common = (cands.join(ma, "set_a").join(mb, ["set_b", "ticker"])
              .groupBy("set_a", "set_b", "n_a", "n_b").agg(F.count("*").alias("n_common")))
    scored = (common.withColumn("n_union", F.col("n_a") + F.col("n_b") - F.col("n_common"))
              .withColumn("jaccard", F.col("n_common") / F.col("n_union"))
              .where(F.col("jaccard") >= threshold - 1e-12))
    sizes = members.groupBy("set_id").agg(F.count("*").alias("_n"))
    identical = sizes.select("set_id", F.col("_n").cast("int").alias("n_common"),
                             F.col("_n").cast("int").alias("n_union"),
                             F.lit(1.0).alias("jaccard"))
    cols = ["n_common", "n_union", "jaccard"]
    pairs = scored.select("set_a", "set_b", F.col("n_common").cast("int"),
                          F.col("n_union").cast("int"), "jaccard")
    return _expand_pairs(pairs, owners, cols, identical)


def minhash_rows(threshold: float, signature: int = MINHASH_SIGNATURE) -> int:
    """The most minhashes a band may hold for similar pairs to still share one.

    Longer bands give fewer candidates. With all of the signature cut into bands
    of ``r``, a pair of similarity ``s`` shares none with probability
    ``(1 - s ** r) ** (signature // r)``.
    """
    similarity = min(1.0, threshold + MINHASH_MARGIN)
    rows = 1
    while rows < 16 and (1 - similarity ** (rows + 1)) ** (signature // (rows + 1)) <= MINHASH_MISS:
        rows += 1
    return rows


def holding_overlap_minhash(holdings: DataFrame, portfolios: DataFrame,
                            threshold: float = OVERLAP_THRESHOLD,
                            signature: int = MINHASH_SIGNATURE) -> DataFrame:
    """Approximate similar pairs by MinHash: candidates share a band of minhashes,
    whose length follows the threshold; the estimate is the share of equal
    minhashes in a ``signature``-long signature (standard error below 0.023)."""
    sets, owners = _distinct_sets(snapshot_sets(holdings, portfolios))
    rows = minhash_rows(threshold, signature)
    seeds = F.sequence(F.lit(0), F.lit(signature - 1))
    signed = sets.select("set_id", F.transform(seeds, lambda seed: F.array_min(
        F.transform("tickers", lambda ticker: F.xxhash64(ticker, seed)))).alias("sig")).checkpoint()
    starts = F.sequence(F.lit(0), F.lit(signature // rows - 1))
    bands = signed.select("set_id", F.posexplode(F.transform(
        starts, lambda band: F.xxhash64(F.slice("sig", band * rows + 1, rows)))).alias("band", "bk"))
    ka = bands.withColumnRenamed("set_id", "set_a")
    kb = bands.withColumnRenamed("set_id", "set_b")
    cands = (ka.join(kb, ["band", "bk"]).where(F.col("set_a") < F.col("set_b"))
             .select("set_a", "set_b").distinct())
    sa = signed.select(F.col("set_id").alias("set_a"), F.col("sig").alias("sig_a"))
    sb = signed.select(F.col("set_id").alias("set_b"), F.col("sig").alias("sig_b"))
    equal = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x == y), lambda same: same))
    est = (cands.join(sa, "set_a").join(sb, "set_b")
           .select("set_a", "set_b", (equal / F.lit(signature)).alias("est_jaccard"))
           .where(F.col("est_jaccard") >= threshold))
    identical = sets.select("set_id", F.lit(1.0).alias("est_jaccard"))
    return _expand_pairs(est, owners, ["est_jaccard"], identical)
