"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.frames import checkpointed


def _to_least(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with the smallest node around each node."""
    least = links.groupBy(F.col("node").alias("_node")).agg(F.min("other").alias("_least"))
    return (links.join(least, F.col("node") == F.col("_node"))
            .select("node", "other", F.least("node", "_least").alias("least")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it reaches.

    ``links`` has two columns of one ordered type, in any direction and with
    repeats. Returns ``node`` and ``component`` for nodes with a link to another
    one. Each round hangs the neighbours of a node on the smallest of them, once
    for larger and once for smaller neighbours; it ends when nothing moves,
    after a number of rounds that grows with the logarithm of the longest path.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = checkpointed(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                         .where("node > other").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_to_least(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).where("node > other").distinct())
        stars = _to_least(large)
        small = stars.select(F.explode(F.array(
            F.struct(F.col("other").alias("node"), F.col("least").alias("other")),
            F.struct("node", F.col("least").alias("other")))).alias("l")).select("l.*")
        links = checkpointed(small.where("node > other").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state:
            return links.select("node", F.col("other").alias("component"))
        state = now
