"""Dense surrogate ids over distinct keys without funnelling many into one task.

An unpartitioned ``row_number()`` window moves every key to a single task, which
is the quickest way for a few keys. More are range partitioned in id order and sorted within each
partition; ``monotonically_increasing_id`` then encodes (partition, position)
for free, and each partition is shifted by the sizes of the partitions before
it. The range bounds are sampled, so the numbered rows are checkpointed: sizes
and ids must come from the same division. The offset table has one row per
range partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index above the low 33 bits.
_POSITION_BITS = 33
# Up to so many keys are numbered by one task.
FEW_KEYS = 100_000


def dense_ids(keys: DataFrame, order_cols: list[str], id_col: str,
              partitions: int | None = None) -> DataFrame:
    """Number the distinct rows of ``keys`` 1, 2, ... in ascending ``order_cols``.

    Ordering follows Spark's natural order: binary for strings, chronological
    for dates. The input must already be distinct on ``order_cols``.
    """
    if partitions is None and keys.limit(FEW_KEYS + 1).count() <= FEW_KEYS:
        place = F.row_number().over(Window.orderBy(*order_cols))
        return keys.select(place.alias(id_col), *keys.columns)
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c).asc() for c in order_cols]
    mid = F.monotonically_increasing_id()
    ranged = (keys.repartitionByRange(n, *ordered).sortWithinPartitions(*ordered)
              .withColumn("_mid", mid)
              .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
              .withColumn("_local", F.col("_mid") - F.shiftleft("_part", _POSITION_BITS) + 1)
              .checkpoint())
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    cols = [id_col] + list(keys.columns)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("int"))
            .select(*cols))
