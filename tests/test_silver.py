import datetime as dt
import math

from pyspark.sql import functions as F

from folio.operators import gold


def test_dense_ids_are_gap_free_in_binary_order(spark):
    import random
    rnd = random.Random(7)
    names = {"".join(rnd.choice("abAB_ z") for _ in range(rnd.randint(0, 5)))
             for _ in range(2000)}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    from folio.functions import dense_ids
    out = dense_ids(df, ["name"], "id", partitions=7).orderBy("id").collect()
    assert [r.name for r in out] == sorted(names, key=lambda s: s.encode())
    assert [r.id for r in out] == list(range(1, len(names) + 1))


def test_usable_price_filter(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (float("nan"),), (float("inf"),)],
                               "adj_close double")
    assert [r.adj_close for r in df.where(gold.usable_price()).collect()] == [1.0]
    assert df.where(F.col("adj_close") > 0).count() == 3
