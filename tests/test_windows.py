"""Split windows equal plain windows, with buckets small enough that most
rows sit at a bucket boundary, and with one group holding most rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chainlens.operators.windows import previous_row, running_sum


def _rows(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
        rows.append((g, rnd.randint(0, 200), i, rnd.randint(-50, 50)))
    return spark.createDataFrame(rows, "g string, k long, id long, v long")


def test_running_sum_matches_plain_window(spark):
    df = _rows(spark)
    plain = df.withColumn("r", F.sum("v").over(
        Window.partitionBy("g").orderBy("k", "id").rowsBetween(Window.unboundedPreceding, 0)))
    split = running_sum(df, ["g"], ["k", "id"], F.floor(F.col("k") / 3), "v", "r")
    assert sorted(map(tuple, split.select("g", "id", "r").collect())) == \
        sorted(map(tuple, plain.select("g", "id", "r").collect()))


def test_previous_row_matches_plain_lag(spark):
    df = _rows(spark)
    w = Window.partitionBy("g").orderBy("k", "id")
    plain = df.select("g", "id", F.lag("id").over(w).alias("p"), F.lag("k").over(w).alias("pk"))
    split = previous_row(df, ["g"], ["k", "id"], F.floor(F.col("k") / 5), ["id", "k"]).select(
        "g", "id", F.col("prev_id").alias("p"), F.col("prev_k").alias("pk"))
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_previous_row_without_groups_skips_empty_buckets(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (50, 5), (51, 60)], "id long, t long")
    p = previous_row(df, [], ["id"], F.floor(F.col("id") / 10), ["id", "t"])
    got = {r.id: (r.prev_id, r.prev_t) for r in p.collect()}
    assert got == {1: (None, None), 2: (1, 10), 50: (2, 20), 51: (50, 5)}
