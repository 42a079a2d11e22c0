import datetime as dt
import random

from pyspark.sql import Window, functions as F

from buildscope.operators.sequence import hour_block, running_last, running_sums


def test_two_level_equals_single_window(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rnd.randint(2, 40)
        t = None if rnd.random() < 0.02 else base + dt.timedelta(minutes=rnd.randint(0, 5000))
        v = rnd.randint(0, 1)
        rows.append((i, key, t, v, v if rnd.random() < 0.5 else None))
    df = spark.createDataFrame(rows, "id long, k long, t timestamp_ntz, v int, w int")
    order = [F.col("t"), F.col("id")]
    got = running_sums(df, "k", hour_block("t"), order, {"s": "v"})
    got = running_last(got, "k", hour_block("t"), order, "w", "lw")
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("v").over(w).alias("s"),
                     F.last("w", ignorenulls=True).over(w).alias("lw"))
    assert sorted(got.select("id", "s", "lw").collect()) == sorted(want.collect())
