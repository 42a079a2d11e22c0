"""Running sums and last values in key order without one task per key.

A window partitioned by a key alone sorts every row of that key in one task;
a key holding a large share of the data (a monorepo pipeline, a bot actor)
then decides the job's run time and memory.  These helpers compute the same
running values in two levels:

1. rows are cut into blocks (an hour of the ordering time by default) and a
   window partitioned by (key, block) gives running values inside a block;
2. per-block totals, one small row per (key, block), get running offsets
   from a window over blocks, which are joined back and added.

The result equals a single window over the key, since blocks follow the
ordering.  A block must be a non-decreasing function of the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from buildscope.functions import columns as C

# Rows whose ordering time is null sort first; they form the earliest block.
NULL_BLOCK = "0001-01-01 00:00:00"


def hour_block(ts: str) -> Column:
    """Block of a timestamp: its hour, with nulls in one block before all others."""
    return F.coalesce(C.hour_of(F.col(ts)),
                      F.to_timestamp_ntz(F.lit(NULL_BLOCK)))


def running_sums(df: DataFrame, key: str, block: Column, order: list[Column],
                 sums: dict[str, str]) -> DataFrame:
    """Add running sums (current row included) of ``sums`` {output: input}."""
    x = df.withColumn("_blk", block)
    inner = (Window.partitionBy(key, "_blk").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for out, col in sums.items():
        x = x.withColumn(f"_in_{out}", F.sum(col).over(inner))
    totals = x.groupBy(key, "_blk").agg(*[F.sum(col).alias(f"_t_{out}")
                                          for out, col in sums.items()])
    before = (Window.partitionBy(key).orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(key, "_blk", *[
        F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}")
        for out in sums])
    x = x.join(offsets, [key, "_blk"], "left")
    for out in sums:
        x = x.withColumn(out, F.col(f"_o_{out}") + F.col(f"_in_{out}"))
    return x.drop("_blk", *[f"_in_{o}" for o in sums], *[f"_o_{o}" for o in sums])


def running_last(df: DataFrame, key: str, block: Column, order: list[Column],
                 value: str, out: str) -> DataFrame:
    """Add the last non-null ``value`` up to and including each row, in key order."""
    x = df.withColumn("_blk", block)
    inner = (Window.partitionBy(key, "_blk").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumn("_in_last", F.last(value, ignorenulls=True).over(inner))
    order_key = F.struct(*order)
    block_last = (x.filter(F.col(value).isNotNull()).groupBy(key, "_blk")
                  .agg(F.max_by(value, order_key).alias("_bl")))
    blocks = x.select(key, "_blk").distinct().join(block_last, [key, "_blk"], "left")
    before = (Window.partitionBy(key).orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    prev = blocks.select(key, "_blk", F.last("_bl", ignorenulls=True).over(before).alias("_pl"))
    x = x.join(prev, [key, "_blk"], "left")
    return (x.withColumn(out, F.coalesce("_in_last", "_pl"))
            .drop("_blk", "_in_last", "_pl"))
