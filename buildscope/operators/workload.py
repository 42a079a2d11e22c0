"""How many step containers ran at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from buildscope.functions import columns as C

HOUR = 3_600_000_000
#: Microseconds in a block of the sweep.
BLOCK = 60_000_000


def _number(at: Column, size: int) -> Column:
    """Number of the stretch of ``size`` microseconds that a moment falls into, exactly."""
    return ((at - F.pmod(at, F.lit(size))) / size).cast("long")


def worker_load_hourly(steps: DataFrame) -> DataFrame:
    """Peak of steps running at once, distinct runs and busy seconds of each clock hour in use.

    A step runs from started_at up to, but not including, completed_at; steps without both,
    or that don't end after they start, are left out.

    Starts add one and ends take one off, and the running total's maximum is the peak.  No
    task sees all changes: totals run within a minute first, then over the minutes of an
    hour, and at last over one row for each hour.
    """
    spans = steps.select("run_id", C.epoch_micros("started_at").alias("start"), C.epoch_micros("completed_at").alias("end")
                         ).where("end > start")
    parts = spans.select("run_id", "start", "end", F.explode(F.sequence(
        _number(F.col("start"), HOUR), _number(F.col("end") - 1, HOUR))).alias("hour"))
    busy = F.least("end", (F.col("hour") + 1) * HOUR) - F.greatest("start", F.col("hour") * HOUR)
    used = parts.groupBy("hour").agg(F.count_distinct("run_id").alias("runs"), F.sum(busy).alias("busy"))

    changes = (spans.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                              F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c"))
               .select("c.*")
               # each hour in use begins with those already running
               .unionByName(parts.select((F.col("hour") * HOUR).alias("at"), F.lit(0).alias("change")).distinct())
               .groupBy("at").agg(F.sum("change").alias("change")))
    block = _number(F.col("at"), BLOCK).alias("block")
    running = F.sum("change").over(Window.partitionBy("block").orderBy("at"))
    blocks = changes.select("at", "change", block).withColumn("running", running).groupBy("block").agg(
        F.sum("change").alias("sum"), F.max("running").alias("peak"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("sum").over(before.partitionBy("hour").orderBy("block")), F.lit(0))
    hours = (blocks.withColumn("hour", _number(F.col("block") * BLOCK, HOUR)).withColumn("ahead", ahead)
             .groupBy("hour").agg(F.sum("sum").alias("sum"), F.max(F.col("ahead") + F.col("peak")).alias("peak")))
    carried = F.coalesce(F.sum("sum").over(before.orderBy("hour")), F.lit(0))  # one row for each hour of the calendar
    peaks = hours.select("hour", (carried + F.col("peak")).alias("peak_steps"))
    return used.join(peaks, "hour").select(
        C.from_micros(F.col("hour") * HOUR).alias("hour"),
        "peak_steps", "runs", (F.col("busy") / 1_000_000).alias("busy_seconds"))


WORKER_LOAD_HOURLY_SQL = """
WITH s AS (
  SELECT run_id, epoch_us(started_at) AS a, epoch_us(completed_at) AS b FROM steps WHERE completed_at > started_at
), p AS (
  SELECT run_id, a, b, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM s
), u AS (
  SELECT h, count(DISTINCT run_id) AS runs,
         sum(least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000)) AS busy FROM p GROUP BY h
), c AS (
  SELECT t, sum(d) AS d
  FROM (SELECT a AS t, 1 AS d FROM s UNION ALL SELECT b, -1 FROM s UNION ALL SELECT h * 3600000000, 0 FROM u)
  GROUP BY t
), r AS (SELECT t // 3600000000 AS h, sum(d) OVER (ORDER BY t) AS n FROM c)
SELECT CAST(make_timestamp(u.h * 3600000000) AS TIMESTAMP) AS hour, CAST(max(n) AS BIGINT) AS peak_steps,
       CAST(any_value(runs) AS BIGINT) AS runs, CAST(any_value(busy) AS DOUBLE) / 1000000 AS busy_seconds
FROM u JOIN r ON r.h = u.h GROUP BY u.h
"""
