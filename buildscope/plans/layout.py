"""Storage layout for large deployments.

Time-ordered tables are stored partitioned by ``day`` (the date of their time
column) so that date-bounded reports read only the days they need; logs are
also sorted by (run_id, id) inside each file, so one run's lines sit together
and row-group statistics skip the rest.  Readers see ``day`` as an extra
column, which the typed reads allow; reports that bound a time range add a
matching ``day`` predicate, which Spark turns into partition pruning.
"""

from __future__ import annotations

from pyspark.sql import SparkSession, functions as F

from buildscope import schemas
from buildscope.sources.tables import read_table

# Tables partitioned by day, with the time column that decides the day and
# the columns each day's files are sorted by.
DAY_PARTITIONED = {
    "runs": ("triggered_at", ["pipeline_id", "id"]),
    "logs": ("logged_at", ["run_id", "id"]),
    "run_events": ("ts", ["run_id", "seq"]),
    "step_events": ("ts", ["run_id", "seq"]),
    "output_chunks": ("ts", ["run_id", "seq"]),
    "deliveries": ("received_at", ["seq"]),
}


def write_layout(spark: SparkSession, root: str, out: str, files_per_day: int = 1) -> str:
    """Copy every table under ``root`` to ``out`` in the day-partitioned layout.

    Rows are range-partitioned by (day, sort columns) before writing, so a
    busy day is split over several tasks and files instead of one.
    """
    for name in schemas.ALL_TABLES:
        df = read_table(spark, root, name)
        target = f"{out.rstrip('/')}/{name}"
        if name in DAY_PARTITIONED:
            ts, order = DAY_PARTITIONED[name]
            parts = max(1, spark.sparkContext.defaultParallelism * files_per_day)
            (df.withColumn("day", F.to_date(ts))
             .repartitionByRange(parts, "day", *order)
             .sortWithinPartitions("day", *order)
             .write.mode("overwrite").partitionBy("day").parquet(target))
        else:
            df.write.mode("overwrite").parquet(target)
    return out

