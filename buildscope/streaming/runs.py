"""Streaming jobs over the run event feed, on Spark's own streaming state.

* ``run_state_stream`` keeps the current runs table: Spark holds each run's last event
  and last end by seq, and every batch writes the new rows of the runs it changed.
* ``run_event_windows`` counts state changes per hour and kind.  No watermark closes an
  hour, so late rows count.
* ``live_metrics`` keeps the reports' tables from the totals of the live dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildscope.functions import columns as C
from buildscope.operators import outcomes as O
from buildscope.session import new_work_dir
from buildscope.sources.tables import read_table
from buildscope.streaming import dashboard
from buildscope.streaming.common import latest_rows, read_batches, read_feed, run_available, write_batch


def run_state_stream(spark: SparkSession, root: str, out: str | None = None,
                     source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the runs table current from the run event feed read as a stream.

    ``root`` holds the starting runs snapshot; ``source`` (default ``root``) holds the
    feed.  Each batch writes the new version of the runs it changed; the current
    table is the snapshot with the latest version of each.  Calling again with the
    same ``out`` resumes from the checkpoint.  Returns the current runs table.
    """
    out = out or new_work_dir(spark, "run_state_stream")
    runs = read_table(spark, root, "runs")

    def handle(states: DataFrame, batch_id: int) -> None:
        states = spark.read.parquet(write_batch(states, f"{out}/states", batch_id))
        low, high = states.agg(F.min("run_id"), F.max("run_id")).first()
        # events are mostly about recent runs, so the bounds skip most of the table
        near = runs.where(F.col("id").between(low, high)) if low is not None else runs.limit(0)
        changed = near.join(states.select(F.col("run_id").alias("id")), "id", "left_semi")
        write_batch(O.apply_run_state(changed, states), f"{out}/runs", batch_id)

    events = read_feed(spark, source or root, "run_events", max_files)
    run_available(O.run_event_state(events), handle, f"{out}/_checkpoint", "update")
    written = read_batches(spark, f"{out}/runs", keep_batch=True)
    if written is None:
        return runs
    changed = latest_rows(written, "id").select(*runs.columns)
    return runs.join(changed.select("id"), "id", "left_anti").select(*runs.columns).unionByName(changed)


def run_event_windows(spark: SparkSession, root: str, out: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Hourly counts of run state changes by kind, late rows included."""
    out = out or new_work_dir(spark, "run_event_windows")
    # the few events of one kind that a run has in an hour
    counts = (read_feed(spark, root, "run_events", max_files)
              .groupBy(C.hour_of(F.col("ts")).alias("window_start"), "kind", "run_id")
              .agg(F.size(F.collect_set("seq")).alias("events")))
    run_available(counts, lambda batch, batch_id: write_batch(batch, f"{out}/counts", batch_id),
                  f"{out}/_checkpoint", "update")
    counts = read_batches(spark, f"{out}/counts")
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, kind string, events long, "
                                         "runs long")
    # counts only grow, so the largest is the latest
    return (counts.groupBy("window_start", "kind", "run_id").agg(F.max("events").alias("events"))
            .groupBy("window_start", "kind")
            .agg(F.sum("events").cast("long").alias("events"),
                 F.count("run_id").alias("runs")))


def live_metrics(spark: SparkSession, root: str, out: str | None = None,
                 source: str | None = None, as_of: str = "2024-03-31") -> DataFrame:
    """Maintain summary, daily counts, top pipelines and overview as events stream.

    Follows the feed until it is drained, as the live dashboard does all the time.  A run
    that moves from failed to running to success counts once, with its final status.
    Returns the final summary row; the four tables are written under ``out``.
    """
    out = out or new_work_dir(spark, "live_metrics")
    dashboard.drain(dashboard.start_dashboard(spark, root, out, source=source, as_of=as_of, every="0 seconds"))
    now = dashboard.current_dashboard(spark, out)
    tables = {
        "summary": now.select("summary.*"), "daily": now.select(F.inline("runs_per_day")),
        "top": now.select(F.inline("top_projects")),
        "overview": dashboard.overview_of(dashboard.current_totals(spark, out), read_table(spark, root, "pipelines"))}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/tables/{name}")
    return spark.read.parquet(f"{out}/tables/summary")


def live_metrics_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The four maintained tables written by ``live_metrics`` under ``out``."""
    return {n: spark.read.parquet(f"{out}/tables/{n}")
            for n in ["summary", "daily", "top", "overview"]}
