"""Bringing the stored tables up to date with every feed at once.

A refresh writes its tables into folders named by the next version's number, and its
report last.  The newest finished report names the version in use, so readers see
either all old tables or all new ones, and a job that dies halfway changes nothing:
its folders are written over by the next try.

Runs and steps change in place and are written whole.  Pipelines and logs only grow,
so a version adds a folder with their new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildscope import schemas
from buildscope.operators import ingest as I
from buildscope.operators import logs as L
from buildscope.operators import outcomes as O
from buildscope.plans.store import latest_version, read_latest, version_path, write_result, write_version
from buildscope.session import new_work_dir
from buildscope.sources.tables import read_table

GROWING = ("pipelines", "logs")
TABLES = ("pipelines", "runs", "steps", "logs")
FEEDS = ("deliveries", "run_events", "step_events", "output_chunks")
REPORT = "table_name string, before long, appended long, changed long, after long"


def read_store(spark: SparkSession, root: str, store: str, version: int | None = None) -> dict[str, DataFrame]:
    """The four tables of one version, by default the newest whole one.

    ``root`` holds the tables as they were before the first refresh.
    """
    if version is None:
        version = latest_version(store, "report")
    tables = {name: read_table(spark, root, name) for name in TABLES}
    for name in TABLES if version is not None else ():
        numbers = range(version + 1) if name in GROWING else [version]
        written = spark.read.schema(schemas.STORED_TABLES[name]).parquet(
            *[version_path(store, name, n) for n in numbers])
        tables[name] = tables[name].unionByName(written) if name in GROWING else written
    return tables


def _changed(before: DataFrame, after: DataFrame, touched: DataFrame) -> int:
    """Rows among ``touched(id)`` in which any column differs between the two tables."""
    old, new = (t.join(touched, "id", "left_semi") for t in (before, after))
    columns = [c for c in before.columns if c != "id"]
    both = old.select("id", F.struct(*columns).alias("old")).join(new.select("id", F.struct(*columns).alias("new")), "id")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).count()


def refresh_store(spark: SparkSession, root: str, store: str | None = None, feeds: str | None = None) -> DataFrame:
    """Apply all feed rows that arrived since the last refresh, and report what changed in each table.

    ``feeds`` holds the feeds (default ``root``).  Accepted pushes append pipelines, pending
    runs and their job records; run and step events change stored rows, and steps can be
    new; output chunks append log lines.  Run events never apply to runs appended here.
    Refused deliveries and events of unknown runs are kept under ``store`` as
    quarantine.  Without new feed rows nothing is written.
    """
    store = (store or new_work_dir(spark, "store")).rstrip("/")
    last = latest_version(store, "report")
    version = 0 if last is None else last + 1
    now = read_store(spark, root, store, last)
    marks = {} if last is None else {r.feed: r.seq for r in read_latest(spark, store, "marks", at_most=last).collect()}
    whole = {name: read_table(spark, feeds or root, name) for name in FEEDS}
    # seq numbers arrivals, so what came after the last refresh lies above its mark
    new = {name: rows.where(F.col("seq") > marks.get(name, -1)) for name, rows in whole.items()}
    reached = {name: rows.agg(F.max("seq")).first()[0] for name, rows in new.items()}
    before = {name: table.count() for name, table in now.items()}
    if last is not None and not any(mark is not None for mark in reached.values()):
        return spark.createDataFrame([(name, before[name], 0, 0, before[name]) for name in TABLES], REPORT)

    def keep(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_version(df, store, name, version))

    classified = write_result(spark, I.classify(new["deliveries"], read_table(spark, root, "github_repositories")),
                              "classified")
    pushed = I.ingest_classified(classified, now["pipelines"], now["runs"],
                                 materialize=lambda df: write_result(spark, df, "resolved"))
    pipelines = keep(pushed["pipelines"].select(*now["pipelines"].columns), "pipelines")
    keep(pushed["jobs"], "jobs")
    keep(pushed["quarantine"], "refused_deliveries")

    folded, unknown = O.fold_run_events(now["runs"], new["run_events"])
    added = pushed["runs"].withColumnRenamed("run_id", "id").select(*now["runs"].columns)
    runs = keep(folded.unionByName(added), "runs")
    keep(unknown, "unknown_run_events")

    # all events of the steps with news, as a step's start is its first event's
    touched = new["step_events"].select("step_id").distinct()
    steps = keep(O.fold_step_events(now["steps"], whole["step_events"].join(touched, "step_id", "left_semi"))
                 .select(*now["steps"].columns), "steps")

    top = now["logs"].agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    logs = keep(L.log_ids(L.split_log_lines(new["output_chunks"]), top).select(*now["logs"].columns), "logs")

    after = {"pipelines": before["pipelines"] + pipelines.count(), "runs": runs.count(), "steps": steps.count(),
             "logs": before["logs"] + logs.count()}
    changed = {"runs": _changed(now["runs"], runs, new["run_events"].select(F.col("run_id").alias("id")).distinct()),
               "steps": _changed(now["steps"], steps, touched.select(F.col("step_id").alias("id")))}
    marks |= {name: mark for name, mark in reached.items() if mark is not None}
    keep(spark.createDataFrame(sorted(marks.items()), "feed string, seq long"), "marks")
    report = [(name, before[name], after[name] - before[name], changed.get(name, 0), after[name]) for name in TABLES]
    return keep(spark.createDataFrame(report, REPORT), "report")  # from here on the new version is in use
