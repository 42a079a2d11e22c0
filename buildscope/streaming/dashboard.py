"""The dashboard's numbers, kept fresh while run events stream in.

Two stream queries run until they are stopped, and Spark keeps the state of both:

* ``run changes`` knows the state of every run.  It reads the stored runs and then
  their events, and writes what each change takes from the totals (the run as it was)
  and adds to them (as it is now).  Late and repeated events follow their arrival
  number, so they change nothing or what they should.
* ``totals`` adds these changes up for all runs, each day and each pipeline, and after
  every micro-batch writes a new dashboard, all of it from the same totals.

A batch costs what it changes; no batch reads the runs table again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from buildscope.functions import columns as C
from buildscope.operators import history as H
from buildscope.operators.outcomes import TERMINAL_RUN
from buildscope.plans.store import latest_version, read_latest, write_version
from buildscope.sources.storage import make_folder
from buildscope.sources.tables import read_stream, read_table

CHANGE = "run_id long, pipeline_id long, triggered long, status string, completed long, seq long, sign int"
#: Runs with neighbouring ids whose states are kept, and brought up to date, together.
BLOCK = 4096
#: Microseconds in a day.
DAY = 86_400_000_000
#: Arrival number of what the runs table says, before any event.
STORED = -1


_NUMBERS = {name: "Int64" for name in ("pipeline_id", "triggered", "completed", "seq", "end_seq")}
_RUN = ["pipeline_id", "triggered", "status", "completed"]


def _pack(runs: pd.DataFrame) -> bytes:
    table, out = pa.Table.from_pandas(runs), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _newer(runs: pd.DataFrame, news: pd.DataFrame, mark: str, columns: list[str]) -> None:
    """Take ``columns`` of each run's latest news, unless ``mark`` says that newer ones were seen."""
    latest = news.drop_duplicates("run_id", keep="last").set_index("run_id")
    latest = latest[latest["seq"] > runs.loc[latest.index, mark].fillna(STORED - 1)]
    runs.loc[latest.index, columns] = latest[columns]
    runs.loc[latest.index, mark] = latest["seq"]


def track_runs(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Apply news of a block of runs; yield changed ones as they were, with sign -1, and as they are, with sign 1."""
    news = pd.concat(batches).astype({n: t for n, t in _NUMBERS.items() if n != "end_seq"}).sort_values("seq")
    if state.exists:
        before = pa.ipc.open_stream(state.get[0]).read_all().to_pandas()
    else:
        before = pd.DataFrame(columns=[*_RUN, "seq", "end_seq", "stored"], index=pd.Index([], name="run_id", dtype="int64"))
    before = before.astype(_NUMBERS | {"status": "string", "stored": "boolean"})
    touched = pd.Index(news["run_id"].unique(), name="run_id")
    runs = before.reindex(before.index.union(touched))
    rows = news[news["seq"] == STORED]
    known = rows.drop_duplicates("run_id", keep="last").set_index("run_id")
    runs.loc[known.index, ["pipeline_id", "triggered"]] = known[["pipeline_id", "triggered"]]
    runs.loc[known.index, "stored"] = True
    _newer(runs, news, "seq", ["status"])
    _newer(runs, news[news["ends"] | (news["seq"] == STORED)], "end_seq", ["completed"])
    state.update((_pack(runs),))

    # events of runs that are stored nowhere wait in the state
    old, new = before.reindex(touched), runs.loc[touched]
    same = (old["stored"].fillna(False) == new["stored"].fillna(False))
    for name in _RUN:
        same &= (old[name] == new[name]).fillna(False) | (old[name].isna() & new[name].isna())
    for table, sign in ((old, -1), (new, 1)):
        changed = table[~same & table["stored"].fillna(False)]
        if len(changed):
            yield changed[[*_RUN, "seq"]].reset_index().assign(sign=sign)


def run_changes(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Changes to runs from a stream of stored runs and a stream of run events (see ``track_runs``)."""
    stored = runs.select(F.col("id").alias("run_id"), "pipeline_id", C.epoch_micros("triggered_at").alias("triggered"),
                         "status", C.epoch_micros("completed_at").alias("completed"),
                         F.lit(STORED).cast("long").alias("seq"), F.lit(False).alias("ends"))
    news = events.select("run_id", F.lit(None).cast("long").alias("pipeline_id"), F.lit(None).cast("long").alias("triggered"),
                         "status", C.epoch_micros("ts").alias("completed"), "seq",
                         F.col("kind").isin(*TERMINAL_RUN).alias("ends"))
    blocks = stored.unionByName(news).withColumn("block", F.floor(F.col("run_id") / BLOCK))
    return blocks.groupBy("block").applyInPandasWithState(
        track_runs, CHANGE, "runs binary", "append", "NoTimeout")


def running_totals(changes: DataFrame, newest: list[int]) -> DataFrame:
    """Totals of all runs, each day and each pipeline from a stream of changes, plus the ``newest`` runs' state.

    ``part`` tells the rows apart: all, day, pipeline or run; ``item`` is the day's number,
    pipeline or run.
    """
    def item(part: str, number: Column) -> Column:
        return F.struct(F.lit(part).alias("part"), number.cast("long").alias("item"))

    sign, status = F.col("sign"), F.col("status")
    finished = status.isin("success", "failed")
    spent = F.col("completed") - F.col("triggered")
    day = F.floor(F.col("triggered") / DAY)
    items = F.filter(F.array(item("all", F.lit(0)), item("day", day), item("pipeline", F.col("pipeline_id")),
                             item("run", F.when(F.col("run_id").isin(newest), F.col("run_id")))),
                     lambda i: i["item"].isNotNull())

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value * sign), F.lit(0))

    now = F.when(sign == 1, F.struct("status", "completed"))
    return changes.withColumn("i", F.explode(items)).groupBy("i.part", "i.item").agg(
        total(F.lit(1)).alias("total"), *[total((status == s).cast("int")).alias(s) for s in ("success", "failed")],
        total(status.isin("pending", "running").cast("int")).alias("pending"),
        total(spent.isNotNull().cast("int")).alias("timed"), total(spent).alias("spent"),
        total(finished.cast("int")).alias("finished"), total((finished & spent.isNotNull()).cast("int")).alias("finished_timed"),
        total(F.when(finished, spent)).alias("finished_spent"), F.max_by(now, F.when(sign == 1, F.col("seq"))).alias("now"),
        F.max_by(F.struct("status", "triggered"), F.when(sign == 1, F.struct(
            F.col("triggered").isNull().alias("undated"), "triggered", "run_id", "seq"))).alias("latest"))


def _in_order(rows: DataFrame, order: list[Column], fields: list[Column], name: str) -> DataFrame:
    """One row with all ``rows`` as a sorted array of structs; for short lists."""
    entry = F.struct(F.struct(*order).alias("order"), F.struct(*fields).alias("entry"))
    return rows.agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["entry"]).alias(name))


def dashboard_of(totals: DataFrame, pipelines: DataFrame, newest: DataFrame, as_of: str) -> DataFrame:
    """The whole dashboard as one row, all parts from the same ``totals`` (see ``running_totals``).

    ``newest`` has the rows of the run history as they were at the start.
    """
    overall = totals.where("part = 'all'").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (
        "total", "success", "failed", "pending", "timed", "spent")])
    summary = overall.select(F.struct(
        F.col("total").alias("total_runs"), F.col("success").alias("success_count"), F.col("failed").alias("failed_count"),
        F.col("pending").alias("pending_count"), C.success_rate("success", "failed").alias("success_rate"),
        F.when(F.col("timed") > 0, C.mean_seconds_rounded("spent", "timed")).otherwise(F.lit(0).cast("long"))
        .alias("avg_duration_seconds")).alias("summary"))

    end = F.to_date(F.lit(as_of))
    days = totals.where("part = 'day'").withColumn("day", F.date_add(F.lit("1970-01-01").cast("date"), F.col("item").cast("int")))
    text = F.date_format("day", "yyyy-MM-dd").alias("date")
    calendar = totals.sparkSession.range(1).select(F.explode(F.sequence(F.date_sub(end, 29), end)).alias("day"))
    daily = _in_order(calendar.join(days, "day", "left"), [F.col("day")], [text, *[
        F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("total", "success", "failed")]], "runs_per_day")
    trend = _in_order(days.where((F.col("day") >= F.date_sub(end, 30)) & (F.col("finished") > 0)), [F.col("day")], [
        text, F.when(F.col("finished_timed") > 0, C.mean_seconds_rounded("finished_spent", "finished_timed"))
        .alias("avg_seconds")], "duration_trend")

    ranked = pipelines.select(F.col("id").alias("pipeline_id"), "repo_name", "branch").join(
        totals.where("part = 'pipeline'").withColumnRenamed("item", "pipeline_id"), "pipeline_id", "left").select(
        "pipeline_id", "repo_name", "branch", F.coalesce("total", F.lit(0).cast("long")).alias("total_runs"),
        C.success_rate(F.coalesce("success", F.lit(0)), F.coalesce("failed", F.lit(0))).alias("success_rate"))
    top = _in_order(ranked.orderBy(F.desc("total_runs"), "pipeline_id").limit(5),
                    [-F.col("total_runs"), F.col("pipeline_id")], [F.col(c) for c in ranked.columns], "top_projects")

    runs = totals.where("part = 'run'").select(F.col("item").alias("id"), "now.status", C.from_micros("now.completed").alias(
        "completed_at"))
    listed = newest.drop("status", "completed_at").join(runs, "id", "left")
    latest = [F.col("triggered_at").isNotNull(), -C.epoch_micros("triggered_at"), -F.col("id")]
    history = _in_order(listed, latest, [F.col(c) for c in newest.columns], "history")
    return summary.crossJoin(daily).crossJoin(trend).crossJoin(top).crossJoin(history)  # five single rows


def overview_of(totals: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Every pipeline with its number of runs and the state of its latest one, newest pipeline first."""
    per = totals.where("part = 'pipeline'").select(F.col("item").alias("id"), "total", "latest")
    return pipelines.join(per, "id", "left").select(
        *pipelines.columns, F.coalesce("total", F.lit(0).cast("long")).alias("total_runs"),
        F.col("latest.status").alias("last_status"), C.from_micros("latest.triggered").alias("last_run_at")
    ).orderBy(F.col("created_at").desc_nulls_first(), F.desc("id"))


def start_dashboard(spark: SparkSession, root: str, out: str, source: str | None = None, as_of: str = "2024-03-31",
                    every: str = "10 seconds") -> list[StreamingQuery]:
    """Start to keep the dashboard under ``out`` fresh; runs until the returned queries are stopped.

    ``root`` holds the stored runs and pipelines, ``source`` (default ``root``) the run
    events.  Starting again with the same ``out`` goes on where the queries stopped.  Read
    the result with ``current_dashboard``.  Which runs are the newest is settled at each start.
    """
    pipelines = read_table(spark, root, "pipelines")
    newest = read_latest(spark, out, "newest")
    if newest is None:
        newest = spark.read.parquet(write_version(H.run_history(read_table(spark, root, "runs"), pipelines), out, "newest", 0))
    make_folder(f"{out}/changes")
    changes = run_changes(read_stream(spark, root, "runs"), read_stream(spark, source or root, "run_events", max_files=100))
    first = (changes.writeStream.queryName(f"run changes {out}").format("parquet").outputMode("append")
             .option("path", f"{out}/changes").option("checkpointLocation", f"{out}/_changes")
             .trigger(processingTime=every).start())

    def renew(totals: DataFrame, batch_id: int) -> None:
        stored = spark.read.parquet(write_version(totals, out, "totals", batch_id))
        write_version(dashboard_of(stored, pipelines, newest, as_of).coalesce(1), out, "dashboard", batch_id)

    ids = [row.id for row in newest.select("id").collect()]  # one page of the history
    totals = running_totals(spark.readStream.schema(CHANGE).parquet(f"{out}/changes"), ids)
    second = (totals.writeStream.queryName(f"totals {out}").outputMode("complete").foreachBatch(renew)
              .option("checkpointLocation", f"{out}/_totals").trigger(processingTime=every).start())
    return [first, second]


def current_dashboard(spark: SparkSession, out: str) -> DataFrame | None:
    """The newest whole dashboard under ``out``, or None before the first one."""
    return read_latest(spark, out, "dashboard")


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals that the newest whole dashboard was made from (see ``running_totals``)."""
    return read_latest(spark, out, "totals", at_most=latest_version(out, "dashboard"))


def drain(queries: list[StreamingQuery]) -> None:
    """Wait until all that has arrived is in the dashboard, then stop its queries."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
