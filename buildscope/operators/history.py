"""Run listings: history pages, run detail, stored logs, stuck runs.

Lookups by a caller's list of ids use ``isin`` literals, which Parquet can
push down as ``In`` filters; the lists are request parameters, not data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from buildscope.functions import columns as C
from buildscope.operators.metrics import latest_run_key

RUN_COLUMNS = ["id", "pipeline_id", "commit_sha", "status", "triggered_at",
               "completed_at", "triggered_by"]


def _ids(values: Iterable[int] | None):
    return None if values is None else [int(v) for v in values]


def run_history(runs: DataFrame, pipelines: DataFrame, pipeline_id: int | None = None,
                limit: int = 20, offset: int = 0) -> DataFrame:
    """A page of runs, newest first, with their pipeline's name and branch.

    Runs without a known pipeline drop out before paging.  Order is
    triggered_at descending with nulls first, then id descending; the sort
    with offset and limit plans as a bounded top-k.
    """
    if pipeline_id is not None:
        runs = runs.filter(F.col("pipeline_id") == F.lit(int(pipeline_id)))
        pipelines = pipelines.filter(F.col("id") == F.lit(int(pipeline_id)))
    joined = runs.join(pipelines.select(F.col("id").alias("pipeline_id"), "repo_name", "branch"),
                       "pipeline_id", "inner")
    return (joined.select(*RUN_COLUMNS, "repo_name", "branch")
            .orderBy(F.col("triggered_at").desc_nulls_first(), F.col("id").desc())
            .offset(offset).limit(limit))


STEP_ITEM = ["id", "name", "command", "status", "exit_code", "started_at", "completed_at"]


def run_detail(runs: DataFrame, pipelines: DataFrame, steps: DataFrame,
               run_ids: Iterable[int] | None = None) -> DataFrame:
    """Each chosen run with its repository name and its steps nested by id.

    Steps are grouped per run first (a run has a bounded number of declared
    steps), sorted by id inside the array, and left-joined so a run without
    steps gets an empty list.
    """
    ids = _ids(run_ids)
    if ids is not None:
        runs = runs.filter(F.col("id").isin(ids))
        steps = steps.filter(F.col("run_id").isin(ids))
    nested = (steps.filter(F.col("run_id").isNotNull())
              .groupBy(F.col("run_id").alias("id"))
              .agg(F.array_sort(F.collect_list(F.struct(*STEP_ITEM))).alias("steps")))
    item_type = nested.schema["steps"].dataType
    base = runs.join(pipelines.select(F.col("id").alias("pipeline_id"), "repo_name"),
                     "pipeline_id", "inner")
    return (base.join(nested, "id", "left")
            .select(*RUN_COLUMNS, "repo_name",
                    F.coalesce("steps", F.array().cast(item_type)).alias("steps")))


def run_logs(logs: DataFrame, run_ids: Iterable[int] | None = None) -> DataFrame:
    """Stored log lines of the chosen runs in insertion (id) order."""
    ids = _ids(run_ids)
    if ids is not None:
        logs = logs.filter(F.col("run_id").isin(ids))
    return logs.select("run_id", "id", "line", "logged_at").orderBy("run_id", "id")


def projects_by_id(pipelines: DataFrame, ids: Iterable[int] = (1, 2, 11, 12, 13)) -> DataFrame:
    """Pipelines whose id is listed; unknown ids give no row."""
    return pipelines.filter(F.col("id").isin(_ids(ids)))


def stuck_runs(runs: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Every run in status ``running`` (any age) whose pipeline exists."""
    return (runs.filter(F.col("status") == "running")
            .join(pipelines.select(F.col("id").alias("pipeline_id"), "repo_url", "branch"),
                  "pipeline_id", "inner")
            .select(F.col("id").alias("run_id"), "pipeline_id", "commit_sha", "repo_url", "branch"))


def requeue_stuck(runs: DataFrame, pipelines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reset stuck runs to pending; return (next runs table, job records).

    Only the status of runs that ``stuck_runs`` lists changes; a running run
    without a known pipeline stays running.  Rerunning changes nothing more.
    """
    known = pipelines.select(F.col("id").alias("pipeline_id"), "repo_url", "branch",
                             F.lit(True).alias("_known"))
    joined = runs.join(known, "pipeline_id", "left")
    stuck = (F.col("status") == "running") & F.col("_known").isNotNull()
    next_runs = joined.select(
        "id", "pipeline_id", "commit_sha",
        F.when(stuck, F.lit("pending")).otherwise(F.col("status")).alias("status"),
        "triggered_at", "completed_at", "triggered_by")
    jobs = joined.filter(stuck).select(
        F.col("id").alias("run_id"), "pipeline_id", "repo_url", "branch",
        C.or_default("commit_sha", "unknown").alias("commit_sha"),
        F.lit(None).cast("string").alias("triggered_by"))
    return next_runs, jobs


def run_display(runs: DataFrame) -> DataFrame:
    """Listing fields as shown: 8-character commit and ``Xm Ys`` duration."""
    micros = C.duration_micros("triggered_at", "completed_at")
    seconds = (micros / F.lit(1_000_000)).cast("long")
    return runs.select("id", C.short_sha("commit_sha", 8).alias("short_sha"),
                       seconds.alias("seconds"),
                       C.format_duration(seconds).alias("duration_text"))


def latest_run_per_pipeline(runs: DataFrame) -> DataFrame:
    """(pipeline_id, last_status, last_run_at, last_run_id) by one aggregation."""
    return (runs.filter(F.col("pipeline_id").isNotNull())
            .groupBy("pipeline_id")
            .agg(F.max_by(F.struct(F.col("status").alias("s"), F.col("triggered_at").alias("t"),
                                   F.col("id").alias("i")), latest_run_key()).alias("l"))
            .select("pipeline_id", F.col("l.s").alias("last_status"),
                    F.col("l.t").alias("last_run_at"), F.col("l.i").alias("last_run_id")))


REPO_PUBLIC = ["id", "user_id", "github_repo_id", "owner", "name", "full_name", "clone_url",
               "default_branch", "private", "webhook_id", "pipeline_id", "connected_at"]


def connected_repos(repos: DataFrame, runs: DataFrame, user_id: int | None = None) -> DataFrame:
    """A user's connected repositories, without secrets, with their latest run.

    Runs are cut to the repositories' pipelines before the latest-run
    aggregation, so a single user's page does not aggregate every run.
    """
    if user_id is not None:
        repos = repos.filter(F.col("user_id") == F.lit(int(user_id)))
    wanted = repos.select("pipeline_id").filter(F.col("pipeline_id").isNotNull())
    latest = latest_run_per_pipeline(runs.join(wanted, "pipeline_id", "left_semi"))
    return (repos.select(*REPO_PUBLIC).join(latest, "pipeline_id", "left")
            .select(*REPO_PUBLIC, "last_status", "last_run_at", "last_run_id")
            .orderBy(F.col("connected_at").desc_nulls_first(), F.col("id").desc()))


def manual_runs(requests: DataFrame, pipelines: DataFrame, runs: DataFrame,
                now: str = "2024-04-01 00:00:00") -> tuple[DataFrame, DataFrame]:
    """One pending manual run per trigger request of a known pipeline.

    ``requests`` has (seq, pipeline_id); seq is unique and positive.  New ids
    are the current greatest run id plus seq, so they are unique, absent from
    ``runs`` and the same if the batch is replayed.  Returns (runs, job records).
    """
    base = runs.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))
    known = pipelines.select(F.col("id").alias("pipeline_id"), "repo_url", "branch")
    made = (requests.join(known, "pipeline_id", "inner").crossJoin(base)
            .select((F.col("_base") + F.col("seq")).alias("run_id"), "pipeline_id",
                    F.lit("manual").alias("commit_sha"), F.lit("pending").alias("status"),
                    F.to_timestamp_ntz(F.lit(now)).alias("triggered_at"),
                    F.lit(None).cast("timestamp_ntz").alias("completed_at"),
                    F.lit("manual").alias("triggered_by"), "repo_url", "branch"))
    new_runs = made.select("run_id", "pipeline_id", "commit_sha", "status", "triggered_at",
                           "completed_at", "triggered_by")
    jobs = made.select("run_id", "pipeline_id", "repo_url", "branch", "commit_sha",
                       F.lit(None).cast("string").alias("triggered_by"))
    return new_runs, jobs


RUN_HISTORY_SQL = """
SELECT r.id, r.pipeline_id, r.commit_sha, r.status, r.triggered_at, r.completed_at, r.triggered_by,
       p.repo_name, p.branch
FROM runs r JOIN pipelines p ON p.id = r.pipeline_id
ORDER BY r.triggered_at DESC NULLS FIRST, r.id DESC
LIMIT 20 OFFSET 0
"""

RUN_LOGS_SQL = """
SELECT run_id, id, line, logged_at FROM logs ORDER BY run_id NULLS FIRST, id
"""

PROJECTS_BY_ID_SQL = """
SELECT * FROM pipelines WHERE id IN (1, 2, 11, 12, 13)
"""

STUCK_RUNS_SQL = """
SELECT r.id AS run_id, r.pipeline_id, r.commit_sha, p.repo_url, p.branch
FROM runs r JOIN pipelines p ON p.id = r.pipeline_id
WHERE r.status = 'running'
"""

REQUEUE_STUCK_SQL = """
SELECT r.id, r.pipeline_id, r.commit_sha,
       CASE WHEN r.status = 'running' AND r.pipeline_id IN (SELECT id FROM pipelines)
            THEN 'pending' ELSE r.status END AS status,
       r.triggered_at, r.completed_at, r.triggered_by
FROM runs r
"""

RUN_DISPLAY_SQL = """
WITH d AS (
  SELECT id, commit_sha,
         CAST(trunc((epoch_us(completed_at) - epoch_us(triggered_at)) / 1000000) AS BIGINT) AS s
  FROM runs
)
SELECT id, left(commit_sha, 8) AS short_sha, s AS seconds,
       CASE WHEN s >= 0 THEN CAST(s // 60 AS VARCHAR) || 'm ' || CAST(s % 60 AS VARCHAR) || 's' END
         AS duration_text
FROM d
"""

CONNECTED_REPOS_SQL = """
WITH ranked AS (
  SELECT pipeline_id, status, triggered_at, id,
         row_number() OVER (PARTITION BY pipeline_id
                            ORDER BY triggered_at DESC NULLS FIRST, id DESC) AS rn
  FROM runs WHERE pipeline_id IS NOT NULL
)
SELECT g.id, g.user_id, g.github_repo_id, g.owner, g.name, g.full_name, g.clone_url,
       g.default_branch, g.private, g.webhook_id, g.pipeline_id, g.connected_at,
       r.status AS last_status, r.triggered_at AS last_run_at, r.id AS last_run_id
FROM github_repositories g LEFT JOIN ranked r ON r.pipeline_id = g.pipeline_id AND r.rn = 1
ORDER BY g.connected_at DESC NULLS FIRST, g.id DESC
"""
