"""Jobs behind the run listings, reading the stored tables under ``root``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from buildscope.operators import history as H
from buildscope.plans.store import write_result
from buildscope.sources.tables import read_table


def run_history(spark: SparkSession, root: str, pipeline_id: int | None = None,
                limit: int = 20, offset: int = 0) -> DataFrame:
    return H.run_history(read_table(spark, root, "runs"), read_table(spark, root, "pipelines"),
                         pipeline_id, limit, offset)


def run_detail(spark: SparkSession, root: str, run_ids: Iterable[int] | None = None) -> DataFrame:
    return H.run_detail(read_table(spark, root, "runs"), read_table(spark, root, "pipelines"),
                        read_table(spark, root, "steps"), run_ids)


def run_logs(spark: SparkSession, root: str, run_ids: Iterable[int] | None = None) -> DataFrame:
    return H.run_logs(read_table(spark, root, "logs"), run_ids)


def projects_by_id(spark: SparkSession, root: str,
                   ids: Iterable[int] = (1, 2, 11, 12, 13)) -> DataFrame:
    return H.projects_by_id(read_table(spark, root, "pipelines"), ids)


def stuck_runs(spark: SparkSession, root: str) -> DataFrame:
    return H.stuck_runs(read_table(spark, root, "runs"), read_table(spark, root, "pipelines"))


def requeue_stuck(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reset stuck runs to pending; write the next runs table and job records.

    Returns the next runs table as written under ``out``.
    """
    from buildscope.session import new_work_dir
    out = out or new_work_dir(spark, "requeue_stuck")
    next_runs, jobs = H.requeue_stuck(read_table(spark, root, "runs"),
                                      read_table(spark, root, "pipelines"))
    jobs.write.mode("overwrite").parquet(f"{out}/jobs")
    return write_result(spark, next_runs, "runs", f"{out}/runs")


def run_display(spark: SparkSession, root: str) -> DataFrame:
    return H.run_display(read_table(spark, root, "runs"))


def connected_repos(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    return H.connected_repos(read_table(spark, root, "github_repositories"),
                             read_table(spark, root, "runs"), user_id)


def manual_runs(spark: SparkSession, root: str, requests: DataFrame,
                now: str = "2024-04-01 00:00:00", out: str | None = None) -> DataFrame:
    """Create pending manual runs for ``requests`` (seq, pipeline_id).

    Appends the new runs and their job records under ``out`` and returns the
    new runs.
    """
    from buildscope.session import new_work_dir
    out = out or new_work_dir(spark, "manual_runs")
    new_runs, jobs = H.manual_runs(requests, read_table(spark, root, "pipelines"),
                                   read_table(spark, root, "runs"), now)
    jobs.write.mode("overwrite").parquet(f"{out}/jobs")
    return write_result(spark, new_runs, "runs", f"{out}/runs")
