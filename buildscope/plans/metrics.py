"""Jobs behind the metrics dashboard, reading the stored tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildscope.operators import metrics as M
from buildscope.plans.store import write_result
from buildscope.sources.tables import read_table


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.run_summary(read_table(spark, root, "runs"))


def runs_per_day(spark: SparkSession, root: str, as_of: str = "2024-03-31") -> DataFrame:
    return M.runs_per_day(read_table(spark, root, "runs"), as_of)


def duration_trend(spark: SparkSession, root: str, as_of: str = "2024-03-31") -> DataFrame:
    return M.duration_trend(read_table(spark, root, "runs"), as_of)


def top_projects(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return M.top_projects(read_table(spark, root, "pipelines"), read_table(spark, root, "runs"), k)


def project_overview(spark: SparkSession, root: str) -> DataFrame:
    return M.project_overview(read_table(spark, root, "pipelines"), read_table(spark, root, "runs"))


def project_health(spark: SparkSession, root: str) -> DataFrame:
    return M.project_health(read_table(spark, root, "pipelines"), read_table(spark, root, "runs"))


def metrics_report(spark: SparkSession, root: str, as_of: str = "2024-03-31",
                   out: str | None = None) -> DataFrame:
    """Build the metrics document from one scan of runs and write it.

    The grouping-set partials are written first (the single scan), then the
    document is built from them and written as JSON text under ``out`` (a
    fresh folder under the shared work folder by default).
    """
    from buildscope.session import new_work_dir
    out = out or new_work_dir(spark, "metrics_report")

    def store(df):
        return write_result(spark, df, "partials", f"{out}/partials")

    doc = M.metrics_report(read_table(spark, root, "pipelines"),
                           read_table(spark, root, "runs"), as_of, materialize=store)
    return write_result(spark, doc, "metrics_report", f"{out}/report")
