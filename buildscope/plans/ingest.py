"""Push ingestion jobs over the delivery archive under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildscope.operators import ingest as I
from buildscope.plans.store import write_result
from buildscope.session import new_work_dir
from buildscope.sources.tables import read_table


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Archived deliveries with an explicit schema; headers lifted by name."""
    return I.lift_headers(read_table(spark, root, "deliveries"))


def verify_deliveries(spark: SparkSession, root: str) -> DataFrame:
    v = I.verify_deliveries(read_deliveries(spark, root),
                            read_table(spark, root, "github_repositories"))
    return v.select("seq", "github_repo_id", "user_id", "pipeline_id", "valid")


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return I.classify_deliveries(I.verify_deliveries(
        read_deliveries(spark, root), read_table(spark, root, "github_repositories")))


def classify_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _classified(spark, root).select("seq", "verdict")


def parse_pushes(spark: SparkSession, root: str) -> DataFrame:
    return I.parse_pushes(_classified(spark, root)).select(
        "seq", "github_repo_id", "repo_url", "repo_name", "branch", "commit_sha", "triggered_by")


def _resolved(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Resolved pushes and all outputs derived from them.

    Deliveries are verified once and pushes resolved once; both are stored
    under ``out``.
    """
    classified = write_result(spark, _classified(spark, root), "classified", f"{out}/classified")
    parts = I.ingest_classified(
        classified, read_table(spark, root, "pipelines"), read_table(spark, root, "runs"),
        materialize=lambda df: write_result(spark, df, "resolved", f"{out}/resolved"))
    return spark.read.parquet(f"{out}/resolved"), parts


def resolve_projects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pipeline of every accepted push.

    Writes the next ``pipelines`` table with the new rows appended, and the
    pushes that can't create a pipeline to ``quarantine``, under ``out``.
    """
    out = out or new_work_dir(spark, "resolve_projects")
    resolved, parts = _resolved(spark, root, out)
    (read_table(spark, root, "pipelines").unionByName(parts["pipelines"])
     .write.mode("overwrite").parquet(f"{out}/pipelines.parquet"))
    (parts["quarantine"].filter(F.col("reason") == "no_repository")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return resolved.select("seq", "pipeline_id", "created")


def runs_from_pushes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One pending run for every accepted push with a pipeline.

    Writes the next ``runs`` table with the new rows appended, and the ``jobs``
    records that start them, under ``out``.
    """
    out = out or new_work_dir(spark, "runs_from_pushes")
    _, parts = _resolved(spark, root, out)
    runs = read_table(spark, root, "runs")
    added = parts["runs"].withColumnRenamed("run_id", "id").select(*runs.columns)
    runs.unionByName(added).write.mode("overwrite").parquet(f"{out}/runs.parquet")
    parts["jobs"].write.mode("overwrite").parquet(f"{out}/jobs")
    return parts["runs"]


def ingest_push_deliveries(spark: SparkSession, root: str, out: str | None = None,
                           raw: DataFrame | None = None) -> DataFrame:
    """Whole batch ingestion; writes next pipelines, new runs, jobs, quarantine.

    The classified deliveries (signatures checked once) and the resolved
    pushes are persisted and every output is derived from those copies.  Outputs go to
    ``out`` (a fresh work folder by default): the next ``pipelines`` table,
    the appended ``runs`` rows, ``jobs`` and ``quarantine``.  Every output is
    a pure function of the input tables, so a rerun rewrites the same rows.
    Returns the per-delivery result.
    """
    out = out or new_work_dir(spark, "ingest_push_deliveries")
    pipelines = read_table(spark, root, "pipelines")
    raw = raw if raw is not None else read_table(spark, root, "deliveries")
    classified = I.classify(raw, read_table(spark, root, "github_repositories")).persist()
    kept = [classified]

    def store(df: DataFrame) -> DataFrame:
        kept.append(df.persist())
        return kept[-1]

    parts = I.ingest_classified(classified, pipelines, read_table(spark, root, "runs"),
                                materialize=store)
    result = write_result(spark, parts["result"], "result", f"{out}/result")
    pipelines.unionByName(parts["pipelines"]).write.mode("overwrite").parquet(
        f"{out}/pipelines.parquet")
    parts["runs"].write.mode("overwrite").parquet(f"{out}/new_runs")
    parts["jobs"].write.mode("overwrite").parquet(f"{out}/jobs")
    parts["quarantine"].write.mode("overwrite").parquet(f"{out}/quarantine")
    for df in kept:
        df.unpersist()
    return result


def delivery_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    return I.delivery_redeliveries(read_deliveries(spark, root))


def push_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return I.push_activity_daily(I.parse_pushes(_classified(spark, root)))

