"""Connecting requested repositories, and merging pipelines that stand for the same branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildscope.operators import catalog as K
from buildscope.operators.ingest import resolve_pipelines
from buildscope.operators.rows import append_rows
from buildscope.plans.store import latest_version, read_latest, version_path, write_result, write_version
from buildscope.session import new_work_dir
from buildscope.sources.tables import read_table


def read_onboarded(spark: SparkSession, root: str, store: str, name: str) -> DataFrame:
    """``pipelines`` or ``github_repositories`` with all that finished calls wrote to ``store``."""
    last = latest_version(store, "report")
    return read_table(spark, root, name) if last is None else read_latest(spark, store, name, at_most=last)


def onboard_repositories(spark: SparkSession, root: str, store: str | None = None,
                         now: str = "2024-04-01 00:00:00") -> DataFrame:
    """Handle all new connection requests as if one by one in seq order.

    A request is refused if it lacks a field, its user has no linked account, or the user
    has the repository already.  Others get the pipeline of their clone URL and default
    branch (main if null), or a new one that belongs to the first requester.  That
    one also becomes the owner of an existing pipeline without an owner.

    Writes the next pipelines and github_repositories and the refused requests under
    ``store``, and last the report, which makes them count: a call that dies midway has
    changed nothing, and a later call skips requests handled before.  Returns the report,
    one row for each request of this call.
    """
    store = (store or new_work_dir(spark, "onboard_repositories")).rstrip("/")
    last = latest_version(store, "report")
    version = 0 if last is None else last + 1
    pipelines, repositories = (read_onboarded(spark, root, store, name) for name in ("pipelines", "github_repositories"))
    requests = read_table(spark, root, "connection_requests").dropDuplicates(["seq"])
    if version:
        handled = spark.read.parquet(*[version_path(store, "report", n) for n in range(version)])
        requests = requests.join(handled.select("seq"), "seq", "left_anti")
    verdict = F.when(F.col("verdict") == "accepted", "connected").when(
        F.col("verdict") == "no_integration", "not_linked").otherwise(F.col("verdict"))
    checked = write_result(spark, K.validate_connections(
        requests, read_table(spark, root, "github_integrations"), repositories).withColumns(
        {"verdict": verdict, "default_branch": F.coalesce("default_branch", F.lit("main"))}), "checked-requests")
    accepted = checked.where("verdict = 'connected'")

    resolved, made = resolve_pipelines(accepted.select(
        "seq", F.col("clone_url").alias("repo_url"), F.col("full_name").alias("repo_name"),
        F.col("default_branch").alias("branch"), F.lit(None).cast("long").alias("bound_pipeline_id"),
        F.to_timestamp_ntz(F.lit(now)).alias("received_at")), pipelines)
    placed = write_result(spark, accepted.drop("verdict").join(resolved.select("seq", "pipeline_id"), "seq"), "placed-requests")
    # the first request of each pipeline makes it, or owns it if nobody did
    firsts = placed.groupBy("pipeline_id").agg(F.min("seq").alias("seq"), F.min_by("user_id", "seq").alias("first_user"))
    known = pipelines.select(F.col("id").alias("pipeline_id"), F.col("user_id").alias("owner"), F.lit(True).alias("known"))
    taken = write_result(spark, firsts.join(known, "pipeline_id", "left").select(
        "seq", "pipeline_id", "first_user", F.col("known").isNull().alias("created"),
        (F.col("known").isNotNull() & F.col("owner").isNull()).alias("claimed")), "taken-pipelines")

    owners = taken.where("created OR claimed").select(F.col("pipeline_id").alias("id"), "first_user")
    every = pipelines.unionByName(made.drop("first_seq")).join(owners, "id", "left")
    write_version(every.select(*[F.coalesce("user_id", "first_user").alias(c) if c == "user_id" else F.col(c)
                                 for c in pipelines.columns]), store, "pipelines", version)
    base = repositories.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    write_version(repositories.unionByName(append_rows(repositories, placed, "github_repositories", now)),
                  store, "github_repositories", version)
    write_version(checked.where("verdict <> 'connected'"), store, "refused_requests", version)
    first = taken.select("seq", "created", "claimed")
    report = checked.select("seq", "verdict").join(placed.select("seq", "pipeline_id"), "seq", "left").join(first, "seq", "left")
    connected = F.col("verdict") == "connected"
    return spark.read.parquet(write_version(report.select(
        "seq", "verdict", F.when(connected, F.col("seq") + base).alias("repository_id"), "pipeline_id",
        *[F.when(connected, F.coalesce(c, F.lit(False))).alias(c) for c in ("created", "claimed")]), store, "report", version))


def merge_projects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge pipelines equal in repo_url and branch into the one with the lowest id.

    Runs and connected repositories follow to the pipeline that stays.  If that has no
    owner, it gets the first one of its group.  Writes the next pipelines, runs and
    github_repositories under ``out``; running the job on these merges nothing more.
    Returns one row for each pipeline merged away.
    """
    out = (out or new_work_dir(spark, "merge_projects")).rstrip("/")
    pipelines = read_table(spark, root, "pipelines")
    groups = pipelines.groupBy("repo_url", "branch").agg(
        F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n"),
        F.min_by("user_id", F.when(F.col("user_id").isNotNull(), F.col("id"))).alias("owner_id")).where("n > 1")
    merged = write_result(spark, pipelines.join(groups, ["repo_url", "branch"]).where("id <> kept_id").select(
        F.col("id").alias("pipeline_id"), "kept_id", "owner_id"), "merged-pipelines")

    owners = merged.select(F.col("kept_id").alias("id"), "owner_id").distinct()
    left = pipelines.join(merged.select(F.col("pipeline_id").alias("id")), "id", "left_anti").join(owners, "id", "left")
    write_result(spark, left.select(*[F.coalesce("user_id", "owner_id").alias(c) if c == "user_id" else F.col(c)
                                      for c in pipelines.columns]), "pipelines", f"{out}/pipelines.parquet")
    report = merged
    for name, count in (("runs", "runs"), ("github_repositories", "repositories")):
        table = read_table(spark, root, name)
        moved = table.join(merged.select("pipeline_id", "kept_id"), "pipeline_id", "left")
        write_result(spark, moved.select(*[F.coalesce("kept_id", c).alias(c) if c == "pipeline_id" else F.col(c)
                                           for c in table.columns]), name, f"{out}/{name}.parquet")
        report = report.join(table.groupBy("pipeline_id").agg(F.count(F.lit(1)).alias(count)), "pipeline_id", "left")
    return write_result(spark, report.select("pipeline_id", "kept_id", "owner_id", *[
        F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("runs", "repositories")]), "report", f"{out}/report")


MERGE_PROJECTS_SQL = """
WITH g AS (
  SELECT repo_url, branch, min(id) AS kept_id, arg_min(user_id, id) FILTER (user_id IS NOT NULL) AS owner_id
  FROM pipelines GROUP BY ALL
)
SELECT p.id AS pipeline_id, g.kept_id, g.owner_id,
       (SELECT count(*) FROM runs r WHERE r.pipeline_id = p.id) AS runs,
       (SELECT count(*) FROM github_repositories r WHERE r.pipeline_id = p.id) AS repositories
FROM pipelines p JOIN g ON p.repo_url = g.repo_url AND p.branch = g.branch AND p.id <> g.kept_id
"""
