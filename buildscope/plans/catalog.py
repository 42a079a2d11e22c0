"""Jobs that report on and change the repository catalog under ``root``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildscope.operators import catalog as K
from buildscope.operators.quality import constraint_violations as _violations
from buildscope.plans.store import write_result
from buildscope.schemas import STORED_TABLES
from buildscope.session import new_work_dir
from buildscope.sources.tables import read_table


def integration_status(spark: SparkSession, root: str) -> DataFrame:
    return K.integration_status(read_table(spark, root, "users"),
                                read_table(spark, root, "github_integrations"))


def user_profiles(spark: SparkSession, root: str, ids: Iterable[int] | None = None,
                  emails: Iterable[str] | None = None) -> DataFrame:
    return K.user_profiles(read_table(spark, root, "users"), ids, emails)


def account_hooks(spark: SparkSession, root: str,
                  user_ids: Iterable[int] = (1, 2, 3)) -> DataFrame:
    return K.account_hooks(read_table(spark, root, "github_integrations"),
                           read_table(spark, root, "github_repositories"), user_ids)


def repo_hooks(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    return K.repo_hooks(read_table(spark, root, "github_repositories"),
                        read_table(spark, root, "github_integrations"), keys)


def unlink_accounts(spark: SparkSession, root: str, user_ids: Iterable[int] = (1, 2, 3),
                    out: str | None = None) -> DataFrame:
    """Delete the users' links with cascade; write both next tables.

    Returns the deleted rows (table_name, id).
    """
    out = out or new_work_dir(spark, "unlink_accounts")
    deleted, nxt_int, nxt_repo = K.unlink_accounts(
        read_table(spark, root, "github_integrations"),
        read_table(spark, root, "github_repositories"), user_ids)
    deleted = write_result(spark, deleted, "deleted", f"{out}/deleted")
    nxt_int.write.mode("overwrite").parquet(f"{out}/github_integrations.parquet")
    nxt_repo.write.mode("overwrite").parquet(f"{out}/github_repositories.parquet")
    return deleted


def disconnect_repos(spark: SparkSession, root: str, keys: DataFrame,
                     out: str | None = None) -> DataFrame:
    """Remove the connections ``repo_hooks`` finds; write and return the next table."""
    out = out or new_work_dir(spark, "disconnect_repos")
    repos = read_table(spark, root, "github_repositories")
    hooks = K.repo_hooks(repos, read_table(spark, root, "github_integrations"), keys)
    return write_result(spark, K.disconnect_repos(repos, hooks), "github_repositories",
                        f"{out}/github_repositories.parquet")


def upsert_integrations(spark: SparkSession, root: str, changes: DataFrame, at: str,
                        out: str | None = None) -> DataFrame:
    """Apply link changes; write the next table and the rejected changes."""
    out = out or new_work_dir(spark, "upsert_integrations")
    nxt, rejected = K.upsert_integrations(read_table(spark, root, "github_integrations"),
                                          changes, at)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return write_result(spark, nxt, "github_integrations", f"{out}/github_integrations.parquet")


def search_repos(spark: SparkSession, root: str, text: str = "MONO") -> DataFrame:
    return K.search_repos(read_table(spark, root, "github_repositories"), text)


def flag_connected(spark: SparkSession, root: str, listing: DataFrame) -> DataFrame:
    return K.flag_connected(listing, read_table(spark, root, "github_repositories"))


def validate_users(spark: SparkSession, root: str, incoming: DataFrame) -> DataFrame:
    return K.validate_users(incoming, read_table(spark, root, "users"))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "connection_requests").dropDuplicates(["seq"])


def validate_connections(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    """Check connection requests (default: the stored ones); the first failure wins."""
    requests = requests if requests is not None else _requests(spark, root)
    return K.validate_connections(requests, read_table(spark, root, "github_integrations"),
                                  read_table(spark, root, "github_repositories"))


def connect_repos(spark: SparkSession, root: str, requests: DataFrame | None = None,
                  at: str = "2024-04-01 00:00:00", out: str | None = None) -> DataFrame:
    """Append accepted connection requests, each bound to a got-or-created pipeline.

    Requests (default: the stored ones) are validated first; accepted ones get their pipeline by
    (clone_url, default branch) exactly as pushes do, new keys creating one
    pipeline owned by the requester.  Writes the next pipelines and
    repositories tables and returns the appended repository rows.
    """
    from buildscope.operators import ingest as I
    out = out or new_work_dir(spark, "connect_repos")
    repos = read_table(spark, root, "github_repositories")
    integrations = read_table(spark, root, "github_integrations")
    pipelines = read_table(spark, root, "pipelines")
    requests = requests if requests is not None else _requests(spark, root)
    checked = K.validate_connections(requests, integrations, repos)
    ok = checked.filter(F.col("verdict") == "accepted").withColumn(
        "default_branch", F.coalesce(F.nullif("default_branch", F.lit("")), F.lit("main")))
    keys = ok.select("seq", F.col("clone_url").alias("repo_url"),
                     F.col("full_name").alias("repo_name"),
                     F.col("default_branch").alias("branch"),
                     F.lit(None).cast("long").alias("bound_pipeline_id"),
                     F.to_timestamp_ntz(F.lit(at)).alias("received_at"))
    resolved, new_pipes = I.resolve_pipelines(keys, pipelines)
    owners = ok.select(F.col("seq").alias("first_seq"), "user_id")
    owned = (new_pipes.drop("user_id").join(owners, "first_seq", "left")
             .select("id", "user_id", "repo_url", "repo_name", "branch", "created_at"))
    base = repos.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))
    added = (ok.join(resolved.select("seq", "pipeline_id"), "seq", "left").crossJoin(base)
             .select((F.col("_base") + F.col("seq")).alias("id"), "user_id",
                     "github_integration_id", "github_repo_id", "owner", "name", "full_name",
                     "clone_url", "default_branch",
                     F.coalesce("private", F.lit(False)).alias("private"), "webhook_id",
                     "webhook_secret", "pipeline_id",
                     F.to_timestamp_ntz(F.lit(at)).alias("connected_at")))
    added = write_result(spark, added, "added", f"{out}/added")
    pipelines.unionByName(owned).write.mode("overwrite").parquet(f"{out}/pipelines.parquet")
    repos.unionByName(added).write.mode("overwrite").parquet(
        f"{out}/github_repositories.parquet")
    return added


def claim_projects(spark: SparkSession, root: str, claims: DataFrame) -> DataFrame:
    return K.claim_pipelines(read_table(spark, root, "pipelines"), claims)


def repo_catalog(spark: SparkSession, root: str) -> DataFrame:
    """All repositories in each user's newest complete listing."""
    pages, _ = K.newest_fetches(read_table(spark, root, "listing_pages"))
    return K.repo_catalog(pages)


def sync_repo_listings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Correct connected repositories that were renamed, moved or given another default branch.

    Writes the next ``github_repositories`` table and the ``incomplete_fetches`` under
    ``out``; returns how each repository compares with its user's newest listing.
    """
    out = out or new_work_dir(spark, "sync_repo_listings")
    repositories = read_table(spark, root, "github_repositories")
    pages, incomplete = K.newest_fetches(read_table(spark, root, "listing_pages"))
    incomplete.write.mode("overwrite").parquet(f"{out}/incomplete_fetches")
    compared = write_result(spark, K.compare_listings(repositories, pages), "compared", f"{out}/compared")
    K.apply_listings(repositories, compared).write.mode("overwrite").parquet(f"{out}/github_repositories.parquet")
    return compared


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return _violations({n: read_table(spark, root, n) for n in STORED_TABLES})
