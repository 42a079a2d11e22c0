"""Repository catalog upkeep: users, code-host links, connected repositories.

Changes to stored tables are expressed as joins over a snapshot plus a batch
of changes, returning the next snapshot; deletes are anti-joins.  Tokens,
password hashes and webhook secrets never appear in report outputs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from buildscope.functions import columns as C


def integration_status(users: DataFrame, integrations: DataFrame) -> DataFrame:
    """Each user's link status with profile fields, never the token.

    Should a user hold several links, the lowest integration id speaks.
    """
    prof = (integrations.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min_by(F.struct("github_login", "github_name", "github_avatar_url",
                                   "created_at", "updated_at"), F.col("id")).alias("g")))
    return (users.select(F.col("id").alias("user_id")).join(prof, "user_id", "left")
            .select("user_id", F.col("g").isNotNull().alias("connected"),
                    F.col("g.github_login").alias("github_login"),
                    F.col("g.github_name").alias("github_name"),
                    F.col("g.github_avatar_url").alias("github_avatar_url"),
                    F.col("g.created_at").alias("created_at"),
                    F.col("g.updated_at").alias("updated_at")))


def user_profiles(users: DataFrame, ids: Iterable[int] | None = None,
                  emails: Iterable[str] | None = None) -> DataFrame:
    """Users by id or exact email, without the password hash."""
    if ids is not None or emails is not None:
        cond = F.lit(False)
        if ids is not None:
            cond = cond | F.col("id").isin([int(i) for i in ids])
        if emails is not None:
            cond = cond | F.col("email").isin(list(emails))
        users = users.filter(cond)
    return users.select("id", "email", "role", "created_at")


def account_hooks(integrations: DataFrame, repos: DataFrame,
                  user_ids: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """Hooked repositories of the given users' integrations (to remove on unlink)."""
    chosen = (integrations.filter(F.col("user_id").isin([int(u) for u in user_ids]))
              .select(F.col("id").alias("github_integration_id"), F.col("user_id").alias("iu")))
    return (repos.filter(F.col("webhook_id").isNotNull())
            .join(chosen, "github_integration_id", "inner")
            .select(F.col("iu").alias("user_id"), F.col("id").alias("repository_id"),
                    "webhook_id", "owner", "name"))


def repo_hooks(repos: DataFrame, integrations: DataFrame, keys: DataFrame) -> DataFrame:
    """Repositories matching (user_id, github_repo_id) keys whose integration exists."""
    k = keys.select("user_id", "github_repo_id").distinct()
    live = integrations.select(F.col("id").alias("github_integration_id"))
    return (repos.join(k, ["user_id", "github_repo_id"], "left_semi")
            .join(live, "github_integration_id", "left_semi")
            .select(F.col("id").alias("repository_id"), "user_id", "github_repo_id",
                    "webhook_id", "owner", "name"))


def unlink_accounts(integrations: DataFrame, repos: DataFrame,
                    user_ids: Iterable[int] = (1, 2, 3)):
    """Delete the users' integrations and cascade to repositories.

    Returns (deleted rows as (table_name, id), next integrations, next repos).
    Pipelines and runs are not touched.
    """
    users = [int(u) for u in user_ids]
    gone_int = integrations.filter(F.col("user_id").isin(users)).select("id")
    gone_repo = (repos.join(gone_int.select(F.col("id").alias("github_integration_id"),
                                            F.lit(True).alias("_gi")),
                            "github_integration_id", "left")
                 .filter(F.col("user_id").isin(users) | F.col("_gi").isNotNull())
                 .select("id"))
    deleted = (gone_int.select(F.lit("github_integrations").alias("table_name"), "id")
               .unionByName(gone_repo.select(F.lit("github_repositories").alias("table_name"),
                                             "id")))
    next_int = integrations.join(gone_int, "id", "left_anti")
    next_repos = repos.join(gone_repo, "id", "left_anti")
    return deleted, next_int, next_repos


def disconnect_repos(repos: DataFrame, hooks: DataFrame) -> DataFrame:
    """Next repositories table without the rows ``repo_hooks`` found."""
    return repos.join(hooks.select(F.col("repository_id").alias("id")), "id", "left_anti")


INTEGRATION_COLUMNS = ["id", "user_id", "github_user_id", "github_login", "github_name",
                       "github_avatar_url", "access_token", "created_at", "updated_at"]


def upsert_integrations(current: DataFrame, changes: DataFrame, at: str):
    """Apply link changes keyed by user_id; return (next table, rejected changes).

    ``changes`` has seq, user_id, github_user_id, github_login, github_name,
    github_avatar_url, access_token.  The latest change per user (by seq)
    wins.  A change whose github_user_id is held by another user is rejected;
    of several new users with one github_user_id the first by seq gets it.
    A changed user keeps id, created_at and github_user_id and takes every
    changed field as given, nulls included; updated_at becomes ``at``.  A
    user without a row gets a new id above the current greatest.
    """
    fields = ["github_user_id", "github_login", "github_name", "github_avatar_url",
              "access_token"]
    latest = (changes.groupBy("user_id")
              .agg(F.max_by(F.struct("seq", *fields), F.col("seq")).alias("c"))
              .select("user_id", *[F.col(f"c.{f}").alias(f) for f in ["seq", *fields]]))
    latest = latest.join(current.select("user_id", F.lit(True).alias("known")).distinct(), "user_id", "left")
    holders = current.select(F.col("github_user_id"), F.col("user_id").alias("holder"))
    claims = (latest.filter(F.col("known").isNull() & F.col("github_user_id").isNotNull())
              .groupBy("github_user_id").agg(F.min_by("user_id", "seq").alias("claimant")))
    checked = latest.join(holders, "github_user_id", "left").join(claims, "github_user_id", "left")
    conflict = (F.coalesce(F.col("holder") != F.col("user_id"), F.col("holder").isNotNull())
                | (F.col("known").isNull() & F.coalesce(F.col("claimant") != F.col("user_id"), F.lit(False))))
    rejected = checked.filter(conflict).select("seq", "user_id", "github_user_id",
                                               F.lit("github_user_id_taken").alias("reason"))
    accepted = checked.filter(~conflict).drop("known", "holder", "claimant").dropDuplicates(["user_id"])
    at_ts = F.to_timestamp_ntz(F.lit(at))
    base = current.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))
    cur = current.select(*[F.col(c).alias(f"o_{c}") for c in INTEGRATION_COLUMNS])
    chg = accepted.select(F.col("user_id").alias("n_user_id"), "seq",
                          *[F.col(f).alias(f"n_{f}") for f in fields])
    merged = (cur.join(chg, cur.o_user_id == chg.n_user_id, "full_outer").crossJoin(base))
    changed = F.col("n_user_id").isNotNull()
    exists = F.col("o_id").isNotNull()

    def pick(f):
        return F.when(changed, F.col(f"n_{f}")).otherwise(F.col(f"o_{f}")).alias(f)
    out = merged.select(
        F.when(exists, F.col("o_id")).otherwise(F.col("_base") + F.col("seq")).alias("id"),
        F.coalesce("o_user_id", "n_user_id").alias("user_id"),
        F.when(exists, F.col("o_github_user_id")).otherwise(F.col("n_github_user_id"))
        .alias("github_user_id"),
        pick("github_login"), pick("github_name"), pick("github_avatar_url"),
        pick("access_token"),
        F.when(exists, F.col("o_created_at")).otherwise(at_ts).alias("created_at"),
        F.when(changed, at_ts).otherwise(F.col("o_updated_at")).alias("updated_at"))
    return out, rejected


def search_repos(repos: DataFrame, text: str = "MONO") -> DataFrame:
    """Case-insensitive literal substring match on full_name; '' keeps all."""
    if text == "":
        return repos.select("id", "full_name")
    return (repos.filter(F.lower(F.col("full_name")).contains(F.lower(F.lit(text))))
            .select("id", "full_name"))


def flag_connected(listing: DataFrame, repos: DataFrame) -> DataFrame:
    """Mark each (user_id, github_repo_id) of a listing as connected or not."""
    keys = repos.select("user_id", "github_repo_id", F.lit(True).alias("_c")).dropDuplicates(
        ["user_id", "github_repo_id"])
    return (listing.select("user_id", "github_repo_id").dropDuplicates()
            .join(keys, ["user_id", "github_repo_id"], "left")
            .select("user_id", "github_repo_id", F.col("_c").isNotNull().alias("connected")))


def validate_users(incoming: DataFrame, users: DataFrame) -> DataFrame:
    """Check a bulk user import; first failure wins.

    missing (email or credential null/empty), bad_role (not admin or viewer),
    duplicate (email of an existing user, exact, or of an earlier seq in the
    batch), else accepted.  role_out defaults to viewer.
    """
    existing = users.select("email").filter(F.col("email").isNotNull()).distinct() \
        .withColumn("_exists", F.lit(True))
    first = (incoming.filter(F.col("email").isNotNull())
             .groupBy("email").agg(F.min("seq").alias("_first")))
    x = incoming.join(existing, "email", "left").join(first, "email", "left")
    missing = (F.col("email").isNull() | (F.col("email") == "")
               | F.col("password_hash").isNull() | (F.col("password_hash") == ""))
    bad_role = F.col("role").isNotNull() & ~F.col("role").isin("admin", "viewer")
    dup = F.col("_exists").isNotNull() | (F.col("_first") < F.col("seq"))
    verdict = (F.when(missing, "missing").when(bad_role, "bad_role")
               .when(dup, "duplicate").otherwise("accepted"))
    return x.select("seq", "email", verdict.alias("verdict"),
                    F.coalesce("role", F.lit("viewer")).alias("role_out"))


def validate_connections(requests: DataFrame, integrations: DataFrame,
                         repos: DataFrame) -> DataFrame:
    """Check repository connection requests; first failure wins.

    missing_fields (owner, name, full_name or clone_url null or empty),
    no_integration (the user has no code-host link), already_connected
    (the user already has that github_repo_id, stored or by an
    earlier request that isn't refused itself), else accepted.  The link attached is always the user's
    own (lowest-id) integration, whatever the request claims.
    """
    links = integrations.select("user_id", F.col("id").alias("github_integration_id")) \
        .groupBy("user_id").agg(F.min("github_integration_id").alias("github_integration_id"))
    stored = repos.select("user_id", "github_repo_id", F.lit(True).alias("_stored")) \
        .dropDuplicates(["user_id", "github_repo_id"])
    requests = requests.drop("github_integration_id")
    blank = None
    for c in ["owner", "name", "full_name", "clone_url"]:
        b = F.col(c).isNull() | (F.col(c) == "")
        blank = b if blank is None else blank | b
    first = requests.groupBy("user_id", "github_repo_id").agg(F.min(F.when(~blank, F.col("seq"))).alias("_first"))
    x = (requests.join(links, "user_id", "left")
         .join(stored, ["user_id", "github_repo_id"], "left")
         .join(first, ["user_id", "github_repo_id"], "left"))
    verdict = (F.when(blank | F.col("github_repo_id").isNull(), "missing_fields")
               .when(F.col("github_integration_id").isNull(), "no_integration")
               .when(F.col("_stored").isNotNull() | (F.col("_first") < F.col("seq")),
                     "already_connected")
               .otherwise("accepted"))
    return x.withColumn("verdict", verdict).drop("_stored", "_first")


def claim_pipelines(pipelines: DataFrame, claims: DataFrame) -> DataFrame:
    """Set user_id of unowned pipelines; the earliest claim (by seq) wins.

    ``claims`` has (seq, pipeline_id, user_id).  Owned pipelines keep theirs.
    """
    first = (claims.filter(F.col("pipeline_id").isNotNull())
             .groupBy(F.col("pipeline_id").alias("id"))
             .agg(F.min_by("user_id", "seq").alias("_claim")))
    return (pipelines.join(first, "id", "left")
            .select("id", F.coalesce("user_id", "_claim").alias("user_id"), "repo_url",
                    "repo_name", "branch", "created_at"))


LISTED_REPOSITORY = ("struct<id:long,name:string,full_name:string,owner:struct<login:string>,clone_url:string,"
                     "private:boolean,default_branch:string,description:string,updated_at:string>")


def newest_fetches(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pages of each user's newest complete fetch, and the fetches that are incomplete.

    A fetch is complete if every page's body is a JSON array; an error object, or a body
    cut short, makes it incomplete.  Repeated pages count once.
    """
    pages = pages.dropDuplicates(["fetch_id", "page"])
    fetches = pages.groupBy("user_id", "fetch_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("pages"),
        F.sum(F.json_array_length("body").isNull().cast("int")).alias("failed_pages"))
    newest = fetches.where("failed_pages = 0").groupBy("user_id").agg(
        F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
    return pages.join(newest, ["user_id", "fetch_id"], "left_semi"), fetches.where("failed_pages > 0")


def repo_catalog(pages: DataFrame) -> DataFrame:
    """Flatten listing pages ``(user_id, page, body)`` to one row per listed repository.

    owner.login becomes owner, a null or empty default branch is ``main``, and private
    defaults to false.  A repository that a user's pages list twice counts where it
    stands first.  Bodies that are not JSON arrays yield no rows.
    """
    return _listed(pages).fillna({"private": False})


def _listed(pages: DataFrame) -> DataFrame:
    arrays = pages.where(F.json_array_length("body").isNotNull())
    items = arrays.select("user_id", "page", F.posexplode(F.from_json("body", f"array<{LISTED_REPOSITORY}>")).alias("pos", "r"))
    first = items.where("r.id IS NOT NULL").groupBy("user_id", F.col("r.id").alias("github_repo_id")).agg(
        F.min_by(F.struct("page", "pos", "r"), F.struct("page", "pos")).alias("i"))
    return first.select("user_id", "i.page", "i.pos", "github_repo_id", "i.r.name", "i.r.full_name",
                        F.col("i.r.owner.login").alias("owner"), "i.r.clone_url", "i.r.private",
                        C.or_default(F.col("i.r.default_branch"), "main").alias("default_branch"), "i.r.description")


def compare_listings(repositories: DataFrame, pages: DataFrame) -> DataFrame:
    """How connected repositories stand in their users' newest complete listing.

    ``pages`` as from ``newest_fetches``.  One row for each repository whose user has a
    listing: id, state (same, changed, or gone if not listed), and the listed full_name,
    clone_url, default_branch and private.
    """
    fields = ["full_name", "clone_url", "default_branch", "private"]
    listed = _listed(pages).select("user_id", "github_repo_id", F.struct(*fields).alias("listed"))
    stored = repositories.join(pages.select("user_id").distinct(), "user_id", "left_semi").select(
        "id", "user_id", "github_repo_id", F.struct(*fields).alias("stored"))
    state = F.when(F.col("listed").isNull(), "gone").when(F.col("listed").eqNullSafe(F.col("stored")), "same").otherwise("changed")
    return stored.join(listed, ["user_id", "github_repo_id"], "left").select(
        "id", state.alias("state"), *[f"listed.{c}" for c in fields])


def apply_listings(repositories: DataFrame, compared: DataFrame) -> DataFrame:
    """``repositories`` with the listed values of changed ones; gone ones stay connected as they are."""
    news = compared.where("state = 'changed'").select("id", F.struct("full_name", "clone_url", "default_branch", "private").alias("n"))
    joined = repositories.join(news, "id", "left")
    return joined.select(*[F.when(F.col("n").isNull(), F.col(c)).otherwise(F.col(f"n.{c}")).alias(c)
                           if c in ("full_name", "clone_url", "default_branch", "private") else F.col(c)
                           for c in repositories.columns])


INTEGRATION_STATUS_SQL = """
WITH g AS (
  SELECT user_id, arg_min(struct_pack(github_login, github_name, github_avatar_url, created_at,
                                      updated_at), id) AS g
  FROM github_integrations WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT u.id AS user_id, g.g IS NOT NULL AS connected, g.g.github_login AS github_login,
       g.g.github_name AS github_name, g.g.github_avatar_url AS github_avatar_url,
       g.g.created_at AS created_at, g.g.updated_at AS updated_at
FROM users u LEFT JOIN g ON g.user_id = u.id
"""

USER_PROFILES_SQL = """
SELECT id, email, role, created_at FROM users
"""

ACCOUNT_HOOKS_SQL = """
SELECT i.user_id, r.id AS repository_id, r.webhook_id, r.owner, r.name
FROM github_integrations i JOIN github_repositories r ON r.github_integration_id = i.id
WHERE i.user_id IN (1, 2, 3) AND r.webhook_id IS NOT NULL
"""


UNLINK_ACCOUNTS_SQL = """
SELECT 'github_integrations' AS table_name, id FROM github_integrations WHERE user_id IN (1, 2, 3)
UNION ALL
SELECT 'github_repositories', id FROM github_repositories
WHERE user_id IN (1, 2, 3)
   OR github_integration_id IN (SELECT id FROM github_integrations WHERE user_id IN (1, 2, 3))
"""


SEARCH_REPOS_SQL = """
SELECT id, full_name FROM github_repositories WHERE contains(lower(full_name), 'mono')
"""
