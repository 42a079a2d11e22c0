"""Push ingestion: verify webhook deliveries, classify them, parse pushes,
get or create their pipelines and create pending runs.

Everything is a bulk job over a table (or a micro-batch) of deliveries:

* signatures are checked with an HMAC-SHA256 built from Spark's ``sha2``,
  with the key pads computed once per repository before the join;
* the repository lookup is one aggregate per github_repo_id (lowest id wins)
  joined to the deliveries;
* new pipelines come from one aggregate per (repo_url, branch).

New ids are ``base + seq`` where ``base`` is the greatest id of the input
snapshot and ``seq`` the delivery's unique arrival number, so ids are unique,
absent from the snapshot and identical when the same input is processed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from buildscope import schemas
from buildscope.functions import columns as C

SHARED_SECRET = "gw-secret-5e0c2b9d41f7a38c"


def _header(name: str):
    """Value of a header, its name matched in any case; null when absent."""
    hit = F.filter(F.map_entries("headers"), lambda e: F.lower(e["key"]) == name)
    return F.try_element_at(hit, F.lit(1))["value"]


def lift_headers(raw: DataFrame) -> DataFrame:
    """One row per distinct seq with event, signature and delivery id lifted.

    Exact repeats of a seq are copies and count once.  Header values are
    kept byte for byte; a missing header is null.
    """
    return (raw.dropDuplicates(["seq"])
            .select("seq", "received_at",
                    _header("x-github-event").alias("event"),
                    _header("x-hub-signature-256").alias("signature"),
                    _header("x-github-delivery").alias("delivery_id"),
                    "body"))


def repo_secrets(repos: DataFrame) -> DataFrame:
    """Per github_repo_id the lowest-id connection and its HMAC key pads."""
    conn = (repos.filter(F.col("github_repo_id").isNotNull())
            .groupBy("github_repo_id")
            .agg(F.min_by(F.struct("user_id", "pipeline_id", "webhook_secret"), F.col("id"))
                 .alias("c")))
    ipad, opad = C.hmac_pads(F.col("c.webhook_secret"))
    return conn.select("github_repo_id", F.col("c.user_id").alias("user_id"),
                       F.col("c.pipeline_id").alias("bound_pipeline_id"),
                       ipad.alias("ipad"), opad.alias("opad"))


def verify_deliveries(deliveries: DataFrame, repos: DataFrame,
                      shared_secret: str = SHARED_SECRET) -> DataFrame:
    """Check each delivery's signature; attach the connected user and pipeline.

    ``deliveries`` is the output of ``lift_headers``.  The key is the
    repository's webhook secret (lowest-id connection of the body's
    repository.id) or, for an unknown repository, the shared secret.  A null
    body is signed as ``{}``.  A missing or different header is invalid.
    """
    body = F.from_json("body", schemas.PUSH_BODY)
    d = deliveries.withColumn("github_repo_id", body["repository"]["id"])
    spark = deliveries.sparkSession
    g_ipad, g_opad = C.hmac_pads(F.lit(shared_secret))
    shared = spark.range(1).select(g_ipad.alias("g_ipad"), g_opad.alias("g_opad"))
    x = (d.join(repo_secrets(repos), "github_repo_id", "left")
         .crossJoin(F.broadcast(shared)))
    connected = F.col("ipad").isNotNull()
    ipad = F.when(connected, F.col("ipad")).otherwise(F.col("g_ipad"))
    opad = F.when(connected, F.col("opad")).otherwise(F.col("g_opad"))
    payload = F.coalesce(F.col("body"), F.lit("{}")).cast("binary")
    expected = F.concat(F.lit("sha256="), C.hmac_sha256_hex(ipad, opad, payload))
    valid = F.coalesce(F.col("signature") == expected, F.lit(False))
    return x.select("seq", "received_at", "event", "signature", "delivery_id", "body",
                    "github_repo_id", "user_id",
                    F.col("bound_pipeline_id").alias("pipeline_id"),
                    valid.alias("valid"))


def classify_deliveries(verified: DataFrame) -> DataFrame:
    """rejected (bad signature), ignored (not a push), else accepted."""
    verdict = (F.when(~F.col("valid"), "rejected")
               .when(F.col("event").isNull() | (F.col("event") != "push"), "ignored")
               .otherwise("accepted"))
    return verified.withColumn("verdict", verdict)


def parse_pushes(classified: DataFrame) -> DataFrame:
    """Repository, branch, commit and pusher of every accepted push."""
    b = F.from_json("body", schemas.PUSH_BODY)
    return (classified.filter(F.col("verdict") == "accepted")
            .select("seq", "received_at",
                    b["repository"]["id"].alias("github_repo_id"),
                    b["repository"]["clone_url"].alias("repo_url"),
                    b["repository"]["full_name"].alias("repo_name"),
                    C.branch_of(b["ref"]).alias("branch"),
                    b["after"].alias("commit_sha"),
                    C.or_default(b["pusher"]["name"], "github").alias("triggered_by"),
                    F.col("pipeline_id").alias("bound_pipeline_id")))


def resolve_pipelines(pushes: DataFrame, pipelines: DataFrame, base: int | None = None):
    """Get or create the pipeline of every push.

    ``pushes`` has seq, repo_url, repo_name, branch, bound_pipeline_id and
    received_at.  A bound pipeline wins whatever the branch; else the lowest
    pipelines.id with equal (repo_url, branch); else one new pipeline per new
    key, named and dated after its first push by seq.  Pushes without
    repo_url or repo_name get no pipeline (created null).

    New ids are ``base + first seq`` of the key; ``base`` defaults to the
    greatest pipelines id.  A stream passes the base of its starting
    snapshot, so keys created in different batches never collide and get
    the same ids as a batch run over the whole feed; a later batch's push
    to a pipeline an earlier batch created also reports created.

    Returns (resolved: seq, pipeline_id, created; new pipelines with
    first_seq).
    """
    if base is None:
        base_df = pipelines.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))
        made_here = F.lit(False)
    else:
        base_df = pipelines.sparkSession.range(1).select(F.lit(int(base)).cast("long").alias("_base"))
        # Pipelines above the starting base were created by this ingestion.
        made_here = F.col("bound_pipeline_id").isNull() & (F.col("match_id") > F.lit(int(base)))
    existing = (pipelines.filter(F.col("repo_url").isNotNull() & F.col("branch").isNotNull())
                .groupBy("repo_url", "branch").agg(F.min("id").alias("match_id")))
    usable = F.col("repo_url").isNotNull() & F.col("repo_name").isNotNull()
    p = pushes.withColumn("_usable", usable)
    looked = p.join(existing, ["repo_url", "branch"], "left")
    needs_new = (F.col("_usable") & F.col("bound_pipeline_id").isNull()
                 & F.col("match_id").isNull())
    new_keys = (looked.filter(needs_new)
                .groupBy("repo_url", "branch")
                .agg(F.min_by(F.struct("seq", "repo_name", "received_at"), F.col("seq")).alias("f"))
                .crossJoin(base_df)
                .select((F.col("_base") + F.col("f.seq")).alias("new_id"), "repo_url", "branch",
                        F.col("f.seq").alias("first_seq"), F.col("f.repo_name").alias("repo_name"),
                        F.col("f.received_at").alias("created_at")))
    resolved = (looked.join(new_keys.select("repo_url", "branch", "new_id"),
                            ["repo_url", "branch"], "left")
                .select("seq",
                        F.when(~F.col("_usable"), F.lit(None).cast("long"))
                        .otherwise(F.coalesce("bound_pipeline_id", "match_id", "new_id"))
                        .alias("pipeline_id"),
                        F.when(~F.col("_usable"), F.lit(None).cast("boolean"))
                        .otherwise(needs_new | made_here).alias("created")))
    new_pipes = new_keys.select(F.col("new_id").alias("id"), F.lit(None).cast("long").alias("user_id"),
                                "repo_url", "repo_name", "branch", "created_at", "first_seq")
    return resolved, new_pipes


def runs_from_pushes(pushes: DataFrame, resolved: DataFrame, runs: DataFrame,
                     base: int | None = None):
    """One pending run and job record per push with a pipeline.

    Returns (runs rows with seq, job records).  run_id = greatest run id of
    the snapshot + seq, so a replay of the same seq gets the same id.
    """
    if base is None:
        base = runs.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))
    else:
        base = runs.sparkSession.range(1).select(F.lit(int(base)).cast("long").alias("_base"))
    x = (pushes.join(resolved, "seq", "inner").filter(F.col("pipeline_id").isNotNull())
         .crossJoin(base))
    made = x.select("seq", (F.col("_base") + F.col("seq")).alias("run_id"), "pipeline_id",
                    "branch", "commit_sha", F.lit("pending").alias("status"),
                    F.col("received_at").alias("triggered_at"),
                    F.lit(None).cast("timestamp_ntz").alias("completed_at"), "triggered_by",
                    "repo_url")
    new_runs = made.drop("repo_url")
    jobs = made.select("run_id", "pipeline_id", "repo_url", "branch", "commit_sha", "triggered_by")
    return new_runs, jobs


def classify(raw: DataFrame, repos: DataFrame, shared_secret: str = SHARED_SECRET) -> DataFrame:
    """Lift headers, verify signatures and classify every distinct delivery."""
    return classify_deliveries(verify_deliveries(lift_headers(raw), repos, shared_secret))


def ingest_classified(classified: DataFrame, pipelines: DataFrame, runs: DataFrame,
                      pipeline_base: int | None = None, run_base: int | None = None,
                      materialize=None) -> dict[str, DataFrame]:
    """Ingestion after classification.

    Returns the per-delivery result (seq, verdict, reason, pipeline_id,
    created, run_id), the new pipelines, the new runs, the job records and
    the quarantined deliveries.  An accepted push without repo_url or
    repo_name is rejected with reason no_repository.  ``materialize``, if
    given, stores the resolved pushes once (e.g. as a written table) so the
    outputs derived from them do not recompute the resolution.
    """
    pushes = parse_pushes(classified)
    resolved, new_pipes = resolve_pipelines(pushes, pipelines, pipeline_base)
    new_runs, jobs = runs_from_pushes(pushes, resolved, runs, run_base)
    accepted = (pushes.select("seq", "repo_url", "repo_name")
                .join(resolved, "seq", "left")
                .join(new_runs.drop("pipeline_id"), "seq", "left"))
    if materialize is not None:
        accepted = materialize(accepted)
        new_runs = accepted.filter(F.col("run_id").isNotNull()).select(*new_runs.columns)
        jobs = accepted.filter(F.col("run_id").isNotNull()).select(*jobs.columns)
    no_repo = F.col("_in").isNotNull() & (F.col("repo_url").isNull() | F.col("repo_name").isNull())
    result = (classified.select("seq", "verdict")
              .join(accepted.select("seq", "repo_url", "repo_name", "pipeline_id", "created",
                                    "run_id", F.lit(True).alias("_in")), "seq", "left"))
    verdict = F.when(no_repo, "rejected").otherwise(F.col("verdict"))
    reason = (F.when(F.col("verdict") == "rejected", "bad_signature")
              .when(F.col("verdict") == "ignored", "not_push")
              .when(no_repo, "no_repository"))
    ok = verdict == "accepted"
    result = result.select(
        "seq", verdict.alias("verdict"), reason.alias("reason"),
        F.when(ok, F.col("pipeline_id")).alias("pipeline_id"),
        F.when(ok, F.col("created")).alias("created"),
        F.when(ok, F.col("run_id")).alias("run_id"))
    quarantine = (classified.join(result.filter(F.col("verdict") != "accepted")
                                  .select("seq", "reason"), "seq", "inner")
                  .select("seq", "received_at", "event", "delivery_id", "body", "reason"))
    return {"result": result, "pipelines": new_pipes.drop("first_seq"), "runs": new_runs,
            "jobs": jobs, "quarantine": quarantine}


def ingest(raw: DataFrame, repos: DataFrame, pipelines: DataFrame, runs: DataFrame,
           shared_secret: str = SHARED_SECRET, pipeline_base: int | None = None,
           run_base: int | None = None) -> dict[str, DataFrame]:
    """Whole ingestion of a batch of raw deliveries (see ``ingest_classified``)."""
    return ingest_classified(classify(raw, repos, shared_secret), pipelines, runs,
                             pipeline_base, run_base)


def delivery_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Delivery ids carried by more than one distinct seq."""
    d = deliveries.filter(F.col("delivery_id").isNotNull())
    agg = d.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count("body").alias("_nb"), F.min("body").alias("_lo"), F.max("body").alias("_hi"))
    same = (F.col("_nb") == 0) | ((F.col("_nb") == F.col("copies")) & (F.col("_lo") == F.col("_hi")))
    return (agg.filter(F.col("copies") > 1)
            .select("delivery_id", "copies", "first_seq", "first_received_at",
                    "last_received_at", same.alias("same_body")))


def push_activity_daily(pushes: DataFrame) -> DataFrame:
    """Accepted pushes per (repo_name, day) with distinct commits and pushers."""
    return (pushes.groupBy("repo_name", F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("pushes"),
                 F.count_distinct("commit_sha").alias("commits"),
                 F.count_distinct("triggered_by").alias("pushers")))


READ_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM deliveries ORDER BY seq)
SELECT seq, received_at,
       (SELECT e.value FROM (SELECT unnest(map_entries(headers)) AS e)
         WHERE lower(e.key) = 'x-github-event' LIMIT 1) AS event,
       (SELECT e.value FROM (SELECT unnest(map_entries(headers)) AS e)
         WHERE lower(e.key) = 'x-hub-signature-256' LIMIT 1) AS signature,
       (SELECT e.value FROM (SELECT unnest(map_entries(headers)) AS e)
         WHERE lower(e.key) = 'x-github-delivery' LIMIT 1) AS delivery_id,
       body
FROM d
"""

DELIVERY_REDELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM deliveries ORDER BY seq),
h AS (
  SELECT seq, received_at, body,
         (SELECT e.value FROM (SELECT unnest(map_entries(headers)) AS e)
           WHERE lower(e.key) = 'x-github-delivery' LIMIT 1) AS delivery_id
  FROM d
)
SELECT delivery_id, CAST(count(*) AS BIGINT) AS copies, min(seq) AS first_seq,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(body) = 0 OR (count(body) = count(*) AND min(body) = max(body)) AS same_body
FROM h WHERE delivery_id IS NOT NULL
GROUP BY delivery_id HAVING count(*) > 1
"""
