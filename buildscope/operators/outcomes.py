"""Run state from the event feeds: current runs and steps, worker attempts,
stage and attempt outcomes, enrichment and failure alerts.

Feeds carry a unique, increasing arrival number ``seq``; rows repeating a seq
are copies and count once.  Current state always follows seq (arrival), never
the event's own timestamp, so late rows still apply in the order they came.
Per-key reductions use ``max_by``/``min_by`` aggregates, which Spark computes
partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from buildscope.functions import columns as C

TERMINAL_RUN = ("finished", "crashed")
STEP_END = ("exited", "errored")


def _when(cond, value):
    return F.when(cond, value)


def run_event_state(events: DataFrame) -> DataFrame:
    """Per run: (run_id, last_seq, last_status, end_seq, end_ts) of the feed.

    Copies of a seq change nothing, so ``events`` may be a stream or hold repeats.
    """
    term = F.col("kind").isin(*TERMINAL_RUN)
    return (events.groupBy("run_id")
            .agg(F.max("seq").alias("last_seq"),
                 F.max_by("status", "seq").alias("last_status"),
                 F.max(_when(term, F.col("seq"))).alias("end_seq"),
                 F.max_by(_when(term, F.col("ts")), _when(term, F.col("seq"))).alias("end_ts")))


def apply_run_state(runs: DataFrame, state: DataFrame) -> DataFrame:
    """Current runs: status of the last event, completed_at of the last end."""
    s = state.select(F.col("run_id").alias("id"), "last_status", "end_ts")
    return (runs.join(s, "id", "left")
            .select("id", "pipeline_id", "commit_sha",
                    F.coalesce("last_status", "status").alias("status"), "triggered_at",
                    F.coalesce("end_ts", "completed_at").alias("completed_at"), "triggered_by"))


def fold_run_events(runs: DataFrame, events: DataFrame):
    """Merge the run event feed into the runs snapshot.

    Returns (next runs table, quarantined events for unknown runs).
    Started, created and requeued events never clear completed_at.
    """
    state = run_event_state(events)
    unknown = (events.dropDuplicates(["seq"])
               .join(runs.select(F.col("id").alias("run_id")), "run_id", "left_anti"))
    return apply_run_state(runs, state), unknown


def run_attempts(events: DataFrame) -> DataFrame:
    """Worker attempts rebuilt from started, finished and crashed events.

    Attempts are numbered by (ts, seq) of their started event; an attempt
    ends at the first finished or crashed event of the run, by (ts, seq), at
    or after its start and before the next start.  The window is per run,
    over that run's few started events only.
    """
    ev = events.dropDuplicates(["seq"])
    starts = ev.filter(F.col("kind") == "started").select("run_id", "seq", "ts")
    w = Window.partitionBy("run_id").orderBy("ts", "seq")
    starts = starts.select(
        "run_id", F.row_number().over(w).cast("int").alias("attempt"),
        F.struct(F.col("ts").alias("t"), F.col("seq").alias("s")).alias("start_key"),
        F.lead(F.struct(F.col("ts").alias("t"), F.col("seq").alias("s"))).over(w)
        .alias("next_key"),
        F.col("ts").alias("started_at"))
    ends = ev.filter(F.col("kind").isin(*TERMINAL_RUN)).select(
        "run_id", F.struct(F.col("ts").alias("t"), F.col("seq").alias("s")).alias("end_key"),
        F.col("kind").alias("ended_by"), "status", F.col("ts").alias("ended_at"))
    cond = ((starts.run_id == ends.run_id) & (ends.end_key >= starts.start_key)
            & (starts.next_key.isNull() | (ends.end_key < starts.next_key)))
    paired = (starts.join(ends, cond, "left")
              .select(starts.run_id, "attempt", "started_at", "end_key", "ended_at", "ended_by",
                      "status"))
    return (paired.groupBy("run_id", "attempt", "started_at")
            .agg(F.min_by(F.struct("ended_at", "ended_by", "status"), F.col("end_key")).alias("e"))
            .select("run_id", "attempt", "started_at",
                    F.col("e.ended_at").alias("ended_at"), F.col("e.ended_by").alias("ended_by"),
                    F.col("e.status").alias("status")))


def fold_step_events(steps: DataFrame, events: DataFrame) -> DataFrame:
    """Current steps from the snapshot and the step lifecycle feed.

    The ending event is the highest-seq exited or errored event; the start
    is the lowest-seq started event.  Steps seen only in the feed take
    each of run_id, name and command from the first event that has it.
    """
    ev = events.dropDuplicates(["seq"])
    end = F.col("kind").isin(*STEP_END)
    start = F.col("kind") == "started"
    agg = (ev.groupBy("step_id")
           .agg(F.max_by(_when(end, F.struct("kind", "exit_code", "ts")), _when(end, F.col("seq")))
                .alias("e"),
                F.min_by(_when(start, F.col("ts")), _when(start, F.col("seq"))).alias("s_ts"),
                F.struct(*[F.min_by(c, _when(F.col(c).isNotNull(), F.col("seq"))).alias(c)
                           for c in ("run_id", "name", "command")]).alias("f"))
           .withColumnRenamed("step_id", "id"))
    x = steps.withColumn("_snap", F.lit(True)).join(agg, "id", "full_outer")
    has_end = F.col("e").isNotNull()
    in_snap = F.col("_snap").isNotNull()
    ended_status = F.when((F.col("e.kind") == "exited") & (F.col("e.exit_code") == 0), "success") \
        .otherwise("failed")
    return x.select(
        "id",
        F.when(in_snap, F.col("run_id")).otherwise(F.col("f.run_id")).alias("run_id"),
        F.when(in_snap, F.col("name")).otherwise(F.col("f.name")).alias("name"),
        F.when(in_snap, F.col("command")).otherwise(F.col("f.command")).alias("command"),
        F.when(has_end, ended_status).when(in_snap, F.col("status"))
        .otherwise(F.lit("running")).alias("status"),
        F.when(has_end, F.col("e.exit_code")).when(in_snap, F.col("exit_code"))
        .alias("exit_code"),
        F.coalesce(F.col("s_ts"), F.col("started_at")).alias("started_at"),
        F.when(has_end, F.col("e.ts")).when(in_snap, F.col("completed_at"))
        .alias("completed_at"))


def step_members(events: DataFrame) -> DataFrame:
    """Per (run_id, attempt, stage_no, member_no, step_id): how the step ended."""
    ev = events.dropDuplicates(["seq"])
    exited0 = (F.col("kind") == "exited") & (F.col("exit_code") == 0)
    bad = ((F.col("kind") == "errored")
           | ((F.col("kind") == "exited") & ~F.col("exit_code").eqNullSafe(0)))
    return (ev.groupBy("run_id", "attempt", "stage_no", "member_no", "step_id")
            .agg(F.max(F.col("kind").isin(*STEP_END)).alias("ended"),
                 F.max(bad).alias("bad"), F.max(exited0).alias("ok"),
                 F.max("is_parallel").alias("is_parallel"),
                 F.min_by("name", "seq").alias("name")))


def stage_outcomes(events: DataFrame) -> DataFrame:
    """A stage passes only if every member exited 0; false on any failure;
    null while some member has not ended."""
    return stages_from_members(step_members(events))


def stages_from_members(m: DataFrame) -> DataFrame:
    """Stage outcomes from the per-member table of ``step_members``."""
    return (m.groupBy("run_id", "attempt", "stage_no")
            .agg(F.count_distinct("step_id").alias("members"),
                 F.count_distinct(F.when(F.col("ended"), F.col("step_id"))).alias("ended"),
                 F.max("bad").alias("_bad"), F.min("ok").alias("_all_ok"),
                 F.max("is_parallel").alias("is_parallel"))
            .select("run_id", "attempt", "stage_no", "members", "ended",
                    F.when(F.col("_bad"), F.lit(False)).when(F.col("_all_ok"), F.lit(True))
                    .alias("passed"), "is_parallel"))


def run_outcomes(attempts: DataFrame, stages: DataFrame) -> DataFrame:
    """Outcome of each ended attempt and whether the recorded status agrees."""
    failed_stage = (stages.filter(F.col("passed") == F.lit(False))
                    .select("run_id", "attempt").distinct().withColumn("_sf", F.lit(True)))
    ended = attempts.filter(F.col("ended_by").isNotNull())
    outcome = (F.when(F.col("ended_by") == "crashed", "failed")
               .when(F.col("_sf").isNotNull(), "failed").otherwise("success"))
    return (ended.join(failed_stage, ["run_id", "attempt"], "left")
            .select("run_id", "attempt", outcome.alias("outcome"),
                    F.col("status").alias("recorded_status"),
                    F.coalesce(F.col("status") == outcome, F.lit(False)).alias("agrees"),
                    "started_at", "ended_at"))


def enrich_outcomes(outcomes: DataFrame, runs: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Add pipeline name, branch, commit, actor and attempt duration."""
    r = runs.select(F.col("id").alias("run_id"), "pipeline_id", "commit_sha", "triggered_by")
    p = pipelines.select(F.col("id").alias("pipeline_id"), "repo_name", "branch")
    dur = C.seconds_round_half_up(C.duration_micros("started_at", "ended_at"))
    return (outcomes.join(r, "run_id", "inner").join(p, "pipeline_id", "left")
            .select("run_id", "attempt", "outcome", "pipeline_id", "repo_name", "branch",
                    "commit_sha", C.or_default("triggered_by", "unknown").alias("triggered_by"),
                    dur.alias("duration_seconds")))


def failure_alerts(enriched: DataFrame, base_url: str = "http://localhost:5173") -> DataFrame:
    """One alert per failed attempt, with a JSON message and a link to the logs."""
    short = F.when(F.col("commit_sha").isNull() | (F.col("commit_sha") == ""), F.lit("unknown")) \
        .otherwise(C.short_sha("commit_sha", 7))
    link = F.concat(F.lit(base_url.rstrip("/") + "/runs/"), F.col("run_id").cast("string"))
    f = (enriched.filter(F.col("outcome") == "failed")
         .select("run_id", "attempt", "pipeline_id", "repo_name", "branch",
                 short.alias("short_sha"), "triggered_by", "duration_seconds", link.alias("link")))
    message = F.to_json(F.struct(
        F.lit("failed").alias("status"), F.col("repo_name").alias("repo"), "branch",
        F.col("short_sha").alias("commit"), F.col("triggered_by").alias("actor"),
        F.col("run_id").alias("runId"), F.col("pipeline_id").alias("pipelineId"),
        F.col("duration_seconds").alias("durationSeconds"), "link"),
        {"ignoreNullFields": "false"})
    return f.withColumn("message", message)


def fail_fast_audit(declared: DataFrame, attempts: DataFrame, events: DataFrame,
                    stages: DataFrame | None = None) -> DataFrame:
    """Label each declared step of each finished attempt.

    success (exited 0), failed (errored or another or null code), skipped
    (no ending and a lower stage of the attempt failed), else missing.  The
    step events are aggregated once per member; stage outcomes come from
    that table unless given.
    """
    members = step_members(events)
    stages = stages if stages is not None else stages_from_members(members)
    done = attempts.filter(F.col("ended_by") == "finished").select("run_id", "attempt")
    first_fail = (stages.filter(F.col("passed") == F.lit(False))
                  .groupBy("run_id", "attempt").agg(F.min("stage_no").alias("_ff")))
    m = (members.groupBy("run_id", "attempt", "stage_no", "member_no")
         .agg(F.max("ended").alias("ended"), F.max("bad").alias("bad"), F.max("ok").alias("ok")))
    d = declared.select("run_id", "stage_no", "member_no", "name")
    x = (d.join(done, "run_id", "inner")
         .join(m, ["run_id", "attempt", "stage_no", "member_no"], "left")
         .join(first_fail, ["run_id", "attempt"], "left"))
    label = (F.when(F.col("bad"), "failed").when(F.col("ok"), "success")
             .when(F.col("ended"), "failed")
             .when(F.col("_ff").isNotNull() & (F.col("_ff") < F.col("stage_no")), "skipped")
             .otherwise("missing"))
    return x.select("run_id", "attempt", "stage_no", "member_no", "name", label.alias("label"))


FOLD_RUN_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM run_events ORDER BY seq),
s AS (
  SELECT run_id, arg_max(status, seq) AS last_status,
         arg_max(ts, seq) FILTER (WHERE kind IN ('finished', 'crashed')) AS end_ts
  FROM e GROUP BY run_id
)
SELECT r.id, r.pipeline_id, r.commit_sha, coalesce(s.last_status, r.status) AS status,
       r.triggered_at, coalesce(s.end_ts, r.completed_at) AS completed_at, r.triggered_by
FROM runs r LEFT JOIN s ON s.run_id = r.id
"""

RUN_ATTEMPTS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM run_events ORDER BY seq),
st AS (
  SELECT run_id, seq, ts,
         CAST(row_number() OVER (PARTITION BY run_id ORDER BY ts, seq) AS INTEGER) AS attempt,
         lead(ts) OVER (PARTITION BY run_id ORDER BY ts, seq) AS nts,
         lead(seq) OVER (PARTITION BY run_id ORDER BY ts, seq) AS nseq
  FROM e WHERE kind = 'started'
),
en AS (SELECT run_id, seq, ts, kind, status FROM e WHERE kind IN ('finished', 'crashed')),
m AS (
  SELECT st.run_id, st.attempt, st.ts AS started_at, en.ts AS ended_at, en.kind AS ended_by,
         en.status,
         row_number() OVER (PARTITION BY st.run_id, st.attempt ORDER BY en.ts, en.seq) AS k
  FROM st LEFT JOIN en ON en.run_id = st.run_id
   AND (en.ts > st.ts OR (en.ts = st.ts AND en.seq >= st.seq))
   AND (st.nts IS NULL OR en.ts < st.nts OR (en.ts = st.nts AND en.seq < st.nseq))
)
SELECT run_id, attempt, started_at, ended_at, ended_by, status FROM m WHERE k = 1
"""

STAGE_OUTCOMES_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM step_events ORDER BY seq),
m AS (
  SELECT run_id, attempt, stage_no, step_id,
         bool_or(kind IN ('exited', 'errored')) AS ended,
         bool_or(kind = 'errored' OR (kind = 'exited' AND (exit_code IS NULL OR exit_code <> 0))) AS bad,
         bool_or(kind = 'exited' AND exit_code = 0) AS ok,
         bool_or(is_parallel) AS par
  FROM e GROUP BY ALL
)
SELECT run_id, attempt, stage_no, CAST(count(DISTINCT step_id) AS BIGINT) AS members,
       CAST(count(DISTINCT CASE WHEN ended THEN step_id END) AS BIGINT) AS ended,
       CASE WHEN bool_or(bad) THEN false WHEN bool_and(ok) THEN true END AS passed,
       bool_or(par) AS is_parallel
FROM m GROUP BY run_id, attempt, stage_no
"""


def unknown_run_report(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Per event kind: events naming runs that exist nowhere, and how many runs."""
    _, unknown = fold_run_events(runs, events)
    return (unknown.groupBy("kind")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("run_id").alias("runs"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def retry_report(attempts: DataFrame, outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs the worker started more than once: attempts, crashes and how it ended.

    final_outcome is the outcome of the highest ended attempt; still_open is
    true when the last attempt has not ended.
    """
    per = (attempts.groupBy("run_id")
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.count(F.when(F.col("ended_by") == "crashed", 1)).alias("crashes"),
                F.max_by(F.col("ended_by").isNull(), "attempt").alias("still_open"))
           .filter(F.col("attempts") > 1))
    last = outcomes.groupBy("run_id").agg(F.max_by("outcome", "attempt").alias("final_outcome"))
    r = runs.select(F.col("id").alias("run_id"), "pipeline_id", "status")
    return (per.join(last, "run_id", "left").join(r, "run_id", "left")
            .select("run_id", "pipeline_id", "attempts", "crashes", "still_open",
                    "final_outcome", F.col("status").alias("recorded_status")))


def stage_duration_profile(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per pipeline and declared stage: executions, failure share and durations.

    A stage execution is one (run, attempt, stage); its duration runs from the
    first member start to the last member end.  p50 is approximate.
    """
    ev = events.dropDuplicates(["seq"])
    st = (ev.groupBy("run_id", "attempt", "stage_no")
          .agg(F.min(F.when(F.col("kind") == "started", F.col("ts"))).alias("_s"),
               F.max(F.when(F.col("kind").isin(*STEP_END), F.col("ts"))).alias("_e"),
               F.max((F.col("kind") == "errored") | ((F.col("kind") == "exited")
                                                     & ~F.col("exit_code").eqNullSafe(0)))
               .alias("_bad")))
    r = runs.select(F.col("id").alias("run_id"), "pipeline_id")
    secs = C.duration_seconds("_s", "_e")
    return (st.join(r, "run_id", "inner").filter(F.col("pipeline_id").isNotNull())
            .groupBy("pipeline_id", "stage_no")
            .agg(F.count(F.lit(1)).alias("executions"),
                 F.count(F.when(F.col("_bad"), 1)).alias("failures"),
                 F.avg(secs).alias("avg_seconds"),
                 F.percentile_approx(secs, 0.5, 1000).alias("p50_seconds"),
                 F.max(secs).alias("max_seconds")))
