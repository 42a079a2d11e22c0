"""Declared schemas of the stored tables, the feeds and the documents.

Times are ``timestamp_ntz`` (UTC wall clock, microseconds); ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _B, _TS = (T.StringType(), T.LongType(), T.IntegerType(),
                       T.BooleanType(), T.TimestampNTZType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PIPELINES = _struct(("id", _L), ("user_id", _L), ("repo_url", _S),
                    ("repo_name", _S), ("branch", _S), ("created_at", _TS))

RUNS = _struct(("id", _L), ("pipeline_id", _L), ("commit_sha", _S),
               ("status", _S), ("triggered_at", _TS), ("completed_at", _TS),
               ("triggered_by", _S))

STEPS = _struct(("id", _L), ("run_id", _L), ("name", _S), ("command", _S),
                ("status", _S), ("exit_code", _I), ("started_at", _TS),
                ("completed_at", _TS))

LOGS = _struct(("id", _L), ("run_id", _L), ("step_id", _L), ("line", _S),
               ("logged_at", _TS))

USERS = _struct(("id", _L), ("email", _S), ("password_hash", _S),
                ("role", _S), ("created_at", _TS))

GITHUB_INTEGRATIONS = _struct(
    ("id", _L), ("user_id", _L), ("github_user_id", _L), ("github_login", _S),
    ("github_name", _S), ("github_avatar_url", _S), ("access_token", _S),
    ("created_at", _TS), ("updated_at", _TS))

GITHUB_REPOSITORIES = _struct(
    ("id", _L), ("user_id", _L), ("github_integration_id", _L),
    ("github_repo_id", _L), ("owner", _S), ("name", _S), ("full_name", _S),
    ("clone_url", _S), ("default_branch", _S), ("private", _B),
    ("webhook_id", _L), ("webhook_secret", _S), ("pipeline_id", _L),
    ("connected_at", _TS))

RUN_EVENTS = _struct(("seq", _L), ("run_id", _L), ("kind", _S),
                     ("status", _S), ("ts", _TS))

STEP_EVENTS = _struct(
    ("seq", _L), ("step_id", _L), ("run_id", _L), ("attempt", _I),
    ("stage_no", _I), ("member_no", _I), ("is_parallel", _B), ("name", _S),
    ("command", _S), ("kind", _S), ("exit_code", _I), ("ts", _TS))

OUTPUT_CHUNKS = _struct(("seq", _L), ("run_id", _L), ("step_id", _L),
                        ("stream", _S), ("chunk", _S), ("ts", _TS))

CONFIG_FILES = _struct(("run_id", _L), ("file_name", _S), ("content", _S))

DELIVERIES = T.StructType([
    T.StructField("seq", _L, True),
    T.StructField("received_at", _TS, True),
    T.StructField("headers", T.MapType(_S, _S, True), True),
    T.StructField("body", _S, True),
])

CONNECTION_REQUESTS = _struct(
    ("seq", _L), ("ts", _TS), ("user_id", _L), ("github_repo_id", _L), ("owner", _S),
    ("name", _S), ("full_name", _S), ("clone_url", _S), ("default_branch", _S),
    ("private", _B), ("webhook_id", _L), ("webhook_secret", _S))

LISTING_PAGES = _struct(("fetch_id", _L), ("user_id", _L), ("fetched_at", _TS), ("page", _I), ("body", _S))

STEP_ATTEMPTS = _struct(
    ("id", _L), ("run_id", _L), ("attempt", _I), ("stage_no", _I), ("member_no", _I),
    ("is_parallel", _B), ("name", _S), ("status", _S), ("exit_code", _I),
    ("started_at", _TS), ("completed_at", _TS))

# The seven stored tables of the service.
STORED_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "github_integrations": GITHUB_INTEGRATIONS,
    "github_repositories": GITHUB_REPOSITORIES,
    "pipelines": PIPELINES,
    "runs": RUNS,
    "steps": STEPS,
    "logs": LOGS,
}

# Append-only feeds recorded by the service.
FEEDS: dict[str, T.StructType] = {
    "run_events": RUN_EVENTS,
    "step_events": STEP_EVENTS,
    "output_chunks": OUTPUT_CHUNKS,
    "config_files": CONFIG_FILES,
    "deliveries": DELIVERIES,
    "connection_requests": CONNECTION_REQUESTS,
    "listing_pages": LISTING_PAGES,
    "step_attempts": STEP_ATTEMPTS,
}

ALL_TABLES: dict[str, T.StructType] = {**STORED_TABLES, **FEEDS}

# A declared pipeline step, and a config document's list of stages.
STEP_DECL = _struct(("name", _S), ("command", _S), ("image", _S))
STAGE_DECL = T.StructType(STEP_DECL.fields + [
    T.StructField("parallel", T.ArrayType(STEP_DECL, True), True)])
CONFIG_STEPS = T.ArrayType(STAGE_DECL, True)

# The parts of a push body the ingestion uses.
PUSH_BODY = T.StructType([
    T.StructField("ref", _S, True),
    T.StructField("after", _S, True),
    T.StructField("repository", _struct(("id", _L), ("clone_url", _S),
                                        ("full_name", _S)), True),
    T.StructField("pusher", _struct(("name", _S)), True),
])

# One message on a run's live log channel.
LOG_ENVELOPE = _struct(("runId", _L), ("line", _S), ("timestamp", _S))
