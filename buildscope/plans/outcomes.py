"""Run-state jobs over the stored tables and event feeds under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildscope.operators import configs as K
from buildscope.operators import outcomes as O
from buildscope.plans.store import write_result, write_version
from buildscope.session import new_work_dir
from buildscope.sources.tables import read_table


def fold_run_events(spark: SparkSession, root: str, out: str | None = None,
                    version: int = 1) -> DataFrame:
    """Write the next runs snapshot as a new version and quarantine unknown runs.

    The version number names the output folder, so replaying the same
    events rewrites the same version.  Returns the written snapshot.
    """
    out = out or new_work_dir(spark, "fold_run_events")
    nxt, unknown = O.fold_run_events(read_table(spark, root, "runs"),
                                     read_table(spark, root, "run_events"))
    unknown.write.mode("overwrite").parquet(f"{out}/quarantine/v={version:012d}")
    return spark.read.parquet(write_version(nxt, out, "runs", version))


def run_attempts(spark: SparkSession, root: str) -> DataFrame:
    return O.run_attempts(read_table(spark, root, "run_events"))


def fold_step_events(spark: SparkSession, root: str, out: str | None = None,
                     version: int = 1) -> DataFrame:
    """Write the next steps snapshot as a new version; return it."""
    out = out or new_work_dir(spark, "fold_step_events")
    nxt = O.fold_step_events(read_table(spark, root, "steps"),
                             read_table(spark, root, "step_events"))
    return spark.read.parquet(write_version(nxt, out, "steps", version))


def stage_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return O.stage_outcomes(read_table(spark, root, "step_events"))


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return O.run_outcomes(O.run_attempts(read_table(spark, root, "run_events")),
                          O.stage_outcomes(read_table(spark, root, "step_events")))


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _outcomes(spark, root).select("run_id", "attempt", "outcome", "recorded_status",
                                         "agrees")


def enrich_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return O.enrich_outcomes(_outcomes(spark, root), read_table(spark, root, "runs"),
                             read_table(spark, root, "pipelines"))


def failure_alerts(spark: SparkSession, root: str, out: str | None = None,
                   base_url: str = "http://localhost:5173") -> DataFrame:
    """Write one alert per failed attempt to an outbox table; return it."""
    alerts = O.failure_alerts(O.enrich_outcomes(_outcomes(spark, root),
                                                read_table(spark, root, "runs"),
                                                read_table(spark, root, "pipelines")), base_url)
    return write_result(spark, alerts, "outbox", out and f"{out}/outbox")


def fail_fast_audit(spark: SparkSession, root: str) -> DataFrame:
    events = read_table(spark, root, "run_events")
    step_events = read_table(spark, root, "step_events")
    declared = K.expand_steps(K.parse_configs(
        K.pick_configs(read_table(spark, root, "config_files"), events)))
    return O.fail_fast_audit(declared, O.run_attempts(events), step_events)


def pick_configs(spark: SparkSession, root: str) -> DataFrame:
    return K.pick_configs(read_table(spark, root, "config_files"),
                          read_table(spark, root, "run_events"))


def parse_configs(spark: SparkSession, root: str) -> DataFrame:
    return K.parse_configs(pick_configs(spark, root))


def expand_steps(spark: SparkSession, root: str) -> DataFrame:
    return K.expand_steps(parse_configs(spark, root))


def image_usage(spark: SparkSession, root: str) -> DataFrame:
    return K.image_usage(expand_steps(spark, root))


def unknown_run_events(spark: SparkSession, root: str) -> DataFrame:
    """Per kind, run events naming runs that exist nowhere (the fold's quarantine)."""
    return O.unknown_run_report(read_table(spark, root, "runs"),
                                read_table(spark, root, "run_events"))


def retry_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs started more than once by the worker, with crashes and final outcome."""
    events = read_table(spark, root, "run_events")
    attempts = O.run_attempts(events)
    outcomes = O.run_outcomes(attempts, O.stage_outcomes(read_table(spark, root, "step_events")))
    return O.retry_report(attempts, outcomes, read_table(spark, root, "runs"))


def stage_duration_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per pipeline and stage: executions, failures and durations from step events."""
    return O.stage_duration_profile(read_table(spark, root, "step_events"),
                                    read_table(spark, root, "runs"))
