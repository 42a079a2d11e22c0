"""Looking at stored files, and the outputs that jobs must leave behind."""

import datetime as dt
import json

from pyspark.sql import functions as F

from buildscope import schemas
from buildscope.functions import columns as C
from buildscope.operators import learn, metrics
from buildscope.plans import ingest, outcomes
from buildscope.sources import storage, tables


def test_any_scheme_is_looked_up(spark, tmp_path):
    for root in (str(tmp_path), f"file://{tmp_path}"):
        assert not storage.has_data(f"{root}/a") and storage.children(f"{root}/a") == []
    spark.range(3).write.parquet(str(tmp_path / "a" / "b"))
    for root in (str(tmp_path), f"file://{tmp_path}"):
        assert storage.has_data(f"{root}/a") and storage.children(f"{root}/a") == ["b"]
        assert storage.exists(f"{root}/a/b/_SUCCESS") and storage.is_file(f"{root}/a/b/_SUCCESS")
        assert tables.table_path(root, "a") == f"{root}/a" and not storage.is_file(f"{root}/a")


def test_resolved_pipelines_and_runs_are_written(spark, sf001, tmp_path):
    resolved = ingest.resolve_projects(spark, sf001, out=str(tmp_path / "p"))
    pipelines = spark.read.parquet(str(tmp_path / "p" / "pipelines.parquet"))
    assert resolved.join(pipelines, resolved.pipeline_id == pipelines.id, "left_anti").where(
        "pipeline_id IS NOT NULL").count() == 0
    held = spark.read.parquet(str(tmp_path / "p" / "quarantine"))
    assert held.count() == resolved.where("pipeline_id IS NULL").count()
    runs = ingest.runs_from_pushes(spark, sf001, out=str(tmp_path / "r"))
    stored = spark.read.parquet(str(tmp_path / "r" / "runs.parquet"))
    assert stored.count() == spark.read.parquet(f"{sf001}/runs.parquet").count() + runs.count()
    assert spark.read.parquet(str(tmp_path / "r" / "jobs")).count() == runs.count()


def test_report_without_runs_has_one_row(spark):
    rows = metrics.metrics_report(spark.createDataFrame([], schemas.PIPELINES),
                                  spark.createDataFrame([], schemas.ALL_TABLES["runs"])).collect()
    assert len(rows) == 1 and json.loads(rows[0][0])["summary"]["totalRuns"] == 0


def test_a_run_never_knows_its_own_outcome(spark):
    # made up: clock skew lets run 1 end a minute before its trigger
    at = dt.datetime(2024, 2, 1, 12)

    def features(status):
        rows = [(1, 7, "c1", status, at, at - dt.timedelta(minutes=1), "ann"),
                (2, 7, "c2", "success", at + dt.timedelta(hours=1), at + dt.timedelta(hours=2), "ann")]
        runs = spark.createDataFrame(rows, schemas.ALL_TABLES["runs"])
        found = learn.trigger_features(runs, spark.createDataFrame([], schemas.PIPELINES),
                                       spark.createDataFrame([], schemas.ALL_TABLES["steps"]))
        return {r.run_id: r.asDict() for r in found.collect()}
    failed, passed = features("failed"), features("success")
    assert failed[1] == passed[1] and failed[2] != passed[2]


def test_hours_ignore_the_session_time_zone(spark):
    moment = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:15.25' AS ts")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert moment.select(C.hour_of(F.col("ts"))).first()[0] == dt.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_configs_are_parsed_once(spark, sf001):
    for job in (outcomes.expand_steps, outcomes.image_usage):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1
