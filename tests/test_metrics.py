import datetime as dt

import pytest

from buildscope.operators import metrics as M
from buildscope.plans import metrics as PM
from conftest import duck, rows_of_duck, rows_of_spark, same_rows

RUN_COLS = "id long, pipeline_id long, commit_sha string, status string, " \
           "triggered_at timestamp_ntz, completed_at timestamp_ntz, triggered_by string"
PIPE_COLS = "id long, user_id long, repo_url string, repo_name string, branch string, " \
            "created_at timestamp_ntz"


def _t(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def edge(spark):
    """Seven runs over three pipelines exercising ties, nulls and date ranges."""
    def run(i, p, st, t, secs):
        trig = _t(t)
        comp = None if secs is None else trig + dt.timedelta(seconds=secs)
        return (i, p, "a" * 40, st, trig, comp, "dev")
    runs = spark.createDataFrame([
        run(1, 1, "success", "2024-01-31 10:00:00", 10),
        run(2, 1, "failed", "2024-01-31 11:00:00", 15),
        run(3, 1, "success", "2024-01-01 00:00:00", 60),
        run(4, 2, "pending", "2024-01-02 00:00:00", None),
        run(5, 2, "running", "2024-01-02 00:00:00", 100),
        run(6, None, "failed", "2023-12-31 23:59:59", 5),
        run(7, 1, "success", "2024-02-01 00:00:00", 20),
    ], RUN_COLS)
    pipes = spark.createDataFrame(
        [(i, None, f"u{i}", f"r{i}", "main", _t(f"2023-12-0{i} 00:00:00")) for i in (1, 2, 3)],
        PIPE_COLS)
    return runs, pipes


def test_summary_edge(edge):
    runs, _ = edge
    r = M.run_summary(runs).collect()[0]
    assert (r.total_runs, r.success_count, r.failed_count, r.pending_count) == (7, 3, 2, 2)
    assert r.success_rate == 60.0
    assert r.avg_duration_seconds == 35


def test_summary_empty(spark):
    empty = spark.createDataFrame([], RUN_COLS)
    r = M.run_summary(empty).collect()[0]
    assert tuple(r) == (0, 0, 0, 0, 0.0, 0)


def test_runs_per_day_edge(edge):
    runs, _ = edge
    rows = M.runs_per_day(runs, "2024-01-31").collect()
    assert len(rows) == 30
    by = {r.date: (r.total, r.success, r.failed) for r in rows}
    assert by["2024-01-02"] == (2, 0, 0)
    assert by["2024-01-31"] == (2, 1, 1)
    assert [r.date for r in rows] == sorted(r.date for r in rows)
    assert sum(v[0] for v in by.values()) == 4


def test_duration_trend_edge(edge):
    runs, _ = edge
    rows = [(r.date, r.avg_seconds) for r in M.duration_trend(runs, "2024-01-31").collect()]
    assert rows == [("2024-01-01", 60), ("2024-01-31", 13), ("2024-02-01", 20)]


def test_top_and_overview_edge(edge):
    runs, pipes = edge
    top = [(r.pipeline_id, r.total_runs, r.success_rate)
           for r in M.top_projects(pipes, runs).collect()]
    assert top == [(1, 4, 75.0), (2, 2, 0.0), (3, 0, 0.0)]
    ov = {r.id: r.last_status for r in M.project_overview(pipes, runs).collect()}
    assert ov == {1: "success", 2: "running", 3: None}


def test_rate_rounding(spark):
    df = spark.createDataFrame([(23, 57), (0, 0)], "ok long, f long")
    from buildscope.functions.columns import success_rate
    assert [r[0] for r in df.select(success_rate("ok", "f")).collect()] == [28.8, 0.0]


@pytest.mark.parametrize("name,sql,ordered", [
    ("run_summary", M.RUN_SUMMARY_SQL, False),
    ("runs_per_day", M.RUNS_PER_DAY_SQL, True),
    ("duration_trend", M.DURATION_TREND_SQL, True),
    ("top_projects", M.TOP_PROJECTS_SQL, True),
    ("project_overview", M.PROJECT_OVERVIEW_SQL, True),
    ("project_health", M.PROJECT_HEALTH_SQL, False),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, name, sql, ordered, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of_spark(getattr(PM, name)(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert same_rows(got, want, ordered)


def test_metrics_report(spark, sf001):
    import json
    doc = json.loads(PM.metrics_report(spark, sf001).collect()[0].report)
    assert set(doc) == {"summary", "runsPerDay", "durationTrend", "topPipelines"}
    assert len(doc["runsPerDay"]) == 30 and len(doc["topPipelines"]) == 5
    s = PM.run_summary(spark, sf001).collect()[0]
    assert doc["summary"]["totalRuns"] == s.total_runs
    assert doc["summary"]["successRate"] == s.success_rate
    assert [d["date"] for d in doc["runsPerDay"]] == sorted(d["date"] for d in doc["runsPerDay"])
    top = PM.top_projects(spark, sf001).collect()
    assert [t["pipelineId"] for t in doc["topPipelines"]] == [r.pipeline_id for r in top]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_equals_parts(spark, scale):
    import json
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    runs = spark.read.parquet(f"{root}/runs.parquet")
    pipes = spark.read.parquet(f"{root}/pipelines.parquet")
    doc = json.loads(M.metrics_report(pipes, runs).collect()[0].report)
    s = M.run_summary(runs).collect()[0]
    assert doc["summary"] == {"totalRuns": s.total_runs, "successCount": s.success_count,
                              "failedCount": s.failed_count, "pendingCount": s.pending_count,
                              "successRate": s.success_rate,
                              "avgDurationSeconds": s.avg_duration_seconds}
    assert doc["runsPerDay"] == [r.asDict() for r in M.runs_per_day(runs).collect()]
    assert doc["durationTrend"] == [{"date": r.date, "avgSeconds": r.avg_seconds}
                                    for r in M.duration_trend(runs).collect()]
    assert doc["topPipelines"] == [
        {"pipelineId": r.pipeline_id, "repoName": r.repo_name, "branch": r.branch,
         "totalRuns": r.total_runs, "successRate": r.success_rate}
        for r in M.top_projects(pipes, runs).collect()]
