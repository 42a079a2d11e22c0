import datetime as dt

from buildscope.operators import outcomes as O

RUNS = "id long, pipeline_id long, commit_sha string, status string, triggered_at timestamp_ntz, " \
       "completed_at timestamp_ntz, triggered_by string"
RUN_EVENTS = "seq long, run_id long, kind string, status string, ts timestamp_ntz"
STEP_EVENTS = "seq long, step_id long, run_id long, attempt int, stage_no int, member_no int, " \
              "is_parallel boolean, name string, command string, kind string, exit_code int, " \
              "ts timestamp_ntz"
PIPES = "id long, user_id long, repo_url string, repo_name string, branch string, " \
        "created_at timestamp_ntz"


def t(m):
    return dt.datetime(2024, 3, 25, 10, m)


def test_fold_keeps_stale_completed_at(spark):
    runs = spark.createDataFrame([(1, 1, "a", "pending", t(0), None, "dev"),
                                  (2, 1, "b", "success", t(0), t(5), "dev")], RUNS)
    ev = spark.createDataFrame([(10, 1, "started", "running", t(1)),
                                (11, 1, "crashed", "failed", t(2)),
                                (11, 1, "crashed", "failed", t(2)),
                                (12, 1, "started", "running", t(3)),
                                (13, 9, "started", "running", t(3))], RUN_EVENTS)
    nxt, unknown = O.fold_run_events(runs, ev)
    got = {r.id: (r.status, r.completed_at) for r in nxt.collect()}
    assert got == {1: ("running", t(2)), 2: ("success", t(5))}
    assert [r.run_id for r in unknown.collect()] == [9]


def test_fold_follows_arrival_not_time(spark):
    runs = spark.createDataFrame([(1, 1, "a", "pending", t(0), None, "dev")], RUNS)
    ev = spark.createDataFrame([(10, 1, "finished", "success", t(9)),
                                (11, 1, "started", "running", t(1))], RUN_EVENTS)
    nxt, _ = O.fold_run_events(runs, ev)
    assert [(r.status, r.completed_at) for r in nxt.collect()] == [("running", t(9))]


def _steps(spark, rows):
    return spark.createDataFrame(rows, STEP_EVENTS)


def test_stage_null_exit_fails_and_fail_fast(spark):
    se = _steps(spark, [
        (1, 100, 1, 1, 0, 0, True, "u", "c", "exited", 0, t(1)),
        (2, 101, 1, 1, 0, 1, True, "v", "c", "exited", None, t(1)),
        (3, 102, 2, 1, 0, 0, False, "a", "c", "exited", 0, t(1)),
        (4, 103, 2, 1, 1, 0, False, "b", "c", "started", None, t(2)),
    ])
    st = {(r.run_id, r.stage_no): (r.members, r.ended, r.passed)
          for r in O.stage_outcomes(se).collect()}
    assert st == {(1, 0): (2, 2, False), (2, 0): (1, 1, True), (2, 1): (1, 0, None)}
    attempts = spark.createDataFrame(
        [(1, 1, t(0), t(3), "finished", "failed"), (3, 1, t(0), t(3), "finished", "success"),
         (4, 1, t(0), t(3), "crashed", "failed")],
        "run_id long, attempt int, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "ended_by string, status string")
    out = {r.run_id: (r.outcome, r.agrees) for r in O.run_outcomes(attempts, O.stage_outcomes(se))
           .collect()}
    assert out == {1: ("failed", True), 3: ("success", True), 4: ("failed", True)}
    declared = spark.createDataFrame(
        [(1, 0, 0, "u"), (1, 0, 1, "v"), (1, 1, 0, "w"), (3, 0, 0, "x")],
        "run_id long, stage_no int, member_no int, name string")
    labels = {(r.run_id, r.stage_no, r.member_no): r.label
              for r in O.fail_fast_audit(declared, attempts, se, O.stage_outcomes(se)).collect()}
    assert labels == {(1, 0, 0): "success", (1, 0, 1): "failed", (1, 1, 0): "skipped",
                      (3, 0, 0): "missing"}


def test_attempts_and_alerts(spark):
    ev = spark.createDataFrame([
        (1, 5, "started", "running", t(1)), (2, 5, "crashed", "failed", t(2)),
        (3, 5, "started", "running", t(3)), (4, 5, "finished", "success", t(4)),
        (5, 6, "started", "running", t(1)),
    ], RUN_EVENTS)
    at = {(r.run_id, r.attempt): (r.ended_by, r.status) for r in O.run_attempts(ev).collect()}
    assert at == {(5, 1): ("crashed", "failed"), (5, 2): ("finished", "success"),
                  (6, 1): (None, None)}
    outcomes = O.run_outcomes(O.run_attempts(ev), O.stage_outcomes(_steps(spark, [])))
    runs = spark.createDataFrame([(5, 1, "", "success", t(0), t(4), None)], RUNS)
    pipes = spark.createDataFrame([(1, None, "u", "o/r", "main", None)], PIPES)
    alerts = O.failure_alerts(O.enrich_outcomes(outcomes, runs, pipes)).collect()
    assert len(alerts) == 1
    a = alerts[0]
    assert (a.attempt, a.short_sha, a.triggered_by, a.duration_seconds, a.link) == \
        (1, "unknown", "unknown", 60, "http://localhost:5173/runs/5")


def test_fold_steps(spark):
    steps = spark.createDataFrame([(100, 1, "a", "c", "running", None, t(0), None)],
                                  "id long, run_id long, name string, command string, "
                                  "status string, exit_code int, started_at timestamp_ntz, "
                                  "completed_at timestamp_ntz")
    se = _steps(spark, [(1, 100, 1, 1, 0, 0, False, "a", "c", "exited", 2, t(3)),
                        (2, 200, 1, 1, 1, 0, False, "b", "d", "started", None, t(4)),
                        (3, 300, 1, 1, 2, 0, False, "e", "f", "errored", None, t(5))])
    got = {r.id: (r.status, r.exit_code, r.started_at, r.completed_at, r.name)
           for r in O.fold_step_events(steps, se).collect()}
    assert got == {100: ("failed", 2, t(0), t(3), "a"), 200: ("running", None, t(4), None, "b"),
                   300: ("failed", None, None, t(5), "e")}


def test_retry_and_unknown_reports(spark):
    runs = spark.createDataFrame([(5, 1, "a", "success", t(0), t(4), "dev")], RUNS)
    ev = spark.createDataFrame([
        (1, 5, "started", "running", t(1)), (2, 5, "crashed", "failed", t(2)),
        (3, 5, "started", "running", t(3)), (4, 5, "finished", "success", t(4)),
        (5, 8, "created", "pending", t(1)), (6, 8, "started", "running", t(2)),
    ], RUN_EVENTS)
    attempts = O.run_attempts(ev)
    outcomes = O.run_outcomes(attempts, O.stage_outcomes(_steps(spark, [])))
    rep = O.retry_report(attempts, outcomes, runs).collect()
    assert [(r.run_id, r.attempts, r.crashes, r.still_open, r.final_outcome) for r in rep] == \
        [(5, 2, 1, False, "success")]
    unknown = {r.kind: (r.events, r.runs) for r in O.unknown_run_report(runs, ev).collect()}
    assert unknown == {"created": (1, 1), "started": (1, 1)}


def test_stage_profile(spark):
    se = _steps(spark, [
        (1, 100, 1, 1, 0, 0, True, "u", "c", "started", None, t(1)),
        (2, 101, 1, 1, 0, 1, True, "v", "c", "started", None, t(2)),
        (3, 100, 1, 1, 0, 0, True, "u", "c", "exited", 0, t(4)),
        (4, 101, 1, 1, 0, 1, True, "v", "c", "exited", 1, t(5)),
    ])
    runs = spark.createDataFrame([(1, 7, "a", "failed", t(0), t(6), "dev")], RUNS)
    got = O.stage_duration_profile(se, runs).collect()
    assert [(r.pipeline_id, r.stage_no, r.executions, r.failures, r.max_seconds) for r in got] == \
        [(7, 0, 1, 1, 240.0)]
