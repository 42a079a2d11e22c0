"""Properties: folding in batches equals folding at once; results do not
depend on partitioning; inserts fill defaults and fresh ids."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from buildscope import schemas
from buildscope.operators import metrics as M
from buildscope.operators import outcomes as O
from buildscope.operators.rows import append_rows

EVENTS = "seq long, run_id long, kind string, status string, ts timestamp_ntz"
KINDS = [("created", "pending"), ("started", "running"), ("finished", "success"),
         ("finished", "failed"), ("crashed", "failed"), ("requeued", "pending")]

event_lists = st.lists(st.tuples(st.integers(1, 5), st.integers(0, 5), st.integers(0, 300)),
                       min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(event_lists, st.integers(1, 4))
def test_fold_in_batches_equals_once(spark, events, cuts):
    base = dt.datetime(2024, 3, 25)
    rows = [(i + 1, r, KINDS[k][0], KINDS[k][1], base + dt.timedelta(seconds=s))
            for i, (r, k, s) in enumerate(events)]
    runs = spark.createDataFrame([(i, 1, "c", None, base, None, "ann") for i in range(1, 6)], schemas.RUNS)
    whole, _ = O.fold_run_events(runs, spark.createDataFrame(rows + rows[:3], EVENTS))
    size = max(1, len(rows) // cuts)
    state = runs
    for i in range(0, len(rows), size):
        state, _ = O.fold_run_events(state, spark.createDataFrame(rows[i:i + size], EVENTS))
        state = spark.createDataFrame(state.collect(), schemas.RUNS)
    assert sorted(whole.collect()) == sorted(state.collect())


def test_partitioning_does_not_matter(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/runs.parquet")
    pipes = spark.read.parquet(f"{sf001}/pipelines.parquet")
    for n in (1, 7):
        r, p = runs.repartition(n), pipes.repartition(n)
        assert M.run_summary(r).collect() == M.run_summary(runs).collect()
        assert M.top_projects(p, r).collect() == M.top_projects(pipes, runs).collect()
        assert len(M.runs_per_day(r, "2024-03-31").collect()) == 30


def test_append_rows_defaults(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/runs.parquet")
    top = runs.agg({"id": "max"}).first()[0]
    new = spark.createDataFrame([(1, 5, "abc", None), (4, 6, None, "dev")],
                                "seq long, pipeline_id long, commit_sha string, triggered_by string")
    got = append_rows(runs, new, "runs").orderBy("id").collect()
    assert [(r.id, r.status, r.triggered_at) for r in got] == \
        [(top + 1, "pending", dt.datetime(2024, 4, 1)), (top + 4, "pending", dt.datetime(2024, 4, 1))]
    assert got[0].completed_at is None and got[1].triggered_by == "dev"


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=30),
       st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**6)), min_size=1,
                max_size=30))
def test_exact_rounding(spark, rates, means):
    from decimal import ROUND_HALF_UP, Decimal
    from buildscope.functions.columns import round_half_away, success_rate
    df = spark.createDataFrame(rates, "ok long, ko long")
    got = [r[0] for r in df.select(success_rate("ok", "ko")).collect()]
    want = [0.0 if ok + ko == 0 else
            float((Decimal(100 * ok) / Decimal(ok + ko)).quantize(Decimal("0.1"), ROUND_HALF_UP))
            for ok, ko in rates]
    assert got == want
    df = spark.createDataFrame(means, "s long, n long")
    got = [r[0] for r in df.select(round_half_away("s", "n")).collect()]
    want = [int((Decimal(s) / Decimal(n)).quantize(Decimal("1"), ROUND_HALF_UP)) for s, n in means]
    assert got == want
