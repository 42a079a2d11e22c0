"""Physical plan shapes: pushdown, bounded top-k, no Python outside config parsing."""
from buildscope.plans import history, metrics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_filter_reaches_scan(spark, sf001):
    plan = _plan(metrics.runs_per_day(spark, sf001))
    assert "PushedFilters: [IsNotNull(triggered_at), GreaterThanOrEqual(triggered_at" in plan


def test_top_k_is_bounded(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(metrics.top_projects(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(history.run_history(spark, sf001))


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(metrics.run_summary(spark, sf001))
    assert "ReadSchema: struct<status:string,triggered_at:timestamp_ntz,completed_at:" in plan
    assert "commit_sha" not in plan
