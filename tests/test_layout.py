"""The day-partitioned layout gives the same results and prunes partitions."""

import pytest

from buildscope.plans import history, layout, metrics, outcomes
from buildscope.plans import catalog
from conftest import rows_of_spark, same_rows


@pytest.fixture(scope="module")
def laid_out(spark, sf001, tmp_path_factory):
    return layout.write_layout(spark, sf001, str(tmp_path_factory.mktemp("layout")))


@pytest.mark.parametrize("job,ordered", [
    (metrics.runs_per_day, True), (metrics.duration_trend, True), (metrics.top_projects, True),
    (metrics.run_summary, False), (history.run_logs, True), (history.run_history, True),
    (outcomes.run_attempts, False), (catalog.constraint_violations, False),
])
def test_same_results(spark, sf001, laid_out, job, ordered):
    assert same_rows(rows_of_spark(job(spark, laid_out)), rows_of_spark(job(spark, sf001)), ordered)


def test_day_partitions_pruned(spark, laid_out):
    plan = metrics.runs_per_day(spark, laid_out)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
