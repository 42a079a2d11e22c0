"""The live dashboard agrees with the batch reports while it runs and after a restart."""

import os

import pyarrow.parquet as pq

from buildscope.operators import history, metrics, outcomes
from buildscope.sources.tables import read_table
from buildscope.streaming import dashboard
from conftest import rows_of_spark


def add_events(root, folder, part, parts):
    """Put one part of the events, by arrival, into the feed's folder."""
    events = pq.read_table(os.path.join(root, "run_events.parquet")).sort_by("seq")
    size = -(-events.num_rows // parts)
    os.makedirs(folder / "run_events", exist_ok=True)
    # the last 50 events of the part before come again
    start = max(part * size - 50, 0)
    pq.write_table(events.slice(start, (part + 1) * size - start), folder / "run_events" / f"part-{part}.parquet")


def reports(spark, root, source):
    """What the batch reports say after the events in ``source``."""
    pipelines = read_table(spark, root, "pipelines")
    runs, _ = outcomes.fold_run_events(read_table(spark, root, "runs"), read_table(spark, str(source), "run_events"))
    return [rows_of_spark(metrics.run_summary(runs))[0], *[tuple(rows_of_spark(r)) for r in (
        metrics.runs_per_day(runs), metrics.duration_trend(runs), metrics.top_projects(pipelines, runs),
        history.run_history(runs, pipelines))]]


def test_every_part_is_renewed_while_the_job_runs(spark, tmp_path, odd):
    root, source, out = odd, tmp_path / "feed", str(tmp_path / "out")
    part = 0
    for _ in range(2):  # started, stopped and started again
        add_events(root, source, part, 4)
        queries = dashboard.start_dashboard(spark, root, out, source=str(source), every="0 seconds")
        try:
            for _ in range(2):
                for query in queries:
                    query.processAllAvailable()
                assert all(query.isActive for query in queries)
                assert list(rows_of_spark(dashboard.current_dashboard(spark, out))[0]) == reports(spark, root, source)
                part += 1
                if part % 2:
                    add_events(root, source, part, 4)
        finally:
            for query in queries:
                query.stop()
