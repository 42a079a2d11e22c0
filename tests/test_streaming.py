"""Streams equal their batch jobs over a feed that arrives in several files,
with a stop and restart in between."""

import datetime as dt
import os

import pyarrow.parquet as pq

from buildscope import schemas
from buildscope.plans import outcomes as PO
from buildscope.streaming import runs
from conftest import rows_of_spark, same_rows


def _stage(src_root, table, folder, parts, upto):
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet")).sort_by("seq")
    n = t.num_rows
    os.makedirs(os.path.join(folder, table), exist_ok=True)
    for i in range(upto):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(folder, table, f"part-{i}.parquet"))


def _twice(tmp_path, root, tables, job):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    for t in tables:
        _stage(root, t, src, 4, 2)
    job(src, out)
    for t in tables:
        _stage(root, t, src, 4, 4)
    return job(src, out)


def test_run_state_stream(spark, sf001, tmp_path):
    got = _twice(tmp_path, sf001, ["run_events"],
                 lambda s, o: runs.run_state_stream(spark, sf001, out=o, source=s))
    assert same_rows(rows_of_spark(got), rows_of_spark(PO.fold_run_events(spark, sf001)))


def _in_small_files(root, table, folder, files=12):
    _stage(root, table, folder, files, files)
    return folder


def _batches(folder):
    return [name for name in os.listdir(folder) if name.startswith("batch_id=")]


def test_run_stream_state_matches_tables(spark, sf001, tmp_path):
    import collections
    from buildscope.plans import channel
    logs = pq.read_table(f"{sf001}/logs.parquet").to_pylist()
    current = PO.fold_run_events(spark, sf001).collect()
    lines, stamps = collections.Counter(), collections.defaultdict(list)

    def ms(ts):
        return None if ts is None else ts.replace(microsecond=ts.microsecond // 1000 * 1000)
    for r in logs:
        lines[r["run_id"]] += 1
        stamps[r["run_id"]].append((ms(r["logged_at"]), 0))
    for r in current:
        if r.status in ("success", "failed") and r.completed_at is not None:
            stamps[r.id].append((ms(r.completed_at), 1))
    want = {}
    for run, items in stamps.items():
        timed = [x for x in items if x[0] is not None]
        last = max(timed) if timed else None
        want[run] = (lines[run], last[0] if last else None, bool(last and last[1]))
    got = {r.run_id: (r.lines, r.last_at.replace(tzinfo=None) if r.last_at else None, r.done)
           for r in channel.run_stream_state(spark, sf001, out=str(tmp_path / "c")).collect()}
    assert got == want


def test_run_event_windows_counts_late_rows(spark, sf001, tmp_path):
    import collections
    got = _twice(tmp_path, sf001, ["run_events"],
                 lambda s, o: runs.run_event_windows(spark, s, out=o))
    events, seen = collections.Counter(), collections.defaultdict(set)
    done = set()
    for r in pq.read_table(f"{sf001}/run_events.parquet").to_pylist():
        if r["seq"] in done:
            continue
        done.add(r["seq"])
        key = (r["ts"].replace(minute=0, second=0, microsecond=0), r["kind"])
        events[key] += 1
        seen[key].add(r["run_id"])
    want = {k: (events[k], len(seen[k])) for k in events}
    assert {(r.window_start, r.kind): (r.events, r.runs) for r in got.collect()} == want


def test_live_metrics_equal_batch_reports(spark, sf001, tmp_path):
    from buildscope.operators import metrics as M
    _twice(tmp_path, sf001, ["run_events"],
           lambda s, o: runs.live_metrics(spark, sf001, out=o, source=s))
    tables = runs.live_metrics_tables(spark, str(tmp_path / "out"))
    current = PO.fold_run_events(spark, sf001)
    pipes = spark.read.parquet(f"{sf001}/pipelines.parquet")
    assert rows_of_spark(tables["summary"]) == rows_of_spark(M.run_summary(current))
    assert rows_of_spark(tables["daily"]) == rows_of_spark(M.runs_per_day(current, "2024-03-31"))
    assert rows_of_spark(tables["top"]) == rows_of_spark(M.top_projects(pipes, current))
    assert same_rows(rows_of_spark(tables["overview"]),
                     rows_of_spark(M.project_overview(pipes, current)))


def test_tail_runs_keeps_output_lines(spark, sf001, tmp_path):
    from buildscope.plans import channel
    want = sorted((r["run_id"], r["line"]) for r in pq.read_table(f"{sf001}/logs.parquet")
                  .to_pylist() if r["run_id"] in (1, 2) and r["line"] not in ("", "__PIPELINE_DONE__"))
    got = sorted((r.run_id, r.line) for r in
                 channel.tail_runs(spark, sf001, [1, 2], out=str(tmp_path / "t")).collect())
    assert got == want


def test_logs_in_many_small_files_are_followed_in_one_batch(spark, tmp_path):
    from buildscope.plans import channel
    t = dt.datetime(2024, 3, 25, 10, 0)
    lines = [(i, i % 3, None, f"line {i}", t) for i in range(600)]  # made-up output
    spark.createDataFrame(lines, schemas.LOGS).repartition(150).write.parquet(str(tmp_path / "root" / "logs"))
    out = str(tmp_path / "t")
    got = channel.tail_runs(spark, str(tmp_path / "root"), [1], out=out)
    assert sorted(r.line for r in got.collect()) == sorted(line[3] for line in lines if line[1] == 1)
    for stream in ("channel", "tail"):
        assert [n for n in os.listdir(f"{out}/{stream}/_checkpoint/commits") if n.isdigit()] == ["0"]
