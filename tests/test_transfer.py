"""Imports add rows once and under fresh ids; archiving moves lines and loses none."""

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from buildscope import schemas
from buildscope.operators import catalog as K
from buildscope.plans import catalog, transfer
from buildscope.sources.tables import read_table
from conftest import rows_of_spark, same_rows


def export_of(spark, root):
    """Every tenth run with its steps and logs, and three made-up rows that must be refused."""
    out = {"runs": read_table(spark, root, "runs").where("id % 10 = 0")}
    for name in ("steps", "logs"):
        out[name] = read_table(spark, root, name).where("run_id % 10 = 0")
    bad = out["runs"].limit(1).selectExpr("-5L AS id", "-1L AS pipeline_id", "commit_sha", "status", "triggered_at",
                                          "completed_at", "triggered_by")
    line = out["logs"].where("step_id IS NOT NULL").limit(1)
    out["logs"] = out["logs"].unionByName(line.selectExpr("-1L AS id", "run_id", "-7L AS step_id", "line", "logged_at")) \
        .unionByName(line.selectExpr("-2L AS id", "-5L AS run_id", "NULL AS step_id", "line", "logged_at"))
    out["runs"] = out["runs"].unionByName(bad)
    return out


def test_import_follows_references_and_happens_once(spark, odd, tmp_path):
    store, export = str(tmp_path), export_of(spark, odd)
    done = {r.source_id: r for r in transfer.import_builds(spark, odd, export, store).collect()}
    pipelines = set(pq.read_table(f"{odd}/pipelines.parquet")["id"].to_pylist())
    runs = {r["id"]: r for r in pq.read_table(f"{odd}/runs.parquet").to_pylist() if r["id"] % 10 == 0}
    assert set(done) == {i for i, r in runs.items() if r["pipeline_id"] is None or r["pipeline_id"] in pipelines}
    for source, r in done.items():
        old = runs[source]
        assert (r.pipeline_id, r.status) == (old["pipeline_id"], old["status"] or "pending")
        assert r.triggered_at == (old["triggered_at"] or dt.datetime(2024, 4, 1))
    for name, count in (("steps", "steps"), ("logs", "log_lines")):
        old = {r["id"]: r for r in pq.read_table(f"{odd}/{name}.parquet").to_pylist() if r["run_id"] in done}
        new = rows_of_spark(transfer.read_with_imports(spark, odd, store, name).join(
            read_table(spark, odd, name).select("id"), "id", "left_anti").select("id", "run_id"))
        per_run = collections.Counter(run for _, run in new)
        assert {s: r[count] for s, r in done.items()} == {s: per_run[r.run_id] for s, r in done.items()}
        if name == "steps":
            steps, held = set(old), collections.Counter(r["run_id"] for r in old.values())
        else:
            held = collections.Counter(r["run_id"] for r in old.values() if r["step_id"] is None or r["step_id"] in steps)
        assert {s: r[count] for s, r in done.items()} == {s: held[s] for s in done}
    everything = transfer.read_with_imports(spark, odd, store, "logs")
    assert everything.count() == everything.select("id").distinct().count()
    refused = spark.read.parquet(f"{store}/refused_logs/v=000000000000")
    assert {r.id: r.reason for r in refused.where("id < 0").collect()} == {-1: "step not imported", -2: "run refused"}
    assert transfer.import_builds(spark, odd, export, store).count() == 0
    assert transfer.read_with_imports(spark, odd, store, "logs").count() == everything.count()


def test_archiving_loses_no_line_even_if_it_fails(spark, odd, tmp_path, monkeypatch):
    store = str(tmp_path)
    logs = rows_of_spark(read_table(spark, odd, "logs"))
    write = transfer.write_version

    def fail_late(df, base, table, version):
        if table == "report":
            raise OSError("made up for this test: the machine went away")
        return write(df, base, table, version)

    monkeypatch.setattr(transfer, "write_version", fail_late)
    with pytest.raises(OSError):
        transfer.archive_logs(spark, odd, store)
    assert transfer.archived_logs(spark, store).count() == 0
    assert same_rows(rows_of_spark(transfer.current_logs(spark, odd, store)), logs)
    monkeypatch.setattr(transfer, "write_version", write)
    moved = sum(r.lines for r in transfer.archive_logs(spark, odd, store).collect())
    for _ in range(2):
        archive, rest = transfer.archived_logs(spark, store), transfer.current_logs(spark, odd, store)
        assert archive.count() == moved > 0
        assert same_rows(rows_of_spark(archive.unionByName(rest)), logs)
        assert transfer.archive_logs(spark, odd, store).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listings_are_compared_with_the_newest_whole_fetch(spark, sf001, odd, tmp_path, scale):
    root = odd if scale == "odd" else sf001
    pages = {(r["fetch_id"], r["page"]): r for r in pq.read_table(f"{root}/listing_pages.parquet").to_pylist()}
    fetches = collections.defaultdict(list)
    for _, r in sorted(pages.items()):
        try:
            items = json.loads(r["body"] or "null")
        except ValueError:
            items = None
        fetches[r["user_id"], r["fetch_id"]].append((r["fetched_at"], items))
    newest = {}
    for (user, fetch), parts in fetches.items():
        if all(isinstance(items, list) for _, items in parts):
            newest[user] = max(newest.get(user, ((dt.datetime.min, -1), None)),
                               ((max(at for at, _ in parts), fetch), [i for _, items in parts for i in items]),
                               key=lambda x: x[0])
    want, fields = {}, ["full_name", "clone_url", "default_branch", "private"]
    for r in pq.read_table(f"{root}/github_repositories.parquet").to_pylist():
        if r["user_id"] in newest:
            found = next((i for i in newest[r["user_id"]][1] if i["id"] == r["github_repo_id"]), None)
            listed = tuple(found.get(f) or ("main" if f == "default_branch" else found.get(f)) for f in fields) if found else None
            state = "gone" if not found else "same" if listed == tuple(r[f] for f in fields) else "changed"
            want[r["id"]] = (state, *(listed or (None,) * 4))
    got = catalog.sync_repo_listings(spark, root, out=str(tmp_path))
    assert {r.id: tuple(r)[1:] for r in got.collect()} == want and len({s[0] for s in want.values()}) == 3
    after = {r.id: tuple(r[f] for f in fields) for r in spark.read.parquet(str(tmp_path / "github_repositories.parquet")).collect()}
    assert all(after[i] == row[1:] for i, row in want.items() if row[0] == "changed")
    assert K.newest_fetches(read_table(spark, root, "listing_pages"))[1].count() == spark.read.parquet(
        str(tmp_path / "incomplete_fetches")).count()


def test_archived_lines_are_sorted_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(transfer, "TASK_BYTES", 5000)
    t, root, store = dt.datetime(2024, 1, 1), str(tmp_path / "root"), str(tmp_path / "store")
    spark.createDataFrame([(r, 1, "c", "success", t, t, "ann") for r in range(4)], schemas.RUNS).write.parquet(f"{root}/runs")
    lines = [(i, i % 5, None, "made-up line", t) for i in range(1000)]
    spark.createDataFrame(lines, schemas.LOGS).write.parquet(f"{root}/logs")
    assert sum(r.lines for r in transfer.archive_logs(spark, root, store).collect()) == 800
    files = [r[0] for r in transfer.archived_logs(spark, store).groupBy(F.input_file_name()).count().select("count").collect()]
    assert sum(files) == 800 and max(files) < 200
    assert transfer.current_logs(spark, root, store).count() == 200
