"""Queries without reference SQL, checked against plain-Python versions on sf0.01."""

import collections
import hashlib
import hmac
import json

import pyarrow.parquet as pq

import pytest

from conftest import data_dir
from buildscope.operators.configs import parse_config_text
from buildscope.plans import ingest as PI
from buildscope.plans import outcomes as PO

SHARED = "gw-secret-5e0c2b9d41f7a38c"


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _once(rows):
    seen, out = set(), []
    for r in rows:
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return sorted(out, key=lambda r: r["seq"])


def _verdicts(root):
    """Per distinct seq: rejected, ignored or accepted, as the endpoint decides."""
    repos = sorted(_rows(root, "github_repositories"), key=lambda r: r["id"])
    first = {}
    for r in repos:
        first.setdefault(r["github_repo_id"], r)
    out = {}
    for d in _once(_rows(root, "deliveries")):
        headers = {}
        for k, v in d["headers"]:
            headers.setdefault(k.lower(), v)
        try:
            body = json.loads(d["body"]) if d["body"] is not None else None
        except ValueError:
            body = None
        repo = body.get("repository") if isinstance(body, dict) else None
        conn = first.get(repo.get("id") if isinstance(repo, dict) else None)
        secret = conn["webhook_secret"] if conn else SHARED
        sig = "sha256=" + hmac.new(secret.encode(), (d["body"] or "{}").encode(),
                                   hashlib.sha256).hexdigest()
        if headers.get("x-hub-signature-256") != sig:
            out[d["seq"]] = "rejected"
        elif headers.get("x-github-event") != "push":
            out[d["seq"]] = "ignored"
        else:
            out[d["seq"]] = "accepted"
    return out


def _pushes(root):
    repos = sorted(_rows(root, "github_repositories"), key=lambda r: r["id"])
    first = {}
    for r in repos:
        first.setdefault(r["github_repo_id"], r)
    out = []
    for d in _once(_rows(root, "deliveries")):
        headers = {}
        for k, v in d["headers"]:
            headers.setdefault(k.lower(), v)
        try:
            body = json.loads(d["body"]) if d["body"] is not None else None
        except ValueError:
            body = None
        repo = body.get("repository") if isinstance(body, dict) else None
        repo = repo if isinstance(repo, dict) else {}
        conn = first.get(repo.get("id"))
        secret = conn["webhook_secret"] if conn else SHARED
        sig = "sha256=" + hmac.new(secret.encode(), (d["body"] or "{}").encode(),
                                   hashlib.sha256).hexdigest()
        if headers.get("x-hub-signature-256") != sig or headers.get("x-github-event") != "push":
            continue
        ref = body.get("ref")
        branch = "main" if not ref else ref.replace("refs/heads/", "", 1)
        pusher = body.get("pusher") if isinstance(body.get("pusher"), dict) else {}
        out.append({"seq": d["seq"], "received_at": d["received_at"],
                    "repo_url": repo.get("clone_url"), "repo_name": repo.get("full_name"),
                    "branch": branch, "commit_sha": body.get("after"),
                    "triggered_by": pusher.get("name") or "github",
                    "bound": conn["pipeline_id"] if conn else None})
    return out


def test_parse_resolve_and_runs(spark, sf001):
    pushes = _pushes(sf001)
    got = {r.seq: r for r in PI.parse_pushes(spark, sf001).collect()}
    assert set(got) == {p["seq"] for p in pushes}
    for p in pushes:
        g = got[p["seq"]]
        assert (g.repo_url, g.repo_name, g.branch, g.commit_sha, g.triggered_by) == \
            (p["repo_url"], p["repo_name"], p["branch"], p["commit_sha"], p["triggered_by"])
    pipes = _rows(sf001, "pipelines")
    lowest = {}
    for p in sorted(pipes, key=lambda r: r["id"]):
        lowest.setdefault((p["repo_url"], p["branch"]), p["id"])
    base = max(p["id"] for p in pipes)
    first_seq = {}
    for p in pushes:
        key = (p["repo_url"], p["branch"])
        if p["repo_url"] and p["repo_name"] and p["bound"] is None and key not in lowest:
            first_seq.setdefault(key, p["seq"])
    want = {}
    for p in pushes:
        key = (p["repo_url"], p["branch"])
        if not (p["repo_url"] and p["repo_name"]):
            want[p["seq"]] = (None, None)
        elif p["bound"] is not None:
            want[p["seq"]] = (p["bound"], False)
        elif key in lowest:
            want[p["seq"]] = (lowest[key], False)
        else:
            want[p["seq"]] = (base + first_seq[key], True)
    got = {r.seq: (r.pipeline_id, r.created) for r in PI.resolve_projects(spark, sf001).collect()}
    assert got == want
    run_base = max(r["id"] for r in _rows(sf001, "runs"))
    runs = {r.seq: (r.run_id, r.pipeline_id, r.branch) for r in
            PI.runs_from_pushes(spark, sf001).collect()}
    assert runs == {p["seq"]: (run_base + p["seq"], want[p["seq"]][0], p["branch"])
                    for p in pushes if want[p["seq"]][0] is not None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fold_steps(spark, scale):
    root = data_dir(scale)
    steps = {r["id"]: dict(r) for r in _rows(root, "steps")}
    events = _once(_rows(root, "step_events"))
    ends, starts, firsts = {}, {}, {}
    for e in events:
        first = firsts.setdefault(e["step_id"], dict.fromkeys(["run_id", "name", "command"]))
        first.update({k: e[k] for k, v in first.items() if v is None})
        if e["kind"] in ("exited", "errored"):
            ends[e["step_id"]] = e
        elif e["kind"] == "started":
            starts.setdefault(e["step_id"], e)
    want = {}
    for sid in set(steps) | {e["step_id"] for e in events}:
        s = steps.get(sid)
        row = dict(s) if s else {"id": sid, "run_id": firsts[sid]["run_id"],
                                 "name": firsts[sid]["name"], "command": firsts[sid]["command"],
                                 "status": "running", "exit_code": None, "started_at": None,
                                 "completed_at": None}
        if sid in starts:
            row["started_at"] = starts[sid]["ts"]
        if sid in ends:
            e = ends[sid]
            ok = e["kind"] == "exited" and e["exit_code"] == 0
            row.update(status="success" if ok else "failed", exit_code=e["exit_code"],
                       completed_at=e["ts"])
        want[sid] = tuple(row[c] for c in ["run_id", "name", "command", "status", "exit_code",
                                           "started_at", "completed_at"])
    got = {r.id: tuple(r)[1:] for r in PO.fold_step_events(spark, root).collect()}
    assert got == want


def test_run_outcomes(spark, sf001):
    events = _once(_rows(sf001, "run_events"))
    by_run = collections.defaultdict(list)
    for e in events:
        by_run[e["run_id"]].append(e)
    bad_stage = set()
    for e in _once(_rows(sf001, "step_events")):
        if e["kind"] == "errored" or (e["kind"] == "exited" and e["exit_code"] != 0):
            bad_stage.add((e["run_id"], e["attempt"]))
    want = {}
    for run, evs in by_run.items():
        order = sorted(evs, key=lambda e: (e["ts"], e["seq"]))
        starts = [e for e in order if e["kind"] == "started"]
        for i, s in enumerate(starts):
            nxt = starts[i + 1] if i + 1 < len(starts) else None
            for e in order:
                if e["kind"] not in ("finished", "crashed"):
                    continue
                if (e["ts"], e["seq"]) < (s["ts"], s["seq"]):
                    continue
                if nxt and (e["ts"], e["seq"]) >= (nxt["ts"], nxt["seq"]):
                    continue
                failed = e["kind"] == "crashed" or (run, i + 1) in bad_stage
                outcome = "failed" if failed else "success"
                want[(run, i + 1)] = (outcome, e["status"], e["status"] == outcome)
                break
    got = {(r.run_id, r.attempt): (r.outcome, r.recorded_status, r.agrees)
           for r in PO.run_outcomes(spark, sf001).collect()}
    assert got == want


def test_expand_steps_and_images(spark, sf001):
    picked = {r.run_id: r for r in PO.pick_configs(spark, sf001).collect()}
    want, images = set(), collections.Counter()
    for run, p in picked.items():
        if p.error:
            continue
        err, steps = parse_config_text(p.file_name, p.content)
        if err:
            continue
        for i, st in enumerate(json.loads(steps)):
            members = st["parallel"] if st["parallel"] is not None else [st]
            for j, m in enumerate(members):
                image = m["image"] or "node:18-alpine"
                want.add((run, i, j, st["parallel"] is not None, m["name"], m["command"], image))
                images[image] += 1
    got = {(r.run_id, r.stage_no, r.member_no, r.is_parallel, r.name, r.command, r.image)
           for r in PO.expand_steps(spark, sf001).collect()}
    assert got == want
    assert {r.image: r.steps for r in PO.image_usage(spark, sf001).collect()} == dict(images)


def test_push_activity_daily(spark, sf001):
    want = collections.defaultdict(lambda: [0, set(), set()])
    for p in _pushes(sf001):
        w = want[(p["repo_name"], p["received_at"].date())]
        w[0] += 1
        if p["commit_sha"] is not None:
            w[1].add(p["commit_sha"])
        w[2].add(p["triggered_by"])
    got = {(r.repo_name, r.day): (r.pushes, r.commits, r.pushers)
           for r in PI.push_activity_daily(spark, sf001).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2])) for k, v in want.items()}


def test_ingest_result(spark, sf001, tmp_path):
    verdicts = _verdicts(sf001)
    resolved = {r.seq: (r.pipeline_id, r.created) for r in PI.resolve_projects(spark, sf001).collect()}
    runs = {r.seq: r.run_id for r in PI.runs_from_pushes(spark, sf001).collect()}
    pushes = {p["seq"]: p for p in _pushes(sf001)}
    want = {}
    for seq, v in verdicts.items():
        if v == "rejected":
            want[seq] = ("rejected", "bad_signature", None, None, None)
        elif v == "ignored":
            want[seq] = ("ignored", "not_push", None, None, None)
        elif not (pushes[seq]["repo_url"] and pushes[seq]["repo_name"]):
            want[seq] = ("rejected", "no_repository", None, None, None)
        else:
            want[seq] = ("accepted", None, *resolved[seq], runs[seq])
    got = {r.seq: (r.verdict, r.reason, r.pipeline_id, r.created, r.run_id) for r in
           PI.ingest_push_deliveries(spark, sf001, out=str(tmp_path / "i")).collect()}
    assert got == want
