import hashlib
import hmac
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from buildscope.functions.columns import branch_of, payload_signature
from buildscope.operators import ingest as I
from buildscope.plans import ingest as P

SECRET = "test-webhook-secret"
DELIVERY = "seq long, received_at timestamp_ntz, headers map<string,string>, body string"
REPOS = ("id long, user_id long, github_integration_id long, github_repo_id long, owner string, "
         "name string, full_name string, clone_url string, default_branch string, private boolean, "
         "webhook_id long, webhook_secret string, pipeline_id long, connected_at timestamp_ntz")
PIPES = "id long, user_id long, repo_url string, repo_name string, branch string, " \
        "created_at timestamp_ntz"


def test_known_digests(spark):
    df = spark.createDataFrame([('{"test":"data"}',), ("{}",)], "body string")
    got = [r[0] for r in df.select(payload_signature(F.lit(SECRET), "body")).collect()]
    assert got == ["sha256=f2562b08e1789abf461a08952a44df64be53827b9820c23580c2e3c0a4ff7738",
                   "sha256=8592f9db7794988b89f5bcd05f3a8ef74d6986828237b62f4eb5b02aea0b076f"]


def _sig(secret, body):
    return "sha256=" + hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest()


def test_signature_cases(spark):
    # Made-up deliveries for the test: shared secret, wrong key, missing header, null body.
    body = '{"test":"data"}'
    rows = [
        (1, None, {"x-hub-signature-256": _sig(SECRET, body), "X-GitHub-Event": "push"}, body),
        (2, None, {"x-hub-signature-256": _sig("other", body), "x-github-event": "push"}, body),
        (3, None, {"x-github-event": "push"}, body),
        (4, None, {"X-Hub-Signature-256": _sig(SECRET, "{}"), "x-github-event": "ping"}, None),
    ]
    raw = spark.createDataFrame(rows, DELIVERY)
    repos = spark.createDataFrame([], REPOS)
    v = I.classify_deliveries(I.verify_deliveries(I.lift_headers(raw), repos, SECRET))
    got = {r.seq: (r.valid, r.verdict) for r in v.collect()}
    assert got == {1: (True, "accepted"), 2: (False, "rejected"), 3: (False, "rejected"),
                   4: (True, "ignored")}


def test_connected_repo_rejects_shared_secret(spark):
    body = json.dumps({"ref": "refs/heads/main", "repository": {"id": 7, "clone_url": "u",
                                                                "full_name": "o/r"}})
    raw = spark.createDataFrame([(1, None, {"x-hub-signature-256": _sig(SECRET, body),
                                            "x-github-event": "push"}, body),
                                 (2, None, {"x-hub-signature-256": _sig("s" * 64, body),
                                            "x-github-event": "push"}, body)], DELIVERY)
    repos = spark.createDataFrame([(5, 9, 1, 7, "o", "r", "o/r", "u", "main", False, None,
                                    "s" * 64, 42, None)], REPOS)
    got = {r.seq: (r.valid, r.user_id, r.pipeline_id)
           for r in I.verify_deliveries(I.lift_headers(raw), repos, SECRET).collect()}
    assert got == {1: (False, 9, 42), 2: (True, 9, 42)}


def test_branch_of(spark):
    df = spark.createDataFrame([("refs/heads/main",), ("refs/tags/v1",),
                                ("refs/heads/a/refs/heads/b",), (None,), ("",)], "r string")
    assert [r[0] for r in df.select(branch_of("r")).collect()] == \
        ["main", "refs/tags/v1", "a/refs/heads/b", "main", "main"]


def test_new_key_gets_one_pipeline(spark):
    body = json.dumps({"ref": "refs/heads/dev", "after": "a" * 40,
                       "repository": {"id": 1, "clone_url": "https://x/r.git", "full_name": "x/r"},
                       "pusher": {"name": ""}})
    sig = _sig(SECRET, body)
    raw = spark.createDataFrame([(s, None, {"x-hub-signature-256": sig, "x-github-event": "push"},
                                  body) for s in (10, 11)], DELIVERY)
    pipes = spark.createDataFrame([(3, None, "https://x/r.git", "x/r", "main", None)], PIPES)
    runs = spark.createDataFrame([(100,)], "id long")
    parts = I.ingest(raw, spark.createDataFrame([], REPOS), pipes, runs, SECRET)
    res = {r.seq: (r.verdict, r.pipeline_id, r.created, r.run_id) for r in parts["result"].collect()}
    assert res == {10: ("accepted", 13, True, 110), 11: ("accepted", 13, True, 111)}
    new = parts["pipelines"].collect()
    assert [(p.id, p.branch, p.repo_name) for p in new] == [(13, "dev", "x/r")]
    assert {r.triggered_by for r in parts["runs"].collect()} == {"github"}


def test_verify_matches_python_hmac(spark, sf001):
    d = pq.read_table(f"{sf001}/deliveries.parquet").to_pylist()
    repos = sorted(pq.read_table(f"{sf001}/github_repositories.parquet").to_pylist(),
                   key=lambda r: r["id"])
    first = {}
    for r in repos:
        first.setdefault(r["github_repo_id"], r)
    want = {}
    for x in d:
        headers = {k.lower(): v for k, v in reversed(list(x["headers"]))}
        try:
            b = json.loads(x["body"]) if x["body"] is not None else None
        except ValueError:
            b = None
        rid = b.get("repository", {}).get("id") if isinstance(b, dict) and \
            isinstance(b.get("repository"), dict) else None
        conn = first.get(rid)
        secret = conn["webhook_secret"] if conn else I.SHARED_SECRET
        want[x["seq"]] = headers.get("x-hub-signature-256") == _sig(secret, x["body"] or "{}")
    got = {r.seq: r.valid for r in P.verify_deliveries(spark, sf001).collect()}
    assert got == want


def test_ingest_rerun_is_stable(spark, sf001, tmp_path):
    a = P.ingest_push_deliveries(spark, sf001, out=str(tmp_path / "a")).collect()
    b = P.ingest_push_deliveries(spark, sf001, out=str(tmp_path / "b")).collect()
    assert sorted(a) == sorted(b)
    ids = [r.run_id for r in a if r.run_id is not None]
    assert len(ids) == len(set(ids))
