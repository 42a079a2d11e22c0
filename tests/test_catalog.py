import datetime as dt
import json

from buildscope import schemas
from buildscope.operators import catalog as K

INTEGRATIONS = ("id long, user_id long, github_user_id long, github_login string, "
                "github_name string, github_avatar_url string, access_token string, "
                "created_at timestamp_ntz, updated_at timestamp_ntz")
CHANGES = ("seq long, user_id long, github_user_id long, github_login string, "
           "github_name string, github_avatar_url string, access_token string")
REPOS = ("id long, user_id long, github_integration_id long, github_repo_id long, owner string, "
         "name string, full_name string, clone_url string, default_branch string, private boolean, "
         "webhook_id long, webhook_secret string, pipeline_id long, connected_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 1)


def test_upsert_overwrites_rejects_and_inserts(spark):
    # Made-up accounts and tokens for the test.
    cur = spark.createDataFrame([(1, 10, 500, "ann", "Ann", "a.png", "tok1", T0, T0),
                                 (2, 20, 600, "bob", "Bob", None, "tok2", T0, T0)], INTEGRATIONS)
    changes = spark.createDataFrame([(1, 10, 500, "ann2", None, "b.png", "rot-1"),
                                     (2, 10, 500, "ann3", None, "c.png", "rot-2"),
                                     (3, 20, 500, "bob", "Bob", None, "rot-3"),
                                     (4, 30, 700, "cy", "Cy", None, "rot-4")], CHANGES)
    nxt, rejected = K.upsert_integrations(cur, changes, "2024-04-01 00:00:00")
    rows = {r.user_id: r for r in nxt.collect()}
    at = dt.datetime(2024, 4, 1)
    assert (rows[10].id, rows[10].github_login, rows[10].github_name, rows[10].access_token,
            rows[10].created_at, rows[10].updated_at) == (1, "ann3", None, "rot-2", T0, at)
    assert (rows[20].github_login, rows[20].access_token, rows[20].updated_at) == \
        ("bob", "tok2", T0)
    assert (rows[30].id, rows[30].github_user_id, rows[30].created_at) == (2 + 4, 700, at)
    assert [(r.seq, r.user_id) for r in rejected.collect()] == [(3, 20)]


def test_new_users_cannot_share_a_code_host_account(spark):
    cur = spark.createDataFrame(
        [(1, 10, 100, "a", None, None, "t", None, None)],
        "id long, user_id long, github_user_id long, github_login string, github_name string, "
        "github_avatar_url string, access_token string, created_at timestamp_ntz, updated_at timestamp_ntz")
    changes = spark.createDataFrame(
        [(1, 21, 200, "b", None, None, "t"), (2, 20, 200, "b", None, None, "t"),
         (3, 22, None, "c", None, None, "t"), (4, 23, None, "d", None, None, "t")],
        "seq long, user_id long, github_user_id long, github_login string, github_name string, "
        "github_avatar_url string, access_token string")
    table, rejected = K.upsert_integrations(cur, changes, "2024-04-01 00:00:00")
    assert {r.user_id for r in table.collect()} == {10, 21, 22, 23}
    assert [(r.seq, r.user_id) for r in rejected.collect()] == [(2, 20)]


def test_validate_users(spark):
    users = spark.createDataFrame([(1, "a@x.io", "h", "admin", T0)],
                                  "id long, email string, password_hash string, role string, "
                                  "created_at timestamp_ntz")
    # Made-up import rows for the test.
    inc = spark.createDataFrame([(1, "a@x.io", "h", None), (2, "A@x.io", "h", "viewer"),
                                 (3, "", "h", None), (4, "b@x.io", "h", "owner"),
                                 (5, "b@x.io", "h", None), (6, "c@x.io", None, None)],
                                "seq long, email string, password_hash string, role string")
    got = {r.seq: (r.verdict, r.role_out) for r in K.validate_users(inc, users).collect()}
    assert got == {1: ("duplicate", "viewer"), 2: ("accepted", "viewer"),
                   3: ("missing", "viewer"), 4: ("bad_role", "owner"),
                   5: ("duplicate", "viewer"), 6: ("missing", "viewer")}


def _repos(spark, rows):
    return spark.createDataFrame(rows, REPOS)


def test_search_is_literal_and_case_free(spark):
    repos = _repos(spark, [(1, 1, 1, 1, "o", "n", "Org/Mono_Repo", "u", "main", False, None, "s",
                            None, None),
                           (2, 1, 1, 2, "o", "n", "org/monoXrepo", "u", "main", False, None, "s",
                            None, None)])
    assert [r.id for r in K.search_repos(repos, "MONO_").collect()] == [1]
    assert [r.id for r in K.search_repos(repos, "%").collect()] == []
    assert K.search_repos(repos, "").count() == 2


def test_connections_claims_and_catalog(spark):
    repos = _repos(spark, [(1, 10, 100, 7, "o", "r", "o/r", "u", "main", False, 5, "s", 3, T0)])
    links = spark.createDataFrame([(100, 10, 1, "o", None, None, "t", T0, T0)], INTEGRATIONS)
    req = spark.createDataFrame(
        [(1, 10, 7, "o", "r", "o/r", "u", "main", False), (2, 10, 8, "o", "", "o/s", "u", None, None),
         (3, 11, 8, "o", "s", "o/s", "u", None, None), (4, 10, 9, "o", "t", "o/t", "u", None, None),
         (5, 10, 9, "o", "t", "o/t", "u", None, None)],
        "seq long, user_id long, github_repo_id long, owner string, name string, "
        "full_name string, clone_url string, default_branch string, private boolean")
    got = {r.seq: r.verdict for r in K.validate_connections(req, links, repos).collect()}
    assert got == {1: "already_connected", 2: "missing_fields", 3: "no_integration",
                   4: "accepted", 5: "already_connected"}
    pipes = spark.createDataFrame([(3, None, "u", "o/r", "main", T0), (4, 2, "v", "o/v", "main", T0)],
                                  "id long, user_id long, repo_url string, repo_name string, "
                                  "branch string, created_at timestamp_ntz")
    claims = spark.createDataFrame([(9, 3, 77), (8, 3, 66), (1, 4, 55)],
                                   "seq long, pipeline_id long, user_id long")
    owners = {r.id: r.user_id for r in K.claim_pipelines(pipes, claims).collect()}
    assert owners == {3: 66, 4: 2}
    listing = spark.createDataFrame([(10, 7), (10, 8)], "user_id long, github_repo_id long")
    flags = {r.github_repo_id: r.connected for r in K.flag_connected(listing, repos).collect()}
    assert flags == {7: True, 8: False}
    item = {"id": 7, "name": "r", "full_name": "o/r", "owner": {"login": "o"}, "clone_url": "u",
            "private": None, "default_branch": "", "description": None}
    pages = spark.createDataFrame([(10, 1, json.dumps([item, dict(item, id=8)])), (10, 2, "oops")],
                                  "user_id long, page int, body string")
    cat = [(r.github_repo_id, r.owner, r.default_branch, r.private)
           for r in K.repo_catalog(pages).orderBy("github_repo_id").collect()]
    assert cat == [(7, "o", "main", False), (8, "o", "main", False)]


def test_connect_repos_binds_pipelines(spark, tmp_path):
    from buildscope.plans import catalog as P
    from buildscope.plans import history as H
    root = tmp_path / "root"
    repos = _repos(spark, [(1, 10, 100, 7, "o", "r", "o/r", "u7", "main", False, 5, "s", 3, T0)])
    links = spark.createDataFrame([(100, 10, 1, "o", None, None, "t", T0, T0)], INTEGRATIONS)
    pipes = spark.createDataFrame([(3, None, "u7", "o/r", "main", T0),
                                   (4, None, "u8", "o/s", "main", T0)],
                                  "id long, user_id long, repo_url string, repo_name string, "
                                  "branch string, created_at timestamp_ntz")
    runs = spark.createDataFrame([(50, 3, "a", "success", T0, T0, "x")],
                                 "id long, pipeline_id long, commit_sha string, status string, "
                                 "triggered_at timestamp_ntz, completed_at timestamp_ntz, "
                                 "triggered_by string")
    for name, df in [("github_repositories", repos), ("github_integrations", links),
                     ("pipelines", pipes), ("runs", runs)]:
        df.write.parquet(str(root / f"{name}.parquet"))
    # Made-up connection requests for the test (secrets are placeholders).
    req = spark.createDataFrame(
        [(1, 10, 100, 8, "o", "s", "o/s", "u8", "", None, None, "x" * 64),
         (2, 10, 100, 9, "o", "t", "o/t", "u9", "dev", True, 6, "y" * 64)],
        "seq long, user_id long, github_integration_id long, github_repo_id long, owner string, "
        "name string, full_name string, clone_url string, default_branch string, "
        "private boolean, webhook_id long, webhook_secret string")
    out = str(tmp_path / "out")
    added = {r.github_repo_id: r for r in P.connect_repos(spark, str(root), req, out=out).collect()}
    assert (added[8].pipeline_id, added[8].default_branch, added[8].private) == (4, "main", False)
    assert added[9].pipeline_id == 4 + 2 and added[9].id == 1 + 2
    new_pipes = {r.id: r.user_id for r in spark.read.parquet(f"{out}/pipelines.parquet").collect()}
    assert new_pipes == {3: None, 4: None, 6: 10}
    requests = spark.createDataFrame([(1, 3), (2, 999)], "seq long, pipeline_id long")
    made = H.manual_runs(spark, str(root), requests, out=str(tmp_path / "m")).collect()
    assert [(r.run_id, r.pipeline_id, r.commit_sha, r.triggered_by, r.status) for r in made] == \
        [(51, 3, "manual", "manual", "pending")]


def test_ids_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    from buildscope.operators import quality
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    tables = {name: spark.createDataFrame([], schema) for name, schema in schemas.STORED_TABLES.items()}
    ids = [*range(1000), 7, 7]
    tables["runs"] = spark.createDataFrame([(i, None, "c", "success", None, None, "ann") for i in ids], schemas.RUNS)
    assert quality._spread_ids(tables)["runs"].rdd.getNumPartitions() == 11
    assert [tuple(r) for r in quality.constraint_violations(tables).collect()] == [("runs", "pk", 7)]
