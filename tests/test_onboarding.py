"""Connection requests match a plain replay one by one; merging pipelines loses nothing."""

import pyarrow.parquet as pq
import pytest

from buildscope.plans import onboarding
from conftest import rows_of_spark


def replay(root):
    """Verdict, pipeline key, created and claimed of every request, handled one at a time."""
    table = {name: pq.read_table(f"{root}/{name}.parquet").to_pylist()
             for name in ("connection_requests", "github_integrations", "github_repositories", "pipelines")}
    linked = {r["user_id"] for r in table["github_integrations"]}
    connected = {(r["user_id"], r["github_repo_id"]) for r in table["github_repositories"]}
    known, owner = {}, {}
    for p in sorted(table["pipelines"], key=lambda p: -p["id"]):
        known[p["repo_url"], p["branch"]], owner[p["id"]] = p["id"], p["user_id"]
    out = {}
    for r in sorted({r["seq"]: r for r in table["connection_requests"]}.values(), key=lambda r: r["seq"]):
        pair = r["user_id"], r["github_repo_id"]
        if not all(r[c] for c in ("owner", "name", "full_name", "clone_url")):
            out[r["seq"]] = ("missing_fields", None, None, None)
        elif r["user_id"] not in linked:
            out[r["seq"]] = ("not_linked", None, None, None)
        elif pair in connected:
            out[r["seq"]] = ("already_connected", None, None, None)
        else:
            connected.add(pair)
            key = r["clone_url"], "main" if r["default_branch"] is None else r["default_branch"]
            created = key not in known
            number = known.setdefault(key, f"new {key}")
            claimed = not created and owner[number] is None
            if created or claimed:
                owner[number] = r["user_id"]
            out[r["seq"]] = ("connected", number, created, claimed)
    return out, owner


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_requests_match_a_replay_and_are_handled_once(spark, scale, request, tmp_path):
    root, store = request.getfixturevalue(scale), str(tmp_path)
    expected, owner = replay(root)
    rows = onboarding.onboard_repositories(spark, root, store).collect()
    assert len(rows) == len(expected)
    new = {}
    for r in rows:
        verdict, number, created, claimed = expected[r.seq]
        assert (r.verdict, r.created, r.claimed) == (verdict, created, claimed), r
        if isinstance(number, str):
            assert new.setdefault(number, r.pipeline_id) == r.pipeline_id and r.pipeline_id not in owner
        else:
            assert r.pipeline_id == number
    assert len(set(new.values())) == len(new)
    pipelines = onboarding.read_onboarded(spark, root, store, "pipelines").collect()
    assert {p.id: p.user_id for p in pipelines} == {new.get(i, i): user for i, user in owner.items()}
    repositories = onboarding.read_onboarded(spark, root, store, "github_repositories")
    ids = [r.id for r in repositories.select("id").collect()]
    assert len(ids) == len(set(ids)) and {r.repository_id for r in rows} - {None} <= set(ids)
    assert onboarding.onboard_repositories(spark, root, store).count() == 0
    assert onboarding.read_onboarded(spark, root, store, "github_repositories").count() == len(ids)


def test_merging_again_changes_nothing(spark, odd, tmp_path):
    merged = onboarding.merge_projects(spark, odd, str(tmp_path)).collect()
    gone = {r.pipeline_id: r.kept_id for r in merged}
    assert gone
    for name in ("runs", "github_repositories"):
        before, after = (sorted((r["id"], r["pipeline_id"] or -1) for r in pq.read_table(f"{root}/{name}.parquet").to_pylist())
                         for root in (odd, tmp_path))
        assert after == sorted((i, gone.get(p, p)) for i, p in before)
    assert rows_of_spark(onboarding.merge_projects(spark, str(tmp_path))) == []
