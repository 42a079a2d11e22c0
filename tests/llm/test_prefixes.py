"""The trie of conversations against plain dictionaries."""

import hashlib
import random
import re

import pytest

from buildscope.llm import prefixes


def nodes_by_dictionary(conversations):
    """All trie rows from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        kids = {p[:-1] for p in members if p}
        ends = sorted(c for c in ids if len(conversations[c]) == len(path))
        rows.append((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
            sum(len(p) == len(path) + 1 for p in below), sum(p not in kids for p in below),
            sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


def invented(rng, n):
    """Made-up conversations that often begin alike, some empty and some equal."""
    said = ["", "hi", "hi there", "a b\tc", "é ö", "x" * 50]
    return {i: [(rng.choice(["user", "bot"]), rng.choice(said[:2 + depth % 4])) for depth in range(rng.randint(0, 5))]
            for i in range(n)}


@pytest.mark.parametrize("task_turns", [500_000, 7])
def test_trie_matches_dictionaries(spark, monkeypatch, task_turns):
    monkeypatch.setattr(prefixes, "TASK_TURNS", task_turns)
    conversations = invented(random.Random(2), 90) | {1000 + i: [("user", "hi"), ("bot", "a b")] for i in range(40)}
    rows = [(c, at, role, text or None) for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "lost")], "conv_id long, turn int, role string, text string")
    found = prefixes.conversation_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=repr) == nodes_by_dictionary(conversations)


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefixes.conversation_trie(empty).count() == 0


def test_radix_nodes_grow_with_their_children():
    root = prefixes.RadixNode(b"", 0)
    keys = [bytes([a, b, 7]) for a in range(256) for b in (1, 2)]
    for i, key in enumerate(keys):
        prefixes.insert(root, key, i, i)
        if i in (20, 60):
            assert len(root.index) == 11 or len(root.index) == 256
    assert root.index is None
    for i, key in enumerate(keys):
        node = root.child(key[0]).child(key[1])
        assert node.label == key[2:] and node.ends == [i]
