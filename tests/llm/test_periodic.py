"""Periodic runs against a plain search over every period."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from buildscope.llm import periodic


def runs_by_trying(words, least=24, repeats=3):
    """Every run as (start, length, smallest period)."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, repeats * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def invented(rng):
    """Made-up words over a small alphabet, with stretches that repeat."""
    words = []
    for _ in range(rng.randint(1, 6)):
        stretch = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
        words += (stretch * rng.randint(1, 20))[:rng.randint(1, 150)]
        words += [rng.choice("abcdefgh") for _ in range(rng.randint(0, 20))]
    return words


def test_runs_match_trying_every_period():
    rng = random.Random(3)
    texts = [invented(rng) for _ in range(300)] + [["a"] * 500, [], ["a", "b"] * 12, ["a"] * 23]
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    numbers = np.array([ord(w) for t in texts for w in t], dtype=np.uint64)
    found = periodic.find_runs(numbers * np.uint64(0x9E3779B97F4A7C15), bounds)
    for i, text in enumerate(texts):
        mine = sorted((s - bounds[i], e - s, p) for (s, e), p in found.items() if bounds[i] <= s < bounds[i + 1])
        assert mine == runs_by_trying(text), text


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows with nulls, blanks, a repeated row and columns named like the operator's own."""
    verse = "la lé x " * 30
    rows = [(1, f"so {verse}end", "r", 1), (2, None, None, 2), (3, "", "r", 3), (4, " \n", "r", 4),
            (5, "no  run\there", "r", 5), (None, verse, "r", 6), (1, f"so {verse}end", "r", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, found int")


def test_collapsing_keeps_rows_and_columns(docs, spark):
    out = periodic.collapse_runs(docs)
    assert out.columns == docs.columns
    texts = {(r.doc_id, r.runs, r.found): r.text for r in out.collect()}
    assert texts == {(1, "r", 1): "so la lé x end", (2, None, 2): None, (3, "r", 3): "", (4, "r", 4): " \n",
                     (5, "r", 5): "no  run\there", (None, "r", 6): "la lé x"}
    assert out.count() == 7
    empty = spark.createDataFrame([], docs.schema)
    assert periodic.collapse_runs(empty).count() == periodic.runs_of_documents(empty).count() == 0


def test_report_names_the_run_repeated_most(spark):
    text = " ".join(["a", "b"] * 20 + ["x"] + ["c"] * 30 + ["y"])
    row = periodic.runs_of_documents(spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string")
                                     ).orderBy("doc_id").collect()
    runs = hashlib.sha256(b"0,40,2\n41,30,1\n").hexdigest()
    assert tuple(row[0]) == (7, 2, 41, 30, 1, 30000, runs, hashlib.sha256(b"a b x c y").hexdigest())
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (8, 0, None, None, None, None, nothing, nothing)


def test_fewer_repeats_are_refused(spark):
    with pytest.raises(ValueError):
        periodic.periodic_runs(F.lit("a"), repeats=2)
