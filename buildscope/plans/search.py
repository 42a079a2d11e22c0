"""Searching stored log lines through a word index on shared storage.

The index is a folder of segments.  Each holds the words of the lines added at one
time, sorted by word, so a search skips all files and row groups whose range of words
it doesn't ask for.  A very frequent word fills several files and is read in parallel.
Segments never change: new lines make a new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildscope.operators import search as S
from buildscope.plans.store import version_path, write_version
from buildscope.session import new_work_dir
from buildscope.sources.storage import children, exists
from buildscope.sources.tables import read_table

PLACES = "word string, run_id long, id long"


def segments(index: str) -> list[int]:
    """Greatest log id of each finished segment, in order; what a failed job left is not listed."""
    found = [int(name[2:]) for name in children(f"{index}/words") if name.startswith("v=")]
    return sorted(n for n in found if exists(f"{version_path(index, 'words', n)}/_SUCCESS"))


def index_new_lines(logs: DataFrame, index: str) -> int:
    """Add the lines stored since the last call to ``index``; returns the greatest id indexed.

    Log ids grow with insertion, so new lines are those above the last segment's.
    Older ones are not even read, as the bound reaches the Parquet scan.
    """
    done = segments(index)
    new = logs.where(F.col("id") > done[-1]) if done else logs
    last = new.agg(F.max("id")).first()[0]
    if last is None:
        return done[-1] if done else 0
    places = S.word_places(new.where(F.col("id") <= last))
    write_version(places.repartitionByRange("word", "id").sortWithinPartitions("word", "id"), index, "words", last)
    return last


def search_index(spark: SparkSession, index: str, searches: Sequence[str]) -> DataFrame:
    """Runs that printed a line with all words of a search, answered from the index alone.

    Case, order, punctuation and repeated words make no difference.
    """
    asked = S.search_words(spark.createDataFrame([(s,) for s in searches], "search string"))
    words = sorted({word for row in asked.collect() for word in row["words"]})
    paths = [version_path(index, "words", n) for n in segments(index)]
    places = spark.read.schema(PLACES).parquet(*paths) if paths else spark.createDataFrame([], PLACES)
    return S.runs_with_words(places.where(F.col("word").isin(words)), asked)


def search_logs(spark: SparkSession, root: str, searches: Sequence[str] = S.SEARCHES,
                index: str | None = None) -> DataFrame:
    """Bring the word index up to date with the stored logs and search it: which runs printed these words?"""
    index = index or new_work_dir(spark, "log-index")
    index_new_lines(read_table(spark, root, "logs"), index)
    return search_index(spark, index, searches)
