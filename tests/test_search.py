"""The word index of log lines."""

import os

from pyspark.sql import functions as F

from buildscope import schemas
from buildscope.plans import search
from buildscope.plans.store import version_path


def found(df):
    return {(r.search, r.run_id): (r.lines, r.first_log_id) for r in df.collect()}


def lines(spark, rows):
    return spark.createDataFrame([(i, run, None, line, None) for i, run, line in rows], schemas.LOGS)


def test_words_are_matched_whole_in_any_order(spark, tmp_path):
    index = str(tmp_path)
    search.index_new_lines(lines(spark, [  # made-up build output
        (1, 7, "[stderr] Connection REFUSED, connection lost"), (2, 7, "refused_connection"), (3, 8, "connections refused"),
        (4, None, "refused: connection"), (5, 9, "größe geprüft"), (6, 9, ""), (7, 9, "err42 err 42")]), index)
    got = found(search.search_index(spark, index, ["connection refused", "GEPRÜFT, größe!", "err 42", " - ", "42"]))
    assert got == {("connection refused", 7): (2, 1), ("connection refused", None): (1, 4),
                   ("GEPRÜFT, größe!", 9): (1, 5), ("err 42", 9): (1, 7), ("42", 9): (1, 7)}


def test_new_lines_add_a_segment_and_leave_old_ones_alone(spark, sf001, tmp_path):
    index = str(tmp_path)
    logs = spark.read.parquet(f"{sf001}/logs.parquet")
    middle = logs.agg(F.expr("median(id)").cast("long")).first()[0]
    first = search.index_new_lines(logs.where(F.col("id") <= middle), index)
    old = version_path(index, "words", first)
    files = {name: os.stat(f"{old}/{name}").st_mtime_ns for name in os.listdir(old)}
    # what a job that died leaves behind: files, but no mark that the segment is whole
    spark.createDataFrame([("refused", 1, 1)], search.PLACES).write.parquet(version_path(index, "words", first + 1))
    os.remove(version_path(index, "words", first + 1) + "/_SUCCESS")
    last = search.index_new_lines(logs, index)
    assert search.index_new_lines(logs, index) == last and search.segments(index) == [first, last]
    assert {name: os.stat(f"{old}/{name}").st_mtime_ns for name in os.listdir(old)} == files
    whole = search.search_logs(spark, sf001, index=str(tmp_path / "whole"))
    assert found(search.search_index(spark, index, search.S.SEARCHES)) == found(whole) != {}


def test_searches_skip_other_words(spark, sf001, tmp_path):
    search.index_new_lines(spark.read.parquet(f"{sf001}/logs.parquet"), str(tmp_path))
    plan = search.search_index(spark, str(tmp_path), ["refused"])._jdf.queryExecution().toString()
    assert "EqualTo(word,refused)" in plan or "In(word, [refused" in plan


def test_an_index_without_lines_finds_nothing(spark, tmp_path):
    assert search.index_new_lines(lines(spark, []), str(tmp_path)) == 0
    assert search.search_index(spark, str(tmp_path), ["refused"]).count() == 0
