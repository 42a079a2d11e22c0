"""A refresh changes all stored tables at once or not at all."""

import pytest
from pyspark.sql import functions as F

from buildscope.plans import ingest, refresh
from conftest import rows_of_spark, same_rows


def tables(spark, root, store):
    return {name: rows_of_spark(t) for name, t in refresh.read_store(spark, root, store).items()}


def halves(spark, root, folder, first_only):
    """The feeds under ``root`` as they looked midway, or whole."""
    for name in refresh.FEEDS:
        feed = spark.read.parquet(f"{root}/{name}.parquet")
        middle = feed.agg(F.expr("median(seq)").cast("long")).first()[0]
        feed.where(F.col("seq") <= middle if first_only else F.lit(True)).write.parquet(f"{folder}/{name}")
    return str(folder)


def test_a_failed_refresh_leaves_the_old_version_in_use(spark, odd, tmp_path, monkeypatch):
    store, first = str(tmp_path / "store"), halves(spark, odd, tmp_path / "first", True)
    refresh.refresh_store(spark, odd, store, feeds=first)
    old = tables(spark, odd, store)
    write = refresh.write_version

    def fail_late(df, base, table, version):
        if table == "marks":
            raise OSError("made up for this test: the disk is full")
        return write(df, base, table, version)

    monkeypatch.setattr(refresh, "write_version", fail_late)
    with pytest.raises(OSError):
        refresh.refresh_store(spark, odd, store)
    assert tables(spark, odd, store) == old
    monkeypatch.setattr(refresh, "write_version", write)
    refresh.refresh_store(spark, odd, store)
    at_once = str(tmp_path / "at-once")
    refresh.refresh_store(spark, odd, at_once)
    twice, once = tables(spark, odd, store), tables(spark, odd, at_once)
    assert same_rows(twice["steps"], once["steps"]) and same_rows(twice["logs"], once["logs"])
    assert len(twice["runs"]) == len(once["runs"])
