"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from buildscope.plans.store import write_result

#: A table with at most this many rows is small enough to send to every task.
BROADCAST_ROWS = 100_000


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation.
    """
    return write_result(df.sparkSession, df, name)


def small_or_shuffled(stored_df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if its row count allows it.

    A larger table is returned as it is and joins by a shuffle.
    """
    return F.broadcast(stored_df) if stored_df.count() <= rows else stored_df


def text_key(text: Column) -> Column:
    """128-bit key of a text; a null text has the key of the empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))
