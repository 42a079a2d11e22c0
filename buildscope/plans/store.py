"""Writing job outputs and table versions.

Parquet tables cannot be updated in place, so every change to a stored table
is written as a new version folder next to the old ones and never over the
path being read.  A version is named by the caller (a batch id, a run id), so
replaying the same batch writes the same folder again instead of adding data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildscope.session import new_work_dir
from buildscope.sources.storage import children, exists


def write_result(spark: SparkSession, df: DataFrame, name: str,
                 out: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``out`` (or a fresh work folder); read it back.

    Reading the written files back cuts the lineage, so later steps and
    retries start from stored data rather than recomputing the plan.
    """
    path = out or new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def version_path(base: str, table: str, version: int) -> str:
    return f"{base.rstrip('/')}/{table}/v={version:012d}"


def write_version(df: DataFrame, base: str, table: str, version: int) -> str:
    """Write one full version of ``table``; rewriting the same version is harmless."""
    path = version_path(base, table, version)
    df.write.mode("overwrite").parquet(path)
    if not exists(f"{path}/_SUCCESS"):
        raise RuntimeError(f"version {path} was not committed")
    return path


def latest_version(base: str, table: str, at_most: int | None = None) -> int | None:
    """Highest committed version of ``table`` under ``base``, optionally ``<= at_most``.

    Reading "the latest version at or before my own" lets a replayed batch
    see exactly the state its first attempt saw.
    """
    folder = f"{base.rstrip('/')}/{table}"
    versions = []
    for entry in children(folder):
        if entry.startswith("v=") and exists(f"{folder}/{entry}/_SUCCESS"):
            v = int(entry[2:])
            if at_most is None or v <= at_most:
                versions.append(v)
    return max(versions) if versions else None


def read_latest(spark: SparkSession, base: str, table: str, schema=None,
                at_most: int | None = None) -> DataFrame | None:
    v = latest_version(base, table, at_most)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(base, table, v))

