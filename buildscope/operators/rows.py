"""Inserting rows into a stored table: column defaults and new ids.

New rows carry a unique, increasing arrival number ``seq``.  Ids are
``greatest current id + seq``: unique, absent from the table, increasing with
arrival and the same when a batch is replayed.  Gaps are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from buildscope import schemas

# Column defaults of the stored tables; NOW stands for the insert time.
NOW = object()
DEFAULTS = {
    "pipelines": {"branch": "main", "created_at": NOW},
    "runs": {"status": "pending", "triggered_at": NOW},
    "steps": {"status": "pending"},
    "logs": {"logged_at": NOW},
    "users": {"role": "viewer", "created_at": NOW},
    "github_integrations": {"created_at": NOW, "updated_at": NOW},
    "github_repositories": {"default_branch": "main", "private": False, "connected_at": NOW},
}


def append_rows(current: DataFrame, rows: DataFrame, table: str,
                now: str = "2024-04-01 00:00:00") -> DataFrame:
    """The new rows of ``table``, typed, defaulted and with fresh ids.

    ``rows`` has ``seq`` and any subset of the table's columns; a column it
    lacks, or a null in a column with a default, takes the default.
    """
    schema = schemas.STORED_TABLES[table]
    base = current.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))
    x = rows.crossJoin(base)
    cols = []
    for f in schema.fields:
        if f.name == "id":
            cols.append((F.col("_base") + F.col("seq")).alias("id"))
            continue
        given = F.col(f.name) if f.name in rows.columns else F.lit(None)
        default = DEFAULTS.get(table, {}).get(f.name)
        if default is NOW:
            given = F.coalesce(given.cast(f.dataType), F.to_timestamp_ntz(F.lit(now)))
        elif default is not None:
            given = F.coalesce(given.cast(f.dataType), F.lit(default).cast(f.dataType))
        cols.append(given.cast(f.dataType).alias(f.name))
    return x.select(*cols)
