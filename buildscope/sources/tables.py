"""Typed scans of the stored tables and feeds.

Every table is read with its declared schema, never inferred.  Before the scan
every file's own schema is compared with the declaration: a missing column or a
column of another type fails the job instead of silently turning into nulls.
Extra columns are ignored, and column pruning and filter pushdown still reach
the Parquet scan because the read is a plain ``spark.read.parquet``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from buildscope import schemas
from buildscope.sources.storage import exists, is_file, schema_samples


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``.

    A table is either a single ``<name>.parquet`` file/folder or a folder
    ``<name>`` of Parquet files (possibly partitioned).
    """
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    return candidate if exists(candidate) else f"{root}/{name}"


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        got = {f.name: f.dataType for f in found.fields}
        return all(f.name in got and _compatible(got[f.name], f.dataType)
                   for f in declared.fields)
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _compatible(found.elementType, declared.elementType)
    if isinstance(declared, T.MapType) and isinstance(found, T.MapType):
        return (_compatible(found.keyType, declared.keyType)
                and _compatible(found.valueType, declared.valueType))
    return found == declared


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    got = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in got:
            problems.append(f"missing column {field.name}")
        elif not _compatible(got[field.name], field.dataType):
            problems.append(f"column {field.name} is {got[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_parquet_checked(spark: SparkSession, path: str,
                         schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the files fit."""
    found = spark.read.parquet(path)
    check_schema(found.schema, schema, what or path)
    files = [] if is_file(path) else [unquote(file) for file in found.inputFiles()]
    # Spark takes one file's schema for all, and would fill a column that others lack with nulls
    for sample in schema_samples(files) if len(files) > 1 else []:
        inside = spark.read.option("basePath", path).parquet(sample).schema
        check_schema(inside, schema, f"{what or path}, {sample}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Typed scan of one stored table or feed under ``root``."""
    declared = schema or schemas.ALL_TABLES[name]
    return read_parquet_checked(spark, table_path(root, name), declared, name)


def read_tables_summary(spark: SparkSession, root: str,
                        names: list[str] | None = None) -> DataFrame:
    """Load each stored table with its declared schema and count its rows.

    One row per table: (table_name, row_count).  All counts run in one job,
    each as a partial/final aggregate over its own scan.
    """
    names = names or list(schemas.STORED_TABLES)
    parts = [read_table(spark, root, n).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evolve_pipelines(old: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Bring ``pipelines`` data of any layout to the current six columns.

    Rows written before ``user_id`` existed get it as null; rows that already
    have it keep it.  Applying it to an evolved table changes nothing.
    """
    target = schemas.PIPELINES
    frames = [old] if current is None else [old, current]
    out = None
    for df in frames:
        cols = []
        for f in target.fields:
            if f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        df = df.select(*cols)
        out = df if out is None else out.unionByName(df)
    return out


def read_evolving(spark: SparkSession, paths: list[str],
                  schema: T.StructType = schemas.PIPELINES) -> DataFrame:
    """Read several folders of one table written under older layouts.

    Each folder is read with its own file schema; columns that the folder
    lacks are added as nulls and every declared column is cast to its type.
    Declared columns that a folder has with a different type fail the job.
    """
    out = None
    for path in paths:
        found = spark.read.parquet(path).schema
        present = T.StructType([f for f in schema.fields if f.name in found.fieldNames()])
        check_schema(found, present, path)
        df = spark.read.schema(present).parquet(path)
        cols = [F.col(f.name) if f.name in present.fieldNames()
                else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        df = df.select(*cols)
        out = df if out is None else out.unionByName(df)
    return out


def read_stream(spark: SparkSession, root: str, name: str,
                schema: T.StructType | None = None, max_files: int | None = None,
                max_bytes: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` read as a file stream with its schema.

    A micro-batch takes up to ``max_files`` new files, or about ``max_bytes`` of them.

    A table stored as one ``<name>.parquet`` file is watched through its
    folder with a file-name filter (the file source needs a folder); a table
    stored as a folder is watched directly, so new files dropped into it
    arrive as new micro-batches.
    """
    declared = schema or schemas.ALL_TABLES[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(declared)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if is_file(path):
        folder, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def read_table_jdbc(spark: SparkSession, url: str, name: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str = "id", partitions: int = 0) -> DataFrame:
    """Typed read of a stored table from a live database over JDBC.

    Columns are typed by the declared schema (``customSchema``), and with
    ``partitions`` > 0 the read is split into id ranges, one query per
    partition, so a large table is not pulled through one connection.  The
    JDBC driver must be on the classpath.
    """
    declared = schemas.STORED_TABLES[name]
    custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in declared.fields)
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", name)
              .option("customSchema", custom))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partitions > 0:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"SELECT min({partition_column}) AS lo, "
                                   f"max({partition_column}) AS hi FROM {name}"))
        for k, v in (properties or {}).items():
            bounds = bounds.option(k, v)
        lo, hi = bounds.load().first()
        if lo is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lo)).option("upperBound", str(hi))
                      .option("numPartitions", str(partitions)))
    df = reader.load()
    check_schema(df.schema, declared, name)
    return df.select(*declared.fieldNames())
