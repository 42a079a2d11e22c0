"""Looking at files and folders on any storage that Spark can read.

All paths go through Hadoop's file system layer, so a local folder, HDFS and an
object store behave alike.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _locate(path: str):
    spark = SparkSession.builder.getOrCreate()
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(path: str) -> bool:
    """True when a file or folder is there."""
    system, location = _locate(path)
    return system.exists(location)


def is_file(path: str) -> bool:
    system, location = _locate(path)
    return system.exists(location) and not system.getFileStatus(location).isDirectory()


def children(path: str) -> list[str]:
    """Names in a folder, or none if it isn't there."""
    system, location = _locate(path)
    if not system.exists(location):
        return []
    return [entry.getPath().getName() for entry in system.listStatus(location)]


def has_data(path: str) -> bool:
    """True when a folder holds at least one Parquet file at any depth."""
    system, location = _locate(path)
    if not system.exists(location):
        return False
    files = system.listFiles(location, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def schema_samples(files: list[str]) -> list[str]:
    """One Parquet file for each distinct schema among ``files``.

    Only the files' footers are read, many at a time.
    """
    spark = SparkSession.builder.getOrCreate()
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def schema_of(path: str) -> str:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(path), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(32) as pool:
        return list(dict(zip(pool.map(schema_of, files), files)).values())


def make_folder(path: str) -> None:
    """Create a folder, and those above it, unless it is there."""
    system, location = _locate(path)
    system.mkdirs(location)
