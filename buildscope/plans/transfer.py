"""Moving build history between stores: importing another installation's, archiving old logs.

Both jobs write their tables into folders named by a new version, and their report
last.  Only versions with a finished report count, so a job that dies halfway has
moved nothing, and the next try writes over what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildscope import schemas
from buildscope.operators.rows import append_rows
from buildscope.plans.store import latest_version, read_latest, version_path, write_result, write_version
from buildscope.session import new_work_dir
from buildscope.sources.tables import read_table

IMPORTED = ("runs", "steps", "logs")

#: Archived lines that one task sorts, in bytes; each line counts for its text and ``LINE_BYTES`` more.
TASK_BYTES = 64 << 20
LINE_BYTES = 64


def _added(spark: SparkSession, store: str, name: str, schema) -> DataFrame:
    """Rows of table ``name`` that all finished versions under ``store`` added."""
    last = latest_version(store, "report")
    paths = [version_path(store, name, n) for n in range(0 if last is None else last + 1)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_with_imports(spark: SparkSession, root: str, store: str, name: str) -> DataFrame:
    """Stored table ``name`` with all rows imported into ``store``."""
    return read_table(spark, root, name).unionByName(_added(spark, store, name, schemas.STORED_TABLES[name]))


REPORT = ("source_id long, run_id long, pipeline_id long, status string, triggered_at timestamp_ntz, "
          "steps long, log_lines long")


def import_builds(spark: SparkSession, root: str, export: dict[str, DataFrame], store: str | None = None,
                  now: str = "2024-04-01 00:00:00") -> DataFrame:
    """Append another installation's runs, steps and logs under new ids, with column defaults filled in.

    ``export`` has the tables runs, steps and logs with the other installation's ids.  A
    run of an unknown pipeline is refused with its steps and logs, and so are logs of steps
    that aren't imported; a missing pipeline or step is fine.  Refused rows are kept
    under ``<store>/refused_*`` with the reason.  Runs imported before are skipped
    with all that belongs to them.  Returns one row for each run imported by this call.
    """
    store = (store or new_work_dir(spark, "import_builds")).rstrip("/")
    last = latest_version(store, "report")
    version = 0 if last is None else last + 1
    now_stored = {name: read_with_imports(spark, root, store, name) for name in IMPORTED}
    base = {name: table.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for name, table in now_stored.items()}

    pipelines = read_table(spark, root, "pipelines").select(F.col("id").alias("pipeline_id"), F.lit(True).alias("known"))
    before = _added(spark, store, "report", REPORT).select(F.col("source_id").alias("id"))
    runs = write_result(spark, export["runs"].join(before, "id", "left_anti").join(pipelines, "pipeline_id", "left")
                        .withColumn("reason", F.when(F.col("pipeline_id").isNotNull() & F.col("known").isNull(),
                                                     "unknown pipeline")).drop("known"), "import-runs")
    verdicts = runs.select(F.col("id").alias("run_id"), F.col("reason").alias("run_reason"))
    steps = write_result(spark, export["steps"].join(verdicts, "run_id").withColumn(
        "reason", F.when(F.col("run_reason").isNotNull(), "run refused")).drop("run_reason"), "import-steps")
    taken = steps.where("reason IS NULL").select(F.col("id").alias("step_id"), F.lit(True).alias("known"))
    logs = export["logs"].join(verdicts, "run_id").join(taken, "step_id", "left").withColumn(
        "reason", F.when(F.col("run_reason").isNotNull(), "run refused").when(
            F.col("step_id").isNotNull() & F.col("known").isNull(), "step not imported")).drop("run_reason", "known")

    def append(rows: DataFrame, name: str) -> DataFrame:
        """Write the accepted rows; new ids are the old ones moved behind the last stored id."""
        write_version(rows.where("reason IS NOT NULL"), store, f"refused_{name}", version)
        accepted = rows.where("reason IS NULL").withColumnRenamed("id", "seq")
        moved = {"run_id": base["runs"], "step_id": base["steps"]}
        accepted = accepted.withColumns({c: F.col(c) + by for c, by in moved.items() if c in accepted.columns})
        return spark.read.parquet(write_version(append_rows(now_stored[name], accepted, name, now), store, name, version))

    new = {"runs": append(runs, "runs"), "steps": append(steps, "steps"), "logs": append(logs, "logs")}
    report = new["runs"].select((F.col("id") - base["runs"]).alias("source_id"), F.col("id").alias("run_id"),
                                "pipeline_id", "status", "triggered_at")
    for name, column in (("steps", "steps"), ("logs", "log_lines")):
        report = report.join(new[name].groupBy("run_id").agg(F.count(F.lit(1)).alias(column)), "run_id", "left")
    report = report.select("source_id", "run_id", "pipeline_id", "status", "triggered_at",
                           *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("steps", "log_lines")])
    return spark.read.parquet(write_version(report, store, "report", version))


def current_logs(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The logs table without the lines archived under ``store``."""
    kept = read_latest(spark, store, "logs", schemas.LOGS, at_most=latest_version(store, "report"))
    return read_table(spark, root, "logs") if latest_version(store, "report") is None else kept


def archived_logs(spark: SparkSession, store: str) -> DataFrame:
    """All archived lines; the files are sorted by run and id, so one run's lines are read without the others."""
    return _added(spark, store, "archive", schemas.LOGS)


def archive_logs(spark: SparkSession, root: str, store: str | None = None,
                 before: str = "2024-03-01 00:00:00") -> DataFrame:
    """Move the log lines of runs that ended before a moment out of the logs table into an archive.

    A run has ended if its status is success or failed.  All other lines stay, those
    without a known run too.  Returns one row for each run whose lines this call moved;
    without any, nothing is written.
    """
    store = (store or new_work_dir(spark, "archive_logs")).rstrip("/")
    last = latest_version(store, "report")
    version = 0 if last is None else last + 1
    logs = current_logs(spark, root, store)
    ended = read_table(spark, root, "runs").where(
        F.col("status").isin("success", "failed") & (F.col("completed_at") < F.to_timestamp_ntz(F.lit(before)))).select(
        F.col("id").alias("run_id"), "completed_at")
    # only the run ids are hashed, so no task sorts lines to find their run
    lines = logs.join(ended.select("run_id").hint("shuffle_hash"), "run_id", "left_semi").select(*logs.columns)
    moved = lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line")).cast("long").alias("bytes"),
        F.min("id").alias("first_log_id"), F.max("id").alias("last_log_id"))
    report = write_result(spark, ended.join(moved, "run_id").select("run_id", "completed_at", *moved.columns[1:]), "moved-runs")
    size = report.agg(F.sum(F.col("bytes") + LINE_BYTES * F.col("lines"))).first()[0]
    if size is None:
        return report
    write_version(lines.repartitionByRange(size // TASK_BYTES + 1, "run_id", "id").sortWithinPartitions("run_id", "id"), store, "archive", version)
    write_version(logs.join(report.select("run_id").hint("shuffle_hash"), "run_id", "left_anti").select(*logs.columns), store, "logs", version)
    return spark.read.parquet(write_version(report, store, "report", version))


ARCHIVE_LOGS_SQL = """
SELECT l.run_id, any_value(r.completed_at) AS completed_at, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(octet_length(encode(line))) AS BIGINT) AS bytes, min(l.id) AS first_log_id, max(l.id) AS last_log_id
FROM logs l JOIN runs r ON r.id = l.run_id
WHERE r.status IN ('success', 'failed') AND r.completed_at < TIMESTAMP '2024-03-01'
GROUP BY l.run_id
"""
