"""Run analytics: the dashboard's summary, daily counts, trends and rankings.

Every report aggregates ``runs`` on its own first (partial aggregation on the
map side, so a pipeline holding a large share of runs costs one row per map
partition) and only then joins the much smaller per-pipeline result to
``pipelines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from buildscope.functions import columns as C

FINISHED = ("success", "failed")


def _counts(status_col="status"):
    s = F.col(status_col)
    return [
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(s == "success", 1)).alias("success"),
        F.count(F.when(s == "failed", 1)).alias("failed"),
    ]


def run_summary(runs: DataFrame) -> DataFrame:
    """One row over all runs: counts by status, success rate, mean duration.

    pending_count covers pending and running; other or null statuses count
    only in the total.  The mean duration covers every run with both times,
    whatever its status or sign, rounded half away from zero; 0 if none.
    """
    dur = C.duration_micros("triggered_at", "completed_at")
    agg = runs.agg(
        *_counts(),
        F.count(F.when(F.col("status").isin("pending", "running"), 1)).alias("pending"),
        F.count(dur).alias("dur_n"),
        F.sum(dur.cast("decimal(38,0)")).alias("dur_sum"),
    )
    return agg.select(
        F.col("total").alias("total_runs"),
        F.col("success").alias("success_count"),
        F.col("failed").alias("failed_count"),
        F.col("pending").alias("pending_count"),
        C.success_rate("success", "failed").alias("success_rate"),
        F.when(F.col("dur_n") > 0, C.mean_seconds_rounded("dur_sum", "dur_n"))
        .otherwise(F.lit(0).cast("long")).alias("avg_duration_seconds"),
    )


def _calendar(runs: DataFrame, as_of: str, days: int) -> DataFrame:
    """The ``days`` dates ending on ``as_of`` (a fixed-size calendar)."""
    end = F.to_date(F.lit(as_of))
    return (runs.sparkSession.range(1)
            .select(F.explode(F.sequence(F.date_sub(end, days - 1), end)).alias("day")))


def runs_per_day(runs: DataFrame, as_of: str = "2024-03-31", days: int = 30) -> DataFrame:
    """Exactly ``days`` rows ending on ``as_of``: runs, passed and failed per day.

    The range filter is on the raw timestamp so it reaches the Parquet scan;
    the grouped counts (at most ``days`` rows) are joined to the calendar.
    """
    start = F.date_sub(F.to_date(F.lit(as_of)), days - 1).cast("timestamp_ntz")
    stop = F.date_add(F.to_date(F.lit(as_of)), 1).cast("timestamp_ntz")
    runs = _days(runs, start, F.to_date(F.lit(as_of)))
    per_day = (runs.filter((F.col("triggered_at") >= start) & (F.col("triggered_at") < stop))
               .groupBy(F.to_date("triggered_at").alias("day"))
               .agg(*_counts()))
    cal = _calendar(runs, as_of, days)
    return (cal.join(F.broadcast(per_day), "day", "left")
            .select(F.date_format("day", "yyyy-MM-dd").alias("date"),
                    F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.coalesce("success", F.lit(0)).cast("long").alias("success"),
                    F.coalesce("failed", F.lit(0)).cast("long").alias("failed"))
            .orderBy("date"))


def duration_trend(runs: DataFrame, as_of: str = "2024-03-31", days: int = 30) -> DataFrame:
    """Mean duration of finished runs per trigger date since ``as_of - days``.

    No upper bound and no gap filling; a day whose runs all lack
    completed_at has a null mean.
    """
    dur = C.duration_micros("triggered_at", "completed_at")
    runs = _days(runs, F.date_sub(F.to_date(F.lit(as_of)), days), None)
    return (runs.filter(F.col("status").isin(*FINISHED) & C.since_days("triggered_at", as_of, days))
            .groupBy(F.to_date("triggered_at").alias("day"))
            .agg(F.count(dur).alias("n"), F.sum(dur.cast("decimal(38,0)")).alias("s"))
            .select(F.date_format("day", "yyyy-MM-dd").alias("date"),
                    F.when(F.col("n") > 0, C.mean_seconds_rounded("s", "n")).alias("avg_seconds"))
            .orderBy("date"))


def _days(runs: DataFrame, start, last_day) -> DataFrame:
    """Matching ``day`` bounds for runs stored partitioned by day (partition pruning)."""
    if "day" not in runs.columns:
        return runs
    if start is not None:
        runs = runs.filter(F.col("day") >= F.to_date(start))
    if last_day is not None:
        runs = runs.filter(F.col("day") <= last_day)
    return runs


def runs_by_pipeline(runs: DataFrame) -> DataFrame:
    """Per pipeline_id: total, success and failed run counts."""
    return (runs.filter(F.col("pipeline_id").isNotNull())
            .groupBy("pipeline_id").agg(*_counts()))


def top_projects(pipelines: DataFrame, runs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pipelines with most runs of all time, with their success rate.

    Pipelines without runs count with 0.  Ties go to the lower pipeline id.
    The final ordering is a bounded top-k (TakeOrderedAndProject).
    """
    per = runs_by_pipeline(runs)
    return (pipelines.select(F.col("id").alias("pipeline_id"), "repo_name", "branch")
            .join(per, "pipeline_id", "left")
            .select("pipeline_id", "repo_name", "branch",
                    F.coalesce("total", F.lit(0)).cast("long").alias("total_runs"),
                    C.success_rate(F.coalesce("success", F.lit(0)),
                                   F.coalesce("failed", F.lit(0))).alias("success_rate"))
            .orderBy(F.col("total_runs").desc(), F.col("pipeline_id").asc())
            .limit(k))


def latest_run_key():
    """Ordering key of "latest run": null triggered_at first, then time, then id."""
    return F.struct(F.col("triggered_at").isNull().alias("k0"),
                    F.col("triggered_at").alias("k1"), F.col("id").alias("k2"))


def project_overview(pipelines: DataFrame, runs: DataFrame) -> DataFrame:
    """Every pipeline with its run count and its latest run's status and time.

    One aggregation over runs (count plus ``max_by`` of the latest key), so a
    busy pipeline is reduced map-side; then a left join from pipelines.
    Newest pipeline first, ties by id descending.
    """
    per = (runs.filter(F.col("pipeline_id").isNotNull())
           .groupBy(F.col("pipeline_id").alias("id"))
           .agg(F.count(F.lit(1)).alias("total_runs"),
                F.max_by(F.struct("status", "triggered_at"), latest_run_key()).alias("last")))
    return (pipelines.join(per, "id", "left")
            .select("id", "user_id", "repo_url", "repo_name", "branch", "created_at",
                    F.coalesce("total_runs", F.lit(0)).cast("long").alias("total_runs"),
                    F.col("last.status").alias("last_status"),
                    F.col("last.triggered_at").alias("last_run_at"))
            .orderBy(F.col("created_at").desc_nulls_first(), F.col("id").desc()))


def project_health(pipelines: DataFrame, runs: DataFrame) -> DataFrame:
    """Success rate and health band of every pipeline with finished runs."""
    per = (runs.filter(F.col("status").isin(*FINISHED) & F.col("pipeline_id").isNotNull())
           .groupBy("pipeline_id").agg(*_counts()))
    rate = C.success_rate("success", "failed")
    return (per.join(pipelines.select(F.col("id").alias("pipeline_id")), "pipeline_id", "left_semi")
            .select("pipeline_id", F.col("total").alias("finished"),
                    rate.alias("success_rate"), C.health_band(rate).alias("band")))


def _report_partials(runs: DataFrame) -> DataFrame:
    """One scan of runs aggregated by grouping sets: all runs, per day, per pipeline.

    ``_g`` tells the sets apart (0 all, 1 day, 2 pipeline).  Partial
    aggregation runs before the single shuffle.
    """
    dur = C.duration_micros("triggered_at", "completed_at")
    fin = F.col("status").isin(*FINISHED)
    s = F.col("status")
    x = runs.select(F.to_date("triggered_at").alias("day"), "pipeline_id",
                    F.lit(1).alias("one"),
                    F.when(s == "success", 1).otherwise(0).alias("ok"),
                    F.when(s == "failed", 1).otherwise(0).alias("ko"),
                    F.when(s.isin("pending", "running"), 1).otherwise(0).alias("wait"),
                    F.when(dur.isNotNull(), 1).otherwise(0).alias("timed"),
                    dur.cast("decimal(38,0)").alias("dur"),
                    F.when(fin & dur.isNotNull(), 1).otherwise(0).alias("fin_timed"),
                    F.when(fin, dur).cast("decimal(38,0)").alias("fin_dur"),
                    F.when(fin, 1).otherwise(0).alias("fin"))
    return (x.groupingSets([[], ["day"], ["pipeline_id"]], "day", "pipeline_id")
            .agg(F.sum("one").alias("total"), F.sum("ok").alias("success"),
                 F.sum("ko").alias("failed"), F.sum("wait").alias("pending"),
                 F.sum("timed").alias("dur_n"), F.sum("dur").alias("dur_sum"),
                 F.sum("fin").alias("fin_n"), F.sum("fin_timed").alias("fin_dur_n"),
                 F.sum("fin_dur").alias("fin_dur_sum"),
                 F.grouping_id().alias("_gid"))
            .withColumn("_g", F.when(F.col("_gid") == 3, 0).when(F.col("_gid") == 1, 1)
                        .otherwise(2)))


def metrics_report(pipelines: DataFrame, runs: DataFrame, as_of: str = "2024-03-31",
                   materialize=None) -> DataFrame:
    """The dashboard's metrics document as one JSON value.

    All four parts come from one aggregation of ``runs`` (grouping sets over
    all runs, per day and per pipeline), so they see one snapshot.  Each part
    prunes different columns, so Spark would plan one scan per part;
    ``materialize`` (e.g. writing the partials) makes the table be read
    once.  The three lists are bounded (30 days, 31 days, 5 pipelines), so
    gathering each into an array is safe.
    """
    parts = _report_partials(runs)
    if materialize is not None:
        parts = materialize(parts)

    def n(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")
    # an aggregate without keys gives its one row even when there are no runs
    overall = parts.filter(F.col("_g") == 0).agg(*[F.max(c).alias(c) for c in (
        "total", "success", "failed", "pending", "dur_n", "dur_sum")])
    summary = overall.select(F.struct(
        n("total").alias("totalRuns"), n("success").alias("successCount"),
        n("failed").alias("failedCount"), n("pending").alias("pendingCount"),
        C.success_rate(n("success"), n("failed")).alias("successRate"),
        F.when(n("dur_n") > 0, C.mean_seconds_rounded("dur_sum", "dur_n"))
        .otherwise(F.lit(0).cast("long")).alias("avgDurationSeconds")).alias("summary"))
    end = F.to_date(F.lit(as_of))
    per_day = parts.filter((F.col("_g") == 1) & F.col("day").isNotNull())
    daily_rows = (_calendar(runs, as_of, 30)
                  .join(F.broadcast(per_day.filter((F.col("day") >= F.date_sub(end, 29))
                                                   & (F.col("day") <= end))), "day", "left"))

    def ordered(df: DataFrame, order_col, fields, name: str) -> DataFrame:
        item = F.struct(order_col.alias("_o"), F.struct(*fields).alias("v"))
        return df.agg(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"]).alias(name))

    daily = ordered(daily_rows, F.col("day"),
                    [F.date_format("day", "yyyy-MM-dd").alias("date"), n("total").alias("total"),
                     n("success").alias("success"), n("failed").alias("failed")], "runsPerDay")
    trend_rows = per_day.filter((F.col("day") >= F.date_sub(end, 30)) & (F.col("fin_n") > 0))
    trend = ordered(trend_rows, F.col("day"),
                    [F.date_format("day", "yyyy-MM-dd").alias("date"),
                     F.when(F.col("fin_dur_n") > 0,
                            C.mean_seconds_rounded("fin_dur_sum", "fin_dur_n")).alias("avgSeconds")],
                    "durationTrend")
    per_pipe = parts.filter((F.col("_g") == 2) & F.col("pipeline_id").isNotNull())
    top_rows = (pipelines.select(F.col("id").alias("pipeline_id"), "repo_name", "branch")
                .join(per_pipe, "pipeline_id", "left")
                .select("pipeline_id", "repo_name", "branch", n("total").alias("total_runs"),
                        C.success_rate(n("success"), n("failed")).alias("success_rate"))
                .orderBy(F.col("total_runs").desc(), F.col("pipeline_id").asc()).limit(5))
    top = ordered(top_rows, F.struct(-F.col("total_runs"), F.col("pipeline_id")),
                  [F.col("pipeline_id").alias("pipelineId"), F.col("repo_name").alias("repoName"),
                   F.col("branch"), F.col("total_runs").alias("totalRuns"),
                   F.col("success_rate").alias("successRate")], "topPipelines")
    doc = summary.crossJoin(daily).crossJoin(trend).crossJoin(top)
    return doc.select(F.to_json(F.struct("summary", "runsPerDay", "durationTrend", "topPipelines"),
                                {"ignoreNullFields": "false"}).alias("report"))


# Reference SQL (DuckDB) for the reports above, over tables registered under
# their own names.  Rates and means use exact integer rounding.
RUN_SUMMARY_SQL = """
WITH d AS (
  SELECT status, epoch_us(completed_at) - epoch_us(triggered_at) AS dur FROM runs
), a AS (
  SELECT count(*) AS total,
         count(CASE WHEN status = 'success' THEN 1 END) AS s,
         count(CASE WHEN status = 'failed' THEN 1 END) AS f,
         count(CASE WHEN status IN ('pending', 'running') THEN 1 END) AS p,
         CAST(sum(dur) AS HUGEINT) AS su, count(dur) AS dn
  FROM d
)
SELECT CAST(total AS BIGINT) AS total_runs, CAST(s AS BIGINT) AS success_count,
       CAST(f AS BIGINT) AS failed_count, CAST(p AS BIGINT) AS pending_count,
       CASE WHEN s + f > 0 THEN CAST((2000 * s + (s + f)) // (2 * (s + f)) AS DOUBLE) / 10
            ELSE 0.0 END AS success_rate,
       CASE WHEN dn > 0 THEN CAST(sign(su) * ((2 * abs(su) + dn * 1000000) // (dn * 2000000)) AS BIGINT)
            ELSE 0 END AS avg_duration_seconds
FROM a
"""

RUNS_PER_DAY_SQL = """
WITH cal AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2024-03-31' - INTERVAL 29 DAY, DATE '2024-03-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), c AS (
  SELECT CAST(triggered_at AS DATE) AS day, count(*) AS total,
         count(CASE WHEN status = 'success' THEN 1 END) AS success,
         count(CASE WHEN status = 'failed' THEN 1 END) AS failed
  FROM runs WHERE triggered_at IS NOT NULL GROUP BY 1
)
SELECT strftime(cal.day, '%Y-%m-%d') AS date,
       CAST(coalesce(total, 0) AS BIGINT) AS total,
       CAST(coalesce(success, 0) AS BIGINT) AS success,
       CAST(coalesce(failed, 0) AS BIGINT) AS failed
FROM cal LEFT JOIN c USING (day) ORDER BY 1
"""

DURATION_TREND_SQL = """
WITH d AS (
  SELECT CAST(triggered_at AS DATE) AS day, epoch_us(completed_at) - epoch_us(triggered_at) AS dur
  FROM runs
  WHERE status IN ('success', 'failed') AND triggered_at >= TIMESTAMP '2024-03-01 00:00:00'
), a AS (SELECT day, CAST(sum(dur) AS HUGEINT) AS su, count(dur) AS n FROM d GROUP BY day)
SELECT strftime(day, '%Y-%m-%d') AS date,
       CASE WHEN n > 0 THEN CAST(sign(su) * ((2 * abs(su) + n * 1000000) // (n * 2000000)) AS BIGINT) END
         AS avg_seconds
FROM a ORDER BY 1
"""

TOP_PROJECTS_SQL = """
WITH r AS (
  SELECT pipeline_id, count(*) AS total,
         count(CASE WHEN status = 'success' THEN 1 END) AS s,
         count(CASE WHEN status = 'failed' THEN 1 END) AS f
  FROM runs WHERE pipeline_id IS NOT NULL GROUP BY 1
)
SELECT p.id AS pipeline_id, p.repo_name, p.branch, CAST(coalesce(r.total, 0) AS BIGINT) AS total_runs,
       CASE WHEN coalesce(s, 0) + coalesce(f, 0) > 0
            THEN CAST((2000 * s + (s + f)) // (2 * (s + f)) AS DOUBLE) / 10 ELSE 0.0 END AS success_rate
FROM pipelines p LEFT JOIN r ON r.pipeline_id = p.id
ORDER BY total_runs DESC, pipeline_id ASC LIMIT 5
"""

PROJECT_OVERVIEW_SQL = """
WITH ranked AS (
  SELECT pipeline_id, status, triggered_at,
         row_number() OVER (PARTITION BY pipeline_id
                            ORDER BY triggered_at DESC NULLS FIRST, id DESC) AS rn,
         count(*) OVER (PARTITION BY pipeline_id) AS n
  FROM runs WHERE pipeline_id IS NOT NULL
)
SELECT p.id, p.user_id, p.repo_url, p.repo_name, p.branch, p.created_at,
       CAST(coalesce(r.n, 0) AS BIGINT) AS total_runs, r.status AS last_status,
       r.triggered_at AS last_run_at
FROM pipelines p LEFT JOIN ranked r ON r.pipeline_id = p.id AND r.rn = 1
ORDER BY p.created_at DESC NULLS FIRST, p.id DESC
"""

PROJECT_HEALTH_SQL = """
WITH r AS (
  SELECT pipeline_id, count(CASE WHEN status = 'success' THEN 1 END) AS s,
         count(CASE WHEN status = 'failed' THEN 1 END) AS f
  FROM runs WHERE status IN ('success', 'failed') AND pipeline_id IS NOT NULL GROUP BY 1
), x AS (
  SELECT pipeline_id, s + f AS finished,
         CAST((2000 * s + (s + f)) // (2 * (s + f)) AS DOUBLE) / 10 AS success_rate
  FROM r WHERE pipeline_id IN (SELECT id FROM pipelines)
)
SELECT pipeline_id, CAST(finished AS BIGINT) AS finished, success_rate,
       CASE WHEN success_rate >= 80 THEN 'good' WHEN success_rate >= 60 THEN 'warn' ELSE 'bad' END AS band
FROM x
"""
