"""What a failed run printed that its pipeline's last good run did not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from buildscope.operators.sequence import hour_block, running_last


def masked_line(line: Column) -> Column:
    """``line`` with every longest sequence of ASCII letters and digits that holds a digit as ``#``."""
    return F.regexp_replace(line, "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")


def last_good_runs(runs: DataFrame) -> DataFrame:
    """Each failed run with the closest earlier success of its pipeline: run_id, good_run_id.

    Failed runs without one are left out, as are runs without a pipeline or trigger time.
    """
    ended = runs.where(F.col("status").isin("success", "failed") & F.col("pipeline_id").isNotNull()
                       & F.col("triggered_at").isNotNull()).select(
        "id", "pipeline_id", "triggered_at", "status", F.when(F.col("status") == "success", F.col("id")).alias("good"))
    return running_last(ended, "pipeline_id", hour_block("triggered_at"), [F.col("triggered_at"), F.col("id")],
                        "good", "good_run_id").where("status = 'failed' AND good_run_id IS NOT NULL").select(
        F.col("id").alias("run_id"), "good_run_id")


def failure_log_diff(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Masked log lines of each failed run that its pipeline's last good run didn't print.

    Numbers, times and hashes are masked, so they make no difference.  One row for each
    failed run and line: how many stored lines gave it, and the first one's id.
    """
    pairs = last_good_runs(runs)
    wanted = pairs.select(F.explode(F.array("run_id", "good_run_id")).alias("run_id")).distinct()
    # lines are counted before they meet other runs', so a run that printed a lot stays small
    printed = (logs.join(wanted, "run_id", "left_semi").groupBy("run_id", masked_line(F.col("line")).alias("line"))
               .agg(F.count(F.lit(1)).alias("times"), F.min("id").alias("first_log_id")))
    usual = printed.select(F.col("run_id").alias("good_run_id"), "line")
    return (printed.join(pairs, "run_id").join(usual, ["good_run_id", "line"], "left_anti")
            .select("run_id", "good_run_id", "line", "times", "first_log_id"))


FAILURE_LOG_DIFF_SQL = """
WITH ended AS (
  SELECT id, status, last_value(CASE WHEN status = 'success' THEN id END IGNORE NULLS) OVER (
           PARTITION BY pipeline_id ORDER BY triggered_at, id ROWS UNBOUNDED PRECEDING) AS good_run_id
  FROM runs WHERE status IN ('success', 'failed') AND pipeline_id IS NOT NULL AND triggered_at IS NOT NULL
), printed AS (
  SELECT run_id, regexp_replace(line, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS line,
         count(*) AS times, min(id) AS first_log_id
  FROM logs GROUP BY ALL
)
SELECT p.run_id, e.good_run_id, p.line, p.times, p.first_log_id
FROM ended e JOIN printed p ON p.run_id = e.id
WHERE e.status = 'failed' AND e.good_run_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM printed g WHERE g.run_id = e.good_run_id AND g.line = p.line)
"""
