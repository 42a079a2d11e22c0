"""Learning from run history: failure probability and duration at trigger time.

Features only use what was known when a run was triggered.  An earlier run's
outcome becomes known at its completed_at, a step's at its completed_at, so
features are built by one sweep per key: outcome events and trigger events
are merged in time order and running sums are read at each trigger (outcomes
at the same instant as the trigger are not yet known).  Models are Spark ML
estimators, trained and applied on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, functions as F

from buildscope.functions import columns as C
from buildscope.operators.sequence import hour_block, running_last, running_sums
from buildscope.session import new_work_dir

TRAIN_BEFORE = "2024-03-11 00:00:00"
SCORE_UNTIL = "2024-03-25 00:00:00"


VALUES = ["n", "failed", "secs", "lsecs", "sn", "sfailed"]


def _sweep(runs: DataFrame, key: str, outcome_events: DataFrame, prefix: str) -> DataFrame:
    """Running sums of outcome events known before each run's trigger, per ``key``.

    ``outcome_events`` has (key, t) and the VALUES columns.  Triggers sort
    before outcomes at the same instant.  The running values are computed in
    hour blocks (see ``sequence``), so a busy key is spread over tasks.
    Returns run_id with <prefix>_<value> for each value and
    <prefix>_last_failed, the outcome of the last run known before.
    """
    q = runs.filter(F.col(key).isNotNull() & F.col("triggered_at").isNotNull()).select(
        F.col(key), F.col("triggered_at").alias("t"), F.lit(0).alias("_o"),
        F.col("id").alias("run_id"), *[F.lit(0).alias(v) for v in VALUES])
    o = outcome_events.select(key, "t", F.lit(1).alias("_o"),
                              F.lit(None).cast("long").alias("run_id"), *VALUES)
    ev = q.unionByName(o).withColumn("_f", F.when(F.col("n") == 1, F.col("failed")))
    order = [F.col("t"), F.col("_o"), F.col("run_id")]
    block = hour_block("t")
    ev = running_sums(ev, key, block, order, {f"{prefix}_{v}": v for v in VALUES})
    ev = running_last(ev, key, block, order, "_f", f"{prefix}_last_failed")
    return (ev.filter(F.col("_o") == 0)
            .select("run_id", *[f"{prefix}_{v}" for v in VALUES], f"{prefix}_last_failed"))


def trigger_features(runs: DataFrame, pipelines: DataFrame, steps: DataFrame) -> DataFrame:
    """One row per run with features known at its triggered_at."""
    fin = runs.filter(F.col("status").isin("success", "failed") & F.col("completed_at").isNotNull())
    secs = F.coalesce(C.duration_seconds("triggered_at", "completed_at"), F.lit(0.0))
    failed = (F.col("status") == "failed").cast("int")
    # an outcome is known once the run has both been triggered and completed; clocks
    # can put the end before the trigger
    known = F.greatest("completed_at", "triggered_at")
    out_ev = fin.select("pipeline_id", "triggered_by", known.alias("t"),
                        F.lit(1).alias("n"), failed.alias("failed"), secs.alias("secs"),
                        F.log1p(F.greatest(secs, F.lit(0.0))).alias("lsecs"),
                        F.lit(0).alias("sn"), F.lit(0).alias("sfailed"))
    step_ev = (steps.filter(F.col("completed_at").isNotNull())
               .join(runs.select(F.col("id").alias("run_id"), "pipeline_id", "triggered_at"), "run_id")
               .select("pipeline_id", known.alias("t"), F.lit(0).alias("n"),
                       F.lit(0).alias("failed"), F.lit(0.0).alias("secs"),
                       F.lit(0.0).alias("lsecs"), F.lit(1).alias("sn"),
                       failed.alias("sfailed")))
    base = runs.select(F.col("id").alias("run_id"), "pipeline_id", "triggered_by", "triggered_at",
                       "commit_sha")
    p = _sweep(runs, "pipeline_id", out_ev.drop("triggered_by").unionByName(step_ev), "p")
    a = _sweep(runs, "triggered_by", out_ev.drop("pipeline_id"), "a")
    pipe = pipelines.select(F.col("id").alias("pipeline_id"),
                            F.col("branch").isin("main", "master").cast("double").alias("main_branch"),
                            F.col("user_id").isNull().cast("double").alias("unowned"))
    x = (base.join(p, "run_id", "left").join(a, "run_id", "left")
         .join(pipe, "pipeline_id", "left"))

    def rate(fail, n, prior=0.3, weight=2.0):
        return (F.coalesce(F.col(fail), F.lit(0)) + prior * weight) / \
            (F.coalesce(F.col(n), F.lit(0)) + weight)

    return x.select(
        "run_id",
        rate("p_failed", "p_n").alias("f_pipe_rate"),
        rate("a_failed", "a_n").alias("f_actor_rate"),
        rate("p_sfailed", "p_sn", 0.1).alias("f_step_rate"),
        F.coalesce(F.col("p_last_failed").cast("double"), F.lit(0.5)).alias("f_last_failed"),
        F.coalesce(F.col("a_last_failed").cast("double"), F.lit(0.5)).alias("f_actor_last"),
        F.log1p(F.coalesce(F.col("p_n"), F.lit(0)).cast("double")).alias("f_pipe_n"),
        F.when(F.col("p_n") > 0, F.col("p_lsecs") / F.col("p_n")).alias("f_pipe_mean_log"),
        F.when(F.col("a_n") > 0, F.col("a_lsecs") / F.col("a_n")).alias("f_actor_mean_log"),
        F.coalesce((F.col("commit_sha") == "manual").cast("double"), F.lit(0.0)).alias("f_manual"),
        F.coalesce(F.hour("triggered_at").cast("double"), F.lit(0.0)).alias("f_hour"),
        F.coalesce(F.dayofweek("triggered_at").cast("double"), F.lit(0.0)).alias("f_dow"),
        F.coalesce("main_branch", F.lit(0.0)).alias("f_main"),
        F.coalesce("unowned", F.lit(0.0)).alias("f_unowned"))


FAILURE_FEATURES = ["f_pipe_rate", "f_actor_rate", "f_step_rate", "f_last_failed",
                    "f_actor_last", "f_pipe_n", "f_manual", "f_hour", "f_dow", "f_main",
                    "f_unowned"]


def _split(runs: DataFrame):
    labelled = runs.filter(F.col("status").isin("success", "failed") & F.col("triggered_at").isNotNull())
    train = labelled.filter(F.col("triggered_at") < F.to_timestamp_ntz(F.lit(TRAIN_BEFORE)))
    score = labelled.filter((F.col("triggered_at") >= F.to_timestamp_ntz(F.lit(TRAIN_BEFORE)))
                            & (F.col("triggered_at") < F.to_timestamp_ntz(F.lit(SCORE_UNTIL))))
    return train, score


def _examples(runs: DataFrame, label: Column, features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled runs with their features, to train on and to score.

    They are written once and read back: training makes hundreds of short passes, and each
    would otherwise send the whole plan of the features to every task.
    """
    train, score = _split(runs)
    labels = [part.select(F.col("id").alias("run_id"), label.alias("label"), F.lit(known).alias("known"))
              for part, known in ((train, True), (score, False))]
    path = new_work_dir(runs.sparkSession, "examples")
    labels[0].unionByName(labels[1]).join(features, "run_id").write.parquet(path)
    examples = runs.sparkSession.read.parquet(path)
    return examples.where("known"), examples.where("NOT known")


def predict_run_failure(runs: DataFrame, pipelines: DataFrame, steps: DataFrame) -> DataFrame:
    """p_failed for runs triggered in the scoring window, from a logistic model
    trained on earlier runs."""
    train, score = _examples(runs, (F.col("status") == "failed").cast("double"),
                             trigger_features(runs, pipelines, steps))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FAILURE_FEATURES, outputCol="features", handleInvalid="keep"),
        LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    return model.transform(score).select(
        "run_id", vector_to_array("probability")[1].alias("p_failed"))


DURATION_FEATURES = ["f_pipe_log_filled", "f_actor_log_filled", "f_pipe_n", "f_pipe_rate",
                     "f_actor_rate", "f_step_rate", "f_last_failed", "f_actor_last", "f_manual",
                     "f_main", "f_unowned"]


def forecast_run_duration(runs: DataFrame, pipelines: DataFrame, steps: DataFrame) -> DataFrame:
    """predicted_seconds for finished runs in the scoring window.

    Durations are heavy-tailed, so the model works on log1p(seconds): a
    gradient-boosted tree with absolute loss (a conditional median) over the
    mean log duration of the pipeline's and actor's earlier runs, which fall
    back to the training median when there is no history.
    """
    fin = runs.filter(F.col("completed_at").isNotNull())
    secs = C.duration_seconds("triggered_at", "completed_at")
    lsecs = F.log1p(F.greatest(secs, F.lit(0.0)))
    median = _split(fin)[0].select(F.percentile_approx(lsecs, 0.5, 10000).alias("m"))
    feats = (trigger_features(runs, pipelines, steps).crossJoin(median)
             .withColumn("f_pipe_log_filled", F.coalesce("f_pipe_mean_log", "m"))
             .withColumn("f_actor_log_filled", F.coalesce("f_actor_mean_log", "m")))
    train, score = _examples(fin, lsecs, feats)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=DURATION_FEATURES, outputCol="features", handleInvalid="keep"),
        GBTRegressor(lossType="absolute", maxIter=60, maxDepth=3, stepSize=0.05,
                     minInstancesPerNode=10, seed=7)]).fit(train)
    return model.transform(score).select(
        "run_id", F.expm1(F.col("prediction")).alias("predicted_seconds"))
