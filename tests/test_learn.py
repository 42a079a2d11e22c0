"""Held-out quality of the trigger-time models on the sf0.01 tables."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from buildscope.functions.columns import duration_seconds
from buildscope.operators import learn as L
from buildscope.plans import learn as P


def test_failure_auc(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/runs.parquet")
    scored = P.predict_run_failure(spark, sf001)
    labels = runs.select(F.col("id").alias("run_id"),
                         (F.col("status") == "failed").cast("double").alias("label"))
    j = scored.join(labels, "run_id")
    assert scored.count() == j.count() > 0
    assert j.filter((F.col("p_failed") < 0) | (F.col("p_failed") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_failed", labelCol="label").evaluate(j)
    assert auc >= 0.60


def test_duration_beats_median(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/runs.parquet")
    secs = duration_seconds("triggered_at", "completed_at")
    fin = runs.filter(F.col("status").isin("success", "failed") & F.col("completed_at").isNotNull()
                      & F.col("triggered_at").isNotNull())
    train = fin.filter(F.col("triggered_at") < F.lit("2024-03-11").cast("timestamp_ntz"))
    median = train.select(F.percentile(secs, 0.5)).first()[0]
    pred = P.forecast_run_duration(spark, sf001)
    j = pred.join(fin.select(F.col("id").alias("run_id"), secs.alias("y")), "run_id")
    model, base = j.select(F.avg(F.abs(F.col("predicted_seconds") - F.col("y"))),
                           F.avg(F.abs(F.lit(median) - F.col("y")))).first()
    assert model < base


def test_models_train_on_stored_examples(spark, sf001, monkeypatch):
    seen = []

    def fit(pipeline, examples):
        seen.append(examples)
        raise InterruptedError

    monkeypatch.setattr(L.Pipeline, "fit", fit)
    for job in (P.predict_run_failure, P.forecast_run_duration):
        try:
            job(spark, sf001)
        except InterruptedError:
            pass
    for examples in seen:
        plan = examples._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "Window" not in plan and examples.count() > 0
    assert len(seen) == 2
