"""Learning jobs over the stored tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildscope.operators import learn as Y
from buildscope.sources.tables import read_table


def predict_run_failure(spark: SparkSession, root: str) -> DataFrame:
    return Y.predict_run_failure(read_table(spark, root, "runs"),
                                 read_table(spark, root, "pipelines"),
                                 read_table(spark, root, "steps"))


def forecast_run_duration(spark: SparkSession, root: str) -> DataFrame:
    return Y.forecast_run_duration(read_table(spark, root, "runs"),
                                   read_table(spark, root, "pipelines"),
                                   read_table(spark, root, "steps"))
