"""buildscope: Spark-native analytics over CI/CD activity records.

Pipelines run in steps, steps print logs, pushes arrive as webhook deliveries.
The package turns those records into current tables (runs, steps, logs,
pipelines) and reports on them, in batch with DataFrames and continuously with
Structured Streaming.

Layout:

* ``sources``   typed readers of the stored tables and feeds
* ``functions`` shared Column expressions (rates, durations, HMAC, ...)
* ``operators`` pure DataFrame -> DataFrame transformations
* ``plans``     jobs that read tables under a root folder, run operators and
                write their outputs
* ``streaming`` Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
