"""Finding stored secrets that builds printed into their logs, and masking them.

Any number of secrets is searched for at once: a secret can only stand where a line
has the secret's first WINDOW characters.  Every window of each line is hashed and
joined with the secrets' hashes, and only where the hashes agree is the text compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Characters in a window; shorter secrets are not searched for.
WINDOW = 16
MASK = "[redacted]"


def searched_secrets(integrations: DataFrame, repositories: DataFrame) -> DataFrame:
    """All access tokens and webhook secrets long enough to search for: (kind, source_id, secret)."""
    def of(table: DataFrame, column: str) -> DataFrame:
        return table.select(F.lit(column).alias("kind"), F.col("id").alias("source_id"), F.col(column).alias("secret"))

    return of(integrations, "access_token").unionByName(of(repositories, "webhook_secret")).where(
        F.length("secret") >= WINDOW)


def secret_places(logs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Every place where a line holds a secret, exact and case-sensitive.

    Returns log_id, run_id, kind, source_id, and start and end in characters from 1 (the
    end is the first character behind).  The secrets themselves are not in the result.
    """
    keyed = secrets.select("kind", "source_id", "secret", F.xxhash64(F.substring("secret", 1, WINDOW)).alias("window"))
    # an empty sequence for lines shorter than a window
    starts = F.when(F.length("line") >= WINDOW, F.sequence(F.lit(1), F.length("line") - (WINDOW - 1)))
    windows = F.transform(starts, lambda at: F.xxhash64(F.substr("line", at, F.lit(WINDOW))))
    lines = logs.select("id", "run_id", "line", F.posexplode(windows).alias("before", "window"))
    start = F.col("before") + 1
    return (lines.join(keyed, "window").where(F.substr("line", start, F.length("secret")) == F.col("secret"))
            .select(F.col("id").alias("log_id"), "run_id", "kind", "source_id", start.alias("start"),
                    (start + F.length("secret")).alias("end")))


def _masked(line: Column, spans: Column) -> Column:
    """``line`` with the union of ``spans`` replaced; spans that overlap or touch get one mask."""
    def step(done: Column, span: Column) -> Column:
        apart = (span["start"] > done["next"]) | (done["next"] == 1)
        between = F.substr(line, done["next"], F.greatest(span["start"] - done["next"], F.lit(0)))
        return F.struct(F.when(apart, F.concat(done["text"], between, F.lit(MASK))).otherwise(done["text"]).alias("text"),
                        F.greatest(done["next"], span["end"]).alias("next"))

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.array_sort(spans), start, step, lambda done: F.concat(
        done["text"], F.substr(line, done["next"], F.length(line))))


def mask_secrets(logs: DataFrame, places: DataFrame) -> DataFrame:
    """``logs`` with each of ``places`` masked; all other lines and columns stay as they are."""
    spans = places.groupBy("log_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = logs.join(spans, F.col("id") == F.col("log_id"), "left")
    line = F.when(F.col("spans").isNull(), F.col("line")).otherwise(_masked(F.col("line"), F.col("spans")))
    return joined.select(*[line.alias(c) if c == "line" else F.col(c) for c in logs.columns])
