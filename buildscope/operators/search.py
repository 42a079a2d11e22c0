"""Words of log lines, and searches for lines that hold several of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Searches answered unless others are asked for.
SEARCHES = ("connection refused", "Cannot find module", "geprüft größe")


def distinct_words(text) -> Column:
    """The lower-cased words of a text, each once; a word is a longest run of letters and digits."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower))


def word_places(logs: DataFrame) -> DataFrame:
    """One row (word, run_id, id) for each distinct word of each stored line."""
    return logs.select(F.explode(distinct_words("line")).alias("word"), "run_id", "id")


def search_words(searches: DataFrame) -> DataFrame:
    """Each distinct search with its words: (search, words).  Searches without words are left out."""
    return (searches.select("search", distinct_words("search").alias("words")).distinct()
            .where(F.size("words") > 0))


def runs_with_words(places: DataFrame, searches: DataFrame) -> DataFrame:
    """Runs that printed a line with all words of a search.

    ``places`` as from ``word_places``, ``searches`` as from ``search_words``.  Lines
    without a run form a group of their own.
    """
    wanted = searches.select("search", F.size("words").alias("needed"), F.explode("words").alias("word"))
    return (places.join(F.broadcast(wanted), "word")  # a few words of the caller's own searches
            .groupBy("search", "needed", "run_id", "id").agg(F.count(F.lit(1)).alias("found"))
            .where("found = needed")
            .groupBy("search", "run_id").agg(F.count(F.lit(1)).alias("lines"), F.min("id").alias("first_log_id")))


SEARCH_LOGS_SQL = r"""
WITH s AS (
  SELECT search, list_distinct(list_transform(regexp_extract_all(search, '[\p{L}\p{N}]+'), lambda w: lower(w))) AS words
  FROM (VALUES ('connection refused'), ('Cannot find module'), ('geprüft größe')) t(search)
), l AS (
  SELECT id, run_id, list_transform(regexp_extract_all(line, '[\p{L}\p{N}]+'), lambda w: lower(w)) AS words FROM logs
)
SELECT search, run_id, CAST(count(*) AS BIGINT) AS lines, min(id) AS first_log_id
FROM l JOIN s ON list_has_all(l.words, s.words)
GROUP BY search, run_id
"""
