"""Line-first cleaning of documents by rules.

Each line is judged alone: navigation, decorated text, boilerplate and long runs
without punctuation are removed.  A document that loses too much of its text this way
is rejected as a whole, as is one that is too short or repeats itself.  Everything runs
as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from buildscope.llm.corpus import read_corpus

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document must keep at least this percentage of its characters.
MIN_KEPT_PERCENT = 50
SPACE = r"\x20\x09-\x0D"
#: Two or more blocks set apart by bars, arrows or bullets.
NAVIGATION = rf"(?:[{SPACE}][|>»•·][{SPACE}][^|>»•·]*){{2}}"
#: Three words in a row that carry symbols, as in ``word### word***``.
DECORATED = rf"(?:[^{SPACE}]*[#*$%&<>]{{2}}[^{SPACE}]*[{SPACE}]+){{3}}"
#: Phrases of page furniture.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|accept (?:all )?cookies|cookie policy|privacy policy|"
               "terms of (?:service|use)|enable javascript|subscribe to our|sign up for our|"
               "click here to|skip to (?:main )?content|lorem ipsum)")
#: Twenty words or more without any sentence punctuation.
UNPUNCTUATED = r"^[^.,;:!?…。]*$"


def text_words(text: Column) -> Column:
    """The words of a text, which end at ASCII white space only; none for a null."""
    return F.coalesce(F.array_remove(F.split(text, f"[{SPACE}]+"), ""), F.array())


def good_line(line: Column) -> Column:
    """Whether a line passes all line rules; a blank line does."""
    long = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) >= 19
    decorated = line.rlike("[#*$%&<>]{2}") & line.rlike(DECORATED)  # most lines need only the first search
    return ~(line.rlike(NAVIGATION) | decorated | line.rlike(BOILERPLATE)
             | (long & line.rlike(UNPUNCTUATED)))


def _covered(starts: Column, length: int) -> Column:
    """Number of places inside any of the stretches of ``length`` from sorted ``starts``."""
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
                       lambda seen, at: F.struct(
                           (seen["n"] + at + length - F.greatest(at, seen["upto"])).alias("n"),
                           (at + length).alias("upto")))["n"]


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add quality measures, the cleaned text and the verdict to ``docs(text)``.

    New columns, which replace any of the same name: n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words (words inside a three-word run found more than
    once), clean_text, base_failed and kept.  A null text counts as empty, which
    fails.  Nothing depends on other rows, so repeated rows and empty tables need
    no care.
    """
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text",
           "base_failed", "kept")
    rest = [c for c in docs.columns if c.lower() not in new]
    text = F.coalesce(docs["text"], F.lit(""))
    split = docs.select(*[docs[c] for c in rest], text.alias("_text"), text_words(docs["text"]).alias("_words"),
                        F.split(text, "\n").alias("_lines"))
    runs = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    ).otherwise(F.array().cast("array<bigint>"))
    worded = F.filter("_lines", lambda line: line.rlike(f"[^{SPACE}]"))
    step = split.select("*", runs.alias("_runs"), worded.alias("_worded"),
                        F.filter("_lines", good_line).alias("_good"))
    # equal runs lie side by side once sorted; most texts have none and skip the sort
    step = step.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform("_runs", lambda run, at: F.struct(run.alias("run"), at.alias("at")))))
        .otherwise(F.array().cast("array<struct<run:bigint,at:int>>")))
    again = F.filter("_sorted", lambda x, i: F.coalesce(F.get("_sorted", i + 1)["run"] == x["run"], F.lit(False))
                     | F.coalesce(F.get("_sorted", i - 1)["run"] == x["run"], F.lit(False)))
    step = step.withColumn("_again", F.sort_array(F.transform(again, lambda x: x["at"])))
    measured = step.select(
        *[F.col(f"`{c}`") for c in rest], F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("_again"), 3).cast("long").alias("n_repeat_words"),
        F.array_join("_good", "\n").alias("clean_text"), F.length("_text").alias("_length"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = 100 * F.length("clean_text") >= MIN_KEPT_PERCENT * F.col("_length")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & enough).drop("_length")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The kept documents with their cleaned text, all other columns unchanged."""
    judged = measure_quality(docs.select(F.struct("*").alias("_row"), "text")).where("kept")
    return judged.select(*[F.col("clean_text").alias(c) if c == "text" else F.col("_row")[c].alias(c)
                           for c in docs.columns])


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return measure_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                        "n_repeat_words", "base_failed", "kept")
