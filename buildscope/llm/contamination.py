"""Finding and removing benchmark passages in training documents.

Benchmark texts are cut into windows of words, and these into shorter runs.  A
document is cut once into adjoining runs of the same length; wherever a window lies in it,
one of them falls wholly inside.  A lookup of these few runs in a hash table that every
task has finds all texts that can hold a window.  Only there is every window looked up, by
its full words.  Everything runs as built-in Spark functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from buildscope.llm.corpus import read_corpus, small_or_shuffled, stored, text_key

WINDOW = 10
#: Characters between words: all of ASCII but digits and small letters.
BETWEEN = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
#: Words of a document that are cut into windows at a time, to bound a row's size.
PIECE_WORDS = 2000
#: Keys of texts to scan closely that may be sent to every task; beyond it they are shuffled.
BROADCAST_KEYS = 1_000_000


def ascii_lower(text: Column) -> Column:
    """Turn A-Z into a-z and leave all other characters alone."""
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(slow)


def normal_words(text: Column) -> Column:
    """The words of a text in order: runs of digits, letters and non-ASCII characters."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), f"[{BETWEEN}]+"), ""), F.array())


def _windows(words: Column, size: Column) -> Column:
    """Every run of ``size`` words in order, joined by blanks.

    Words hold no blanks, so one search over the joined words finds all runs; it
    looks ahead at each blank and moves on by one word.
    """
    pattern = F.concat(F.lit("(?= ((?:[^ ]++ ){"), (size - 1).cast("string"), F.lit("}[^ ]++))"))
    return F.regexp_extract_all(F.concat(F.lit(" "), F.array_join(words, " ")), pattern, 1)


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of ``benchmark(item_id, text)`` with the items that hold them.

    An item of fewer than ``size`` words gives one window, all its words; one
    without words, or with a null text, gives none.
    """
    words = benchmark.select("item_id", normal_words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(size))
    return (words.where(F.size("words") > 0).select("item_id", length.alias("length"), "words")
            .select("item_id", "length", F.explode(_windows(F.col("words"), F.col("length"))).alias("window"))
            .groupBy("window", "length")
            .agg(F.collect_set("item_id").alias("items")))


def _suspects(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Keys of all texts that may hold one of the ``known(window, length)``, as _suspect.

    Of adjoining runs of n words, one lies inside any stretch of 2n - 1 words, so n is half
    a window's length, rounded up.
    """
    half = F.ceil(F.col("length") / 2).cast("int")
    runs = stored(known.select(half.alias("half"), F.explode(_windows(F.split("window", " "), half)).alias("run"))
                  .select("half", F.xxhash64("run").alias("run")).distinct(), "benchmark-runs")
    halves = [r[0] for r in runs.select("half").distinct().collect()]  # at most half a window's length
    plain = docs.select(text_key(F.col("text")).alias("_suspect"),
                        F.regexp_replace(ascii_lower(F.col("text")), f"[{BETWEEN}]+", " ").alias("plain"))
    cut = [F.regexp_extract_all("plain", F.lit(f"[^ ]++(?: [^ ]++){{{n - 1}}}"), 0) for n in halves]
    cut = F.concat(*cut) if cut else F.array().cast("array<string>")
    found = plain.select("_suspect", F.explode(cut).alias("run")).select("_suspect", F.xxhash64("run").alias("run"))
    return stored(found.join(small_or_shuffled(runs.select("run")), "run", "left_semi")
                  .select("_suspect").distinct(), "suspects")


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Texts of ``docs(text)`` that hold a benchmark window, one row per distinct text.

    Returns text_key (see ``corpus.text_key``), hits (array of at, length: matched
    runs of words), n_hit (words inside any hit) and items (ids found).
    """
    known = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    lengths = [r[0] for r in known.select("length").distinct().collect()]  # at most ``size`` values
    overlap = size - 1
    suspects = small_or_shuffled(_suspects(docs, known), BROADCAST_KEYS)
    # stored, as Spark would else cut all texts into words before the join
    close = stored(docs.select(text_key(F.col("text")).alias("text_key"), "text")
                   .join(suspects, F.col("text_key") == F.col("_suspect"), "left_semi"), "suspect-texts")
    words = close.select("text_key", normal_words(F.col("text")).alias("words"))
    pieces = (words.where(F.size("words") > 0).select("text_key", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("words") - 1, F.lit(PIECE_WORDS)),
        lambda start: F.struct(start.alias("start"),
                               F.slice("words", start + 1, PIECE_WORDS + overlap).alias("words"))))
        .alias("piece")).select("text_key", "piece.start", "piece.words"))
    found = None
    for length in lengths:
        each = (pieces.select("text_key", "start", F.posexplode(
            _windows(F.col("words"), F.lit(length))).alias("at", "window"))
            .select("text_key", (F.col("start") + F.col("at")).alias("at"), F.lit(length).alias("length"), "window"))
        found = each if found is None else found.unionByName(each)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "text_key binary, at int, length int, window string")
    hits = (found.join(small_or_shuffled(known), ["window", "length"])
            .groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct("at", "length"))).alias("hits"),
                                     F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    covered = F.aggregate("hits", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
                          lambda seen, hit: F.struct(
                              (seen["n"] + F.greatest(F.lit(0), hit["at"] + hit["length"]
                                                      - F.greatest(hit["at"], seen["upto"]))).alias("n"),
                              F.greatest(seen["upto"], hit["at"] + hit["length"]).alias("upto")))
    return hits.select("text_key", "hits", covered["n"].cast("long").alias("n_hit"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Remove the documents that hold a benchmark window; other rows stay whole.

    Null and empty texts are never contaminated, nor is anything if the
    benchmark is empty.
    """
    bad = small_or_shuffled(stored(contaminated_texts(docs, benchmark, size).select("text_key"), "contaminated"))
    return docs.join(bad, text_key(docs["text"]) == bad["text_key"], "left_anti")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Remove only the matched words, each with the characters before it.

    Everything else of a text, and every other column, stays as it is.
    """
    bad = small_or_shuffled(stored(contaminated_texts(docs, benchmark, size).select("text_key", "hits"), "contaminated"))
    letters = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
    parts = F.regexp_extract_all(docs["text"], F.lit(f"([{letters}]*[^{letters}]+|[{letters}]+$)"), 1)
    clean = F.array_join(F.filter(parts, lambda part, i: ~F.exists(
        bad["hits"], lambda hit: (i >= hit["at"]) & (i < hit["at"] + hit["length"]))), "")
    joined = docs.join(bad, text_key(docs["text"]) == bad["text_key"], "left")
    return joined.select(*[F.when(bad["text_key"].isNull(), docs[c]).otherwise(clean).alias(c)
                           if c == "text" else docs[c] for c in docs.columns])


def contamination_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, and the items found.

    items_sha256 is the SHA-256 of the found item ids, sorted as text and joined by commas.
    """
    docs = read_corpus(spark, root, "documents")
    found = contaminated_texts(docs, read_corpus(spark, root, "benchmark"))
    letters = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
    words = F.coalesce(F.array_remove(F.split("text", f"[{letters}]+"), ""), F.array())
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                       F.size(words).cast("long").alias("n_words"))
    items = F.coalesce(F.sort_array(F.transform("items", lambda i: i.cast("string"))),
                       F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(found, "text_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
