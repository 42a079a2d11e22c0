"""Turn raw documents into a clean, mixed and sharded training corpus.

Each stage takes (spark, docs, root) and returns a table.  ``run`` writes every stage's
result to the shared work folder and reads it back as the next stage's input, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildscope.llm.contamination import drop_contaminated
from buildscope.llm.corpus import read_corpus, stored
from buildscope.llm.language import keep_known_languages
from buildscope.llm.mixing import mix_sources, source_sizes, tempered_weights
from buildscope.llm.near_duplicates import drop_near_duplicates
from buildscope.llm.sharding import reshard


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_known_languages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, root, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents until sources have their target weights."""
    return mix_sources(docs, tempered_weights(source_sizes(docs)))


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Spread the corpus evenly over shards; each file holds rows of one shard in random order."""
    return reshard(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the documents under ``root``."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
