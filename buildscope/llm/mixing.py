"""Mixing the sources of a corpus to target weights by Poisson replication.

Each source gets a mean repetition rate: the share of the output it should have over
the share it has.  A document's own number of copies is drawn from the Poisson
distribution with that mean, by inverting the distribution at a number hashed from the
document.  The draw needs no coordination, repeats exactly on a rerun, and spreads
fractional rates fairly.  The copies are then put in one global random order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from buildscope.llm.corpus import read_corpus, small_or_shuffled, stored

#: Below 1, small sources gain weight at the expense of large ones.
TEMPER = 0.7


def source_sizes(docs: DataFrame) -> DataFrame:
    """Bytes of text of each source, plus one for each row so that no size is zero."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("double") + 1
    return docs.groupBy("source").agg(F.sum(size).alias("bytes"))


def tempered_weights(sizes: DataFrame, temper: float = TEMPER) -> DataFrame:
    """Target weight of each source in proportion to its bytes to the power ``temper``."""
    return sizes.select("source", F.pow("bytes", F.lit(temper)).alias("weight"))


def poisson_steps(rates: pa.Array) -> pa.Array:
    """Cumulative Poisson probabilities of 0, 1, 2 ... up to where the rest is negligible."""
    out = []
    for rate in rates.to_pylist():
        if not rate or rate <= 0:
            out.append([1.0])
            continue
        counts = np.arange(int(rate + 12 * rate ** 0.5 + 30))
        logs = counts * np.log(rate) - rate - np.cumsum(np.log(np.maximum(counts, 1)))
        out.append(np.cumsum(np.exp(logs)).tolist())
    return pa.array(out, pa.list_(pa.float64()))


def _uniform(seed: int, *keys: Column | str) -> Column:
    """A number in (0, 1) that depends on the keys alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))


def mix_sources(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = 11) -> DataFrame:
    """Repeat or thin out documents so that sources reach their target weights.

    ``weights(source, weight)`` need not sum to one.  The expected output has
    ``size`` times the bytes of ``docs``.  Returns the columns of ``docs`` in
    random order, one row for each copy.

    A null source is a source of its own.  A source without a weight, or with one
    that is null, zero or negative, has the target zero and is left out.  Rows
    equal in doc_id and text get equal counts.  An empty table stays empty.
    """
    sizes = source_sizes(docs).alias("s")
    clean = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight")).alias("w")
    shares = stored(sizes.join(clean, F.col("s.source").eqNullSafe(F.col("w.source")))
                    .select("s.source", "bytes", "weight"), "source-shares")
    total = sizes.agg(F.sum("bytes").alias("all_bytes")).crossJoin(
        shares.agg(F.sum("weight").alias("all_weight")))
    rates = stored(shares.crossJoin(F.broadcast(total)).select(
        "source",
        F.arrow_udf(poisson_steps, "array<double>")(
            F.lit(size) * F.col("weight") / F.col("all_weight")
            * F.col("all_bytes") / F.col("bytes")).alias("steps")), "source-rates")
    draw = _uniform(seed, "doc_id", "text")
    copies = F.size(F.filter("steps", lambda step: step < F.col("draw")))
    # the whole row in one column, so that no name of its columns can clash
    mixed = (docs.select(F.struct("*").alias("row"), draw.alias("draw")).join(
        small_or_shuffled(rates), F.col("row.source").eqNullSafe(F.col("source")))
             .withColumn("copies", copies).where("copies > 0")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
             .select("row", F.xxhash64(F.lit(seed + 1), "row.doc_id", "draw", "copy").alias("place")))
    return mixed.repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to tempered source weights, in random order."""
    docs = read_corpus(spark, root, "documents")
    return mix_sources(docs, tempered_weights(source_sizes(docs)))
