"""Near-duplicate documents by MinHash with one permutation.

Every document's set of word shingles is cut into bins by the leading bits of
the shingle hashes, and the smallest hash of each bin is kept.  An empty bin
takes over the value of a pseudo-randomly probed filled bin ("optimal
densification").  Runs of bins form band keys; documents that share a band key
meet in a bucket.  Instead of all pairs, a bucket emits one edge from each member
to its smallest member (a star), so the number of edges is linear.  All members of
a bucket therefore meet again at that centre, where the true similarity of the
full sets decides which of them are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from buildscope.llm.components import connected_components
from buildscope.llm.corpus import read_corpus, stored
from buildscope.llm.text import mix64, shingle_sets, text_blocks

BANDS = 32
ROWS = 4
#: Shingle hashes that one comparison task may hold; larger stars are split into blocks.
TASK_SHINGLES = 2_000_000


def bin_minima(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values for each sorted, non-empty shingle set.

    ``bins`` is a power of two.  Equal sets give equal rows, and two sets agree
    in a bin with a probability equal to their Jaccard similarity.
    """
    shift = np.uint64(64 - (bins.bit_length() - 1))
    edges = np.arange(bins, dtype=np.uint64) << shift
    values = np.zeros((len(sets), bins), dtype=np.uint64)
    filled = np.zeros((len(sets), bins), dtype=bool)
    for i, found in enumerate(sets):
        at = np.searchsorted(found, edges)
        firsts = found[np.minimum(at, len(found) - 1)]
        filled[i] = (at < len(found)) & ((firsts >> shift) == (edges >> shift))
        values[i] = firsts
    row, col = np.nonzero(~filled)
    attempt = 0
    while len(row):
        attempt += 1
        # after many misses walk the bins in order, which is sure to end
        probe = (mix64(col.astype(np.uint64) * np.uint64(bins * 64) + np.uint64(attempt))
                 % np.uint64(bins)).astype(np.int64) if attempt < 32 * bins else (col + attempt) % bins
        hit = filled[row, probe]
        values[row[hit], col[hit]] = values[row[hit], probe[hit]]
        row, col = row[~hit], col[~hit]
    return values


def band_keys(minima: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit bucket key for each band of each row of ``minima``."""
    per_band = minima.reshape(len(minima), bands, -1)
    factors = mix64(np.arange(1, per_band.shape[2] + 1, dtype=np.uint64)) | np.uint64(1)
    return mix64((per_band * factors).sum(axis=2, dtype=np.uint64)
                 + mix64(np.arange(1, bands + 1, dtype=np.uint64)))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group sets linked by Jaccard similarity of at least ``percent`` / 100.

    Returns for each set the smallest position in its group.  A set is compared
    exactly with all others by counting through the lists of sets that hold each
    of its shingles.  Sets outside the largest group go first, and the work ends
    once all sets not yet compared lie in one group, as their links can't change it.
    """
    sizes = np.array([len(s) for s in sets])
    labels = np.arange(len(sets))
    values = np.concatenate(sets)
    owner = np.repeat(labels, sizes)
    order = np.argsort(values, kind="stable")
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[order][1:] != values[order][:-1]
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(values)))
    which = np.empty(len(values), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    holders = owner[order]
    ends = np.cumsum(sizes)
    waiting = np.ones(len(sets), dtype=bool)
    while True:
        left = labels[waiting]
        main = np.bincount(left).argmax()
        if (left == main).all():
            return labels
        i = int(np.argmax(waiting & (labels != main)))
        waiting[i] = False
        mine = which[ends[i] - sizes[i]:ends[i]]
        count = lengths[mine]
        spread = np.arange(count.sum()) + np.repeat(starts[mine] - (np.cumsum(count) - count), count)
        common = np.bincount(holders[spread], minlength=len(sets))
        near = 100 * common >= percent * (sizes + sizes[i] - common)
        groups = np.unique(labels[near])
        if len(groups) > 1:
            labels[np.isin(labels, groups)] = groups[0]


def _sketcher(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column("text")):
                sets = shingle_sets(data, offsets, width)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = np.zeros((0, BANDS), dtype=np.uint64)
                if full:
                    keys = band_keys(bin_minima([sets[i] for i in full], BANDS * ROWS), BANDS)
                has = np.zeros(len(sets) + 1, dtype=np.int32)
                has[1:][full] = BANDS
                nodes = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                         for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row),
                     batch.column("text_hash").slice(row, end - row),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum(has, dtype=np.int32)),
                                              pa.array(keys.view(np.int64).ravel()))],
                    names=["doc_id", "text_hash", "n_shingles", "node", "buckets"])
    return sketch


def _linker(width: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def link(star: pa.Table) -> pa.Table:
        nodes, sets = [], []
        names = star.column("node").to_pylist()
        for row, _, data, offsets in text_blocks(star.column("text")):
            for i, found in enumerate(shingle_sets(data, offsets, width)):
                nodes.append(names[row + i])
                sets.append(found)
        root = link_sets(sets, percent)
        far = [i for i in range(len(nodes)) if root[i] != i]
        return pa.table({"a": pa.array([nodes[i] for i in far], pa.binary()),
                         "b": pa.array([nodes[root[i]] for i in far], pa.binary())})
    return link


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` whose texts are near copies.

    Texts are linked when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` / 100; groups are closed under links.  Returns
    one row per input row: doc_id, text_hash, n_shingles, group_doc_id (smallest
    doc_id of the group) and group_text_hash (with group_doc_id it names the row
    that stands for the group).

    A row whose text is null or has no words stands alone.  Rows without a doc_id
    take part, but stand for a group only if none of its rows has one.  Repeated
    rows fall into one group.  An empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches = stored(rows.mapInArrow(
        _sketcher(width), "doc_id long, text_hash long, n_shingles long, node binary, "
                          "buckets array<long>"), "sketches")
    nodes = (sketches.where(F.col("node").isNotNull()).groupBy("node")
             .agg(F.min_by(F.struct("doc_id", "text_hash"),
                           F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("r"),
                  F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets")))
    members = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    # stored, as Spark splits a hot bucket only in a join of two plain tables
    centres = stored(members.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
                     .where(F.col("centre") != F.col("last")).drop("last"), "centres")
    stars = stored(members.join(centres, "bucket").select("centre", "node", "n_shingles").distinct(),
                   "stars")
    blocks = (stars.groupBy("centre").agg(F.sum("n_shingles").alias("total"))
              .select("centre", F.ceil(F.col("total") / TASK_SHINGLES).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (stars.join(blocks, "centre").withColumn("own", block)
              .select("centre", "node", F.explode(F.transform(
                  F.sequence(F.lit(0), F.col("blocks") - 1),
                  lambda other: F.struct(F.least("own", other).alias("left"),
                                         F.greatest("own", other).alias("right")))).alias("pair"))
              .select("centre", "pair.*", "node"))
    wanted = (nodes.join(stars.select("node").distinct(), "node", "left_semi")
              .select("node", "r.doc_id", "r.text_hash"))
    texts = stored(rows.alias("d").join(
        wanted.alias("w"), F.col("d.text_hash").eqNullSafe(F.col("w.text_hash"))
        & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")))
        .select("w.node", "d.text"), "texts").dropDuplicates(["node"])
    edges = (placed.join(texts, "node").groupBy("centre", "left", "right")
             .applyInArrow(_linker(width, percent), "a binary, b binary"))
    roots = connected_components(edges)
    grouped = (sketches.drop("buckets").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    grouped = stored(grouped, "grouped")
    heads = (grouped.where(F.col("root").isNotNull()).groupBy("root")
             .agg(F.min_by(F.struct("doc_id", "text_hash"),
                           F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("h")))
    alone = F.col("root").isNull()
    return grouped.join(heads, "root", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("h.doc_id")).alias("group_doc_id"),
        F.when(alone, F.col("text_hash")).otherwise(F.col("h.text_hash")).alias("group_text_hash"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of every near-duplicate group, with all its columns.

    The kept row has the group's smallest doc_id.  Of rows equal in doc_id and
    text one stays.  Texts without words are never near copies and all stay,
    but for such repeats.
    """
    groups = near_duplicate_groups(docs, width, percent)
    kept = groups.select("group_doc_id", "group_text_hash").distinct()
    # the whole row in one column, so that no name of its columns can clash
    return (docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
            .join(kept, F.col("text_hash").eqNullSafe(F.col("group_text_hash"))
                  & F.col("row.doc_id").eqNullSafe(F.col("group_doc_id")))
            .dropDuplicates(["group_doc_id", "group_text_hash"]).select("row.*"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by shingles of four words.

    component_id is the smallest doc_id of the group; the document that has it is kept.
    """
    groups = near_duplicate_groups(read_corpus(spark, root, "documents"), width=4)
    return groups.select("doc_id", "n_shingles", F.col("group_doc_id").alias("component_id"),
                         (F.col("doc_id") == F.col("group_doc_id")).alias("kept"))
