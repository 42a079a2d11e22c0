"""Removing every long byte string that occurs more than once, by suffix sorting.

A suffix array of a whole corpus fits nowhere, so the corpus is first cut into passages
that can be sorted apart from each other.  Every window of ``length`` bytes elects the
run of bytes in it with the smallest hash as its anchor.  Equal windows elect equal
anchors, so a window can only repeat among passages with its own anchor.  Passages
with a lonely anchor are done; of equal passages one is sorted for all.

The passages left are sorted in two stages: suffixes smaller than their successors are
sorted directly, and all others follow from a scan over the buckets of first bytes.
Common prefixes of neighbours then show which windows occur again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from buildscope.llm.corpus import read_corpus, small_or_shuffled, stored, text_key
from buildscope.llm.text import byte_values, mix64, powers, text_blocks

LENGTH = 200
#: Passage bytes that are sorted together.
SORT_BYTES = 1 << 21
#: Keys of texts have 16 bytes; up to so many rows go to every task.
BROADCAST_KEYS = 1_000_000
_PAD = 8


def anchored_passages(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into runs of windows with a common anchor.

    Returns for each run: text number, first window's place in the text, number of
    windows, hash of the anchor, and hash of all bytes of the run's windows.
    """
    anchor = max(length // 3, 1)
    windows = len(data) - length + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(byte_values(5)[data] * up[:-1], out=sums[1:], dtype=np.uint64)
    hashes = mix64((sums[anchor:] - sums[:-anchor]) * down[:len(data) - anchor + 1])
    # the place in the low bits makes the first of equal anchors win
    low = np.uint64(34)
    best = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = length - anchor + 1, 1
    while 2 * reach <= span:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < span:
        best = np.minimum(best[:len(best) - (span - reach)], best[span - reach:])
    chosen = (best & np.uint64((1 << 34) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(owner[:windows] == owner[length - 1:])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (chosen[inside[1:]] != chosen[inside[:-1]]) | (inside[1:] != inside[:-1] + 1)
    first = inside[new]
    last = inside[np.append(np.flatnonzero(new)[1:], len(inside)) - 1]
    count = last - first + 1
    digest = mix64((sums[last + length] - sums[first]) * down[first] + count.astype(np.uint64))
    text = owner[first]
    return text, first - offsets[text], count, hashes[chosen[first]], digest


def _direct_order(places: np.ndarray, words: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Sort suffixes by up to ``length`` bytes, eight at a time and only where ties remain."""
    places = places[np.argsort(words[places], kind="stable")]
    if not len(places):
        return places
    keys = words[places]
    bounds = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(places))
    starts, sizes = bounds[:-1], np.diff(bounds)
    for depth in range(8, length, 8):
        tied = sizes > 1
        starts, sizes = starts[tied], sizes[tied]
        if not len(starts):
            break
        heads = np.cumsum(sizes) - sizes
        slots = np.arange(sizes.sum()) + np.repeat(starts - heads, sizes)
        group = np.repeat(np.arange(len(starts)), sizes)
        keys = words[np.minimum(places[slots] + depth, ends[places[slots]])]
        mixed = np.minimum.reduceat(keys, heads) != np.maximum.reduceat(keys, heads)
        if mixed.any():
            some = mixed[group]
            order = np.lexsort((keys[some], group[some]))
            places[slots[some]] = places[slots[some]][order]
            keys[some] = keys[some][order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (group[1:] != group[:-1]))
        starts = slots[new]
        sizes = np.diff(np.append(np.flatnonzero(new), len(slots)))
    return places


def repeated_windows(passages: list[bytes], counts: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each passage, which of its first ``counts`` windows also start elsewhere in the list."""
    sizes = np.array([len(p) for p in passages])
    raw = np.frombuffer(b"".join(p + b"\xff" * _PAD for p in passages), dtype=np.uint8)
    text = raw + np.uint8(1)  # UTF-8 has no 0xFF, so only the padding becomes 0, the smallest
    begins = np.cumsum(sizes + _PAD) - sizes - _PAD
    ends = np.repeat(begins + sizes, sizes + _PAD)
    place = np.arange(len(text))
    words = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    for reach in (1, 2, 4):
        words = (words[:-reach] << np.uint64(8 * reach)) | words[reach:]
    words = words[:len(text)]
    # a suffix is smaller than its successor if the next different byte is larger
    differs = np.append(text[1:] != text[:-1], True)
    turn = np.minimum.accumulate(np.where(differs, place, len(text))[::-1])[::-1]
    smaller = text[turn] < text[np.minimum(turn + 1, len(text) - 1)]
    smaller[text == 0] = True
    following = np.minimum.accumulate(np.where(smaller, place, len(text))[::-1])[::-1]
    window = place - np.repeat(begins, sizes + _PAD) < np.repeat(counts, sizes + _PAD)
    needed = place <= np.repeat(following[begins + counts - 1], sizes + _PAD)
    direct = _direct_order(np.flatnonzero(needed & smaller), words, ends, length)
    cuts = np.searchsorted(text[direct], np.arange(257))
    larger = needed & ~smaller
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        induced = waiting[byte]
        at = 0
        while at < len(induced):  # runs of one byte are induced from within their own bucket
            before = induced[at] - 1
            before = before[(before >= 0) & larger[before] & (text[before] == byte)]
            if len(before):
                induced.append(before)
            at += 1
        bucket = np.concatenate([*induced, direct[cuts[byte]:cuts[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[larger[before] & (text[before] > byte)]
        if len(before):
            heads = text[before]
            by_head = np.argsort(heads, kind="stable")
            values, splits = np.unique(heads[by_head], return_index=True)
            for value, part in zip(values.tolist(), np.split(before[by_head], splits[1:])):
                waiting[value].append(part)
    order = np.concatenate(order)
    order = order[window[order]]
    common = np.zeros(len(order), dtype=np.int64)  # with the neighbour before, up to ``length``
    active = np.arange(1, len(order))
    for depth in range(0, length, 8):
        width = min(8, length - depth)
        drop = np.uint64(64 - 8 * width)
        same = (words[order[active] + depth] >> drop) == (words[order[active - 1] + depth] >> drop)
        active = active[same]
        common[active] += width
    again = np.zeros(len(text), dtype=bool)
    twins = np.flatnonzero(common >= length)
    again[order[twins]] = True
    again[order[twins - 1]] = True
    return [again[b:b + n] for b, n in zip(begins.tolist(), counts.tolist())]


def _runs(mask: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return [{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def _cutter(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_blocks(batch.column("text")):
                text, first, count, anchor, digest = anchored_passages(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").take(pa.array(text + row)), pa.array(first.astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)),
                     pa.array(digest.view(np.int64))], names=["text_key", "first", "windows", "anchor", "digest"])
    return cut


_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _sorter(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sort passages that arrive ordered by anchor, some whole anchors at a time."""
    def flush(table: pa.Table) -> pa.RecordBatch:
        counts = table["windows"].to_numpy()
        masks = repeated_windows(table["passage"].to_pylist(), counts, length)
        return pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks(), table["digest"].combine_chunks(),
             pa.array([_runs(m) for m in masks], _RUNS)], names=["anchor", "digest", "runs"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            table, at = pa.Table.from_batches([batch]), 0
            anchors = batch.column("anchor").to_numpy()
            size = np.cumsum(batch.column("windows").to_numpy() + length)
            while at < len(anchors):
                done = size[at - 1] if at else 0
                ready = sum(t["windows"].to_numpy().sum() + length * len(t) for t in held)
                end = int(np.searchsorted(size, done + max(SORT_BYTES - ready, 0))) + 1
                while end < len(anchors) and anchors[end] == anchors[end - 1]:
                    end += 1
                if held and ready >= SORT_BYTES and held[-1]["anchor"][-1].as_py() != anchors[at]:
                    yield flush(pa.concat_tables(held))
                    held = []
                    continue
                held.append(table.slice(at, end - at))
                at = end
        if held:
            yield flush(pa.concat_tables(held))
    return sort


def _remover(length: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def remove(bodies: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for body, passages in zip(bodies.to_pylist(), found.to_pylist()):
            change = np.zeros(len(body) + 1, dtype=np.int64)
            for passage in passages:
                for run in passage["runs"]:
                    change[passage["first"] + run["start"]] += 1
                    change[passage["first"] + run["end"] - 1 + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            out.append({"kept": np.frombuffer(body, np.uint8)[~gone].tobytes(), "spans": _runs(gone)})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("spans", _RUNS)]))
    return remove


def repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each text without the byte strings that occur again anywhere.

    A byte of ``docs(text)`` goes if any string of ``length`` bytes over it also starts
    elsewhere in the table, in the same text or another row's.  Returns text_key
    (see ``corpus.text_key``), spans (array of start, end: removed byte ranges) and kept
    (the other bytes), one row for each distinct text that loses something.  Null,
    empty and shorter texts lose nothing.
    """
    texts = docs.select(text_key(F.col("text")).alias("text_key"), "text").where(F.octet_length("text") >= length)
    passages = stored(texts.mapInArrow(
        _cutter(length), "text_key binary, first int, windows int, anchor long, digest long"), "passages")
    shared = passages.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    passages = stored(passages.join(shared, "anchor"), "shared-passages")
    keys = stored(passages.select(F.col("text_key").alias("key")).distinct(), "shared-texts")
    bodies = stored(texts.join(small_or_shuffled(keys, BROADCAST_KEYS), F.col("text_key") == F.col("key"), "left_semi")
                    .select("text_key", F.col("text").cast("binary").alias("body"))
                    .dropDuplicates(["text_key"]), "shared-bodies")
    kinds = stored(passages.groupBy("anchor", "digest", "windows").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "first")).alias("one")), "passage-kinds")
    unclear = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("rarest")).where(
        "kinds > 1 AND rarest = 1").select("anchor")
    cuts = (kinds.join(unclear, "anchor").groupBy("one.text_key")
            .agg(F.collect_list(F.struct("anchor", "digest", "windows", "one.first")).alias("cuts")))
    sorted_kinds = (bodies.join(cuts, "text_key").select(F.explode(F.transform("cuts", lambda c: F.struct(
        c["anchor"].alias("anchor"), c["digest"].alias("digest"), c["windows"].alias("windows"),
        F.substring("body", c["first"] + 1, c["windows"] + (length - 1)).alias("passage")))).alias("c"))
        .select("c.*").repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_sorter(length), "anchor long, digest long, runs array<struct<start:int,end:int>>"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("windows").alias("end")))
    again = (kinds.where("n > 1").select("anchor", "digest", whole.alias("runs")).unionByName(
        sorted_kinds.join(kinds.where("n = 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi")
        .where(F.size("runs") > 0)))
    found = (passages.join(again, ["anchor", "digest"]).groupBy("text_key")
             .agg(F.collect_set(F.struct("first", "runs")).alias("found")))
    return (bodies.join(found, "text_key").select("text_key", F.arrow_udf(
        _remover(length), "kept binary, spans array<struct<start:int,end:int>>")("body", "found").alias("r"))
        .select("text_key", "r.spans", "r.kept"))


def cut_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut out of text, all rows and other columns kept.

    A character of which a part was cut goes as a whole.
    """
    def decode(kept: pa.Array) -> pa.Array:
        return pa.array([None if k is None else k.decode(errors="ignore") for k in kept.to_pylist()], pa.string())

    rest = repeated_bytes(docs, length).select("text_key", F.arrow_udf(decode, "string")("kept").alias("left"))
    joined = docs.join(rest, text_key(docs["text"]) == rest["text_key"], "left")
    return joined.select(*[F.coalesce(rest["left"], docs[c]).alias(c) if c == "text" else docs[c] for c in docs.columns])


def repeated_bytes_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many bytes occur elsewhere and a digest of the others."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    cut = repeated_bytes(docs).select("text_key", F.size("spans").cast("long").alias("n_spans"), F.octet_length(
        "kept").cast("long").alias("n_kept"), F.sha2("kept", 256).alias("kept_sha256"))
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.octet_length(body).cast("long").alias(
        "n_bytes"), F.sha2(body, 256).alias("whole_sha256"))
    return rows.join(cut, "text_key", "left").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("n_kept", "n_bytes")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
