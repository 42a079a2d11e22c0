"""Removing repeated passages by content-defined chunks.

A gear hash rolls over the bytes of each text, and every stretch of hashes elects its
smallest one; a chunk ends there.  The cuts depend on the bytes around them only, so a
passage is cut alike wherever it stands, and an insertion shifts no cut but those next
to it.  Chunks are compared by the digest of their bytes, together with those that
their first cut was made by.

Of equal chunks the earliest one stays.  Neighbouring chunks that repeat neighbouring
ones form one match, which is extended byte by byte on both sides, and cut out if it is
long enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from buildscope.llm.corpus import read_corpus, small_or_shuffled, stored, text_key
from buildscope.llm.text import byte_values, mix64, powers, text_blocks

#: Shorter repeats stay, so that stock phrases do no harm, unless they are whole texts.
MIN_RUN = 128
#: Bytes that the rolling hash covers.
GEAR = 32
#: Keys of texts or chunks; up to so many go to every task.
BROADCAST_KEYS = 1_000_000


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash of each GEAR bytes: double the hash before, and add a random number for the new byte.

    The doubling pushes older bytes out at the top.  Here 1, 2, 4 ... bytes are joined in turn.
    """
    hashes = (byte_values(29) >> np.uint64(32)).astype(np.uint32)[data]
    reach = 1
    while reach < GEAR:
        hashes[reach:] = hashes[reach:] + (hashes[:-reach] << np.uint32(reach))
        reach *= 2
    return hashes[GEAR - 1:]


def chunk_ends(data: np.ndarray, offsets: np.ndarray, min_run: int = MIN_RUN) -> np.ndarray:
    """Ends of the chunks of all texts in ascending order, without the texts' own ends.

    Any ``min_run`` bytes of a text have two cuts or more that depend on no other byte.
    """
    stretch = (min_run - GEAR + 1) // 2
    windows = len(data) - GEAR - stretch + 2
    if windows <= 0:
        return np.zeros(0, np.int64)
    hashes = gear_hashes(data)
    # the place in the low bits makes the first of equal hashes win
    best = (hashes.astype(np.uint64) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while 2 * reach <= stretch:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < stretch:
        best = np.minimum(best[:len(best) - (stretch - reach)], best[stretch - reach:])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = owner[:windows] == owner[GEAR + stretch - 2:]
    return np.unique(best[whole] & np.uint64((1 << 32) - 1)).astype(np.int64) + GEAR


def _chunks(data: np.ndarray, offsets: np.ndarray, min_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, size and digest of each chunk between two cuts, with the bytes before its first cut."""
    ends = chunk_ends(data, offsets, min_run)
    owner = np.searchsorted(offsets, ends - 1, side="right") - 1
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    starts, stops, owner = ends[inner] - GEAR, ends[inner + 1], owner[inner]
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(byte_values(31)[data] * up[:-1], out=sums[1:], dtype=np.uint64)
    digests = mix64((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))
    # a pattern that repeats at once, such as a ruled line, has a chunk in each period; some are enough
    again = np.append(False, (digests[1:] == digests[:-1]) & (np.diff(starts // GEAR) == 0))[:len(starts)]
    return owner[~again], (starts - offsets[owner])[~again], (stops - starts)[~again], digests[~again]


def _chunker(min_run: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_blocks(batch.column("text")):
                owner, starts, sizes, digests = _chunks(data, offsets, min_run)
                rows = pa.array(owner + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows),
                     pa.array(starts.astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(digests.view(np.int64))],
                    names=["doc_id", "text_hash", "at", "size", "digest"])
    return chunk


def _same_start(a: bytes, b: bytes) -> int:
    """Number of equal bytes at the start of both."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "little") ^ int.from_bytes(b[:n], "little")
    return ((differ & -differ).bit_length() - 1) // 8 if differ else n


def _same_end(a: bytes, b: bytes) -> int:
    """Number of equal bytes at the end of both."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[len(a) - n:], "big") ^ int.from_bytes(b[len(b) - n:], "big")
    return ((differ & -differ).bit_length() - 1) // 8 if differ else n


def repeated_spans(data: bytes, found: list[dict], min_run: int = MIN_RUN) -> tuple[list[dict], list[int]]:
    """Byte spans of a text that repeat an earlier passage, and the documents with those.

    Each of ``found`` is a stretch from ``start`` to ``end`` that document first_doc_id
    also has, with the bytes ``before`` and ``after`` it there.  Spans never begin or
    end inside a character.
    """
    matches, firsts = [], set()
    for x in found:
        start, end = x["start"], x["end"]
        start -= _same_end(data[max(start - len(x["before"]), 0):start], x["before"])
        end += _same_start(data[end:end + len(x["after"])], x["after"])
        if end - start >= min_run:
            matches.append((start, end))
            firsts.add(x["first_doc_id"])
    spans: list[dict] = []
    for start, end in sorted(matches):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], end)
        else:
            spans.append({"start": start, "end": end})
    for span in spans:
        while data[span["start"]] & 0xC0 == 0x80:
            span["start"] += 1
        while span["end"] < len(data) and data[span["end"]] & 0xC0 == 0x80:
            span["end"] -= 1
    return spans, sorted(firsts - {None})


_CUT = pa.struct([("text", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                  ("firsts", pa.list_(pa.int64()))])


def _cutter(min_run: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(texts, found):
            spans, firsts = [], []
            if places.is_valid and len(places):
                data = text.as_py().encode()
                spans, firsts = repeated_spans(data, places.as_py(), min_run)
            if spans:
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
                out.append({"text": kept, "spans": spans, "firsts": firsts})
            else:
                out.append(None)
        return pa.array(out, _CUT)
    return cut


def _united(found: pa.Array) -> pa.Array:
    """Unite the repeated chunks of each text that follow each other there and in their first place."""
    out = []
    for chunks in found.to_pylist():
        runs: list[dict] = []
        for c in sorted(chunks, key=lambda c: c["at"]):
            first, at, end = c["first"], c["at"], c["at"] + c["size"]
            last = runs[-1] if runs else None
            if last and at <= last["end"] and last["first"] == {**first, "at": first["at"] - at + last["start"]}:
                last["end"] = max(last["end"], end)
            else:
                runs.append({"start": at, "end": end, "first": first})
        out.append([{"start": r["start"], "end": r["end"],
                     "place": {**r["first"], "size": r["end"] - r["start"]}} for r in runs])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("place", pa.struct([
        ("no_id", pa.bool_()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("at", pa.int32()),
        ("size", pa.int32())]))])))


def _surroundings(reach: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Up to ``reach`` bytes on both sides of places in a text."""
    def surround(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, wanted in zip(texts.to_pylist(), places.to_pylist()):
            data = text.encode()
            out.append([{"before": data[max(p["at"] - reach, 0):p["at"]],
                         "after": data[p["at"] + p["size"]:p["at"] + p["size"] + reach]} for p in wanted])
        return pa.array(out, pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())])))
    return surround


def _repeats(docs: DataFrame, min_run: int) -> DataFrame:
    """What may repeat an earlier passage, for each doc_id and text_hash.

    Full copies have copied = true and the first holder in copy_of; other texts have the
    matches to look at in found.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where("text <> ''")
    holder = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    keys = stored(rows.select("doc_id", "text_hash", text_key(F.col("text")).alias("text_key")), "text-keys")
    # stored, as Spark splits a hot text or chunk only in a join of two plain tables
    owners = stored(keys.groupBy("text_key").agg(F.min(holder).alias("owner"), F.max(holder).alias("last"))
                    .where("owner <> last").select("text_key", "owner"), "first-copies")
    copies = stored(keys.join(owners, "text_key").where(holder != F.col("owner"))
                    .select("doc_id", "text_hash", F.col("owner.doc_id").alias("copy_of")).distinct(), "copies")
    same_row = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])

    # most chunks occur once, and no more than their digest is shuffled
    chunks = stored(rows.mapInArrow(_chunker(min_run), "doc_id long, text_hash long, at int, size int, digest long"), "chunks")
    shared = stored(chunks.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest"), "shared")
    # shared digests grow with the corpus, so they are never sent to every task
    chunks = stored(chunks.join(shared.hint("merge"), "digest"), "shared-chunks")
    # a missing id counts as 0 beside no_id, so that places can be compared
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0).cast("long")).alias("doc_id"),
                     "text_hash", "at")
    firsts = stored(chunks.groupBy("digest").agg(F.min(place).alias("first")), "first-places")
    again = chunks.join(firsts, "digest").where(place != F.col("first"))
    known = small_or_shuffled(copies)
    united = F.arrow_udf(_united, "array<struct<start:int,end:int,place:struct<no_id:boolean,doc_id:long,"
                                  "text_hash:long,at:int,size:int>>>")
    matches = stored(again.join(known, same_row(again, known), "left_anti").groupBy("doc_id", "text_hash")
                     .agg(F.collect_set(F.struct("at", "size", "first")).alias("chunks"))
                     .select("doc_id", "text_hash", F.explode(united("chunks")).alias("m")).select("doc_id", "text_hash", "m.*"),
                     "matches")

    wanted = stored(matches.select("place").distinct().groupBy(
        F.when(~F.col("place.no_id"), F.col("place.doc_id")).alias("doc_id"), F.col("place.text_hash").alias("text_hash"))
        .agg(F.collect_list("place").alias("places")), "wanted-places")
    holders = small_or_shuffled(stored(wanted.select("text_hash").distinct(), "holders"), BROADCAST_KEYS)
    bodies = rows.join(holders, "text_hash", "left_semi")
    around = F.arrow_udf(_surroundings(min_run), "array<struct<before:binary,after:binary>>")
    passages = stored(
        bodies.join(wanted, same_row(bodies, wanted)).select("places", around("text", "places").alias("around"))
        .select(F.explode(F.arrays_zip("places", "around")).alias("x"))
        .select(F.col("x.places").alias("place"), "x.around.before", "x.around.after").dropDuplicates(["place"]), "first-passages")
    found = (matches.join(passages, "place").groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct(
        "start", "end", "before", "after", F.when(~F.col("place.no_id"), F.col("place.doc_id")).alias("first_doc_id")))
        .alias("found")))
    return (found.withColumns({"copied": F.lit(False), "copy_of": F.lit(None).cast("long")})
            .unionByName(copies.withColumn("copied", F.lit(True)), allowMissingColumns=True))


def drop_repeated_chunks(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """``docs`` with repeated passages cut out of text, and the spans that went.

    A passage of at least ``min_run`` bytes stays in the earliest document by doc_id,
    and within one text in its first place; null doc_ids come last.  Rows equal in
    doc_id and text are one document.  Adds removed_spans (byte offsets in the original
    text, null if none) and first_doc_ids (the earlier documents with those passages),
    replacing columns of those names.  No row goes: a full copy of any length keeps its
    row with an empty text.  Null and empty texts stay as they are.
    """
    repeats = _repeats(docs, min_run).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("found").alias("_found"),
        F.col("copied").alias("_copied"), F.col("copy_of").alias("_copy_of"))
    rest = [c for c in docs.columns if c.lower() not in ("removed_spans", "first_doc_ids")]
    joined = docs.join(repeats, docs["doc_id"].eqNullSafe(F.col("_id"))
                       & (F.xxhash64(docs["text"]) == F.col("_hash")), "left")
    spans = "array<struct<start:int,end:int>>"
    cut = F.arrow_udf(_cutter(min_run), f"text string, spans {spans}, firsts array<long>")(
        F.when(F.col("_found").isNotNull(), docs["text"]), F.col("_found"))
    joined = joined.select(*[docs[c] for c in rest], "_copied", "_copy_of", cut.alias("_cut"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("end"))).cast(spans)
    text = F.when(F.col("_copied"), "").otherwise(F.coalesce("_cut.text", "text"))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in rest],
        F.when(F.col("_copied"), whole).otherwise(F.col("_cut.spans")).alias("removed_spans"),
        F.when(F.col("_copied"), F.array_compact(F.array("_copy_of"))).otherwise(F.col("_cut.firsts"))
        .alias("first_doc_ids"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and how much went."""
    docs = read_corpus(spark, root, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    removed = F.coalesce(F.aggregate("removed_spans", F.lit(0).cast("long"),
                                     lambda n, x: n + x["end"] - x["start"]), F.lit(0).cast("long"))
    return drop_repeated_chunks(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"),
        F.coalesce(F.size("removed_spans"), F.lit(0)).cast("long").alias("n_spans"), "first_doc_ids", "text")
