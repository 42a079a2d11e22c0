"""Finding and collapsing stretches of text that repeat the same words over and over.

A run is a stretch of words with a period, such as ``a b c a b c a b c``, that can't be
made longer on either side.  Two places of a text with the same words after them, but
other words before and behind, form a maximal pair.  If the places lie close enough for
the shared words to overlap, the pair spans exactly one run, so runs need no extension.

Maximal pairs come from the tree of common-prefix intervals over the sorted suffixes of
each text, read bottom-up.  Every interval keeps its places in one list for each word
before them, and only places from different lists and different children are paired.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from buildscope.llm.text import SPACED, byte_values, mix64, powers, text_blocks

#: A run has at least so many words ...
MIN_WORDS = 24
#: ... and repeats its period at least so many times.
MIN_REPEATS = 3


def word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in bytes, and where each text's words begin (one entry more than texts)."""
    inside = SPACED[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside)[:-1]))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside, False)[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _texts_with_repeats(words: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the texts that hold some sequence of ``width`` words more than once."""
    up, down = powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:], dtype=np.uint64)
    first = np.arange(max(len(words) - width + 1, 0))
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = owner[first] == owner[first + width - 1]
    first, owner = first[whole], owner[first[whole]]
    keys = mix64((sums[first + width] - sums[first]) * down[first]) + mix64(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    return np.unique(owner[order[1:][same]])


def sorted_suffixes(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of all texts in order, words each shares with the one before, and ids of words.

    Sorted by prefix doubling: the order by 2k words follows from the order by k words.
    Words of different texts never count as equal.
    """
    n = len(words)
    sizes = np.diff(bounds)
    ends = np.repeat(bounds[1:], sizes)
    texts = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    rank = np.unique(words + mix64(texts + np.uint64(1)), return_inverse=True)[1].astype(np.int32) + 1
    levels, reach, place = [rank], 1, np.arange(n)
    while True:
        ahead = place + reach
        keys = rank * np.int64(n + 1) + np.where(ahead < ends, rank[np.minimum(ahead, n - 1)], 0)
        order = np.argsort(keys)
        new = np.append(True, keys[order[1:]] != keys[order[:-1]])
        rank = np.empty(n, dtype=np.int32)
        rank[order] = np.cumsum(new)
        if new.all():
            break
        levels.append(rank)
        reach *= 2
    common = np.zeros(n, dtype=np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    stop_a, stop_b = ends[a], ends[b]
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        same = (a < stop_a) & (b < stop_b)
        same &= ranks[np.minimum(a, n - 1)] == ranks[np.minimum(b, n - 1)]
        common[1:] += same.astype(np.int64) << level
        a, b = a + (same.astype(np.int64) << level), b + (same.astype(np.int64) << level)
    return order, common, levels[0]


class _Places:
    """Places of one interval in order, and in one list for each word before them."""

    def __init__(self, place: int, before: int):
        self.all, self.after = [place], {before: [place]}

    def add(self, place: int, before: int) -> None:
        insort(self.all, place)
        insort(self.after.setdefault(before, []), place)


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS,
              repeats: int = MIN_REPEATS) -> dict[tuple[int, int], int]:
    """Smallest period of each run, by its first word and its end in ``words``.

    ``words`` has the word hashes of all texts, and text i has those from bounds[i] to
    bounds[i + 1].  ``repeats`` must be 3 or more.
    """
    # a run of length n with period q repeats n - q words, q places further on
    least = min(max(min_words - q, (repeats - 1) * q) for q in range(1, min_words + 1))
    runs: dict[tuple[int, int], int] = {}
    texts = _texts_with_repeats(words, bounds, least)
    if not len(texts):
        return runs
    chosen = np.zeros(len(bounds) - 1, dtype=bool)
    chosen[texts] = True
    origin = np.flatnonzero(np.repeat(chosen, np.diff(bounds)))
    bounds = np.append(0, np.cumsum(np.diff(bounds)[chosen]))
    order, common, ids = sorted_suffixes(words[origin], bounds)
    before = np.append(0, ids[:-1])
    before[bounds[:-1]] = 0
    before = before.tolist()

    def join(a: int | _Places, b: int | _Places, shared: int) -> _Places:
        """Unite two children of the interval that shares ``shared`` words, and note runs across them."""
        a, b = (x if isinstance(x, _Places) else _Places(x, before[x]) for x in (a, b))
        if len(a.all) < len(b.all):
            a, b = b, a
        reach, nearest = shared // (repeats - 1), min_words - shared
        for x in b.all:
            low, high = bisect_left(a.all, x - reach), bisect_right(a.all, x + reach)
            if low == high:
                continue
            # so close together, the places lie in one run: all but its first have the same word before
            for word in {before[a.all[low]], before[a.all[high - 1]]} - {before[x]}:
                places = a.after[word]
                for y in places[bisect_left(places, x - reach):bisect_right(places, x + reach)]:
                    period = abs(x - y)
                    if period >= nearest:
                        run = (min(x, y), max(x, y) + shared)
                        runs[run] = min(period, runs.get(run, period))
        for x in b.all:
            a.add(x, before[x])
        return a

    # suffixes with fewer common words than ``least`` part the tree into small ones
    near = common >= least
    near[:-1] |= near[1:]
    picked = np.flatnonzero(near)
    depths = np.append(common[picked[1:]], 0).tolist()
    open_intervals: list[tuple[int, int | _Places]] = []
    for group, depth in zip(order[picked].tolist(), depths):
        while open_intervals and open_intervals[-1][0] >= depth:
            shared, earlier = open_intervals.pop()
            group = join(earlier, group, shared)
            if shared == depth:
                break
        if depth >= least:
            open_intervals.append((depth, group))
    return {(int(origin[start]), int(origin[end - 1]) + 1): period for (start, end), period in runs.items()}


def _collapse(min_words: int, repeats: int) -> Callable[[pa.Array], pa.Array]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for _, _, data, offsets in text_blocks(texts):
            starts, ends, bounds = word_edges(data, offsets)
            up, down = powers(len(data) + 1)
            sums = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(byte_values(3)[data] * up[:-1], out=sums[1:], dtype=np.uint64)
            words = mix64((sums[ends] - sums[starts]) * down[starts])
            found: list[list[dict[str, int]]] = [[] for _ in range(len(offsets) - 1)]
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            for (start, end), period in sorted(find_runs(words, bounds, min_words, repeats).items()):
                text = int(np.searchsorted(bounds, start, side="right")) - 1
                found[text].append({"start": start - int(bounds[text]), "length": end - start, "period": period})
                gone[start + period] += 1
                gone[end] -= 1
            kept = (np.cumsum(gone[:-1]) == 0).tolist()
            runs += found
            for i, some in enumerate(found):
                text = data[offsets[i]:offsets[i + 1]].tobytes().split()
                if some:
                    text = [word for word, stays in zip(text, kept[bounds[i]:bounds[i + 1]]) if stays]
                collapsed.append(b" ".join(text))
        return pa.StructArray.from_arrays(
            [pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])
    return collapse


def periodic_runs(text: Column, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> Column:
    """Runs of each text, and the text with every run cut down to its first period.

    Struct of runs (array of start, length and smallest period, counted in words from 0,
    by start and period) and collapsed (the words left, joined by one space).  Words end
    at ASCII white space.  A null, empty or blank text has no runs and collapses to an
    empty one.  ``repeats`` must be 3 or more.
    """
    if repeats < 3:
        raise ValueError("a run must repeat its period three times or more")
    return F.arrow_udf(_collapse(min_words, repeats),
                       "runs array<struct<start:long,length:long,period:long>>, collapsed string")(text)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with every run in text cut down to its first period; all rows and other columns stay.

    Texts without a run, null ones included, stay as they are, white space too.
    """
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        periodic_runs(F.col("text"), min_words, repeats).alias("found"))
    return found.select(*[
        F.when(F.size("found.runs") > 0, F.col("found.collapsed")).otherwise(F.col("row.text")).alias(c)
        if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def runs_of_documents(docs: DataFrame) -> DataFrame:
    """For every row of ``docs(doc_id, text)`` its number of runs, the one repeated most often, and digests.

    exponent_milli is length over period in thousandths.  runs_sha256 covers a line
    ``start,length,period`` for each run, collapsed_sha256 the collapsed text.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # the larger length / period, by whole numbers; the earlier run wins a tie
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
