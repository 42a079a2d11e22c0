"""Vectorised work on the UTF-8 bytes of many texts at once, for use inside tasks.

Arrow hands a task its texts as one byte buffer with offsets.  The helpers here
cut that buffer into small blocks of whole texts and hash words without a Python
loop over characters, so memory stays near a fixed multiple of the block size
(or of the longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * _FOLD
    x = (x ^ (x >> np.uint64(32))) * _FOLD
    return x ^ (x >> np.uint64(32))


def byte_values(seed: int, lower: bool = False) -> np.ndarray:
    """A pseudo-random 64-bit value for each byte; A-Z count as a-z with ``lower``."""
    table = mix64((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD + np.uint64(seed))
    if lower:
        table[65:91] = table[97:123]
    return table


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd constant modulo 2**64, and of its inverse."""
    if len(_powers.get("up", ())) < n:
        size = 1 << max(20, int(n).bit_length())
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        for name, base in (("up", _ODD), ("down", inverse)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES, rows: int = 65536
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of about ``limit`` bytes.

    A run has at most ``rows`` texts.  A text is never cut: one longer than ``limit`` makes a block of its own.
    Nulls count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column), row + rows)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray,
                values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word, and where each text's words begin.

    A word is a longest run of bytes for which ``in_word`` holds, inside one
    text.  The second array has one entry for each text and one for the end.
    """
    inside = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    ends[heads[heads > 0]] = inside[heads[heads > 0] - 1]
    stops = np.flatnonzero(ends)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[:-1], out=sums[1:], dtype=np.uint64)
    hashes = mix64((sums[stops] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


#: Words end at ASCII white space only.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int,
                 seed: int = 0) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``width`` words.

    A-Z are read as a-z.  A text with fewer words has one shingle, its whole
    word sequence; a text without words has none.
    """
    words, bounds = word_hashes(data, offsets, SPACED, byte_values(seed, lower=True))
    factors = mix64(np.arange(1, width + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    runs = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for j in range(width):
        runs += words[j:j + len(runs)] * factors[j]
    runs = mix64(runs)
    out = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= width:
            found = np.sort(runs[first:last - width + 1])
            keep = np.ones(len(found), dtype=bool)
            keep[1:] = found[1:] != found[:-1]
            out.append(found[keep])
        elif last > first:
            out.append(mix64((words[first:last] * factors[:last - first]).sum(
                dtype=np.uint64, keepdims=True)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
