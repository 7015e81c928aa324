"""Words, shingles and window minima of whole Arrow batches, in numpy.

All functions work on the UTF-8 bytes of many texts at once: ``data`` holds
the bytes end to end, and text ``i`` lies at ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from devpulse.session import ship_package

SLICE_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# bytes that belong to a word: all but ASCII white space
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False

# bytes that belong to a word of lower-cased letters, digits and non-ASCII characters
LETTERS = np.zeros(256, dtype=bool)
LETTERS[48:58] = LETTERS[97:123] = LETTERS[128:] = True

_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_LONG_WORD = 64


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as the empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n, (_, where, data) = len(column), column.buffers()
    if n == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + n + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``max_bytes`` of text, or a single row."""
    for batch in batches:
        ends = text_bytes(batch[column])[1][1:]
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def add_columns(docs: DataFrame, compute: Callable[[np.ndarray, np.ndarray], list], fields: str,
                text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with columns computed from its whole texts, in bounded slices.

    ``compute`` takes the bytes and offsets of many texts and returns one
    array for each of ``fields`` (a schema string).  Columns of ``docs`` with
    a name in ``fields`` or ``drop`` give way.
    """
    ship_package(docs.sparkSession)
    new = T._parse_datatype_string(fields).fields
    gone = {f.name for f in new} | set(drop)
    kept = [f for f in docs.schema.fields if f.name not in gone]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            made = compute(*text_bytes(part[text]))
            yield pa.RecordBatch.from_arrays([part[n] for n in names] + [pa.array(x) for x in made],
                                             names=names + [f.name for f in new])

    return docs.mapInArrow(run, T.StructType(kept + new))


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = NON_SPACE
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the number of words before each text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded, strides=(1,))
    size = ends - starts
    h = mix((eight[starts] & _MASKS[np.minimum(size, 8)]) + size.astype(np.uint64))
    at, rest = 8, np.flatnonzero((size > 8) & (size <= _LONG_WORD))
    while len(rest):
        part = eight[starts[rest] + at] & _MASKS[np.minimum(size[rest] - at, 8)]
        h[rest] = mix(h[rest] * np.uint64(31) + part)
        at += 8
        rest = rest[size[rest] > at]
    for i in np.flatnonzero(size > _LONG_WORD):
        h[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return h


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of shingles before each text.

    Shingle ``j`` of a text starts at its word ``j``; a text of fewer than
    ``size`` words has none.
    """
    n = len(hashes) - size + 1
    counts = np.maximum(np.diff(first) - size + 1, 0)
    found = np.concatenate(([0], np.cumsum(counts)))
    if n <= 0:
        return np.zeros(0, np.uint64), found
    h = hashes[:n].copy()
    for j in range(1, size):
        h *= np.uint64(0x9E3779B97F4A7C15)
        h += hashes[j:n + j]
    whole = np.ones(n, bool)
    tails = first[1:, None] - np.arange(1, size)
    tails = tails[(tails >= first[:-1, None]) & (tails < n)]
    whole[tails] = False
    return mix(h[whole]), found


def window_minima(hashes: np.ndarray, first: np.ndarray, width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Min-hash components of all windows of ``width`` shingles.

    Under the hash function named by ``seed``, returns the positions whose
    shingle is the least of some window within its text, and their hashes.
    """
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    g = mix(hashes ^ np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    bits = np.uint64(n.bit_length())
    low = (g >> bits << bits) | np.arange(n, dtype=np.uint64)  # ties go to the first position
    span = 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[:n - width + 1], low[width - span:])
    steps = np.zeros(n + 1, np.int8)  # starts of windows that end within their text
    fits = np.diff(first) >= width
    steps[first[:-1][fits]] += 1
    steps[first[1:][fits] - width + 1] -= 1
    inside = np.cumsum(steps[:len(low)], dtype=np.int8).astype(bool)
    new = np.ones(len(low), bool)
    new[1:] = low[1:] != low[:-1]
    new[first[:-1][fits]] = True
    at = (low[new & inside] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    return at, g[at]
