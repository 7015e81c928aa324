"""Runs of periodic text: stretches of words that repeat with a fixed period.

A run of period ``q`` is a stretch in which words ``q`` apart are identical and
that no neighbouring word extends.  Runs of at least four periods are found on
a grid: for each period, every third multiple of it is compared with the word
one period on, and where the two agree, the agreement is followed forwards and
backwards.  The steps of all periods together grow as ``n log n``.

How far two places of a text agree comes from an index of its suffixes.  Only
suffixes at the places of a difference cover are sorted; any two places reach
sorted ones after the same few words, which are compared directly, and the
rest is a minimum over a range of common prefix lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from devpulse.llm.text import NON_SPACE, add_columns, words

LEAST_WORDS = 6
LEAST_PERIODS = 4

# Every difference modulo 13 lies between two numbers of the cover.
CYCLE = 13
COVER = np.array([0, 1, 3, 9])
SPACE = 32
GRID_PAIRS = 1 << 20


def _steps_to_cover() -> np.ndarray:
    """For two places modulo the cycle, the least number of words after which both are in the cover."""
    inside = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    return np.array([[next(d for d in range(CYCLE) if inside[a + d] and inside[b + d]) for b in range(CYCLE)]
                     for a in range(CYCLE)])


STEPS = _steps_to_cover()
PLACE_IN_COVER = np.searchsorted(COVER, np.arange(CYCLE))


class CommonPrefixes:
    """Lengths of the agreement between two places of ``ids``, whose last number is unique."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        blocks = -(-len(ids) // CYCLE)
        sample = (np.arange(blocks)[:, None] * CYCLE + COVER).ravel()
        sample = sample[sample < len(ids)]
        ranks, order = self._sort(sample)
        self.rank = ranks[-1]
        self.minima = [self._neighbours(sample, ranks, order)]
        while len(self.minima[-1]) > 1 << (len(self.minima) - 1):
            low, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(low[:-half], low[half:]))

    def _sort(self, sample: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Ranks of the sampled suffixes by their first 13, 26, 52, ... words until all differ, and their order."""
        padded = np.append(self.ids, np.zeros(CYCLE, np.int64))
        bits = int(padded.max()).bit_length()
        keys = []
        for at in range(0, CYCLE, 63 // bits):
            key = np.zeros(len(sample), np.int64)
            for step in range(at, min(at + 63 // bits, CYCLE)):
                key = key << bits | padded[sample + step]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.ones(len(sample), bool)
        new[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
        rank = np.empty(len(sample), np.int32)
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(sample)), 0))
        ranks, step = [rank], len(COVER)
        while True:
            ranked = rank[order]
            tied = np.zeros(len(order), bool)
            tied[1:] = ranked[1:] == ranked[:-1]
            tied[:-1] |= tied[1:]
            slots = np.flatnonzero(tied)
            if not len(slots):
                return ranks, order
            some = order[slots]
            key = rank[some].astype(np.int64) * (len(order) + 1) + np.append(rank, -1)[np.minimum(some + step, len(order))] + 1
            by_key = np.argsort(key, kind="stable")
            some, key = some[by_key], key[by_key]
            order[slots] = some
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            rank = rank.copy()
            rank[some] = slots[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
            ranks.append(rank)
            step *= 2

    def _neighbours(self, sample: np.ndarray, ranks: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each sampled suffix and the next one in order."""
        a, b = order[:-1].copy(), order[1:].copy()
        length = np.zeros(len(a), np.int32)
        for level in reversed(range(len(ranks))):
            same = np.flatnonzero(ranks[level][a] == ranks[level][b])
            length[same] += CYCLE << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        a, b, live = sample[a], sample[b], np.arange(len(a))
        for step in range(CYCLE):
            live = live[self.ids[a[live] + step] == self.ids[b[live] + step]]
            length[live] += 1
        return length

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on; ``a`` is never ``b``."""
        steps = STEPS[a % CYCLE, b % CYCLE]
        length, deep, live = steps.copy(), np.ones(len(a), bool), np.flatnonzero(steps)
        for step in range(CYCLE - 1):
            same = self.ids[a[live] + step] == self.ids[b[live] + step]
            length[live[~same]], deep[live[~same]] = step, False
            live = live[same]
            live = live[steps[live] > step + 1]
        deep = np.flatnonzero(deep)
        first, last = (self.rank[x // CYCLE * len(COVER) + PLACE_IN_COVER[x % CYCLE]]
                       for x in (a[deep] + steps[deep], b[deep] + steps[deep]))
        first, last = np.minimum(first, last), np.maximum(first, last)
        level = np.frexp((last - first).astype(float))[1] - 1
        for k in np.unique(level):
            own = level == k
            low = self.minima[k]
            length[deep[own]] += np.minimum(low[first[own]], low[last[own] - (1 << k)])
        return length

    def backwards(self, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``; fewer than ``room``."""
        known, below = np.zeros(len(a), np.int64), room.copy()
        live, step = np.flatnonzero(below > 1), 1
        while len(live):
            tried = np.minimum(known[live] + step, below[live] - 1) if step == 1 else (known[live] + below[live]) // 2
            holds = self.forwards(a[live] - tried, b[live] - tried) >= tried
            known[live[holds]] = tried[holds]
            below[live[~holds]] = tried[~holds]
            live, step = live[below[live] - known[live] > 1], 0
        return known


def _grid(count: np.ndarray, base: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places to look at and their periods, for texts of ``count`` words that begin at ``base``."""
    periods = np.where(count >= LEAST_WORDS, count // LEAST_PERIODS, 0)
    text = np.repeat(np.arange(len(count)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    stride = (LEAST_PERIODS - 1) * period
    places = -((period - count[text]) // stride)
    ends, at = np.cumsum(places), 0
    while at < len(text):
        done = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + GRID_PAIRS, side="right")))
        some = slice(at, upto)
        step = np.arange(ends[upto - 1] - done) - np.repeat(ends[some] - places[some] - done, places[some])
        yield np.repeat(base[text[some]], places[some]) + step * np.repeat(stride[some], places[some]), np.repeat(period[some], places[some])
        at = upto


def find_runs(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of texts given as word numbers: text, first word, length and least period, in that order.

    Text ``i`` holds the words ``ids[first[i]:first[i + 1]]``, numbered from 0.
    """
    count = np.diff(first)
    texts = len(count)
    # a number of its own stands before, between and after the texts, so that no agreement reaches across
    line = np.empty(len(ids) + texts + 1, np.int64)
    marks = first + np.arange(texts + 1)
    line[marks] = np.arange(1, texts + 2)
    inside = np.ones(len(line), bool)
    inside[marks] = False
    line[inside] = ids + texts + 2
    base, found = marks[:-1] + 1, [np.zeros((3, 0), np.int64)]
    prefixes = None
    for place, period in _grid(count, base):
        hit = np.flatnonzero(line[place] == line[place + period])
        place, period = place[hit], period[hit]
        if not len(place):
            continue
        prefixes = prefixes or CommonPrefixes(line)
        room = place - marks[np.searchsorted(marks, place) - 1]
        start = place - prefixes.backwards(place, place + period, room)
        end = place + prefixes.forwards(place, place + period) + period
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start, end, period])[:, long])
    start, end, period = np.hstack(found)
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    least = np.ones(len(start), bool)  # a run of period 2 is one of period 4 too
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[least], end[least], period[least]
    text = np.searchsorted(marks, start) - 1
    order = np.lexsort([period, start])
    return text[order], (start - base[text])[order], (end - start)[order], period[order]


def _word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same number for equal words, and for them alone."""
    offsets = np.append(0, np.cumsum(ends - starts))
    whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[NON_SPACE[data]])])
    return whole.dictionary_encode().indices.to_numpy().astype(np.int64)


def _strings(data: np.ndarray, keep: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts made of the bytes that ``keep`` marks."""
    ends = np.append(0, np.cumsum(keep))[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(data[keep]))


def _compute(data: np.ndarray, offsets: np.ndarray) -> list:
    starts, ends, first = words(data, offsets)
    text, start, length, period = find_runs(_word_numbers(data, starts, ends), first)
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(first))), pa.int32()), runs)
    repeats = np.zeros(len(starts) + 1, np.int64)
    np.add.at(repeats, first[text] + start + period, 1)
    np.add.at(repeats, first[text] + start + length, -1)
    kept = np.flatnonzero(np.cumsum(repeats[:-1]) == 0)
    # keep the bytes of these words and, but for the first of a text, one white space before each
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts[kept]] += 1
    edge[ends[kept]] -= 1
    keep = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    owner = np.searchsorted(first, kept, side="right")
    later = np.zeros(len(kept), bool)
    later[1:] = owner[1:] == owner[:-1]
    gaps = starts[kept[later]] - 1
    keep[gaps] = True
    data = data.copy()
    data[gaps] = SPACE
    return [runs, _strings(data, keep, offsets)]


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, over whole texts.

    ``runs`` lists every run of at least six words and four periods by its first
    word (numbered from 0), length and least period.  ``collapsed`` is the text
    without the words that a run repeats, that is, all but its first period, with
    single spaces between words.  Words are what white space separates and are
    compared exactly.  A null, empty or blank text has no run and collapses to
    the empty text.  Columns of ``docs`` with these names give way.
    """
    return add_columns(docs, _compute, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", text)
