"""Pack tokenised documents into training windows of fixed length.

Every task packs the documents it reads, online, by the sum-of-squares rule:
``level[f]`` counts the open windows that hold ``f`` tokens, and a document
goes to the fill level that leaves the sum of the squared counts smallest.
That keeps open windows of all levels at hand, so that most documents find one
they fill exactly or nearly.  When a task's documents end, the windows still
open are joined, cutting documents where needed, so that no window but the
last is padded.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from devpulse.llm.text import slices
from devpulse.session import ship_package

# The split of a text into pieces that byte-level BPE merges within.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ENCODERS: dict[str, object] = {}


def encoder(ranks_file: str):
    """The byte-level BPE whose merge ranks are in ``ranks_file``; read once in each process."""
    if ranks_file not in _ENCODERS:
        import tiktoken
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _ENCODERS[ranks_file] = tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT,
                                                  mergeable_ranks=ranks, special_tokens={})
    return _ENCODERS[ranks_file]


class SumOfSquares:
    """Open windows by fill level; ``place`` picks the level and returns the window's number."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.level = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[int]] = {}
        self.windows = 0

    def place(self, size: int) -> tuple[int, int]:
        """The window and the offset in it for ``size`` tokens, at most ``length``."""
        level, full = self.level, self.length
        if size == full:
            self.windows += 1
            return self.windows - 1, 0
        # growth of the sum of squares if a window at fill f grows to f + size
        growth = 2 * (level[size:] - level[:full + 1 - size]) + 2
        growth[0] = 2 * level[size] + 1  # a new window
        growth[-1] = 1 - 2 * level[full - size]  # a window that is full then
        growth[1:][level[1:full + 1 - size] == 0] = np.iinfo(np.int64).max
        fill = int(growth.argmin())
        if fill:
            window = self.open[fill].pop()
            level[fill] -= 1
        else:
            window = self.windows
            self.windows += 1
        if fill + size < full:
            self.open.setdefault(fill + size, []).append(window)
            level[fill + size] += 1
        return window, fill


def pack(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 1,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut and place all documents into sequences of at most ``length`` tokens.

    A document is its text's tokens and then ``end_id``; a null or empty text
    is ``end_id`` alone.  Each row is a piece: ``doc_id``, ``start`` (tokens of
    its document before it), ``tokens`` (little-endian 32-bit ids), ``length``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Documents
    longer than a window give whole windows first.  A sequence is full, or as
    long as a power of two, so none needs padding.

    Each task packs its own part of the table and holds one window's worth of
    tokens for each fill level at most; a task that is run again on the same
    part gives the same sequences.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[doc_id].dataType
    schema = T.StructType([T.StructField(doc_id, kind)] + T._parse_datatype_string(
        "start long, tokens binary, length long, doc_tokens long, sequence_id long, offset long").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        bpe, bins = encoder(ranks_file), SumOfSquares(length)
        waiting: dict[int, list[tuple]] = {}  # pieces in windows that are not full

        def record(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [()] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        arrow = None
        for part in slices(batches, text):
            if arrow is None:
                arrow = pa.schema([pa.field(doc_id, part[doc_id].type)] + [
                    pa.field(n, pa.binary() if n == "tokens" else pa.int64()) for n in schema.names[1:]])
            done: list[tuple] = []
            for name, words in zip(part[doc_id].to_pylist(), part[text].to_pylist()):
                ids = np.array(bpe.encode_ordinary(words or "") + [end_id], "<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    window, offset = bins.place(len(piece))
                    row = (name, start, piece.tobytes(), len(piece), len(ids), first + window, offset)
                    if offset + len(piece) == length:
                        done += [*waiting.pop(window, ()), row]
                    else:
                        waiting.setdefault(window, []).append(row)
            yield record(done)
        if waiting:
            yield record(list(_close(waiting, length, first + bins.windows)))

    return docs.select(doc_id, text).mapInArrow(run, schema)


def _close(waiting: dict[int, list[tuple]], length: int, next_id: int) -> Iterator[tuple]:
    """Join the pieces of unfilled windows into full ones; the rest becomes runs of a power of two."""
    rest = sum(row[3] for rows in waiting.values() for row in rows)
    room = size = 0
    for rows in waiting.values():
        for name, start, tokens, count, total, _, _ in rows:
            at = 0
            while at < count:
                if not room:
                    room = size = min(length, 1 << rest.bit_length() - 1)
                    rest -= size
                    next_id += 1
                take = min(room, count - at)
                yield name, start + at, tokens[4 * at:4 * (at + take)], take, total, next_id - 1, size - room
                at += take
                room -= take
