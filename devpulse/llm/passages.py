"""Passages that repeat across documents, exactly or nearly.

Under one hash function, the least shingle of a stretch of text is its
min-hash.  A Cartesian tree over the shingles' hashes gives, for each shingle,
its *compact window*: the widest stretch in which it is the least.  Where the
windows of two hash functions overlap far enough, their min-hashes together are
the signature of the overlap.  A few such signatures stand for all long
stretches of a text, so they can be joined across a whole corpus; a stretch
that two documents share under any of them is then verified on the texts.

Each signature links to the least document id that has it, never to all others,
so a passage shared by very many documents gives one link for each of them.  The
sources of the most common signatures are few enough to be looked up where the
texts are read, and only the rest is joined.  If
that document proves to be only partly alike, what no verified passage covers
is searched again, in rounds: the signatures of each round are new and need one
more hash to agree, so that partly alike texts part and alike ones meet.  Exact
copies meet at once: some whole runs of words are signatures too, one at least
in any passage a little longer than the least.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from devpulse.llm.text import LOWER, mix, shingles, slices, text_bytes, window_minima, word_hashes, words
from devpulse.session import ship_package, work_dir

SHINGLE = 5
SIGNATURES = 3  # of each stretch, by hashes of their own
ROUNDS = 4
EVERY = 16
# A stretch in one number: first and last shingle of its text.
PLACE = 31
# The table of shared signatures: bits of its greatest size, and of each page.
MOST_BITS = 30
PAGE = 15
# Signatures whose sources are looked up without a join: at most this many, of 16 bytes each.
COMMON = 1 << 19


def compact_windows(at: np.ndarray, value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last shingle of the stretch in which each local minimum is the least.

    ``at`` and ``value`` are the minima of :func:`window_minima`.  One pass with
    a stack builds the Cartesian tree of each text: a node's window lies
    between its nearest smaller neighbours.
    """
    text = np.searchsorted(first, at, side="right") - 1
    left, right = first[text].tolist(), (first[text + 1] - 1).tolist()
    stack: list[tuple[int, int, int]] = []
    current = -1
    for i, (place, v, t) in enumerate(zip(at.tolist(), value.tolist(), text.tolist())):
        if t != current:
            stack, current = [], t
        while stack and stack[-1][0] > v:
            right[stack.pop()[1]] = place - 1
        if stack:
            left[i] = stack[-1][2] + 1
        stack.append((v, i, place))
    return np.array(left, np.int64), np.array(right, np.int64)


def _prepare(column: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = text_bytes(column)
    lowered = LOWER[data]
    starts, ends, first = words(lowered, offsets)
    return offsets, starts, ends, first, *shingles(word_hashes(lowered, starts, ends), first, SHINGLE)


def signatures(h: np.ndarray, first: np.ndarray, width: int, turn: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all stretches of ``width`` shingles, with the first and last shingle each key stands for.

    Each ``turn`` has its own hash functions and puts ``turn + 2`` of them in a
    key.  In the first, one of every ``EVERY`` stretches, chosen by its words,
    is a key as a whole.
    """
    found = []
    for s in range(SIGNATURES):
        trees = []
        for f in range(turn + 2):
            at, value = window_minima(h, first, width, (turn << 8) + s * (turn + 2) + f)
            begin, end = compact_windows(at, value, first)
            trees.append((np.maximum(begin, at - width + 1), value, end))  # from where on it is the least
        change = np.unique(np.concatenate([start for start, *_ in trees]))
        key, last = np.zeros(len(change), np.uint64), np.append(change, len(h))[1:] + width - 2
        for start, value, end in trees:
            i = np.searchsorted(start, change, side="right") - 1
            key, last = mix(key) + value[i], np.minimum(last, end[i])
        found.append((key, change, last))
    if turn:
        return tuple(np.concatenate(x) for x in zip(*found))
    count = np.maximum(np.diff(first) - width + 1, 0)
    before = np.append(0, np.cumsum(count))
    whole = np.arange(before[-1]) + np.repeat(first[:-1] - before[:-1], count)
    at, key = window_minima(_runs(h, width)[whole], before, EVERY, 2 * SIGNATURES)
    found.append((key, whole[at], whole[at] + width - 1))
    return tuple(np.concatenate(x) for x in zip(*found))


def signature_table(docs: DataFrame, width: int) -> DataFrame:
    """The ``key`` of every signature, the ``id`` of its text, and its ``stretch``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            key, text, stretch = _placed(part["text"], width)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), part["id"].take(pa.array(text)), pa.array(stretch)],
                                             names=["key", "id", "stretch"])

    return docs.mapInArrow(run, "key long, id long, stretch long")


def shared_signatures(docs: DataFrame, width: int, known: Broadcast, common: Broadcast) -> DataFrame:
    """The signatures that may be in ``known``, a table of :func:`key_bits`.

    Those in ``common``, the result of :func:`common_sources`, come without a
    ``key`` but with their ``source_id``, one row for each area of a text that
    they cover together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, (keys, sources) = known.value, common.value
        for part in slices(batches):
            key, text, stretch = _placed(part["text"], width)
            at = key & np.uint64(8 * len(table) - 1)
            hit = (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            key, text, stretch = key[hit].view(np.int64), text[hit], stretch[hit]
            place = np.searchsorted(keys[:-1], key)
            looked_up = (keys[place] == key) & (place < len(keys) - 1)
            yield _signature_rows(part["id"], text[~looked_up], stretch[~looked_up], key=key[~looked_up])
            text, stretch, source = text[looked_up], stretch[looked_up], sources[place[looked_up]]
            later = part["id"].to_numpy()[text] > source
            yield _signature_rows(part["id"], *_areas(text[later], stretch[later], source[later]))

    return docs.mapInArrow(run, "key long, id long, stretch long, source_id long")


def _placed(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all signatures, the number of the text each is in, and its stretch there."""
    *_, h, first = _prepare(texts)
    key, begin, end = signatures(h, first, width)
    text = np.searchsorted(first, begin, side="right") - 1
    return key, text, (begin - first[text] << PLACE) + end - first[text]


def _areas(text: np.ndarray, stretch: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The areas that the stretches with the same text and source cover together."""
    order = np.lexsort((stretch, source, text))
    text, stretch, source = text[order], stretch[order], source[order]
    other = (np.diff(text) != 0) | (np.diff(source) != 0)
    before = np.append(0, np.cumsum(other)) << PLACE  # moves each pair of text and source behind the one before
    begin, reach = (stretch >> PLACE) + before, np.maximum.accumulate((stretch & (1 << PLACE) - 1) + before)
    new = np.flatnonzero(other | (begin[1:] > reach[:-1])) + 1
    if not len(text):
        return text, stretch, source
    head, tail = np.append(0, new), np.append(new - 1, -1)
    return text[head], (begin[head] - before[head] << PLACE) + reach[tail] - before[tail], source[head]


def _signature_rows(ids: pa.Array, text: np.ndarray, stretch: np.ndarray, source: np.ndarray | None = None,
                    key: np.ndarray | None = None) -> pa.RecordBatch:
    column = lambda values: pa.nulls(len(text), pa.int64()) if values is None else pa.array(values)
    return pa.RecordBatch.from_arrays([column(key), ids.take(pa.array(text)), column(stretch), column(source)],
                                      names=["key", "id", "stretch", "source_id"])


def common_sources(sources: DataFrame) -> Broadcast:
    """Keys in ascending order and their sources, for the keys that most texts have: fewer than ``COMMON``."""
    total = sources.agg(F.sum("texts")).first()[0] or 0
    rows = sources.filter(F.col("texts") > 8 + total // COMMON).select("key", "source_id").toArrow().sort_by("key")
    # a last key that stands for none keeps every search within the table
    return sources.sparkSession.sparkContext.broadcast(tuple(np.append(rows[c].to_numpy(), 0) for c in ("key", "source_id")))


def key_bits(keys: DataFrame) -> Broadcast:
    """A bit for each ``key``, by its lowest bits: at least 16 for each key, and 128 MB in all at most."""
    size = min(MOST_BITS, max(PAGE, (16 * keys.count()).bit_length()))
    at = F.col("key").bitwiseAND((1 << size) - 1)
    pages = (keys.select(F.shiftright(at, PAGE).alias("page"), at.bitwiseAND((1 << PAGE) - 1).alias("bit")).repartition("page")
             .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    table = np.zeros((1 << size - PAGE, 1 << PAGE - 3), np.uint8)
    for page in pages:
        table[page["page"]] = np.frombuffer(page["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table.ravel())


def uncovered(spans: list[tuple[int, int]], passages: list[tuple], width: int) -> list[tuple[int, int]]:
    """What the passages leave of the spans, in parts of ``width`` shingles or more."""
    left = []
    for begin, end in spans:
        for p, q, *_ in sorted(passages):
            if q >= begin and p <= end:
                left.append((begin, p - 1))
                begin = q + 1
        left.append((begin, end))
    return [(p, q) for p, q in left if q - p + 1 >= width]


def joined(stretches: np.ndarray) -> list[int]:
    """First and last shingle, in turn, of the areas that the stretches cover together."""
    stretches = np.sort(stretches)
    begin, reach = stretches >> PLACE, np.maximum.accumulate(stretches & (1 << PLACE) - 1)
    new = np.flatnonzero(begin[1:] > reach[:-1]) + 1
    return np.column_stack((begin[np.append(0, new)], reach[np.append(new - 1, -1)])).ravel().tolist()


def dense_parts(at: np.ndarray, share: float, width: int) -> list[tuple[int, int]]:
    """Parts of the ascending places ``at``, the longest first, that hold ``share`` of all places they span.

    A part spans ``width`` places at least; each is given as a slice of ``at``.
    """
    found, pending = [], [(0, len(at))]
    while pending:
        low, high = pending.pop()
        if high - low < share * width:
            continue
        part = at[low:high]
        surplus = np.arange(len(part)) - share * part
        best = np.maximum.accumulate(surplus[::-1])  # from each place to the end
        last = len(part) - 1 - np.searchsorted(best, surplus - (1 - share) - 1e-6)
        i = int(np.argmax(part[last] - part))
        j = int(last[i])
        if part[j] - part[i] + 1 >= width:
            found.append((low + i, low + j + 1))
            pending += [(low, low + i), (low + j + 1, high)]
    return found


def shared_passages(a: np.ndarray, b: np.ndarray, stretches: list[tuple[int, int]], width: int,
                    similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Verified passages: first and last shingle in ``a`` and in ``b``, and their Jaccard similarity.

    Shingles of ``a`` that ``b`` has too are chained across gaps that two
    changed words can make; a chain that is not similar enough as a whole
    gives its longest parts that are, with fewer and fewer changes, down to
    gapless ones.  Texts that repeat themselves have no single chain, so
    whatever is left is searched for exact copies.
    """
    order = np.argsort(b, kind="stable")
    found = []
    runs = None
    for begin, end in stretches:
        part = a[begin:end + 1]
        place = np.minimum(np.searchsorted(b, part, sorter=order), len(b) - 1)
        hit = np.flatnonzero(b[order[place]] == part)
        source = order[place[hit]]
        cuts = np.flatnonzero(np.diff(hit) > 2 * SHINGLE) + 1
        pending = [(m, t, 0.0) for m, t in zip(np.split(hit, cuts), np.split(source, cuts))]
        while pending:
            m, t, share = pending.pop()
            if not len(m) or m[-1] - m[0] + 1 < width:
                continue
            shift = int(np.sort(t - m)[len(m) // 2])
            near = t[np.abs(t - m - shift) <= 2 * SHINGLE + len(m) // 5]
            x, y = part[m[0]:m[-1] + 1], b[near.min():near.max() + 1]
            common = len(np.intersect1d(x, y))
            alike = common / (len(np.unique(x)) + len(np.unique(y)) - common)
            if alike >= similarity:
                found.append((begin + int(m[0]), begin + int(m[-1]), int(near.min()), int(near.max()), alike))
            elif share < 1:
                share = (1 + share) / 2 if share else 2 * similarity / (1 + similarity)
                share = share if share < 0.98 else 1.0
                pending += [(m[i:j], t[i:j], share) for i, j in dense_parts(m, share, width)]
        rest = np.ones(len(a), bool)
        for p, q, *_ in found:
            rest[p:q + 1] = False
        if rest[begin + hit].sum() >= width // 2:
            runs = _runs(b, width) if runs is None else runs
            found += [x for x in _copies(a, b, begin, end, width, runs) if rest[x[0]:x[1] + 1].any()]
    return found


def _runs(h: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive shingles, by doubling."""
    span = 1
    while 2 * span <= width:
        h = mix(h[:-span] * np.uint64(3) + h[span:]) if len(h) > span else h[:0]
        span *= 2
    rest = width - span
    return mix(h[:len(h) - rest] * np.uint64(3) + h[rest:]) if rest < len(h) else h[:0]


def _copies(a: np.ndarray, b: np.ndarray, begin: int, end: int, width: int, runs: np.ndarray
            ) -> Iterator[tuple[int, int, int, int, float]]:
    """Stretches of ``a`` that stand in ``b`` word for word; each is followed as far as it goes."""
    own = _runs(a[begin:end + 1], width)
    known, where = np.unique(runs, return_index=True)
    if not len(own) or not len(known):
        return
    place = np.minimum(np.searchsorted(known, own), len(known) - 1)
    starts = np.flatnonzero(known[place] == own)
    i = 0
    while i < len(starts):
        p, r = begin + int(starts[i]), int(where[place[starts[i]]])
        n = min(end + 1 - p, len(b) - r)
        other = np.flatnonzero(a[p:p + n] != b[r:r + n])
        n = int(other[0]) if len(other) else n
        yield p, p + n - 1, r, r + n - 1, 1.0
        i = int(np.searchsorted(starts, starts[i] + max(n - width, 0), side="right"))


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of ``min_words`` words or more that a document with a smaller id has too.

    Returns ``doc_id``, ``begin`` and ``end`` (bytes of the UTF-8 text),
    ``words``, ``source_id`` (the earlier document), ``source_begin``,
    ``source_end`` and ``similarity`` (Jaccard, of word shingles).  Documents
    without an id or with a null text take no part; repeats within one
    document are not looked for, nor between rows that share an id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    width = min_words - SHINGLE + 1
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).dropna()
    table = signature_table(texts, width)  # read twice: cheaper than to keep it
    passages = []
    for turn in range(1, ROUNDS + 1):
        folder = work_dir(spark, "passages")
        sources = _sources(table)
        links = None
        if turn == 1:  # most signatures have no partner: they need not be shuffled again
            shared = work_dir(spark, "passage-signatures")
            shared_signatures(texts, width, key_bits(sources), common_sources(sources)).write.parquet(shared)
            table = spark.read.parquet(shared)
            links = table.filter("key is null").select("id", "source_id", "stretch")
            table = table.filter("key is not null").drop("source_id")
        _verified(_pairs(table, sources, links), texts, width, similarity, turn).write.parquet(folder)
        result = spark.read.parquet(folder)
        passages.append(result.filter("key is null").drop("key", "stretch"))
        table = result.filter("key is not null").select("key", "id", "stretch")
        if table.isEmpty():
            break
    return reduce(DataFrame.unionByName, passages).distinct().withColumnRenamed("id", doc_id)


def _sources(table: DataFrame) -> DataFrame:
    """The signatures of several documents, with the least id of these as ``source_id``, and how many ``texts`` have them."""
    sources = (table.groupBy("key").agg(F.min("id").alias("source_id"), F.max("id").alias("_last"), F.count("id").alias("texts"))
               .filter("source_id < _last").drop("_last"))
    # as a table of its own, it leaves the join free to split the signatures of a very common passage
    folder = work_dir(table.sparkSession, "passage-sources")
    sources.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _pairs(table: DataFrame, sources: DataFrame, links: DataFrame | None) -> DataFrame:
    """Documents and the least ``source_id`` that shares a signature, with the ``spans`` of the shared ones.

    ``links`` has the signatures whose sources are known already.
    """
    found = table.join(sources, "key").filter("id > source_id").select("id", "source_id", "stretch")
    found = found.unionByName(links) if links else found
    pairs = found.groupBy("id", "source_id").agg(F.collect_list("stretch").alias("stretches"))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [joined(s.values.to_numpy()) for s in batch["stretches"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["source_id"], pa.array(spans, pa.list_(pa.int32()))],
                                             names=["id", "source_id", "spans"])

    return pairs.mapInArrow(likely, "id long, source_id long, spans array<int>").checkpoint()


def _verified(pairs: DataFrame, texts: DataFrame, width: int, similarity: float, turn: int) -> DataFrame:
    """The passages that stand in both texts of a pair, and ``key`` and ``stretch`` of new signatures for the rest."""
    # both joins read the same shuffle of the texts; without the hint, Spark takes well compressed texts
    # to be as small as their files and may send all of them through the driver
    texts = texts.hint("merge")
    both = (pairs.withColumnsRenamed({"id": "_id", "source_id": "id"}).join(texts, "id")
            .withColumnsRenamed({"id": "source_id", "text": "source_text", "_id": "id"}).join(texts, "id"))
    fields = ("id long, begin long, end long, words long, source_id long, source_begin long, source_end long, "
              "similarity double, key long, stretch long")
    schema = to_arrow_schema(T._parse_datatype_string(fields))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(slices(batches), "source_text"):
            _, starts, ends, first, h, found = _prepare(part["text"])
            offsets = text_bytes(part["text"])[1]
            s_offsets, s_starts, s_ends, s_first, s_h, s_found = _prepare(part["source_text"])
            rows, left = [], []
            for i, (name, source, spans) in enumerate(zip(*(part[c].to_pylist() for c in ("id", "source_id", "spans")))):
                a, b = h[found[i]:found[i + 1]], s_h[s_found[i]:s_found[i + 1]]
                if not len(a) or not len(b):  # another text under the same id
                    continue
                spans = np.minimum(np.array(spans).reshape(-1, 2), len(a) - 1)
                # a passage may go on where no signature is shared
                wide = joined((np.maximum(spans[:, 0] - width, 0) << PLACE) + np.minimum(spans[:, 1] + width, len(a) - 1))
                passages = shared_passages(a, b, list(zip(wide[::2], wide[1::2])), width, similarity)
                for p, q, r, s, alike in passages:
                    rows.append((name, int(starts[first[i] + p] - offsets[i]), int(ends[first[i] + q + SHINGLE - 1] - offsets[i]),
                                 q - p + SHINGLE, source, int(s_starts[s_first[i] + r] - s_offsets[i]),
                                 int(s_ends[s_first[i] + s + SHINGLE - 1] - s_offsets[i]), alike, None, None))
                left += [(name, p, found[i] + p, found[i] + q + 1) for p, q in uncovered(spans.tolist(), passages, width)]
            if left and turn < ROUNDS:
                bounds = np.cumsum([0, *(q - p for *_, p, q in left)])
                key, begin, end = signatures(np.concatenate([h[p:q] for *_, p, q in left]), bounds, width, turn)
                area = np.searchsorted(bounds, begin, side="right") - 1
                shift = np.array([p for _, p, *_ in left])[area] - bounds[area]
                names = np.array([name for name, *_ in left])[area]
                rows += [(name, *[None] * 7, k, s) for name, k, s in zip(
                    names.tolist(), key.view(np.int64).tolist(), ((begin + shift << PLACE) + end + shift).tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * 10, schema)],
                                             names=schema.names)

    return both.mapInArrow(verify, fields)


def cut_passages(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the stretches ``begin`` to ``end`` of ``found`` taken out of the texts; no row goes."""
    cuts = found.groupBy(F.col(doc_id).alias("_id")).agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("_cuts"))
    joined = docs.join(cuts.hint("merge"), F.col(doc_id) == F.col("_id"), "left").drop("_id")
    names = docs.columns

    def cut(whole: str, spans: list[dict]) -> str:
        data, kept, at = whole.encode(), [], 0
        for span in spans:
            kept.append(data[at:max(at, span["begin"])])
            at = max(at, span["end"])
        return b"".join([*kept, data[at:]]).decode(errors="ignore")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            at = np.flatnonzero(batch["_cuts"].is_valid())
            some = batch.take(pa.array(at))
            changed = [None if t is None else cut(t, c) for t, c in zip(some[text].to_pylist(), some["_cuts"].to_pylist())]
            texts = pc.replace_with_mask(batch[text], batch["_cuts"].is_valid(), pa.array(changed, batch[text].type))
            yield pa.RecordBatch.from_arrays([texts if n == text else batch[n] for n in names], names=names)

    ship_package(docs.sparkSession)
    return joined.mapInArrow(run, docs.schema)
