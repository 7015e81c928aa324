"""Find test items of a benchmark inside documents of any length.

MinHash compares sets of like size, but an item is short and a document may be
long.  So the items are partitioned by size, and each partition is compared
with windows of the documents of its own size: the min-hash components of all
windows are the candidates' keys.  A document's components are checked against
a bit table of the items' components, which has the same size however many
items there are; what passes is joined with the items and verified by the exact
share of the item's word shingles that stand in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.llm.text import LOWER, add_columns, shingles, slices, text_bytes, window_minima, word_hashes, words
from devpulse.session import ship_package

TABLE_BITS = 23


def _shingled(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Word starts, ends and counts, shingle hashes and counts of lower-cased texts."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    return starts, ends, first, *shingles(word_hashes(data, starts, ends), first, size)


def _width(count: np.ndarray) -> np.ndarray:
    """Window size for items of so many shingles: a quarter to a half of them, at least 1; 0 for none."""
    power = 1 << np.floor(np.log2(np.maximum(count, 1))).astype(np.int64)
    return np.where(count > 0, np.maximum(power // 2, 1), 0)


def item_keys(items: DataFrame, shingle_words: int = 5, hashes: int = 8, text: str = "text") -> DataFrame:
    """``items`` with the window ``width`` of their size and the ``keys`` of their windows."""
    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        _, _, _, h, first = _shingled(data, offsets, shingle_words)
        widths = _width(np.diff(first))
        keys = [np.concatenate([window_minima(h[a:b], np.array([0, b - a]), w, w * hashes + f)[1]
                                for f in range(hashes)]).view(np.int64) if w else []
                for a, b, w in zip(first, first[1:], widths.tolist())]
        return [widths.astype(np.int32), pa.array(keys, pa.list_(pa.int64()))]

    return add_columns(items, compute, "width int, keys array<long>", text)


def find_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle_words: int = 5, hashes: int = 8,
               doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Items of which at least ``containment`` stands in a document.

    Returns ``doc_id``, ``item_id``, ``containment`` (share of the item's
    distinct shingles found) and the ``passage``, one row for each pair.  Items
    of fewer than ``shingle_words`` words have no shingle and match nothing;
    null texts count as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keyed = item_keys(items.select(item_id, text), shingle_words, hashes, text).filter("width > 0").select(
        item_id, F.col(text).alias("item_text"), "width", F.explode("keys").alias("key")).checkpoint()
    widths = sorted(row[0] for row in keyed.select("width").distinct().collect())  # powers of two
    bit = F.col("key").bitwiseAND((1 << TABLE_BITS) - 1)
    filled = keyed.groupBy(F.floor(bit / 64).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).collect()  # at most 2**17 rows
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[[row[0] for row in filled]] = [row[1] for row in filled]
    shared = spark.sparkContext.broadcast(table)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value.view(np.uint8), bitorder="little").astype(bool)
        for part in slices(batches, text):
            data, offsets = text_bytes(part[text])
            starts, ends, first, h, found = _shingled(data, offsets, shingle_words)
            rows, keys, texts = [], [], []
            for width in widths:
                hits = [window_minima(h, found, width, width * hashes + f) for f in range(hashes)]
                at, key = (np.concatenate(x) for x in zip(*hits))
                hit = known[key & np.uint64((1 << TABLE_BITS) - 1)]
                order = np.argsort(at[hit], kind="stable")
                at, key = at[hit][order], key[hit][order]
                doc = np.searchsorted(found, at, side="right") - 1
                word = at - found[doc] + first[doc]
                reach = 5 * width + shingle_words  # an item has fewer than 4 * width shingles
                new = np.flatnonzero(np.diff(doc, prepend=-1).astype(bool) | (np.diff(word, prepend=0) > reach))
                for a, b in zip(new, [*new[1:], len(at)]):
                    begin = starts[max(first[doc[a]], word[a] - reach)]
                    end = ends[min(first[doc[a] + 1], word[b - 1] + reach + shingle_words) - 1]
                    rows.append(doc[a])
                    keys.append(np.unique(key[a:b]).view(np.int64))
                    texts.append(data[begin:end].tobytes().decode())
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [part[doc_id].take(pa.array(rows)), part["_whole"].take(pa.array(rows)),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(texts)], names=[doc_id, "_whole", "keys", "passage"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, count = [], []
            for item, passage in zip(batch["item_text"].to_pylist(), batch["passage"].to_pylist()):
                wanted, there = _shingle_set(item, shingle_words), _shingle_set(passage, shingle_words)
                hits.append([i for i, shingle in enumerate(sorted(wanted)) if shingle in there])
                count.append(len(wanted))
            columns = [batch[doc_id], batch["_whole"], batch[item_id], pa.array(hits, pa.list_(pa.int32())),
                       pa.array(count, pa.int32()), batch["passage"]]
            yield pa.RecordBatch.from_arrays(columns, names=[doc_id, "_whole", item_id, "hits", "count", "passage"])

    name, item = docs.schema[doc_id], items.schema[item_id]
    # different texts may share an id, of documents as of items
    found = docs.select(doc_id, text, F.xxhash64(text).alias("_whole")).mapInArrow(passages, T.StructType(
        [name] + T._parse_datatype_string("_whole long, keys array<long>, passage string").fields))
    pairs = (found.select(doc_id, "_whole", "passage", F.explode("keys").alias("key")).join(keyed, "key")
             .select(doc_id, F.xxhash64("_whole", "item_text").alias("_whole"), item_id, "passage", "item_text").distinct())
    checked = pairs.mapInArrow(verify, T.StructType(
        [name, *T._parse_datatype_string("_whole long").fields, item]
        + T._parse_datatype_string("hits array<int>, count int, passage string").fields))
    # an item may stand in a document in parts far from one another
    whole = checked.groupBy(doc_id, "_whole", item_id).agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("hits")))) / F.max("count")).alias("containment"),
        F.max(F.struct(F.size("hits"), "passage"))["passage"].alias("passage"))
    return (whole.filter(F.col("containment") >= containment).groupBy(doc_id, item_id)
            .agg(F.max(F.struct("containment", "passage")).alias("best")).select(doc_id, item_id, "best.*"))


def _shingle_set(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    found = (text or "").encode().lower().split()
    return set(zip(*(found[i:] for i in range(size))))


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold an item.  Texts decide, not ids, so an id may be null."""
    keyed = docs.withColumn("_text_key", F.xxhash64(text))
    found = find_items(keyed, items, doc_id="_text_key", text=text, **options)
    return keyed.join(found.select("_text_key").distinct(), "_text_key", "left_anti").select(*docs.columns)
