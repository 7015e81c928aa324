"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint.  Fingerprints that differ in at most
``max_bits`` bits are found through deletion variants: the fingerprint is cut
into so few segments that one of them differs by at most one bit, every
segment is indexed once for each of its bits with that bit left out, and an
equality join on these variants yields the pairs, which are then compared in
full.  Only distinct fingerprints are joined, so copies cost nothing there.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.text import LOWER, add_columns
from devpulse.operators.components import connected_components

BITS = 64


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``fingerprint`` (a signed long).

    A bit is set when more than half of the text's word shingles have it set
    in their XXH64.  A text of fewer words is one shingle; a text without
    words, or null, has fingerprint 0.
    """
    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        lowered = LOWER[data].tobytes()
        found = np.zeros(len(offsets) - 1, np.uint64)
        for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            words = lowered[start:end].split()
            if not words:
                continue
            runs = map(b" ".join, zip(*(words[j:] for j in range(shingle_words))))
            if len(words) < shingle_words:
                runs = [b" ".join(words)]
            hashes = np.array([xxhash.xxh64_intdigest(run, seed) for run in runs], "<u8")
            set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            found[i] = np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0]
        return [found.view(np.int64)]

    return add_columns(docs, compute, "fingerprint long", text, drop=(text,))


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of the distinct longs in ``fingerprint`` that differ in 1 to ``max_bits`` bits."""
    segments = (max_bits + 2) // 2  # fewest for which max_bits // segments is at most 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]

    def signed(x: int) -> Column:
        return F.lit(x - (1 << 64) if x >= 1 << 63 else x).cast("long")

    variants = [F.struct(F.lit(bit).alias("bit"), (F.col("fingerprint").bitwiseAND(signed(mask & ~(1 << bit)))).alias("rest"))
                for mask, lo, hi in zip(masks, edges, edges[1:]) for bit in range(lo, hi)]
    index = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.explode(F.array(*variants)).alias("v"))
             .select("fingerprint", "v.bit", "v.rest"))
    # without the hint, Spark takes the index to be as small as the fingerprints and may send all of it through the driver
    a, b = index.alias("a"), index.alias("b").hint("merge")
    differ = F.expr("a.fingerprint ^ b.fingerprint")
    bit = F.col("a.bit")
    # a pair meets under several variants; it counts in the first segment that differs by at most
    # one bit, and there once: under the bit that differs, or under the segment's first if none does
    once = F.coalesce(*[F.when(F.bit_count(differ.bitwiseAND(signed(mask))) == 0, bit == lo)
                        .when(F.bit_count(differ.bitwiseAND(signed(mask))) == 1, (bit >= lo) & (bit < hi))
                        for mask, lo, hi in zip(masks, edges, edges[1:])])
    return a.join(b, (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (F.bit_count(differ) <= max_bits) & once).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the documents that are linked by close fingerprints, directly or through others.

    Returns the rows' ``doc_id``, ``fingerprint`` and ``component_id``, the
    least id in the row's group.  Rows repeated in ``docs`` are repeated
    here.  Rows without an id are grouped too, but name no group: a group
    without any id has a null ``component_id``.
    """
    rows = fingerprints(docs.select(doc_id, text), shingle_words, text=text).checkpoint()
    labels = connected_components(links(rows, max_bits))
    least = rows.groupBy("fingerprint").agg(F.min(doc_id).alias("_least"))
    labelled = (least.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    groups = labelled.groupBy("component").agg(F.min("_least").alias("component_id"))
    named = labelled.join(groups, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(doc_id, "fingerprint", "component_id")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group, the one with the least id.

    Rows repeated under that id are reduced to one.  Rows without an id can't
    be named as copies and stay.
    """
    groups = near_duplicates(docs, doc_id=doc_id, **options)
    kept = groups.filter(F.col(doc_id) == F.col("component_id")).select(doc_id).distinct()
    return (docs.join(kept, doc_id, "left_semi").dropDuplicates([doc_id])
            .unionByName(docs.filter(F.col(doc_id).isNull())).select(*docs.columns))
