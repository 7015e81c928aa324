"""A Merkle tree over a table of documents, with a proof for each.

Every document is a leaf, the digest of its fields.  The leaves of a language
form a tree in the order of their ids, and the languages' roots form one above
it, so a single digest stands for the whole table, and a short proof shows that
a document belongs to it unchanged.

Leaves are not sorted.  The ids of a language are kept as bitmaps of 32,768 ids
each, with the number of ids before each 64-bit word; counting bits gives a
document's place.  Places fall into slot arrays of 1,024 nodes, which are reduced
ten levels at a time, first upwards to the root and then downwards for the proofs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.prefix_sums import stored, with_sums_before
from devpulse.session import ship_package

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ID_BITS = 15
LEVELS = 10
SLOTS = 1 << LEVELS
STEP = 33  # bytes of a proof for each level: the side of the sibling, and its digest
LEFT, RIGHT, ALONE = b"L"[0], b"R"[0], b"-"[0]


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 over all fields, each as its length in bytes, a colon and its text; null is a hyphen."""
    parts = []
    for name in fields:
        text = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def parent(*nodes: bytes) -> bytes:
    return sha256("".join(n.hex() for n in nodes).encode()).digest()


def one_digest_per_id(leaves: DataFrame) -> DataFrame:
    """The ``digest`` of each language and id; where rows differ, one that none of them has.

    Takes the greatest value of each quarter of the digests, as whole numbers,
    which need no sorting and are combined before they are shuffled.
    """
    quarters = [F.conv(F.substring("leaf", 16 * i + 1, 16), 16, -10).cast("long") for i in range(4)]
    greatest = leaves.groupBy("lang", "doc_id").agg(*[F.max(q).alias(f"_{i}") for i, q in enumerate(quarters)])
    return greatest.select("lang", "doc_id", F.unhex(F.concat(*[F.lpad(F.hex(f"_{i}"), 16, "0") for i in range(4)])).alias("digest"))


def _map(rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, at_once: int = 64) -> DataFrame:
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), at_once):
                yield function(batch.slice(at, at_once))

    return rows.mapInArrow(run, schema)


def id_bitmaps(leaves: DataFrame) -> DataFrame:
    """Bitmaps of the ids of each language: ``words``, the number of ids before each word, and ``n`` in all."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = [np.frombuffer(b.as_py(), "<i8") for b in batch["bits"]]
        sums = [np.cumsum(np.bitwise_count(b.view("<u8")), dtype=np.int32) for b in bits]
        return pa.RecordBatch.from_arrays(
            [batch["lang"], batch["bucket"], pa.array(bits, pa.list_(pa.int64())),
             pa.array([np.append(np.int32(0), s[:-1]) for s in sums], pa.list_(pa.int32())), pa.array([int(s[-1]) for s in sums], pa.int32())],
            names=["lang", "bucket", "words", "earlier", "n"])

    place = F.coalesce(F.col("doc_id").bitwiseAND((1 << ID_BITS) - 1), F.lit(0))
    maps = leaves.groupBy("lang", F.shiftright("doc_id", ID_BITS).alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    return _map(maps, count, "lang string, bucket long, words array<long>, earlier array<int>, n int")


def placed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with the number of their tree and their place in it, and the trees: ``lang``, ``tree``, ``size``."""
    maps = stored(with_sums_before(stored(id_bitmaps(leaves), "id-bitmaps"), [F.col("lang"), F.col("bucket")], before=F.col("n")), "id-ranks")
    languages = stored(maps.groupBy("lang").agg(F.min("before").alias("start"), F.sum("n").alias("size")), "languages")
    trees = stored(with_sums_before(languages, [F.col("lang")], tree=F.lit(1)), "trees")
    maps = maps.withColumnsRenamed({"lang": "_lang", "bucket": "_bucket"}).join(trees, F.col("_lang").eqNullSafe(F.col("lang"))).drop("lang")
    bit = F.coalesce(F.col("doc_id").bitwiseAND((1 << ID_BITS) - 1), F.lit(0)).cast("int")
    word = F.shiftright(bit, 6)
    below = F.get("words", word).bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit.bitwiseAND(63))))
    at = F.col("before") - F.col("start") + F.get("earlier", word) + F.bit_count(below)
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.shiftright("doc_id", ID_BITS).eqNullSafe(F.col("_bucket"))
    return leaves.join(maps, same).select("tree", "size", at.alias("at"), "doc_id", "digest"), trees


def _reduced(nodes: list[bytes], size: int) -> list[list[bytes]]:
    """All levels of one slot array in a tree of ``size`` nodes, from the nodes to what remains of them."""
    levels = [nodes]
    for _ in range(LEVELS if size > SLOTS else (size - 1).bit_length()):
        last = levels[-1]
        levels.append([parent(*last[i:i + 2]) for i in range(0, len(last), 2)])
    return levels


def _upwards(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Slot arrays with their ``top``, from the leaves up to one array for each tree; no tree exceeds ``most`` nodes."""
    def reduce(batch: pa.RecordBatch) -> pa.RecordBatch:
        tops = [_reduced([s["digest"] for s in slots], size)[-1][0]
                for slots, size in zip(batch["slots"].to_pylist(), batch["size"].to_pylist())]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.binary())], names=[*batch.schema.names, "top"])

    stages = []
    while True:
        slot = F.struct(F.col("at").bitwiseAND(SLOTS - 1).alias("slot"), "doc_id", "digest")
        arrays = (nodes.groupBy("tree", "size", F.shiftright("at", LEVELS).alias("block"))
                  .agg(F.sort_array(F.collect_list(slot)).alias("slots")))
        schema = "tree long, size long, block long, slots array<struct<slot:long,doc_id:long,digest:binary>>, top binary"
        stages.append(stored(_map(arrays, reduce, schema), "slot-arrays"))
        if most <= SLOTS:
            return stages
        most = -(-most // SLOTS)
        nodes = stages[-1].select("tree", F.ceil(F.col("size") / SLOTS).alias("size"), F.col("block").alias("at"),
                                  F.lit(None).cast("long").alias("doc_id"), F.col("top").alias("digest"))


def _downwards(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its ``proof``; ``above`` holds the part of it above each tree."""
    def siblings(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, proofs = [], []
        for tree, size, block, slots, rest in zip(*[batch[c].to_pylist() for c in ("tree", "size", "block", "slots", "proof")]):
            levels = _reduced([s["digest"] for s in slots], size)[:-1]
            proof = np.zeros((len(slots), len(levels), STEP), np.uint8)
            for k, nodes in enumerate(levels):
                own = np.arange(len(slots)) >> k
                other = own ^ 1
                paired = other < len(nodes)
                proof[:, k, 0] = np.where(paired, np.where(other < own, LEFT, RIGHT), ALONE)
                proof[paired, k, 1:] = np.frombuffer(b"".join(nodes), np.uint8).reshape(-1, 32)[other[paired]]
            rows += [(tree, block * SLOTS + s["slot"], s["doc_id"], s["digest"]) for s in slots]
            proofs += [p.tobytes() + rest for p in proof]
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary()), pa.array(proofs, pa.binary())],
            names=["tree", "at", "doc_id", "digest", "proof"])

    for arrays in reversed(stages):
        joined = arrays.join(above.select("tree", F.col("at").alias("block"), "proof"), ["tree", "block"])
        above = _map(joined.select("tree", "size", "block", "slots", "proof"), siblings,
                     "tree long, at long, doc_id long, digest binary, proof binary", at_once=1)
    return above


def manifest(docs: DataFrame) -> DataFrame:
    """One row for each language and id of ``docs``: ``lang``, ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``subroot`` is the root of the language's tree and ``root`` that of all.  A
    level pairs every two nodes that follow one another; a last one without a
    partner is digested alone.  ``proof`` has 33 bytes for each level from the
    leaf up: ``L``, ``R`` or ``-`` for a sibling on the left, on the right or
    none, and the sibling's digest.

    Null is a language and an id of its own, before all others.  Equal rows are
    one leaf.  Different rows with the same language and id contradict one
    another: they share a leaf that verifies none of them.  An empty table has an
    empty manifest.
    """
    leaves = stored(one_digest_per_id(docs.select("lang", "doc_id", leaf_digest().alias("leaf"))), "leaves")
    nodes, trees = placed(leaves)
    most, count = trees.agg(F.max("size"), F.count(F.lit(1))).first()
    below = _upwards(nodes, most or 0)
    tops = stored(below[-1].select(F.col("tree"), F.col("top").alias("digest")), "tree-roots")
    one = F.lit(0).cast("long")
    over = _upwards(tops.select(one.alias("tree"), F.lit(count).cast("long").alias("size"), F.col("tree").alias("at"),
                                F.lit(None).cast("long").alias("doc_id"), "digest"), count)
    root = over[-1].first()
    start = over[-1].select("tree", one.alias("at"), F.lit(b"").alias("proof"))
    language_proofs = _downwards(over, start).select(F.col("at").alias("tree"), one.alias("at"), "proof")
    proofs = _downwards(below, language_proofs)
    named = trees.select("tree", "lang").join(tops.withColumnRenamed("digest", "subroot"), "tree")
    text = lambda c: F.lower(F.hex(c))
    return proofs.join(named, "tree").select("lang", "doc_id", text(F.col("digest")).alias("leaf"), text(F.col("subroot")).alias("subroot"),
                                             F.lit(root["top"].hex() if root else None).alias("root"), "proof")


def _folded(leaf: str | None, proof: bytes | None) -> tuple[str | None, str | None]:
    """Digest of all siblings of a proof, and the root that a leaf has with them."""
    if leaf is None or proof is None:
        return None, None
    node, siblings = leaf, []
    for at in range(0, len(proof), STEP):
        other = proof[at + 1:at + STEP].hex() if proof[at] != ALONE else ""
        node = sha256((other + node if proof[at] == LEFT else node + other).encode()).hexdigest()
        siblings.append(other)
    return sha256("".join(siblings).encode()).hexdigest(), node


def verify(docs: DataFrame, proofs: DataFrame) -> DataFrame:
    """Check every row of ``docs`` against a manifest that was made before.

    Adds to the manifest's digests ``proof_sha256`` (of the proof's siblings in
    hexadecimal text), ``folded_root``, which the row as it is now leads to, and
    ``verified``: whether that is the manifest's root.  A row whose language and
    id the manifest lacks is not verified, and its digests are null.
    """
    now = docs.select(F.col("lang").alias("_lang"), F.col("doc_id").alias("_id"), leaf_digest().alias("_leaf"))
    same = F.col("_lang").eqNullSafe(F.col("lang")) & F.col("_id").eqNullSafe(F.col("doc_id"))
    joined = now.join(proofs, same, "left").select(F.col("_id").alias("doc_id"), F.col("_lang").alias("lang"), "_leaf", "leaf", "subroot", "root", "proof")

    def fold(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs = [_folded(leaf, proof) for leaf, proof in zip(batch["_leaf"].to_pylist(), batch["proof"].to_pylist())]
        kept = ["doc_id", "lang", "leaf", "subroot", "root"]
        return pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *[pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)]],
                                          names=[*kept, "proof_sha256", "folded_root"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    folded = _map(joined, fold, f"doc_id {id_type}, lang string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
