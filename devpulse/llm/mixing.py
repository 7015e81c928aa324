"""Mix sources of documents to target weights.

Each source gets a share of the mix by its weight, but never more than a few
times what it holds.  It is taken whole as often as its target allows; the rest
is a weighted random sample without replacement: every document draws an
exponential key, divided by its quality, and those with the least keys are
taken until the target is reached.  Good documents are thus more likely to be
repeated, and all are drawn in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.prefix_sums import stored, with_sums_before

LEAST_QUALITY = 1e-6


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """The target of each source, from its ``source_size``.

    Sources take the ``weights`` in turn, ordered by name with null last, and
    share the sum of all sizes by them.  No target exceeds ``max_epochs`` times
    its source's size; what is over goes to the other sources by their weights.
    """
    by_name = [F.asc_nulls_last("source")]
    numbered = with_sums_before(sizes, by_name, number=F.lit(1), start=F.col("source_size"))
    weight = F.get(F.array(*[F.lit(int(w)) for w in weights]), (F.col("number") % len(weights)).cast("int"))
    most = F.col("source_size") * max_epochs
    weighed = stored(numbered.withColumns({"weight": weight, "most": most, "full_at": most / weight}), "source-weights")
    # Raise the level that all sources have for each unit of weight: those with the least room are full first.
    ranked = stored(with_sums_before(weighed, [F.col("full_at"), *by_name], given=F.col("most"), gone=F.col("weight")), "source-room")
    words, shares = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    full = (F.lit(words or 0) - F.col("given")) >= F.col("full_at") * (F.lit(shares or 0) - F.col("gone"))
    judged = ranked.withColumn("full", full)
    given, shares = judged.agg(F.sum(F.when(F.col("full"), F.col("most"))), F.sum(F.when(~F.col("full"), F.col("weight")))).first()
    level = ((words or 0) - (given or 0)) / (shares or 1)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("weight") * F.lit(float(level)))
    return judged.select("source", "source_size", "start", target.alias("target"))


def mix(docs: DataFrame, size: Column, quality: Column, weights: Sequence[int] = (5, 2, 1), max_epochs: int = 3,
        seed: int = 0) -> DataFrame:
    """How much of every document of ``docs`` (``doc_id``, ``source``) a mix takes.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of its
    source) and ``taken``, in the units of ``size``, repeats counted.  The
    document at which a source reaches its target is taken in part, so a source
    gives its target rounded down.  ``weights`` are whole numbers above 0.

    A null size counts as 0, a null quality as 1, and a quality below a
    millionth as that.  Documents without a source form one of their own.
    The draw depends on ``doc_id`` and ``seed`` alone; rows with the same id and
    source stand next to one another in it, and each is counted.
    """
    whole = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11)
    draw = -F.log((whole + F.lit(0.5)) / F.lit(float(1 << 53)))
    words = stored(docs.select(
        "doc_id", "source", F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        (draw / F.greatest(F.coalesce(quality.cast("double"), F.lit(1.0)), F.lit(LEAST_QUALITY))).alias("key")), "document-sizes")
    targets = source_targets(stored(words.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes"), weights, max_epochs)
    targets = stored(targets, "source-targets").withColumnRenamed("source", "_source")
    copies = F.monotonically_increasing_id()
    order = [F.asc_nulls_last("source"), *map(F.col, ("key", "doc_id", "size", "_copy"))]
    drawn = with_sums_before(words.withColumn("_copy", copies), order, before=F.col("size"))
    joined = drawn.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor(F.col("target") - epochs * F.col("source_size")) - (F.col("before") - F.col("start"))
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
