"""Exact top-k inner-product search by Fagin's threshold algorithm.

Queries and candidates are dealt into blocks, and every pair of blocks is one
unit of work.  In a unit, the candidates are sorted once for each dimension.
A query reads these lists from the end that favours it, scores every candidate
it meets in full, and stops when no unread candidate can reach the k-th score
so far.  The units' answers are merged into one for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.session import ship_package

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192


def integer_vectors(table: DataFrame, scale: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v``: floor(scale * x) of each component.

    Rows without an id, without a vector or with a component that is null or
    not finite are left out.  Rows that repeat an id count once, with the
    least of their vectors.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (table.filter(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col(vec_id).alias("vec_id"), whole.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v")))


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best other rows of ``vectors`` for each row that ``is_query`` picks.

    ``vectors`` has ``vec_id`` and an integer vector ``v``; a shorter vector
    counts as filled up with zeros.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.checkpoint()
    total, asked = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    across, down = -(-total // CANDIDATE_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    queries = vectors.filter(is_query).withColumn("down", block(down)).withColumn("across", every(across))
    candidates = vectors.withColumn("across", block(across)).withColumn("down", every(down))

    def unit(asking: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(offered):
            width = max(_width(asking["v"]), _width(offered["v"]))
            ids, x = offered["vec_id"].to_numpy(), _matrix(offered["v"], width)
            order = np.argsort(x, axis=0, kind="stable")
            ranked = np.take_along_axis(x, order, axis=0)
            for name, q in zip(asking["vec_id"].to_pylist(), _matrix(asking["v"], width)):
                found += [(name, int(ids[i]), int(s)) for i, s in best(q, name, ids, x, order, ranked, k)]
        names, others, scores = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(names, pa.int64()), "vec_id": pa.array(others, pa.int64()),
                         "score": pa.array(scores, pa.int64())})

    answers = (queries.groupBy("across", "down").cogroup(candidates.groupBy("across", "down"))
               .applyInArrow(unit, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best(q: np.ndarray, own: int, ids: np.ndarray, x: np.ndarray, order: np.ndarray, ranked: np.ndarray,
         k: int) -> list[tuple[int, int]]:
    """Rows and scores of the ``k`` best candidates for ``q``, read from sorted lists.

    ``order`` and ``ranked`` hold the row numbers and values of ``x``, each
    column in ascending order.
    """
    n, depth = len(x), 16
    used = np.flatnonzero(q)
    up = used[q[used] > 0]
    down = used[q[used] < 0]
    while True:
        if depth * len(used) < n // 2 and depth < n:
            seen = np.unique(np.concatenate((order[n - depth:, up].ravel(), order[:depth, down].ravel())))
            bound = ranked[n - depth, up] @ q[up] + ranked[depth - 1, down] @ q[down]
        else:  # the lists have shown most rows: read them to the end
            seen, bound = np.arange(n), None
        seen = seen[ids[seen] != own]
        scores = x[seen] @ q
        if len(seen) > k:
            top = scores >= np.partition(scores, -k)[-k]
            seen, scores = seen[top], scores[top]
        # a row not yet seen may still win a tie by its id
        if bound is None or len(seen) >= k and scores.min() > bound:
            first = np.lexsort((ids[seen], -scores))[:k]
            return list(zip(seen[first].tolist(), scores[first].tolist()))
        depth *= 4


def _width(column: pa.ChunkedArray) -> int:
    return int(_sizes(column).max())


def _sizes(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(column).to_numpy()


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < _sizes(column)[:, None]] = column.combine_chunks().flatten().to_numpy()
    return out
