"""Shards ordered along a Hilbert curve through several metadata dimensions.

Rows that are close in every dimension come to lie close on the curve, so each
shard covers a compact block of the metadata space and readers that filter on
any of the dimensions can skip most shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.session import checkpoint_root


def by_name(column: str, bits: int) -> Column:
    """A cell for each distinct value of a column; null has the cell of the empty text."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(column).cast("string"), F.lit(""))), F.lit(1 << bits)).cast("int")


def by_magnitude(column: str, bits: int) -> Column:
    """Cells of equal width on a logarithmic scale, two for each doubling; null counts as 0."""
    size = F.greatest(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0))
    return F.least(F.floor(2 * F.log2(size + 1)), F.lit((1 << bits) - 1)).cast("int")


def _curve_steps(dims: int) -> list[tuple[int, int]]:
    """The curve as a table: position within a cell and next state, by state and subcell.

    A state holds the corner where the curve enters a cell and the axis along
    which it leaves; cells follow one another in Gray-code order.
    """
    size, mask = 1 << dims, (1 << dims) - 1
    left = lambda x, n: ((x << n % dims) | (x >> (dims - n % dims))) & mask
    gray = lambda i: i ^ (i >> 1)
    place = {gray(i): i for i in range(size)}
    trailing_ones = lambda i: (~i & (i + 1)).bit_length() - 1
    steps = []
    for entry in range(size):
        for axis in range(dims):
            for cell in range(size):
                w = place[left(cell ^ entry, dims - (axis + 1) % dims)]
                corner = gray(2 * ((w - 1) // 2)) if w else 0
                turn = 0 if w == 0 else trailing_ones(w - 1 if w % 2 == 0 else w) % dims
                steps.append((w, (entry ^ left(corner, axis + 1)) * dims + (axis + turn + 1) % dims))
    return steps


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a point given by one cell number for each dimension."""
    dims = len(cells)
    steps = _curve_steps(dims)
    place, after = (F.array(*[F.lit(step[i]) for step in steps]) for i in (0, 1))
    # the bits of all dimensions, interleaved from the highest level to the lowest
    levels = F.array(*[reduce(Column.bitwiseOR, [F.shiftleft(F.shiftright(cell, level).bitwiseAND(1), dim)
                                                 for dim, cell in enumerate(cells)])
                       for level in reversed(range(bits))])

    def step(state: Column, cell: Column) -> Column:
        row = state["s"] * (1 << dims) + cell
        return F.struct((state["h"] * (1 << dims) + F.get(place, row)).alias("h"), F.get(after, row).alias("s"))

    return F.aggregate(levels, F.struct(F.lit(0).cast("long").alias("h"), F.lit(0).alias("s")), step, lambda s: s["h"])


def curve_shards(rows: DataFrame, cells: list[Column], shards: int, bits: int = 5) -> DataFrame:
    """``rows`` with ``curve``, ``shard`` and ``slot``, in ``shards`` runs of the curve.

    The runs' row counts differ by one at most; ``slot`` numbers the rows of a
    shard from 0.  Rows on the same spot of the curve are ordered by a hash of
    all their columns, and equal rows by their place in the input, so neither
    a crowded spot nor a row repeated very often gathers in one task.
    """
    checkpoint_root(rows.sparkSession)
    ordered = (rows.withColumn("curve", hilbert_index(cells, bits))
               .withColumns({"_tie": F.xxhash64(*rows.columns), "_at": F.monotonically_increasing_id()})
               .repartitionByRange("curve", "_tie", "_at").sortWithinPartitions("curve", "_tie", "_at")
               .withColumn("_id", F.monotonically_increasing_id()).drop("_tie", "_at").checkpoint())
    task, within = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = sorted(ordered.groupBy(task.alias("task")).count().collect())  # one row for each task
    total, before, starts = sum(n for _, n in sizes), 0, []
    for number, n in sizes:
        starts.append((number, before))
        before += n
    offsets = rows.sparkSession.createDataFrame(starts, "_task long, _before long")
    position = F.col("_before") + within
    placed = (ordered.withColumn("_task", task).join(F.broadcast(offsets), "_task")
              .withColumn("_position", position)
              .withColumn("shard", F.expr(f"cast(_position * {shards} div {max(total, 1)} as int)")))
    first = F.expr(f"(cast(shard as long) * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("slot", F.col("_position") - first).select(*rows.columns, "curve", "shard", "slot")
