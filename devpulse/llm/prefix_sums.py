"""Sums over all earlier rows of an ordered table, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.session import ship_package, work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table in the shared work folder and read from there."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_sums_before(rows: DataFrame, order: list[Column], **amounts: Column) -> DataFrame:
    """``rows`` with, for each of ``amounts``, its sum over the rows that come before in ``order``.

    Amounts are whole numbers, null counting as 0.  The rows are sorted over
    many tasks; each adds up its own, and only one total for each task passes
    through the driver.  ``order`` should tell apart all rows but equal ones, so
    that no crowded place gathers in one task.  ``rows`` is read twice: give a
    stored table.
    """
    spark, names = rows.sparkSession, list(amounts)
    ship_package(spark)
    ordered = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumns({f"_{n}": F.coalesce(amount.cast("long"), F.lit(0)) for n, amount in amounts.items()})
               .withColumn("_task", F.spark_partition_id()))
    schema = T.StructType([*ordered.schema.fields, *[T.StructField(n, T.LongType()) for n in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = dict.fromkeys(names, 0)
        for batch in batches:
            columns = list(batch.columns)
            for n in names:
                own = batch[f"_{n}"].to_numpy()
                sums = np.cumsum(own) + before[n]
                columns.append(pa.array(sums - own))
                before[n] = int(sums[-1]) if len(sums) else before[n]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    summed = stored(ordered.mapInArrow(run, schema), "prefix-sums")
    totals = summed.groupBy("_task").agg(*[F.sum(f"_{n}").alias(n) for n in names]).orderBy("_task").collect()
    before, offsets = [0] * len(names), []
    for total in totals:
        offsets.append((total["_task"], *before))
        before = [b + total[n] for b, n in zip(before, names)]
    starts = spark.createDataFrame(offsets, ", ".join(["_task int", *[f"_{n}_start long" for n in names]]))
    return (summed.join(F.broadcast(starts), "_task")
            .select(*rows.columns, *[(F.col(n) + F.col(f"_{n}_start")).alias(n) for n in names]))
