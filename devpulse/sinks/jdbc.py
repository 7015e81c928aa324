"""Exactly-once appends to a JDBC table.

The rows of a batch go to a staging table first, through Spark's JDBC writer.
One transaction then moves them to the target and notes the run and the batch
in a ledger, so a failure at any point leaves either all of a batch or nothing.
A batch that the ledger has is skipped; the same batch number of another run is
not.  Stored rows are never compared, changed or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps as long as its checkpoint: a name for its run."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _connection(spark: SparkSession, url: str, properties: dict):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _execute(conn, sql: str, *values) -> int:
    statement = conn.prepareStatement(sql)
    for i, value in enumerate(values, 1):
        statement.setObject(i, value)
    changed = statement.executeUpdate()
    statement.close()
    return changed


def _exists(conn, table: str) -> bool:
    """Whether an unquoted table name, with or without a schema, is known to the database."""
    meta = conn.getMetaData()
    if meta.storesUpperCaseIdentifiers():
        table = table.upper()
    elif meta.storesLowerCaseIdentifiers():
        table = table.lower()
    schema, _, name = table.rpartition(".")
    found = meta.getTables(None, schema or None, name, None)
    exists = found.next()
    found.close()
    return exists


def _columns(conn, table: str) -> dict[str, str]:
    """The quoted columns of a table by their names in lower case."""
    quote = conn.getMetaData().getIdentifierQuoteString().strip()
    statement = conn.createStatement()
    meta = statement.executeQuery(f"SELECT * FROM {table} WHERE 1 = 0").getMetaData()
    names = [meta.getColumnName(i + 1) for i in range(meta.getColumnCount())]
    statement.close()
    return {n.lower(): f"{quote}{n}{quote}" for n in names}


def _committed(conn, ledger: str, run: str, batch_id: int) -> bool:
    statement = conn.prepareStatement(f"SELECT 1 FROM {ledger} WHERE run_id = ? AND batch_id = ?")
    statement.setString(1, run)
    statement.setLong(2, batch_id)
    found = statement.executeQuery().next()
    statement.close()
    return found


def append_batch(batch: DataFrame, run: str, batch_id: int, url: str, table: str,
                 properties: dict | None = None, batchsize: int = 1000, also: str | None = None) -> bool:
    """Append one batch of a run once.  Returns False when it was already committed.

    ``run`` names the input, for instance by :func:`query_id`.  A missing table
    is created; an existing one needs the batch's columns, in any case.  Any
    database error fails the call, so a streaming query stops and replays the
    batch on restart.  ``also`` names a second table that takes the same rows.
    """
    properties = dict(properties or {})
    ledger, staging = f"{table}_appends", f"{table}_{uuid.uuid4().hex[:12]}"
    conn = _connection(batch.sparkSession, url, properties)
    try:
        if not _exists(conn, ledger):
            _execute(conn, f"CREATE TABLE {ledger} (run_id VARCHAR(200) NOT NULL, batch_id BIGINT NOT NULL, "
                           "PRIMARY KEY (run_id, batch_id))")
        if _committed(conn, ledger, run, batch_id):
            return False
        targets = [t for t in (table, also) if t]
        for name in targets:
            if not _exists(conn, name):
                batch.limit(0).write.mode("append").jdbc(url, name, properties=properties)
        try:
            batch.write.option("batchsize", batchsize).jdbc(url, staging, properties=properties)
            source, columns = _columns(conn, staging), {t: _columns(conn, t) for t in targets}
            conn.setAutoCommit(False)
            for name, target in columns.items():
                _execute(conn, f"INSERT INTO {name} ({', '.join(target[c] for c in source)}) "
                               f"SELECT {', '.join(source.values())} FROM {staging}")
            _execute(conn, f"INSERT INTO {ledger} (run_id, batch_id) VALUES (?, ?)", run, batch_id)
            conn.commit()
        finally:
            if not conn.getAutoCommit():
                conn.rollback()  # nothing is open after a commit
                conn.setAutoCommit(True)
            if _exists(conn, staging):
                _execute(conn, f"DROP TABLE {staging}")
        return True
    finally:
        conn.close()


def append_growth(rows: DataFrame, key: Sequence[str], count: str, url: str, table: str, properties: dict | None = None) -> None:
    """Append what ``rows`` has beyond the calls before: new rows, and what a row's ``count`` has grown by.

    Stored rows are never changed, so a row whose count has grown gets a further
    one with the increase, and sums over the table are right.  What was appended
    is also kept in ``{table}_counted``, in the same transaction; other rows of the table,
    equal or not, have no part in it.
    """
    spark, counted, properties = rows.sparkSession, f"{table}_counted", dict(properties or {})
    conn = _connection(spark, url, properties)
    known = _exists(conn, counted)
    conn.close()
    if known:
        before = spark.read.jdbc(url, counted, properties=properties)
        before = before.toDF(*[c.lower() for c in before.columns]).groupBy(*key).agg(F.sum(count).alias("_before"))
        grown = rows.join(before, list(key), "left")
        rows = (grown.filter(F.col("_before").isNull() | (F.col(count) > F.col("_before")))
                .withColumn(count, (F.col(count) - F.coalesce("_before", F.lit(0))).cast(rows.schema[count].dataType)).select(*rows.columns))
    append_batch(rows, uuid.uuid4().hex, 0, url, table, properties, also=counted)
