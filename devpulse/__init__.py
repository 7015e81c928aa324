"""devpulse: device telemetry statistics on Apache Spark.

The package turns binary device messages from a broker into windowed
counts per device, message type and product, and publishes them as
latest-activity snapshots, running totals, product liveness records and a
month-partitioned history table.  Every operator is a DataFrame
transformation, so the same code serves batch replays and Structured
Streaming.

Layout:

* ``sources``   – reading broker payloads, decoding the wire format, offsets,
  key-value store dumps and the other input tables.
* ``functions`` – reusable column expressions (blank tests, strict integer
  parsing, time arithmetic independent of the session time zone).
* ``operators`` – the DataFrame operators: ingestion, window statistics,
  snapshots, running totals, history, JSON bodies, analytics and sketches.
* ``sinks``     – writers for files, JDBC, key-value stores and topics.
* ``streaming`` – the continuous versions of the jobs.
* ``plans``     – ready-made jobs that read a folder of tables and return the
  result DataFrame.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
