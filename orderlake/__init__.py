"""orderlake: streaming order analytics on Apache Spark.

Restaurant stores publish orders and order lines as JSON messages on two
topics.  This package lands those messages in raw (bronze) tables, parses them
into typed (silver) tables with checkpointed Structured Streaming, keeps a
time-partitioned raw archive, publishes snapshots to a warehouse, and computes
sales, volume, preference and data-quality reports with built-in DataFrame
operations.

Layout:

* ``functions`` - column expressions (payload codecs, strict parsers, keys).
* ``sources``   - readers for the topic log, archive, catalog and databases.
* ``sinks``     - writers for topics, warehouse tables and table upserts.
* ``operators`` - DataFrame -> DataFrame transforms (silver parse, reports).
* ``streaming`` - long-running queries (bronze, silver, windows, state).
* ``plans``     - end-to-end jobs taking ``(spark, data_dir)``.
"""

from orderlake.session import build_session, work_root

__all__ = ["build_session", "work_root"]
