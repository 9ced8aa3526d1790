"""Archive jobs: write the raw archive, backfill silver from it, compact it,
and publish orders incrementally on top of an archive backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.silver import distinct_orders
from orderlake.schemas import ORDER_ITEM_SCHEMA, ORDER_SCHEMA
from orderlake.sinks.warehouse import Warehouse, append_new_keys, publish
from orderlake.sources.topics import TopicLog
from orderlake.streaming.archive import (
    backfill_rows,
    compact_archive,
    read_archive,
    start_raw_archive,
)
from orderlake.streaming.ingest import IngestSettings, await_all, run_ingest
from orderlake.streaming.lakehouse import Lakehouse

_TOPIC_SCHEMAS = {"orders": ORDER_SCHEMA, "orderitems": ORDER_ITEM_SCHEMA}


def raw_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order topics into the hourly text archive and read it back."""
    lake = Lakehouse.fresh(spark, "archive")
    uri = lake.staging("raw-archive")
    await_all([start_raw_archive(spark, TopicLog.in_folder(data_dir), uri,
                                 lake.checkpoint("archive", "raw"), available_now=True)])
    return read_archive(spark, uri).select("topic", "epoch", "value")


def backfill_silver(spark: SparkSession, archive_uri: str, topic: str,
                    lake: Lakehouse | None = None) -> DataFrame:
    """Append typed rows from the archive to ``silver_<topic>``; returns the
    appended rows as read back."""
    lake = lake or Lakehouse.fresh(spark, "backfill")
    schema = _TOPIC_SCHEMAS[topic]
    table = f"silver_{topic}"
    lake.create(table, schema)
    rows = backfill_rows(read_archive(spark, archive_uri, [topic]), topic, schema)
    # Stage the rows once, so the append and the returned rows are the same.
    staged = lake.staging(f"backfill-{topic}")
    rows.write.mode("errorifexists").parquet(staged)
    appended = spark.read.parquet(staged)
    appended.write.mode("append").insertInto(f"{lake.database}.{table}")
    return appended


def compact(spark: SparkSession, archive_uri: str, lake: Lakehouse | None = None,
            max_lines: int = 1_000_000) -> DataFrame:
    """Compact the archive at ``archive_uri`` into a new topic/day layout."""
    lake = lake or Lakehouse.fresh(spark, "compact")
    return compact_archive(spark, archive_uri, lake.staging("compacted-archive"), max_lines)


def publish_new_orders(spark: SparkSession, warehouse: Warehouse, start: DataFrame, orders: DataFrame) -> None:
    """Fill warehouse table ``orders`` with ``start``, then append the orders whose OrderID it does not hold."""
    publish(start, warehouse, "orders")
    append_new_keys(spark, orders, warehouse, "orders", "OrderID")


def incremental_publish(spark: SparkSession, data_dir: str, archive_uri: str) -> DataFrame:
    """Warehouse ``orders`` starting from the archive backfill, then appending
    the distinct silver orders whose OrderID it does not hold yet.  Running the
    append again with the same source appends nothing."""
    lake = Lakehouse.fresh(spark, "incremental")
    warehouse = Warehouse("parquet", {"path": lake.staging("warehouse")})
    start = backfill_rows(read_archive(spark, archive_uri, ["orders"]), "orders", ORDER_SCHEMA)
    run_ingest(spark, lake, TopicLog.in_folder(data_dir), IngestSettings(tables=("orders",)))
    publish_new_orders(spark, warehouse, start, distinct_orders(lake.read("silver_orders")))
    return warehouse.read(spark, "orders")
