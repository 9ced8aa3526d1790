"""Ingest and publish jobs: topic log -> bronze -> silver -> warehouse.

Each job builds a fresh lakehouse under the session's shared folder, drains
the streams in backfill mode (``availableNow``) and returns the resulting
table as read back.  In production the same ``start_bronze`` /
``start_silver`` calls run with processing-time triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.sales import country_revenue
from orderlake.operators.silver import LEGACY, distinct_orders
from orderlake.sinks.warehouse import Warehouse, publish
from orderlake.sources.topics import TopicLog
from orderlake.streaming.ingest import IngestSettings, bronze_rows, run_ingest
from orderlake.streaming.lakehouse import Lakehouse

SETTINGS = IngestSettings()


def ingest(spark: SparkSession, data_dir: str, settings: IngestSettings = SETTINGS,
           silver: bool = True, label: str = "ingest") -> Lakehouse:
    """Run bronze (and silver) over the folder's whole topic log."""
    log = TopicLog.in_folder(data_dir)
    lake = Lakehouse.fresh(spark, label)
    run_ingest(spark, lake, log, settings, silver=silver)
    return lake


def country_revenue_flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics -> bronze -> silver, then orders and revenue per country from the
    silver snapshot (distinct orders with an OrderID)."""
    lake = ingest(spark, data_dir, label="flagship")
    return country_revenue(distinct_orders(lake.read("silver_orders")))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables bronze_orders and bronze_orderitems, as one frame."""
    lake = ingest(spark, data_dir, silver=False, label="bronze")
    return bronze_rows(lake)


def silver_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(spark, data_dir, IngestSettings(tables=("orders",)), label="silver").read("silver_orders")


def silver_order_items_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(spark, data_dir, IngestSettings(tables=("orderitems",)), label="silver").read("silver_orderitems")


def silver_order_items_compat_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver order lines written in the legacy lossy unwrap mode."""
    settings = IngestSettings(tables=("orderitems",), unwrap_mode=LEGACY)
    return ingest(spark, data_dir, settings, label="legacy").read("silver_orderitems")


def _publish_snapshot(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lake = ingest(spark, data_dir, IngestSettings(tables=(table,)), label="gold")
    warehouse = Warehouse("parquet", {"path": lake.staging("warehouse")})
    publish(lake.read(f"silver_{table}"), warehouse, table)
    return warehouse.read(spark, table)


def gold_publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """silver_orders copied unchanged to warehouse table ``orders``."""
    return _publish_snapshot(spark, data_dir, "orders")


def gold_publish_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """silver_orderitems copied unchanged to warehouse table ``orderitems``."""
    return _publish_snapshot(spark, data_dir, "orderitems")
