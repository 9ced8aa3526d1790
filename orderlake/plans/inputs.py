"""The input tables of a data folder and the typed views jobs build on them.

A data folder holds ``topic_messages``, ``archive_lines``, ``menu`` and
``store_master`` as Parquet.  Batch jobs parse the topic log with the same
transforms the streaming ingest uses, so a report over ``silver_orders``
here equals the report over the streamed silver table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderlake.functions.codec import payload_text
from orderlake.operators.silver import (
    distinct_order_items,
    distinct_orders,
    order_items_from_records,
    orders_from_records,
    parse_payloads,
)
from orderlake.schemas import TOPIC_SCHEMAS
from orderlake.sources.catalog import type_menu
from orderlake.sources.topics import TopicLog, distinct_records, read_topics


class Inputs:
    """Lazy handles on a data folder's tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def topic_log(self) -> TopicLog:
        return TopicLog.in_folder(self.data_dir)

    def records(self, topics: list[str] | None = None, pattern: str | None = None) -> DataFrame:
        """Topic-log records of the selected topics (all copies kept)."""
        return read_topics(self.spark, self.topic_log, topics=topics, pattern=pattern)

    def silver_orders(self) -> DataFrame:
        """Typed orders, one per 'orders' record (as the silver ingest writes)."""
        return orders_from_records(self.records(["orders"]).select("value"))

    def silver_order_items(self) -> DataFrame:
        """Typed order lines, one per 'orderitems' record."""
        return order_items_from_records(self.records(["orderitems"]).select("value"))

    def orders(self) -> DataFrame:
        """Distinct typed orders with an OrderID."""
        return distinct_orders(self.silver_orders())

    def lines(self) -> DataFrame:
        """Distinct typed order lines with an OrderItemID."""
        return distinct_order_items(self.silver_order_items())

    def order_records(self) -> DataFrame:
        """One parsed order per distinct (partition, offset), with record
        position and time."""
        recs = distinct_records(self.records(["orders"]))
        return orders_from_records(recs, keep=["partition", "offset", "timestamp"])

    def extended_records(self, topic: str, *optional: StructField) -> DataFrame:
        """Parsed records of a topic as above, with optional payload fields."""
        recs = distinct_records(self.records([topic])).withColumn("value", payload_text(F.col("value")))
        return parse_payloads(recs, StructType([*TOPIC_SCHEMAS[topic].fields, *optional]), keep=["partition", "offset", "timestamp"])

    def item_records(self) -> DataFrame:
        """One parsed line per distinct (partition, offset), with record
        position and time."""
        recs = distinct_records(self.records(["orderitems"]))
        return order_items_from_records(recs, keep=["partition", "offset", "timestamp"])

    def menu_text(self) -> DataFrame:
        return self.table("menu")

    def menu(self) -> DataFrame:
        """Typed catalog."""
        return type_menu(self.menu_text())

    def store_master(self) -> DataFrame:
        return self.table("store_master")

    def archive_lines(self) -> DataFrame:
        return self.table("archive_lines")


def not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
