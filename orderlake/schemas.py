"""Schemas of the topic log, the layers and the catalog."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A record as a topic reader returns it (the Kafka source's column order).
TOPIC_LOG_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Raw layer: payload text and producer time, one table per topic.
BRONZE_SCHEMA = StructType([
    StructField("value", StringType()),
    StructField("producer_timestamp", TimestampType()),
])

# Typed order, as parsed from the payload.  Ids stay text; StoreID arrives as a
# JSON integer and keeps its digits as text.
ORDER_SCHEMA = StructType([
    StructField("OrderID", StringType()),
    StructField("OrderDate", StringType()),
    StructField("StoreID", StringType()),
    StructField("GlobalID", StringType()),
    StructField("Country", StringType()),
    StructField("PaymentMethod", StringType()),
    StructField("TotalAmount", DoubleType()),
])

# Typed order line.
ORDER_ITEM_SCHEMA = StructType([
    StructField("OrderItemID", StringType()),
    StructField("OrderID", StringType()),
    StructField("ItemID", StringType()),
    StructField("ItemName", StringType()),
    StructField("Quantity", IntegerType()),
    StructField("UnitPrice", IntegerType()),
    StructField("TotalPrice", DoubleType()),
])

# Optional fields newer producers add to order payloads.
ORDER_V2_SCHEMA = StructType([
    StructField("OrderID", StringType()),
    StructField("CustomerID", StringType()),
    StructField("Status", StringType()),
])

# Item catalog as landed from its CSV file (every column text).
MENU_TEXT_SCHEMA = StructType([
    StructField("Id", StringType()),
    StructField("Item", StringType()),
    StructField("Price", StringType()),
])

# Item catalog typed.
MENU_SCHEMA = StructType([
    StructField("Id", IntegerType()),
    StructField("Item", StringType()),
    StructField("Price", IntegerType()),
])

ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]
ORDER_ITEM_COLUMNS = [f.name for f in ORDER_ITEM_SCHEMA.fields]

# Schema per topic for the silver parse.
TOPIC_SCHEMAS = {"orders": ORDER_SCHEMA, "orderitems": ORDER_ITEM_SCHEMA}

# Field that identifies a record of each topic.
TOPIC_ID_FIELDS = {"orders": "OrderID", "orderitems": "OrderItemID"}
