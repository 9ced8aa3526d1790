"""The sales star: order lines as facts, tied to their order, store site and menu item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.fields import int_value, order_time
from orderlake.schemas import ORDER_COLUMNS


def order_line_facts(lines: DataFrame, orders: DataFrame, stores: DataFrame, menu: DataFrame) -> DataFrame:
    """One fact row per line.

    ``order_match`` tells whether one, none or several orders have the line's
    OrderID.  Only a single order lends the line its country, payment, time and
    store site; a reused id would credit the line to a wrong one.  Orders are
    reduced to one row per id first, so a reused id never repeats a line.
    """
    sites = stores.select(F.col("country").alias("_country"), F.col("store_id").alias("_store"), "store_key")
    single = orders.groupBy("OrderID").agg(F.count(F.lit(1)).alias("_orders"), *[F.any_value(c).alias(c) for c in ("Country", "PaymentMethod", "StoreID", "OrderDate")])
    one = F.col("_orders") == 1
    by_id = single.select("OrderID", "_orders", *[F.when(one, F.col(c)).alias(c) for c in ("Country", "PaymentMethod")],
                          F.when(one, order_time(F.col("OrderDate"))).alias("order_time"), F.when(one, int_value(F.col("StoreID"))).alias("_sid"))
    placed = by_id.join(sites, (by_id["Country"] == sites["_country"]) & (by_id["_sid"] == sites["_store"]), "left").drop("_country", "_store", "_sid")
    items = menu.where(F.col("Id").isNotNull()).select(F.col("Id").alias("item_id")).distinct()
    facts = lines.join(placed, "OrderID", "left").withColumn("_item", int_value(F.col("ItemID")))
    match = F.when(F.col("_orders").isNull(), "none").when(one, "one").otherwise("several")
    return facts.join(items, facts["_item"] == items["item_id"], "left").select(
        "OrderItemID", "OrderID", match.alias("order_match"), "order_time", "Country", "PaymentMethod", "store_key", "item_id", "Quantity", "TotalPrice")


def missing_orders(lake: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Distinct lake orders with ``missing``: whether the warehouse has no equal row.

    Rows are compared in all columns, NULL equal to NULL, by grouping both sides
    together: one shuffle, and an id that names several orders proves nothing.
    """
    both = lake.select(*ORDER_COLUMNS, F.lit(True).alias("_lake")).unionByName(warehouse.select(*ORDER_COLUMNS, F.lit(False).alias("_lake")))
    return (both.where(F.col("OrderID").isNotNull()).groupBy(*ORDER_COLUMNS)
            .agg(F.max("_lake").alias("_lake"), F.min("_lake").alias("missing")).where("_lake").drop("_lake"))


def missing_by_country(audited: DataFrame) -> DataFrame:
    """Lake orders per country, and how many of them and how much revenue are missing."""
    return audited.groupBy("Country").agg(
        F.count(F.lit(1)).alias("lake_orders"), F.count_if("missing").alias("missing_orders"),
        F.coalesce(F.sum(F.when(F.col("missing"), F.col("TotalAmount"))), F.lit(0.0)).alias("missing_revenue"))
