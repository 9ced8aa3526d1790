"""Sales that a store probably sent twice under different order ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.fields import order_time


def orders_with_baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders that can be compared, each with its basket.

    An order needs a country, store, amount and readable time, lines, and an id
    that no other order has.  ``basket`` lists its items and quantities with the
    number of lines that have them, in a fixed order, so equal baskets are equal
    arrays whatever the order of their lines.  Lines are counted before they are
    listed: a basket is no longer than the catalog times the quantities in use.
    """
    single = (orders.groupBy("OrderID").agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in ("Country", "StoreID", "TotalAmount", "OrderDate")])
              .where("_rows = 1").withColumn("time", order_time(F.col("OrderDate"))).drop("_rows", "OrderDate").dropna())
    baskets = (lines.where("OrderID is not null").groupBy("OrderID", "ItemID", "Quantity").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("OrderID").agg(F.sort_array(F.collect_list(F.struct("ItemID", "Quantity", "n"))).alias("basket")))
    return single.join(baskets, "OrderID")


def double_charges(orders: DataFrame, within_s: int = 600) -> DataFrame:
    """Pairs of orders with equal store, amount and basket, at most ``within_s`` seconds apart.

    ``orders`` are rows of ``orders_with_baskets``.  Time is cut into cells of
    that length; an order meets only those of its own cell and the next one.
    """
    alike = ["Country", "StoreID", "TotalAmount", "basket", "cell"]
    cell = F.floor(F.unix_seconds("time") / within_s)
    first = orders.withColumn("cell", cell).withColumnsRenamed({"OrderID": "first_order_id", "time": "first_time"})
    second = orders.withColumn("cell", F.explode(F.array(cell, cell - 1))).withColumnsRenamed({"OrderID": "second_order_id", "time": "second_time"})
    in_order = F.struct("first_time", "first_order_id") < F.struct(F.col("second_time").alias("first_time"), F.col("second_order_id").alias("first_order_id"))
    close = F.unix_seconds("second_time") - F.unix_seconds("first_time") <= within_s
    return first.join(second, alike).where(in_order & close).select(
        "Country", "StoreID", "first_order_id", "second_order_id", "first_time", "second_time", "TotalAmount")
