"""What sales really brought in, and why they changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.fields import order_time, utc_day
from orderlake.operators.sales import order_countries
from orderlake.schemas import ORDER_COLUMNS, ORDER_ITEM_COLUMNS


def with_latest(records: DataFrame, columns: list[str], optional: str) -> DataFrame:
    """Distinct typed rows, each with the optional field of its latest record."""
    return records.groupBy(*columns).agg(F.max_by(optional, F.struct("timestamp", "partition", "offset")).alias(optional))


def net_revenue_daily(order_records: DataFrame, item_records: DataFrame) -> DataFrame:
    """Revenue per country and day before and after cancelled orders and discounts.

    The records carry ``Status`` and ``DiscountApplied`` beside the usual fields.
    A line belongs to the one order with its OrderID; lines without one, or with
    several, stand in a row without country and day.  Lines are summed per order
    id before they meet the orders, so a much reused id is one row there.
    """
    share = F.when(F.col("DiscountApplied").between(0, 1), F.col("DiscountApplied")).otherwise(0.0)
    lines = with_latest(item_records.where("OrderItemID is not null"), ORDER_ITEM_COLUMNS, "DiscountApplied")
    sold = lines.groupBy("OrderID").agg(F.sum("TotalPrice").alias("gross"), F.sum(F.col("TotalPrice") * share).alias("off"))
    orders = with_latest(order_records.where("OrderID is not null"), ORDER_COLUMNS, "Status")
    single = orders.groupBy("OrderID").agg(F.count(F.lit(1)).alias("rows"), *[F.first(c).alias(c) for c in ("Country", "OrderDate", "Status")]).where("rows = 1")
    cancelled = F.coalesce(F.col("Status") == "Cancelled", F.lit(False))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    return (sold.join(single, "OrderID", "left").withColumn("day", utc_day(order_time(F.col("OrderDate")))).groupBy("Country", "day")
            .agg(total("gross").alias("gross_revenue"), total(F.when(cancelled, F.col("gross"))).alias("cancelled_revenue"),
                 total(F.when(~cancelled, F.col("off"))).alias("discounts"))
            .withColumn("net_revenue", F.col("gross_revenue") - F.col("cancelled_revenue") - F.col("discounts")))


def revenue_change_drivers(item_records: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per country and month, its change split into volume, price and mix.

    A line is sold in the month of its first record and counts once for every
    country among the orders with its OrderID.  Each item's month is counted
    twice, as this month and as the month before the next, so comparing months
    takes no join.  The effects are NULL when the month before has no lines.
    """
    lines = (item_records.where("OrderItemID is not null and ItemID is not null and Quantity > 0 and TotalPrice is not null")
             .groupBy(*ORDER_ITEM_COLUMNS).agg(F.min("timestamp").alias("sold_at")))
    month = F.trunc(utc_day(F.col("sold_at")), "month")
    per_order = lines.groupBy("OrderID", "ItemID", month.alias("month")).agg(F.sum("Quantity").alias("units"), F.sum("TotalPrice").alias("revenue"))
    items = per_order.join(order_countries(orders), "OrderID").groupBy("Country", "ItemID", "month").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))

    none = F.lit(None)
    sides = F.array(
        F.struct(F.col("month"), F.col("units"), F.col("revenue"), none.cast("long").alias("units0"), none.cast("double").alias("revenue0")),
        F.struct(F.add_months("month", 1).alias("month"), none.cast("long").alias("units"), none.cast("double").alias("revenue"),
                 F.col("units").alias("units0"), F.col("revenue").alias("revenue0")))
    measures = ["units", "revenue", "units0", "revenue0"]
    paired = items.select("Country", "ItemID", F.inline(sides)).groupBy("Country", "month", "ItemID").agg(*[F.sum(c).alias(c) for c in measures])
    # NULL, and so not summed, for items that one of the two months lacks.
    repriced = F.col("revenue") - F.col("units") * F.col("revenue0") / F.col("units0")
    months = paired.groupBy("Country", "month").agg(*[F.sum(c).alias(c) for c in measures], F.coalesce(F.sum(repriced), F.lit(0.0)).alias("price")).where("units is not null")
    volume = (F.col("units") - F.col("units0")) * F.col("revenue0") / F.col("units0")
    known = lambda effect: F.when(F.col("units0").isNotNull(), F.round(effect, 2))
    return months.select("Country", "month", "revenue", F.col("revenue0").alias("prev_revenue"), known(volume).alias("volume_effect"), known(F.col("price")).alias("price_effect"),
                         known(F.col("revenue") - F.col("revenue0") - volume - F.col("price")).alias("mix_effect"))
