"""How demand follows price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.fields import SECONDS_PER_DAY, seconds_between
from orderlake.operators.sales import order_countries
from orderlake.schemas import ORDER_ITEM_COLUMNS


def price_periods(item_records: DataFrame) -> DataFrame:
    """(ItemID, periods): every price of an item with its start and end, in order.

    A price holds from the time it is first seen until the next one is; the last
    one until the latest record.  Periods include their start but not their end,
    except for that last time.  There is one row per item, however many lines.
    """
    prices = (item_records.where(F.col("ItemID").isNotNull() & F.col("UnitPrice").isNotNull())
              .groupBy("ItemID", "UnitPrice").agg(F.min("timestamp").alias("start")))
    latest = item_records.select(F.max("timestamp")).scalar()  # a column of its own: lambdas take no subquery
    ordered = prices.groupBy("ItemID").agg(F.sort_array(F.collect_list(F.struct("start", F.col("UnitPrice").alias("price")))).alias("prices")).withColumn("latest", latest)
    end = lambda i: F.coalesce(F.get("prices", i + 1)["start"], F.col("latest"))
    return ordered.select("ItemID", F.transform("prices", lambda p, i: F.struct(
        p["start"].alias("start"), p["price"].alias("price"), end(i).alias("end"))).alias("periods"))


def price_elasticity(item_records: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold before and after every price change, per country.

    ``item_records`` are distinct parsed records of order lines with their
    ``timestamp``.  A line is sold at the least time of its records, and counts
    once for every country among the orders with its OrderID.  Each line finds
    its price period in the item's own list, so lines never meet other lines;
    they are summed per period, and each sum serves the change that began the
    period and the one that ended it.
    """
    lines = (item_records.where(F.col("OrderItemID").isNotNull() & F.col("ItemID").isNotNull())
             .groupBy(*ORDER_ITEM_COLUMNS).agg(F.min("timestamp").alias("sold_at")))
    periods = price_periods(item_records)
    number = F.size(F.filter("periods", lambda p: p["start"] <= F.col("sold_at"))) - 1
    per_order = (lines.join(periods, "ItemID").withColumn("number", number).where("number >= 0")
                 .groupBy("OrderID", "ItemID", "number").agg(F.sum("Quantity").alias("units")))
    sold = (per_order.join(order_countries(orders), "OrderID")
            .groupBy("Country", "ItemID", "number").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")))

    sides = F.array(F.struct(F.col("number").alias("change"), F.lit(0).alias("before"), F.col("units").alias("after")),
                    F.struct((F.col("number") + 1).alias("change"), F.col("units").alias("before"), F.lit(0).alias("after")))
    changes = (sold.select("Country", "ItemID", F.inline(sides)).groupBy("Country", "ItemID", "change")
               .agg(F.sum("before").cast("long").alias("units_before"), F.sum("after").cast("long").alias("units_after"))
               .join(periods, "ItemID").where((F.col("change") > 0) & (F.col("change") < F.size("periods"))))
    old, new = (F.get("periods", F.col("change") - n) for n in (1, 0))
    days = lambda p: seconds_between(p["end"], p["start"]) / SECONDS_PER_DAY
    table = changes.select("Country", "ItemID", new["start"].alias("changed_at"), old["price"].alias("old_price"), new["price"].alias("new_price"),
                           "units_before", "units_after", days(old).alias("days_before"), days(new).alias("days_after"))
    # A division by zero gives NULL.
    before, after = F.try_divide("units_before", "days_before"), F.try_divide("units_after", "days_after")
    price = F.try_divide(F.col("new_price") - F.col("old_price"), F.col("old_price"))
    return table.withColumn("elasticity", F.try_divide(F.try_divide(after - before, before), price))
