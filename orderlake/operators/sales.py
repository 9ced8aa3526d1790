"""Sales, volume and preference reports over the deduplicated order tables.

Inputs are the distinct typed orders and lines (``operators.silver``).  Group
keys are compared exactly: case and spaces matter and NULL is a group of its
own.  Aggregations are plain ``groupBy`` so Spark combines map-side before the
shuffle; a hot store or country is one partial aggregate per task, never a
single task holding all its rows.  Windows only run over already-aggregated
rows (stores x days, countries x items).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.fields import (
    iso_weekday,
    order_time,
    utc_day,
    utc_hour_of_day,
    week_start,
)


def _sales_measures():
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum("TotalAmount").alias("revenue"),
        F.avg("TotalAmount").alias("avg_order_value"),
    ]


def sales_by(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Orders, revenue (sum of non-NULL TotalAmount) and average order value."""
    return orders.groupBy(*keys).agg(*_sales_measures())


def country_revenue(orders: DataFrame) -> DataFrame:
    """Order count and revenue per country."""
    return orders.groupBy("Country").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("TotalAmount").alias("revenue"))


def with_order_day(orders: DataFrame) -> DataFrame:
    """Add ``order_time`` and its UTC ``day``; orders whose OrderDate does not
    parse are left out."""
    return (orders.withColumn("order_time", order_time(F.col("OrderDate")))
            .where(F.col("order_time").isNotNull())
            .withColumn("day", utc_day(F.col("order_time"))))


def daily_order_volume(orders: DataFrame) -> DataFrame:
    """Orders per country and UTC calendar day of the order time."""
    return (with_order_day(orders).groupBy("Country", "day")
            .agg(F.count(F.lit(1)).alias("orders")))


def store_daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per (Country, StoreID, day)."""
    return (with_order_day(orders).groupBy("Country", "StoreID", "day")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalAmount").alias("revenue")))


ROLLUP_LEVELS = {0: "store_day", 1: "store", 3: "country", 7: "all"}


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Orders and revenue per store-day, store, country and in total.

    ``level`` tells a rolled-up NULL from a NULL in the data.
    """
    agg = (with_order_day(orders).rollup("Country", "StoreID", "day")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalAmount").alias("revenue"),
                F.grouping_id().alias("_gid")))
    level = F.lit(None).cast("string")
    for gid, name in ROLLUP_LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return agg.select(level.alias("level"), "Country", "StoreID", "day", "orders", "revenue")


def weekly_revenue_growth(orders: DataFrame) -> DataFrame:
    """Revenue per country and ISO week (Monday start) against the week before."""
    weekly = (with_order_day(orders).withColumn("week_start", week_start(F.col("day")))
              .groupBy("Country", "week_start")
              .agg(F.coalesce(F.sum("TotalAmount"), F.lit(0.0)).alias("revenue")))
    prev = weekly.select(F.col("Country").alias("_c"),
                         F.date_add("week_start", 7).alias("_w"),
                         F.col("revenue").alias("prev_revenue"))
    joined = weekly.join(prev, weekly["Country"].eqNullSafe(prev["_c"])
                         & (weekly["week_start"] == prev["_w"]), "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return joined.select("Country", "week_start", "revenue", "prev_revenue",
                         growth.alias("growth"))


def cumulative_store_revenue(store_days: DataFrame) -> DataFrame:
    """Running revenue per store across its days (rows of store_daily_revenue)."""
    w = (Window.partitionBy("Country", "StoreID").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    day_revenue = F.coalesce(F.col("revenue"), F.lit(0.0))
    return store_days.select(
        "Country", "StoreID", "day", day_revenue.alias("day_revenue"),
        F.sum(day_revenue).over(w).alias("cumulative_revenue"))


def store_leaderboard(store_sales: DataFrame, top: int = 10) -> DataFrame:
    """Stores ranked by revenue within each country; ties share a rank, so more
    than ``top`` rows appear when there are ties at the boundary."""
    w = Window.partitionBy("Country").orderBy(F.col("revenue").desc())
    return (store_sales.where(F.col("revenue").isNotNull())
            .select("Country", "StoreID", "revenue", F.rank().over(w).cast("int").alias("rank"))
            .where(F.col("rank") <= top))


def payment_mix(orders: DataFrame) -> DataFrame:
    """Each payment method's share of a country's orders."""
    counts = orders.groupBy("Country", "PaymentMethod").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("Country")
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(w))


def order_countries(orders: DataFrame) -> DataFrame:
    """Distinct (OrderID, Country) pairs: the countries an order id belongs to."""
    return orders.select("OrderID", "Country").distinct()


def _lines_per_order_item(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines to one row per (OrderID, ItemID) before joining."""
    return (lines.where(F.col("ItemID").isNotNull())
            .groupBy("OrderID", "ItemID")
            .agg(F.sum("Quantity").alias("_units"),
                 F.sum("TotalPrice").alias("_revenue"),
                 F.min("ItemName").alias("_name")))


def country_item_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, revenue and smallest name per (Country, ItemID); a line counts
    once for every country among the orders sharing its OrderID."""
    per_order = _lines_per_order_item(lines)
    joined = per_order.join(order_countries(orders), "OrderID")
    return joined.groupBy("Country", "ItemID").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"),
        F.min("_name").alias("item_name"))


def top_items_by_country(lines: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """The k items with most units per country; ties by name, then id."""
    totals = country_item_totals(lines, orders)
    w = Window.partitionBy("Country").orderBy(
        F.col("units").desc(), F.col("item_name").asc_nulls_last(), F.col("ItemID").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("Country", "rank", "ItemID", "item_name", "units"))


def item_revenue_share(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item's share of its country's line revenue."""
    totals = country_item_totals(lines, orders)
    country_total = F.sum("revenue").over(Window.partitionBy("Country"))
    return totals.select(
        "Country", "ItemID", "revenue",
        F.when(country_total != 0, F.col("revenue") / country_total).alias("share"))


def basket_size(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Average lines and units per order per country; orders without lines
    count with zero."""
    per_order = (lines.where(F.col("OrderID").isNotNull()).groupBy("OrderID")
                 .agg(F.count(F.lit(1)).alias("_lines"),
                      F.coalesce(F.sum("Quantity"), F.lit(0)).alias("_units")))
    joined = orders.select("OrderID", "Country").join(per_order, "OrderID", "left")
    n = F.count(F.lit(1))
    return joined.groupBy("Country").agg(
        n.alias("orders"),
        (F.sum(F.coalesce(F.col("_lines"), F.lit(0))) / n).alias("avg_lines"),
        (F.sum(F.coalesce(F.col("_units"), F.lit(0))) / n).alias("avg_units"))


def _rank_target(p: float, n):
    """ceil(p * n) in exact integer arithmetic (p given as a decimal)."""
    frac = Fraction(str(p))
    return F.floor((n * F.lit(frac.numerator) + F.lit(frac.denominator - 1))
                   / F.lit(frac.denominator))


def order_value_percentiles(orders: DataFrame,
                            percentiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of TotalAmount per country.

    Rows are first counted per (Country, amount) - map-side combined - so the
    per-country window runs over distinct amounts, not over orders.
    """
    counts = (orders.where(F.col("TotalAmount").isNotNull())
              .groupBy("Country", "TotalAmount").agg(F.count(F.lit(1)).alias("_k")))
    w = Window.partitionBy("Country").orderBy("TotalAmount")
    ranked = counts.select(
        "Country", "TotalAmount",
        F.sum("_k").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_k").over(Window.partitionBy("Country")).alias("_n"))
    aggs = [F.first("_n").alias("orders")]
    for p in percentiles:
        name = "p" + str(p).split(".")[1].ljust(2, "0")
        aggs.append(F.min(F.when(F.col("_cum") >= _rank_target(p, F.col("_n")),
                                 F.col("TotalAmount"))).alias(name))
    return ranked.groupBy("Country").agg(*aggs)


def weekly_hour_heatmap(orders: DataFrame) -> DataFrame:
    """Orders per country, ISO weekday (1 = Monday) and UTC hour of day."""
    timed = with_order_day(orders)
    return (timed.groupBy("Country",
                          iso_weekday(F.col("day")).alias("weekday"),
                          utc_hour_of_day(F.col("order_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders")))


def store_revenue_anomalies(store_days: DataFrame, threshold: float = 3.0,
                            min_days: int = 7) -> DataFrame:
    """Store-days whose revenue is more than ``threshold`` population standard
    deviations from the store's mean daily revenue (stores with at least
    ``min_days`` rows)."""
    rev = F.coalesce(F.col("revenue"), F.lit(0.0))
    w = Window.partitionBy("Country", "StoreID")
    stats = store_days.select(
        "Country", "StoreID", "day", rev.alias("revenue"),
        F.avg(rev).over(w).alias("mean"),
        F.stddev_pop(rev).over(w).alias("stddev"),
        F.count(F.lit(1)).over(w).alias("_n"))
    return (stats.where((F.col("_n") >= min_days) & (F.col("stddev") > 0)
                        & (F.abs(F.col("revenue") - F.col("mean")) > threshold * F.col("stddev")))
            .select("Country", "StoreID", "day", "revenue", "mean", "stddev",
                    ((F.col("revenue") - F.col("mean")) / F.col("stddev")).alias("z")))
