"""Seeded generation of priced orders and order lines, at any size.

Every value is drawn from a hash of (seed, country, order number, field), so
the same seed gives the same orders however the work is partitioned.  The
plan starts from ``spark.range``: orders are numbered, lines are exploded
from their order, priced against the catalog with a broadcast join (the
catalog's size is checked first), and each order's total is the sum of its
lines' totals - the only shuffle, keyed by order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.codec import encode_twice
from orderlake.functions.fields import line_total, store_global_id

# Payment methods the point of sale offers.
PAYMENT_METHODS = ("Credit Card", "Cash", "Mobile Payment")
COUNTRIES = ("India", "USA", "UK")
STORES_PER_COUNTRY = 50
MAX_LINES_PER_ORDER = 5
MAX_QUANTITY = 3
# Order time is this many whole minutes after the base time.
MIN_DELAY_MINUTES, MAX_DELAY_MINUTES = 2, 10


def _draw(seed: int, *parts: Column | str) -> Column:
    """Uniform 32-bit draw from the md5 of 'seed:part:part...'."""
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(p) if isinstance(p, str) else p for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def _uuid(seed: int, *parts: Column | str) -> Column:
    """A UUID-formatted id from the md5 of the parts."""
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(p) if isinstance(p, str) else p for p in parts])
    h = F.md5(key)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def generate_orders(spark: SparkSession, menu: DataFrame, orders_per_country: int = 1000,
                    seed: int = 0, base_time: str = "2026-01-01 00:00:00",
                    countries: tuple[str, ...] = COUNTRIES) -> tuple[DataFrame, DataFrame]:
    """Orders and order lines, priced from the typed catalog.

    Item ids are drawn from 1 to the catalog's highest id; a drawn id missing
    from the catalog fails the job, as a gap in the catalog is an error.
    """
    max_id = menu.where(F.col("Id").isNotNull()).select(F.max("Id")).scalar()
    base = F.to_timestamp_ntz(F.lit(base_time))
    numbered = (spark.range(orders_per_country).withColumnRenamed("id", "_n")
                .withColumn("Country", F.explode(F.array(*[F.lit(c) for c in countries]))))
    store = (F.lit(1) + _draw(seed, "Country", "_n", F.lit("store")) % STORES_PER_COUNTRY)
    payment = F.element_at(F.array(*[F.lit(p) for p in PAYMENT_METHODS]),
                           (F.lit(1) + _draw(seed, "Country", "_n", F.lit("payment"))
                            % len(PAYMENT_METHODS)).cast("int"))
    delay = (F.lit(MIN_DELAY_MINUTES) + _draw(seed, "Country", "_n", F.lit("delay"))
             % (MAX_DELAY_MINUTES - MIN_DELAY_MINUTES + 1)).cast("int")
    lines_n = (F.lit(1) + _draw(seed, "Country", "_n", F.lit("lines")) % MAX_LINES_PER_ORDER).cast("int")
    orders = numbered.select(
        "Country", "_n",
        _uuid(seed, "Country", "_n", F.lit("order")).alias("OrderID"),
        F.date_format(F.timestamp_add("MINUTE", delay, base), "yyyy-MM-dd HH:mm:ss").alias("OrderDate"),
        store.cast("int").alias("StoreID"),
        payment.alias("PaymentMethod"),
        lines_n.alias("_lines"))
    orders = orders.withColumn("GlobalID", store_global_id(F.col("Country"), F.col("StoreID")))

    lines = orders.select("*", F.explode(F.sequence(F.lit(1), F.col("_lines"))).alias("_line"))
    item = (F.lit(1) + _draw(seed, "Country", "_n", "_line", F.lit("item")) % F.lit(max_id)).cast("int")
    qty = (F.lit(1) + _draw(seed, "Country", "_n", "_line", F.lit("quantity")) % MAX_QUANTITY).cast("int")
    lines = lines.select("*", _uuid(seed, "Country", "_n", "_line", F.lit("line")).alias("OrderItemID"),
                         item.alias("ItemID"), qty.alias("Quantity"))
    catalog = menu.where(F.col("Id").isNotNull()).select(
        F.col("Id").alias("_id"), F.col("Item").alias("ItemName"), F.col("Price").alias("UnitPrice"))
    priced = lines.join(catalog, lines["ItemID"] == catalog["_id"], "left")
    missing = F.raise_error(F.concat(F.lit("item id not in the menu: "), F.col("ItemID").cast("string")))
    priced = priced.withColumn(
        "UnitPrice", F.when(F.col("_id").isNull(), missing).otherwise(F.col("UnitPrice")).cast("int"))
    priced = priced.withColumn("TotalPrice", line_total(F.col("Quantity"), F.col("UnitPrice")))
    # One shuffle by order: each line learns its order's total; the first
    # line of each order then stands for the order.
    totals = priced.withColumn(
        "TotalAmount", F.sum("TotalPrice").over(Window.partitionBy("Country", "_n")))
    order_rows = totals.where(F.col("_line") == 1).select(
        "OrderID", "OrderDate", "StoreID", "GlobalID", "Country", "PaymentMethod", "TotalAmount")
    line_rows = totals.select("OrderItemID", "OrderID", "ItemID", "ItemName", "Quantity",
                              "UnitPrice", "TotalPrice")
    return order_rows, line_rows


def topic_records(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Keyless records in the producer's wire form for topics orders and
    orderitems, stamped with the publish time."""
    now = F.current_timestamp()
    o = orders.select(F.lit("orders").alias("topic"), encode_twice(*orders.columns).alias("value"),
                      now.alias("timestamp"))
    li = lines.select(F.lit("orderitems").alias("topic"), encode_twice(*lines.columns).alias("value"),
                      now.alias("timestamp"))
    return o.unionByName(li)
