"""Stores and their sites: the current one, and the one that each order belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.fields import int_value, order_time, utc_day


def current_sites(store_master: DataFrame) -> DataFrame:
    """One row per (country, store_id): the site opened last (a NULL opening
    date counts as earliest; ties go to the higher store_key), its city with
    surrounding white space removed, whether it is open, and how many sites
    the store has had.  Groups are stores, a handful of rows each."""
    w = Window.partitionBy("country", "store_id")
    ranked = store_master.select(
        "*",
        F.row_number().over(w.orderBy(F.col("opened_on").desc_nulls_last(),
                                      F.col("store_key").desc())).alias("_rank"),
        F.count(F.lit(1)).over(w).alias("sites"))
    return ranked.where(F.col("_rank") == 1).select(
        "country", "store_id", "store_key", "global_id", "store_name",
        F.regexp_replace(F.col("city"), r"^\s+|\s+$", "").alias("city"),
        F.col("closed_on").isNull().alias("is_open"),
        "sites")


def name_store_sales(store_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Store sales with the registry's site name and city; a StoreID that is
    not an integer, or an unknown store, gets NULLs.  Every sales row stays."""
    dim = stores.select(F.col("country").alias("_country"), F.col("store_id").alias("_store"),
                        "store_name", "city")
    keyed = store_sales.withColumn("_sid", int_value(F.col("StoreID")))
    joined = keyed.join(dim, (keyed["Country"] == dim["_country"]) & (keyed["_sid"] == dim["_store"]),
                        "left")
    return joined.select("Country", "StoreID", "store_name", "city", "orders", "revenue")


def site_sales(orders: DataFrame, store_master: DataFrame, store_clocks: DataFrame) -> DataFrame:
    """Orders and revenue per store and the site that was open on the order's local day.

    A site is open from ``opened_on`` to the day before ``closed_on``; NULL sets
    no limit.  Of several open sites the one opened last counts, then the higher
    ``store_key``.  Orders without an open site or a readable time have a NULL
    ``store_key``, and so every order counts once.  A site without a clock runs
    on UTC.  The sites of a store, a handful, are one row that its orders join.
    """
    sites = store_master.join(store_clocks, "store_key", "left").groupBy(F.col("country").alias("_country"), F.col("store_id").alias("_store")).agg(
        F.collect_list(F.struct("opened_on", "store_key", "closed_on", F.coalesce("utc_offset_minutes", F.lit(0)).alias("offset"))).alias("_sites"))
    timed = orders.select("Country", "StoreID", "TotalAmount", order_time(F.col("OrderDate")).alias("_time"), int_value(F.col("StoreID")).alias("_id"))
    joined = timed.join(sites, (F.col("Country") == F.col("_country")) & (F.col("_id") == F.col("_store")), "left")

    def is_open(site: Column) -> Column:
        day = utc_day(F.timestamp_seconds(F.unix_seconds("_time") + site["offset"] * 60))
        return (site["opened_on"].isNull() | (site["opened_on"] <= day)) & (site["closed_on"].isNull() | (site["closed_on"] > day))

    # A NULL opening day is the least of a structure's values.
    site = F.when(F.col("_time").isNotNull(), F.array_max(F.filter("_sites", is_open))["store_key"])
    return joined.withColumn("store_key", site).groupBy("Country", "StoreID", "store_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("TotalAmount").alias("revenue"), F.min("_time").alias("first_order"), F.max("_time").alias("last_order"))
