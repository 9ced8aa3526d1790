"""Order-volume forecasting and store segmentation.

Forecast: a seasonal-naive model per store.  The expected orders on a future
day are the store's mean orders on the same weekday over the last ``weeks``
weeks of history, days without orders counting as zero.  Everything is a
grouped aggregate over (store, weekday) plus a join to the future calendar,
so it scales with the number of stores, not with orders.

Segmentation: each store is described by its item mix (share of units per
catalog item) and its order timing (share of orders per hour of day), and
stores are grouped with k-means from Spark ML.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.fields import int_value, iso_weekday, utc_hour_of_day
from orderlake.operators.sales import with_order_day


def forecast_daily_orders(orders: DataFrame, horizon_days: int = 14, weeks: int = 8) -> DataFrame:
    """Expected orders per (Country, StoreID) for each of the next
    ``horizon_days`` days after the last day with orders."""
    daily = (with_order_day(orders).groupBy("Country", "StoreID", "day")
             .agg(F.count(F.lit(1)).alias("_orders")))
    last_day = daily.select(F.max("day")).scalar()
    if last_day is None:
        return daily.select("Country", "StoreID", "day",
                            F.lit(None).cast("double").alias("forecast_orders"))
    first_day = F.date_sub(F.lit(last_day), 7 * weeks - 1)
    profile = (daily.where(F.col("day") >= first_day)
               .groupBy("Country", "StoreID", iso_weekday(F.col("day")).alias("weekday"))
               .agg((F.sum("_orders") / F.lit(float(weeks))).alias("forecast_orders")))
    stores = daily.select("Country", "StoreID").distinct()
    future = stores.select(
        "Country", "StoreID",
        F.explode(F.sequence(F.date_add(F.lit(last_day), 1),
                             F.date_add(F.lit(last_day), horizon_days))).alias("day"))
    future = future.withColumn("weekday", iso_weekday(F.col("day")))
    key = ["Country", "StoreID", "weekday"]
    on = F.lit(True)
    for k in key:
        on = on & future[k].eqNullSafe(profile[k])
    joined = future.join(profile, on, "left")
    return joined.select(future["Country"], future["StoreID"], future["day"],
                         F.coalesce(F.col("forecast_orders"), F.lit(0.0)).alias("forecast_orders"))


def backtest_daily_orders(orders: DataFrame, horizon_days: int = 14, weeks: int = 8) -> DataFrame:
    """(Country, StoreID, day, forecast, actual): what ``forecast_daily_orders`` would have said.

    The history is cut off ``horizon_days`` before its last day, twice as many
    before it, and so on, as long as ``weeks`` weeks are left, and the days after
    each cut-off are forecast from those up to it.  All cut-offs are one plan:
    every store-day is added to the later days that it helps to forecast, so the
    work grows with the days of the stores and not with the number of cut-offs.
    Days with neither forecast nor orders are left out.
    """
    daily = (with_order_day(orders).groupBy("Country", "StoreID", "day").agg(F.count(F.lit(1)).alias("actual")))
    daily = daily.withColumns({"_first": daily.select(F.min("day")).scalar(), "_last": daily.select(F.max("day")).scalar()})
    first, last, span = F.col("_first"), F.col("_last"), 7 * weeks
    # The cut-off before a day, counted back from the last day in steps.
    cutoff = lambda day: F.date_sub(last, (horizon_days * (F.floor(F.date_diff(last, day) / horizon_days) + 1)).cast("int"))
    tested = lambda day: (day <= last) & (F.date_diff(cutoff(day), first) + 1 >= span)
    later = F.filter(F.transform(F.sequence(F.lit(1), F.lit(weeks + -(-horizon_days // 7))), lambda w: F.date_add("day", (7 * w).cast("int"))),
                     lambda day: tested(day) & (F.col("day") <= cutoff(day)) & (F.date_diff(cutoff(day), F.col("day")) < span))
    zero = F.lit(0).cast("long")
    parts = F.concat(F.transform(later, lambda day: F.struct(day.alias("day"), F.col("actual").alias("seen"), zero.alias("actual"))),
                     F.filter(F.array(F.struct(F.col("day"), zero.alias("seen"), F.col("actual"))), lambda s: tested(s["day"])))
    return daily.select("Country", "StoreID", F.inline(parts)).groupBy("Country", "StoreID", "day").agg(
        (F.sum("seen") / F.lit(float(weeks))).alias("forecast"), F.sum("actual").alias("actual"))


def forecast_accuracy(orders: DataFrame, horizon_days: int = 14, weeks: int = 8) -> DataFrame:
    """How far the forecast of each store was off, over all days of the back-test.

    Every store has a row, also one whose days were all forecast and sold as zero.
    """
    dated = with_order_day(orders)
    first, last = (dated.select(f("day")).scalar() for f in (F.min, F.max))
    cutoffs = F.greatest(F.lit(0), F.floor((F.date_diff(last, first) + 1 - 7 * weeks) / horizon_days))
    none = F.lit(0).cast("long")
    stores = dated.select("Country", "StoreID").distinct().select("Country", "StoreID", F.lit(0.0).alias("forecast"), none.alias("actual"))
    tested = backtest_daily_orders(orders, horizon_days, weeks).drop("day").unionByName(stores)
    error = F.col("forecast") - F.col("actual")
    days = (cutoffs * horizon_days).cast("long")
    return tested.groupBy("Country", "StoreID").agg(F.sum("actual").alias("actual_orders"), F.sum(error).alias("e"), F.sum(F.abs(error)).alias("a")).select(
        "Country", "StoreID", days.alias("days"), "actual_orders", (F.col("e") / days).alias("mean_error"), (F.col("a") / days).alias("mean_abs_error")
    ).where("days > 0")


def store_features(orders: DataFrame, lines: DataFrame, item_ids: list[int]) -> DataFrame:
    """Per store: share of units per catalog item and share of orders per
    UTC hour of day."""
    stores = orders.select("OrderID", "Country", "StoreID").distinct()
    units = (lines.withColumn("_item", int_value(F.col("ItemID")))
             .where(F.col("_item").isin(item_ids))
             .groupBy("OrderID", "_item").agg(F.sum("Quantity").alias("_q"))
             .join(stores, "OrderID")
             .groupBy("Country", "StoreID").pivot("_item", item_ids).agg(F.sum("_q")))
    timed = with_order_day(orders).withColumn("_hour", utc_hour_of_day(F.col("order_time")))
    hours = timed.groupBy("Country", "StoreID").pivot("_hour", list(range(24))).count()
    item_cols = [str(i) for i in item_ids]
    hour_cols = [str(h) for h in range(24)]
    u = units.select("Country", "StoreID", *[F.coalesce(F.col(c), F.lit(0)).alias(f"item_{c}")
                                              for c in item_cols])
    h = hours.select("Country", "StoreID", *[F.coalesce(F.col(c), F.lit(0)).alias(f"hour_{c}")
                                              for c in hour_cols])
    feats = h.join(u, ["Country", "StoreID"], "left").na.fill(0)
    feats = feats.select("*", sum((F.col(f"item_{c}") for c in item_cols), F.lit(0)).alias("_items"),
                         sum((F.col(f"hour_{c}") for c in hour_cols), F.lit(0)).alias("orders"))
    shares = [F.when(F.col("_items") > 0, F.col(f"item_{c}") / F.col("_items")).otherwise(0.0)
              .alias(f"item_{c}") for c in item_cols]
    shares += [F.when(F.col("orders") > 0, F.col(f"hour_{c}") / F.col("orders")).otherwise(0.0)
               .alias(f"hour_{c}") for c in hour_cols]
    return feats.select("Country", "StoreID", "orders", *shares)


def cluster_stores(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means cluster of each store over its mix and timing shares.

    Clusters are shaped by stores with at least a tenth of the average number
    of orders, each weighing as much as its orders; then every store joins the
    nearest.  A store name typed by hand on one or two orders thus gets no
    cluster of its own.
    """
    cols = [c for c in features.columns if c.startswith(("item_", "hour_"))]
    # One row per store: small, and k-means passes over it many times.
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(features).persist()
    average = vec.agg(F.avg("orders")).first()[0] or 0
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", weightCol="orders").fit(
        vec.where(F.col("orders") >= average / 10))
    vec.unpersist()
    return model.transform(vec).select("Country", "StoreID", F.col("cluster").cast("int"),
                                       F.col("orders").cast("long"))


def store_weekday_profile(orders: DataFrame) -> DataFrame:
    """Average orders per store and ISO weekday over the whole history.

    Each weekday is averaged over every date of that weekday between the
    first and the last day with orders, so days without orders count as zero.
    Weekdays on which a store never had an order are left out (their average
    is zero).  The calendar (seven rows) is built from the two end dates and
    joined to the per-store sums on the weekday.
    """
    daily = (with_order_day(orders).groupBy("Country", "StoreID", "day")
             .agg(F.count(F.lit(1)).alias("_orders")))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = (bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
                .groupBy(iso_weekday(F.col("day")).alias("weekday"))
                .agg(F.count(F.lit(1)).alias("_days")))
    sums = (daily.groupBy("Country", "StoreID", iso_weekday(F.col("day")).alias("weekday"))
            .agg(F.sum("_orders").alias("_orders")))
    joined = sums.join(F.broadcast(calendar), "weekday")
    return joined.select("Country", "StoreID", "weekday",
                         (F.col("_orders") / F.col("_days")).alias("avg_orders"))
