"""Live reports on the silver orders stream.

Shape shared by every report here:

* retries are dropped with streaming deduplication over all orders seen, so a
  copy counts once however late it comes;
* each micro-batch is reduced to one row per result key with mergeable
  measures (counts, sums, HLL sketches, session intervals);
* the reduced rows are merged into a keyed table (``KeyedTable``).

No window state is kept in the streaming engine, so an order counts however
late its record arrives - it merges into its window's existing row.  The state
is one row per distinct order; use the RocksDB state store on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from orderlake.functions.fields import floor_seconds, order_time
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sinks.upsert import (
    BUCKET,
    KeyedTable,
    hll_union_of,
    max_of,
    min_of,
    sum_of,
    utc_day_number,
)
from orderlake.streaming.lakehouse import Lakehouse
from orderlake.streaming.state import state_partitions

# Precision of the HLL sketches: 2^12 registers, about 1.6% standard error.
HLL_LG_K = 12


def timed_orders(silver_stream: DataFrame) -> DataFrame:
    """Distinct orders with an OrderID and a parseable order time.

    Every order is remembered, so a copy counts once however late it comes.
    """
    orders = (silver_stream.where(F.col("OrderID").isNotNull())
              .withColumn("order_time", order_time(F.col("OrderDate")))
              .where(F.col("order_time").isNotNull()))
    return orders.dropDuplicates(ORDER_COLUMNS)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


def _start(stream: DataFrame, lake: Lakehouse, name: str, handler, available_now: bool,
           trigger: str | None = None, table: str | None = None) -> StreamingQuery:
    checkpoint = lake.checkpoint("reports", name)
    lake.pair(table or name, checkpoint)
    writer = (stream.writeStream.queryName(f"{lake.database}_{name}")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    with state_partitions(lake.spark):
        return writer.start()


# --- tumbling and sliding windows ----------------------------------------------

WINDOW_COUNTS_SCHEMA = _schema(("Country", StringType()), ("window_start", TimestampType()),
                               ("window_end", TimestampType()), ("orders", LongType()),
                               ("revenue", DoubleType()))


def _window_rows(orders: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    """One row per (order, window containing it)."""
    per = size_s // slide_s
    first = floor_seconds(F.col("order_time"), slide_s)
    starts = F.transform(F.sequence(F.lit(0), F.lit(per - 1)),
                         lambda k: F.timestamp_seconds(F.unix_seconds(first) - k * slide_s))
    return (orders.withColumn("window_start", F.explode(starts))
            .withColumn("window_end", F.timestamp_seconds(
                F.unix_seconds("window_start") + F.lit(size_s))))


def windowed_counts_table(lake: Lakehouse, name: str) -> KeyedTable:
    return KeyedTable(lake, name, WINDOW_COUNTS_SCHEMA, ["Country", "window_start"],
                      {"window_end": max_of, "orders": sum_of, "revenue": sum_of},
                      bucket_by=utc_day_number("window_start"))


def start_windowed_counts(silver_stream: DataFrame, lake: Lakehouse, name: str,
                          size_s: int = 900, slide_s: int | None = None,
                          available_now: bool = False) -> StreamingQuery:
    """Orders and revenue per country and window of order time, merged into
    table ``name`` each micro-batch."""
    table = windowed_counts_table(lake, name)
    slide = slide_s or size_s

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (_window_rows(batch, size_s, slide)
                .groupBy("Country", "window_start", "window_end")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalAmount").alias("revenue")))
        table.merge_batch(rows, batch_id)

    return _start(timed_orders(silver_stream), lake, name, handle, available_now)


# --- store alerts and hourly serving table ----------------------------------------

STORE_WINDOW_SCHEMA = _schema(("Country", StringType()), ("StoreID", StringType()),
                              ("window_start", TimestampType()), ("orders", LongType()))
ALERT_SCHEMA = _schema(("Country", StringType()), ("StoreID", StringType()),
                       ("window_start", TimestampType()), ("orders", LongType()),
                       ("alerted_at_batch", LongType()))


def store_window_counts_table(lake: Lakehouse, name: str) -> KeyedTable:
    return KeyedTable(lake, f"{name}_counts", STORE_WINDOW_SCHEMA,
                      ["Country", "StoreID", "window_start"], {"orders": sum_of},
                      bucket_by=utc_day_number("window_start"))


def hot_store_alerts_table(lake: Lakehouse, name: str) -> KeyedTable:
    return KeyedTable(lake, f"{name}_alerts", ALERT_SCHEMA, ["Country", "StoreID", "window_start"],
                      {"orders": min_of, "alerted_at_batch": min_of}, bucket_by=utc_day_number("window_start"))


def start_hot_store_alerts(silver_stream: DataFrame, lake: Lakehouse, name: str,
                           threshold: int = 6, size_s: int = 300,
                           available_now: bool = False) -> StreamingQuery:
    """Per-store order counts in tumbling windows; a window that crosses the
    threshold is added to table ``<name>_alerts``.

    An alert keeps the count and batch that raised it.  Each batch offers all
    its windows above the threshold, so one repeated after a failure between
    the two tables adds the alerts that are missing and no others.
    """
    counts = store_window_counts_table(lake, name)
    alerts = hot_store_alerts_table(lake, name)
    key = ["Country", "StoreID", "window_start"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("window_start", floor_seconds(F.col("order_time"), size_s))
                .groupBy(*key).agg(F.count(F.lit(1)).alias("orders")))
        rows = rows.persist()
        counts.merge_batch(rows, batch_id)
        now = counts.read()
        hot = now.join(rows, _null_safe_on(now, rows, key), "left_semi").where(F.col("orders") > threshold)
        alerts.merge_batch(hot.withColumn("alerted_at_batch", F.lit(batch_id).cast("long")), batch_id)
        rows.unpersist()

    return _start(timed_orders(silver_stream), lake, name, handle, available_now, table=counts.table)


def _null_safe_on(left: DataFrame, right: DataFrame, key: list[str]):
    cond = F.lit(True)
    for k in key:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


HOURLY_SCHEMA = _schema(("Country", StringType()), ("StoreID", StringType()),
                        ("hour", TimestampType()), ("orders", LongType()),
                        ("revenue", DoubleType()))


def store_hourly_table(lake: Lakehouse, name: str = "store_hourly") -> KeyedTable:
    return KeyedTable(lake, name, HOURLY_SCHEMA, ["Country", "StoreID", "hour"],
                      {"orders": sum_of, "revenue": sum_of}, bucket_by=utc_day_number("hour"))


def start_store_hourly_upsert(silver_stream: DataFrame, lake: Lakehouse, name: str = "store_hourly",
                              available_now: bool = False) -> StreamingQuery:
    """Serving table of orders and revenue per store and hour, upserted."""
    table = store_hourly_table(lake, name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("hour", floor_seconds(F.col("order_time"), 3600))
                .groupBy("Country", "StoreID", "hour")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalAmount").alias("revenue")))
        table.merge_batch(rows, batch_id)

    return _start(timed_orders(silver_stream), lake, name, handle, available_now)


# --- approximate distinct orders per hour ---------------------------------------------

HLL_SCHEMA = _schema(("Country", StringType()), ("hour", TimestampType()),
                     ("sketch", BinaryType()))


def hourly_sketch_table(lake: Lakehouse, name: str) -> KeyedTable:
    return KeyedTable(lake, name, HLL_SCHEMA, ["Country", "hour"], {"sketch": hll_union_of},
                      bucket_by=utc_day_number("hour"))


def start_hourly_distinct_sketch(silver_stream: DataFrame, lake: Lakehouse, name: str,
                                 available_now: bool = False) -> StreamingQuery:
    """HLL sketch of OrderIDs per country and hour; a fixed few KB per group.

    Distinct counting needs no deduplication, so records stream straight
    into the sketches.
    """
    table = hourly_sketch_table(lake, name)
    orders = (silver_stream.where(F.col("OrderID").isNotNull())
              .withColumn("order_time", order_time(F.col("OrderDate")))
              .where(F.col("order_time").isNotNull()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("hour", floor_seconds(F.col("order_time"), 3600))
                .groupBy("Country", "hour")
                .agg(F.hll_sketch_agg("OrderID", HLL_LG_K).alias("sketch")))
        table.merge_batch(rows, batch_id)

    return _start(orders, lake, name, handle, available_now)


def hourly_distinct_estimates(table: DataFrame) -> DataFrame:
    return table.select("Country", "hour",
                        F.hll_sketch_estimate("sketch").cast("long").alias("est_orders"))


# --- store sessions ---------------------------------------------------------------------

SESSION_SCHEMA = _schema(("Country", StringType()), ("StoreID", StringType()),
                         ("session_start", TimestampType()), ("last_order", TimestampType()),
                         ("orders", LongType()), ("revenue", DoubleType()))


def merge_sessions(rows: DataFrame, gap_s: int) -> DataFrame:
    """Merge order intervals into maximal sessions per store.

    Intervals sorted by start form one session while each starts at most
    ``gap_s`` after the latest end seen before it.  Rows per store are
    sessions and 30-minute groups, not orders.
    """
    store = ["Country", "StoreID", BUCKET]
    w = Window.partitionBy(*store).orderBy("session_start", "last_order")
    prev_end = F.max("last_order").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull()
                 | (F.unix_micros("session_start") - F.unix_micros(prev_end) > gap_s * 1_000_000),
                 1).otherwise(0)
    flagged = rows.withColumn("_new", new)
    islands = flagged.withColumn("_island", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return islands.groupBy(*store, "_island").agg(
        F.min("session_start").alias("session_start"),
        F.max("last_order").alias("last_order"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"))


def store_sessions_table(lake: Lakehouse, name: str, gap_s: int = 1800) -> KeyedTable:
    return KeyedTable(lake, name, SESSION_SCHEMA, ["Country", "StoreID"],
                      merge=lambda rows: merge_sessions(rows, gap_s))


def start_store_sessions(silver_stream: DataFrame, lake: Lakehouse, name: str,
                         gap_s: int = 1800, available_now: bool = False) -> StreamingQuery:
    """Sessions of orders per store separated by gaps longer than ``gap_s``;
    a late order bridging two sessions merges them."""
    table = store_sessions_table(lake, name, gap_s)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Orders within one gap-sized slot are all within the gap of each
        # other, so each slot collapses to one interval exactly.
        rows = (batch.withColumn("_slot", F.floor(F.unix_seconds("order_time") / F.lit(gap_s)))
                .groupBy("Country", "StoreID", "_slot")
                .agg(F.min("order_time").alias("session_start"),
                     F.max("order_time").alias("last_order"),
                     F.count(F.lit(1)).alias("orders"),
                     F.sum("TotalAmount").alias("revenue"))
                .drop("_slot"))
        table.merge_batch(rows, batch_id)

    return _start(timed_orders(silver_stream), lake, name, handle, available_now)


def session_rows(table: DataFrame, gap_s: int = 1800) -> DataFrame:
    return table.select("Country", "StoreID", "session_start",
                        F.timestamp_seconds(F.unix_seconds("last_order") + F.lit(gap_s))
                        .alias("session_end"), "orders", "revenue")


__all__ = [
    "timed_orders", "start_windowed_counts", "start_hot_store_alerts",
    "start_store_hourly_upsert", "start_hourly_distinct_sketch", "hourly_distinct_estimates",
    "start_store_sessions", "session_rows", "merge_sessions",
]
