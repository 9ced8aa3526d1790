"""Keyed tables merged batch by batch: overlapping batches and replays give the
same rows as one merge of everything."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from orderlake.sinks.upsert import BatchTable, KeyedTable, min_of, sum_of, utc_day_number
from orderlake.schemas import ORDER_SCHEMA
from orderlake.sources.topics import TopicLog, kafka_options
from orderlake.streaming.lakehouse import CheckpointMismatch, Lakehouse
from orderlake.streaming.order_streams import (
    SESSION_SCHEMA,
    hot_store_alerts_table,
    merge_sessions,
    start_hot_store_alerts,
    start_store_hourly_upsert,
    store_window_counts_table,
)

SCHEMA = StructType([StructField("k", StringType()), StructField("t", TimestampType()),
                     StructField("n", LongType()), StructField("v", DoubleType())])


def _batch(spark, rows):
    df = spark.createDataFrame(rows, "k string, s long, n long, v double")
    return df.select("k", F.timestamp_seconds("s").alias("t"), "n", "v")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_bucketed_merge_with_overlap_and_replay(spark):
    lake = Lakehouse.fresh(spark, "t_keyed")
    for bucket_by in (None, utc_day_number("t")):
        name = "hash" if bucket_by is None else "days"
        table = KeyedTable(lake, name, SCHEMA, ["k", "t"], {"n": sum_of, "v": sum_of},
                           buckets=4, bucket_by=bucket_by)
        b0 = _batch(spark, [("a", 0, 1, 1.0), ("b", 86400, 2, None), (None, 0, 1, 1.0)])
        b1 = _batch(spark, [("a", 0, 5, 2.0), ("c", 3 * 86400, 1, 1.0), (None, 0, 1, None)])
        table.merge_batch(b0, 0)
        table.merge_batch(b1, 1)
        table.merge_batch(b1, 1)  # a replayed batch changes nothing
        everything = b0.unionByName(b1)
        expected = everything.groupBy("k", "t").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
        assert _rows(table.read()) == _rows(expected)


def test_batches_are_reduced_when_read(spark):
    lake = Lakehouse.fresh(spark, "t_log")
    log = BatchTable(lake, "log", SCHEMA, ["k"], {"t": min_of, "n": sum_of, "v": sum_of})
    b0 = _batch(spark, [("a", 10, 1, 1.0), ("b", 5, 2, 2.0)])
    b1 = _batch(spark, [("a", 3, 1, None), ("c", 7, 1, 1.0)])
    b2 = _batch(spark, [("c", 1, 4, 4.0)])
    log.merge_batch(b0, 0)
    log.merge_batch(b1, 1)
    log.merge_batch(b2, 2)
    log.merge_batch(b2, 2)
    everything = b0.unionByName(b1).unionByName(b2)
    expected = everything.groupBy("k").agg(F.min("t").alias("t"), F.sum("n").alias("n"),
                                           F.sum("v").alias("v"))
    assert _rows(log.read().select("k", "t", "n", "v")) == _rows(expected)


def test_sessions_merge_across_batches(spark):
    lake = Lakehouse.fresh(spark, "t_sessions")
    table = KeyedTable(lake, "sessions", SESSION_SCHEMA, ["Country", "StoreID"], buckets=4,
                       merge=lambda rows: merge_sessions(rows, 1800))

    def intervals(times):
        df = spark.createDataFrame([("USA", "17", t) for t in times], "Country string, StoreID string, s long")
        return df.select("Country", "StoreID", F.timestamp_seconds("s").alias("session_start"),
                         F.timestamp_seconds("s").alias("last_order"),
                         F.lit(1).cast("long").alias("orders"), F.lit(10.0).alias("revenue"))

    table.merge_batch(intervals([0, 1000, 4000]), 0)
    assert table.read().count() == 2
    # A late order 25 minutes after the first session and before the second
    # bridges them: they merge into one.
    table.merge_batch(intervals([2500]), 1)
    rows = table.read().collect()
    assert len(rows) == 1 and rows[0].orders == 4 and rows[0].revenue == 40.0
    # An order far away starts its own session.
    table.merge_batch(intervals([20000]), 2)
    assert table.read().count() == 2


def test_daily_gold_table_rerun_replaces_only_its_days(spark, small_dir):
    from orderlake.plans.inputs import Inputs
    from orderlake.plans.reports import publish_store_daily_revenue

    lake = Lakehouse.fresh(spark, "t_gold")
    orders = Inputs(spark, small_dir).orders()
    full = _rows(publish_store_daily_revenue(lake, orders))
    # Rebuild one week from fewer orders: only that week changes.
    fewer = orders.where(F.col("StoreID") != "17")
    after = _rows(publish_store_daily_revenue(lake, fewer, "2026-11-02", "2026-11-08"))
    import datetime as dt
    lo, hi = dt.date(2026, 11, 2), dt.date(2026, 11, 8)
    outside = Counter({k: v for k, v in full.items() if not lo <= k[2] <= hi})
    assert Counter({k: v for k, v in after.items() if not lo <= k[2] <= hi}) == outside
    inside = Counter({k: v for k, v in after.items() if lo <= k[2] <= hi})
    assert inside and all(k[1] != "17" for k in inside)
    # A day whose orders are all gone loses its rows, and only that day.
    gone = orders.where(~F.col("OrderDate").startswith("2026-11-03"))
    left = _rows(publish_store_daily_revenue(lake, gone, "2026-11-03", "2026-11-03"))
    assert left == Counter({k: v for k, v in after.items() if k[2] != dt.date(2026, 11, 3)}) != after


def test_append_new_keys_twice_appends_once(spark):
    from orderlake.sinks.warehouse import Warehouse, append_new_keys, publish

    lake = Lakehouse.fresh(spark, "t_wh")
    wh = Warehouse("parquet", {"path": lake.staging("warehouse")})
    start = spark.createDataFrame([("a", 1), ("b", 2)], "OrderID string, n int")
    publish(start, wh, "orders")
    source = spark.createDataFrame([("b", 9), ("c", 3), ("c", 4), ("d", 5)], "OrderID string, n int")
    append_new_keys(spark, source, wh, "orders", "OrderID")
    first = _rows(wh.read(spark, "orders"))
    append_new_keys(spark, source, wh, "orders", "OrderID")
    assert _rows(wh.read(spark, "orders")) == first
    assert first == Counter({("a", 1): 1, ("b", 2): 1, ("c", 3): 1, ("c", 4): 1, ("d", 5): 1})
    # Publishing twice leaves one copy.
    publish(source, wh, "snapshot")
    publish(source, wh, "snapshot")
    assert _rows(wh.read(spark, "snapshot")) == _rows(source)


def _orders_stream(spark, folder, minutes):
    """A stream of made-up orders of one store, all in the given minutes."""
    rows = [(f"o-{m}-{i}", f"2026-10-01 00:{m:02d}:{i:02d}", "7", "UK-7", "UK", "Cash", 1.0) for m, n in minutes.items() for i in range(n)]
    spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(ORDER_SCHEMA).parquet(folder)


def test_alert_survives_a_crash_between_its_two_tables(spark, monkeypatch):
    lake = Lakehouse.fresh(spark, "t_alert")
    folder = lake.staging("orders")
    stream = _orders_stream(spark, folder, {0: 3, 10: 8})
    merge = KeyedTable.merge_batch

    def crash(table, batch, batch_id):
        if table.table.endswith("_alerts"):
            raise RuntimeError("lost before the alert was written")
        merge(table, batch, batch_id)

    monkeypatch.setattr(KeyedTable, "merge_batch", crash)
    with pytest.raises(StreamingQueryException):
        start_hot_store_alerts(stream, lake, "hot", available_now=True).awaitTermination()
    monkeypatch.setattr(KeyedTable, "merge_batch", merge)
    start_hot_store_alerts(stream, lake, "hot", available_now=True).awaitTermination()
    alerts = lambda: sorted((r.orders, r.alerted_at_batch) for r in hot_store_alerts_table(lake, "hot").read().collect())
    assert alerts() == [(8, 0)]
    # More orders raise the other window; the first alert stays as it was.
    start_hot_store_alerts(_orders_stream(spark, folder, {1: 6, 11: 2}), lake, "hot", available_now=True).awaitTermination()
    assert alerts() == [(8, 0), (9, 1)]
    assert sorted(r.orders for r in store_window_counts_table(lake, "hot").read().collect()) == [9, 10]


def test_live_report_refuses_a_fresh_checkpoint(spark):
    lake = Lakehouse.fresh(spark, "t_pair")
    stream = _orders_stream(spark, lake.staging("orders"), {0: 3})
    start_store_hourly_upsert(stream, lake, available_now=True).awaitTermination()
    lake.checkpoint = lambda layer, table: f"{lake.root}/other/{layer}/{table}"
    with pytest.raises(CheckpointMismatch):
        start_store_hourly_upsert(stream, lake, available_now=True)


def test_kafka_start_position_is_passed_on():
    log = TopicLog("broker:9092", "kafka", options={"maxOffsetsPerTrigger": "1000"})
    assert kafka_options(log, pattern="order.*", start="latest") == {
        "kafka.bootstrap.servers": "broker:9092", "startingOffsets": "latest", "subscribePattern": "order.*", "maxOffsetsPerTrigger": "1000"}
    assert kafka_options(log, topics=["orders", "orderitems"])["subscribe"] == "orders,orderitems"
