"""Streaming jobs against batch or brute-force results, restarts and
checkpoint pairing."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.operators import sales
from orderlake.plans.inputs import Inputs
from orderlake.sources.topics import TopicLog
from orderlake.streaming.ingest import IngestSettings, run_ingest
from orderlake.streaming.lakehouse import CheckpointMismatch, Lakehouse, SchemaConflict

from tests.pyref import  records
from tests.test_reports_reference import order_time


def _counter(df):
    return Counter(tuple(r) for r in df.collect())


def _land(spark, df, folder, name):
    df.write.mode("errorifexists").parquet(f"{folder}/{name}")


def test_restart_counts_and_checkpoint_pairing(spark, small_dir):
    log_rows = spark.read.parquet(f"{small_dir}/topic_messages.parquet")
    cut = F.to_timestamp(F.lit("2026-11-15 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    landing = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    _land(spark, log_rows.where(F.col("timestamp") < cut), landing, "part1")
    log_files = TopicLog(path=landing, options={"recursiveFileLookup": "true"})
    lake = Lakehouse.fresh(spark, "t_restart")
    counts = []
    for step in range(3):
        if step == 2:
            _land(spark, log_rows.where(F.col("timestamp") >= cut), landing, "part2")
        run_ingest(spark, Lakehouse(spark, lake.root, lake.database), log_files)
        counts.append(lake.read("silver_orders").count())
    expected = Inputs(spark, small_dir).silver_orders()
    n = expected.count()
    assert counts[0] == counts[1] and counts[2] == n
    assert _counter(lake.read("silver_orders")) == _counter(expected)
    # A checkpoint that belongs to another table is refused.
    with pytest.raises(CheckpointMismatch):
        lake.pair("silver_orders", lake.checkpoint("silver", "orderitems"))
    # A fresh checkpoint on a table that already holds rows is refused.
    with pytest.raises(CheckpointMismatch):
        other = Lakehouse(spark, lake.root, lake.database)
        other.pair("silver_orders", lake.checkpoint("silver", "elsewhere"))


def test_schema_growth_and_type_change(spark, small_dir):
    from orderlake.streaming.ingest import BRONZE_POSITION_SCHEMA
    from pyspark.sql.types import StringType, StructField, StructType

    lake = Lakehouse.fresh(spark, "t_growth")
    run_ingest(spark, lake, TopicLog.in_folder(small_dir), IngestSettings(tables=("orders",)), silver=False)
    lake.ensure_columns("bronze_orders", BRONZE_POSITION_SCHEMA)
    cols = lake.read("bronze_orders").columns
    assert cols[-2:] == ["partition", "offset"]
    assert lake.read("bronze_orders").where(F.col("offset").isNotNull()).count() == 0
    with pytest.raises(SchemaConflict):
        lake.ensure_columns("bronze_orders", StructType([StructField("producer_timestamp", StringType())]))


def test_live_reports_merge_across_restarts(spark, small_dir):
    """Two arrivals, each drained by a restarted report stream: late orders of
    the second part merge into windows and sessions written by the first."""
    from orderlake.streaming import order_streams as live

    log_rows = spark.read.parquet(f"{small_dir}/topic_messages.parquet")
    cut = F.to_timestamp(F.lit("2026-11-15 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    landing = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    log = TopicLog(path=landing, options={"recursiveFileLookup": "true"})
    lake = Lakehouse.fresh(spark, "t_live")
    settings = IngestSettings(tables=("orders",))
    for step, part in enumerate((log_rows.where(F.col("timestamp") < cut),
                                 log_rows.where(F.col("timestamp") >= cut))):
        _land(spark, part, landing, f"part{step}")
        again = Lakehouse(spark, lake.root, lake.database)
        run_ingest(spark, again, log, settings)
        silver = spark.readStream.table(f"{lake.database}.silver_orders")
        for q in (live.start_windowed_counts(silver, again, "w15", 900, available_now=True),
                  live.start_store_sessions(silver, again, "sessions", 1800, available_now=True)):
            q.awaitTermination()
    got = live.windowed_counts_table(lake, "w15").read().select("Country", "window_start", "orders", "revenue")
    timed = sales.with_order_day(Inputs(spark, small_dir).orders())
    start = F.timestamp_seconds(F.floor(F.unix_seconds("order_time") / 900) * 900)
    expected = (timed.groupBy("Country", start.alias("window_start"))
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalAmount").alias("revenue")))
    assert _counter(got) == _counter(expected)
    sessions = live.store_sessions_table(lake, "sessions").read()
    assert sessions.agg(F.sum("orders")).first()[0] == timed.count()
