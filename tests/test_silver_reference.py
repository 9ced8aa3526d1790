"""Typed rows from the whole topic log against the plain-Python rules, and
the streamed layers against the batch parse."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.plans.inputs import Inputs
from orderlake.sources.topics import TopicLog
from orderlake.streaming.ingest import IngestSettings, bronze_rows, run_ingest
from orderlake.streaming.lakehouse import Lakehouse

from tests.pyref import records, silver_rows, text_of


def _counter(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_batch_silver_matches_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    inp = Inputs(spark, folder)
    path = inp.path("topic_messages")
    assert _counter(inp.silver_orders()) == silver_rows(path, "orders")
    assert _counter(inp.silver_order_items()) == silver_rows(path, "orderitems")


def test_streamed_layers_match_batch(spark, odd_dir):
    lake = Lakehouse.fresh(spark, "t_ingest")
    run_ingest(spark, lake, TopicLog.in_folder(odd_dir), IngestSettings())
    inp = Inputs(spark, odd_dir)
    path = inp.path("topic_messages")
    expected_bronze = Counter()
    for r in records(path, {"orders", "orderitems"}):
        micros = round(r["timestamp"].timestamp() * 1_000_000)
        expected_bronze[(f"bronze_{r['topic']}", text_of(r["value"]), micros)] += 1
    got = bronze_rows(lake).select("table", "value", F.unix_micros("producer_timestamp")).collect()
    got_bronze = Counter(tuple(r) for r in got)
    assert got_bronze == expected_bronze
    assert _counter(lake.read("silver_orders")) == silver_rows(path, "orders")
    assert _counter(lake.read("silver_orderitems")) == silver_rows(path, "orderitems")


def test_rerun_without_input_adds_nothing(spark, small_dir):
    lake = Lakehouse.fresh(spark, "t_rerun")
    log = TopicLog.in_folder(small_dir)
    run_ingest(spark, lake, log)
    n = lake.read("silver_orders").count()
    run_ingest(spark, Lakehouse(spark, lake.root, lake.database), log)
    assert lake.read("silver_orders").count() == n
