"""Jobs over a topic log that is stored as a folder of files."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from orderlake.plans import archive, catalog
from orderlake.schemas import TOPIC_LOG_SCHEMA

START = datetime(2026, 10, 1, tzinfo=timezone.utc)


def payload(**fields) -> bytearray:
    return bytearray(json.dumps(json.dumps(fields)).encode())


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Made-up orders of eight stores, one line each, in a log of three files."""
    folder = str(tmp_path_factory.mktemp("folder-log"))
    rows = []
    for i in range(24):
        at = START + timedelta(hours=i)
        order = payload(OrderID=f"o{i}", OrderDate=f"{at:%Y-%m-%d %H:%M:%S}", StoreID=i % 8 + 1, GlobalID=f"UK-{i % 8 + 1}",
                        Country="UK", PaymentMethod="Cash", TotalAmount=5)
        line = payload(OrderItemID=f"l{i}", OrderID=f"o{i}", ItemID=i % 3 + 1, ItemName="Soup", Quantity=1, UnitPrice=5, TotalPrice=5)
        rows += [(None, order, "orders", 0, i, at, 0), (None, line, "orderitems", 0, i, at, 0)]
    spark.createDataFrame(rows, TOPIC_LOG_SCHEMA).repartition(3).write.parquet(f"{folder}/topic_messages.parquet")
    spark.createDataFrame([(f"{i:03}", "Soup", "5") for i in (1, 2, 3)], "Id string, Item string, Price string").write.parquet(f"{folder}/menu.parquet")
    return folder


def test_raw_archive_takes_every_file(spark, data_dir):
    found = archive.raw_archive_ingest(spark, data_dir).collect()
    hours = [int((START + timedelta(hours=i)).timestamp()) for i in range(24)]
    assert sorted((r.topic, r.epoch) for r in found) == sorted((t, h) for t in ("orders", "orderitems") for h in hours)
    assert {json.loads(r.value)["OrderID"] for r in found} == {f"o{i}" for i in range(24)}


def test_store_clusters_take_every_file(spark, data_dir):
    found = catalog.store_clusters(spark, data_dir).collect()
    assert sorted((r.StoreID, r.orders) for r in found) == [(str(i), 3) for i in range(1, 9)]
