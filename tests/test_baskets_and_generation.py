"""Market baskets against brute-force enumeration, order generation
invariants, the raw archive layout, and plan shapes."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.operators import baskets, generate
from orderlake.plans.inputs import Inputs
from orderlake.schemas import ORDER_ITEM_SCHEMA
from orderlake.sources.topics import TopicLog
from orderlake.streaming.archive import read_archive, start_raw_archive
from orderlake.streaming.lakehouse import Lakehouse

from tests.pyref import records, text_of, unwrap


@pytest.fixture(scope="module")
def basket_lines(spark):
    # Made-up order lines: 300 baskets over 8 items, with a repeated item in
    # a basket, a reused order id, and rows missing ids.
    rng = random.Random(7)
    rows = []
    for b in range(300):
        items = rng.sample(range(1, 9), rng.randint(1, 4))
        if b % 10 == 0:
            items.append(items[0])
        for k, item in enumerate(items):
            rows.append((f"li-{b}-{k}", f"o-{b % 290}", str(item), f"item {item}", 1, 10, 10.0))
    rows += [(None, "o-1", "3", "x", 1, 1, 1.0), ("li-x", None, "3", "x", 1, 1, 1.0),
             ("li-y", "o-2", None, "x", 1, 1, 1.0)]
    return spark.createDataFrame(rows, ORDER_ITEM_SCHEMA)


def _brute_baskets(df):
    out = {}
    for r in df.collect():
        if r.OrderItemID and r.OrderID and r.ItemID:
            out.setdefault(r.OrderID, set()).add(r.ItemID)
    return out


def _freq(bsk, items):
    return sum(1 for s in bsk.values() if set(items) <= s)


def test_frequent_itemsets_exact(spark, basket_lines):
    bsk = _brute_baskets(basket_lines)
    n = len(bsk)
    min_count = math.ceil(0.05 * n)
    universe = sorted({i for s in bsk.values() for i in s})
    expected = {}
    for k in range(1, len(universe) + 1):
        for combo in itertools.combinations(universe, k):
            f = _freq(bsk, combo)
            if f >= min_count:
                expected[tuple(sorted(combo))] = f
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(basket_lines, 0.05).collect()}
    assert got == expected


def test_rules_and_pairs_exact(spark, basket_lines):
    bsk = _brute_baskets(basket_lines)
    n = len(bsk)
    min_count = math.ceil(0.05 * n)
    got_rules = {(tuple(r.antecedent), r.consequent): r for r in
                 baskets.association_rules(basket_lines, 0.05, 0.2).collect()}
    universe = sorted({i for s in bsk.values() for i in s})
    expected = {}
    for k in range(2, len(universe) + 1):
        for combo in itertools.combinations(universe, k):
            full = _freq(bsk, combo)
            if full < min_count:
                continue
            for y in combo:
                x = tuple(sorted(set(combo) - {y}))
                conf = full / _freq(bsk, x)
                if conf >= 0.2:
                    expected[(x, y)] = (conf, full / n, conf / (_freq(bsk, (y,)) / n))
    assert set(got_rules) == set(expected)
    for key, (conf, sup, lift) in expected.items():
        r = got_rules[key]
        assert math.isclose(r.confidence, conf) and math.isclose(r.support, sup) and math.isclose(r.lift, lift)
    pairs = {(r.item_a, r.item_b): r for r in baskets.item_pair_affinity(basket_lines, 5).collect()}
    for a, b in itertools.combinations(universe, 2):
        nab = _freq(bsk, (a, b))
        if nab >= 5:
            r = pairs[(a, b)]
            na, nb = _freq(bsk, (a,)), _freq(bsk, (b,))
            assert r.pair_count == nab and math.isclose(r.confidence_ab, nab / na)
            assert math.isclose(r.lift, (nab / n) / ((na / n) * (nb / n)))
        else:
            assert (a, b) not in pairs


def test_generated_orders_hold_invariants(spark, small_dir):
    menu = Inputs(spark, small_dir).menu()
    orders, lines = generate.generate_orders(spark, menu, 200, seed=3, base_time="2026-10-01 12:00:00")
    o = orders.collect()
    li = lines.collect()
    assert Counter(r.Country for r in o) == {"India": 200, "USA": 200, "UK": 200}
    assert len({r.OrderID for r in o}) == 600 and len({r.OrderItemID for r in li}) == len(li)
    by_order = Counter(r.OrderID for r in li)
    assert all(1 <= by_order[r.OrderID] <= 5 for r in o)
    prices = {r.Id: (r.Item, r.Price) for r in menu.collect()}
    totals = Counter()
    for r in li:
        assert 1 <= r.Quantity <= 3 and prices[r.ItemID] == (r.ItemName, r.UnitPrice)
        assert r.TotalPrice == r.Quantity * r.UnitPrice
        totals[r.OrderID] += r.TotalPrice
    for r in o:
        assert 1 <= r.StoreID <= 50 and r.PaymentMethod in generate.PAYMENT_METHODS
        assert r.GlobalID == f"{r.Country[:3]}-{r.StoreID}" and r.TotalAmount == totals[r.OrderID]
        minutes = int(r.OrderDate[14:16])
        assert r.OrderDate[:14] == "2026-10-01 12:" and 2 <= minutes <= 10 and r.OrderDate[17:] == "00"
    again, _ = generate.generate_orders(spark, menu, 200, seed=3, base_time="2026-10-01 12:00:00")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, o))


def test_generation_fails_on_menu_gap(spark, small_dir):
    menu = Inputs(spark, small_dir).menu().where(F.col("Id") != 2)
    orders, lines = generate.generate_orders(spark, menu, 200, seed=3)
    with pytest.raises(Exception, match="not in the menu"):
        lines.collect()


def test_raw_archive_layout_and_file_cap(spark, odd_dir):
    lake = Lakehouse.fresh(spark, "t_archive")
    uri = lake.staging("archive")
    q = start_raw_archive(spark, TopicLog.in_folder(odd_dir), uri, lake.checkpoint("archive", "raw"),
                          max_lines=200, available_now=True)
    q.awaitTermination()
    got = Counter(tuple(r) for r in read_archive(spark, uri).select("topic", "epoch", "value").collect())
    expected = Counter()
    for r in records(f"{odd_dir}/topic_messages.parquet", {"orders", "orderitems"}):
        if r["value"] is None:
            continue
        text = text_of(r["value"])
        line = unwrap(text)
        epoch = int(r["timestamp"].timestamp()) // 3600 * 3600
        expected[(r["topic"], epoch, text if line is None else line)] += 1
    clean = Counter({k: v for k, v in expected.items() if "\n" not in k[2] and "\r" not in k[2]})
    assert Counter({k: v for k, v in got.items() if k in clean or k[2] == ""}) == clean
    local = uri.replace("file:", "")
    for dirpath, _, files in os.walk(local):
        for f in files:
            if f.startswith("part-"):
                with open(os.path.join(dirpath, f), encoding="utf-8", errors="replace") as fh:
                    assert sum(1 for _ in fh) <= 200 + 5


def test_archive_files_follow_the_data(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/topic_messages.parquet")
    log.repartition(8).write.parquet(f"{tmp_path}/log")  # every task has records of every hour
    start_raw_archive(spark, TopicLog(path=f"{tmp_path}/log"), f"{tmp_path}/archive", f"{tmp_path}/checkpoint",
                      bucket_s=30 * 86400, max_lines=100, available_now=True).awaitTermination()
    buckets = log.where("topic in ('orders', 'orderitems') and value is not null").select(
        "topic", F.floor(F.unix_seconds("timestamp") / (30 * 86400)), F.floor(F.col("offset") / 100)).distinct().count()
    files = [f for _, _, names in os.walk(f"{tmp_path}/archive") for f in names if f.startswith("part-")]
    lines = log.where("topic in ('orders', 'orderitems') and value is not null").count()
    assert len(files) <= buckets + lines // 100


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_ingest_has_no_shuffle(spark, small_dir):
    from orderlake.plans import reports

    for job in (reports.sales_by_store, reports.top_items_by_country, reports.late_records,
                reports.order_total_reconcile, reports.payload_quarantine_rows):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    from orderlake.operators.silver import silver_orders
    from orderlake.streaming.ingest import bronze_envelope

    bronze = bronze_envelope(spark.read.parquet(f"{small_dir}/topic_messages.parquet"))
    assert "Exchange" not in _plan(silver_orders(bronze.where(F.col("topic") == "orders")))


def test_catalog_join_is_broadcast(spark, small_dir):
    from orderlake.plans import reports

    plan = _plan(reports.price_change_audit(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
