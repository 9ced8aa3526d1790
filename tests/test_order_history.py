"""Jobs over prices, forecasts, arrivals and the warehouse, against plain-Python readings of the odd-rows tables."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.operators import forecasting, lateness, pricing
from orderlake.operators.payload_repair import repair_payloads
from orderlake.plans import catalog, reports, warehouse
from orderlake.plans.inputs import Inputs
from orderlake.schemas import ORDER_ITEM_SCHEMA, ORDER_SCHEMA
from orderlake.sinks.warehouse import Warehouse
from orderlake.streaming.archive import backfill_rows

from tests.pyref import ITEM_FIELDS, ORDER_FIELDS, Num, _loads, parse, records, silver_rows, text_of, unwrap
from tests.test_reports_reference import close, order_time

DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def log(odd_dir):
    """Distinct records of the two order topics: (topic, partition, offset) -> (payload text, time)."""
    rows = records(f"{odd_dir}/topic_messages.parquet", {"orders", "orderitems"})
    return {(r["topic"], r["partition"], r["offset"]): (unwrap(text_of(r["value"])), r["timestamp"]) for r in rows}


def typed(log, topic, fields):
    return {key[1:]: (parse(text, fields), at) for key, (text, at) in log.items() if key[0] == topic}


def test_price_elasticity(spark, odd_dir, log):
    items, orders = typed(log, "orderitems", ITEM_FIELDS), typed(log, "orders", ORDER_FIELDS)
    seen, sold = defaultdict(dict), {}
    for row, at in items.values():
        if row[2] is not None and row[5] is not None:
            seen[row[2]][row[5]] = min(at, seen[row[2]].get(row[5], at))
        if row[0] is not None and row[2] is not None:
            sold[row] = min(at, sold.get(row, at))
    latest = max(at for _, at in items.values())
    countries = defaultdict(set)
    for row, _ in orders.values():
        if row[0] is not None:
            countries[row[0]].add(row[4])
    wanted = {}
    for item, prices in seen.items():
        steps = sorted((at, price) for price, at in prices.items())
        for k in range(1, len(steps)):
            (start, old), (at, new) = steps[k - 1: k + 1]
            end = steps[k + 1][0] if k + 1 < len(steps) else latest
            for row, t in sold.items():
                if row[2] == item and start <= t and (t < end or end == latest == t or k + 1 == len(steps)):
                    for country in countries.get(row[1], ()):
                        sides = wanted.setdefault((country, item, new), [at, old, 0, 0, (at - start) / DAY, (end - at) / DAY])
                        sides[2 + (t >= at)] += row[4] or 0
    got = {(r.Country, r.ItemID, r.new_price): r for r in reports.item_price_elasticity(spark, odd_dir).collect()}
    assert set(got) == set(wanted) and wanted
    for key, (at, old, before, after, days_before, days_after) in wanted.items():
        r = got[key]
        assert (r.changed_at.replace(tzinfo=timezone.utc), r.old_price, r.units_before, r.units_after) == (at.replace(tzinfo=timezone.utc), old, before, after)
        assert close(r.days_before, days_before) and close(r.days_after, days_after)
        rate = before / days_before if days_before else 0
        wanted_elasticity = ((after / days_after - rate) / rate) / ((key[2] - old) / old) if rate and days_after and old and key[2] != old else None
        assert close(r.elasticity, wanted_elasticity)


def test_price_periods_include_their_start_but_not_their_end(spark):
    at = lambda hour: datetime(2026, 10, 1, hour)
    line = lambda n, price, hour: (f"line{n}", "o1", "7", "Soup", 1, price, float(price), at(hour))
    rows = [line(1, 10, 0), line(2, 12, 6), line(3, 12, 12), ("line4", "o1", "7", "Soup", 5, None, None, at(6))]
    items = spark.createDataFrame(rows, "OrderItemID string, OrderID string, ItemID string, ItemName string, Quantity int, UnitPrice int, TotalPrice double, timestamp timestamp")
    orders = spark.createDataFrame([("o1", "UK"), ("o1", "UK"), ("o1", None)], "OrderID string, Country string")
    got = pricing.price_elasticity(items, orders).collect()
    assert {(r.Country, r.units_before, r.units_after, r.days_before, r.days_after) for r in got} == {("UK", 1, 7, 0.25, 0.25), (None, 1, 7, 0.25, 0.25)}


def daily_orders(counts, store="7"):
    """Made-up orders: so many on each day."""
    return [(f"o{day}-{i}", f"{date(2026, 7, 1) + day * DAY} 12:00:00", store, "UK-7", "UK", "Cash", 1.0) for day, n in counts.items() for i in range(n)]


def test_forecast_accuracy(spark, odd_dir, log):
    daily = Counter()
    for row in {row for row, _ in typed(log, "orders", ORDER_FIELDS).values() if row[0] is not None and order_time(row[1])}:
        daily[row[4], row[2], order_time(row[1]).date()] += 1
    first, last = min(d for *_, d in daily), max(d for *_, d in daily)
    cutoffs, cut = [], last - 14 * DAY
    while (cut - first).days + 1 >= 56:
        cutoffs.append(cut)
        cut -= 14 * DAY
    got = {(r.Country, r.StoreID): tuple(r)[2:] for r in catalog.order_forecast_accuracy(spark, odd_dir).collect()}
    assert set(got) == ({(c, s) for c, s, _ in daily} if cutoffs else set())
    for (country, store), found in got.items():
        errors, actual = [], 0
        for cut in cutoffs:
            for day in (cut + n * DAY for n in range(1, 15)):
                past = sum(daily[country, store, day - 7 * w * DAY] for w in range(1, 11) if cut - 56 * DAY < day - 7 * w * DAY <= cut)
                actual += daily[country, store, day]
                errors.append(past / 8 - daily[country, store, day])
        assert found[:2] == (len(errors), actual)
        assert close(found[2], sum(errors) / len(errors)) and close(found[3], sum(map(abs, errors)) / len(errors))


def test_later_orders_change_no_earlier_forecast(spark):
    counts = {day: day % 5 for day in range(98)} | {97: 1}
    more = counts | {day: 40 for day in range(70, 98)}  # all after the earliest cut-off but one
    frames = [spark.createDataFrame(daily_orders(c), ORDER_SCHEMA) for c in (counts, more)]
    before, after = ({r.day: r.forecast for r in forecasting.backtest_daily_orders(f).collect()} for f in frames)
    start = date(2026, 7, 1)
    early = [start + day * DAY for day in range(56, 84)]
    assert [before.get(d, 0) for d in early[:14]] == [after.get(d, 0) for d in early[:14]]
    assert min(before) >= start + 56 * DAY and max(before) <= start + 97 * DAY
    assert forecasting.forecast_accuracy(spark.createDataFrame(daily_orders({d: 1 for d in range(69)}), ORDER_SCHEMA)).count() == 0


def test_late_order_impact(spark, odd_dir, log):
    arrived = {}
    for r in pq.read_table(f"{odd_dir}/topic_arrivals.parquet").to_pylist():
        if r["topic"] == "orders" and r["arrived_at"] is not None:
            key = r["partition"], r["offset"]
            arrived[key] = min(r["arrived_at"], arrived.get(key, r["arrived_at"]))
    first = {}
    for key, (row, _) in typed(log, "orders", ORDER_FIELDS).items():
        if row[0] is not None and key in arrived:
            first[row] = min(arrived[key], first.get(row, arrived[key]))
    wanted = defaultdict(lambda: [0, 0.0, 0, 0.0, float("-inf")])
    for row, at in first.items():
        ordered = order_time(row[1])
        if ordered:
            delay = (at.replace(tzinfo=timezone.utc) - ordered).total_seconds()
            day = wanted[ordered.date()]
            day[0] += 1
            day[1] += row[6] or 0
            day[2] += delay > 3600
            day[3] += (row[6] or 0) * (delay > 3600)
            day[4] = max(day[4], delay)
    got = {r.day: tuple(r)[1:] for r in reports.late_order_impact(spark, odd_dir).collect()}
    assert set(got) == set(wanted) and any(w[2] for w in wanted.values())
    assert all(close(a, b) for day in got for a, b in zip(got[day], wanted[day]))


def test_late_retry_does_not_make_an_order_late(spark):
    order = ("o1", "2026-10-01 12:00:00", "7", "UK-7", "UK", "Cash", 5.0)
    orders = spark.createDataFrame([(0, n, *order) for n in range(2)], f"partition int, offset long, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ORDER_SCHEMA)}")
    arrivals = spark.createDataFrame([(0, 0, datetime(2026, 10, 1, 13)), (0, 1, datetime(2026, 10, 3))], "partition int, offset long, arrived_at timestamp")
    assert [tuple(r)[1:] for r in lateness.late_order_impact(orders, arrivals).collect()] == [(1, 5.0, 0, 0.0, 3600.0)]


def repaired(text, fields):
    """Field -> text, by the two readings; ``text`` is an unwrapped payload."""
    try:
        pairs = []
        object_ = _loads(text or "")
        json.loads(text, parse_int=Num, parse_float=Num, object_pairs_hook=lambda p: pairs.append(p) or dict(p))
    except ValueError:
        return {}
    if not isinstance(object_, dict):
        return {}
    out = {}
    for (name, kind), silver in zip(fields, parse(text, fields)):
        alike = [(n, v) for n, v in pairs[-1] if n.lower() == name.lower()]
        exact = [v for n, v in alike if n == name]
        value = exact[0] if exact else alike[0][1] if len(alike) == 1 else None
        if silver is None and isinstance(value, str):
            whole, number = r"-?(0|[1-9]\d*)", r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
            if kind == "s" or re.fullmatch(whole if kind == "i" else number, value):
                out[name] = str(value)
    return out


def test_payload_repair(spark, odd_dir, log):
    wanted = {(*key, field, value) for key, (text, _) in log.items()
              for field, value in repaired(text, ORDER_FIELDS if key[0] == "orders" else ITEM_FIELDS).items()}
    assert {tuple(r) for r in catalog.payload_repair(spark, odd_dir).collect()} == wanted and wanted


def test_repair_of_made_up_payloads(spark):
    cases = {
        '{"orderItemID":"a","Quantity":"2","unitprice":7,"TOTALPRICE":7.50}': {"OrderItemID": "a", "Quantity": "2", "UnitPrice": "7", "TotalPrice": "7.50"},
        '{"Quantity":"2.0","UnitPrice":" 2","TotalPrice":"02"}': {},
        '{"quantity":1,"QUANTITY":2,"UnitPrice":null,"unitPrice":3}': {},
        '{"itemname":"#5 \\"x\\": \\"y\\"","Quantity":"99999999999","TotalPrice":"1e3"}': {"ItemName": '#5 "x": "y"', "TotalPrice": "1e3"},
        '{"OrderID":"a","Quantity":2} tail': {}, '["Quantity"]': {}, '{"orderid":tru': {}, "": {},
    }
    rows = spark.createDataFrame([("orderitems", 0, i, t.encode()) for i, t in enumerate(cases)], "topic string, partition int, offset long, value binary")
    got = {r.offset: r for r in repair_payloads(rows, ORDER_ITEM_SCHEMA).collect()}
    assert {i: r.recovered for i, r in got.items()} == {i: w for i, w in enumerate(cases.values()) if w}
    assert (got[0].OrderItemID, got[0].Quantity, got[0].UnitPrice, got[0].TotalPrice) == ("a", 2, 7, 7.5)


def test_sales_star(spark, odd_dir, tmp_path):
    inp = Inputs(spark, odd_dir)
    rows = lambda df: {tuple(r) for r in df.collect() if r[0] is not None}
    path = f"{odd_dir}/topic_messages.parquet"
    orders = {r for r in silver_rows(path, "orders") if r[0] is not None} | rows(backfill_rows(inp.archive_lines(), "orders", ORDER_SCHEMA))
    lines = {r for r in silver_rows(path, "orderitems") if r[0] is not None} | rows(backfill_rows(inp.archive_lines(), "orderitems", ORDER_ITEM_SCHEMA))
    by_id = defaultdict(list)
    for order in orders:
        by_id[order[0]].append(order)
    number = lambda text: int(text) if text is not None and re.fullmatch(r"[+-]?[0-9]+", text) else None
    sites = {(r.country, r.store_id): r.store_key for r in catalog.store_master_etl(spark, odd_dir).collect()}
    menu = {number(r.Id) for r in inp.menu_text().collect()} - {None}
    wanted = Counter()
    for line in lines:
        found = by_id.get(line[1], [])
        order = found[0] if len(found) == 1 else (None,) * 7
        at = order_time(order[1])
        item = number(line[2])
        wanted[line[0], line[1], {0: "none", 1: "one"}.get(len(found), "several"), at and at.replace(tzinfo=None), order[4], order[5],
               sites.get((order[4], number(order[2]))), item if item in menu else None, line[4], line[6]] += 1
    target = Warehouse("parquet", {"path": f"{tmp_path}/warehouse"})
    for _ in range(2):  # a rerun leaves one copy
        facts = warehouse.load_sales_star(spark, odd_dir, target)
    utc = lambda r: tuple(v.astimezone(timezone.utc).replace(tzinfo=None) if isinstance(v, datetime) else v for v in r)
    assert Counter(map(utc, facts.collect())) == wanted
    assert target.read(spark, "dim_store").count() == len(sites) and target.read(spark, "dim_item").count() == inp.menu_text().count()


def test_warehouse_audit(spark):
    """An id that names another order in the warehouse does not count as published."""
    from orderlake.operators import star

    order = lambda i, country, amount: (i, None, "7", "x", country, "Cash", amount)
    lake = [order("a", "UK", 1.0), order("a", "UK", 2.0), order("b", "UK", None), order("c", None, 4.0), order("c", None, 4.0), order(None, "UK", 9.0)]
    held = [order("a", "UK", 1.0), order("b", "UK", None), order("b", "UK", None), order("z", "USA", 1.0)]
    frames = [spark.createDataFrame(rows, ORDER_SCHEMA) for rows in (lake, held)]
    got = {tuple(r) for r in star.missing_by_country(star.missing_orders(*frames)).collect()}
    assert got == {("UK", 3, 1, 2.0), (None, 1, 1, 4.0)}


def test_warehouse_audit_counts_every_order(spark, odd_dir):
    orders = warehouse.all_orders(Inputs(spark, odd_dir)).groupBy("Country").count()
    audit = warehouse.warehouse_order_audit(spark, odd_dir)
    assert {(r.Country, r.lake_orders) for r in audit.collect()} == {tuple(r) for r in orders.collect()}
    assert audit.where(F.col("missing_orders") > F.col("lake_orders")).count() == 0
