"""Net sales, revenue drivers, double charges, payload fields and site sales, against plain-Python readings of the odd-rows tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from orderlake.operators import double_charges, net_sales, stores
from orderlake.plans import reports, warehouse
from orderlake.schemas import ORDER_ITEM_SCHEMA, ORDER_SCHEMA
from orderlake.streaming.archive import backfill_rows

from tests.pyref import ITEM_FIELDS, ORDER_FIELDS, Num, _loads, parse, records, text_of, unwrap
from tests.test_reports_reference import close, order_time


@pytest.fixture(scope="module")
def log(odd_dir):
    """Distinct records of all topics: (topic, partition, offset) -> (payload text, time)."""
    return {(r["topic"], r["partition"], r["offset"]): (unwrap(text_of(r["value"])), r["timestamp"]) for r in records(f"{odd_dir}/topic_messages.parquet")}


def latest(log, topic, fields, optional):
    """Distinct typed rows with an id -> the optional field of the latest record, and the first time."""
    found = defaultdict(list)
    for (name, partition, offset), (text, at) in log.items():
        if name == topic:
            *row, extra = parse(text, [*fields, optional])
            if row[0] is not None:
                found[tuple(row)].append(((at, partition, offset), extra))
    return {row: (max(seen, key=lambda s: s[0])[1], min(seen, key=lambda s: s[0])[0][0]) for row, seen in found.items()}


@pytest.fixture(scope="module")
def orders(log):
    return latest(log, "orders", ORDER_FIELDS, ("Status", "s"))


@pytest.fixture(scope="module")
def lines(log):
    return latest(log, "orderitems", ITEM_FIELDS, ("DiscountApplied", "d"))


def agree(got, wanted):
    assert set(got) == set(wanted) and wanted
    for key, values in wanted.items():
        assert all(close(a, b) for a, b in zip(got[key], values, strict=True)), (key, got[key], values)


def test_net_revenue(spark, odd_dir, orders, lines):
    by_id = defaultdict(list)
    for row, (status, _) in orders.items():
        by_id[row[0]].append((row[4], order_time(row[1]) and order_time(row[1]).date(), status))
    wanted = defaultdict(lambda: [0.0] * 4)
    for row, (discount, _) in lines.items():
        country, day, status = by_id[row[1]][0] if len(by_id.get(row[1], ())) == 1 else (None, None, None)
        total, sums = row[6] or 0.0, wanted[country, day]
        off = total * discount if discount is not None and 0 <= discount <= 1 else 0.0
        parts = (total, total, 0.0, 0.0) if status == "Cancelled" else (total, 0.0, off, total - off)
        sums[:] = [a + b for a, b in zip(sums, parts)]
    agree({(r.Country, r.day): tuple(r)[2:] for r in reports.net_revenue_daily(spark, odd_dir).collect()}, wanted)


def test_net_revenue_takes_the_latest_status(spark):
    at = lambda hour: datetime(2026, 12, 1, hour)
    order = lambda n, status, hour: ("o1", "2026-12-01 10:00:00", "1", "UK-1", "UK", "Cash", 10.0, status, 0, n, at(hour))
    position = "partition int, offset long, timestamp timestamp"
    text = lambda schema: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    item = ("l1", "o1", "7", "Soup", 1, 10, 10.0, 1.5, 0, 1, at(1))
    items = spark.createDataFrame([item], f"{text(ORDER_ITEM_SCHEMA)}, DiscountApplied double, {position}")
    for rows, cancelled in (([order(1, "Cancelled", 5), order(2, "Completed", 1)], 10.0), ([order(1, "Cancelled", 1), order(2, None, 5)], 0.0)):
        (r,) = net_sales.net_revenue_daily(spark.createDataFrame(rows, f"{text(ORDER_SCHEMA)}, Status string, {position}"), items).collect()
        assert tuple(r) == ("UK", date(2026, 12, 1), 10.0, cancelled, 0.0, 10.0 - cancelled)


def test_revenue_drivers(spark, odd_dir, orders, lines):
    countries = defaultdict(set)
    for row in orders:
        countries[row[0]].add(row[4])
    sold = defaultdict(lambda: defaultdict(lambda: [0, 0.0]))
    for row, (_, at) in lines.items():
        if row[2] is not None and (row[4] or 0) > 0 and row[6] is not None:
            for country in countries.get(row[1], ()):
                item = sold[country, date(at.year, at.month, 1)][row[2]]
                item[0] += row[4]
                item[1] += row[6]
    wanted = {}
    for (country, month), items in sold.items():
        revenue, units = sum(r for _, r in items.values()), sum(u for u, _ in items.values())
        before = sold.get((country, (month - timedelta(days=1)).replace(day=1)))
        if not before:
            wanted[country, month] = (revenue, None, None, None, None)
            continue
        revenue0, units0 = sum(r for _, r in before.values()), sum(u for u, _ in before.values())
        volume = (units - units0) * revenue0 / units0
        price = sum(u * (r / u - before[i][1] / before[i][0]) for i, (u, r) in items.items() if i in before)
        wanted[country, month] = (revenue, revenue0, volume, price, revenue - revenue0 - volume - price)
    got = {(r.Country, r.month): tuple(r)[2:] for r in reports.revenue_change_drivers(spark, odd_dir).collect()}
    assert set(got) == set(wanted) and any(v[1] is not None for v in wanted.values())
    for key, values in wanted.items():
        assert all(a == b or abs(a - b) < 0.0051 for a, b in zip(got[key], values, strict=True)), (key, got[key], values)


def test_double_charges(spark, mid_dir):
    log = {(r["topic"], r["partition"], r["offset"]): (unwrap(text_of(r["value"])), r["timestamp"]) for r in records(f"{mid_dir}/topic_messages.parquet", {"orders", "orderitems"})}
    orders, baskets = latest(log, "orders", ORDER_FIELDS, ("Status", "s")), defaultdict(Counter)
    for row in latest(log, "orderitems", ITEM_FIELDS, ("DiscountApplied", "d")):
        baskets[row[1]][row[2], row[4]] += 1
    ids, alike = Counter(row[0] for row in orders), defaultdict(list)
    for row in orders:
        at = order_time(row[1])
        if ids[row[0]] == 1 and at and None not in (row[4], row[2], row[6]) and baskets.get(row[0]):
            alike[row[4], row[2], row[6], frozenset(baskets[row[0]].items())].append((at.replace(tzinfo=None), row[0]))
    wanted = {(a[1], b[1], a[0], b[0]) for group in alike.values() for a, b in combinations(sorted(group), 2) if b[0] - a[0] <= timedelta(minutes=10)}
    got = [tuple(r)[2:6] for r in reports.double_charge_suspects(spark, mid_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted


def test_double_charge_limits(spark):
    """Made-up orders: equal baskets in another order, ten minutes apart and a second more."""
    order = lambda n, time, amount=9.0: (f"o{n}", f"2026-12-01 {time}", "1", "UK-1", "UK", "Cash", amount)
    orders = [order(1, "10:09:59"), order(2, "10:19:59"), order(3, "10:20:00"), order(4, "10:10:00", 8.0), order(5, "10:10:00"), order(6, "10:10:00"), order(6, "10:10:01")]
    item = lambda n, i, item_id, quantity: (f"l{n}{i}", f"o{n}", item_id, "Soup", quantity, 1, 1.0)
    lines = [item(n, i, *x) for n in (1, 2, 3, 4, 6) for i, x in enumerate([("1", None), ("2", 1)][:: 1 if n % 2 else -1])]
    baskets = double_charges.orders_with_baskets(spark.createDataFrame(orders, ORDER_SCHEMA), spark.createDataFrame(lines, ORDER_ITEM_SCHEMA))
    assert {(r.first_order_id, r.second_order_id) for r in double_charges.double_charges(baskets).collect()} == {("o1", "o2"), ("o2", "o3")}


def test_schema_drift(spark, odd_dir, log):
    schemas = {"orders": ORDER_FIELDS, "orderitems": ITEM_FIELDS}
    kind = {bool: "boolean", type(None): "null", dict: "object", list: "array", str: "string"}
    found, times = defaultdict(list), defaultdict(list)
    for (topic, *_), (text, at) in log.items():
        try:
            payload = _loads(text or "")
        except ValueError:
            continue
        if not isinstance(payload, dict):
            continue
        times[topic].append(at)
        fields = dict(schemas.get(topic, ()))
        for name, value in payload.items():
            json_type = ("decimal" if set(value) & set(".eE") else "integer") if isinstance(value, Num) else kind[type(value)]
            lost = value is not None and (name not in fields or parse(text, [(name, fields[name])]) == (None,))
            found[topic, name, json_type].append((at, lost))
    wanted = {}
    for key, seen in found.items():
        first, last = min(seen)[0], max(seen)[0]
        of = sum(first <= at <= last for at in times[key[0]])
        wanted[key] = (len(seen), first.replace(tzinfo=None), last.replace(tzinfo=None), len(seen) / of, sum(lost for _, lost in seen))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.payload_schema_drift(spark, odd_dir).collect()}
    assert got == wanted


def test_site_sales(spark, odd_dir, orders):
    archived = backfill_rows(spark.read.parquet(f"{odd_dir}/archive_lines.parquet"), "orders", ORDER_SCHEMA).where("OrderID is not null")
    clocks = {r["store_key"]: r["utc_offset_minutes"] for r in pq.read_table(f"{odd_dir}/store_clocks.parquet").to_pylist()}
    sites = pq.read_table(f"{odd_dir}/store_master.parquet").to_pylist()
    wanted = defaultdict(list)
    for row in {*orders, *map(tuple, archived.collect())}:
        at, open_sites = order_time(row[1]), []
        for s in sites:
            if at and s["country"] == row[4] and row[2] is not None and row[2].isdigit() and int(row[2]) == s["store_id"]:
                day = (at + timedelta(minutes=clocks[s["store_key"]])).date()
                if (s["opened_on"] or date.min) <= day < (s["closed_on"] or date.max):
                    open_sites.append((s["opened_on"] or date.min, s["store_key"]))
        wanted[row[4], row[2], max(open_sites)[1] if open_sites else None].append((row[6], at and at.replace(tzinfo=None)))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in warehouse.store_site_sales(spark, odd_dir).collect()}
    assert set(got) == set(wanted)
    for key, seen in wanted.items():
        amounts, times = [a for a, _ in seen if a is not None], [t for _, t in seen if t]
        assert got[key][0] == len(seen) and close(got[key][1], sum(amounts) if amounts else None)
        assert got[key][2:] == (min(times, default=None), max(times, default=None))


def test_relocated_store(spark):
    """Made-up sites: the new one opens on the day the old one closes, five hours behind UTC."""
    sites = spark.createDataFrame([(1, "USA", 7, None, date(2026, 8, 1)), (2, "USA", 7, date(2026, 8, 1), None)], "store_key long, country string, store_id int, opened_on date, closed_on date")
    clocks = spark.createDataFrame([(1, -300), (2, -300)], "store_key long, utc_offset_minutes int")
    order = lambda n, time, store="7": (f"o{n}", time, store, "USA-7", "USA", "Cash", 1.0)
    rows = [order(1, "2026-08-01 04:59:59"), order(2, "2026-08-01 05:00:00"), order(3, "soon"), order(4, "2026-08-01 05:00:00", "8")]
    got = stores.site_sales(spark.createDataFrame(rows, ORDER_SCHEMA), sites, clocks).collect()
    assert {(r.StoreID, r.store_key, r.orders) for r in got} == {("7", 1, 1), ("7", 2, 1), ("7", None, 1), ("8", None, 1)}
