"""Reports on the odd-rows tables against brute-force Python computations
over the plain-Python parse of the same records."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from orderlake.plans import reports

from tests.pyref import ITEM_FIELDS, ORDER_FIELDS, parse, records, silver_rows, text_of, unwrap

TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


@pytest.fixture(scope="module")
def ref(odd_dir):
    path = f"{odd_dir}/topic_messages.parquet"
    orders = {r for r in silver_rows(path, "orders") if r[0] is not None}
    lines = {r for r in silver_rows(path, "orderitems") if r[0] is not None}
    return {"path": path, "orders": orders, "lines": lines,
            "silver_orders": silver_rows(path, "orders"),
            "silver_items": silver_rows(path, "orderitems")}


def order_time(s):
    if s is None or not TIME_RE.match(s):
        return None
    try:
        return datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def rows_by(df, key):
    out = {}
    for r in df.collect():
        d = r.asDict()
        k = tuple(d[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = d
    return out


def test_sales_by_country_and_store(spark, odd_dir, ref):
    for keys, fn in ((["Country"], reports.sales_by_country),
                     (["Country", "StoreID"], reports.sales_by_store)):
        idx = [c for c, _ in ORDER_FIELDS]
        expected = defaultdict(list)
        for o in ref["orders"]:
            expected[tuple(o[idx.index(k)] for k in keys)].append(o[6])
        got = rows_by(fn(spark, odd_dir), keys)
        assert set(got) == set(expected)
        for k, amounts in expected.items():
            vals = [a for a in amounts if a is not None]
            assert got[k]["orders"] == len(amounts)
            assert close(got[k]["revenue"], sum(vals) if vals else None)
            assert close(got[k]["avg_order_value"], sum(vals) / len(vals) if vals else None)


def _order_days(ref):
    out = []
    for o in ref["orders"]:
        t = order_time(o[1])
        if t is not None:
            out.append((o, t))
    return out


def test_store_daily_and_rollup(spark, odd_dir, ref):
    expected = defaultdict(lambda: [0, []])
    for o, t in _order_days(ref):
        e = expected[(o[4], o[2], t.date())]
        e[0] += 1
        if o[6] is not None:
            e[1].append(o[6])
    got = rows_by(reports.store_daily_revenue_rows(spark, odd_dir), ["Country", "StoreID", "day"])
    assert set(got) == set(expected)
    for k, (n, vals) in expected.items():
        assert got[k]["orders"] == n and close(got[k]["revenue"], sum(vals) if vals else None)
    roll = reports.revenue_rollup(spark, odd_dir).collect()
    levels = Counter(r.level for r in roll)
    assert levels["store_day"] == len(expected) and levels["all"] == 1
    total = [r for r in roll if r.level == "all"][0]
    assert total.orders == sum(n for n, _ in expected.values())


def test_percentiles_exact(spark, odd_dir, ref):
    by_country = defaultdict(list)
    for o in ref["orders"]:
        if o[6] is not None:
            by_country[o[4]].append(o[6])
    got = rows_by(reports.order_value_percentiles(spark, odd_dir), ["Country"])
    assert set(got) == {(c,) for c in by_country}
    for c, vals in by_country.items():
        vals.sort()
        n = len(vals)
        for p, name in ((50, "p50"), (90, "p90"), (99, "p99")):
            rank = -(-p * n // 100)
            assert got[(c,)][name] == vals[rank - 1], (c, name)
        assert got[(c,)]["orders"] == n


def test_approx_quantiles_within_rank_bound(spark, odd_dir, ref):
    by_country = defaultdict(list)
    for o in ref["orders"]:
        if o[6] is not None:
            by_country[o[4]].append(o[6])
    got = rows_by(reports.approx_order_value_quantiles(spark, odd_dir), ["Country"])
    for c, vals in by_country.items():
        vals.sort()
        n = len(vals)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[(c,)][name]]
            assert positions and min(abs(x - target) for x in positions) <= 0.01 * n + 1


def test_top_items_and_revenue_share(spark, odd_dir, ref):
    countries = defaultdict(set)
    for o in ref["orders"]:
        countries[o[0]].add(o[4])
    units, revenue, names = Counter(), Counter(), defaultdict(set)
    for li in ref["lines"]:
        if li[2] is None:
            continue
        for c in countries.get(li[1], ()):
            units[(c, li[2])] += li[4] or 0
            revenue[(c, li[2])] += li[6] or 0.0
            if li[3] is not None:
                names[(c, li[2])].add(li[3])
    got = rows_by(reports.top_items_by_country(spark, odd_dir), ["Country", "rank"])
    by_c = defaultdict(list)
    for (c, item), u in units.items():
        name = min(names[(c, item)]) if names[(c, item)] else None
        by_c[c].append((-u, name is None, name or "", item, u))
    for c, items in by_c.items():
        items.sort()
        for rank, it in enumerate(items[:5], start=1):
            row = got[(c, rank)]
            assert (row["ItemID"], row["units"]) == (it[3], it[4])
    share = rows_by(reports.item_revenue_share(spark, odd_dir), ["Country", "ItemID"])
    assert set(share) == set(revenue) | {k for k in units}
    for c in by_c:
        total = sum(v for (cc, _), v in revenue.items() if cc == c)
        if total:
            assert close(sum(r["share"] for (cc, _), r in share.items() if cc == c), 1.0)


def test_basket_size(spark, odd_dir, ref):
    per_order = defaultdict(lambda: [0, 0])
    for li in ref["lines"]:
        if li[1] is not None:
            per_order[li[1]][0] += 1
            per_order[li[1]][1] += li[4] or 0
    expected = defaultdict(list)
    for o in ref["orders"]:
        expected[o[4]].append(per_order.get(o[0], [0, 0]))
    got = rows_by(reports.basket_size_by_country(spark, odd_dir), ["Country"])
    for c, stats in expected.items():
        assert got[(c,)]["orders"] == len(stats)
        assert close(got[(c,)]["avg_lines"], sum(s[0] for s in stats) / len(stats))
        assert close(got[(c,)]["avg_units"], sum(s[1] for s in stats) / len(stats))


def test_reconcile_orphans_and_missing_lines(spark, odd_dir, ref):
    lines_by_order = defaultdict(list)
    for li in ref["lines"]:
        lines_by_order[li[1]].append(li)
    got = Counter((r.OrderID, r.TotalAmount, r.line_count, r.status)
                  for r in reports.order_total_reconcile(spark, odd_dir).collect())
    expected = Counter()
    for o in ref["orders"]:
        ls = lines_by_order.get(o[0], [])
        vals = [li[6] for li in ls if li[6] is not None]
        total = sum(vals) if vals else None
        status = ("no_lines" if not ls else "no_total" if o[6] is None
                  else "match" if total == o[6] else "mismatch")
        expected[(o[0], o[6], len(ls), status)] += 1
    assert got == expected
    order_ids = {o[0] for o in ref["orders"]}
    orphans = defaultdict(list)
    for li in ref["lines"]:
        if li[1] not in order_ids:
            orphans[li[1]].append(li)
    got_orphans = rows_by(reports.orphan_order_items(spark, odd_dir), ["OrderID"])
    assert set(got_orphans) == {(k,) for k in orphans}
    for k, ls in orphans.items():
        assert got_orphans[(k,)]["lines"] == len(ls)
        assert got_orphans[(k,)]["units"] == sum(li[4] or 0 for li in ls)
    line_order_ids = {r[1] for r in ref["silver_items"] if r[1] is not None}
    got_missing = Counter(tuple(r) for r in reports.orders_without_items(spark, odd_dir).collect())
    assert got_missing == Counter(o for o in ref["orders"] if o[0] not in line_order_ids)


def test_quality_rule_counts(spark, odd_dir, ref):
    orders = {r for r in ref["silver_orders"] if any(v is not None for v in r)}
    expected = Counter()
    for o in orders:
        store = int(o[2]) if o[2] is not None and re.fullmatch(r"[+-]?\d+", o[2]) else None
        exp_gid = (o[4][:3] + "-" + o[2]) if o[4] is not None and o[2] is not None else None
        expected["no_id"] += o[0] is None
        expected["store_range"] += store is None or not 1 <= store <= 50
        expected["payment"] += o[5] not in ("Credit Card", "Cash", "Mobile Payment")
        expected["country"] += o[4] not in ("India", "USA", "UK")
        expected["global_id"] += o[3] is None or exp_gid is None or o[3] != exp_gid
        expected["order_date"] += order_time(o[1]) is None
        expected["amount"] += o[6] is None or o[6] < 0
    got = {r.rule: r.violations for r in reports.order_quality_violations(spark, odd_dir).collect()}
    assert got == {k: expected[k] for k in got} and len(got) == 7


def test_topic_log_reports(spark, odd_dir, ref):
    recs = {}
    copies = Counter()
    for r in records(ref["path"]):
        key = (r["topic"], r["partition"], r["offset"])
        recs[key] = r
        copies[(r["topic"], r["partition"])] += 1
    got = rows_by(reports.partition_progress(spark, odd_dir), ["topic", "partition"])
    for (t, p), n_rows in copies.items():
        offs = [k[2] for k in recs if k[:2] == (t, p)]
        row = got[(t, p)]
        assert row["records"] == len(offs) and row["repeated_rows"] == n_rows - len(offs)
        assert row["gaps"] == max(offs) - min(offs) + 1 - len(offs)
    # Late records: brute-force running maximum per partition.
    late = set()
    by_part = defaultdict(list)
    for k, r in recs.items():
        by_part[k[:2]].append((k[2], r["timestamp"]))
    for part, items in by_part.items():
        items.sort()
        high = None
        for off, ts in items:
            if high is not None and (high - ts) > timedelta(hours=1):
                late.add((*part, off))
            high = ts if high is None else max(high, ts)
    got_late = {(r.topic, r.partition, r.offset) for r in reports.late_records(spark, odd_dir).collect()}
    assert got_late == late
    # Duplicate payloads.
    dup = Counter()
    for k, r in recs.items():
        if r["topic"] in ("orders", "orderitems") and r["value"] is not None:
            dup[(r["topic"], text_of(r["value"]))] += 1
    got_dup = {(r.topic, r.value): r.copies for r in reports.duplicate_messages(spark, odd_dir).collect()}
    assert got_dup == {k: v for k, v in dup.items() if v >= 2}


def test_heavy_hitters_and_distinct_estimates(spark, odd_dir, ref):
    units = Counter()
    for li in ref["lines"]:
        if li[2] is not None:
            units[li[2]] += li[4] or 0
    n = sum(units.values())
    got = {r.ItemID: r.est_units for r in reports.heavy_hitter_items(spark, odd_dir).collect()}
    for item, u in units.items():
        if u >= 0.05 * n:
            assert item in got and abs(got[item] - u) <= 0.01 * n
        if u < 0.04 * n:
            assert item not in got
    exact = defaultdict(set)
    for o in ref["orders"]:
        exact[(o[4], o[2])].add(o[0])
    est = rows_by(reports.approx_distinct_orders_by_store(spark, odd_dir), ["Country", "StoreID"])
    errors = [abs(est[k]["est_orders"] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.2 and sum(e <= 0.1 for e in errors) >= 0.95 * len(errors)


def test_stratified_sample_bounds(spark, odd_dir, ref):
    sample = [tuple(r) for r in reports.stratified_order_sample(spark, odd_dir).collect()]
    assert len(sample) == len(set(sample)) and set(sample) <= ref["orders"]
    strata = Counter("main" if o[4] in ("India", "USA", "UK") else "other" for o in ref["orders"])
    got = Counter("main" if o[4] in ("India", "USA", "UK") else "other" for o in sample)
    for s, f in (("main", 0.01), ("other", 0.1)):
        n = strata[s]
        assert abs(got[s] - f * n) <= 3 * math.sqrt(n * f * (1 - f)) + 1
    again = [tuple(r) for r in reports.stratified_order_sample(spark, odd_dir).collect()]
    assert sorted(again, key=repr) == sorted(sample, key=repr)


def test_menu_typing(spark, odd_dir):
    menu = pq.read_table(f"{odd_dir}/menu.parquet").to_pylist()
    got = Counter(tuple(r) for r in reports.menu_catalog_load(spark, odd_dir).collect())

    def plain(s):
        return int(s) if s is not None and re.fullmatch(r"[+-]?\d+", s) else None

    assert got == Counter((plain(m["Id"]), m["Item"], plain(m["Price"])) for m in menu)
    ids = {plain(m["Id"]) for m in menu} - {None}
    row = reports.menu_max_id(spark, odd_dir).collect()[0]
    assert (row.max_id, row.items, row.dense) == (max(ids), len(ids), ids == set(range(1, max(ids) + 1)))


def test_unknown_items_and_price_audit(spark, odd_dir, ref):
    menu = pq.read_table(f"{odd_dir}/menu.parquet").to_pylist()
    menu_ids = {int(m["Id"]) for m in menu if m["Id"] and re.fullmatch(r"\d+", m["Id"])}
    unknown = defaultdict(list)
    for li in ref["lines"]:
        if li[2] is None:
            continue
        known = re.fullmatch(r"[+-]?\d+", li[2]) and int(li[2]) in menu_ids
        if not known:
            unknown[li[2]].append(li)
    got = rows_by(reports.unknown_menu_items(spark, odd_dir), ["ItemID"])
    assert set(got) == {(k,) for k in unknown}
    for k, ls in unknown.items():
        assert got[(k,)]["lines"] == len(ls)
        assert got[(k,)]["item_names"] == sorted({li[3] for li in ls if li[3] is not None})
    seen = {}
    for r in records(ref["path"], {"orderitems"}):
        seen[(r["partition"], r["offset"])] = r
    prices = Counter()
    for r in seen.values():
        row = parse(unwrap(text_of(r["value"])), ITEM_FIELDS)
        if row[2] is not None and row[5] is not None:
            prices[(row[2], row[5])] += 1
    audit = rows_by(reports.price_change_audit(spark, odd_dir), ["ItemID", "UnitPrice"])
    assert {k: v["records"] for k, v in audit.items()} == dict(prices)


def _reason(value, fields, id_index):
    text = text_of(value)
    if not text:
        return "missing"
    inner = unwrap(text)
    if inner is None:
        return "not_object"
    from tests.pyref import _loads, Num

    try:
        obj = _loads(inner)
    except ValueError:
        return "not_object"
    if not isinstance(obj, dict):
        return "not_object"
    for name, kind in fields:
        v = obj.get(name)
        if v is None:
            continue
        if kind == "i" and not (isinstance(v, Num) and parse('{"x": %s}' % v, [("x", "i")])[0] is not None):
            return "bad_type"
        if kind == "d" and not isinstance(v, Num):
            return "bad_type"
    return "no_id" if parse(inner, fields)[id_index] is None else None


def test_quarantine_reasons_match_rules(spark, odd_dir, ref):
    expected = {}
    for r in records(ref["path"], {"orders", "orderitems"}):
        fields = ORDER_FIELDS if r["topic"] == "orders" else ITEM_FIELDS
        reason = _reason(r["value"], fields, 0)
        if reason is not None:
            expected[(r["topic"], r["partition"], r["offset"])] = (reason, text_of(r["value"]))
    got = {(r.topic, r.partition, r.offset): (r.reason, r.raw)
           for r in reports.payload_quarantine_rows(spark, odd_dir).collect()}
    assert got == expected


def test_archive_backfill_rows(spark, odd_dir):
    from orderlake.schemas import ORDER_SCHEMA
    from orderlake.streaming.archive import backfill_rows

    lines = pq.read_table(f"{odd_dir}/archive_lines.parquet").to_pylist()
    texts = {r["value"] for r in lines if r["topic"] == "orders"}
    expected = Counter()
    for t in texts:
        row = parse(unwrap(t), ORDER_FIELDS)
        if all(v is None for v in row) and t.startswith("{'"):
            # Single quotes in place of double quotes read as double quotes.
            row = parse(t.replace("'", '"'), ORDER_FIELDS)
        if any(v is not None for v in row):
            expected[row] += 1
    archive = spark.read.parquet(f"{odd_dir}/archive_lines.parquet")
    got = Counter(tuple(r) for r in backfill_rows(archive, "orders", ORDER_SCHEMA).collect())
    assert got == expected
    assert sum(1 for t in texts if t.startswith("{'")) > 0


def test_store_weekday_profile(spark, odd_dir, ref):
    from orderlake.plans import catalog

    days = Counter()
    for o, t in _order_days(ref):
        days[(o[4], o[2], t.date())] += 1
    lo, hi = min(k[2] for k in days), max(k[2] for k in days)
    n_days = Counter((lo + timedelta(days=i)).isoweekday() for i in range((hi - lo).days + 1))
    sums = Counter()
    for (c, s, d), n in days.items():
        sums[(c, s, d.isoweekday())] += n
    got = rows_by(catalog.store_weekday_profile(spark, odd_dir), ["Country", "StoreID", "weekday"])
    assert set(got) == set(sums)
    for k, n in sums.items():
        assert close(got[k]["avg_orders"], n / n_days[k[2]])
