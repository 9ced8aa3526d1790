"""Payload codecs: unwrap, legacy strip, parse edge cases, round trips."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.codec import (
    encode_twice,
    parse_json_object,
    payload_text,
    strip_quotes_legacy,
    unwrap_json,
)
from orderlake.functions.fields import int_value, order_time
from orderlake.operators.silver import ORDER_COLUMNS, classify_payloads, parse_payloads
from orderlake.schemas import ORDER_ITEM_SCHEMA, ORDER_SCHEMA

from tests.pyref import ITEM_FIELDS, parse, text_of, unwrap


def _one(spark, rows, schema="value binary"):
    return spark.createDataFrame(rows, schema)


def test_unwrap_lossless_and_legacy(spark):
    # Made-up payloads in the producer's doubly encoded form.
    inner = {"OrderItemID": "i-1", "ItemName": "Jalapeño \"hot\"\nline", "Quantity": 2}
    doubly = json.dumps(json.dumps(inner))
    df = spark.createDataFrame([(doubly,), (json.dumps(inner),), ('"broken',), ("plain text",),
                                (None,), ("",)], "t string")
    out = df.select(unwrap_json(F.col("t")).alias("u"), strip_quotes_legacy(F.col("t")).alias("l")).collect()
    assert json.loads(out[0].u) == inner
    assert out[1].u == json.dumps(inner)
    assert out[2].u is None
    assert out[3].u == "plain text"
    assert out[4].u is None and out[5].u == ""
    # The legacy mode deletes every backslash: escapes are destroyed.
    assert "u00f1" in out[0].l and "\\" not in out[0].l


def test_parse_rules_match_reference(spark):
    # Made-up line payloads covering the documented parse rules.
    payloads = [
        '{"OrderItemID": "a", "OrderID": "o", "ItemID": 12, "ItemName": "x", "Quantity": 2, "UnitPrice": 54, "TotalPrice": 108}',
        '{"OrderItemID": "b", "ItemID": "12", "Quantity": "2", "UnitPrice": 54.5, "TotalPrice": 10}',
        '{"OrderItemID": "c", "Quantity": 5.0, "UnitPrice": 3000000000}',
        '{"orderitemid": "d", "Quantity": 1}',
        '{"OrderItemID": "e", "SpecialInstructions": "ignored", "DiscountApplied": 0.5}',
        '{"OrderItemID": 7.50, "OrderID": 1e2, "ItemID" : -0 , "ItemName": true, "TotalPrice": 7.50}',
        '{"OrderItemID": "h", "OrderID": {"x": 1}, "ItemID": [1, 2], "ItemName": "a \\"OrderID\\": 5.0, b"}',
        '{"OrderItemID": 007}', '{"OrderItemID": 1.}', '{"OrderItemID": null, "OrderID": false}',
        '{}', 'null', '[]', '[{"OrderItemID": "f"}]', '{"OrderItemID": "g"', 'junk', '',
    ]
    rows = [(p.encode("utf-8"),) for p in payloads] + [(None,), (b"\xff\xfe{}",)]
    df = _one(spark, rows)
    got = parse_payloads(df.withColumn("value", payload_text(F.col("value"))), ORDER_ITEM_SCHEMA).collect()
    expected = [parse(unwrap(text_of(r[0])), ITEM_FIELDS) for r in rows]
    assert [tuple(r) for r in got] == expected


def test_payload_text_replaces_invalid_bytes(spark):
    df = _one(spark, [(b"ok\xffend",), (b"caf\xc3\xa9",), (None,)])
    got = [r[0] for r in df.select(payload_text(F.col("value"))).collect()]
    assert got == ["ok�end", "café", None]


def test_quarantine_reasons(spark):
    # Made-up order payloads, one per reason.
    rows = [
        (0, None), (1, b""), (2, b"truncated {"), (3, b"[]"), (4, b'"not closed'),
        (5, b'{"OrderID": "x", "TotalAmount": "12"}'), (6, b'{"orderid": "x"}'), (7, b"{}"),
        (8, b'{"OrderID": "ok", "TotalAmount": 5}'), (9, b'{"OrderID": "x", "Country": true}'),
    ]
    df = spark.createDataFrame(rows, "offset long, value binary")
    got = {r.offset: r.reason for r in classify_payloads(df, "orders").collect()}
    assert got == {0: "missing", 1: "missing", 2: "not_object", 3: "not_object",
                   4: "not_object", 5: "bad_type", 6: "no_id", 7: "no_id", 8: None, 9: "bad_type"}


def test_strict_order_time_and_int_value(spark):
    df = spark.createDataFrame([("2026-10-01 00:07:54",), ("2026-1-01 00:07:54",),
                                ("2026-02-30 10:00:00",), ("2026-10-01T00:07:54",), (None,)], "s string")
    got = [r[0] for r in df.select(order_time(F.col("s"))).collect()]
    assert got[0] is not None and all(g is None for g in got[1:])
    ids = spark.createDataFrame([("007",), ("7",), ("7.0",), (" 7",), ("x",), (None,)], "s string")
    assert [r[0] for r in ids.select(int_value(F.col("s"))).collect()] == [7, 7, None, None, None, None]


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text, text, st.one_of(st.none(), st.integers(0, 10**6))), min_size=1, max_size=5))
def test_encode_twice_round_trip(spark, rows):
    data = [(oid, "2026-10-01 00:00:00", "7", gid, "USA", "Cash",
             None if amt is None else float(amt)) for oid, gid, amt in rows]
    df = spark.createDataFrame(data, ORDER_SCHEMA)
    wire = df.select(encode_twice(*[F.col(c) for c in ORDER_COLUMNS]).alias("value"))
    back = parse_payloads(wire.withColumn("value", payload_text(F.col("value"))), ORDER_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_lossless_and_legacy_agree_without_escapes(spark):
    payload = json.dumps(json.dumps({"OrderID": "o-1", "OrderDate": "2026-10-01 12:05:00",
                                     "StoreID": 7, "GlobalID": "Ind-7", "Country": "India",
                                     "PaymentMethod": "Cash", "TotalAmount": 120}))
    df = spark.createDataFrame([(payload,)], "value string")
    a = parse_payloads(df, ORDER_SCHEMA, mode="lossless").collect()
    b = parse_payloads(df, ORDER_SCHEMA, mode="legacy").collect()
    assert a == b and a[0].StoreID == "7" and a[0].TotalAmount == 120.0


def test_corrupt_column_marks_partial_rows(spark):
    df = spark.createDataFrame([('{"OrderID": "x", "TotalAmount": 1.5}',), ('{"OrderID": "y", "TotalAmount": "a"}',)], "t string")
    got = df.select(parse_json_object(F.col("t"), ORDER_SCHEMA, "_bad").alias("p")).collect()
    assert got[0].p["_bad"] is None and got[1].p["_bad"] is not None and got[1].p["OrderID"] == "y"


def test_catalog_csv_with_byte_order_mark(spark, tmp_path):
    from orderlake.sources.catalog import catalog_max_id, read_menu_csv, type_menu

    # A made-up catalog file in the landed form: byte-order mark, header,
    # zero-padded ids, a trailing space and an accent in the names.
    path = tmp_path / "items.csv"
    path.write_bytes("﻿Id,Item,Price\n001,Burger,50\n002,Café Latte ,32\n010,Fries,45\n".encode("utf-8"))
    menu = type_menu(read_menu_csv(spark, str(path)))
    assert [tuple(r) for r in menu.collect()] == [(1, "Burger", 50), (2, "Café Latte ", 32), (10, "Fries", 45)]
    row = catalog_max_id(menu).collect()[0]
    assert (row.max_id, row.items, row.dense) == (10, 3, False)


def test_only_whole_objects_parse(spark):
    texts = ['{"OrderID":"a"} tail', '{"OrderID":"a"}{"OrderID":"b"}', '{"OrderID":"a"},{"OrderID":"b"}', "{'OrderID':'a'}",
             '{"OrderID":"a"}],[{"x":1}', '{"OrderID":"a"},{"_end":"1"}],[{"x":1}', '"{\\"OrderID\\":\\"a\\"}"],["x"',
             '"{\\"OrderID\\":\\"a\\"}" tail', '{"OrderID":"a","TotalAmount":"NaN"}', ' {"OrderID":"a"} ']
    rows = parse_payloads(spark.createDataFrame([(t,) for t in texts], "value string").coalesce(1), ORDER_SCHEMA).collect()
    assert [r.OrderID for r in rows] == [None] * 8 + ["a", "a"]
    assert rows[8].TotalAmount is None
    quoted = spark.createDataFrame([(texts[3],)], "value string")
    assert parse_payloads(quoted, ORDER_SCHEMA, single_quotes=True).first().OrderID == "a"


def test_each_json_layer_is_read_once(spark):
    # A text that is named several times in an expression would be unwrapped again each time.
    typed = parse_payloads(spark.createDataFrame([("{}",)], "value string"), ORDER_SCHEMA)
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2
