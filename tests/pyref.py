"""Plain-Python statements of the payload rules, used as brute-force oracles.

These read the Parquet tables with pyarrow and apply the documented rules one
record at a time, independently of the Spark expressions under test.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq

ORDER_FIELDS = [("OrderID", "s"), ("OrderDate", "s"), ("StoreID", "s"), ("GlobalID", "s"),
                ("Country", "s"), ("PaymentMethod", "s"), ("TotalAmount", "d")]
ITEM_FIELDS = [("OrderItemID", "s"), ("OrderID", "s"), ("ItemID", "s"), ("ItemName", "s"),
               ("Quantity", "i"), ("UnitPrice", "i"), ("TotalPrice", "d")]


class Num(str):
    """A JSON number kept as the text it was written as."""


def text_of(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def unwrap(text: str | None) -> str | None:
    if text is None:
        return None
    if text.startswith('"'):
        try:
            inner = json.loads(text)
        except ValueError:
            return None
        return inner if isinstance(inner, str) else None
    return text


def _loads(text: str):
    return json.loads(text, parse_int=Num, parse_float=Num)


def _field(value, kind: str):
    if value is None:
        return None
    if kind == "s":
        return str(value) if isinstance(value, str) else None
    if kind == "i":
        if isinstance(value, Num) and all(ch not in value for ch in ".eE"):
            n = int(value)
            return n if -(2 ** 31) <= n < 2 ** 31 else None
        return None
    if kind == "d":
        return float(value) if isinstance(value, Num) else None
    raise ValueError(kind)


def parse(text: str | None, fields) -> tuple:
    """One typed row: all NULL unless the text is one JSON object."""
    empty = tuple(None for _ in fields)
    if not text:
        return empty
    try:
        obj = _loads(text)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    return tuple(_field(obj.get(name), kind) for name, kind in fields)


def records(path: str, topics: set[str] | None = None) -> list[dict]:
    rows = pq.read_table(path).to_pylist()
    return [r for r in rows if topics is None or r["topic"] in topics]


def silver_rows(path: str, topic: str) -> Counter:
    fields = ORDER_FIELDS if topic == "orders" else ITEM_FIELDS
    out = Counter()
    for r in records(path, {topic}):
        out[parse(unwrap(text_of(r["value"])), fields)] += 1
    return out


def distinct_with_id(rows: Counter) -> set[tuple]:
    return {r for r in rows if r[0] is not None}
