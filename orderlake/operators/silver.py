"""Raw payload text -> typed rows (the silver parse).

The same transforms serve the streaming ingest (bronze table -> silver table)
and batch jobs over the topic log, so both produce identical rows.  Every
input row gives one output row: bad payloads give a row of NULLs, nothing is
deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.codec import (
    holds_unfit_text,
    is_json_object,
    parse_json_object,
    payload_text,
    strip_quotes_legacy,
    unwrap_json,
)
from orderlake.schemas import (
    ORDER_COLUMNS,
    ORDER_ITEM_COLUMNS,
    ORDER_ITEM_SCHEMA,
    ORDER_SCHEMA,
    TOPIC_ID_FIELDS,
    TOPIC_SCHEMAS,
)

LOSSLESS = "lossless"
LEGACY = "legacy"

_CORRUPT = "_corrupt_record"


def unwrapped(text_col: str = "value", mode: str = LOSSLESS):
    """The unwrap step for a mode: lossless by default, legacy on request."""
    if mode == LOSSLESS:
        return unwrap_json(F.col(text_col))
    if mode == LEGACY:
        return strip_quotes_legacy(F.col(text_col))
    raise ValueError(f"unknown unwrap mode {mode!r}")


def parse_payloads(df: DataFrame, schema: StructType, *, text_col: str = "value",
                   mode: str = LOSSLESS, keep: list[str] | None = None,
                   single_quotes: bool = False) -> DataFrame:
    """Unwrap and parse a text column into the schema's columns (flattened).

    ``keep`` names input columns carried next to the parsed fields.  The
    parsed struct is flattened by a generator (``inline`` of a one-element
    array, one output row per input row, NULL struct included): filters on
    parsed fields then stay above it instead of being pushed below with a
    second copy of the parse.
    """
    parsed = parse_json_object(unwrapped(text_col, mode), schema, single_quotes=single_quotes)
    return df.select(*(keep or []), F.inline(F.array(parsed)))


def silver_orders(bronze: DataFrame, mode: str = LOSSLESS) -> DataFrame:
    """Typed orders from bronze rows (``value`` text)."""
    return parse_payloads(bronze, ORDER_SCHEMA, mode=mode)


def silver_order_items(bronze: DataFrame, mode: str = LOSSLESS) -> DataFrame:
    """Typed order lines from bronze rows (``value`` text)."""
    return parse_payloads(bronze, ORDER_ITEM_SCHEMA, mode=mode)


def orders_from_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed orders straight from topic-log records of topic 'orders'."""
    text = records.withColumn("value", payload_text(F.col("value")))
    return parse_payloads(text, ORDER_SCHEMA, keep=keep)


def order_items_from_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed order lines straight from topic-log records of topic 'orderitems'."""
    text = records.withColumn("value", payload_text(F.col("value")))
    return parse_payloads(text, ORDER_ITEM_SCHEMA, keep=keep)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """The orders reports share: distinct typed rows that carry an OrderID.

    Retries, repeated deliveries and both payload encodings of one order give
    one row; different orders sharing a reused id stay separate.
    """
    return orders.select(*ORDER_COLUMNS).where(F.col("OrderID").isNotNull()).distinct()


def distinct_order_items(items: DataFrame) -> DataFrame:
    """Distinct typed order lines that carry an OrderItemID."""
    return (items.select(*ORDER_ITEM_COLUMNS)
            .where(F.col("OrderItemID").isNotNull()).distinct())


# Reasons a payload cannot be used, in the order they are tested.
QUARANTINE_REASONS = ("missing", "not_object", "bad_type", "no_id")


def classify_payloads(records: DataFrame, topic: str) -> DataFrame:
    """Add ``reason`` (NULL when usable), ``raw`` and ``parsed`` (the typed
    fields as a struct) to topic-log records.

    missing: NULL or empty value; not_object: the unwrapped text is not one
    JSON object; bad_type: a declared field holds a value its type cannot;
    no_id: the record's id field is absent or NULL.  Each payload is parsed
    once; the object check runs only for records that did not parse cleanly.
    """
    schema = TOPIC_SCHEMAS[topic]
    id_field = TOPIC_ID_FIELDS[topic]
    text = payload_text(F.col("value"))
    df = records.withColumn("raw", text).withColumn("_u", unwrap_json(F.col("raw")))
    # A generator keeps later filters on the parse result from re-parsing.
    df = df.select("*", F.explode(F.array(parse_json_object(F.col("_u"), schema, _CORRUPT))).alias("_p"))
    clean = F.col("_p")[_CORRUPT].isNull() & ~holds_unfit_text(F.col("_u"), schema)
    reason = (F.when(F.col("raw").isNull() | (F.col("raw") == ""), F.lit("missing"))
              .when(F.col("_u").isNull() | F.col("_p").isNull(), F.lit("not_object"))
              .when(clean & F.col("_p")[id_field].isNull(), F.lit("no_id"))
              .when(clean, F.lit(None).cast("string"))
              .when(~is_json_object(F.col("_u")), F.lit("not_object"))
              .otherwise(F.lit("bad_type")))
    parsed = F.struct(*[F.col("_p")[f.name].alias(f.name) for f in schema.fields])
    return df.withColumn("reason", reason).withColumn("parsed", parsed).drop("_u", "_p")


__all__ = [
    "LOSSLESS", "LEGACY", "parse_payloads", "silver_orders", "silver_order_items",
    "orders_from_records", "order_items_from_records", "distinct_orders",
    "distinct_order_items", "classify_payloads", "QUARANTINE_REASONS",
    "ORDER_COLUMNS", "ORDER_ITEM_COLUMNS",
]
