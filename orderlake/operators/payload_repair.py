"""Field values that the typed parse loses although the payload states them.

Two readings are tried: a field name that differs from the right one only by the
case of ASCII letters, and a number that was sent as a string.  Nothing else is
guessed: text that was cut off stays lost, and so does a fraction in a field of
whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.functions.codec import parse_json_object, payload_text, stated_fields, unwrap_json

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_INTEGER = r"^-?(0|[1-9][0-9]*)$"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _stated(fields: Column, name: str) -> Column:
    """What the payload states for a field: under its name, or else under the only name that differs by case."""
    alike = F.filter(F.map_entries(fields), lambda e: F.translate(e["key"], _UPPER, _LOWER) == name.lower())
    exact = F.exists(alike, lambda e: e["key"] == name)
    return F.when(exact, F.get(F.filter(alike, lambda e: e["key"] == name), F.lit(0))["value"]).when(F.size(alike) == 1, F.get(alike, F.lit(0))["value"])


def _recovered(fields: Column, field: StructField) -> Column:
    """The text of a value that the field can hold, else NULL; ``$`` marks strings and ``#`` numbers."""
    stated = _stated(fields, field.name)
    text = F.when(stated.startswith("$") | stated.startswith("#"), F.substr(stated, F.lit(2)))
    if isinstance(field.dataType, StringType):
        return text
    kind = field.dataType.simpleString()
    value = text.try_cast(kind)
    fits = value.isNotNull() & (F.abs(value) < float("inf")) & text.rlike(_INTEGER if kind == "int" else _NUMBER)
    return F.when(fits, text)


def repair_payloads(records: DataFrame, schema: StructType) -> DataFrame:
    """Records with at least one recovered field: position, full typed row and ``recovered``.

    ``records`` are distinct topic records of one topic.  ``recovered`` maps the
    name of each recovered field to its text as stated; the typed columns hold
    those values beside the ones that the payload gave anyway.
    """
    keep = ["topic", "partition", "offset"]
    text = records.select(*keep, unwrap_json(payload_text(F.col("value"))).alias("_text"))
    # A generator keeps the filters below from parsing again.
    parsed = text.select(*keep, F.inline(F.array(F.struct(parse_json_object(F.col("_text"), schema).alias("_row"), stated_fields(F.col("_text")).alias("_fields")))))
    lost = parsed.where(F.col("_row").isNotNull() & F.array_contains(F.array(*[F.col("_row")[f.name].isNull() for f in schema.fields]), True))
    found = F.array(*[F.struct(F.lit(f.name).alias("field"), F.when(F.col("_row")[f.name].isNull(), _recovered(F.col("_fields"), f)).alias("value")) for f in schema.fields])
    repaired = lost.withColumn("recovered", F.map_from_entries(F.filter(found, lambda x: x["value"].isNotNull()))).where(F.size("recovered") > 0)
    return repaired.select(*keep, *[F.coalesce(F.col("_row")[f.name], F.col("recovered")[f.name].cast(f.dataType)).alias(f.name) for f in schema.fields], "recovered")
