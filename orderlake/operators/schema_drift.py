"""Which fields and value types payloads really hold, and what the typed parse loses of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.codec import parse_json_object, payload_text, stated_fields, unwrap_json
from orderlake.functions.fields import floor_seconds

#: What a stated value that is neither string nor number begins with.
_OTHER_TYPES = {"t": "boolean", "f": "boolean", "{": "object", "[": "array"}


def _json_type(stated: Column) -> Column:
    start = F.substring(stated, 1, 1)
    kind = F.when(stated.isNull(), "null").when(start == "$", "string").when(start == "#", F.when(stated.rlike("[.eE]"), "decimal").otherwise("integer"))
    for sign, name in _OTHER_TYPES.items():
        kind = kind.when(start == sign, name)
    return kind


def _fields_read(text: Column, schema: StructType) -> Column:
    """Names of the fields that the schema reads from a text; NULL unless it is one JSON object."""
    names = lambda row: F.when(row.isNotNull(), F.array_compact(F.array(*[F.when(row[f.name].isNotNull(), f.name) for f in schema.fields])))
    return F.get(F.transform(F.array(parse_json_object(text, schema)), names), F.lit(0))


def payload_fields(records: DataFrame, schemas: dict[str, StructType]) -> DataFrame:
    """(topic, timestamp, fields) of every record whose payload is one JSON object.

    ``records`` are distinct topic records.  ``fields`` lists each name with its
    ``json_type`` and whether its value is ``lost``: not null, and not read by
    the schema of its topic.  Topics without a schema lose every value.
    """
    text = records.select("topic", "timestamp", unwrap_json(payload_text(F.col("value"))).alias("_text"))
    read = F.lit(None).cast("array<string>")
    for topic, schema in schemas.items():
        read = F.when(F.col("topic") == topic, _fields_read(F.col("_text"), schema)).otherwise(read)
    # Any schema tells whether the payload of another topic is an object.
    other = F.when(_fields_read(F.col("_text"), next(iter(schemas.values()))).isNotNull(), F.array().cast("array<string>"))
    read = F.when(F.col("topic").isin(*schemas), read).otherwise(other)
    # A generator keeps the filter below from parsing again.
    parsed = text.select("topic", "timestamp", F.inline(F.array(F.struct(read.alias("_read"), stated_fields(F.col("_text")).alias("_stated"))))).where("_read is not null")
    return parsed.select("topic", "timestamp", F.transform(F.map_entries("_stated"), lambda e: F.struct(
        e["key"].alias("field"), _json_type(e["value"]).alias("json_type"),
        (e["value"].isNotNull() & ~F.array_contains("_read", e["key"])).alias("lost"))).alias("fields"))


def schema_drift(fields: DataFrame) -> DataFrame:
    """One row per topic, field name and value type, with its span of time and share of records.

    ``fields`` are rows of ``payload_fields``, written once as they are read
    three times.  ``share`` is taken of the topic's records within the span.
    They are counted by running totals over minutes; only in the minutes where a
    span begins or ends are single times compared.
    """
    found = fields.select("topic", "timestamp", F.inline("fields")).groupBy("topic", "field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count_if("lost").alias("lost"))
    times = fields.groupBy("topic", floor_seconds(F.col("timestamp"), 60).alias("minute"), "timestamp").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("topic").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = times.groupBy("topic", "minute").agg(F.sum("n").alias("n")).select("topic", "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    ends = found.select("topic", F.explode(F.array("first_seen", "last_seen")).alias("at")).distinct().withColumn("minute", floor_seconds(F.col("at"), 60))
    counted = ends.join(times, ["topic", "minute"]).groupBy("topic", "minute", "at").agg(
        F.sum(F.when(F.col("timestamp") < F.col("at"), F.col("n")).otherwise(0)).alias("before"),
        F.sum(F.when(F.col("timestamp") <= F.col("at"), F.col("n")).otherwise(0)).alias("until"))
    totals = counted.join(minutes, ["topic", "minute"])
    begin = totals.select("topic", F.col("at").alias("first_seen"), (F.col("earlier") + F.col("before")).alias("_before"))
    end = totals.select("topic", F.col("at").alias("last_seen"), (F.col("earlier") + F.col("until")).alias("_until"))
    return found.join(begin, ["topic", "first_seen"]).join(end, ["topic", "last_seen"]).select(
        "topic", "field", "json_type", "records", "first_seen", "last_seen", (F.col("records") / (F.col("_until") - F.col("_before"))).alias("share"), "lost")
