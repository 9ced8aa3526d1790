"""Reports on the topic log itself: load, positions, lateness and repeats.

A Kafka partition can hold billions of records, so nothing here sorts a whole
topic partition in one task.  The running maximum behind late-record
detection is computed in two levels: per block of offsets (parallel), then a
prefix over the block summaries, whose count is the partition size divided by
the block size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.codec import payload_text
from orderlake.functions.fields import floor_seconds, seconds_between
from orderlake.sources.topics import distinct_records

# Offsets per block for the two-level running maximum.
DEFAULT_OFFSET_BLOCK = 1 << 16


def topic_throughput_per_minute(records: DataFrame) -> DataFrame:
    """Records and payload bytes per topic and minute of record time."""
    recs = distinct_records(records.select("topic", "partition", "offset", "timestamp",
                                           F.octet_length("value").alias("_bytes")))
    return (recs.groupBy("topic", floor_seconds(F.col("timestamp"), 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("payload_bytes")))


def partition_progress(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, gaps, exact repeats and the
    latest record time."""
    per_offset = (records.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_rows"), F.max("timestamp").alias("_ts")))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("_rows").alias("_rows"),
        F.max("_ts").alias("latest_timestamp"))
    return agg.select(
        "topic", "partition", "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
        (F.col("_rows") - F.col("records")).alias("repeated_rows"),
        "latest_timestamp")


def late_records(records: DataFrame, max_lag_seconds: float = 3600.0,
                 block: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    """Records whose timestamp is more than ``max_lag_seconds`` before the
    greatest timestamp of earlier offsets in the same topic partition."""
    recs = (distinct_records(records.select("topic", "partition", "offset", "timestamp"))
            .withColumn("_block", F.floor(F.col("offset") / F.lit(block))))
    key = ["topic", "partition"]
    # Level 1: greatest timestamp per block of offsets.
    blocks = recs.groupBy(*key, "_block").agg(F.max("timestamp").alias("_block_max"))
    # Level 2: greatest timestamp of all earlier blocks (few rows per partition).
    w_blocks = (Window.partitionBy(*key).orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1))
    prefix = blocks.select(*key, "_block", F.max("_block_max").over(w_blocks).alias("_before"))
    # Within a block: greatest timestamp of earlier offsets of the block.
    w_rows = (Window.partitionBy(*key, "_block").orderBy("offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    inner = recs.withColumn("_inner", F.max("timestamp").over(w_rows))
    joined = inner.join(prefix, [*key, "_block"], "left")
    high_water = F.greatest(F.col("_inner"), F.col("_before"))
    out = joined.select("topic", "partition", "offset", "timestamp",
                        high_water.alias("high_water"))
    lateness = seconds_between(F.col("high_water"), F.col("timestamp"))
    return (out.withColumn("lateness_seconds", lateness)
            .where(F.col("lateness_seconds") > max_lag_seconds))


def duplicate_messages(records: DataFrame, topics: tuple[str, ...] = ("orders", "orderitems")) -> DataFrame:
    """Payload texts carried by at least two records of the order topics."""
    recs = distinct_records(
        records.where(F.col("topic").isin(*topics) & F.col("value").isNotNull())
        .select("topic", "partition", "offset", "timestamp", "value"))
    text = recs.withColumn("value", payload_text(F.col("value")))
    return (text.groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .where(F.col("copies") >= 2))
