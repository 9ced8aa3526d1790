"""Topic log -> bronze tables -> silver tables, with Structured Streaming.

Bronze keeps each record's payload text and producer time, one append-only
table per listed topic.  Silver streams each bronze table from its beginning,
unwraps and parses the payload into the topic's fixed schema and appends.
Both layers are narrow (no shuffle): a micro-batch is read, projected and
written partition by partition, so throughput scales with the source's
partitions.

Each query has its own checkpoint paired with its table, so a restart resumes
where the last committed batch ended - nothing lost, nothing written twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from orderlake.functions.codec import payload_text
from orderlake.operators.silver import LOSSLESS, parse_payloads
from orderlake.schemas import BRONZE_SCHEMA, TOPIC_SCHEMAS
from orderlake.sources.topics import TopicLog, read_topics, stream_topics
from orderlake.streaming.lakehouse import Lakehouse

# Bronze schema of the version that also keeps the record position.
BRONZE_POSITION_SCHEMA = StructType(BRONZE_SCHEMA.fields + [
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
])


@dataclass(frozen=True)
class IngestSettings:
    """What to ingest and how.

    ``topic_pattern`` is matched against whole topic names; only topics in
    ``tables`` are written (a matching but unlisted topic is read and
    discarded).  The table name is the topic name with a layer prefix.
    """

    topic_pattern: str = "order.*"
    tables: tuple[str, ...] = ("orders", "orderitems")
    bronze_trigger: str = "20 seconds"
    silver_trigger: str | None = None
    unwrap_mode: str = LOSSLESS
    keep_position: bool = False
    start: str = "earliest"
    # Spread each bronze micro-batch over this many files (round-robin), so
    # silver parses in parallel when the source has few partitions.
    bronze_files: int | None = None
    schemas: dict[str, StructType] = field(default_factory=lambda: dict(TOPIC_SCHEMAS))


def bronze_table(topic: str) -> str:
    return f"bronze_{topic}"


def silver_table(topic: str) -> str:
    return f"silver_{topic}"


def bronze_envelope(records: DataFrame, keep_position: bool = False) -> DataFrame:
    """Topic, payload text and producer time (plus position when kept)."""
    cols = [F.col("topic"), payload_text(F.col("value")).alias("value"),
            F.col("timestamp").alias("producer_timestamp")]
    if keep_position:
        cols += [F.col("partition"), F.col("offset")]
    return records.select(*cols)


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def start_position(spark: SparkSession, lake: Lakehouse, log: TopicLog,
                   settings: IngestSettings, checkpoint: str):
    """Timestamp after which records are ingested when starting from latest.

    Kafka resumes from its own offsets; a file log has no such notion, so on
    the first start the newest record time present is stored beside the
    checkpoint, and every later run filters above it.  Records arriving later
    with an older timestamp are skipped as well.
    """
    marker = f"{checkpoint}_start_position"
    st = lake.storage
    if st.exists(marker):
        return st.read_text(marker)
    if st.exists(checkpoint):
        raise RuntimeError(f"checkpoint {checkpoint} has no stored start position")
    latest = (read_topics(spark, log, pattern=settings.topic_pattern,
                          topics=list(settings.tables))
              .agg(F.max("timestamp").alias("t"))
              .select(F.date_format("t", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).first()[0])
    value = latest or "0001-01-01T00:00:00.000000Z"
    st.write_text(marker, value)
    return value


def start_bronze(spark: SparkSession, lake: Lakehouse, log: TopicLog,
                 settings: IngestSettings = IngestSettings(), *,
                 available_now: bool = False) -> list[StreamingQuery]:
    """Start one bronze query per listed table; returns the running queries."""
    schema = BRONZE_POSITION_SCHEMA if settings.keep_position else BRONZE_SCHEMA
    queries = []
    for topic in settings.tables:
        table = bronze_table(topic)
        checkpoint = lake.checkpoint("bronze", topic)
        source = stream_topics(spark, log, pattern=settings.topic_pattern, start=settings.start)
        if settings.start == "latest" and log.format != "kafka":
            after = start_position(spark, lake, log, settings, checkpoint)
            source = source.where(F.col("timestamp") > F.to_timestamp(F.lit(after)))
        env = bronze_envelope(source.where(F.col("topic") == topic), settings.keep_position)
        if settings.bronze_files:
            env = env.repartition(settings.bronze_files)
        lake.create(table, schema)
        lake.ensure_columns(table, schema)
        lake.pair(table, checkpoint)
        writer = (env.drop("topic").writeStream.outputMode("append")
                  .queryName(f"{lake.database}_{table}")
                  .options(**lake.append_options())
                  .option("checkpointLocation", checkpoint))
        queries.append(_trigger(writer, settings.bronze_trigger, available_now)
                       .toTable(f"{lake.database}.{table}"))
    return queries


def start_silver(spark: SparkSession, lake: Lakehouse,
                 settings: IngestSettings = IngestSettings(), *,
                 available_now: bool = False) -> list[StreamingQuery]:
    """Start one silver query per listed table, each streaming its bronze
    table from the beginning."""
    queries = []
    for topic in settings.tables:
        schema = settings.schemas[topic]
        table = silver_table(topic)
        checkpoint = lake.checkpoint("silver", topic)
        source = spark.readStream.table(f"{lake.database}.{bronze_table(topic)}")
        typed = parse_payloads(source, schema, mode=settings.unwrap_mode)
        lake.create(table, schema)
        lake.pair(table, checkpoint)
        writer = (typed.writeStream.outputMode("append")
                  .queryName(f"{lake.database}_{table}")
                  .option("checkpointLocation", checkpoint))
        queries.append(_trigger(writer, settings.silver_trigger, available_now)
                       .toTable(f"{lake.database}.{table}"))
    return queries


def drain(queries: list[StreamingQuery]) -> None:
    """Wait until every running query has processed all available input."""
    for q in queries:
        if q.isActive:
            q.processAllAvailable()
    _raise_failures(queries)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` to finish their backlog."""
    for q in queries:
        q.awaitTermination()
    _raise_failures(queries)


def _raise_failures(queries: list[StreamingQuery]) -> None:
    for q in queries:
        exc = q.exception()
        if exc is not None:
            raise exc


def stop(queries: list[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def run_ingest(spark: SparkSession, lake: Lakehouse, log: TopicLog,
               settings: IngestSettings = IngestSettings(), *,
               silver: bool = True) -> None:
    """Drain the log into bronze and bronze into silver (backfill mode).

    Bronze runs until the log is exhausted; silver runs at the same time on
    a continuous trigger, consuming bronze batches as they commit, and is
    drained and stopped once bronze has finished.
    """
    bronze_queries = start_bronze(spark, lake, log, settings, available_now=True)
    if not silver:
        await_all(bronze_queries)
        return
    silver_queries = start_silver(spark, lake, replace(settings, silver_trigger=None))
    try:
        await_all(bronze_queries)
        drain(silver_queries)
    finally:
        stop(silver_queries)
    _raise_failures(silver_queries)


def bronze_rows(lake: Lakehouse, settings: IngestSettings = IngestSettings()) -> DataFrame:
    """All bronze tables as one frame with a ``table`` column."""
    frames = [lake.read(bronze_table(t)).select(
        F.lit(bronze_table(t)).alias("table"), "value", "producer_timestamp")
        for t in settings.tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
