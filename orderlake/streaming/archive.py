"""Raw archive of topic payloads as JSON-lines text, and its maintenance.

Layout: ``<uri>/topic=<topic>/epoch=<bucket>/part-*.txt``, one payload per
line, with ``epoch`` the record time in Unix seconds rounded down to the
bucket (default one hour).  Bucketing on record time, not on the clock of the
writer, means a replay lands in the same folders.  The text sink is
checkpointed: a restart neither loses nor repeats a record, and files are
capped at ``max_lines`` lines.

The target may be any Hadoop-compatible URI (``abfss://``, ``s3a://``,
``gs://`` or a local path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlake.functions.codec import payload_text, unwrap_json
from orderlake.functions.fields import SECONDS_PER_DAY
from orderlake.operators.silver import parse_payloads
from orderlake.sources.topics import TopicLog, stream_topics
from orderlake.streaming.lakehouse import Storage

ARCHIVE_TOPICS = ("orders", "orderitems")
LINE_SEP = "\n"
#: The end of a file's path; topic names hold nothing that a path would escape.
FOLDERS = "/topic=([^/]*)/epoch=([^/]*)/[^/]*$"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def archive_lines(records: DataFrame, bucket_s: int = 3600, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payloads unwrapped once (kept as they are when unwrapping fails) with
    topic and epoch bucket, and the columns to ``keep``; NULL payloads are skipped."""
    text = payload_text(F.col("value"))
    line = F.coalesce(unwrap_json(text), text)
    epoch = (F.floor(F.unix_seconds("timestamp") / F.lit(bucket_s)) * F.lit(bucket_s)).cast("long")
    return (records.where(F.col("value").isNotNull())
            .select(line.alias("value"), F.col("topic"), epoch.alias("epoch"), *keep))


def start_raw_archive(spark: SparkSession, log: TopicLog, uri: str, checkpoint: str,
                      topics: tuple[str, ...] = ARCHIVE_TOPICS, bucket_s: int = 3600,
                      max_lines: int = 10_000, available_now: bool = False,
                      trigger: str | None = None) -> StreamingQuery:
    """Stream the listed topics into the text archive at ``uri``.

    Lines are gathered by topic and bucket before they are written, so that the
    number of files follows the data and not the number of tasks.  A busy bucket
    is split wherever its offsets pass a multiple of ``max_lines``.
    """
    lines = archive_lines(stream_topics(spark, log, topics=list(topics)), bucket_s, keep=("offset",))
    # With a number given, small parts are not merged: opening a file takes longer than writing it.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = lines.repartition(parts, "topic", "epoch", F.floor(F.col("offset") / max_lines))
    # Folder names are text; the streaming text sink wants text columns only.
    lines = lines.select("value", "topic", F.col("epoch").cast("string"))
    writer = (lines.writeStream.format("text").outputMode("append")
              .partitionBy("topic", "epoch")
              .option("maxRecordsPerFile", str(max_lines))
              .option("lineSep", LINE_SEP)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start(uri)


def read_archive(spark: SparkSession, uri: str, topics: list[str] | None = None) -> DataFrame:
    """Archive lines with ``topic`` and ``epoch`` from the folder layout;
    of listed topics, only their own folders are looked at.

    Both are taken from the path of each file.  Spark's partition discovery would
    take time with the square of the number of folders, which is large where every
    poll has its own.  The folders are listed by a few tasks for each core: Spark starts
    up to 10,000 by default, which takes longer than the listing itself.
    """
    storage = Storage(spark)
    folders = [folder for topic in topics or () if storage.exists(folder := f"{uri}/topic={topic}")]
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        files = spark.read.option("lineSep", LINE_SEP).option("recursiveFileLookup", "true").text(folders or uri)
    finally:
        spark.conf.set(LISTING_TASKS, before)
    path = F.col("_metadata.file_path")
    df = files.select("value", F.regexp_extract(path, FOLDERS, 1).alias("topic"),
                      F.regexp_extract(path, FOLDERS, 2).try_cast("long").alias("epoch"))
    if topics is not None:
        df = df.where(F.col("topic").isin(*topics))
    return df


def backfill_rows(archive: DataFrame, topic: str, schema: StructType) -> DataFrame:
    """Typed rows from archive lines of one topic.

    Each distinct line text is taken once (a poll re-read into a second file
    adds nothing); it is parsed as the silver ingest parses payloads, single
    quotes read as double quotes; lines whose fields all come out NULL
    (truncated lines) are dropped.
    """
    texts = archive.where(F.col("topic") == topic).select("value").distinct()
    typed = parse_payloads(texts, schema, single_quotes=True)
    any_field = F.lit(False)
    for name in schema.fieldNames():
        any_field = any_field | F.col(name).isNotNull()
    return typed.where(any_field)


def compact_archive(spark: SparkSession, source_uri: str, target_uri: str,
                    max_lines: int = 1_000_000) -> DataFrame:
    """Rewrite the archive into few large files per topic and UTC day.

    The source's many files are opened once: its lines are gathered by topic and
    day, and a busy day is split by size, so that several tasks write it instead
    of one.  The new layout is written beside the source, which is left in place;
    the result is read back from the target.
    """
    lines = read_archive(spark, source_uri)
    day = F.date_from_unix_date(F.floor(F.col("epoch") / F.lit(SECONDS_PER_DAY)).cast("int"))
    dated = lines.select("value", "topic", day.alias("day")).hint("rebalance", F.col("topic"), F.col("day"))
    (dated.write.mode("errorifexists")
     .partitionBy("topic", "day")
     .option("maxRecordsPerFile", str(max_lines))
     .option("lineSep", LINE_SEP)
     .text(target_uri))
    return (spark.read.option("lineSep", LINE_SEP).text(target_uri)
            .select("value", F.col("topic").cast("string"), F.col("day").cast("date")))
