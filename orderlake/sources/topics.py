"""The topic log: records with topic, partition, offset, timestamp and value.

In production the log is a Kafka cluster (``format="kafka"``).  Locally it is
a folder of Parquet files with the Kafka source's columns, read as a batch or
as a file stream.  Topic selection is pushed into the source: a whole-name
pattern or an exact list.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.codec import payload_text
from orderlake.schemas import TOPIC_LOG_SCHEMA


@dataclass(frozen=True)
class TopicLog:
    """Where the topic log lives.

    ``path`` is a folder of log files (``format`` parquet) or, for Kafka, the
    bootstrap servers.  ``file_glob`` narrows the files of a shared folder.
    ``options`` go to the reader unchanged (security settings, rate limits).
    """

    path: str
    format: str = "parquet"
    file_glob: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def in_folder(cls, folder: str, table: str = "topic_messages") -> "TopicLog":
        """The log stored as ``<folder>/<table>.parquet`` beside other tables, one
        file or a folder of files.

        The path is a pattern that fits this name only, since a file stream takes
        a single file by a pattern but not by its path.
        """
        return cls(path=f"{folder.rstrip('/')}/{{{table}}}.parquet")


def topic_filter(pattern: str | None = None, topics: list[str] | None = None) -> Column:
    """Whole-name regex match and/or exact list membership on ``topic``."""
    cond = F.lit(True)
    if pattern is not None:
        cond = cond & F.col("topic").rlike(f"^(?:{pattern})$")
    if topics is not None:
        cond = cond & F.col("topic").isin(list(topics))
    return cond


def _file_reader(spark: SparkSession, log: TopicLog, streaming: bool):
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(TOPIC_LOG_SCHEMA).options(**log.options)
    if log.file_glob:
        reader = reader.option("pathGlobFilter", log.file_glob)
    return reader


def read_topics(spark: SparkSession, log: TopicLog, *, pattern: str | None = None,
                topics: list[str] | None = None) -> DataFrame:
    """Batch read of the log, keeping only the selected topics."""
    if log.format == "kafka":
        return spark.read.format("kafka").options(**kafka_options(log, pattern, topics)).load()
    df = _file_reader(spark, log, streaming=False).parquet(log.path)
    return df.where(topic_filter(pattern, topics))


def stream_topics(spark: SparkSession, log: TopicLog, *, pattern: str | None = None,
                  topics: list[str] | None = None,
                  max_files_per_trigger: int | None = None, start: str = "earliest") -> DataFrame:
    """Streaming read of the log, selected topics only.

    ``start`` is where a Kafka query without a checkpoint begins: ``earliest``
    or ``latest``.  A file log is read from its beginning.
    """
    if log.format == "kafka":
        return spark.readStream.format("kafka").options(**kafka_options(log, pattern, topics, start)).load()
    reader = _file_reader(spark, log, streaming=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(log.path).where(topic_filter(pattern, topics))


def kafka_options(log: TopicLog, pattern: str | None = None, topics: list[str] | None = None,
                  start: str = "earliest") -> dict[str, str]:
    """Reader options for a Kafka log; those of the log itself come last."""
    options = {"kafka.bootstrap.servers": log.path, "startingOffsets": start}
    if topics is not None:
        options["subscribe"] = ",".join(topics)
    elif pattern is not None:
        options["subscribePattern"] = pattern
    return options | log.options


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows equal in those three columns are copies of one record (repeated
    delivery), so any one of them stands for the record.
    """
    return records.dropDuplicates(["topic", "partition", "offset"])


def with_payload_text(records: DataFrame, name: str = "value") -> DataFrame:
    """Replace the binary value by its UTF-8 text (invalid bytes as U+FFFD)."""
    return records.withColumn(name, payload_text(F.col("value")))
