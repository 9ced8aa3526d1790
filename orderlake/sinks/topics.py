"""Publishing keyless records (topic, value) to the topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.sources.topics import TopicLog


def publish_records(records: DataFrame, log: TopicLog) -> None:
    """Append records to their topics.

    Kafka assigns partitions and offsets itself; a file log keeps one folder
    per topic.
    """
    if log.format == "kafka":
        (records.select("topic", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", log.path).options(**log.options).save())
        return
    records.write.mode("append").partitionBy("topic").parquet(log.path)
