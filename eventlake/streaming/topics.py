"""Subscribing to the event topics as a stream of unparsed messages.

The production source is Kafka: three topics, read from the earliest
offsets, values as strings. Offline, the same shape comes from a folder of
Parquet files holding (topic, msg_partition, msg_offset, msg_time, value)
rows; new files in the folder are new messages. Either way the checkpoint
records what was read, so a restart continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas


def read_topics(spark: SparkSession, source: str, topics: Sequence[str] = schemas.TOPICS,
                file_glob: str | None = None, max_files_per_trigger: int | None = None,
                kafka_options: dict | None = None) -> DataFrame:
    """Stream messages of `topics` as (topic, msg_partition, msg_offset, msg_time, value).

    `source` is either 'kafka' (then `kafka_options` must name the brokers,
    e.g. {"kafka.bootstrap.servers": "host:9092"}) or a folder of Parquet
    message files, optionally narrowed by `file_glob`.
    """
    if source == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", "earliest"))
        for k, v in (kafka_options or {}).items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            "topic",
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_time"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(schemas.TOPIC_MESSAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    messages = reader.parquet(source)
    return messages.where(F.col("topic").isin(*topics))
