"""Publishing (topic, value) messages to the event topics.

On Kafka each message is sent without a key, waiting for all in-sync
replicas and retrying up to 5 times. Offline, the same rows go to a folder
of Parquet files shaped like a topic read, which the file topic source can
stream back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KAFKA_PRODUCER = {"kafka.acks": "all", "kafka.retries": "5"}


def publish(messages: DataFrame, sink: str, kafka_options: dict | None = None) -> None:
    """Send (topic, value) rows: sink is 'kafka' or a folder for Parquet message files."""
    rows = messages.select("topic", "value")
    if sink == "kafka":
        writer = rows.write.format("kafka")
        for k, v in {**KAFKA_PRODUCER, **(kafka_options or {})}.items():
            writer = writer.option(k, v)
        writer.save()
        return
    rows.select("topic", F.col("value").cast("string")).write.mode("append").parquet(sink)
