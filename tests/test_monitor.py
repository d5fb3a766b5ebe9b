"""Counts of a running ingest, batch by batch. All messages are made up for the tests."""

import datetime as dt
import os
import time

from eventlake import schemas
from eventlake.streaming.ingest import ingest_bronze
from eventlake.streaming.monitor import IngestMonitor, read_counts
from eventlake.streaming.topics import read_topics


def test_every_batch_is_counted_as_it_is_written(spark, tmp_path):
    for values in (['{"a": 1}', "not json", None], ["{}", "{}"]):
        rows = [(schemas.ORDERS, 0, i, dt.datetime(2026, 3, 1), value) for i, value in enumerate(values)]
        spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    os.makedirs(f"{tmp_path}/counts")
    monitor = IngestMonitor(spark, f"{tmp_path}/counts")
    spark.streams.addListener(monitor)
    try:
        stream = read_topics(spark, f"{tmp_path}/in", max_files_per_trigger=1)
        ingest_bronze(stream, f"{tmp_path}/out", f"{tmp_path}/_log").awaitTermination()
        end = time.time() + 30
        while time.time() < end and read_counts(spark, f"{tmp_path}/counts").count() < 2:
            time.sleep(0.5)  # reports arrive a moment after their batch
    finally:
        spark.streams.removeListener(monitor)
    got = {(row["lines"], row["json_objects"]) for row in read_counts(spark, f"{tmp_path}/counts").collect()}
    assert got == {(2, 1), (2, 2)}
