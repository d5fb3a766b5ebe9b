"""Streaming jobs over a message table stored as a folder of several files. All messages are made up for the tests."""

import datetime as dt

import pytest

from eventlake import jobs, schemas

AT = dt.datetime(2025, 6, 2, 9, 30, tzinfo=dt.timezone.utc)
EVENT = '{"event_id": "e%d", "event_time": "2025-06-02T09:30:00Z"}'


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(topic, 0, n, AT, EVENT % n) for topic in schemas.TOPICS for n in range(7)]
    messages = spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)
    messages.repartition(3).write.parquet(f"{folder}/topic_messages.parquet")
    return folder


def _archived():
    return sorted((topic, "2025-06-02", "09", EVENT % n) for topic in schemas.TOPICS for n in range(7))


def test_bronze_ingest(spark, tables_dir):
    assert sorted(map(tuple, jobs.bronze_ingest(spark, tables_dir).collect())) == _archived()


def test_count_or_time_flush(spark, tables_dir):
    got = jobs.count_or_time_flush(spark, tables_dir, delay_seconds=1).collect()
    assert sorted(map(tuple, got)) == _archived()


def test_ingest_stream_audit(spark, tables_dir):
    got = sorted(map(tuple, jobs.ingest_stream_audit(spark, tables_dir).collect()))
    assert got == sorted((topic, "2025-06-02", "09", 7, 7) for topic in schemas.TOPICS)


def test_size_bounded_files(spark, tables_dir):
    got = jobs.size_bounded_files(spark, tables_dir, max_records=2).collect()
    assert {row["topic"]: row["lines"] for row in got} == dict.fromkeys(schemas.TOPICS, 7)
    assert all(row["files"] >= 4 and 1 <= row["max_file_lines"] <= 2 for row in got)


def test_timed_flush(spark, tables_dir):
    assert sorted(map(tuple, jobs.timed_flush(spark, tables_dir).collect())) == _archived()


def test_topic_stream(spark, tables_dir):
    got = sorted(map(tuple, jobs.topic_stream(spark, tables_dir).collect()))
    assert got == sorted((topic, 0, n, EVENT % n) for topic in schemas.TOPICS for n in range(7))
