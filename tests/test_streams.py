"""Streaming ingest, silver and gold streams against their batch counterparts."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.operators.routing import one_line
from eventlake.operators.silver import silver_events
from eventlake.sources import tables
from eventlake.sources.layers import in_dates, read_layer
from eventlake.streaming.ingest import ingest_bronze, merge_by_date, stream_silver
from eventlake.streaming.topics import read_topics


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def messages(spark, small_dir):
    return tables.topic_messages(spark, small_dir)


@pytest.fixture(scope="module")
def source(spark, small_dir):
    return read_topics(spark, small_dir, file_glob="topic_messages.parquet")


def test_silver_stream_equals_batch(spark, messages, source):
    root = tempfile.mkdtemp(prefix="silver-")
    stream_silver(source, root + "/data", root + "/ckpt").awaitTermination()
    streamed = spark.read.schema(schemas.SILVER).parquet(root + "/data").select(*schemas.SILVER_COLUMNS)
    batch = silver_events(messages.select("topic", one_line(F.col("value")).alias("value")))
    assert _same(streamed, batch)


def test_ingest_reports_batch_metrics(spark, messages, source):
    root = tempfile.mkdtemp(prefix="observed-")
    query = ingest_bronze(source, root + "/data", root + "/ckpt")
    query.awaitTermination()
    reported = [p["observedMetrics"]["archived"] for p in query.recentProgress
                if p.get("observedMetrics", {}).get("archived")]
    assert sum(m["lines"] for m in reported) == messages.where("value IS NOT NULL").count()


def test_gold_merge_reads_only_touched_dates(spark, tmp_path):
    """Made-up rows: two users on one day, one on another."""
    schema, path = schemas.USERS_GOLD, str(tmp_path / "users")
    day, other = dt.date(2025, 6, 2), dt.date(2025, 6, 3)
    first = [("ana", 1, 0, 1, 0, 1, day), ("bo", 2, 0, 2, 0, 1, day), ("ana", 5, 0, 5, 0, 1, other),
             (None, 4, 0, 4, 0, 0, None)]
    merge_by_date(spark.createDataFrame(first, schema), "user_daily_activity_summary", path)
    untouched = {f: os.path.getmtime(f) for f in map(str, tmp_path.glob("users/date=2025-06-03/*"))}
    merge_by_date(spark.createDataFrame([("ana", 3, 0, 3, 0, 2, day), (None, 6, 0, 6, 0, 0, None)], schema),
                  "user_daily_activity_summary", path)
    got = {(r.user_id, r.date): r.total_events for r in read_layer(spark, path, schema).collect()}
    assert got == {("ana", day): 3, ("bo", day): 2, ("ana", other): 5, (None, None): 6}
    assert untouched and {f: os.path.getmtime(f) for f in map(str, tmp_path.glob("users/date=2025-06-03/*"))} == untouched


def test_date_condition_prunes_partitions(spark, tmp_path):
    path = str(tmp_path / "dated")
    spark.range(3).selectExpr("id", "date_add(DATE '2025-06-01', int(id)) AS date").write.partitionBy("date").parquet(path)
    some = spark.read.parquet(path).where(in_dates([dt.date(2025, 6, 2), None]))
    assert len(some.inputFiles()) == 3 and some.count() == 1
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
