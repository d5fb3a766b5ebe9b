"""Replay, restamp and publish: laws that hold without a fixed expected output."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.operators import audit, replay
from eventlake.operators.silver import silver_events
from eventlake.sources import tables

NOW = dt.datetime(2026, 4, 1, 12, 30, 5, 250000, tzinfo=dt.timezone.utc)
UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


@pytest.fixture(scope="module")
def messages(spark, small_dir):
    return tables.topic_messages(spark, small_dir)


def test_restamp(spark, messages):
    rows = replay.restamp(messages, NOW).collect()
    originals = {(r.topic, r.msg_partition, r.msg_offset): r.value
                 for r in messages.collect()}
    assert rows and len({r.event_id for r in rows}) == len(rows)
    assert len({r.trace_id for r in rows}) == len(rows)
    for r in rows:
        assert re.fullmatch(r.topic[:3] + "-" + UUID, r.event_id)
        assert re.fullmatch("trace-" + UUID, r.trace_id)
        assert r.event_time == "2026-04-01T12:30:05.250000Z"
        new = json.loads(r.value)
        old = json.loads(originals[(r.topic, r.msg_partition, r.msg_offset)])
        own = schemas.TIME_FIELD[r.topic]
        assert r.changed_time_field == (own if own in old else None)
        times = set(schemas.TIME_FIELD.values()) & set(old)
        assert all(new[name] == r.event_time for name in times)
        changed = {"event_id", "trace_id", "event_time"} | times
        assert {k: v for k, v in new.items() if k not in changed} == \
               {k: v for k, v in old.items() if k not in changed}
        assert new["event_id"] == r.event_id and new["event_time"] == r.event_time


def test_replay_keeps_numbers_and_nulls(spark):
    # A made-up event: a fraction of zeros, a null, and the time field of another topic.
    event = '{"order_amount": 719.00, "order_items_count": 2.0, "n": 3, "note": null, "processed_at": null}'
    rows = spark.createDataFrame([("order-events", event)], "topic string, value string")
    (row,) = replay.replay_messages(rows, NOW).collect()
    assert '"order_amount":719.0' in row.value and '"order_items_count":2.0' in row.value
    assert '"n":3,' in row.value and '"note":null' in row.value
    assert json.loads(row.value)["processed_at"] == "2026-04-01T12:30:05.250000Z"
    assert "created_at" not in row.value


def test_whole_second_has_no_fraction(spark, messages):
    whole = NOW.replace(microsecond=0)
    (row,) = replay.restamp(messages.limit(1), whole).select("event_time").collect()
    assert row.event_time == "2026-04-01T12:30:05Z"


def test_publish_round_trip(spark, small_dir):
    silver = silver_events(tables.bronze_lines(spark, small_dir))
    published = replay.encode_silver(silver)
    rebuilt = silver_events(published)
    assert silver.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(silver).count() == 0
    (sample,) = published.where(F.col("topic") == "payment-events").limit(1).collect()
    assert '"failure_reason":null' in sample.value or '"failure_reason":"' in sample.value


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_active_users_within_bound(spark, data_dir, scale):
    silver = silver_events(tables.bronze_lines(spark, os.path.join(data_dir, scale)))
    users = silver.where((F.col("topic") == "user-events") & F.col("date").isNotNull())
    exact = {r.date: r.n for r in users.groupBy("date").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.date: r.approx_active_users for r in audit.approx_daily_active_users(silver).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= max(2, 0.05 * n)


def test_keyed_ids_repeat(spark, messages):
    keys = ["topic", "msg_partition", "msg_offset"]
    a = {(r.topic, r.msg_partition, r.msg_offset): (r.event_id, r.trace_id)
         for r in replay.restamp(messages, NOW, keys).collect()}
    b = {(r.topic, r.msg_partition, r.msg_offset): (r.event_id, r.trace_id)
         for r in replay.restamp(messages, NOW, keys).collect()}
    assert a == b and len({v[0] for v in a.values()}) == len(a)
    assert all(re.fullmatch("[a-z]{3}-" + UUID, e) for e, _ in a.values())
