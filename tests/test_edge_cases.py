"""Odd inputs: event times, field types, non-objects, NULL groups, session time zones."""

import datetime as dt
import decimal

import pytest

from eventlake import schemas
from eventlake.operators.routing import partition_route
from eventlake.operators.silver import silver_events

D = decimal.Decimal

TIMES = [
    ("2024-03-05T09:00:00Z", "2024-03-05", "09"),
    ("2024-03-05T09:00:00.123456Z", "2024-03-05", "09"),
    ("2024-03-05T09:00:00.123456789Z", "2024-03-05", "09"),
    ("2024-03-05T01:00:00+05:30", "2024-03-04", "19"),
    ("2024-03-05T23:30:00Z", "2024-03-05", "23"),
    ("2024-03-10T02:30:00Z", "2024-03-10", "02"),
    ("2024-03-05T09:00:00", "unknown", "unknown"),
    ("2024-03-05", "unknown", "unknown"),
    ("10:00:00", "unknown", "unknown"),
    ("2024-03-05 09:00:00Z", "unknown", "unknown"),
    ("2024-02-30T00:00:00Z", "unknown", "unknown"),
    ("", "unknown", "unknown"),
]


def _messages(spark, values):
    rows = [("order-events", 0, i, dt.datetime(2024, 3, 6), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_routing_ignores_session_zone(spark, zone):
    # Made-up messages, some deliberately broken, for the test.
    values = ['{"event_time": "%s"}' % t for t, _, _ in TIMES]
    values += ['{"event_time": 1709629200}', '{"event_time": null}', "{}", '{"a":1', "[1]", "null"]
    expected = [(d, h) for _, d, h in TIMES] + [("unknown", "unknown")] * 6
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = partition_route(_messages(spark, values)).orderBy("msg_offset").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [(r.date, r.hour) for r in got] == expected


def test_multiline_message_is_one_event(spark):
    value = '{\r\n  "event_time": "2024-03-05T09:00:00Z",\n  "order_id": "O1"\n}'
    (row,) = partition_route(_messages(spark, [value])).collect()
    assert (row.date, row.hour) == ("2024-03-05", "09")


def _silver(spark, topic, values):
    return silver_events(spark.createDataFrame([(topic, v) for v in values], "topic string, value string"))


def test_typed_fields(spark):
    # Made-up events with mistyped fields, for the test.
    values = [
        '{"order_items_count": "2", "order_amount": "12.50", "currency": 5}',
        '{"order_items_count": 2, "order_amount": 1.005, "currency": " inr"}',
        '{"order_items_count": 2.0, "order_amount": 7, "schema_version": 1}',
    ]
    rows = _silver(spark, "order-events", values).collect()
    assert [(r.order_items_count, r.order_amount, r.currency) for r in rows] == [
        (None, None, None), (2, D("1.01"), " inr"), (None, D("7.00"), None)]


def test_non_objects_give_no_silver_row(spark):
    # Made-up lines that are deliberately not JSON objects, plus two that are.
    values = ["", "   ", '{"a":1', "[1, 2]", "null", '"ping"', "{'a': 1}", "{}", '  {"a": 1}  ']
    assert _silver(spark, "user-events", values).count() == 2


def test_other_topics_fields_stay_null(spark):
    (row,) = _silver(spark, "user-events", ['{"order_id": "O1", "device_type": "WEB"}']).collect()
    assert row.order_id is None and row.device_type == "WEB"


def test_archive_line_replaces_each_cr_and_lf(spark):
    from eventlake.operators.routing import bronze_rows
    # Made-up message printed over several lines, for the test.
    value = '{"event_time": "2024-03-05T09:00:00Z",\r\n"a":\n1}'
    (row,) = bronze_rows(_messages(spark, [value])).collect()
    assert row.value == '{"event_time": "2024-03-05T09:00:00Z",  "a": 1}'
    assert (row.date, row.hour) == ("2024-03-05", "09")
