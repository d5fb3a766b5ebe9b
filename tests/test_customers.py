"""Customers, revenue, silences and weekly users on events worked out by hand. All of them are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from eventlake import schemas
from eventlake.operators import active_users, audit, customers, orders
from eventlake.operators.schema import event_types
from eventlake.operators.silver import silver_events

O, P, U = schemas.ORDERS, schemas.PAYMENTS, schemas.USERS


def _lines(spark, *events):
    rows = [(topic, json.dumps({"event_id": f"e{i}", **({"event_time": f"2026-03-{time}:00Z"} if time else {}), **fields}))
            for i, (topic, time, fields) in enumerate(events)]
    return spark.createDataFrame(rows, "topic string, value string")


def _at(day, hour):
    return dt.datetime(2026, 3, day, hour)


def test_a_customer_is_one_however_typed(spark):
    silver = silver_events(_lines(
        spark,
        (U, "01T05:00", {"user_id": "usr-1 ", "location_country": "IN"}),
        (U, "03T05:00", {"user_id": "USR-1", "location_country": "de"}),
        (U, "03T05:00", {"user_id": "Usr-1", "location_country": "US"}),
        (U, None, {"user_id": "USR-1", "location_country": "ZZ"}),
        (O, "02T05:00", {"user_id": "USR-1", "order_id": "o1"}), (O, "02T06:00", {"user_id": " USR-1", "order_id": "o1"}),
        (P, "04T05:00", {"user_id": "USR-1", "payment_amount": 2.5, "payment_status": "SUCCESS"}),
        (P, "04T05:00", {"user_id": "USR-1", "payment_amount": 9, "payment_status": "success"}),
        (U, None, {"user_id": "ü"}), (U, "01T01:00", {"user_id": "  "}), (U, "01T01:00", {})))
    got = {row["user_id"]: tuple(row)[1:] for row in customers.customer_profiles(silver).withColumns(
        {name: F.date_format(name, "dd HH") for name in ("first_seen", "last_seen")}).collect()}
    assert got == {"USR-1": ("01 05", "04 05", 1, Decimal("2.50"), "de"), "ü": (None, None, 0, Decimal("0.00"), None)}


def test_funnel_counts_only_later_steps(spark):
    def register(user, time):
        return U, time, {"user_id": user, "event_type": "USER_REGISTERED"}

    def view(user, time):
        return U, time, {"user_id": user, "activity_type": "VIEW_PRODUCT"}

    def order(user, time, order_id):
        return O, time, {"user_id": user, "order_id": order_id, "order_status": "CREATED"}

    paid = P, None, {"user_id": "other", "order_id": "a1", "payment_status": "SUCCESS"}
    silver = silver_events(_lines(
        spark, register("a", "01T05:00"), register("a", "02T05:00"), view("a", "01T05:00"), order("a", "01T05:00", "a1"), paid, paid,
        register("b", "01T05:00"), view("b", "01T04:00"), order("b", "01T06:00", "b1"),  # viewed before only
        register("c", "01T05:00"), view("c", "01T07:00"), order("c", "01T06:00", "a1"),  # ordered before the view
        register("d", "02T05:00"), view("d", "02T06:00"), order("d", "02T07:00", "d1"), order("d", "02T07:00", None),
        register("e", None), view("f", "01T05:00"), register(None, "01T05:00")))
    got = {row["date"].day: tuple(row)[1:] for row in customers.new_user_funnel(silver).collect()}
    assert got == {1: (3, 2, 1, 1), 2: (1, 1, 1, 0)}


def test_revenue_takes_the_currency_of_the_order(spark):
    def pay(order_id, amount, status="SUCCESS"):
        return P, "01T05:00", {"order_id": order_id, "payment_amount": amount, "payment_status": status}

    lines = _lines(
        spark, (O, "01T01:00", {"order_id": "o1", "currency": "USD"}), (O, "01T02:00", {"order_id": "o1", "currency": " inr"}),
        (O, "01T01:00", {"order_id": "o2", "currency": " "}), (O, "01T01:00", {"order_id": "o3", "currency": "INR"}),
        pay("o1", 10), pay("o1", 10), pay("o3", None), pay("o2", 1), pay("O1", 2), pay(None, 4), pay("o1", 99, "FAILED"))
    got = {row["currency"]: (row["payments"], row["revenue"]) for row in orders.revenue_by_currency(lines).collect()}
    assert got == {"INR": (3, Decimal("20.00")), None: (3, Decimal("7.00"))}


@pytest.mark.parametrize("copies", [1, 3])
def test_silences_of_one_topic_and_of_all(spark, copies):
    written = [(O, 0), (O, 2), (O, 5), (O, 12), (P, 3), (P, 4), (P, 5), (U, 1), (U, 12)]
    rows = [(topic, _at(1, hour)) for topic, hour in written] * copies
    got = {(row["topic"], row["silent_from"].hour): (row["silent_until"] and row["silent_until"].hour, row["other_lines"])
           for row in audit.archive_gaps(spark.createDataFrame(rows, "topic string, written_at timestamp")).collect()}
    # Two hours sharp are normal. Lines written at either end of a silence are outside it.
    assert got == {(O, 2): (5, 2 * copies), (O, 5): (12, 0), (P, 5): (None, 2 * copies), (U, 1): (12, 5 * copies)}
    assert audit.archive_gaps(spark.createDataFrame([], "topic string, written_at timestamp")).count() == 0


def test_weekly_users_come_from_stored_days(spark):
    active = {1: range(0, 400), 5: range(300, 700), 8: range(0, 10), 20: [], 31: range(5000, 5300)}
    rows = [(U, f"u{user}", dt.date(2026, 3, day)) for day, users in active.items() for user in [*users, *users]]
    rows += [(U, None, dt.date(2026, 3, 20)), (U, "u1", None), (O, "u9999", dt.date(2026, 3, 8))]
    sketches = active_users.daily_user_sketches(spark.createDataFrame(rows, "topic string, user_id string, date date"))
    got = {row["date"].day: (row["users_7d"], row["users_30d"])
           for row in active_users.trailing_active_users(sketches).collect()}
    exact = {1: (400, 400), 5: (700, 700), 8: (410, 700), 20: (0, 700), 31: (300, 710)}
    assert got.keys() == exact.keys()
    for day, counts in exact.items():
        assert got[day] == pytest.approx(counts, rel=0.05, abs=2)


def test_a_merged_type_reads_every_event(spark):
    values = ['{"a": 1, "n": {"x": "s", "l": [1, 2]}}', '{"a": 2, "b": null, "n": {"y": true}}', '{"n": null, "a": 3}', "[1]"]
    lines = spark.createDataFrame([(U, value) for value in values], "topic string, value string")
    kind = event_types(lines).first()["event_type"]
    _parse_datatype_string(kind)
    read = lines.select(F.from_json("value", kind).alias("e")).select("e.a", "e.b", "e.n.x", "e.n.y", "e.n.l").collect()
    assert [tuple(row) for row in read[:3]] == [
        (1, None, "s", None, [1, 2]), (2, None, None, True, None), (3, None, None, None, None)]
