"""Orders, payments, sessions, retries and late events, worked out by hand.

All events here are made up for the tests.
"""

import datetime as dt
import decimal
import json

import pytest

from eventlake.operators import audit, orders, sessions
from eventlake.operators.silver import silver_events, without_bad_times, without_retries
from eventlake.plans import lake

SCHEMA = "topic string, date string, hour string, file_name string, written_at timestamp, value string"
D = decimal.Decimal


def at(day, clock="12:00:00"):
    return dt.datetime.fromisoformat(f"2025-06-{day:02d}T{clock}+00:00")


def line(topic, time=None, written=None, file="a", **fields):
    event = fields | ({"event_time": time} if time else {})
    return (f"{topic}-events", "unknown", "unknown", file, written or at(1), json.dumps(event))


@pytest.fixture
def lines(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_latest_state(spark, lines):
    old, new = "2025-06-02T10:00:00Z", "2025-06-02T12:00:00+01:00"  # 10:00 and 11:00 in UTC
    rows = [
        line("order", old, order_id="A", order_status="CREATED", order_amount=5, event_id="9"),
        line("order", new, order_id="A", order_status="SHIPPED", event_id="1", user_id="u"),
        line("order", new, order_id="A", order_status="SHIPPED", event_id="1", user_id="u"),
        line("order", None, order_id="A", order_status="LOST", event_id="99"),
        line("payment", old, order_id="A", payment_id="p1", payment_status="FAILED", event_id="1"),
        line("payment", old, order_id="A", payment_id="p2", payment_status="SUCCESS", event_id="2",
             payment_amount=5.5),
        line("order", None, order_id="B", order_status="CREATED"),
        line("payment", old, order_id="unknown", payment_id="p3"),
        line("order", old, order_status="CREATED"),
    ]
    got = {r.order_id: r for r in orders.order_latest_state(lines(*rows)).collect()}
    assert set(got) == {"A", "B"}
    a, b = got["A"], got["B"]
    assert (a.order_status, a.order_amount, a.user_id) == ("SHIPPED", None, "u")
    assert (a.payment_id, a.payment_status, a.payment_amount) == ("p2", "SUCCESS", D("5.50"))
    assert a.order_changed_at - a.payment_changed_at == dt.timedelta(hours=1)
    assert (b.order_status, b.order_changed_at, b.payment_id) == ("CREATED", None, None)


def test_unpaid_orders_and_orphan_payments(lines):
    def done(order_id, day):
        return line("order", f"2025-06-{day:02d}T01:00:00Z", order_id=order_id, order_status="COMPLETED")

    def paid(payment_id, order_id, day):
        return line("payment", f"2025-06-{day:02d}T01:00:00Z", order_id=order_id, payment_id=payment_id,
                    payment_status="SUCCESS")

    rows = [
        done("paid", 2), paid("p1", "paid", 9),
        done("unpaid", 3), done("unpaid", 2),
        line("payment", "2025-06-02T01:00:00Z", order_id="unpaid", payment_id="p2", payment_status="FAILED"),
        done(None, 4), done(None, 4), paid("p3", None, 4),
        line("order", order_id="undated", order_status="COMPLETED"),
        line("order", order_id="open", order_status="CREATED"), paid("p4", "open", 5),
        paid("p5", "nowhere", 6), paid("p5", "nowhere", 7), paid("p6", "nowhere", 7), paid("p6", "open", 6),
        paid(None, "nowhere", 7), paid(None, "nowhere", 7), paid(None, "open", 7),
    ]
    got = {r.date and r.date.day: (r.unpaid_orders, r.orphan_payments)
           for r in orders.orders_payment_reconciliation(silver_events(lines(*rows))).collect()}
    assert got == {2: (1, 0), 4: (2, 1), None: (1, 0), 6: (0, 1), 7: (0, 2)}


def test_sessions(lines):
    def seen(user, clock, topic="user", **fields):
        return line(topic, f"2025-06-02T{clock}Z", user_id=user, **fields)

    rows = [
        seen("u", "10:00:00"), seen("u", "10:29:59", "order", order_id="A"),
        seen("u", "10:59:59", "order", order_id="A"), seen("u", "10:59:59", "payment", order_id="B"),
        seen("u", "11:29:59.000001", "order", order_id="C"), seen("u", "11:31:00", "order", order_id="D"),
        seen("u ", "10:00:00"), seen(None, "10:00:00"), line("user", "yesterday", user_id="u"),
    ]
    got = sessions.user_sessions(silver_events(lines(*rows))).selectExpr(
        "user_id", "date_format(session_start, 'HH:mm:ss')", "date_format(session_end, 'HH:mm:ss')",
        "events", "orders")
    assert bag(got) == [("u ", "10:00:00", "10:00:00", 1, 0), ("u", "10:00:00", "10:59:59", 4, 1),
                        ("u", "11:29:59", "11:31:00", 2, 2)]


def test_sessions_are_not_sent_whole_to_every_executor(lines):
    """However few they look, since they grow with the users."""
    rows = sessions.user_sessions(silver_events(lines(line("user", "2025-06-02T10:00:00Z", user_id="u"))))
    assert len(rows.collect()) == 1
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_late_events_and_what_a_refresh_reads(lines):
    on_2, on_3 = "2025-06-02T23:59:59Z", "2025-06-03T00:00:00Z"
    rows = [
        line("user", on_2, at(2, "23:59:59")), line("user", on_2, at(3, "00:00:00")),
        line("order", on_2, at(4)), line("order", on_2, at(4)), line("refund", on_2, at(4)),
        line("user", on_3, at(3)), line("user", None, at(2)), line("user", None, at(4)),
    ]
    day = lambda n: dt.date(2025, 6, n)
    got = {(r.batch_date, r.date): (r.late_events, r.refresh_events)
           for r in audit.late_arrival_refresh_plan(lines(*rows)).collect()}
    assert got == {(day(3), day(2)): (1, 2), (day(4), day(2)): (2, 4),
                   (day(2), None): (1, 1), (day(4), None): (1, 2)}


def test_retried_events_stay_once(lines):
    rows = [
        line("order", None, at(2), "a", event_id="1", source="late"),
        line("order", None, at(1), "b", event_id="1", source="second file"),
        line("order", None, at(1), "a", event_id="1", source="kept"),
        line("order", None, at(1), "a", event_id="1", source="kept"),
        line("user", None, at(3), event_id="1", source="other topic"),
        line("user", source="no id"), line("user", source="no id"), line("user", event_id="", source="empty"),
    ]
    kept = silver_events(without_retries(lines(*rows, ("user-events", "", "", "a", at(1), "not json"))))
    assert sorted(r.source for r in kept.collect()) == ["empty", "kept", "no id", "no id", "other topic"]


def test_strict_build_refuses_bad_times_and_keeps_the_table(spark, lines, tmp_path):
    root = str(tmp_path / "lake")
    good = [line("user", "2025-06-02T10:00:00Z", event_id="1"), line("user", event_id="2"),
            ("user-events", "", "", "a", at(1), '{"event_id": "3", "event_time": null}'),
            ("user-events", "", "", "a", at(1), "not json")]
    bad = [line("user", "noon", event_id="4"), line("user", 17, event_id="5")]
    lake.write_silver(lines(*good), root, strict=True)
    before = bag(lake.read_silver(spark, root))
    assert len(before) == 3
    for row in bad:
        with pytest.raises(lake.BadEventTime):
            lake.write_silver(lines(good[0], row), root, strict=True)
    assert bag(lake.read_silver(spark, root)) == before
    lake.write_silver(without_bad_times(lines(*good, *bad)), root, strict=True)
    assert bag(lake.read_silver(spark, root)) == before
