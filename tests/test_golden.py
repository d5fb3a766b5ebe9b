"""One day at a small shop, worked out by hand, through silver, gold and dashboards."""

import decimal
import json

import pytest

from eventlake.operators import dashboards
from eventlake.operators.silver import silver_events

D = decimal.Decimal

# Made up for the test: (topic, time, user, order, status or type, amount or device).
DAY = [
    ("order-events", "07:05:00", "ana", "loaf", "CREATED", "12.40"),
    ("payment-events", "07:06:00", "ana", "loaf", "INITIATED", "12.40"),
    ("payment-events", "07:07:00", "ana", "loaf", "SUCCESS", "12.40"),
    ("order-events", "07:40:00", "ana", "loaf", "COMPLETED", "12.40"),
    ("order-events", "07:50:00", "bo", "cake", "CREATED", "30.25"),
    ("payment-events", "08:00:00", "bo", "cake", "FAILED", "30.25"),
    ("payment-events", "08:05:00", "bo", "cake", "SUCCESS", "30.25"),
    ("order-events", "08:10:00", "bo", "cake", "COMPLETED", "30.25"),
    ("order-events", "08:15:00", "ana", "rolls", "CREATED", "8.00"),
    ("payment-events", "08:20:00", "ana", "rolls", "FAILED", "8.00"),
    ("order-events", "21:30:00", "ana", "rolls", "CANCELLED", "8.00"),
    ("payment-events", "21:58:00", "bo", "buffet", "SUCCESS", "100.10"),
    ("order-events", "21:59:00", "bo", "buffet", "COMPLETED", "100.10"),
    ("user-events", "07:00:00", "ana", None, "USER_LOGIN", "WEB"),
    ("user-events", "08:30:00", "ana", None, "USER_ACTIVITY", "WEB"),
    ("user-events", "08:45:00", "bo", None, "USER_REGISTERED", "TABLET"),
    ("user-events", "21:00:00", "ana", None, "USER_LOGIN", "MOBILE"),
]


def _event(i, topic, clock, user, order, status, extra):
    ev = {"event_id": f"e{i}", "event_time": f"2025-06-02T{clock}Z", "source": "shop",
          "schema_version": 1, "trace_id": f"t{i}", "user_id": user}
    if topic == "order-events":
        ev.update(event_type=f"ORDER_{status}", order_id=order, order_amount=float(extra),
                  currency="INR", order_status=status, order_items_count=1)
    elif topic == "payment-events":
        ev.update(event_type=f"PAYMENT_{status}", payment_id=f"P{i}", order_id=order,
                  payment_amount=float(extra), payment_method="UPI", payment_status=status,
                  failure_reason=None)
    else:
        ev.update(event_type=status, activity_type="X", device_type=extra, platform="P",
                  location_country="IN", registered_at="2025-01-01T00:00:00Z")
    return json.dumps(ev)


@pytest.fixture(scope="module")
def silver(spark):
    rows = [(t, _event(i, t, c, u, o, s, x)) for i, (t, c, u, o, s, x) in enumerate(DAY)]
    return silver_events(spark.createDataFrame(rows, "topic string, value string"))


def test_silver_hours(silver):
    counts = {r.hour: r["count"] for r in silver.groupBy("hour").count().collect()}
    assert counts == {7: 6, 8: 7, 21: 4}
