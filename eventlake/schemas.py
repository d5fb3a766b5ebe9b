"""Table layouts of the lake: topics, raw tables, silver and gold.

A topic is data here, not code: its name, the fields it declares and the
silver columns it fills. Adding a topic means adding entries below.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ORDERS = "order-events"
PAYMENTS = "payment-events"
USERS = "user-events"
TOPICS = (ORDERS, PAYMENTS, USERS)

AMOUNT = DecimalType(18, 2)
SUM_AMOUNT = DecimalType(28, 2)

# Envelope fields carried by every event, in silver order.
ENVELOPE = (
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("event_time", StringType()),
    ("source", StringType()),
    ("schema_version", IntegerType()),
    ("trace_id", StringType()),
    ("user_id", StringType()),
)

# Silver payload columns in order, with the topics whose events fill them.
# Any other topic leaves the column NULL.
PAYLOAD = (
    ("order_id", StringType(), (ORDERS, PAYMENTS)),
    ("order_amount", AMOUNT, (ORDERS,)),
    ("currency", StringType(), (ORDERS,)),
    ("order_status", StringType(), (ORDERS,)),
    ("order_items_count", IntegerType(), (ORDERS,)),
    ("payment_id", StringType(), (PAYMENTS,)),
    ("payment_amount", AMOUNT, (PAYMENTS,)),
    ("payment_method", StringType(), (PAYMENTS,)),
    ("payment_status", StringType(), (PAYMENTS,)),
    ("failure_reason", StringType(), (PAYMENTS,)),
    ("activity_type", StringType(), (USERS,)),
    ("device_type", StringType(), (USERS,)),
    ("platform", StringType(), (USERS,)),
    ("location_country", StringType(), (USERS,)),
    ("registered_at", StringType(), (USERS,)),
)

# Version-1 fields each topic declares after the envelope, in declared order.
# Silver drops created_at and processed_at; the topic scan keeps them.
TOPIC_FIELDS = {
    ORDERS: (
        ("order_id", StringType()),
        ("order_amount", AMOUNT),
        ("currency", StringType()),
        ("order_status", StringType()),
        ("order_items_count", IntegerType()),
        ("created_at", StringType()),
    ),
    PAYMENTS: (
        ("payment_id", StringType()),
        ("order_id", StringType()),
        ("payment_amount", AMOUNT),
        ("payment_method", StringType()),
        ("payment_status", StringType()),
        ("failure_reason", StringType()),
        ("processed_at", StringType()),
    ),
    USERS: (
        ("activity_type", StringType()),
        ("device_type", StringType()),
        ("platform", StringType()),
        ("location_country", StringType()),
        ("registered_at", StringType()),
    ),
}

# The field a replay re-times on each topic, beside event_time.
TIME_FIELD = {ORDERS: "created_at", PAYMENTS: "processed_at", USERS: "registered_at"}


def _struct(fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SILVER_BODY = _struct(list(ENVELOPE) + [(n, t) for n, t, _ in PAYLOAD] + [("topic", StringType())])
SILVER = StructType(SILVER_BODY.fields + [StructField("date", DateType()), StructField("hour", IntegerType())])
SILVER_COLUMNS = SILVER.fieldNames()


def silver_with(extra_fields) -> StructType:
    """Silver's schema with further (name, type) fields after those of its events."""
    at = SILVER_COLUMNS.index("topic")
    return StructType(SILVER.fields[:at] + _struct(extra_fields).fields + SILVER.fields[at:])


ORDERS_GOLD = _struct([
    ("total_orders", LongType()),
    ("completed_orders", LongType()),
    ("cancelled_orders", LongType()),
    ("total_order_amount", SUM_AMOUNT),
    ("date", DateType()),
])
PAYMENTS_GOLD = _struct([
    ("total_payments", LongType()),
    ("successful_payments", LongType()),
    ("failed_payments", LongType()),
    ("initiated_payments", LongType()),
    ("total_success_amount", SUM_AMOUNT),
    ("date", DateType()),
])
USERS_GOLD = _struct([
    ("user_id", StringType()),
    ("total_events", LongType()),
    ("registrations", LongType()),
    ("logins", LongType()),
    ("activities", LongType()),
    ("device_count", LongType()),
    ("date", DateType()),
])

GOLD_TABLES = {
    "orders_daily_summary": ORDERS_GOLD,
    "payment_daily_summary": PAYMENTS_GOLD,
    "user_daily_activity_summary": USERS_GOLD,
}

# Raw inputs as they arrive: archived lines and topic messages.
BRONZE_LINES = _struct([
    ("topic", StringType()),
    ("date", StringType()),
    ("hour", StringType()),
    ("file_name", StringType()),
    ("written_at", TimestampType()),
    ("value", StringType()),
])
TOPIC_MESSAGES = StructType([
    StructField("topic", StringType()),
    StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("msg_time", TimestampType()),
    StructField("value", StringType()),
])
TOPIC_SCHEMAS = _struct([
    ("topic", StringType()),
    ("schema_version", IntegerType()),
    ("field_position", IntegerType()),
    ("field_name", StringType()),
    ("field_type", StringType()),
    ("required", BooleanType()),
])

# Bronze folders: the partition labels are text, 'unknown' included.
BRONZE_FOLDER = _struct([("value", StringType()), ("topic", StringType()),
                         ("date", StringType()), ("hour", StringType())])


def type_name(dt: DataType) -> str:
    """The declared-type spelling used by topic schemas."""
    if isinstance(dt, DecimalType):
        return f"decimal({dt.precision},{dt.scale})"
    if isinstance(dt, IntegerType):
        return "integer"
    return "string"
