"""Replaying archived events as new traffic, and encoding silver rows as messages.

A replayed event keeps every key and value (explicit nulls included) and
gets a fresh identity and the given current time. New ids come from Spark's
uuid(), whose seed is fixed per partition at planning, so a retried task
produces the same ids and a replay never duplicates or skips one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions import iso_format, is_object
from eventlake.operators.silver import EVENT, with_event


def _instant(now: dt.datetime) -> Column:
    if now.tzinfo is None:
        raise ValueError("now must be timezone-aware")
    micros = int(now.timestamp()) * 1_000_000 + now.microsecond
    return F.timestamp_micros(F.lit(micros))


def time_field(topic: Column) -> Column:
    """The field a replay re-times beside event_time on each topic."""
    out = F.lit(None).cast("string")
    for t, name in schemas.TIME_FIELD.items():
        out = F.when(topic == t, F.lit(name)).otherwise(out)
    return out


def _uuid_from(key: Column, salt: str) -> Column:
    """A UUID-shaped id derived from a key: the same key always gives the same id."""
    h = F.sha2(F.concat_ws("|", F.lit(salt), key), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _json_string(text: Column) -> Column:
    """A plain string (ids, ISO times: no quotes or escapes) as a VARIANT string."""
    return F.parse_json(F.concat(F.lit('"'), text, F.lit('"')))


def _kept(value: Column) -> Column:
    """A member as it was: 719.0, which parsing turns into a whole decimal, keeps its fraction."""
    whole = F.schema_of_variant(value).rlike(r"^DECIMAL\(([1-9]|1[0-5]),0\)$")
    return F.when(whole, F.parse_json(F.concat(F.to_json(value), F.lit("E0")))).otherwise(value)


def _restamped(messages: DataFrame, now: dt.datetime, id_cols: list[str] | None) -> DataFrame:
    parsed = with_event(messages)
    objects = parsed.where(is_object(F.col("value"), F.col(EVENT)))
    topic = F.col("topic")
    if id_cols:
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in id_cols], F.lit(now.isoformat()))
        event_uuid, trace_uuid = _uuid_from(key, "event"), _uuid_from(key, "trace")
    else:
        event_uuid, trace_uuid = F.expr("uuid()"), F.expr("uuid()")
    stamped = objects.select(
        "*",
        F.try_variant_get(F.col(EVENT), "$", "map<string,variant>").alias("_body"),
        F.concat(F.substring(topic, 1, 3), F.lit("-"), event_uuid).alias("event_id"),
        F.concat(F.lit("trace-"), trace_uuid).alias("trace_id"),
        iso_format(_instant(now)).alias("event_time"),
    )
    body, own = F.col("_body"), time_field(topic)
    times = F.filter(F.array(*[F.lit(name) for name in schemas.TIME_FIELD.values()]),
                     lambda name: F.map_contains_key(body, name))
    keys = F.concat(F.array(F.lit("event_id"), F.lit("trace_id"), F.lit("event_time")), times)
    stamp = _json_string(F.col("event_time"))
    values = F.concat(F.array(_json_string(F.col("event_id")), _json_string(F.col("trace_id")), stamp),
                      F.transform(times, lambda _: stamp))
    keep = F.transform_values(F.map_filter(body, lambda k, v: ~F.array_contains(keys, k)), lambda k, v: _kept(v))
    return (stamped.withColumn("changed_time_field", F.when(F.map_contains_key(body, own), own))
            .withColumn("value", F.to_json(F.map_concat(keep, F.map_from_arrays(keys, values)))))


def restamp(messages: DataFrame, now: dt.datetime, id_cols: list[str] | None = None) -> DataFrame:
    """Re-key and re-time JSON-object messages for replay.

    event_id becomes the topic's first three letters, '-' and a random
    UUID; trace_id 'trace-' and a random UUID; event_time the given instant as
    ISO-8601 UTC text. So do those of created_at, processed_at and
    registered_at that the event has. value is the compact JSON of the event
    with these fields set and everything else kept. changed_time_field names the
    topic's own time field, or is NULL if the event lacks it.

    With `id_cols` (columns that identify a message, such as topic,
    msg_partition and msg_offset) the ids are derived from those columns and
    the time instead of drawn at random, so replaying the same messages at
    the same time gives the same ids.
    """
    return _restamped(messages, now, id_cols).select(
        "topic", "msg_partition", "msg_offset", "event_id", "trace_id", "event_time", "changed_time_field", "value")


def replay_messages(messages: DataFrame, now: dt.datetime, id_cols: list[str] | None = None) -> DataFrame:
    """Archived events as new (topic, value) traffic, one per JSON-object message or line."""
    return _restamped(messages, now, id_cols).select("topic", "value")


def encode_silver(silver: DataFrame) -> DataFrame:
    """Silver rows as unkeyed (topic, value) messages with explicit nulls.

    value is one-line JSON of the envelope and then the topic's own silver
    fields, in silver's column order; amounts keep two decimals.
    """
    envelope = [name for name, _ in schemas.ENVELOPE]
    topic = F.col("topic")
    value = F.lit(None).cast("string")
    for t in schemas.TOPICS:
        own = [name for name, _, topics in schemas.PAYLOAD if t in topics]
        js = F.to_json(F.struct(*[F.col(c) for c in envelope + own]), {"ignoreNullFields": "false"})
        value = F.when(topic == t, js).otherwise(value)
    other = F.to_json(F.struct(*[F.col(c) for c in envelope]), {"ignoreNullFields": "false"})
    return silver.select("topic", F.coalesce(value, other).alias("value"))
