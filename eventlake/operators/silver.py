"""Silver: one wide, typed row per archived JSON event.

Raw lines are parsed once into a VARIANT, lines that are not JSON objects are
dropped, and every silver column is read by the typed field rules. Each
topic fills its own payload columns and leaves the others NULL; date and hour
come from the event's own time in UTC, never from the folder it was filed in.
Nothing is filtered or deduplicated: repeated lines give repeated rows.

All of it is one projection per line, so it runs inside the scan's stage with
no shuffle, and a filter on topic is pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from eventlake import schemas
from eventlake.functions import family, field, is_object, iso_instant, member, parse, utc_date, utc_hour

EVENT = "_event"


def with_event(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed event as VARIANT column `_event` (NULL when not JSON).

    The parse comes from a one-element explode, which keeps every row; a
    filter on anything derived from `_event` then stays above the parse
    instead of being pushed below it, where it would parse each line again.
    """
    return lines.select("*", F.explode(F.array(parse(F.col(value)))).alias(EVENT))


def json_objects(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep the lines that are JSON objects, with `_event` parsed once."""
    parsed = with_event(lines, value)
    return parsed.where(is_object(F.col(value), F.col(EVENT)))


def _payload(topic: Column, name: str, dt: DataType, topics: Sequence[str]) -> Column:
    ev = F.col(EVENT)
    return F.when(topic.isin(*topics), field(ev, name, dt)).cast(dt).alias(name)


def body_columns(topic: Column, extra_fields: Iterable[tuple[str, DataType]] = ()) -> list[Column]:
    """The typed silver columns up to and including `topic`, read from `_event`."""
    ev = F.col(EVENT)
    cols = [field(ev, name, dt).cast(dt).alias(name) for name, dt in schemas.ENVELOPE]
    cols += [_payload(topic, name, dt, topics) for name, dt, topics in schemas.PAYLOAD]
    cols += [field(ev, name, dt).cast(dt).alias(name) for name, dt in extra_fields]
    cols.append(topic.alias("topic"))
    return cols


def event_keys(lines: DataFrame) -> DataFrame:
    """Add `date` and `hour` (UTC) from each row's own event_time text."""
    with_ts = lines.withColumn("_instant", iso_instant(F.col("event_time")))
    return (with_ts
            .withColumn("date", utc_date(F.col("_instant")))
            .withColumn("hour", utc_hour(F.col("_instant")))
            .drop("_instant"))


def silver_events(lines: DataFrame, extra_fields: Iterable[tuple[str, DataType]] = (),
                  keep: Sequence[str] = ()) -> DataFrame:
    """Project raw event lines into the 25-column silver table.

    `lines` needs the columns topic and value. `extra_fields` adds typed
    columns for fields that newer event versions carry, placed after
    registered_at and before topic, read on every topic. `keep` names columns
    of `lines`, such as written_at or value, to carry along after topic.
    """
    objects = json_objects(lines.select("topic", "value", *[c for c in keep if c != "value"]))
    body = objects.select(*body_columns(F.col("topic"), list(extra_fields)), *keep)
    return event_keys(body)


def _has_bad_time() -> Column:
    """Whether `_event` has an event_time, of any JSON type, that names no instant."""
    ev = F.col(EVENT)
    return (family(member(ev, "event_time")).isNotNull()
            & iso_instant(field(ev, "event_time", StringType())).isNull())


def bad_time_events(lines: DataFrame) -> DataFrame:
    """The lines whose event has an event_time that is no valid instant.

    An event without event_time, or with a null one, is not among them.
    """
    return json_objects(lines).where(_has_bad_time()).drop(EVENT)


def without_bad_times(lines: DataFrame) -> DataFrame:
    """All lines but those of `bad_time_events`."""
    bad = is_object(F.col("value"), F.col(EVENT)) & F.coalesce(_has_bad_time(), F.lit(False))
    return with_event(lines).where(~bad).drop(EVENT)


def without_retries(lines: DataFrame) -> DataFrame:
    """The lines that hold each event once, without the copies of retried sends.

    Lines of one topic and event_id are copies wherever they lie. The one
    written first stays; ties go to the smallest file name, then the smallest
    text. Events without an id can't be told apart, so all of them stay, and
    they never meet a shuffle. Only topic and value are returned.
    """
    objects = json_objects(lines.select("topic", "written_at", "file_name", "value"))
    keyed = objects.withColumn("event_id", field(F.col(EVENT), "event_id", StringType())).drop(EVENT)
    named = F.coalesce(F.col("event_id") != "", F.lit(False))
    first = (keyed.where(named).groupBy("topic", "event_id")
             .agg(F.min(F.struct("written_at", "file_name", "value")).alias("first"))
             .select("topic", "first.value"))
    return first.unionByName(keyed.where(~named).select("topic", "value"))


def normalize(lines: DataFrame, topic: str) -> DataFrame:
    """One topic's events mapped to the 23 silver columns (no date, hour).

    The topic column is the literal topic name; the topic's own payload
    fields are read and every other payload column is NULL.
    """
    objects = json_objects(lines.where(F.col("topic") == topic).select("value"))
    return objects.select(*body_columns(F.lit(topic)))


def of_topic(silver: DataFrame, topic: str) -> DataFrame:
    """The silver rows of one topic, compared exactly."""
    return silver.where(F.col("topic") == F.lit(topic))


def _sql_field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "string":
        return f"CASE WHEN json_type(value, {path}) = 'VARCHAR' THEN json_extract_string(value, {path}) END"
    if kind == "integer":
        return (f"CASE WHEN json_type(value, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract(value, {path}) AS INTEGER) END")
    return (f"CASE WHEN json_type(value, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(ROUND(TRY_CAST(CAST(json_extract(value, {path}) AS VARCHAR) AS DECIMAL(38, 10)), 2) "
            f"AS DECIMAL(18, 2)) END")


def _sql_kind(dt: DataType) -> str:
    return schemas.type_name(dt).split("(")[0]


def silver_sql(source: str = "bronze_lines", extra_fields=()) -> str:
    """DuckDB statement giving the silver rows of a (topic, value) relation."""
    cols = [f"{_sql_field(n, _sql_kind(t))} AS {n}" for n, t in schemas.ENVELOPE]
    for n, t, topics in schemas.PAYLOAD:
        tl = ", ".join(f"'{x}'" for x in topics)
        cols.append(f"CASE WHEN topic IN ({tl}) THEN {_sql_field(n, _sql_kind(t))} END AS {n}")
    cols += [f"{_sql_field(n, _sql_kind(t))} AS {n}" for n, t in extra_fields]
    body = ",\n    ".join(cols)
    return f"""
WITH objects AS (
  SELECT topic, value FROM {source}
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), typed AS (
  SELECT
    {body},
    topic
  FROM objects
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time,
           '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
      THEN try_strptime(left(event_time, 19), '%Y-%m-%dT%H:%M:%S') END AS _local,
    regexp_extract(event_time, '(Z|[+-]\\d{{2}}:\\d{{2}})$') AS _zone
  FROM typed
), utc AS (
  SELECT *,
    CASE WHEN _zone = 'Z' THEN 0
         WHEN _zone <> '' AND CAST(substr(_zone, 5, 2) AS INTEGER) < 60
              AND CAST(substr(_zone, 2, 2) AS INTEGER) * 60 + CAST(substr(_zone, 5, 2) AS INTEGER) <= 1080
         THEN (CASE WHEN left(_zone, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(_zone, 2, 2) AS INTEGER) * 60 + CAST(substr(_zone, 5, 2) AS INTEGER))
    END AS _offset_min
  FROM timed
)
SELECT * EXCLUDE (_local, _zone, _offset_min),
  CAST(_local - to_minutes(_offset_min) AS DATE) AS date,
  CAST(hour(_local - to_minutes(_offset_min)) AS INTEGER) AS hour
FROM utc
"""


def _topic_fields_sql(topic: str) -> str:
    fields = list(schemas.ENVELOPE) + list(schemas.TOPIC_FIELDS[topic])
    cols = ", ".join(f"{_sql_field(n, _sql_kind(t))} AS {n}" for n, t in fields)
    return (f"SELECT {cols}, date, hour FROM bronze_lines WHERE topic = '{topic}' AND "
            f"CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END")


# DuckDB statements over a `bronze_lines` view.
SILVER_EVENTS_SQL = silver_sql()
NORMALIZE_ORDERS_SQL = f"SELECT * EXCLUDE (date, hour) FROM ({SILVER_EVENTS_SQL}) WHERE topic = 'order-events'"
NORMALIZE_PAYMENTS_SQL = f"SELECT * EXCLUDE (date, hour) FROM ({SILVER_EVENTS_SQL}) WHERE topic = 'payment-events'"
NORMALIZE_USERS_SQL = f"SELECT * EXCLUDE (date, hour) FROM ({SILVER_EVENTS_SQL}) WHERE topic = 'user-events'"
USER_EVENTS_SQL = f"SELECT * FROM ({SILVER_EVENTS_SQL}) WHERE topic = 'user-events'"
PAYMENT_TOPIC_SCAN_SQL = _topic_fields_sql(schemas.PAYMENTS)
SILVER_WITH_V2_FIELDS_SQL = silver_sql(extra_fields=(
    ("coupon_code", StringType()), ("discount_amount", schemas.AMOUNT), ("app_version", StringType())))
SILVER_MARCH_10_TO_12_SQL = (f"SELECT * FROM ({SILVER_EVENTS_SQL}) "
                             f"WHERE date BETWEEN DATE '2026-03-10' AND DATE '2026-03-12'")


def scan_topic(lines: DataFrame, topic: str) -> DataFrame:
    """One topic's archived JSON objects as a typed table with its declared fields.

    Columns are the envelope and the topic's version-1 fields in declared
    order (created_at or processed_at included), read by the silver field
    rules, then the folder labels date and hour as stored. Nothing is
    derived from event_time.
    """
    objects = json_objects(lines.where(F.col("topic") == topic).select("value", "date", "hour"))
    ev = F.col(EVENT)
    fields = list(schemas.ENVELOPE) + list(schemas.TOPIC_FIELDS[topic])
    cols = [field(ev, name, dt).cast(dt).alias(name) for name, dt in fields]
    return objects.select(*cols, "date", "hour")
