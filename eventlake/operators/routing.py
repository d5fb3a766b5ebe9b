"""Routing raw messages to archive folders, and reading their event time.

A message's folder is the UTC date and hour of its own event time, or
'unknown'/'unknown' when it has none that parses. Each message is routed on
its own, never by the batch it arrived with. All of it is per-row column
work; only the lateness report aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventlake.functions import (
    as_text,
    date_label,
    field,
    folder_path,
    hour_label,
    is_object,
    iso_instant,
    member,
    parse,
    utc_date,
    utc_hour,
)


def one_line(value: Column) -> Column:
    """Message text as one archive line: each CR and each LF becomes a space."""
    return F.translate(value, "\r\n", "  ")


def event_time_text(value: Column) -> Column:
    """Top-level event_time of a JSON object as text, without parsing it.

    A string gives its unescaped text; a number, boolean, object or array
    its compact JSON. NULL when absent, null, or the value is not an object.
    """
    ev = parse(value)
    return F.when(is_object(value, ev), as_text(member(ev, "event_time")))


def event_instant(value: Column) -> Column:
    """The strict event-time instant of a JSON-object message, else NULL."""
    ev = parse(value)
    return F.when(is_object(value, ev), iso_instant(field(ev, "event_time", StringType())))


def with_instant(df: DataFrame, value: Column) -> DataFrame:
    """Add `_is_object` and `_instant` for a text column, parsing it once.

    The parse comes from a one-element explode so that a later filter on
    `_is_object` cannot be pushed below it and parse the text again.
    """
    parsed = df.select("*", F.explode(F.array(parse(value))).alias("_event"))
    obj = is_object(value, F.col("_event"))
    instant = F.when(obj, iso_instant(field(F.col("_event"), "event_time", StringType())))
    return parsed.select("*", obj.alias("_is_object"), instant.alias("_instant")).drop("_event")


def route(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the archive labels `date`, `hour`, the relative `path` and `_is_object`.

    The text is judged as it will be stored, one line with CR and LF turned
    into spaces; a message printed over several lines is still one JSON value.
    """
    instant = F.col("_instant")
    return (with_instant(messages, one_line(F.col(value)))
            .withColumn("date", date_label(instant))
            .withColumn("hour", hour_label(instant))
            .withColumn("path", folder_path(F.col("topic"), F.col("date"), F.col("hour")))
            .drop("_instant"))


def partition_route(messages: DataFrame) -> DataFrame:
    """Archive location of each message: topic, key, date, hour and path."""
    return route(messages).select("topic", "msg_partition", "msg_offset", "date", "hour", "path")


def bronze_rows(messages: DataFrame) -> DataFrame:
    """Messages as archive rows (topic, date, hour, value), null values left out."""
    routed = route(messages.where(F.col("value").isNotNull()))
    return routed.select("topic", "date", "hour", one_line(F.col("value")).alias("value"))


def extract_event_time(messages: DataFrame) -> DataFrame:
    """The raw event_time text of every message."""
    return messages.select("topic", "msg_partition", "msg_offset",
                           event_time_text(F.col("value")).alias("event_time_text"))


def event_time_keys(messages: DataFrame) -> DataFrame:
    """Each message's strict event instant and its UTC date and hour."""
    keyed = with_instant(messages, F.col("value")).select(
        "topic", "msg_partition", "msg_offset", F.col("_instant").alias("event_instant"))
    return keyed.select("*", utc_date(F.col("event_instant")).alias("event_date"),
                        utc_hour(F.col("event_instant")).alias("event_hour"))


def reroute(lines: DataFrame) -> DataFrame:
    """Re-file archived lines under the date and hour of their own event time.

    The old folder labels play no part; a fragment of a multi-line message
    is not a JSON object and goes to 'unknown'.
    """
    return route(lines.select("topic", "value")).select("topic", "date", "hour", "value")


def misfiled_lines(lines: DataFrame) -> DataFrame:
    """JSON-object lines whose folder labels differ from their own event time."""
    own = (lines.withColumnRenamed("date", "folder_date")
           .withColumnRenamed("hour", "folder_hour"))
    own = route(own).withColumnRenamed("date", "own_date").withColumnRenamed("hour", "own_hour")
    differs = (F.col("own_date") != F.col("folder_date")) | (F.col("own_hour") != F.col("folder_hour"))
    return own.where(F.col("_is_object") & differs).select(
        "topic", "file_name", "folder_date", "folder_hour", "own_date", "own_hour", "value")


def late_event_routing(messages: DataFrame) -> DataFrame:
    """Messages whose event date is earlier than their arrival date.

    Per (topic, event_date, arrival_date): how many, and the worst lateness
    in whole seconds. Late events are still archived; this only reports them.
    """
    keyed = with_instant(messages.select("topic", "msg_time", "value"), F.col("value"))
    keyed = keyed.select(
        "topic", "msg_time", F.col("_instant").alias("event_instant"),
        utc_date(F.col("_instant")).alias("event_date"),
        utc_date(F.col("msg_time")).alias("arrival_date"),
    )
    late = keyed.where(F.col("event_date") < F.col("arrival_date"))
    lateness_us = F.unix_micros(F.col("msg_time")) - F.unix_micros(F.col("event_instant"))
    return late.groupBy("topic", "event_date", "arrival_date").agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.max(F.floor(lateness_us / F.lit(1_000_000))).cast("bigint").alias("max_lateness_seconds"),
    )


def instant_sql(value: str) -> str:
    """DuckDB expression: the strict event-time instant (UTC, naive) of JSON text, else NULL."""
    et = f"json_extract_string({value}, '$.event_time')"
    ok = (f"coalesce(CASE WHEN json_valid({value}) THEN json_type({value}) = 'OBJECT' "
          f"AND json_type({value}, '$.event_time') = 'VARCHAR' AND regexp_full_match({et}, "
          r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') END, false)")
    zone = f"regexp_extract({et}, '(Z|[+-]\\d{{2}}:\\d{{2}})$')"
    frac = f"regexp_extract({et}, '\\.(\\d+)', 1)"
    offset = (f"(CASE WHEN {zone} = 'Z' THEN 0 "
              f"WHEN CAST(substr({zone}, 5, 2) AS INTEGER) < 60 AND CAST(substr({zone}, 2, 2) AS INTEGER) * 60 "
              f"+ CAST(substr({zone}, 5, 2) AS INTEGER) <= 1080 "
              f"THEN (CASE WHEN left({zone}, 1) = '-' THEN -1 ELSE 1 END) * "
              f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)")
    micros = f"(CASE WHEN {frac} = '' THEN 0 ELSE CAST(rpad(left({frac}, 6), 6, '0') AS BIGINT) END)"
    return (f"(CASE WHEN {ok} THEN try_strptime(left({et}, 19), '%Y-%m-%dT%H:%M:%S') "
            f"- to_minutes({offset}) + to_microseconds({micros}) END)")


def _labels_sql(value: str) -> str:
    ts = instant_sql(value)
    return (f"coalesce(strftime({ts}, '%Y-%m-%d'), 'unknown') AS own_date, "
            f"coalesce(strftime({ts}, '%H'), 'unknown') AS own_hour")


_ONE_LINE = "replace(replace(value, chr(13), ' '), chr(10), ' ')"

# DuckDB statements over `topic_messages` / `bronze_lines` views.
PARTITION_ROUTE_SQL = f"""
SELECT topic, msg_partition, msg_offset, own_date AS date, own_hour AS hour,
  'topic=' || topic || '/date=' || own_date || '/hour=' || own_hour || '/' AS path
FROM (SELECT *, {_labels_sql(_ONE_LINE)} FROM topic_messages)
"""
EVENT_TIME_KEYS_SQL = f"""
SELECT topic, msg_partition, msg_offset, t AS event_instant, CAST(t AS DATE) AS event_date,
  CAST(hour(t) AS INTEGER) AS event_hour
FROM (SELECT *, {instant_sql('value')} AS t FROM topic_messages)
"""
BRONZE_MISFILED_LINES_SQL = f"""
SELECT topic, file_name, date AS folder_date, hour AS folder_hour, own_date, own_hour, value
FROM (SELECT *, {_labels_sql('value')} FROM bronze_lines
      WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
WHERE own_date <> date OR own_hour <> hour
"""
LATE_EVENT_ROUTING_SQL = f"""
SELECT topic, CAST(t AS DATE) AS event_date, CAST(msg_time AS DATE) AS arrival_date,
  CAST(count(*) AS BIGINT) AS late_messages,
  CAST(max(floor(epoch_us(CAST(msg_time AS TIMESTAMP)) / 1000000.0
                 - epoch_us(t) / 1000000.0)) AS BIGINT) AS max_lateness_seconds
FROM (SELECT *, {instant_sql('value')} AS t FROM topic_messages)
WHERE t IS NOT NULL AND CAST(t AS DATE) < CAST(msg_time AS DATE)
GROUP BY ALL
"""

REROUTED_LINES_SQL = f"""
SELECT topic, own_date AS date, own_hour AS hour, value
FROM (SELECT *, {_labels_sql('value')} FROM bronze_lines)
"""
ARCHIVED_MESSAGES_SQL = f"""
SELECT topic, own_date AS date, own_hour AS hour, line AS value
FROM (SELECT topic, {_ONE_LINE} AS line, {_labels_sql(_ONE_LINE)} FROM topic_messages
      WHERE value IS NOT NULL)
"""
ARCHIVE_FOLDER_TOTALS_SQL = f"""
SELECT topic, date, hour, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
           THEN 1 ELSE 0 END) AS BIGINT) AS json_objects
FROM ({ARCHIVED_MESSAGES_SQL}) GROUP BY ALL
"""
EVENT_TIME_TEXT_SQL = """
SELECT topic, msg_partition, msg_offset,
  CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN
    CASE json_type(value, '$.event_time')
      WHEN 'VARCHAR' THEN json_extract_string(value, '$.event_time')
      WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(value, '$.event_time') AS VARCHAR) END
  END AS event_time_text
FROM topic_messages
"""
TOPIC_MESSAGES_SQL = """
SELECT topic, msg_partition, msg_offset, value FROM topic_messages
WHERE topic IN ('order-events', 'payment-events', 'user-events')
"""
