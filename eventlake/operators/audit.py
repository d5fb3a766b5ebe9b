"""Audits of the archive and the layers built from it.

Each audit is one grouped aggregation with map-side partial aggregation, so
a hot folder, day or event id is collapsed before the shuffle. The
reconciliations union small per-key counts and group them instead of joining,
which keeps the NULL date as one key with no null-safe join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventlake import schemas
from eventlake.functions import field, is_object, iso_instant, utc_date
from eventlake.operators.silver import EVENT, silver_events, with_event
from eventlake.session import written


def _flag_objects(lines: DataFrame) -> DataFrame:
    parsed = with_event(lines)
    return parsed.withColumn("_is_object", is_object(F.col("value"), F.col(EVENT))).drop(EVENT)


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Lines archived per topic, folder and file, and how many are JSON objects."""
    flagged = _flag_objects(lines.select("topic", "date", "hour", "file_name", "written_at", "value"))
    return flagged.groupBy("topic", "date", "hour", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_is_object")).alias("json_objects"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )


def bronze_silver_reconciliation(lines: DataFrame) -> DataFrame:
    """Per topic and folder date: lines = silver rows + lines that are not objects."""
    flagged = _flag_objects(lines.select("topic", "date", "value"))
    return (flagged.groupBy("topic", "date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("_is_object")).alias("silver_rows"))
            .withColumn("other_lines", F.col("lines") - F.col("silver_rows")))


def gold_silver_reconciliation(silver: DataFrame, orders_gold: DataFrame,
                               payments_gold: DataFrame, users_gold: DataFrame) -> DataFrame:
    """Per silver (topic, date): do the gold event totals equal the silver rows?"""
    zero = F.lit(0).cast("bigint")
    silver_counts = silver.groupBy("topic", "date").agg(F.count(F.lit(1)).alias("silver_rows"))
    gold_counts = (
        orders_gold.select(F.lit(schemas.ORDERS).alias("topic"), "date",
                           F.col("total_orders").alias("gold_count"))
        .unionByName(payments_gold.select(F.lit(schemas.PAYMENTS).alias("topic"), "date",
                                          F.col("total_payments").alias("gold_count")))
        .unionByName(users_gold.groupBy("date").agg(F.sum("total_events").alias("gold_count"))
                     .select(F.lit(schemas.USERS).alias("topic"), "date", "gold_count"))
    )
    both = (silver_counts.select("topic", "date", "silver_rows", zero.alias("gold_count"))
            .unionByName(gold_counts.select("topic", "date", zero.alias("silver_rows"),
                                            F.col("gold_count").cast("bigint"))))
    merged = both.groupBy("topic", "date").agg(
        F.sum("silver_rows").cast("bigint").alias("silver_rows"),
        F.sum("gold_count").cast("bigint").alias("gold_count"))
    return (merged.where(F.col("silver_rows") > 0)
            .withColumn("matches", F.col("silver_rows") == F.col("gold_count")))


def duplicate_events(lines: DataFrame) -> DataFrame:
    """Event ids held by two or more JSON-object lines, per topic.

    copies counts the lines, distinct_values the distinct texts among them
    (1 means identical retries) and files the distinct files. Nothing is
    removed from any layer.
    """
    parsed = with_event(lines.select("topic", "file_name", "value"))
    keyed = parsed.select(
        "topic", "file_name", "value",
        F.when(is_object(F.col("value"), F.col(EVENT)),
               field(F.col(EVENT), "event_id", StringType())).alias("event_id"))
    return (keyed.where(F.col("event_id").isNotNull() & (F.col("event_id") != ""))
            .groupBy("topic", "event_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.sha2("value", 256)).alias("distinct_values"),
                 F.count_distinct("file_name").alias("files"))
            .where(F.col("copies") >= 2))


def late_arrival_refresh_plan(lines: DataFrame) -> DataFrame:
    """What each day of archive writes changed in the gold tables of earlier dates.

    One row per day of writing (UTC) and earlier event date that it added
    events to: how many were late, and how many events of that date a refresh
    after that day reads again. Events without a date are always late, since
    gold keeps a NULL date that they change. Repeated lines count each time.
    """
    events = silver_events(lines, keep=("written_at",)).where(F.col("topic").isin(*schemas.TOPICS))
    # One row per pair of dates, however many events there are.
    counts = (events.groupBy(utc_date(F.col("written_at")).alias("batch_date"), "date")
              .agg(F.count(F.lit(1)).alias("late_events")))
    so_far = Window.partitionBy("date").orderBy("batch_date")
    return (counts.withColumn("refresh_events", F.sum("late_events").over(so_far))
            .where(F.col("date").isNull() | (F.col("date") < F.col("batch_date")))
            .select("batch_date", "date", "late_events", "refresh_events"))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Archive lines that cannot become dated events, with the reason.

    'not_object' for a line that is not a JSON object (blank lines and each
    fragment of a multi-line message included); 'bad_time' for an object
    without a valid event_time. Silver still keeps bad_time events, with
    NULL date and hour.
    """
    parsed = with_event(lines.select("topic", "date", "hour", "file_name", "value"))
    obj = is_object(F.col("value"), F.col(EVENT))
    instant = iso_instant(field(F.col(EVENT), "event_time", StringType()))
    reason = F.when(~obj, F.lit("not_object")).when(instant.isNull(), F.lit("bad_time"))
    flagged = parsed.select("topic", "date", "hour", "file_name", "value", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def approx_daily_active_users(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per date from user-topic events (HyperLogLog++).

    With rsd=0.01 the error stays well inside max(2, 5% of the exact count);
    the sketch merges map-side, so no user list is ever shuffled or held.
    """
    users = silver.where((F.col("topic") == schemas.USERS) & F.col("date").isNotNull())
    return users.groupBy("date").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_active_users"))


_IS_OBJECT_SQL = "coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)"


def archive_gaps(lines: DataFrame, normal_hours: int = 2) -> DataFrame:
    """When each topic's archive fell silent for longer than normal, and what others wrote meanwhile.

    One row per topic and silence: the write times around it (`silent_until` is NULL
    if nothing followed) and the lines of other topics in between.

    Two writes in one slot of the normal length are never too far apart, so each
    slot needs only its first and last write, and few rows are put in order.
    """
    span = normal_hours * 3_600_000_000
    at = F.unix_micros("written_at")
    writes = written(lines.select("topic", at.alias("at")).groupBy("topic", "at").agg(F.count("*").alias("lines")), "writes")
    slot = F.floor(F.col("at") / span)
    end = F.lit(writes.agg(F.max("at")).first()[0]).cast("long")
    in_order = Window.partitionBy("topic").orderBy("first")
    ends = (writes.groupBy("topic", slot.alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("from"))
            .withColumn("until", F.lead("first").over(in_order)))
    gaps = ends.where(F.coalesce("until", end) - F.col("from") > span).select(
        "topic", "from", "until", F.coalesce("until", end + 1).alias("before"))
    within = gaps.withColumn("slot", F.explode(F.sequence(F.floor(F.col("from") / span), F.floor(F.col("before") / span))))
    others = writes.select(F.col("topic").alias("other"), "at", "lines", slot.alias("slot"))
    meanwhile = (within.join(others, "slot").where(
        (F.col("other") != F.col("topic")) & (F.col("at") > F.col("from")) & (F.col("at") < F.col("before")))
        .groupBy("topic", "from").agg(F.sum("lines").alias("other_lines")))
    return gaps.join(meanwhile, ["topic", "from"], "left").select(
        "topic", F.timestamp_micros("from").alias("silent_from"), F.timestamp_micros("until").alias("silent_until"),
        F.coalesce("other_lines", F.lit(0)).alias("other_lines"))


# DuckDB statements over a `bronze_lines` view.
INGEST_AUDIT_SQL = f"""
SELECT topic, date, hour, file_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(CASE WHEN {_IS_OBJECT_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS json_objects,
  min(written_at) AS first_written, max(written_at) AS last_written
FROM bronze_lines GROUP BY ALL
"""
BRONZE_SILVER_RECONCILIATION_SQL = f"""
SELECT topic, date, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(CASE WHEN {_IS_OBJECT_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS silver_rows,
  CAST(sum(CASE WHEN {_IS_OBJECT_SQL} THEN 0 ELSE 1 END) AS BIGINT) AS other_lines
FROM bronze_lines GROUP BY ALL
"""
DUPLICATE_EVENTS_SQL = f"""
SELECT topic, event_id, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
  CAST(count(DISTINCT file_name) AS BIGINT) AS files
FROM (SELECT *, json_extract_string(value, '$.event_id') AS event_id FROM bronze_lines
      WHERE {_IS_OBJECT_SQL} AND json_type(value, '$.event_id') = 'VARCHAR')
WHERE event_id <> ''
GROUP BY ALL HAVING count(*) >= 2
"""


def _quarantine_sql() -> str:
    from eventlake.operators.routing import instant_sql
    return f"""
SELECT topic, date, hour, file_name, value,
  CASE WHEN NOT {_IS_OBJECT_SQL} THEN 'not_object' ELSE 'bad_time' END AS reason
FROM bronze_lines
WHERE NOT {_IS_OBJECT_SQL} OR {instant_sql('value')} IS NULL
"""


BAD_MESSAGE_QUARANTINE_SQL = _quarantine_sql()
