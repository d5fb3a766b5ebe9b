"""Schema discovery, drift and validation against declared topic schemas.

Discovery and drift explode each event's top-level members and aggregate
(topic, version, field, type name) counts with map-side partial
aggregation, event counts included through one marker row per event; the
single heavy pass over events produces only a few hundred groups, and type
families, declared fields and statuses are worked out on those.
Validation joins each message with the fields that its topic and version
declare. Spark broadcasts that table while it is small, and joins it by
shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from eventlake.functions import (
    declared_type_admits,
    family_of,
    field,
    is_object,
    iso_instant,
    type_name,
)
from eventlake.operators.silver import EVENT, json_objects, with_event


def member_entries(events: DataFrame) -> Column:
    """Each parsed event's top-level members as an array of (field, type name)."""
    body = F.try_variant_get(F.col(EVENT), "$", "map<string,variant>")
    return F.transform(F.map_entries(body),
                       lambda e: F.struct(e["key"].alias("field"), type_name(e["value"]).alias("type")))


def member_counts(events: DataFrame, keys: list[str], with_events: bool = False) -> DataFrame:
    """Count top-level members per (keys, field, type name) in one pass.

    With `with_events`, each event also adds one marker row with a NULL
    field, so the same aggregation counts events per key. The result has a
    few hundred rows however many events there are.
    """
    entries = member_entries(events)
    if with_events:
        marker = F.array(F.struct(F.lit(None).cast("string").alias("field"),
                                  F.lit(None).cast("string").alias("type")))
        entries = F.concat(marker, entries)
    exploded = events.select(*keys, F.explode(entries).alias("_m")).select(*keys, "_m.field", "_m.type")
    return exploded.groupBy(*keys, "field", "type").agg(F.count(F.lit(1)).alias("n"))


def schema_discovery(lines: DataFrame) -> DataFrame:
    """Per topic: each top-level field, its JSON type family, and how many events carry it."""
    objects = json_objects(lines.select("topic", "value"))
    counts = member_counts(objects, ["topic"])
    typed_counts = counts.select("topic", "field", family_of(F.col("type")).alias("type"), "n")
    return (typed_counts.where(F.col("type").isNotNull())
            .groupBy("topic", "field", "type").agg(F.sum("n").cast("bigint").alias("n_present")))


def with_declared(events: DataFrame, topic_schemas: DataFrame) -> DataFrame:
    """Turn `_raw_version` into the version reported, and add the fields `declared` for it.

    An event's own schema_version counts when it is declared for its topic.
    Otherwise NULL is reported, and the topic's highest version declares the fields.
    """
    fields = F.collect_list(F.struct("field_name", "field_type", "required"))
    versions = (topic_schemas.groupBy("topic", F.col("schema_version").alias("_raw_version"))
                .agg(fields.alias("_own")))
    latest = versions.groupBy("topic").agg(F.max_by("_own", "_raw_version").alias("_latest"))
    return (events.join(versions, ["topic", "_raw_version"], "left").join(latest, "topic", "left")
            .withColumn("schema_version", F.when(F.col("_own").isNotNull(), F.col("_raw_version")))
            .withColumn("declared", F.coalesce("_own", "_latest"))
            .drop("_raw_version", "_own", "_latest"))


def schema_drift(lines: DataFrame, topic_schemas: DataFrame) -> DataFrame:
    """Per topic and schema version: fields added, required fields missing, fields retyped.

    The archive is read for one aggregation: members and events per topic,
    version, field and type name. A required field is missing from all events
    of its version but those that carry it non-null.
    """
    objects = json_objects(lines.select("topic", "value"))
    versioned = objects.withColumn("_raw_version", field(F.col(EVENT), "schema_version", IntegerType()))
    counts = with_declared(member_counts(versioned, ["topic", "_raw_version"], with_events=True), topic_schemas)

    n, name, kind = F.col("n"), F.col("field"), family_of(F.col("type"))

    def finding(column: Column, status: str, events: Column) -> Column:
        return F.struct(column.alias("field"), F.lit(status).alias("status"), events.alias("n_events"))

    own = F.get(F.filter("declared", lambda f: f["field_name"] == name), F.lit(0))
    of_events = F.transform(F.filter("declared", lambda f: f["required"]),
                            lambda f: finding(f["field_name"], "missing", n))
    of_member = F.array(
        F.when(own.isNull(), finding(name, "added", n))
        .when(~declared_type_admits(kind, own["field_type"]), finding(name, "retyped", n)),
        F.when(own["required"], finding(name, "missing", -n)))
    findings = F.when(name.isNull(), of_events).when(kind.isNotNull(), of_member)
    return (counts.select("topic", "schema_version", F.explode(findings).alias("_f"))
            .where(F.col("_f").isNotNull())
            .groupBy("topic", "schema_version", "_f.field", "_f.status")
            .agg(F.sum("_f.n_events").cast("bigint").alias("n_events"))
            .where(F.col("n_events") > 0))


def validate_messages(messages: DataFrame, topic_schemas: DataFrame) -> DataFrame:
    """Validate every message against its topic's declared schema.

    problems is a sorted list of distinct codes: 'not_object';
    'unknown_version'; 'missing:F' for a required field absent or null;
    'retyped:F' for a declared field of the wrong JSON type; 'bad_time' for
    an event_time string that is not a valid instant. Extra fields are fine.
    """
    parsed = with_event(messages.select("topic", "msg_partition", "msg_offset", "value"))
    time_text = field(F.col(EVENT), "event_time", StringType())
    kinds = F.map_from_entries(F.transform(
        member_entries(parsed), lambda m: F.struct(m["field"], family_of(m["type"]))))
    read = parsed.select(
        "topic", "msg_partition", "msg_offset", "value", kinds.alias("_kinds"),
        is_object(F.col("value"), F.col(EVENT)).alias("_is_object"),
        (time_text.isNotNull() & iso_instant(time_text).isNull()).alias("_bad_time"),
        field(F.col(EVENT), "schema_version", IntegerType()).alias("_raw_version"))

    def problem(declared: Column) -> Column:
        name, kind = declared["field_name"], F.try_element_at("_kinds", declared["field_name"])
        return (F.when(kind.isNull() & declared["required"], F.concat(F.lit("missing:"), name))
                .when(~declared_type_admits(kind, declared["field_type"]), F.concat(F.lit("retyped:"), name)))

    checked = with_declared(read, topic_schemas)
    codes = F.concat(F.array(F.when(F.col("schema_version").isNull(), F.lit("unknown_version")),
                             F.when(F.col("_bad_time"), F.lit("bad_time"))),
                     F.coalesce(F.transform("declared", problem), F.array().cast("array<string>")))
    problems = (F.when(F.col("_is_object"), F.array_sort(F.array_distinct(F.array_compact(codes))))
                .otherwise(F.array(F.lit("not_object"))))
    return checked.select("topic", "msg_partition", "msg_offset", "value", problems.alias("problems")).select(
        "topic", "msg_partition", "msg_offset", (F.size("problems") == 0).alias("valid"), "problems", "value")


def event_types(lines: DataFrame) -> DataFrame:
    """One Spark type per topic that reads every event of it: (topic, event_type).

    Nested objects and arrays are merged field by field. A field that events fill
    with unlike types is a `variant`; one that is null in all of them is a string.
    Read events with `from_json(value, event_type)`.
    """
    merged = json_objects(lines.select("topic", "value")).groupBy("topic").agg(
        F.expr(f"schema_of_variant_agg({EVENT})").alias("merged"))
    struct = F.regexp_replace(F.regexp_replace("merged", r"\bOBJECT<", "STRUCT<"), r"(?<=[:<] ?)VOID\b", "STRING")
    return merged.select("topic", struct.alias("event_type"))
