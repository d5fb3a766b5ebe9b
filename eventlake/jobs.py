"""Runnable jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the raw tables
(bronze_lines, topic_messages, topic_schemas as Parquet) and returns the
job's result as a DataFrame. Jobs that write take their lake location from
the session (see `eventlake.session.shared_root`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas, session
from eventlake.operators import active_users, audit, customers, dashboards, gold, orders, replay, routing, sessions
from eventlake.operators import schema as schema_ops
from eventlake.operators.silver import normalize, of_topic, scan_topic, without_bad_times, without_retries
from eventlake.operators.silver import silver_events as _silver_events
from eventlake.plans import compaction, lake, partitions
from eventlake.sinks.bronze import BRONZE_PARTITIONS, write_bronze
from eventlake.sinks.layers import register_table, write_layer
from eventlake.sinks.publish import publish
from eventlake.sources import tables
from eventlake.sources.bronze import folder_files, read_bronze
from eventlake.sources.layers import read_layer
from eventlake.streaming.continuous import keep_lake_current, partition_events
from eventlake.streaming.flush import ingest_gathered, stop_when_written
from eventlake.streaming.ingest import (
    CATCH_UP,
    TIMED_FLUSH,
    ingest_audit_stream,
    ingest_bronze,
    read_ingest_audit,
    stream_gold,
    stream_silver,
)
from eventlake.streaming.stalled import stalled_orders as _stalled_orders
from eventlake.streaming.stalled import watch_orders
from eventlake.streaming.topics import read_topics


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def silver_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All archived events as the 25-column silver table."""
    return _silver_events(tables.bronze_lines(spark, tables_dir))


def normalize_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-topic events in the 23 silver columns."""
    return normalize(tables.bronze_lines(spark, tables_dir), schemas.ORDERS)


def normalize_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment-topic events in the 23 silver columns."""
    return normalize(tables.bronze_lines(spark, tables_dir), schemas.PAYMENTS)


def normalize_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-topic events in the 23 silver columns."""
    return normalize(tables.bronze_lines(spark, tables_dir), schemas.USERS)


def topic_filter(spark: SparkSession, tables_dir: str, topic: str = schemas.USERS) -> DataFrame:
    """The silver rows of one topic (user-events unless given)."""
    return of_topic(silver_events(spark, tables_dir), topic)


def orders_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders gold table over the whole archive."""
    return gold.orders_daily_summary(silver_events(spark, tables_dir))


def payment_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments gold table over the whole archive."""
    return gold.payment_daily_summary(silver_events(spark, tables_dir))


def user_daily_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User activity gold table over the whole archive."""
    return gold.user_daily_activity_summary(silver_events(spark, tables_dir))


def orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: orders per day."""
    return dashboards.orders_per_day(orders_daily_summary(spark, tables_dir))


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: daily revenue with order amounts beside it (one pass over the archive)."""
    return dashboards.revenue_trend_from_silver(silver_events(spark, tables_dir))


def payment_success_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: daily success and failure rates of settled payments."""
    return dashboards.payment_success_ratio(payment_daily_summary(spark, tables_dir))


def user_activity_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: daily active users and summed event counts."""
    return dashboards.user_activity_metrics(user_daily_activity_summary(spark, tables_dir))


def bronze_scan(spark: SparkSession, tables_dir: str, topic: str = schemas.PAYMENTS) -> DataFrame:
    """One topic's archive as a typed table (payment-events unless given)."""
    return scan_topic(tables.bronze_lines(spark, tables_dir), topic)


def silver_with_new_fields(spark: SparkSession, tables_dir: str,
                           extra: tuple[str, ...] = ("coupon_code", "discount_amount", "app_version")
                           ) -> DataFrame:
    """Silver with fields of newer event versions carried beside the fixed columns.

    Each extra field takes the type declared for it in topic_schemas.
    """
    return _silver_events(tables.bronze_lines(spark, tables_dir), declared_fields(spark, tables_dir, extra))


def declared_fields(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> list[tuple]:
    """(name, type) of event fields, with the types that topic_schemas declares."""
    declared = tables.topic_schemas(spark, tables_dir).where(F.col("field_name").isin(*names))
    types = dict(declared.groupBy("field_name").agg(F.min_by("field_type", F.struct("topic", "schema_version"))).collect())
    return [(name, _spark_type(types[name])) for name in names]


def _spark_type(declared: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string("int" if declared == "integer" else declared)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily active users from user-topic events."""
    return audit.approx_daily_active_users(silver_events(spark, tables_dir))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines archived per topic, folder and file."""
    return audit.ingest_audit(tables.bronze_lines(spark, tables_dir))


def bronze_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines against silver rows per topic and folder date."""
    return audit.bronze_silver_reconciliation(tables.bronze_lines(spark, tables_dir))


def gold_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily totals against silver row counts per topic and date.

    The archive is parsed once: the few silver columns that the gold tables
    and the counts read are materialised with checkpoint() in the shared
    folder, and the four aggregations read that narrow copy.
    """
    session.shared_root(spark)
    needed = ["topic", "date", "user_id", "event_type", "device_type", "order_status",
              "order_amount", "payment_status", "payment_amount"]
    silver = silver_events(spark, tables_dir).select(*needed).checkpoint()
    return audit.gold_silver_reconciliation(
        silver, gold.orders_daily_summary(silver), gold.payment_daily_summary(silver),
        gold.user_daily_activity_summary(silver))


def late_arrival_refresh_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier dates that each day of archive writes changed, and what refreshing them reads."""
    return audit.late_arrival_refresh_plan(tables.bronze_lines(spark, tables_dir))


def order_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its latest status, amount and payment."""
    return orders.order_latest_state(tables.bronze_lines(spark, tables_dir))


def orders_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpaid completed orders and orphaned payments per date, over the lines of both archivers."""
    both = tables.bronze_lines(spark, tables_dir).unionByName(tables.outage_lines(spark, tables_dir))
    return orders.orders_payment_reconciliation(_silver_events(both))


def revenue_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful payments per date and currency of the orders they are for."""
    return orders.revenue_by_currency(tables.bronze_lines(spark, tables_dir))


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer, however their id was typed."""
    return customers.customer_profiles(silver_without_retries(spark, tables_dir))


def new_user_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many new users of each day viewed a product, ordered and paid."""
    return customers.new_user_funnel(silver_events(spark, tables_dir))


def archive_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of more than two hours in the archive that lost some messages."""
    return audit.archive_gaps(tables.outage_lines(spark, tables_dir))


def event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One type per topic that reads all its events, nested fields included."""
    return schema_ops.event_types(tables.bronze_lines(spark, tables_dir))


def trailing_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly active users per date, from summaries stored by date."""
    path = session.run_folder(spark, "daily-users")
    write_layer(active_users.daily_user_sketches(silver_events(spark, tables_dir)), path, ("date",))
    return active_users.trailing_active_users(read_layer(spark, path, active_users.SKETCH))


def order_lookup(spark: SparkSession, tables_dir: str,
                 order_ids: tuple[str, ...] = ("ORD-1000000007", "ORD-1000000011", "ORD-1")) -> DataFrame:
    """All that silver holds on a few orders, read from the row groups that may have them."""
    root = session.run_folder(spark, "order-lookup")
    lake.write_silver(_lines(spark, tables_dir), root, lookup_keys=("order_id",))
    return lake.find_rows(spark, root, "order_id", order_ids)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, split where no event came for more than 30 minutes."""
    return sessions.user_sessions(silver_events(spark, tables_dir))


def silver_without_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with each event once, however often its sender retried."""
    return _silver_events(without_retries(tables.bronze_lines(spark, tables_dir)))


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids archived more than once."""
    return audit.duplicate_events(tables.bronze_lines(spark, tables_dir))


def bronze_misfiled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived events filed under another hour than their own event time."""
    return routing.misfiled_lines(tables.bronze_lines(spark, tables_dir))


def event_time_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event_time text of every topic message."""
    return routing.extract_event_time(tables.topic_messages(spark, tables_dir))


def event_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict event instant and UTC date and hour of every topic message."""
    return routing.event_time_keys(tables.topic_messages(spark, tables_dir))


def partition_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive folder of every topic message."""
    return routing.partition_route(tables.topic_messages(spark, tables_dir))


def late_event_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that reach an earlier day's folder than the day they arrived."""
    return routing.late_event_routing(tables.topic_messages(spark, tables_dir))


def schema_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types seen per topic in the archive."""
    return schema_ops.schema_discovery(tables.bronze_lines(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, missing and retyped fields per topic and schema version."""
    declared = tables.topic_schemas(spark, tables_dir)
    return schema_ops.schema_drift(tables.bronze_lines(spark, tables_dir), declared)


def restamp_events(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Topic messages re-keyed and re-timed for replay (now: the current UTC time)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return replay.restamp(tables.topic_messages(spark, tables_dir), now)


# Jobs that write. Each run works in a fresh folder under the session's
# shared checkpoint folder and returns what reading its output back gives.

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.bronze_lines(spark, tables_dir)


def _database(root: str) -> str:
    return "lake_" + root.rsplit("-", 1)[-1]


def silver_write(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """Write silver by date and hour, register it, and read it back."""
    root = session.run_folder(spark, "silver")
    lake.write_silver(_lines(spark, tables_dir), root, mode)
    register_table(spark, f"{_database(root)}_silver_events", lake.layer_path(root, lake.SILVER),
                   schemas.SILVER, lake.SILVER_PARTITIONS)
    return lake.read_silver(spark, root)


def strict_silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built strictly; where bad event times forbid that, from the lines without them."""
    root = session.run_folder(spark, "strict-silver")
    lines = _lines(spark, tables_dir)
    try:
        lake.write_silver(lines, root, strict=True)
    except lake.BadEventTime:
        lake.write_silver(without_bad_times(lines), root, strict=True)
    return lake.read_silver(spark, root)


def gold_write(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """Write the three gold tables by date, register them, and count rows per table and date."""
    root = session.run_folder(spark, "gold")
    lake.write_silver(_lines(spark, tables_dir), root, mode)
    lake.write_gold(spark, root, mode)
    lake.register_lake(spark, root, _database(root))
    return lake.gold_rows(spark, root)


def lake_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver and gold from the whole archive; rows per written partition."""
    root = session.run_folder(spark, "lake")
    lake.build_lake(_lines(spark, tables_dir), root, "overwrite", database=_database(root))
    return lake.layer_rows(spark, root)


def layer_scan(spark: SparkSession, tables_dir: str,
               dates: tuple[str, str] | None = ("2026-03-10", "2026-03-12")) -> DataFrame:
    """Silver read back from its location for an inclusive date range."""
    root = session.run_folder(spark, "layer-scan")
    lake.write_silver(_lines(spark, tables_dir), root)
    return lake.read_silver(spark, root, dates)


def refresh_dates(spark: SparkSession, tables_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """Event dates touched by lines written after `since` (default: the midpoint of write times)."""
    lines = _lines(spark, tables_dir)
    if since is None:
        since = midpoint_written_at(lines)
    return lake.refresh_dates(lines, since)


def midpoint_written_at(lines: DataFrame) -> dt.datetime:
    """Midpoint between the earliest and latest write time of the archive, rounded down to a microsecond."""
    return write_time(lines, 1, 2)


def write_time(lines: DataFrame, part: int, parts: int) -> dt.datetime:
    """The time at part / parts of the span from the first write to the last, in whole microseconds."""
    low, high = lines.agg(F.min(F.unix_micros("written_at")), F.max(F.unix_micros("written_at"))).first()
    return EPOCH + dt.timedelta(microseconds=low + (high - low) * part // parts)


def partition_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and silver written as folders, registered, and listed per partition."""
    root = session.run_folder(spark, "partitions")
    lines = _lines(spark, tables_dir)
    write_bronze(lines.select("topic", "date", "hour", "value"), f"{root}/bronze")
    lake.write_silver(lines, root)
    db = _database(root)
    register_table(spark, f"{db}_bronze", f"{root}/bronze", schemas.BRONZE_FOLDER, BRONZE_PARTITIONS,
                   fmt="text")
    register_table(spark, f"{db}_silver_events", lake.layer_path(root, lake.SILVER), schemas.SILVER,
                   lake.SILVER_PARTITIONS)
    return partitions.list_partitions(spark.table(f"{db}_bronze"), spark.table(f"{db}_silver_events"))


def bad_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot become dated events, written to their own table and read back."""
    path = session.run_folder(spark, "quarantine")
    audit.quarantine_lines(_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def message_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message checked against its declared schema; invalid ones quarantined."""
    declared = tables.topic_schemas(spark, tables_dir)
    path = session.run_folder(spark, "invalid-messages")
    checked = schema_ops.validate_messages(tables.topic_messages(spark, tables_dir), declared)
    checked.write.partitionBy("valid").parquet(path)
    return (spark.read.schema(checked.schema).parquet(path)
            .select("topic", "msg_partition", "msg_offset", "valid", "problems"))


def bronze_reroute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy archive re-filed by each line's own event time into a new root."""
    root = session.run_folder(spark, "rerouted")
    write_bronze(routing.reroute(_lines(spark, tables_dir)), root)
    return read_bronze(spark, root).select("topic", "date", "hour", "value")


def bronze_compaction(spark: SparkSession, tables_dir: str, target_lines: int = 100_000) -> DataFrame:
    """The archive rewritten into at most target_lines per file, folder by folder."""
    root = session.run_folder(spark, "compacted")
    return compaction.compact(_lines(spark, tables_dir), root, target_lines)


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = session.run_folder(spark, job)
    return f"{root}/data", f"{root}/_checkpoint"


def _messages(spark: SparkSession, tables_dir: str):
    # As a pattern, the source may be one file or a folder of files.
    return read_topics(spark, f"{tables_dir.rstrip('/')}/{{topic_messages.parquet}}")


def bronze_ingest(spark: SparkSession, tables_dir: str, max_records: int | None = None) -> DataFrame:
    """Every topic message archived by the streaming ingest, read back from the root."""
    root, checkpoint = _stream_dirs(spark, "bronze")
    ingest_bronze(_messages(spark, tables_dir), root, checkpoint, max_records=max_records).awaitTermination()
    return read_bronze(spark, root).select("topic", "date", "hour", "value")


def size_bounded_files(spark: SparkSession, tables_dir: str, max_records: int = 5) -> DataFrame:
    """Lines, files and largest file per folder of an ingest capped at max_records lines a file."""
    root, checkpoint = _stream_dirs(spark, "bounded")
    ingest_bronze(_messages(spark, tables_dir), root, checkpoint, max_records=max_records).awaitTermination()
    return folder_files(read_bronze(spark, root))


def timed_flush(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest on a 20-second processing-time trigger, run until the backlog is written."""
    root, checkpoint = _stream_dirs(spark, "timed")
    query = ingest_bronze(_messages(spark, tables_dir), root, checkpoint, trigger=TIMED_FLUSH)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_bronze(spark, root).select("topic", "date", "hour", "value")


def count_or_time_flush(spark: SparkSession, tables_dir: str, count: int = 5, delay_seconds: float = 20) -> DataFrame:
    """The ingest writing a topic once `count` messages are pending or the first has waited; run until all is written."""
    root, checkpoint = _stream_dirs(spark, "gathered")
    stop_when_written(ingest_gathered(_messages(spark, tables_dir), root, checkpoint, count, delay_seconds))
    return read_bronze(spark, root).select("topic", "date", "hour", "value")


def continuous_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive, silver and gold kept current from the topics; rows and events per partition."""
    root = session.run_folder(spark, "continuous")
    keep_lake_current(_messages(spark, tables_dir), root, f"{root}/_checkpoint", database=_database(root)).awaitTermination()
    return partition_events(spark, root)


def stalled_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders neither completed nor cancelled within two hours, from the topic stream."""
    path, checkpoint = _stream_dirs(spark, "stalled")
    watch_orders(_messages(spark, tables_dir), path, checkpoint).awaitTermination()
    return _stalled_orders(spark, path)


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the three topics as read by the stream, values untouched."""
    root, checkpoint = _stream_dirs(spark, "topics")
    messages = _messages(spark, tables_dir).select("topic", "msg_partition", "msg_offset", "value")
    (messages.writeStream.format("parquet").option("checkpointLocation", checkpoint)
     .trigger(**CATCH_UP).start(root).awaitTermination())
    return spark.read.parquet(root).select("topic", "msg_partition", "msg_offset", "value")


def silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver appended straight from the topic stream, read back."""
    path, checkpoint = _stream_dirs(spark, "silver-stream")
    stream_silver(_messages(spark, tables_dir), path, checkpoint).awaitTermination()
    return spark.read.schema(schemas.SILVER).parquet(path).select(*schemas.SILVER_COLUMNS)


def _gold_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    path, checkpoint = _stream_dirs(spark, table)
    session.shared_root(spark)
    stream_gold(_messages(spark, tables_dir), table, path, checkpoint).awaitTermination()
    return read_layer(spark, path, schemas.GOLD_TABLES[table])


def orders_daily_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders gold table kept current from the topic stream."""
    return _gold_stream(spark, tables_dir, "orders_daily_summary")


def payment_daily_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments gold table kept current from the topic stream."""
    return _gold_stream(spark, tables_dir, "payment_daily_summary")


def user_daily_activity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User activity gold table kept current from the topic stream."""
    return _gold_stream(spark, tables_dir, "user_daily_activity_summary")


def ingest_stream_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-folder totals of the streaming ingest, read after it caught up."""
    root = session.run_folder(spark, "ingest-audit")
    messages = _messages(spark, tables_dir)
    ingest = ingest_bronze(messages, f"{root}/bronze", f"{root}/_checkpoint/bronze")
    totals = ingest_audit_stream(messages, f"{root}/audit", f"{root}/_checkpoint/audit")
    ingest.awaitTermination()
    totals.awaitTermination()
    return read_ingest_audit(spark, f"{root}/audit")


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows published as unkeyed JSON messages (to a message folder here)."""
    sink = session.run_folder(spark, "published")
    publish(replay.encode_silver(silver_events(spark, tables_dir)), sink)
    return spark.read.parquet(sink).select("topic", "value")


def topic_replay(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Archived messages replayed with fresh ids and the current time, published."""
    now = now or dt.datetime.now(dt.timezone.utc)
    sink = session.run_folder(spark, "replayed")
    publish(replay.replay_messages(tables.topic_messages(spark, tables_dir), now), sink)
    return spark.read.parquet(sink).select("topic", "value")
