"""Streaming ingest: topic messages to the bronze archive, silver and gold.

Every query here is a Structured Streaming query with a checkpoint, so a
restart resumes from the saved offsets with no loss and no duplicates: the
file sink commits each batch to its log, and readers of the root see only
committed files. There is no watermark anywhere: an event days late still
lands in its own date's folder and updates its own date's gold row.

`trigger` is either {"availableNow": True} (catch up on everything present,
then stop: backfills and tests) or {"processingTime": "20 seconds"} (the
timed flush of pending messages; an empty interval writes nothing).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake import schemas
from eventlake.operators import gold
from eventlake.operators.routing import one_line, route
from eventlake.operators.silver import silver_events
from eventlake.sinks.bronze import BRONZE_PARTITIONS
from eventlake.sinks.layers import write_layer
from eventlake.sources.layers import in_dates, read_layer

CATCH_UP = {"availableNow": True}
TIMED_FLUSH = {"processingTime": "20 seconds"}


INGEST_METRICS = "archived"

# A cheap guess at a message's folder hour, read from the raw text: the first
# 13 characters (yyyy-MM-ddTHH) of a quoted top-level-looking event_time.
_HOUR_HINT = r'"event_time"\s*:\s*"(\d{4}-\d{2}-\d{2}T\d{2})'


def by_folder(messages: DataFrame, partitions: int | None = None, by_topic: bool = True) -> DataFrame:
    """Range-partition a micro-batch's raw messages by their likely folder.

    The range key is the topic, the event hour read cheaply from the raw
    text, and a hash of the message; range bounds come from a sample of the
    batch. A small folder falls inside one range and gets one file, while a
    hot folder (in a live stream, the current hour holds most of a batch)
    spans many ranges and is written by as many tasks. The key is only a
    placement hint (the folder itself comes from the strict route after the
    exchange), so the sampling pass reads text but parses no JSON. Adaptive
    execution does not run inside streaming batches, hence the sampling.
    Without `by_topic`, folders are those of an hour, whatever the topic.
    """
    hint = F.regexp_extract(F.col("value"), _HOUR_HINT, 1)
    keys = [*([F.col("topic")] if by_topic else []), hint, F.xxhash64("value")]
    if partitions:
        return messages.repartitionByRange(int(partitions), *keys)
    return messages.repartitionByRange(*keys)


def archive_rows(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Archive rows grouped by folder, with per-batch metrics attached.

    Each batch reports, under the name "archived" in the query's progress,
    how many lines it wrote and how many of them are JSON objects. Routing
    and the metrics sit above the exchange, so each message is parsed once
    and counted once.
    """
    placed = by_folder(messages.where(F.col("value").isNotNull()), partitions)
    routed = route(placed)
    rows = routed.select(one_line(F.col("value")).alias("value"), *BRONZE_PARTITIONS, "_is_object")
    watched = rows.observe(INGEST_METRICS, F.count(F.lit(1)).alias("lines"),
                           F.count_if(F.col("_is_object")).alias("json_objects"))
    return watched.select("value", *BRONZE_PARTITIONS)


def ingest_bronze(messages: DataFrame, root: str, checkpoint: str, trigger: dict = CATCH_UP,
                  max_records: int | None = None, name: str | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Archive every message as one line under the folder of its own event time.

    Each message is routed on its own; the line is its text with CR and LF
    replaced by spaces. With `max_records`, no file holds more lines.
    """
    rows = archive_rows(messages, partitions)
    writer = (rows.writeStream.format("text")
              .partitionBy(*BRONZE_PARTITIONS)
              .option("checkpointLocation", checkpoint)
              .trigger(**trigger))
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    if name:
        writer = writer.queryName(name)
    return writer.start(root)


def stream_silver(messages: DataFrame, path: str, checkpoint: str,
                  trigger: dict = CATCH_UP) -> StreamingQuery:
    """Append silver rows straight from messages, partitioned by date and hour.

    Each message counts as one line; one row per JSON-object message.
    """
    placed = by_folder(messages.where(F.col("value").isNotNull()), by_topic=False)
    lines = placed.select("topic", one_line(F.col("value")).alias("value"))
    return (silver_events(lines).writeStream.format("parquet")
            .partitionBy("date", "hour")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start(path))


def ingest_audit_stream(messages: DataFrame, path: str, checkpoint: str,
                        trigger: dict = CATCH_UP) -> StreamingQuery:
    """Running totals of archived lines per topic and folder, JSON objects among them.

    Totals live in checkpointed state and survive restarts. Each batch writes
    them as one new file, so `read_ingest_audit` finds them whole at any time.
    """
    totals = route(messages.where(F.col("value").isNotNull())).groupBy(*BRONZE_PARTITIONS).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_is_object")).alias("json_objects"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return (totals.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start())


def read_ingest_audit(spark: SparkSession, path: str) -> DataFrame:
    """The newest totals that `ingest_audit_stream` wrote."""
    batches = spark.read.parquet(path)
    newest = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == newest).select(*BRONZE_PARTITIONS, "lines", "json_objects")


def _gold_updates(silver: DataFrame, table: str) -> DataFrame:
    """Streaming aggregate whose rows are complete values for their keys."""
    if table == "user_daily_activity_summary":
        # The device types of one user and day are a handful of names.
        devices = F.size(F.collect_set("device_type")).cast("bigint")
        return gold.user_daily_activity_summary(silver, devices)
    return gold.GOLD_BUILDERS[table](silver)


GOLD_KEYS = {
    "orders_daily_summary": ("date",),
    "payment_daily_summary": ("date",),
    "user_daily_activity_summary": ("user_id", "date"),
}


def merge_by_date(updates: DataFrame, table: str, path: str) -> None:
    """Merge rows that are complete values for their keys into a gold table.

    Only the date partitions the updates touch are read and rewritten:
    their existing rows for other keys are kept, rows for updated keys are
    replaced. Re-running a batch writes the same values again.
    """
    schema = schemas.GOLD_TABLES[table]
    # Computed once: each further use would update the stream's state again.
    merged = updates.select(*schema.fieldNames()).checkpoint()
    if GOLD_KEYS[table] != ("date",):
        dates = [row.date for row in merged.select("date").distinct().collect()]
        existing = read_layer(updates.sparkSession, path, schema).where(in_dates(dates))
        same_key = reduce(and_, (existing[key].eqNullSafe(merged[key]) for key in GOLD_KEYS[table]))
        kept = existing.join(merged, same_key, "left_anti")
        # Cut the lineage to the files about to be replaced before overwriting them.
        merged = kept.unionByName(merged).checkpoint()
    write_layer(merged, path, ("date",), "refresh")


def stream_gold(messages: DataFrame, table: str, path: str, checkpoint: str,
                trigger: dict = CATCH_UP) -> StreamingQuery:
    """Keep one daily gold table current from the topic stream.

    Aggregates are held in checkpointed state (no watermark, so late events
    update their own date); each batch's changed rows are merged into the
    table's date partitions.
    """
    lines = messages.select("topic", one_line(F.col("value")).alias("value"))
    updates = _gold_updates(silver_events(lines), table)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_by_date(batch, table, path)

    return (updates.writeStream.outputMode("update")
            .foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start())


def backfill_bronze(messages: DataFrame, root: str, checkpoint: str) -> None:
    """Catch the archive up on every message not archived yet, then stop.

    A one-off run of the ingest with an available-now trigger: the
    checkpoint records which offsets are archived, so a second run with no
    new messages appends nothing, and a run that fails part way is simply
    started again.
    """
    ingest_bronze(messages, root, checkpoint, trigger=CATCH_UP).awaitTermination()
