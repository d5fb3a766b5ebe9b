"""Keeping the whole lake current from the topics.

Every batch of messages is archived under the dates of its own events, and these
dates go into a change log beside the archive. A refresh reads the log, not the
archive, to learn which dates changed since the last one, and recomputes only those.

Archive lines and log entries of a batch are filed under its number. A batch that
is processed again after a failure replaces its own files and adds nothing.

    <root>/bronze/topic=…/date=…/hour=…/batch=…/
    <root>/changes/batch=…/
    <root>/refreshed/batch=…/
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake import schemas
from eventlake.operators.routing import bronze_rows
from eventlake.plans import lake
from eventlake.sinks.bronze import BRONZE_PARTITIONS
from eventlake.sources.bronze import read_bronze
from eventlake.sources.layers import read_layer
from eventlake.streaming.ingest import CATCH_UP

_BATCH = "date string, batch long"


def archive_batch(messages: DataFrame, batch_id: int, root: str) -> None:
    """Archive one batch of messages and log the dates of its lines."""
    lines = bronze_rows(messages).withColumn("batch", F.lit(batch_id)).hint("rebalance", *BRONZE_PARTITIONS)
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*BRONZE_PARTITIONS, "batch").text(f"{root}/bronze"))
    # Folder labels, which are read without opening a file's text.
    archived = messages.sparkSession.read.schema(f"value string, topic string, hour string, {_BATCH}").text(f"{root}/bronze")
    dates = archived.where(F.col("batch") == batch_id).select("date").distinct()
    dates.coalesce(1).write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")


def refresh_changed(spark: SparkSession, root: str, database: str | None = None) -> list[dt.date | None]:
    """Bring silver and gold up to date for the dates logged since the last refresh; return these dates."""
    changes = read_layer(spark, f"{root}/changes", _schema(spark))
    done = read_layer(spark, f"{root}/refreshed", _schema(spark)).agg(F.max("batch")).first()[0]
    new = changes.where(F.col("batch") > F.lit(-1 if done is None else done))
    newest = new.agg(F.max("batch")).first()[0]
    if newest is None:
        return []
    dates = [None if row["date"] == lake.UNKNOWN else dt.date.fromisoformat(row["date"])
             for row in new.select("date").distinct().collect()]
    lake.refresh(read_bronze(spark, f"{root}/bronze"), root, dates, database, filed_by_event_time=True)
    # Last, so that a refresh that fails is done again.
    new.select("date").distinct().coalesce(1).write.mode("overwrite").parquet(f"{root}/refreshed/batch={newest}")
    return dates


def _schema(spark: SparkSession):
    return spark.createDataFrame([], _BATCH).schema


def keep_lake_current(messages: DataFrame, root: str, checkpoint: str, trigger: dict = CATCH_UP,
                      refresh_every: int = 1, database: str | None = None) -> StreamingQuery:
    """Archive the topics batch by batch and refresh the lake after every so many batches.

    A refresh costs what the changed dates hold, not what a batch brings. For a busy
    topic, refresh after many short batches; `refresh_changed` at the end takes the rest.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        archive_batch(batch, batch_id, root)
        if (batch_id + 1) % refresh_every == 0:
            refresh_changed(batch.sparkSession, root, database)

    return (messages.select("topic", "value").writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def partition_events(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every partition of the lake, and the silver rows that they stand for, as `events`."""
    out = lake.read_silver(spark, root).groupBy("date", "hour").agg(F.count("*").alias("rows")).select(
        F.lit(lake.SILVER).alias("layer"), "date", "hour", "rows", F.col("rows").alias("events"))
    for name, total in (("orders_daily_summary", "total_orders"), ("payment_daily_summary", "total_payments"),
                        ("user_daily_activity_summary", "total_events")):
        table = read_layer(spark, lake.layer_path(root, name), schemas.GOLD_TABLES[name])
        out = out.unionByName(table.groupBy("date").agg(F.count("*").alias("rows"), F.sum(total).alias("events")).select(
            F.lit(name).alias("layer"), "date", F.lit(None).cast("int").alias("hour"), "rows", "events"))
    return out
