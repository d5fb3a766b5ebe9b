"""Visits: each user's events grouped by the pauses between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions import iso_instant
from eventlake.session import shared_root


def user_sessions(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's sessions over all topics: start, end, events and distinct orders.

    A session goes on while each event follows the one before by at most the
    gap. Events without a user or a valid time are left out.

    Events of one user in one slot of the clock as long as the gap always share
    a session. So events are first summed up per user and slot, with map-side
    aggregation, and only slots are put in order: even a user who sent a third
    of all events brings no more rows to a task than the archive has slots. Both
    sides of the join grow with the users, so they are merged: neither is sent whole
    to every executor.
    """
    gap = gap_minutes * 60_000_000
    instant = F.unix_micros(iso_instant(F.col("event_time")))
    order_id = F.when(F.col("topic") == schemas.ORDERS, F.col("order_id"))
    shared_root(silver.sparkSession)
    summed = (silver.select("user_id", instant.alias("at"), order_id.alias("order_id"))
              .where("user_id IS NOT NULL AND at IS NOT NULL")
              .groupBy("user_id", (F.col("at") - F.pmod("at", F.lit(gap))).alias("slot"), "order_id")
              .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
              .checkpoint())

    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(by_time)
    slots = summed.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    opened = slots.withColumn("opens", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first")))
    placed = opened.select("user_id", "slot", F.max("opens").over(by_time).alias("start"))
    return (summed.join(placed.hint("merge"), ["user_id", "slot"]).groupBy("user_id", "start")
            .agg(F.max("last").alias("last"), F.sum("n").alias("events"),
                 F.count_distinct("order_id").alias("orders"))
            .select("user_id", F.timestamp_micros("start").alias("session_start"),
                    F.timestamp_micros("last").alias("session_end"), "events", "orders"))
