"""Customers over all their events: profiles, and how far new ones get."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions import iso_instant, utc_date
from eventlake.session import written

_SMALL, _CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def canonical(text: Column) -> Column:
    """Text without spaces at either end and with ASCII letters in upper case; NULL if that leaves nothing."""
    return F.nullif(F.translate(F.trim(text), _SMALL, _CAPITAL), F.lit(""))


def customer_profiles(silver: DataFrame) -> DataFrame:
    """One row per customer, however the user id was typed.

    The country is that of the latest event which has one; events without a valid
    time rank lowest, and ties go to the greatest text. Give silver without
    retries, so that payments count once.
    """
    paid = (F.col("topic") == schemas.PAYMENTS) & (F.col("payment_status") == "SUCCESS")
    named = silver.withColumns({"user_id": canonical(F.col("user_id")), "seen": iso_instant(F.col("event_time"))})
    return (named.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"),
        F.count_distinct(F.when(F.col("topic") == schemas.ORDERS, F.col("order_id"))).alias("orders"),
        F.coalesce(F.sum(F.when(paid, F.col("payment_amount"))), F.lit(0)).cast(schemas.SUM_AMOUNT).alias("paid_amount"),
        F.max(F.when(F.col("location_country").isNotNull(), F.struct("seen", "location_country")))["location_country"]
        .alias("country")))


def new_user_funnel(silver: DataFrame) -> DataFrame:
    """Per registration date: users who registered, then viewed a product, ordered, and paid for that order.

    Each step counts users who took the ones before it, at or after that time. A
    payment counts whenever it was made and whoever made it.
    """
    events = written(
        silver.where(F.col("user_id").isNotNull() | F.col("order_id").isNotNull()).select(
            "topic", "user_id", "order_id", "event_type", "activity_type", "order_status", "payment_status",
            iso_instant(F.col("event_time")).alias("at")), "funnel-events")
    by_user = F.col("topic") == schemas.USERS
    starts = (events.where(by_user & (F.col("event_type") == "USER_REGISTERED") & F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.min("at").alias("started")).where(F.col("started").isNotNull()))
    views = (events.where(by_user & (F.col("activity_type") == "VIEW_PRODUCT")).join(starts, "user_id")
             .where(F.col("at") >= F.col("started")).groupBy("user_id").agg(F.min("at").alias("viewed")))
    paid = (events.where((F.col("topic") == schemas.PAYMENTS) & (F.col("payment_status") == "SUCCESS"))
            .select("order_id").distinct().withColumn("paid", F.lit(True)))
    orders = (events.where((F.col("topic") == schemas.ORDERS) & (F.col("order_status") == "CREATED"))
              .select("user_id", "order_id", "at").join(views, "user_id").where(F.col("at") >= F.col("viewed"))
              .join(paid, "order_id", "left").groupBy("user_id")
              .agg(F.lit(True).alias("ordered"), F.bool_or(F.coalesce("paid", F.lit(False))).alias("paid")))
    return (starts.join(views, "user_id", "left").join(orders, "user_id", "left")
            .groupBy(utc_date(F.col("started")).alias("date"))
            .agg(F.count("*").alias("registered"), F.count("viewed").alias("viewed"),
                 F.count("ordered").alias("ordered"), F.count_if(F.coalesce("paid", F.lit(False))).alias("paid")))
