"""Dashboard tables read from the gold summaries.

Gold holds one row per date (or per user and date), so these are small
reshapes. Where two tables meet on date, they are unioned and grouped rather
than joined, which treats the NULL date as one date with no special join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake import schemas


def orders_per_day(orders_gold: DataFrame) -> DataFrame:
    """Orders per day: total, completed and cancelled order events, by date."""
    return (orders_gold
            .select("date", "total_orders", "completed_orders", "cancelled_orders")
            .orderBy(F.col("date").asc_nulls_last()))


def revenue_trend(orders_gold: DataFrame, payments_gold: DataFrame) -> DataFrame:
    """Daily revenue from successful payments, with summed order amounts beside it.

    One row per date present in either table; a missing side or a NULL value
    counts as 0.00.
    """
    zero = F.lit(0).cast(schemas.SUM_AMOUNT)
    payments = payments_gold.select(
        "date", F.col("total_success_amount").alias("revenue"), zero.alias("order_amount"))
    orders = orders_gold.select(
        "date", zero.alias("revenue"), F.col("total_order_amount").alias("order_amount"))
    both = payments.unionByName(orders)
    return (both.groupBy("date")
            .agg(F.coalesce(F.sum("revenue"), zero).cast(schemas.SUM_AMOUNT).alias("revenue"),
                 F.coalesce(F.sum("order_amount"), zero).cast(schemas.SUM_AMOUNT).alias("order_amount"))
            .orderBy(F.col("date").asc_nulls_last()))


def revenue_trend_from_silver(silver: DataFrame) -> DataFrame:
    """revenue_trend computed straight from silver in one pass.

    The same result as building both gold tables and combining them, but
    the archive is scanned and parsed once: one aggregation by date over
    order and payment events gives both sums.
    """
    zero = F.lit(0).cast(schemas.SUM_AMOUNT)
    topic = F.col("topic")
    success = (topic == schemas.PAYMENTS) & F.coalesce(F.col("payment_status") == "SUCCESS", F.lit(False))
    rows = silver.where(topic.isin(schemas.ORDERS, schemas.PAYMENTS))
    return (rows.groupBy("date")
            .agg(F.coalesce(F.sum(F.when(success, F.col("payment_amount"))), zero)
                 .cast(schemas.SUM_AMOUNT).alias("revenue"),
                 F.coalesce(F.sum(F.when(topic == schemas.ORDERS, F.col("order_amount"))), zero)
                 .cast(schemas.SUM_AMOUNT).alias("order_amount"))
            .orderBy(F.col("date").asc_nulls_last()))


def payment_success_ratio(payments_gold: DataFrame) -> DataFrame:
    """Daily success and failure rates over settled (successful + failed) payments.

    A ratio whose divisor is 0 is NULL.
    """
    s = F.col("successful_payments").cast("double")
    f = F.col("failed_payments").cast("double")
    return payments_gold.select(
        "date",
        F.try_divide(s, s + f).alias("success_rate"),
        F.try_divide(f, s + f).alias("failure_rate"),
        F.try_divide(s, f).alias("success_to_failure"),
    )


def user_activity_metrics(users_gold: DataFrame) -> DataFrame:
    """Daily active users (non-NULL user ids) and summed event counts.

    device_count is not summed: the same device type can belong to many users.
    """
    return users_gold.groupBy("date").agg(
        F.count("user_id").alias("active_users"),
        F.sum("total_events").cast("bigint").alias("total_events"),
        F.sum("registrations").cast("bigint").alias("registrations"),
        F.sum("logins").cast("bigint").alias("logins"),
        F.sum("activities").cast("bigint").alias("activities"),
    )
