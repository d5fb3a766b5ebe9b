"""Orders and their payments: the latest state of each, and the gaps between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions import iso_instant
from eventlake.operators.customers import canonical
from eventlake.operators.silver import silver_events
from eventlake.session import shared_root


def order_latest_state(lines: DataFrame) -> DataFrame:
    """One row per order with its latest status and amount, and its latest payment.

    The latest event is the one of the greatest event time; an event without a
    valid time comes before all others, and ties go to the greatest event_id,
    then the greatest line text. Its values are taken as they are, NULL
    included. Payments of orders that no order event names give no row.

    Both topics meet in one aggregation, which keeps one candidate per order
    and task before the shuffle.
    """
    events = silver_events(lines, keep=("value",)).where(F.col("order_id").isNotNull())
    timed = events.withColumn("changed_at", iso_instant(F.col("event_time")))

    def latest(topic: str, *columns: str) -> Column:
        return F.max(F.when(F.col("topic") == topic, F.struct("changed_at", "event_id", "value", *columns)))

    folded = timed.groupBy("order_id").agg(
        latest(schemas.ORDERS, "user_id", "order_status", "order_amount", "currency").alias("o"),
        latest(schemas.PAYMENTS, "payment_id", "payment_status", "payment_amount").alias("p"))
    return folded.where(F.col("o").isNotNull()).select(
        "order_id", "o.user_id", "o.order_status", "o.order_amount", "o.currency",
        F.col("o.changed_at").alias("order_changed_at"),
        "p.payment_id", "p.payment_status", "p.payment_amount",
        F.col("p.changed_at").alias("payment_changed_at"))


def orders_payment_reconciliation(silver: DataFrame) -> DataFrame:
    """Per date: completed orders without a successful payment, and payments without an order.

    An order or payment counts once, on the earliest date of its completions
    or successes; one without an id of its own counts by itself. A payment
    is an orphan if none of its successes names an order that any order event
    carries. Dates without either don't appear; the NULL date can.

    The archive is parsed once, into one narrow row per order, payment and date.
    """
    order = F.col("topic") == schemas.ORDERS
    completed = order & (F.col("order_status") == "COMPLETED")
    paid = (F.col("topic") == schemas.PAYMENTS) & (F.col("payment_status") == "SUCCESS")
    shared_root(silver.sparkSession)
    facts = (silver.where(order | paid)
             .groupBy("topic", "order_id", "payment_id", "date")
             .agg(F.count_if(F.coalesce(completed, F.lit(False))).alias("completions"),
                  F.count_if(F.coalesce(paid, F.lit(False))).alias("successes"))
             .checkpoint())

    has_order = F.col("order_id").isNotNull()
    by_order = facts.where(has_order).groupBy("order_id").agg(
        F.min(F.when(F.col("completions") > 0, F.col("date"))).alias("date"),
        F.sum("completions").alias("completions"), F.sum("successes").alias("successes"))
    unpaid = (by_order.where("completions > 0 AND successes = 0").select("date", F.lit(1).alias("n"))
              .unionByName(facts.where(~has_order & (F.col("completions") > 0))
                           .select("date", F.col("completions").alias("n"))))

    known = facts.where(has_order & order).select("order_id").distinct().withColumn("known", F.lit(True))
    successes = (facts.where("successes > 0").join(known, "order_id", "left")
                 .withColumn("known", F.coalesce("known", F.lit(False))))
    has_payment = F.col("payment_id").isNotNull()
    orphans = (successes.where(has_payment).groupBy("payment_id")
               .agg(F.min("date").alias("date"), F.bool_or("known").alias("known"))
               .where("NOT known").select("date", F.lit(1).alias("n"))
               .unionByName(successes.where(~has_payment & ~F.col("known"))
                            .select("date", F.col("successes").alias("n"))))

    zero = F.lit(0)
    return (unpaid.select("date", F.col("n").alias("unpaid"), zero.alias("orphan"))
            .unionByName(orphans.select("date", zero.alias("unpaid"), F.col("n").alias("orphan")))
            .groupBy("date").agg(F.sum("unpaid").cast("bigint").alias("unpaid_orders"),
                                 F.sum("orphan").cast("bigint").alias("orphan_payments")))


def revenue_by_currency(lines: DataFrame) -> DataFrame:
    """Successful payments per date and currency, which is that of the order paid for.

    The currency is the order's latest, whatever its case and outer spaces. It is
    NULL for a payment whose order is unknown, unnamed or without a currency.
    Payments are summed per date and order before they meet the orders.
    """
    paid = (silver_events(lines).where((F.col("topic") == schemas.PAYMENTS) & (F.col("payment_status") == "SUCCESS"))
            .groupBy("date", "order_id").agg(F.count("*").alias("payments"), F.sum("payment_amount").alias("revenue")))
    currency = order_latest_state(lines).select("order_id", canonical(F.col("currency")).alias("currency"))
    return (paid.join(currency, "order_id", "left").groupBy("date", "currency")
            .agg(F.sum("payments").alias("payments"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(schemas.SUM_AMOUNT).alias("revenue")))
