"""What became of every authorized payment, for finance to settle or refund it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import config as C
from orderflow.operators import matching

COLUMNS = ["event_id", "event_ts", "order_id", "payment_id", "gateway", "amount", "currency", "settlement"]


def settlements(valid_checkouts: DataFrame, valid_payments: DataFrame, rejected_checkouts: DataFrame) -> DataFrame:
    """One row per different authorized payment, with the first settlement that applies.

    FULFILLED: it made a ready pair and has the payment id of the order's first
    ready payment, by event time and then payment id. EXTRA_CHARGE: another ready
    payment. IN_REVIEW: it is only in pairs that fail a rule. OUTSIDE_WINDOW,
    CHECKOUT_REJECTED: its order has valid or only rejected checkouts, none in a
    pair with it. NO_CHECKOUT: the rest. Repeated input rows change nothing.
    """
    authorized = valid_payments.where(F.col("payment_status") == C.AUTHORIZED_STATUS).distinct()
    flagged = matching.payments_with_matches(valid_checkouts, authorized)
    # The first ready payment of an order is a combinable minimum, also for an order with very many.
    first = flagged.where("ready").groupBy("order_id").agg(F.min(F.struct("event_ts", "payment_id")).alias("first"))
    known = flagged.join(first.select("order_id", F.col("first.payment_id").alias("settled_id")), "order_id", "left")
    known = matching.with_order_presence(known, valid_checkouts, "has_valid")
    known = matching.with_order_presence(known, rejected_checkouts, "has_rejected")
    settlement = (
        F.when(F.col("ready") & (F.col("payment_id") == F.col("settled_id")), "FULFILLED")
        .when(F.col("ready"), "EXTRA_CHARGE")
        .when(F.col("matched"), "IN_REVIEW")
        .when(F.col("has_valid"), "OUTSIDE_WINDOW")
        .when(F.col("has_rejected"), "CHECKOUT_REJECTED")
        .otherwise("NO_CHECKOUT")
    )
    return known.withColumn("settlement", settlement).select(*COLUMNS)
