"""Validation and standardisation of checkout and payment events.

Validation is a narrow filter-and-project: it keeps no state, shuffles
nothing, and the same functions serve batch tables and streams. Rows
without a usable event time are neither valid nor rejected; they belong
to the quarantine of the stream that carries them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import rules
from orderflow.schemas import (
    CHECKOUT_COLUMNS,
    PAYMENT_COLUMNS,
    REJECTED_CHECKOUT_COLUMNS,
    VALID_CHECKOUT_COLUMNS,
)

# Codes standardised to upper case (without trimming) on each side.
CHECKOUT_UPPERCASED = ("customer_tier", "category", "currency", "sales_channel")
PAYMENT_UPPERCASED = ("payment_method", "payment_status", "currency", "gateway")


def valid_checkouts(events: DataFrame, carry=()) -> DataFrame:
    """Checkouts passing the seven rules, standardised and priced.

    Adds expected_amount (net rounded to paise) and order_value_band (on the
    unrounded net). Repeated records stay repeated. carry: extra columns of
    events to keep after the output columns.
    """
    kept = events.where(rules.usable_event_time() & rules.checkout_is_valid())
    cols = []
    for name in VALID_CHECKOUT_COLUMNS:
        if name in CHECKOUT_UPPERCASED:
            cols.append(F.upper(F.col(name)).alias(name))
        elif name == "expected_amount":
            cols.append(rules.expected_amount().alias(name))
        elif name == "order_value_band":
            cols.append(rules.order_value_band().alias(name))
        else:
            cols.append(F.col(name))
    return kept.select(*cols, *carry)


def rejected_checkouts(events: DataFrame) -> DataFrame:
    """Dead letters: failing checkouts as received, with the first reason."""
    reason = rules.checkout_rejection_reason()
    return (
        events.where(rules.usable_event_time() & reason.isNotNull())
        .select(*CHECKOUT_COLUMNS, reason.alias("rejection_reason"))
        .select(*REJECTED_CHECKOUT_COLUMNS)
    )


def unusable_checkouts(events: DataFrame) -> DataFrame:
    """Checkout rows whose event time is missing or negative."""
    return events.where(~F.coalesce(rules.usable_event_time(), F.lit(False)))


def valid_payments(events: DataFrame, carry=()) -> DataFrame:
    """Payments passing the six rules with their codes upper-cased.

    Failing payments are dropped without a trace. carry: extra columns of
    events to keep after the output columns.
    """
    return events.where(rules.payment_is_valid()).select(*[
        F.upper(F.col(c)).alias(c) if c in PAYMENT_UPPERCASED else F.col(c)
        for c in PAYMENT_COLUMNS
    ], *carry)
