"""The shop's validation, banding and decision rules as column expressions.

Each rule is an ordered chain in which the first true branch wins. They are
plain Catalyst expressions, so they fuse into whole-stage generated code
and serve batch and streaming plans alike.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow import config as C
from orderflow.functions.money import round_half_up

# Checkout rejection reasons, in the order the rules are tested.
CHECKOUT_REJECTION_REASONS = [
    "MISSING_ORDER_ID",
    "MISSING_CUSTOMER_ID",
    "INVALID_QUANTITY",
    "INVALID_UNIT_PRICE",
    "INVALID_DISCOUNT",
    "DISCOUNT_EXCEEDS_SUBTOTAL",
    "MISSING_CURRENCY",
]


def subtotal() -> Column:
    """quantity * unit_price in double arithmetic."""
    return F.col("quantity") * F.col("unit_price")


def net_amount() -> Column:
    """Unrounded payable amount: subtotal less the whole-order discount."""
    return subtotal() - F.col("discount_amount")


def usable_event_time(ts: str = "event_ts") -> Column:
    """True when the business time is present and not before the epoch."""
    return F.col(ts).isNotNull() & (F.col(ts) >= 0)


def checkout_rejection_reason() -> Column:
    """First failing checkout rule, or null when the checkout is valid."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount_amount")
    reasons = CHECKOUT_REJECTION_REASONS
    return (
        F.when(F.col("order_id").isNull(), reasons[0])
        .when(F.col("customer_id").isNull(), reasons[1])
        .when(q.isNull() | (q <= 0), reasons[2])
        .when(p.isNull() | (p <= 0), reasons[3])
        .when(d.isNull() | (d < 0), reasons[4])
        .when(d >= subtotal(), reasons[5])
        .when(F.col("currency").isNull(), reasons[6])
    )


def checkout_is_valid() -> Column:
    """Never-null validity of a checkout with a usable event time."""
    return checkout_rejection_reason().isNull()


def payment_is_valid() -> Column:
    """The six payment rules; a null amount or score fails."""
    return (
        usable_event_time()
        & F.col("order_id").isNotNull()
        & F.col("payment_id").isNotNull()
        & F.col("currency").isNotNull()
        & F.col("payment_status").isNotNull()
        & F.coalesce(F.col("amount") > 0, F.lit(False))
        & F.coalesce(F.col("fraud_score").between(0.0, 1.0), F.lit(False))
    )


def expected_amount() -> Column:
    """Net payable amount rounded to paise, half away from zero."""
    return round_half_up(net_amount(), 2)


def order_value_band(net: Column = None) -> Column:
    """HIGH, MEDIUM or STANDARD on the unrounded net amount."""
    net = net_amount() if net is None else net
    return (
        F.when(net >= C.HIGH_VALUE_FROM, "HIGH")
        .when(net >= C.MEDIUM_VALUE_FROM, "MEDIUM")
        .otherwise("STANDARD")
    )


def decision(
    status="payment_status",
    order_currency="order_currency",
    payment_currency="payment_currency",
    expected="expected_amount",
    paid="paid_amount",
    score="fraud_score",
    tolerance: float = C.AMOUNT_TOLERANCE,
    high_fraud: float = C.HIGH_FRAUD_SCORE,
) -> Column:
    """First failing payment rule of a checkout/payment pair, or ready."""
    return (
        F.when(F.col(status) != C.AUTHORIZED_STATUS, C.DECISION_NOT_AUTHORIZED)
        .when(F.col(order_currency) != F.col(payment_currency), C.DECISION_CURRENCY_MISMATCH)
        .when(F.abs(F.col(expected) - F.col(paid)) > tolerance, C.DECISION_AMOUNT_MISMATCH)
        .when(F.col(score) >= high_fraud, C.DECISION_HIGH_FRAUD)
        .otherwise(C.DECISION_READY)
    )


def review_action(decision_col="decision") -> Column:
    """Next manual-review action for a failing decision."""
    d = F.col(decision_col)
    expr = F.when(F.lit(False), F.lit(None))
    for dec, action in C.REVIEW_ACTIONS.items():
        expr = expr.when(d == dec, action)
    return expr.otherwise(C.DEFAULT_REVIEW_ACTION)
