"""Event-time interval join of checkouts and payments, and pair decisions.

The join pairs every valid checkout with every valid payment of the same
order whose event time lies within +-within_ms, inclusive, in either order.
Nothing is deduplicated: m checkouts and n payments of an order in range
give m*n pairs.

Scale: a plain equi-join on order_id sends all rows of a key to one task,
and a hot key (for example the empty order id) would then be compared
row against row. The join therefore also matches on a coarse time bucket:
each payment carries the one bucket holding its event time, and each
checkout is replicated into the (at most two, for buckets at least twice
the interval wide) buckets that its +-within_ms interval touches. A pair
meets in exactly one bucket, so no pair is produced twice, and a hot order
id is split into one join key per bucket of time. The same plan runs as a
stream-stream join, where the range condition on the event-time columns
lets Spark evict join state once the watermark passes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import config as C
from orderflow.functions import rules
from orderflow.functions.timefmt import in_timestamp_range, local_time_string, millis_to_timestamp
from orderflow.schemas import DECISION_COLUMNS

CHECKOUT_SIDE = {
    "order_id": "order_id",
    "event_id": "checkout_event_id",
    "customer_id": "customer_id",
    "customer_name": "customer_name",
    "customer_email": "customer_email",
    "customer_tier": "customer_tier",
    "product_id": "product_id",
    "product_name": "product_name",
    "category": "category",
    "quantity": "quantity",
    "expected_amount": "expected_amount",
    "currency": "order_currency",
    "shipping_city": "shipping_city",
    "sales_channel": "sales_channel",
    "order_value_band": "order_value_band",
    "event_ts": "checkout_ts",
}
PAYMENT_SIDE = {
    "order_id": "p_order_id",
    "event_id": "payment_event_id",
    "amount": "paid_amount",
    "currency": "payment_currency",
    "payment_id": "payment_id",
    "payment_method": "payment_method",
    "payment_status": "payment_status",
    "gateway": "payment_gateway",
    "fraud_score": "fraud_score",
    "failure_reason": "failure_reason",
    "event_ts": "payment_ts",
}


def _renamed(df: DataFrame, mapping: dict) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def _join_buckets(ts: str, within_ms: int, bucket_ms: int, replicate: bool):
    """The bucket, or the buckets touched by +-within_ms, of an event time.

    Times outside the timestamp range get no bucket and so match nothing.
    """
    ok = in_timestamp_range(ts)
    if not replicate:
        return F.when(ok, F.floor(F.col(ts) / F.lit(bucket_ms)))
    lo = F.floor((F.col(ts) - F.lit(within_ms)) / F.lit(bucket_ms))
    hi = F.floor((F.col(ts) + F.lit(within_ms)) / F.lit(bucket_ms))
    return F.explode(F.when(ok, F.sequence(lo, hi)))


def keyed_checkouts(valid_checkouts: DataFrame, within_ms: int = C.MATCH_WITHIN_MS,
                    bucket_ms: int = C.JOIN_BUCKET_MS, replicate: bool = True, carry: dict = None) -> DataFrame:
    """Checkout side of the join: renamed, with event time and join bucket(s).

    Exactly one side of a join is replicated into the buckets its interval
    touches; the other carries the single bucket of its own event time.
    carry: new names of further columns to keep, by their old names.
    """
    c = _renamed(valid_checkouts, CHECKOUT_SIDE | (carry or {}))
    return (
        c.withColumn("checkout_time", millis_to_timestamp("checkout_ts"))
        .withColumn("join_bucket", _join_buckets("checkout_ts", within_ms, bucket_ms, replicate))
    )


def keyed_payments(valid_payments: DataFrame, within_ms: int = C.MATCH_WITHIN_MS,
                   bucket_ms: int = C.JOIN_BUCKET_MS, replicate: bool = False, carry: dict = None) -> DataFrame:
    """Payment side of the join: renamed, with event time and join bucket(s)."""
    p = _renamed(valid_payments, PAYMENT_SIDE | (carry or {}))
    return (
        p.withColumn("payment_time", millis_to_timestamp("payment_ts"))
        .withColumn("p_join_bucket", _join_buckets("payment_ts", within_ms, bucket_ms, replicate))
    )


def match_condition(within_ms: int = C.MATCH_WITHIN_MS):
    """Equal order and bucket, payment time within +-within_ms of checkout."""
    within = F.expr(f"INTERVAL {int(within_ms)} MILLISECONDS")
    return (
        (F.col("order_id") == F.col("p_order_id"))
        & (F.col("join_bucket") == F.col("p_join_bucket"))
        & (F.col("payment_time") >= F.col("checkout_time") - within)
        & (F.col("payment_time") <= F.col("checkout_time") + within)
    )


def pair(checkouts: DataFrame, payments: DataFrame, within_ms: int = C.MATCH_WITHIN_MS,
         bucket_ms: int = C.JOIN_BUCKET_MS) -> DataFrame:
    """Inner interval join of prepared sides (see keyed_checkouts/payments).

    Any bucket width gives the same pairs; one at least twice the interval
    keeps the replicated side to at most two copies per row.
    """
    return checkouts.join(payments, match_condition(within_ms), "inner")


def decide(pairs: DataFrame, carry=()) -> DataFrame:
    """Project a joined pair to the 31 decision columns, followed by the columns carry."""
    exprs = {
        "payment_latency_ms": F.col("payment_ts") - F.col("checkout_ts"),
        "checkout_time_ist": local_time_string("checkout_ts"),
        "payment_time_ist": local_time_string("payment_ts"),
        "decision": rules.decision(),
    }
    cols = []
    for name in DECISION_COLUMNS:
        if name in exprs:
            cols.append(exprs[name].alias(name))
        elif name == "is_fulfillment_ready":
            cols.append((rules.decision() == C.DECISION_READY).alias(name))
        else:
            cols.append(F.col(name))
    return pairs.select(*cols, *carry)


def payment_decisions(valid_checkouts: DataFrame, valid_payments: DataFrame,
                      within_ms: int = C.MATCH_WITHIN_MS,
                      bucket_ms: int = C.JOIN_BUCKET_MS) -> DataFrame:
    """Pair valid checkouts and payments of an order and decide each pair."""
    c = keyed_checkouts(valid_checkouts, within_ms, bucket_ms, replicate=True)
    p = keyed_payments(valid_payments, within_ms, bucket_ms, replicate=False)
    return decide(pair(c, p, within_ms, bucket_ms))
