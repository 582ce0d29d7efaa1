"""Which checkouts and payments take part in a pair, row by row.

These are semi and anti interval joins. The side whose rows are kept or
dropped carries the single bucket of its own event time, and the probing
side is replicated into the buckets its +-interval touches, so every kept
row is tested exactly once and repeated rows stay repeated. Reports that need
to know both whether a row is in a pair and whether one of its pairs is ready
take both from a single join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import config as C
from orderflow.functions.timefmt import in_timestamp_range, millis_to_timestamp
from orderflow.functions import rules
from orderflow.operators.correlation import keyed_checkouts, keyed_payments, match_condition

_KEEP = "kept__"


def _ready_condition():
    return rules.decision() == C.DECISION_READY


def _kept_checkouts(valid_checkouts: DataFrame, bucket_ms: int) -> DataFrame:
    return valid_checkouts.select(
        *[F.col(c).alias(_KEEP + c) for c in valid_checkouts.columns],
        F.col("order_id"),
        F.col("currency").alias("order_currency"),
        F.col("expected_amount"),
        millis_to_timestamp("event_ts").alias("checkout_time"),
        F.when(in_timestamp_range("event_ts"), F.floor(F.col("event_ts") / F.lit(bucket_ms))).alias("join_bucket"),
    )


def _kept_payments(valid_payments: DataFrame, bucket_ms: int) -> DataFrame:
    return valid_payments.select(
        *[F.col(c).alias(_KEEP + c) for c in valid_payments.columns],
        F.col("order_id").alias("p_order_id"),
        F.col("payment_status"),
        F.col("currency").alias("payment_currency"),
        F.col("amount").alias("paid_amount"),
        F.col("fraud_score"),
        millis_to_timestamp("event_ts").alias("payment_time"),
        F.when(in_timestamp_range("event_ts"), F.floor(F.col("event_ts") / F.lit(bucket_ms))).alias("p_join_bucket"),
    )


def _with_matches(kept: DataFrame, probe: DataFrame, found: str, within_ms: int) -> DataFrame:
    """The kept rows with matched and ready, from one join.

    Each row carries a number through the join, so repeated rows stay apart. The
    rows are grouped where the join left them, without another shuffle.
    """
    numbered = kept.withColumn("row_number__", F.monotonically_increasing_id())
    in_pair = F.col(found).isNotNull()
    flags = numbered.join(probe, match_condition(within_ms), "left").groupBy(*numbered.columns).agg(
        F.bool_or(in_pair).alias("matched"), F.bool_or(in_pair & _ready_condition()).alias("ready"))
    own = [c for c in kept.columns if c.startswith(_KEEP)]
    return flags.select(*[F.col(c).alias(c[len(_KEEP):]) for c in own], "matched", "ready")


def checkouts_with_matches(valid_checkouts: DataFrame, valid_payments: DataFrame, within_ms: int = C.MATCH_WITHIN_MS,
                           bucket_ms: int = C.JOIN_BUCKET_MS) -> DataFrame:
    """Valid checkout rows with whether they are in a pair (matched) and in one that passes all payment rules (ready)."""
    probe = keyed_payments(valid_payments, within_ms, bucket_ms, replicate=True).select(
        "p_order_id", "p_join_bucket", "payment_time", "payment_status", "payment_currency", "paid_amount", "fraud_score")
    return _with_matches(_kept_checkouts(valid_checkouts, bucket_ms), probe, "p_order_id", within_ms)


def payments_with_matches(valid_checkouts: DataFrame, valid_payments: DataFrame, within_ms: int = C.MATCH_WITHIN_MS,
                          bucket_ms: int = C.JOIN_BUCKET_MS) -> DataFrame:
    """Valid payment rows with whether they are in a pair (matched) and in one that passes all payment rules (ready)."""
    probe = keyed_checkouts(valid_checkouts, within_ms, bucket_ms, replicate=True).select(
        "order_id", "join_bucket", "checkout_time", "order_currency", "expected_amount")
    return _with_matches(_kept_payments(valid_payments, bucket_ms), probe, "order_id", within_ms)


def checkouts_in_pairs(valid_checkouts: DataFrame, valid_payments: DataFrame, matched: bool = True,
                       within_ms: int = C.MATCH_WITHIN_MS, bucket_ms: int = C.JOIN_BUCKET_MS) -> DataFrame:
    """Valid checkout rows in at least one pair (matched) or in none."""
    probe = keyed_payments(valid_payments, within_ms, bucket_ms, replicate=True).select(
        "p_order_id", "p_join_bucket", "payment_time")
    out = _kept_checkouts(valid_checkouts, bucket_ms).join(
        probe, match_condition(within_ms), "left_semi" if matched else "left_anti")
    return out.select(*[F.col(_KEEP + c).alias(c) for c in valid_checkouts.columns])


def payments_in_pairs(valid_checkouts: DataFrame, valid_payments: DataFrame,
                      matched: bool = True, within_ms: int = C.MATCH_WITHIN_MS,
                      bucket_ms: int = C.JOIN_BUCKET_MS) -> DataFrame:
    """Valid payment rows in at least one pair (matched) or in none."""
    probe = keyed_checkouts(valid_checkouts, within_ms, bucket_ms, replicate=True)
    out = _kept_payments(valid_payments, bucket_ms).join(
        probe, match_condition(within_ms), "left_semi" if matched else "left_anti")
    return out.select(*[F.col(_KEEP + c).alias(c) for c in valid_payments.columns])


def with_order_presence(rows: DataFrame, others: DataFrame, flag: str) -> DataFrame:
    """Add a flag telling whether any row of `others` has the same order_id.

    The other side is first reduced to its distinct order ids (combined
    map-side), so a hot order id costs one row in the join.
    """
    ids = others.where(F.col("order_id").isNotNull()).select("order_id").distinct() \
        .withColumn(flag, F.lit(True))
    return rows.join(ids, "order_id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
