"""Windowed outcome aggregates of decision pairs.

A pair's event time is the later of its checkout and payment times, the
moment the pair became complete. Windows are tumbling and epoch-aligned,
[start, start + size). Counts, exact money sums and exact score means are
algebraic, so Spark combines them map-side before the shuffle and a hot
city or decision never gathers its raw rows in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import config as C
from orderflow.functions.money import mean_score, sum_money
from orderflow.functions.timefmt import bucket_start


def pair_event_ts() -> Column:
    """Event time of a decision pair, epoch ms."""
    return F.greatest(F.col("checkout_ts"), F.col("payment_ts"))


def outcome_measures():
    """order_count, total_payment_amount and average_fraud_score."""
    return [
        F.count(F.lit(1)).alias("order_count"),
        sum_money("paid_amount").alias("total_payment_amount"),
        mean_score("fraud_score").alias("average_fraud_score"),
    ]


def windowed_outcomes(decisions: DataFrame, size_ms: int = C.OUTCOME_WINDOW_MS) -> DataFrame:
    """Outcomes per (window, shipping_city, decision), in batch."""
    start = bucket_start(pair_event_ts(), size_ms)
    return (
        decisions.groupBy(start.alias("window_start"), "shipping_city", "decision")
        .agg(*outcome_measures())
        .select(
            "window_start",
            (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
            "shipping_city", "decision", "order_count",
            "total_payment_amount", "average_fraud_score",
        )
    )


def hourly_outcomes(decisions: DataFrame) -> DataFrame:
    """Outcomes per (hour, shipping_city, decision), from the pairs themselves."""
    return (
        windowed_outcomes(decisions, 3_600_000)
        .withColumnRenamed("window_start", "hour_start")
        .drop("window_end")
    )
