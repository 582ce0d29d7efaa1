"""What the decision rules would have let through under other settings.

All settings share one join at the widest interval. Each pair is reduced to the
first interval and the first fraud threshold that let it through, and every
setting of the grid adds up the cells that it covers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import config as C
from orderflow.functions import rules
from orderflow.functions.money import exact_sum_parts, finish_money_sum
from orderflow.operators import correlation
from orderflow.plans.stored import stored

MATCH_MINUTES = (5, 10, 20, 40)
FRAUD_THRESHOLDS = (0.6, 0.7, 0.8, 0.9)


def _first(conditions: list[Column]) -> Column:
    """Index of the first condition that holds, or their number."""
    index = F.lit(len(conditions))
    for i in reversed(range(len(conditions))):
        index = F.when(conditions[i], i).otherwise(index)
    return index


def rule_backtest(valid_checkouts: DataFrame, valid_payments: DataFrame, match_minutes=MATCH_MINUTES,
                  fraud_thresholds=FRAUD_THRESHOLDS) -> DataFrame:
    """Matched and ready pairs, ready orders and their payments for every pair of settings.

    match_minutes and fraud_thresholds ascend. A pair counts under a setting when
    its event times differ by at most so many minutes, and is ready when its fraud
    score lies below the threshold and it passes the other payment rules.
    """
    widest = match_minutes[-1] * 60_000
    pairs = correlation.payment_decisions(valid_checkouts, valid_payments, widest, max(C.JOIN_BUCKET_MS, 2 * widest))
    distance = F.abs("payment_latency_ms")
    passes = rules.decision(high_fraud=float("inf")) == C.DECISION_READY
    banded = pairs.select(
        "order_id", "paid_amount", passes.alias("passes"),
        _first([distance <= m * 60_000 for m in match_minutes]).alias("near"),
        F.when(passes, _first([F.col("fraud_score") < t for t in fraud_thresholds])).otherwise(len(fraud_thresholds)).alias("safe"))
    paid = exact_sum_parts("paid_amount")
    cells = stored(banded.groupBy("order_id", "near", "safe").agg(
        F.count(F.lit(1)).alias("pairs"), *[part.alias(name) for name, part in paid.items()]), "backtest_cells")

    # Settings cover all cells up to their own place in both directions.
    nearer = F.explode(F.sequence("near", F.lit(len(match_minutes) - 1))).alias("m")
    grid = F.explode(F.sequence(F.lit(0), F.lit(len(fraud_thresholds) - 1))).alias("f")
    ready = F.col("safe") <= F.col("f")
    sums = {name: F.sum(F.when(ready, F.col(name))) for name in paid}
    counted = cells.groupBy("near", "safe").agg(F.sum("pairs").alias("pairs"), *[F.sum(n).alias(n) for n in paid]) \
        .select("*", nearer).select("*", grid).groupBy("m", "f").agg(
            F.sum("pairs").alias("matched_pairs"), F.sum(F.when(ready, F.col("pairs"))).alias("ready_pairs"),
            finish_money_sum(**sums).alias("ready_paid_total"))

    # An order is ready under a setting once its safest pair within the interval is.
    safest = F.array(*[F.min(F.when(F.col("near") <= i, F.col("safe"))) for i in range(len(match_minutes))])
    orders = cells.groupBy("order_id").agg(safest.alias("safest")).select(F.posexplode("safest").alias("m", "safe")) \
        .groupBy("m", "safe").agg(F.count(F.lit(1)).alias("orders")).select("*", grid).where(ready) \
        .groupBy("m", "f").agg(F.sum("orders").alias("ready_orders"))

    settings = [(i, j, m, float(t)) for i, m in enumerate(match_minutes) for j, t in enumerate(fraud_thresholds)]
    every = valid_checkouts.sparkSession.createDataFrame(settings, "m int, f int, match_minutes int, fraud_threshold double")
    found = every.join(counted, ["m", "f"], "left").join(orders, ["m", "f"], "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("matched_pairs", "ready_pairs", "ready_orders")]
    return found.select("match_minutes", "fraud_threshold", *counts,
                        F.coalesce("ready_paid_total", F.lit(0.0)).alias("ready_paid_total"))
