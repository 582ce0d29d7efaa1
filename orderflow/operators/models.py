"""Learned risk scores and amount anomalies over the decision history.

The two classifiers are Spark ML pipelines (index and one-hot encode the
codes, assemble numeric features, fit a logistic regression): fitting runs
as distributed aggregations over the partitions, and scoring is a plain
projection. Training uses the older part of the history and scoring the
newer part, split at an event-time cut taken from a quantile sketch, so
the reported rows are held out from training.

The anomaly detector compares each pair's paid-to-expected ratio with the
robust centre and spread (median and median absolute deviation, from
mergeable quantile sketches) of its product, tier and gateway group.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import config as C


def _hour_of_day(ts: str):
    return (F.floor((F.col(ts) + F.lit(C.LOCAL_OFFSET_MS)) / F.lit(3_600_000)) % F.lit(24)).cast("double")


def _pipeline(categorical, numeric, label="label") -> Pipeline:
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    return Pipeline(stages=[
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01),
    ])


def _time_split(df: DataFrame, ts: str, train_share: float):
    cut = df.approxQuantile(ts, [train_share], 0.001)
    cut = cut[0] if cut else 0
    return df.where(F.col(ts) <= cut), df.where(F.col(ts) > cut)


def _fill_codes(df: DataFrame, cols) -> DataFrame:
    return df.fillna("(null)", subset=list(cols))


PAYMENT_CODES = ["payment_method", "payment_gateway", "customer_tier", "category", "sales_channel",
                 "order_value_band", "payment_currency"]
PAYMENT_NUMBERS = ["paid_amount", "fraud_score", "quantity", "hour", "amount_gap"]


def payment_failure_scores(decisions: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Chance that a payment fails, for held-out (newer) pairs.

    Label: the payment status is FAILED; pairs whose payment is neither failed
    nor authorized have no outcome yet and are left out. The failure reason is
    left out of the features, as it is only known once the payment has failed.
    """
    status = F.upper(F.trim("payment_status"))
    settled = decisions.where(status.isin("FAILED", C.AUTHORIZED_STATUS))
    data = _fill_codes(settled, PAYMENT_CODES).select(
        "order_id", "payment_id", "payment_event_id", "payment_ts", *PAYMENT_CODES,
        F.col("paid_amount"), F.col("fraud_score"), F.col("quantity").cast("double").alias("quantity"),
        _hour_of_day("payment_ts").alias("hour"),
        (F.col("paid_amount") - F.col("expected_amount")).alias("amount_gap"),
        (status == "FAILED").cast("double").alias("label"),
    )
    train, test = _time_split(data, "payment_ts", train_share)
    model = _pipeline(PAYMENT_CODES, PAYMENT_NUMBERS).fit(train)
    return model.transform(test).select(
        "order_id", "payment_id", "payment_event_id", "payment_ts",
        F.col("label").cast("boolean").alias("failed"),
        vector_to_array("probability")[1].alias("failure_probability"),
    )


CHECKOUT_CODES = ["customer_tier", "category", "sales_channel", "order_value_band", "currency"]
CHECKOUT_NUMBERS = ["quantity", "unit_price", "discount_share", "expected_amount", "hour"]


def abandonment_scores(matched_checkouts: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Chance that a valid checkout stays unpaid within the match interval.

    matched_checkouts: valid checkouts whose column matched tells whether they
    took part in a pair; those that didn't are the unpaid ones to learn from.
    """
    data = (
        _fill_codes(matched_checkouts, CHECKOUT_CODES)
        .select(
            "event_id", "event_ts", "order_id", "customer_id", *CHECKOUT_CODES,
            F.col("quantity").cast("double").alias("quantity"), "unit_price",
            (F.col("discount_amount") / (F.col("quantity") * F.col("unit_price"))).alias("discount_share"),
            "expected_amount", _hour_of_day("event_ts").alias("hour"),
            (~F.col("matched")).cast("double").alias("label"),
        )
    )
    train, test = _time_split(data, "event_ts", train_share)
    model = _pipeline(CHECKOUT_CODES, CHECKOUT_NUMBERS).fit(train)
    return model.transform(test).select(
        "event_id", "event_ts", "order_id", "customer_id",
        F.col("label").cast("boolean").alias("stayed_unpaid"),
        vector_to_array("probability")[1].alias("unpaid_probability"),
    )


def amount_anomalies(decisions: DataFrame, catalog: DataFrame, threshold: float = 5.0,
                     min_group: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Pairs whose paid-to-expected ratio is unusual for product, tier and gateway.

    score = |ratio - median| / max(MAD, 0.001) within the group; a pair is
    flagged when its group has at least min_group pairs and the score is at
    least threshold. The catalogue's list price is reported alongside for
    the reviewer. Every pair is returned with its score and flag.
    """
    keys = ["product_id", "customer_tier", "payment_gateway"]
    ratio = F.try_divide(F.col("paid_amount"), F.col("expected_amount"))
    pairs = decisions.withColumn("ratio", ratio)
    centre = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_pairs"),
        F.percentile_approx("ratio", 0.5, accuracy).alias("median_ratio"),
    )
    with_centre = pairs.join(centre, [pairs[k].eqNullSafe(centre[k]) for k in keys], "left") \
        .select(pairs["*"], "group_pairs", "median_ratio")
    spread = with_centre.withColumn("dev", F.abs(F.col("ratio") - F.col("median_ratio"))).groupBy(*keys).agg(
        F.percentile_approx("dev", 0.5, accuracy).alias("mad"))
    scored = with_centre.join(spread, [with_centre[k].eqNullSafe(spread[k]) for k in keys], "left") \
        .select(with_centre["*"], "mad")
    score = F.abs(F.col("ratio") - F.col("median_ratio")) / F.greatest(F.col("mad"), F.lit(0.001))
    prices = catalog.select("product_id", "list_price")
    return (
        scored.withColumn("anomaly_score", score)
        .join(prices, "product_id", "left")
        .select(
            "order_id", "payment_id", "product_id", "customer_tier", "payment_gateway", "quantity",
            "list_price", "expected_amount", "paid_amount", "ratio", "median_ratio", "group_pairs",
            "anomaly_score",
            F.coalesce((F.col("group_pairs") >= min_group) & (F.col("anomaly_score") >= threshold),
                       F.lit(False)).alias("is_anomaly"),
            (F.abs(F.col("paid_amount") - F.col("expected_amount")) > C.AMOUNT_TOLERANCE).alias("fails_tolerance"),
        )
    )
