"""Learned scores beat chance on held-out rows; anomalies are found in planted rows."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Row
from pyspark.sql import functions as F

from orderflow.operators import models
from orderflow.plans import reports

from .conftest import scale_dir


def _auc(df, label, score):
    data = df.select(F.col(label).cast("double").alias("label"), F.col(score).alias("s"))
    return BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label").evaluate(data)


def test_payment_failure_model_is_calibrated_on_history(spark):
    scored = reports.payment_failure_model(spark, scale_dir("sf0.1"))
    stats = scored.agg(F.avg(F.col("failed").cast("double")).alias("rate"),
                       F.avg("failure_probability").alias("mean_p"), F.count(F.lit(1)).alias("n")).first()
    assert stats["n"] > 1000
    assert abs(stats["rate"] - stats["mean_p"]) < 0.03


def test_payment_failure_model_learns_planted_signal(spark):
    import random
    from orderflow.schemas import DECISION_COLUMNS, DECISION_SCHEMA
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        gateway = rnd.choice(["GOOD", "FINE", "BAD"])
        fails = rnd.random() < (0.8 if gateway == "BAD" else 0.05)
        r = dict.fromkeys(DECISION_COLUMNS)
        # Made-up decision pairs for the test, where one gateway fails most payments.
        r.update(order_id=f"o{i}", payment_id=f"p{i}", payment_event_id=f"e{i}", payment_ts=1_000_000 + i * 1000,
                 checkout_ts=1_000_000 + i * 1000, payment_gateway=gateway, payment_method="UPI",
                 payment_status="FAILED" if fails else "AUTHORIZED", paid_amount=100.0, expected_amount=100.0,
                 fraud_score=0.1, quantity=1, payment_currency="INR", customer_tier="GOLD", category="X",
                 sales_channel="WEB", order_value_band="STANDARD")
        rows.append(tuple(r[c] for c in DECISION_COLUMNS))
    scored = models.payment_failure_scores(spark.createDataFrame(rows, DECISION_SCHEMA))
    assert _auc(scored, "failed", "failure_probability") > 0.8


def test_abandonment_model_runs_on_held_out_rows(spark):
    scored = reports.checkout_abandonment_model(spark, scale_dir("sf0.01"))
    rows = scored.collect()
    assert rows and all(0.0 <= r["unpaid_probability"] <= 1.0 for r in rows)


def test_amount_anomalies_flag_planted_outliers(spark):
    from orderflow.schemas import DECISION_COLUMNS, DECISION_SCHEMA
    rows = []
    for i in range(40):
        r = dict.fromkeys(DECISION_COLUMNS)
        # Made-up decision pairs for the test: one group paying the expected amount.
        r.update(order_id=f"o{i}", payment_id=f"p{i}", product_id="prd_1", customer_tier="GOLD",
                 payment_gateway="G", quantity=1, expected_amount=100.0, paid_amount=100.0 + (i % 3) * 0.1)
        rows.append(tuple(r[c] for c in DECISION_COLUMNS))
    odd = dict(zip(DECISION_COLUMNS, rows[0]))
    odd.update(order_id="odd", payment_id="podd", paid_amount=160.0)
    rows.append(tuple(odd[c] for c in DECISION_COLUMNS))
    decisions = spark.createDataFrame(rows, DECISION_SCHEMA)
    catalog = spark.createDataFrame([Row(product_id="prd_1", list_price=100.0)])
    flagged = {r["order_id"] for r in models.amount_anomalies(decisions, catalog).where("is_anomaly").collect()}
    assert flagged == {"odd"}
