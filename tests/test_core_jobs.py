"""The correlation flow's batch jobs against their reference SQL."""

import pytest

from orderflow.plans import core, reference_sql as R
from orderflow.schemas import DECISION_COLUMNS, OUTCOME_COLUMNS

from .compare import assert_same_rows, duck
from .conftest import scale_dir

CASES = [
    ("valid_checkouts", core.valid_checkouts, R.VALID_CHECKOUTS_SQL),
    ("rejected_checkouts", core.rejected_checkouts, R.REJECTED_CHECKOUTS_SQL),
    ("valid_payments", core.valid_payments, R.VALID_PAYMENTS_SQL),
    ("payment_decisions", core.payment_decisions, R.PAYMENT_DECISIONS_SQL),
    ("fulfillment_orders", core.fulfillment_orders, R.FULFILLMENT_ORDERS_SQL),
    ("review_orders", core.review_orders, R.REVIEW_ORDERS_SQL),
    ("payment_outcomes", core.payment_outcomes, R.PAYMENT_OUTCOMES_SQL),
    ("hourly_outcomes_rollup", core.hourly_outcomes_rollup, R.HOURLY_OUTCOMES_ROLLUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, scale, name, job, sql):
    base = scale_dir(scale)
    n = assert_same_rows(job(spark, base), duck(base), sql)
    assert n > 0


def test_decision_columns_and_laws(spark):
    base = scale_dir("sf0.01")
    decisions = core.payment_decisions(spark, base)
    assert decisions.columns == DECISION_COLUMNS
    n = decisions.count()
    assert core.fulfillment_orders(spark, base).count() + core.review_orders(spark, base).count() == n
    outcomes = core.payment_outcomes(spark, base)
    assert outcomes.columns == OUTCOME_COLUMNS
    assert outcomes.groupBy().sum("order_count").first()[0] == n


def test_valid_and_rejected_partition_usable_rows(spark):
    base = scale_dir("odd")
    raw = spark.read.parquet(f"{base}/checkout_events.parquet")
    usable = raw.where("event_ts IS NOT NULL AND event_ts >= 0").count()
    assert core.valid_checkouts(spark, base).count() + core.rejected_checkouts(spark, base).count() == usable
