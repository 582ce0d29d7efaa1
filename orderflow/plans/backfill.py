"""Historical backfill: decisions, routes and outcomes over the full history.

The decision pairs are computed once and written partitioned by their
local event date; fulfilment, review and five-minute outcomes are derived
from the written decisions, so the interval join runs a single time.
A run writes all outputs to a staging folder and publishes them with one
rename. Readers take the newest run, so a rerun replaces every date, also
those that its input no longer has, and nobody sees half of it. Older runs
stay for readers that still use them, until the deployment deletes them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.timefmt import local_date
from orderflow.operators import outcomes, routing
from orderflow.operators.outcomes import pair_event_ts
from orderflow.plans.core import payment_decisions
from orderflow.session import checkpoint_root
from orderflow.streaming import publish as P

RUN_PREFIX = "run"

BACKFILL_COLUMNS = ["event_date", "order_id", "checkout_event_id", "payment_event_id", "paid_amount",
                    "expected_amount", "payment_status", "fraud_score", "shipping_city", "checkout_ts",
                    "payment_ts", "decision", "is_fulfillment_ready"]


def _write_by_date(df: DataFrame, path: str) -> None:
    # Rows of a date meet in few tasks, so the files per date follow its size.
    df.hint("rebalance", F.col("event_date")).write.partitionBy("event_date").parquet(path)


def newest_run(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest published run under target."""
    runs = P.published_batches(spark, target, RUN_PREFIX)
    return f"{target}/{P.batch_name(runs[-1], RUN_PREFIX)}" if runs else None


def backfill(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Recompute and publish all outputs under target; returns the decisions written."""
    staging = f"{target}/_staging/{uuid.uuid4().hex}"
    decisions = payment_decisions(spark, base).withColumn("event_date", local_date(pair_event_ts()))
    schema = decisions.schema
    _write_by_date(decisions, f"{staging}/decisions")
    written = spark.read.schema(schema).parquet(f"{staging}/decisions")
    _write_by_date(routing.fulfillment_orders(written, carry=["event_date"]), f"{staging}/fulfillment")
    _write_by_date(routing.review_orders(written, carry=["event_date"]), f"{staging}/review")
    five = outcomes.windowed_outcomes(written).withColumn("event_date", local_date("window_start"))
    _write_by_date(five, f"{staging}/outcomes")
    runs = P.published_batches(spark, target, RUN_PREFIX)
    published = f"{target}/{P.batch_name(runs[-1] + 1 if runs else 0, RUN_PREFIX)}"
    if P.exists(spark, published) or not P.rename(spark, staging, published):
        raise RuntimeError(f"could not publish {published}; is another backfill running?")
    return spark.read.schema(schema).parquet(f"{published}/decisions").select(*BACKFILL_COLUMNS)


def historical_decision_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Backfill the tables under base into this deployment's backfill folder."""
    key = hashlib.sha1(base.encode()).hexdigest()[:16]
    return backfill(spark, base, f"{checkpoint_root(spark)}/orderflow/historical_decision_backfill/{key}")
