"""Batch jobs of the correlation flow over the event tables.

Each job takes a SparkSession and the folder holding the tables and returns
a DataFrame plan; nothing is collected. The plans share their building
blocks, so Catalyst sees one tree per job and prunes and pushes filters
down to the Parquet scans.
"""

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import correlation, outcomes, routing, validation
from orderflow.sources import tables


def valid_checkouts(spark: SparkSession, base: str) -> DataFrame:
    """Checkouts passing validation, standardised, with amount and band."""
    return validation.valid_checkouts(tables.checkout_events(spark, base))


def rejected_checkouts(spark: SparkSession, base: str) -> DataFrame:
    """Checkouts failing validation, as received, with the first reason."""
    return validation.rejected_checkouts(tables.checkout_events(spark, base))


def valid_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments passing validation, with upper-cased codes."""
    return validation.valid_payments(tables.payment_events(spark, base))


def payment_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Every valid checkout/payment pair of an order within ten minutes, decided."""
    return correlation.payment_decisions(valid_checkouts(spark, base), valid_payments(spark, base))


def fulfillment_orders(spark: SparkSession, base: str) -> DataFrame:
    """Ready pairs routed to fulfilment."""
    return routing.fulfillment_orders(payment_decisions(spark, base))


def review_orders(spark: SparkSession, base: str) -> DataFrame:
    """Failing pairs routed to manual review."""
    return routing.review_orders(payment_decisions(spark, base))


def payment_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute outcomes per shipping city and decision."""
    return outcomes.windowed_outcomes(payment_decisions(spark, base))


def hourly_outcomes_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Hourly outcomes per shipping city and decision."""
    return outcomes.hourly_outcomes(payment_decisions(spark, base))
