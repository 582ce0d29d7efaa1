"""Jobs on the wire format: decoding topics and writing JSON records."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import json_records
from orderflow.plans.core import payment_decisions
from orderflow.plans.stored import stored
from orderflow.sources import tables, topics


def decode_checkout_records(spark: SparkSession, base: str) -> DataFrame:
    """Checkout topic records decoded into the sixteen typed fields."""
    return topics.decode_checkout_records(tables.topic_records(spark, base))


def decode_payment_records(spark: SparkSession, base: str) -> DataFrame:
    """Payment topic records decoded into the eleven typed fields."""
    return topics.decode_payment_records(tables.topic_records(spark, base))


def quarantine_undecodable_records(spark: SparkSession, base: str) -> DataFrame:
    """Topic records that do not decode, with the reason."""
    return topics.quarantine_undecodable_records(tables.topic_records(spark, base))


def keyless_json_publish(spark: SparkSession, base: str) -> DataFrame:
    """Checkout events as keyless JSON records with explicit nulls."""
    return stored(json_records.keyless_records(tables.checkout_events(spark, base)), "keyless_json_publish")


def keyed_json_sink(spark: SparkSession, base: str) -> DataFrame:
    """Decision pairs as JSON records keyed and partitioned by order id."""
    return stored(json_records.keyed_records(payment_decisions(spark, base)), "keyed_json_sink")
