"""Batch access to the event and reference tables.

Tables are Parquet folders or files named after the table under a base
path. Reads name the columns they need, so Catalyst prunes the scan, and
filters applied later are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.streaming.publish import exists

CHECKOUT_EVENTS = "checkout_events"
PAYMENT_EVENTS = "payment_events"
TOPIC_RECORDS = "topic_records"
PRODUCT_CATALOG = "product_catalog"
TIER_DISCOUNTS = "tier_discounts"


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Location of a table under a base folder in any file system: NAME.parquet, else NAME."""
    candidate = f"{base.rstrip('/')}/{name}.parquet"
    return candidate if exists(spark, candidate) else f"{base.rstrip('/')}/{name}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the base folder."""
    return spark.read.parquet(table_path(spark, base, name))


def checkout_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CHECKOUT_EVENTS)


def payment_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PAYMENT_EVENTS)


def topic_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TOPIC_RECORDS)


def product_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PRODUCT_CATALOG)


def tier_discounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TIER_DISCOUNTS)
