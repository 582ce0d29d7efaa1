"""Catalogue and tier pricing of checkouts.

The catalogue and the tier table are reference data joined by key. Spark
broadcasts them while their size in bytes allows, and shuffles them beyond it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.money import round_half_up


def tier_pricing(checkout_events: DataFrame, catalog: DataFrame, tiers: DataFrame) -> DataFrame:
    """Price each checkout from the list price and its tier's discount rate."""
    prices = catalog.select("product_id", "list_price")
    rates = tiers.select(F.col("customer_tier").alias("tier_key"), "discount_rate")
    gross = F.col("list_price") * F.col("quantity")
    discount = round_half_up(gross * F.col("discount_rate"), 2)
    return (
        checkout_events.select("event_id", "order_id", "product_id", "customer_tier", "quantity")
        .join(prices, "product_id", "left")
        .join(rates, F.upper(F.col("customer_tier")) == F.col("tier_key"), "left")
        .select(
            "event_id", "order_id", "product_id", "customer_tier", "quantity", "list_price",
            "discount_rate", discount.alias("priced_discount"),
            round_half_up(gross - discount, 2).alias("priced_amount"),
        )
    )


def tier_discount_audit(valid_checkouts: DataFrame, tiers: DataFrame,
                        tolerance: float = 0.01) -> DataFrame:
    """Valid checkouts whose discount disagrees with their tier's rate."""
    rates = tiers.select(F.col("customer_tier").alias("tier_key"), "discount_rate")
    expected = round_half_up(F.col("quantity") * F.col("unit_price") * F.col("discount_rate"), 2)
    return (
        valid_checkouts.join(rates, F.col("customer_tier") == F.col("tier_key"), "left")
        .withColumn("expected_discount", expected)
        .where(F.col("expected_discount").isNull()
               | (F.abs(F.col("discount_amount") - F.col("expected_discount")) > tolerance))
        .select("event_id", "order_id", "customer_id", "customer_tier", "quantity", "unit_price",
                "discount_amount", "expected_discount")
    )
