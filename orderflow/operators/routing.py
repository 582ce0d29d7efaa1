"""Branching of decision pairs into the fulfilment and review outputs.

The two routes are complementary filters on is_fulfillment_ready, which is
never null, so together they hold every decision exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import config as C
from orderflow.functions import rules
from orderflow.schemas import FULFILMENT_COLUMNS, REVIEW_COLUMNS


def fulfillment_orders(decisions: DataFrame, carry=()) -> DataFrame:
    """Ready pairs for the warehouse, tagged with the allocation action.

    carry: extra decision columns to keep after the output columns.
    """
    return decisions.where(F.col("is_fulfillment_ready")).select(*[
        F.lit(C.FULFILMENT_ACTION).alias(c) if c == "next_action" else F.col(c)
        for c in FULFILMENT_COLUMNS
    ], *carry)


def review_orders(decisions: DataFrame, carry=()) -> DataFrame:
    """Failing pairs for manual review, with the next action per decision.

    carry: extra decision columns to keep after the output columns.
    """
    return decisions.where(~F.col("is_fulfillment_ready")).select(*[
        rules.review_action().alias(c) if c == "next_action" else F.col(c)
        for c in REVIEW_COLUMNS
    ], *carry)
