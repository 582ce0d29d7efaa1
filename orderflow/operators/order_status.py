"""The order status table: one current row per order, kept by upserts.

The current pair of an order is the latest by (payment_ts, payment_event_id,
checkout_event_id). Beside it the table has the order's pair count and whether
any pair was ready. These are a maximum, a count and a sum, so applying
decisions in any order and any batches gives the same table, and an order id
with very many pairs is combined before it is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import config as C

STATUS_COLUMNS = ["order_id", "decision", "payment_id", "paid_amount", "payment_ts", "pair_count", "ever_ready"]


def status_state(decisions: DataFrame) -> DataFrame:
    """Per order the latest pair, the number of pairs and of ready ones; keeps up with a stream, too."""
    latest = F.struct("payment_ts", "payment_event_id", "checkout_event_id", "decision", "payment_id", "paid_amount")
    return decisions.groupBy("order_id").agg(
        F.max(latest).alias("max"),
        F.count(F.lit(1)).alias("count"),
        F.sum((F.col("decision") == C.DECISION_READY).cast("long")).alias("sum"),
    )


def _rows(states: DataFrame) -> DataFrame:
    columns = {"decision": "max.decision", "payment_id": "max.payment_id", "paid_amount": "max.paid_amount",
               "payment_ts": "max.payment_ts", "pair_count": "count"}
    return states.select("order_id", *[F.col(source).alias(name) for name, source in columns.items()],
                         (F.col("sum") > 0).alias("ever_ready"))


def current_status(decisions: DataFrame) -> DataFrame:
    """The table that follows from all decisions."""
    return _rows(status_state(decisions))


def stored_status(state: DataFrame) -> DataFrame:
    """The table from the state that a stream of status_state keeps, as Spark's state reader gives it.

    The state's fields are named after the aggregate functions.
    """
    return _rows(state.select("key.order_id", "value.*"))
