"""Topics that carry the application's derived streams to other services, as JSON records.

Decisions and routed orders are keyed by order, so that a service that reads one
partition sees all records of its orders. Checkouts and payments have no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.json_records import json_value
from orderflow.schemas import REJECTED_CHECKOUT_SCHEMA
from orderflow.streaming import publish as P
from orderflow.streaming import stages as S

PARTITIONS = 8
RECORDS = "key string, value string, partition int"


def _rejected(spark: SparkSession, layout: S.Layout) -> DataFrame:
    return S.read_published_stream(spark, layout.out("rejected_checkouts"), REJECTED_CHECKOUT_SCHEMA)


#: Topic: the stream that it carries, and its key.
TOPICS = {
    "valid_checkouts": (S.valid_checkout_stream, None),
    "rejected_checkouts": (_rejected, None),
    "valid_payments": (S.valid_payment_stream, None),
    "payment_decisions": (S.decision_stream, "order_id"),
    "fulfillment_orders": (S.fulfillment_stream, "order_id"),
    "review_orders": (S.review_stream, "order_id"),
}


def record_stream(spark: SparkSession, layout: S.Layout, topic: str) -> DataFrame:
    """A derived stream as key and value; the value is a JSON object of all columns, nulls included."""
    stream, key = TOPICS[topic]
    rows = stream(spark, layout)
    columns = [c for c in rows.columns if c != "record_ts"]
    return rows.select((F.col(key) if key else F.lit(None)).cast("string").alias("key"), json_value(columns).alias("value"))


def publish_to_folders(spark: SparkSession, layout: S.Layout, available_now: bool = True, partitions: int = PARTITIONS) -> list:
    """Write each topic to a folder of its own, where equal keys share one of the topic's partitions."""

    def start(topic: str):
        folder = layout.out(f"topics/{topic}")

        def _each_batch(batch: DataFrame, batch_id: int) -> None:
            place = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(partitions)).cast("int")
            P.publish(batch.withColumn("partition", place).repartition("partition"), folder, batch_id, partition_by=["partition"])

        w = record_stream(spark, layout, topic).writeStream.foreachBatch(_each_batch).queryName(f"topic_{topic}")
        return S._trigger(w.option("checkpointLocation", layout.checkpoint(f"topic_{topic}")), available_now).start()

    return [start(topic) for topic in TOPICS]


def written_records(spark: SparkSession, layout: S.Layout) -> DataFrame:
    """The records of all topics in folders: topic, key and value."""
    topics = [P.read_published(spark, layout.out(f"topics/{topic}"), RECORDS).select(F.lit(topic).alias("topic"), "key", "value")
              for topic in TOPICS]
    together = topics[0]
    for other in topics[1:]:
        together = together.unionByName(other)
    return together
