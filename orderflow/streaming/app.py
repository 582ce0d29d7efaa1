"""Start the correlation application as long-running streaming queries.

    python -m orderflow.streaming.app --root /shared/orderflow \
        --records /shared/topics/records            # a folder of raw topic records
    python -m orderflow.streaming.app --root /shared/orderflow \
        --kafka-bootstrap host:9092                  # the two topics on Kafka

Every stage is its own query with its own checkpoint under --root, reading
the durable output of the stage before it: restart the process and each
stage resumes where it committed. --once processes what is available and
exits (a backfill or a catch-up run).
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderflow import config as C
from orderflow.schemas import TOPIC_RECORD_SCHEMA
from orderflow.session import STREAMING_CONF, apply_unset
from orderflow.sources import topics
from orderflow.sources.positions import Start, fixed_offsets, parse_start, records_from
from orderflow.streaming import derived
from orderflow.streaming import stages as S


def kafka_records(spark: SparkSession, bootstrap: str, start: Start = "earliest", **options) -> DataFrame:
    """The two raw topics from Kafka, as the record envelope, from a start on.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", f"{C.CHECKOUT_TOPIC},{C.PAYMENT_TOPIC}"))
    for k, v in (start_options(start) | options).items():
        reader = reader.option(k, v)
    return topics.from_kafka(reader.load())


def start_options(start: Start) -> dict[str, str]:
    """The Kafka source's options for a start; a partition without records since a time begins with its next one."""
    if isinstance(start, datetime):
        return {"startingTimestamp": str(int(start.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
    if isinstance(start, dict):
        return {"startingOffsets": json.dumps({t: {str(p): o for p, o in parts.items()} for t, parts in start.items()})}
    return {"startingOffsets": start}


def kafka_sink(records: DataFrame, bootstrap: str, topic: str, checkpoint: str, available_now: bool = False):
    """Write a stream of keys and values to a Kafka topic.

    Kafka's default partitioner hashes the key, so records with equal keys
    land on the same partition. Needs the Spark Kafka connector.
    """
    writer = (records.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("topic", topic).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def folder_records(spark: SparkSession, folder: str, start: Start = "earliest", root: str = None) -> DataFrame:
    """Raw topic records landed as Parquet files in a folder, from a start on.

    The offsets that a start stands for are kept under root, so that a restart
    goes on from the same ones.
    """
    records = spark.readStream.schema(TOPIC_RECORD_SCHEMA).parquet(folder)
    if start == "earliest":
        return records
    landed = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(folder)
    return records_from(records, fixed_offsets(spark, f"{root}/start", landed, start))


# Micro-batches between compactions of the outcomes changelog.
COMPACT_EVERY = 100

# The stages in pipeline order: (spark, records, layout, available_now) -> query.
STAGES = [
    lambda spark, records, layout, once: S.checkout_topic_validation(spark, records, layout, once),
    lambda spark, records, layout, once: S.payment_topic_validation(spark, records, layout, once),
    lambda spark, records, layout, once: S.decision_stage(spark, layout, once),
    lambda spark, records, layout, once: S.fulfillment_stage(spark, layout, once),
    lambda spark, records, layout, once: S.review_stage(spark, layout, once),
    lambda spark, records, layout, once: S.outcomes_stage(spark, layout, once, compact_every=COMPACT_EVERY),
    lambda spark, records, layout, once: S.order_status_stage(spark, layout, once),
]


def publish_topics(spark: SparkSession, layout: S.Layout, bootstrap: str, available_now: bool = False) -> list:
    """Write the derived streams to the Kafka topics orderflow.NAME, each from its own checkpoint."""
    return [
        kafka_sink(derived.record_stream(spark, layout, name), bootstrap, f"orderflow.{name}",
                   layout.checkpoint(f"topic_{name}"), available_now)
        for name in derived.TOPICS
    ]


def start_application(spark: SparkSession, records: DataFrame, root: str, publish_to: str = None):
    """Start all stages as continuous queries; returns them in pipeline order.

    publish_to: Kafka servers that also receive the derived streams as topics.
    """
    layout = S.Layout(root)
    started = [stage(spark, records, layout, False) for stage in STAGES]
    return started + (publish_topics(spark, layout, publish_to) if publish_to else [])


def run_once(spark: SparkSession, records: DataFrame, root: str, publish_to: str = None) -> None:
    """Process all available input through every stage, in pipeline order."""
    layout = S.Layout(root)
    for stage in STAGES:
        S.run_to_end(stage(spark, records, layout, True))
    for query in publish_topics(spark, layout, publish_to, True) if publish_to else []:
        S.run_to_end(query)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--root", required=True, help="shared folder for outputs and checkpoints")
    parser.add_argument("--records", help="folder of raw topic records (Parquet)")
    parser.add_argument("--kafka-bootstrap", help="Kafka bootstrap servers")
    parser.add_argument("--start", default="earliest", type=parse_start,
                        help="where a first start begins: earliest, latest, offsets as JSON or a time like 2026-02-16T00:00")
    parser.add_argument("--publish-to", help="Kafka bootstrap servers that receive the derived streams as topics")
    parser.add_argument("--once", action="store_true", help="process available input, then stop")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("orderflow").getOrCreate()
    apply_unset(spark, STREAMING_CONF)
    records = (kafka_records(spark, args.kafka_bootstrap, args.start) if args.kafka_bootstrap
               else folder_records(spark, args.records, args.start, args.root))
    if args.once:
        run_once(spark, records, args.root, args.publish_to)
        return
    start_application(spark, records, args.root, args.publish_to)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
