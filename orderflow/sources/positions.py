"""Where a run over the raw topics begins: their earliest records, new ones, offsets or a time.

A start is resolved once to an offset per topic and partition. From there on every
record counts, whatever its own time.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.streaming import publish as P

#: "earliest", "latest", {topic: {partition: offset}} or a broker time.
Start = str | dict | datetime

OFFSETS = "topic string, kafka_partition int, first_offset long"


def parse_start(text: str) -> Start:
    """A start as given on a command line: earliest, latest, offsets as JSON or a time in ISO format (UTC by default)."""
    if text in ("earliest", "latest"):
        return text
    if text.startswith("{"):
        return {topic: {int(p): int(o) for p, o in parts.items()} for topic, parts in json.loads(text).items()}
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def first_offsets(records: DataFrame, start: Start) -> DataFrame:
    """The first offset to read of each topic and partition; one that is missing is read from its earliest record.

    For a time it is the smallest offset whose record_ts is at or after that time, or
    the next one to come where there is none.
    """
    spark = records.sparkSession
    if start == "earliest":
        return spark.createDataFrame([], OFFSETS)
    if isinstance(start, dict):
        rows = [(topic, partition, offset) for topic, parts in start.items() for partition, offset in parts.items()]
        return spark.createDataFrame(rows, OFFSETS)
    following = F.max("kafka_offset") + 1
    if isinstance(start, datetime):
        reached = F.when(F.unix_micros("record_ts") >= int(start.timestamp()) * 10**6 + start.microsecond, F.col("kafka_offset"))
        following = F.coalesce(F.min(reached), following)
    elif start != "latest":
        raise ValueError(f"unknown start: {start}")
    return records.groupBy("topic", "kafka_partition").agg(following.alias("first_offset"))


def fixed_offsets(spark: SparkSession, folder: str, records: DataFrame, start: Start) -> DataFrame:
    """first_offsets as resolved when folder was first used, so that a restart begins nowhere else."""
    P.publish(first_offsets(records, start).coalesce(1), folder, 0)
    return P.read_published(spark, folder, OFFSETS)


def records_from(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """The records, of a table or a stream, from the given offsets on.

    offsets has a row per partition of the topics, which is little enough to broadcast.
    """
    joined = records.join(F.broadcast(offsets), ["topic", "kafka_partition"], "left")
    kept = F.col("first_offset").isNull() | (F.col("kafka_offset") >= F.col("first_offset"))
    return joined.where(kept).select(*records.columns)
