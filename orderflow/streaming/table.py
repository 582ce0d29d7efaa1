"""The five-minute outcomes table as a changelog of published updates.

Each micro-batch of the update-mode aggregate publishes the groups it
changed as changelog records: a composite JSON key (shipping_city and
decision), the window bounds, a JSON value with the measures, and
update_seq, the micro-batch id. The table is rebuilt by taking, per key
and window, the record with the largest update_seq; a snapshot read only
sees fully published batches, and a replayed batch publishes nothing new.

Compaction rewrites the records of closed windows as one record per key
into a compacted folder `c<N>` covering batches up to N, published by one
atomic rename; readers use the newest compacted folder plus the batches
after it, so they see either the old or the new files, never both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderflow import config as C
from orderflow.schemas import OUTCOME_COLUMNS
from orderflow.streaming import publish as P

CHANGELOG_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("window_start", LongType()),
    StructField("window_end", LongType()),
    StructField("value", StringType()),
    StructField("update_seq", LongType()),
])
KEY_SCHEMA = "shipping_city STRING, decision STRING"
VALUE_SCHEMA = "order_count BIGINT, total_payment_amount DOUBLE, average_fraud_score DOUBLE"
_NULLS = {"ignoreNullFields": "false"}


def to_changelog(outcomes: DataFrame, update_seq: int) -> DataFrame:
    """Outcome rows as changelog records of one update batch."""
    return outcomes.select(
        F.to_json(F.struct("shipping_city", "decision"), _NULLS).alias("key"),
        "window_start", "window_end",
        F.to_json(F.struct("order_count", "total_payment_amount", "average_fraud_score"), _NULLS).alias("value"),
        F.lit(update_seq).cast("long").alias("update_seq"),
    )


def decode_changelog(records: DataFrame) -> DataFrame:
    """Changelog records back in outcome columns, keeping update_seq."""
    return records.select(
        "window_start", "window_end",
        F.from_json("key", KEY_SCHEMA).alias("k"),
        F.from_json("value", VALUE_SCHEMA).alias("v"),
        "update_seq",
    ).select("window_start", "window_end", "k.shipping_city", "k.decision", "v.order_count",
             "v.total_payment_amount", "v.average_fraud_score", "update_seq")


def publish_updates(folder: str, compact_every: int = None, grace_ms: int = C.OUTCOME_GRACE_MS):
    """foreachBatch function publishing each batch of updated groups once.

    With compact_every, every that many batches the changelog is compacted.
    The newest pair event time is bounded from below by the latest window
    start updated in the batch (each updated window holds a pair at least
    that late), so compaction never closes a window that is still open.
    """
    def _publish(batch: DataFrame, batch_id: int) -> None:
        P.publish(to_changelog(batch, batch_id), folder, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            newest = batch.agg(F.max("window_start")).first()[0]
            if newest is not None:
                compact(batch.sparkSession, folder, newest, grace_ms)
    return _publish


def _latest_compaction(spark: SparkSession, folder: str):
    done = P.published_batches(spark, folder, P.COMPACT_PREFIX)
    return done[-1] if done else None


def changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The changelog as readers see it: the newest compaction plus later batches."""
    last = _latest_compaction(spark, folder)
    later = P.read_published(spark, folder, CHANGELOG_SCHEMA, after=-1 if last is None else last)
    if last is None:
        return later
    base = spark.read.schema(CHANGELOG_SCHEMA).parquet(f"{folder}/{P.batch_name(last, P.COMPACT_PREFIX)}")
    return base.unionByName(later)


def latest_per_key(records: DataFrame) -> DataFrame:
    """Per (key, window_start) the record with the largest update_seq."""
    return (
        records.groupBy("key", "window_start")
        .agg(F.max_by(F.struct("window_end", "value", "update_seq"), "update_seq").alias("r"))
        .select("key", "window_start", "r.window_end", "r.value", "r.update_seq")
    )


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of the table: latest published values per group."""
    rows = decode_changelog(latest_per_key(changelog(spark, folder)))
    return rows.select(*OUTCOME_COLUMNS)


def compact(spark: SparkSession, folder: str, newest_event_ms: int,
            grace_ms: int = C.OUTCOME_GRACE_MS) -> int:
    """Rewrite closed windows as one record per key; returns the covered batch id.

    A window is closed once the newest pair event time seen is more than
    grace_ms past its end. Open windows keep all their records.
    """
    batches = P.published_batches(spark, folder)
    last = _latest_compaction(spark, folder)
    if not batches or (last is not None and batches[-1] <= last):
        return last if last is not None else -1
    upto = batches[-1]
    current = changelog(spark, folder).where(F.col("update_seq") <= upto)
    closed = F.col("window_end") + F.lit(grace_ms) < F.lit(newest_event_ms)
    compacted = latest_per_key(current.where(closed)).unionByName(current.where(~closed))
    P.publish(compacted, folder, upto, P.COMPACT_PREFIX)
    return upto
