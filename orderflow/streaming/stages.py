"""The streaming stages of the correlation application.

Every stage is a Structured Streaming query that reads the durable output
of the stage before it, so each can be stopped, restarted from its
checkpoint and scaled on its own:

  raw records --validation--> valid / rejected / quarantined
  valid checkouts + valid payments --interval join--> decisions
  decisions --> fulfilment, review, five-minute outcomes table, order status

Stages publish every micro-batch as atomic batch folders, which the stages
and subscribers after them follow. The order status table is the state of
its query: one row per order, read with current_order_status.

Time passes by event time, but never faster than records arrive: a row
dated far ahead waits for its time and doesn't make the others late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderflow import config as C
from orderflow.functions.timefmt import millis_to_timestamp
from orderflow.functions.money import exact_score, exact_sum_parts, finish_money_sum
from orderflow.operators import correlation, order_status, routing, validation
from orderflow.plans.stored import stored
from orderflow.schemas import (
    DECISION_SCHEMA,
    STAGED_CHECKOUT_SCHEMA,
    STAGED_DECISION_SCHEMA,
    STAGED_PAYMENT_SCHEMA,
)
from orderflow.sources import topics
from orderflow.streaming import publish as P
from orderflow.streaming import table


@dataclass
class Layout:
    """Folders of one deployment: stage outputs and query checkpoints."""

    root: str

    def out(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def read_published_stream(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Follow the batch folders a foreachBatch stage publishes."""
    return spark.readStream.schema(schema).parquet(P.batch_glob(folder))


def _published(df: DataFrame, folder: str, checkpoint: str, name: str, available_now: bool,
               key: str = None) -> StreamingQuery:
    """Publish a stream's batches; with a key, each batch has all rows of a key in one file."""
    def _each_batch(batch: DataFrame, batch_id: int) -> None:
        P.publish(batch.repartition(key) if key else batch, folder, batch_id)

    w = df.writeStream.foreachBatch(_each_batch).option("checkpointLocation", checkpoint).queryName(name)
    return _trigger(w, available_now).start()


def subscribe(rows: DataFrame, layout: Layout, subscriber: str, available_now: bool = True,
              from_now: bool = False) -> StreamingQuery:
    """Deliver a followed stream to a subscriber's own output, from its earliest row or from now on.

    From now on means: what is published when the subscription first starts is
    passed over, and all later batches are delivered once, also one that was
    being written at that moment. A subscriber that restarts goes on where it
    stopped. Cancelling it stops only its own query.
    """
    spark, begun = rows.sparkSession, layout.checkpoint(f"{subscriber}_begun")
    if from_now and not P.exists(spark, begun):
        w = rows.writeStream.foreachBatch(lambda batch, batch_id: None)
        run_to_end(_trigger(w.option("checkpointLocation", layout.checkpoint(subscriber)), True).start())
        P.make_folder(spark, begun)
    return _published(rows, layout.out(subscriber), layout.checkpoint(subscriber), subscriber, available_now)


def _multi_output(df: DataFrame, outputs, checkpoint: str, name: str, available_now: bool,
                  prepare=None) -> StreamingQuery:
    """Run one query whose micro-batches feed several published outputs.

    prepare: batch_df -> DataFrame computed once per batch and cached;
    outputs: list of (folder, prepared_df -> output_df).
    """
    def _each_batch(batch: DataFrame, batch_id: int) -> None:
        prepared = (prepare(batch) if prepare else batch).persist()
        try:
            for folder, build in outputs:
                P.publish(build(prepared), folder, batch_id)
        finally:
            prepared.unpersist()

    w = df.writeStream.foreachBatch(_each_batch).option("checkpointLocation", checkpoint).queryName(name)
    return _trigger(w, available_now).start()


# ---------------------------------------------------------------- validation

def checkout_topic_validation(spark: SparkSession, records: DataFrame, layout: Layout,
                              available_now: bool = True) -> StreamingQuery:
    """Raw checkout topic -> valid, rejected and quarantined checkouts."""
    src = records.where(F.col("topic") == C.CHECKOUT_TOPIC)

    def decoded(classified):
        return topics.decoded(classified, C.CHECKOUT_TOPIC)

    return _multi_output(src, [
        (layout.out("valid_checkouts"), lambda b: validation.valid_checkouts(decoded(b), ["record_ts"])),
        (layout.out("rejected_checkouts"), lambda b: validation.rejected_checkouts(decoded(b))),
        (layout.out("quarantine_checkouts"), topics.quarantined),
    ], layout.checkpoint("checkout_validation"), "checkout_validation", available_now,
        prepare=topics.classify)


def payment_topic_validation(spark: SparkSession, records: DataFrame, layout: Layout,
                             available_now: bool = True) -> StreamingQuery:
    """Raw payment topic -> valid payments and quarantined records."""
    src = records.where(F.col("topic") == C.PAYMENT_TOPIC)
    return _multi_output(src, [
        (layout.out("valid_payments"),
         lambda b: validation.valid_payments(topics.decoded(b, C.PAYMENT_TOPIC), ["record_ts"])),
        (layout.out("quarantine_payments"), topics.quarantined),
    ], layout.checkpoint("payment_validation"), "payment_validation", available_now,
        prepare=topics.classify)


def checkout_table_validation(spark: SparkSession, events: DataFrame, layout: Layout,
                              available_now: bool = True) -> StreamingQuery:
    """Checkout events -> valid, rejected, and rows without a usable event time."""
    return _multi_output(events, [
        (layout.out("valid_checkouts"), lambda b: validation.valid_checkouts(b, ["record_ts"])),
        (layout.out("rejected_checkouts"), validation.rejected_checkouts),
        (layout.out("quarantine_checkouts"), validation.unusable_checkouts),
    ], layout.checkpoint("checkout_validation"), "checkout_validation", available_now)


def payment_table_validation(spark: SparkSession, events: DataFrame, layout: Layout,
                             available_now: bool = True) -> StreamingQuery:
    """Payment events -> valid payments (failing payments are dropped)."""
    return _multi_output(events, [
        (layout.out("valid_payments"), lambda b: validation.valid_payments(b, ["record_ts"])),
    ], layout.checkpoint("payment_validation"), "payment_validation", available_now)


def valid_checkout_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_published_stream(spark, layout.out("valid_checkouts"), STAGED_CHECKOUT_SCHEMA)


def valid_payment_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_published_stream(spark, layout.out("valid_payments"), STAGED_PAYMENT_SCHEMA)


# ------------------------------------------------------------------ the join

def on_arrival_clock(rows: DataFrame, event_time: str, arrival: str, delay: str) -> DataFrame:
    """Rows with a watermark on event_time that future-dated rows can't move.

    The watermark follows the earlier of event and arrival time, so it trails
    real time, and applies to the event time: rows behind it are late, and state
    is kept until it has passed the event time of the state's rows.
    """
    timed = rows.withColumn("clock", F.least(event_time, arrival)).withWatermark("clock", delay)
    watermark = timed.schema["clock"].metadata
    return timed.select(*[F.col(c).alias(c, metadata=watermark) if c == event_time else F.col(c) for c in rows.columns])


def _with_arrival(rows: DataFrame) -> DataFrame:
    """Rows with record_ts, null where they don't tell when they arrived: event time then counts alone."""
    return rows if "record_ts" in rows.columns else rows.withColumn("record_ts", F.lit(None).cast("timestamp"))


def stream_decisions(valid_checkouts: DataFrame, valid_payments: DataFrame,
                     within_ms: int = C.MATCH_WITHIN_MS, grace_ms: int = C.JOIN_GRACE_MS,
                     bucket_ms: int = C.JOIN_BUCKET_MS) -> DataFrame:
    """Stream-stream interval join of the validated streams, decided.

    Both inputs carry a watermark of within + grace behind the newest event
    time that has also arrived: a row stays matchable while its partner may
    still arrive within the grace period, and join state is evicted after that.
    The grace bounds state; the match itself stays +-within_ms. record_ts of a
    decision is the later arrival of its two records.
    """
    delay = f"{(within_ms + grace_ms) // 1000} seconds"
    c = correlation.keyed_checkouts(_with_arrival(valid_checkouts), within_ms, bucket_ms, replicate=True,
                                    carry={"record_ts": "checkout_arrival"})
    p = correlation.keyed_payments(_with_arrival(valid_payments), within_ms, bucket_ms, replicate=False,
                                   carry={"record_ts": "payment_arrival"})
    pairs = correlation.pair(on_arrival_clock(c, "checkout_time", "checkout_arrival", delay),
                             on_arrival_clock(p, "payment_time", "payment_arrival", delay), within_ms, bucket_ms)
    return correlation.decide(pairs, [F.greatest("checkout_arrival", "payment_arrival").alias("record_ts")])


def decision_stage(spark: SparkSession, layout: Layout, available_now: bool = True) -> StreamingQuery:
    """Validated checkouts and payments -> durable decision pairs."""
    decisions = stream_decisions(valid_checkout_stream(spark, layout), valid_payment_stream(spark, layout))
    return _published(decisions, layout.out("decisions"), layout.checkpoint("decisions"), "decisions",
                      available_now, key="order_id")


def _routed_schema(spark: SparkSession, route) -> StructType:
    return route(spark.createDataFrame([], DECISION_SCHEMA)).schema


def decision_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_published_stream(spark, layout.out("decisions"), STAGED_DECISION_SCHEMA)


def fulfillment_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_published_stream(spark, layout.out("fulfillment"), _routed_schema(spark, routing.fulfillment_orders))


def review_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_published_stream(spark, layout.out("review"), _routed_schema(spark, routing.review_orders))


def written_decisions(spark: SparkSession, layout: Layout) -> DataFrame:
    """All decisions written so far, repaired ones included."""
    return P.read_published(spark, layout.out("decisions"), DECISION_SCHEMA)


def written_fulfillment(spark: SparkSession, layout: Layout) -> DataFrame:
    return P.read_published(spark, layout.out("fulfillment"), _routed_schema(spark, routing.fulfillment_orders))


def written_reviews(spark: SparkSession, layout: Layout) -> DataFrame:
    return P.read_published(spark, layout.out("review"), _routed_schema(spark, routing.review_orders))


def repair_decisions(spark: SparkSession, layout: Layout) -> int:
    """Add the decisions that the join lost to late records; returns how many.

    Run it when the decision stage has worked off its input. The batch join of
    all validated records is the complete result, and rows that it holds more
    often than the output are added as a batch of their own. The stages after
    follow that batch as any other, so each added decision is routed once. A
    second run finds nothing to add.
    """
    complete = correlation.payment_decisions(
        P.read_published(spark, layout.out("valid_checkouts"), STAGED_CHECKOUT_SCHEMA),
        P.read_published(spark, layout.out("valid_payments"), STAGED_PAYMENT_SCHEMA))
    missing = stored(complete.exceptAll(written_decisions(spark, layout)), "missing_decisions")
    found = missing.count()
    if found:
        earlier = P.published_batches(spark, layout.out("decisions"), P.REPAIR_PREFIX)
        P.publish(missing.repartition("order_id"), layout.out("decisions"), len(earlier), P.REPAIR_PREFIX)
    return found


# ------------------------------------------------------------- consumers

def fulfillment_stage(spark: SparkSession, layout: Layout, available_now: bool = True) -> StreamingQuery:
    """Decisions -> fulfilment records."""
    return _published(routing.fulfillment_orders(decision_stream(spark, layout)), layout.out("fulfillment"),
                      layout.checkpoint("fulfillment"), "fulfillment", available_now, key="order_id")


def review_stage(spark: SparkSession, layout: Layout, available_now: bool = True) -> StreamingQuery:
    """Decisions -> payment review records."""
    return _published(routing.review_orders(decision_stream(spark, layout)), layout.out("review"),
                      layout.checkpoint("review"), "review", available_now, key="order_id")


def stream_outcomes(decisions: DataFrame, size_ms: int = C.OUTCOME_WINDOW_MS,
                    grace_ms: int = C.OUTCOME_GRACE_MS) -> DataFrame:
    """Update-mode five-minute outcomes of a decision stream.

    The watermark trails the newest pair event time that has also arrived by the
    grace period: a window takes late pairs until the watermark passes its end,
    then its state is dropped and later pairs for it are ignored.
    """
    paired = _with_arrival(decisions).withColumn("pair_time", millis_to_timestamp(F.greatest("checkout_ts", "payment_ts")))
    timed = on_arrival_clock(paired, "pair_time", "record_ts", f"{grace_ms // 1000} seconds")
    paid = exact_sum_parts("paid_amount")
    agg = timed.groupBy(F.window("pair_time", f"{size_ms // 1000} seconds"), "shipping_city", "decision").agg(
        F.count(F.lit(1)).alias("order_count"),
        *[part.alias(f"paid_{name}") for name, part in paid.items()],
        F.avg(exact_score("fraud_score")).alias("score_mean"),
    )
    return agg.select(
        F.unix_millis(F.col("window.start")).alias("window_start"),
        F.unix_millis(F.col("window.end")).alias("window_end"),
        "shipping_city", "decision", "order_count",
        finish_money_sum(**{name: F.col(f"paid_{name}") for name in paid}).alias("total_payment_amount"),
        F.round("score_mean", 3).cast("double").alias("average_fraud_score"),
    )


def outcomes_stage(spark: SparkSession, layout: Layout, available_now: bool = True,
                   decisions: DataFrame = None, compact_every: int = None) -> StreamingQuery:
    """Decisions -> changelog of the five-minute outcomes table.

    compact_every: compact closed windows of the changelog every that many
    micro-batches, so snapshot reads stay bounded on a long-running table.
    """
    decisions = decision_stream(spark, layout) if decisions is None else decisions
    w = (stream_outcomes(decisions).writeStream.outputMode("update")
         .foreachBatch(table.publish_updates(layout.out("outcomes"), compact_every))
         .option("checkpointLocation", layout.checkpoint("outcomes")).queryName("outcomes"))
    return _trigger(w, available_now).start()


def stream_unpaid_alerts(valid_checkouts: DataFrame, valid_payments: DataFrame,
                         within_ms: int = C.MATCH_WITHIN_MS, grace_ms: int = C.JOIN_GRACE_MS,
                         bucket_ms: int = C.JOIN_BUCKET_MS) -> DataFrame:
    """Valid checkouts still unpaid once their interval and grace have passed.

    A left outer stream-stream interval join: a checkout that found no
    payment is emitted, once, when the watermark passes its interval. Each
    checkout row carries the single bucket of its own time and payments are
    replicated into the buckets their interval touches, so a checkout meets
    all its candidate payments in one bucket and is emitted at most once.
    """
    delay = f"{(within_ms + grace_ms) // 1000} seconds"
    cols = ["event_id", "event_ts", "order_id", "customer_id", "expected_amount", "currency",
            "shipping_city", "order_value_band"]
    c = _with_arrival(valid_checkouts).select(
        *cols,
        millis_to_timestamp("event_ts").alias("checkout_time"),
        F.floor(F.col("event_ts") / F.lit(bucket_ms)).alias("join_bucket"),
        F.col("record_ts").alias("checkout_arrival"),
    )
    p = correlation.keyed_payments(_with_arrival(valid_payments), within_ms, bucket_ms, replicate=True,
                                   carry={"record_ts": "payment_arrival"}) \
        .select("p_order_id", "payment_time", "p_join_bucket", "payment_arrival")
    c = on_arrival_clock(c, "checkout_time", "checkout_arrival", delay)
    p = on_arrival_clock(p, "payment_time", "payment_arrival", delay)
    joined = c.join(p, correlation.match_condition(within_ms), "leftOuter")
    return joined.where(F.col("p_order_id").isNull()).select(*cols)


def stream_first_copies(events: DataFrame, memory: str = "1 hour") -> DataFrame:
    """Drop redelivered records by event id, remembering ids for `memory` of arrival time.

    Rows without an event id pass through unchanged.
    """
    timed = events.withWatermark("record_ts", memory)
    first = timed.where(F.col("event_id").isNotNull()).dropDuplicatesWithinWatermark(["event_id"])
    return first.unionByName(timed.where(F.col("event_id").isNull()))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def order_status_stage(spark: SparkSession, layout: Layout, available_now: bool = True,
                       decisions: DataFrame = None) -> StreamingQuery:
    """Decisions -> the order status table, one row per order in the query's state.

    A batch reads and writes only the rows of its own orders, however large the
    table is. A batch that is replayed after a failure writes the same version of
    them again.
    """
    decisions = decision_stream(spark, layout) if decisions is None else decisions
    w = (order_status.status_state(decisions).writeStream.format("noop").outputMode("update")
         .option("checkpointLocation", layout.checkpoint("order_status")).queryName("order_status"))
    return _trigger(w, available_now).start()


def current_order_status(spark: SparkSession, layout: Layout) -> DataFrame:
    """The order status table as of the last finished micro-batch."""
    checkpoint = layout.checkpoint("order_status")
    if not P.list_names(spark, f"{checkpoint}/commits"):
        return order_status.current_status(spark.createDataFrame([], DECISION_SCHEMA))
    return order_status.stored_status(spark.read.format("statestore").load(checkpoint))
