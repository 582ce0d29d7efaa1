"""Runs of the streaming application over stored records.

Each run replays the stored tables in arrival order into a fresh folder
under the shared checkpoint folder (spark.checkpoint.dir), runs the
streaming stages after every slice with availableNow triggers, so every
slice is a micro-batch and every stage restarts from its checkpoint each
time, and returns the stage outputs as batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderflow.plans import core
from orderflow.plans.stored import stored
from orderflow.schemas import (
    CHECKOUT_TABLE_SCHEMA,
    DECISION_SCHEMA,
    PAYMENT_SCHEMA,
    PAYMENT_TABLE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    VALID_CHECKOUT_SCHEMA,
)
from orderflow.session import job_folder
from orderflow.sources import positions, replay, tables
from orderflow.streaming import publish as P
from orderflow.streaming import stages as S
from orderflow.streaming import derived, table

# Replays cut the history into this many arrival-ordered micro-batches.
SLICES = 3
TOPIC_STAGES = ["checkout_validation", "payment_validation", "decisions", "fulfillment", "review", "outcomes"]


@contextmanager
def replay_settings(spark: SparkSession):
    """One shuffle and state partition per core of the cluster, restoring the session after.

    Every micro-batch opens the state of every partition, so a replay of few
    batches gains nothing from more partitions than run at once.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _run(queries) -> None:
    for q in queries:
        S.run_to_end(q)


def _start_topic_stage(spark, layout, stage, records):
    if stage == "checkout_validation":
        return S.checkout_topic_validation(spark, records, layout)
    if stage == "payment_validation":
        return S.payment_topic_validation(spark, records, layout)
    if stage == "decisions":
        return S.decision_stage(spark, layout)
    if stage == "fulfillment":
        return S.fulfillment_stage(spark, layout)
    if stage == "review":
        return S.review_stage(spark, layout)
    if stage == "outcomes":
        return S.outcomes_stage(spark, layout)
    raise ValueError(stage)


# Stages that only depend on earlier waves run side by side.
TOPIC_WAVES = [["checkout_validation", "payment_validation"], ["decisions"], ["fulfillment", "review", "outcomes"]]


def _run_topic_waves(spark, layout, stages, source) -> None:
    for wave in TOPIC_WAVES:
        queries = []
        for stage in wave:
            if stage in stages:
                records = S.read_published_stream(spark, source, TOPIC_RECORD_SCHEMA)
                queries.append(_start_topic_stage(spark, layout, stage, records))
        _run(queries)


def topic_application_steps(spark: SparkSession, records: DataFrame, layout: S.Layout, stages=TOPIC_STAGES,
                            slices: int = SLICES, cuts: list = None) -> Iterator[int]:
    """Replay raw topic records and run the given stages after every slice; yields once they are done.

    Stages run in waves: a wave's queries run side by side and only start
    once the waves feeding them have finished the slice; every slice
    restarts each stage from its checkpoint. cuts: broker times, in
    microseconds, at which the slices begin.
    """
    source = layout.out("topic_source")
    for i in replay.replay(records, source, "record_ts", slices, cuts):
        with replay_settings(spark):
            _run_topic_waves(spark, layout, stages, source)
        yield i


def run_topic_application(spark: SparkSession, base: str, layout: S.Layout, stages=TOPIC_STAGES,
                          slices: int = SLICES, restart_rounds: int = 0, start: positions.Start = "earliest") -> S.Layout:
    """Replay topic_records from a start on and run the given stages after every slice.

    With restart_rounds, every stage is started that many more times after the
    last slice with no new input, which must change no output.
    """
    records = tables.topic_records(spark, base)
    if start != "earliest":
        records = positions.records_from(records, positions.fixed_offsets(spark, layout.out("start"), records, start))
    for _ in topic_application_steps(spark, records, layout, stages, slices):
        pass
    with replay_settings(spark):
        for _ in range(restart_rounds):
            _run_topic_waves(spark, layout, stages, layout.out("topic_source"))
    return layout


def run_table_application(spark: SparkSession, base: str, layout: S.Layout, waves,
                          slices: int = SLICES) -> S.Layout:
    """Replay checkout_events and payment_events together and run the stages.

    waves: lists of stage functions (checkouts, payments) -> query; the
    stages of a wave run side by side after the previous wave finished.
    """
    c_src, p_src = layout.out("checkout_source"), layout.out("payment_source")
    c_tab, p_tab = tables.checkout_events(spark, base), tables.payment_events(spark, base)
    with replay_settings(spark):
        for _ in replay.replay_together([c_tab, p_tab], [c_src, p_src], "record_ts", slices):
            for wave in waves:
                queries = []
                for stage in wave:
                    checkouts = S.read_published_stream(spark, c_src, CHECKOUT_TABLE_SCHEMA)
                    payments = S.read_published_stream(spark, p_src, PAYMENT_TABLE_SCHEMA)
                    queries.append(stage(checkouts, payments))
                _run(queries)
    return layout


def _layout(spark: SparkSession, job: str) -> S.Layout:
    return S.Layout(job_folder(spark, job))


# ------------------------------------------------------- topic-record jobs

def checkout_validation_job(spark: SparkSession, base: str) -> DataFrame:
    """Valid checkouts of the checkout topic, validated as a stream."""
    layout = run_topic_application(spark, base, _layout(spark, "checkout_validation_job"),
                                   ["checkout_validation"])
    return P.read_published(spark, layout.out("valid_checkouts"), VALID_CHECKOUT_SCHEMA)


def payment_validation_job(spark: SparkSession, base: str) -> DataFrame:
    """Valid payments of the payment topic, validated as a stream."""
    layout = run_topic_application(spark, base, _layout(spark, "payment_validation_job"),
                                   ["payment_validation"])
    return P.read_published(spark, layout.out("valid_payments"), PAYMENT_SCHEMA)


def order_payment_decision_job(spark: SparkSession, base: str) -> DataFrame:
    """Decision pairs of the topics, joined as streams."""
    layout = run_topic_application(spark, base, _layout(spark, "order_payment_decision_job"),
                                   TOPIC_STAGES[:3])
    return S.written_decisions(spark, layout)


def fulfillment_routing_job(spark: SparkSession, base: str) -> DataFrame:
    """Fulfilment records routed from the streamed decisions."""
    layout = run_topic_application(spark, base, _layout(spark, "fulfillment_routing_job"),
                                   TOPIC_STAGES[:3] + ["fulfillment"])
    return S.written_fulfillment(spark, layout)


def payment_review_routing_job(spark: SparkSession, base: str) -> DataFrame:
    """Review records routed from the streamed decisions."""
    layout = run_topic_application(spark, base, _layout(spark, "payment_review_routing_job"),
                                   TOPIC_STAGES[:3] + ["review"])
    return S.written_reviews(spark, layout)


def payment_outcomes_table_job(spark: SparkSession, base: str) -> DataFrame:
    """The live five-minute outcomes table after the whole topic is processed."""
    layout = run_topic_application(spark, base, _layout(spark, "payment_outcomes_table_job"),
                                   TOPIC_STAGES[:3] + ["outcomes"])
    return table.snapshot(spark, layout.out("outcomes"))


def checkout_payment_correlation_app(spark: SparkSession, base: str) -> DataFrame:
    """The whole application over the topics; returns the fulfilment output."""
    layout = run_topic_application(spark, base, _layout(spark, "checkout_payment_correlation_app"),
                                   TOPIC_STAGES, restart_rounds=1)
    return S.written_fulfillment(spark, layout)


def outcomes_pull_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """A one-off read of the outcomes table kept by the application."""
    layout = run_topic_application(spark, base, _layout(spark, "outcomes_pull_snapshot"), TOPIC_STAGES)
    return table.snapshot(spark, layout.out("outcomes"))


PUSH_DECISION_COLUMNS = ["order_id", "checkout_event_id", "payment_event_id", "paid_amount",
                         "payment_status", "shipping_city", "checkout_ts", "payment_ts",
                         "payment_latency_ms", "decision", "is_fulfillment_ready"]


def follow_decisions(spark: SparkSession, layout: S.Layout, subscriber: str, available_now: bool = True,
                     from_now: bool = False):
    """Subscribe to the decisions output from its earliest row, or from now on."""
    rows = S.decision_stream(spark, layout).select(*PUSH_DECISION_COLUMNS)
    return S.subscribe(rows, layout, subscriber, available_now, from_now)


def follow_fulfillment(spark: SparkSession, layout: S.Layout, subscriber: str, available_now: bool = True,
                       from_now: bool = False):
    """Subscribe to the fulfilment output from its earliest row, or from now on."""
    return S.subscribe(S.fulfillment_stream(spark, layout), layout, subscriber, available_now, from_now)


def follow_review(spark: SparkSession, layout: S.Layout, subscriber: str, available_now: bool = True,
                  from_now: bool = False):
    """Subscribe to the review output from its earliest row, or from now on."""
    return S.subscribe(S.review_stream(spark, layout), layout, subscriber, available_now, from_now)


def follow_outcome_updates(spark: SparkSession, layout: S.Layout, subscriber: str, available_now: bool = True,
                           from_now: bool = False):
    """Subscribe to the outcomes table's published updates."""
    updates = S.read_published_stream(spark, layout.out("outcomes"), table.CHANGELOG_SCHEMA)
    return S.subscribe(table.decode_changelog(updates), layout, subscriber, available_now, from_now)


def decisions_push_follow(spark: SparkSession, base: str) -> DataFrame:
    """Every decision delivered to a subscriber that replays from the start."""
    layout = run_topic_application(spark, base, _layout(spark, "decisions_push_follow"), TOPIC_STAGES[:3])
    with replay_settings(spark):
        S.run_to_end(follow_decisions(spark, layout, "decision_subscriber"))
    schema = S.decision_stream(spark, layout).select(*PUSH_DECISION_COLUMNS).schema
    return P.read_published(spark, layout.out("decision_subscriber"), schema)


def outcomes_push_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Every outcomes update delivered to a subscriber, with its update_seq."""
    layout = run_topic_application(spark, base, _layout(spark, "outcomes_push_changelog"),
                                   TOPIC_STAGES[:3] + ["outcomes"])
    with replay_settings(spark):
        S.run_to_end(follow_outcome_updates(spark, layout, "outcome_subscriber"))
    return P.read_published(spark, layout.out("outcome_subscriber"),
                            table.decode_changelog(spark.createDataFrame([], table.CHANGELOG_SCHEMA)).schema)


#: The time from which the jobs below take the topics' records, unless told otherwise.
RECENT = datetime(2026, 2, 16, tzinfo=timezone.utc)
ROUTED_COLUMNS = ["order_id", "customer_id", "customer_name", "customer_email", "payment_id", "paid_amount", "next_action"]


def routed_orders_push_follow(spark: SparkSession, base: str, since: datetime = RECENT) -> DataFrame:
    """Orders routed to fulfilment or review after a subscription that began when records of that time came in."""
    layout = _layout(spark, "routed_orders_push_follow")
    follow = {"fulfillment_orders": follow_fulfillment, "review_orders": follow_review}
    steps = topic_application_steps(spark, tables.topic_records(spark, base), layout, TOPIC_STAGES[:5],
                                    cuts=[int(since.timestamp()) * 10**6])
    for _ in steps:
        _run([start(spark, layout, name, from_now=True) for name, start in follow.items()])
    delivered = [
        P.read_published(spark, layout.out(name), written(spark, layout).schema).select(F.lit(name).alias("output"), *ROUTED_COLUMNS)
        for name, written in {"fulfillment_orders": S.written_fulfillment, "review_orders": S.written_reviews}.items()
    ]
    return delivered[0].unionByName(delivered[1])


def correlation_replay_from_position(spark: SparkSession, base: str, start: positions.Start = RECENT) -> DataFrame:
    """Decisions of a new run of the whole application over the records from a start on."""
    layout = run_topic_application(spark, base, _layout(spark, "correlation_replay"), start=start)
    return S.written_decisions(spark, layout)


def derived_topics_publish(spark: SparkSession, base: str) -> DataFrame:
    """All records written to the topics of the application's derived streams."""
    layout = run_topic_application(spark, base, _layout(spark, "derived_topics_publish"))
    with replay_settings(spark):
        _run(derived.publish_to_folders(spark, layout))
    return derived.written_records(spark, layout)


def late_decision_repair_job(spark: SparkSession, base: str) -> DataFrame:
    """The decisions output after the pairs that it had lost to late records were added and routed."""
    layout = run_topic_application(spark, base, _layout(spark, "late_decision_repair_job"), TOPIC_STAGES[:5])
    S.repair_decisions(spark, layout)
    with replay_settings(spark):
        _run_topic_waves(spark, layout, TOPIC_STAGES[3:5], layout.out("topic_source"))
    return S.written_decisions(spark, layout)


# ------------------------------------------------------- event-table jobs

def _validate_tables(spark, layout):
    def stage_c(checkouts, payments):
        return S.checkout_table_validation(spark, checkouts, layout)

    def stage_p(checkouts, payments):
        return S.payment_table_validation(spark, payments, layout)

    return [stage_c, stage_p]


def stream_valid_checkouts(spark: SparkSession, base: str) -> DataFrame:
    """Valid checkouts of the checkout table read as a stream."""
    layout = _layout(spark, "stream_valid_checkouts")
    run_table_application(spark, base, layout, [_validate_tables(spark, layout)[:1]])
    return P.read_published(spark, layout.out("valid_checkouts"), VALID_CHECKOUT_SCHEMA)


def _join_stage(spark, layout):
    def stage(checkouts, payments):
        return S.decision_stage(spark, layout)
    return stage


def stream_interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Decision pairs of the event tables joined as streams."""
    layout = _layout(spark, "stream_interval_join")
    run_table_application(spark, base, layout, [_validate_tables(spark, layout), [_join_stage(spark, layout)]])
    return S.written_decisions(spark, layout).select(
        "order_id", "checkout_event_id", "payment_event_id", "paid_amount", "expected_amount",
        "shipping_city", "checkout_ts", "payment_ts", "payment_latency_ms", "decision",
        "is_fulfillment_ready")


def stream_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute outcomes kept live from the streamed decisions of the event tables."""
    layout = _layout(spark, "stream_outcomes")

    def outcomes(checkouts, payments):
        return S.outcomes_stage(spark, layout)

    run_table_application(spark, base, layout,
                          [_validate_tables(spark, layout), [_join_stage(spark, layout)], [outcomes]])
    return table.snapshot(spark, layout.out("outcomes"))


_ALERT_SCHEMA = StructType([f for f in VALID_CHECKOUT_SCHEMA.fields if f.name in (
    "event_id", "event_ts", "order_id", "customer_id", "expected_amount", "currency", "shipping_city",
    "order_value_band")])


def stream_unmatched_checkout_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for valid checkouts left unpaid past their interval and grace."""
    layout = _layout(spark, "stream_unmatched_checkout_alerts")

    def alerts(checkouts, payments):
        rows = S.stream_unpaid_alerts(S.valid_checkout_stream(spark, layout), S.valid_payment_stream(spark, layout))
        return S.subscribe(rows, layout, "alerts")

    run_table_application(spark, base, layout, [_validate_tables(spark, layout), [alerts]])
    return P.read_published(spark, layout.out("alerts"), _ALERT_SCHEMA)


def stream_dedup_events(spark: SparkSession, base: str) -> DataFrame:
    """Checkout events with redeliveries dropped within an hour of arrival."""
    layout = _layout(spark, "stream_dedup_events")

    def dedup(checkouts, payments):
        return S.subscribe(S.stream_first_copies(checkouts), layout, "dedup")

    run_table_application(spark, base, layout, [[dedup]])
    return P.read_published(spark, layout.out("dedup"), CHECKOUT_TABLE_SCHEMA)


# ---------------------------------------------------- changelog of the table

_TIMED_DECISIONS = StructType(DECISION_SCHEMA.fields + [StructField("pair_ts", LongType())])


def write_outcome_changelog(spark: SparkSession, decisions: DataFrame, layout: S.Layout,
                            slices: int = SLICES, compact_every: int = None) -> None:
    """Feed decisions, in pair event-time order, through the outcomes stage."""
    source = layout.out("decision_source")
    ordered = decisions.withColumn("pair_ts", F.greatest("checkout_ts", "payment_ts"))
    with replay_settings(spark):
        for _ in replay.replay(ordered, source, "pair_ts", slices):
            stream = S.read_published_stream(spark, source, _TIMED_DECISIONS)
            S.run_to_end(S.outcomes_stage(spark, layout, decisions=stream, compact_every=compact_every))


def table_changelog_sink(spark: SparkSession, base: str) -> DataFrame:
    """Changelog records of the outcomes table built from the event tables."""
    layout = _layout(spark, "table_changelog_sink")
    write_outcome_changelog(spark, stored(core.payment_decisions(spark, base), "decisions"), layout)
    return P.read_published(spark, layout.out("outcomes"), table.CHANGELOG_SCHEMA)


def outcomes_changelog_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The outcomes changelog after compacting closed windows, as table rows."""
    layout = _layout(spark, "outcomes_changelog_compaction")
    decisions = stored(core.payment_decisions(spark, base), "decisions")
    write_outcome_changelog(spark, decisions, layout)
    newest = decisions.agg(F.max(F.greatest("checkout_ts", "payment_ts"))).first()[0]
    if newest is not None:
        table.compact(spark, layout.out("outcomes"), newest)
    return table.snapshot(spark, layout.out("outcomes"))


def order_status_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Order status kept by upserting decision batches, in payment-time order."""
    layout = _layout(spark, "order_status_upsert")
    source = layout.out("decision_source")
    decisions = stored(core.payment_decisions(spark, base), "decisions")
    with replay_settings(spark):
        for _ in replay.replay(decisions, source, "payment_ts", SLICES):
            stream = S.read_published_stream(spark, source, DECISION_SCHEMA)
            S.run_to_end(S.order_status_stage(spark, layout, decisions=stream))
    return S.current_order_status(spark, layout)


def stream_order_status_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Order status kept live from the streamed decisions of the event tables."""
    layout = _layout(spark, "stream_order_status_upsert")

    def status(checkouts, payments):
        return S.order_status_stage(spark, layout)

    run_table_application(spark, base, layout, [_validate_tables(spark, layout), [_join_stage(spark, layout)], [status]])
    return S.current_order_status(spark, layout)
