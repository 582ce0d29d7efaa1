"""Streaming stages: parity with batch, allowed lateness error, restarts and the changelog."""

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.functions.timefmt import lateness_ms
from orderflow.operators import correlation, outcomes, routing, validation
from orderflow.plans import core
from orderflow.schemas import (
    DECISION_COLUMNS,
    DECISION_SCHEMA,
    OUTCOME_COLUMNS,
    PAYMENT_SCHEMA,
    QUARANTINE_SCHEMA,
    REJECTED_CHECKOUT_SCHEMA,
    VALID_CHECKOUT_SCHEMA,
)
from orderflow.session import job_folder
from orderflow.sources import tables, topics
from orderflow.streaming import publish as P
from orderflow.streaming import runs, stages as S, table

from .conftest import scale_dir


def bag(df, cols=None):
    return Counter(map(tuple, (df.select(*cols) if cols else df).collect()))


def within(got: Counter, upper: Counter, lower: Counter):
    assert not (got - upper), f"rows beyond the batch result: {list(got - upper)[:2]}"
    assert not (lower - got), f"on-time rows missing: {list(lower - got)[:2]}"


@pytest.fixture(scope="module")
def topic_app(spark):
    base = scale_dir("sf0.01")
    layout = S.Layout(job_folder(spark, "test_topic_app"))
    runs.run_topic_application(spark, base, layout, slices=3, restart_rounds=1)
    return base, layout


def _decoded(spark, base, topic, max_late_ms=None):
    rec = tables.topic_records(spark, base)
    d = topics.decoded(topics.classify(rec), topic)
    if max_late_ms is not None:
        d = d.where(lateness_ms("record_ts", "event_ts") <= max_late_ms)
    return d.drop("kafka_partition", "kafka_offset", "record_ts")


def test_topic_validation_equals_batch(spark, topic_app):
    base, layout = topic_app
    checkouts = _decoded(spark, base, "shop.checkout.v1")
    payments = _decoded(spark, base, "shop.payment.v1")
    valid = P.read_published(spark, layout.out("valid_checkouts"), VALID_CHECKOUT_SCHEMA)
    rejected = P.read_published(spark, layout.out("rejected_checkouts"), REJECTED_CHECKOUT_SCHEMA)
    quarantine = P.read_published(spark, layout.out("quarantine_checkouts"), QUARANTINE_SCHEMA)
    assert bag(valid) == bag(validation.valid_checkouts(checkouts))
    assert bag(rejected) == bag(validation.rejected_checkouts(checkouts))
    rec = tables.topic_records(spark, base)
    want_q = topics.quarantine_undecodable_records(rec.where("topic = 'shop.checkout.v1'"))
    assert bag(quarantine) == bag(want_q)
    n_topic = rec.where("topic = 'shop.checkout.v1'").count()
    assert valid.count() + rejected.count() + quarantine.count() == n_topic
    vp = P.read_published(spark, layout.out("valid_payments"), PAYMENT_SCHEMA)
    assert bag(vp) == bag(validation.valid_payments(payments))


def test_topic_decisions_within_allowed_error(spark, topic_app):
    base, layout = topic_app
    got = bag(S.written_decisions(spark, layout))

    def batch(max_late):
        c = validation.valid_checkouts(_decoded(spark, base, "shop.checkout.v1", max_late))
        p = validation.valid_payments(_decoded(spark, base, "shop.payment.v1", max_late))
        return bag(correlation.payment_decisions(c, p))

    within(got, batch(None), batch(600_000))
    fulfil = S.written_fulfillment(spark, layout)
    review = S.written_reviews(spark, layout)
    decisions = S.written_decisions(spark, layout)
    assert bag(fulfil, fulfil.columns) == bag(routing.fulfillment_orders(decisions))
    assert bag(review, review.columns) == bag(routing.review_orders(decisions))
    assert fulfil.count() + review.count() == sum(got.values())


def test_topic_outcomes_table_within_allowed_error(spark, topic_app):
    base, layout = topic_app
    snap = table.snapshot(spark, layout.out("outcomes"))
    assert snap.columns == OUTCOME_COLUMNS
    written = S.written_decisions(spark, layout)
    full = {tuple(r[:4]): r for r in outcomes.windowed_outcomes(written).collect()}
    got = {tuple(r[:4]): r for r in snap.collect()}
    c = validation.valid_checkouts(_decoded(spark, base, "shop.checkout.v1", 60_000))
    p = validation.valid_payments(_decoded(spark, base, "shop.payment.v1", 60_000))
    on_time = {tuple(r[:4]): r for r in outcomes.windowed_outcomes(correlation.payment_decisions(c, p)).collect()}
    assert set(on_time) <= set(got) <= set(full)
    for k, r in got.items():
        assert on_time.get(k, [0] * 5)[4] <= r["order_count"] <= full[k]["order_count"]
    assert sum(r["order_count"] for r in got.values()) <= written.count()


def test_restart_changes_nothing(spark, topic_app):
    base, layout = topic_app
    written = [S.written_decisions, S.written_fulfillment, S.written_reviews]
    before = [rows(spark, layout).count() for rows in written]
    batches = P.published_batches(spark, layout.out("outcomes"))
    snap = bag(table.snapshot(spark, layout.out("outcomes")))
    with runs.replay_settings(spark):
        for stage in runs.TOPIC_STAGES:
            records = S.read_published_stream(spark, layout.out("topic_source"), runs.TOPIC_RECORD_SCHEMA)
            S.run_to_end(runs._start_topic_stage(spark, layout, stage, records))
    assert [rows(spark, layout).count() for rows in written] == before
    assert bag(table.snapshot(spark, layout.out("outcomes"))) == snap
    assert P.published_batches(spark, layout.out("outcomes"))[: len(batches)] == batches


def test_push_subscribers_replay_everything(spark, topic_app):
    base, layout = topic_app
    with runs.replay_settings(spark):
        S.run_to_end(runs.follow_decisions(spark, layout, "sub_decisions"))
        S.run_to_end(runs.follow_outcome_updates(spark, layout, "sub_outcomes"))
    decisions = S.written_decisions(spark, layout)
    pushed = P.read_published(spark, layout.out("sub_decisions"), DECISION_SCHEMA)
    assert bag(pushed, runs.PUSH_DECISION_COLUMNS) == bag(decisions, runs.PUSH_DECISION_COLUMNS)
    updates = P.read_published(spark, layout.out("sub_outcomes"), table.decode_changelog(
        spark.createDataFrame([], table.CHANGELOG_SCHEMA)).schema)
    latest = updates.groupBy("window_start", "shipping_city", "decision").agg(
        F.max_by(F.struct(*OUTCOME_COLUMNS), "update_seq").alias("r")).select("r.*")
    assert bag(latest) == bag(table.snapshot(spark, layout.out("outcomes")))


def test_changelog_law_and_replayed_batch(spark):
    base = scale_dir("sf0.01")
    records = runs.table_changelog_sink(spark, base)
    assert records.columns == ["key", "window_start", "window_end", "value", "update_seq"]
    latest = table.decode_changelog(table.latest_per_key(records)).select(*OUTCOME_COLUMNS)
    assert bag(latest) == bag(core.payment_outcomes(spark, base))
    folder = job_folder(spark, "test_replayed_batch")
    one = records.limit(3)
    assert P.publish(one, folder, 7) is True
    assert P.publish(one, folder, 7) is False
    assert P.read_published(spark, folder, table.CHANGELOG_SCHEMA).count() == 3


def test_compaction_keeps_table_and_bounds_records(spark):
    base = scale_dir("sf0.01")
    assert bag(runs.outcomes_changelog_compaction(spark, base)) == bag(core.payment_outcomes(spark, base))
    layout = S.Layout(job_folder(spark, "test_compaction"))
    decisions = core.payment_decisions(spark, base)
    runs.write_outcome_changelog(spark, decisions, layout, slices=4)
    folder = layout.out("outcomes")
    newest = decisions.agg(F.max(F.greatest("checkout_ts", "payment_ts"))).first()[0]
    upto = table.compact(spark, folder, newest)
    assert upto == P.published_batches(spark, folder)[-1]
    view = table.changelog(spark, folder)
    closed = view.where(F.col("window_end") + 120_000 < newest)
    assert closed.groupBy("key", "window_start").count().where("count > 1").count() == 0
    assert bag(table.snapshot(spark, folder)) == bag(core.payment_outcomes(spark, base))


def test_stream_interval_join_within_allowed_error(spark):
    base = scale_dir("odd")
    got = bag(runs.stream_interval_join(spark, base))
    cols = ["order_id", "checkout_event_id", "payment_event_id", "paid_amount", "expected_amount",
            "shipping_city", "checkout_ts", "payment_ts", "payment_latency_ms", "decision", "is_fulfillment_ready"]

    def batch(max_late):
        c, p = tables.checkout_events(spark, base), tables.payment_events(spark, base)
        if max_late is not None:
            c = c.where(lateness_ms("record_ts", "event_ts") <= max_late)
            p = p.where(lateness_ms("record_ts", "event_ts") <= max_late)
        return bag(correlation.payment_decisions(validation.valid_checkouts(c), validation.valid_payments(p)), cols)

    within(got, batch(None), batch(600_000))


def test_stream_valid_checkouts_equals_batch(spark):
    base = scale_dir("odd")
    assert bag(runs.stream_valid_checkouts(spark, base)) == bag(core.valid_checkouts(spark, base))


def test_stream_dedup_guarantee(spark):
    base = scale_dir("odd")
    out = runs.stream_dedup_events(spark, base).collect()
    src = tables.checkout_events(spark, base)
    ids = {r[0] for r in src.where("event_id IS NOT NULL").select("event_id").distinct().collect()}
    assert {r["event_id"] for r in out if r["event_id"] is not None} == ids
    assert sum(1 for r in out if r["event_id"] is None) == src.where("event_id IS NULL").count()
    by_id = {}
    for r in out:
        if r["event_id"] is not None:
            by_id.setdefault(r["event_id"], []).append(r["record_ts"])
    for times in by_id.values():
        times.sort()
        assert all((b - a).total_seconds() > 3600 for a, b in zip(times, times[1:]))
    src_rows = bag(src)
    assert not (Counter(map(tuple, out)) - src_rows)


def test_unpaid_alerts_guarantee(spark):
    base = scale_dir("odd")
    got = bag(runs.stream_unmatched_checkout_alerts(spark, base))
    c, p = tables.checkout_events(spark, base), tables.payment_events(spark, base)
    vc, vp = validation.valid_checkouts(c), validation.valid_payments(p)
    from orderflow.operators import matching
    cols = ["event_id", "event_ts", "order_id", "customer_id", "expected_amount", "currency",
            "shipping_city", "order_value_band"]
    on_time = lateness_ms("record_ts", "event_ts") <= 600_000
    must = bag(matching.checkouts_in_pairs(validation.valid_checkouts(c.where(on_time)), vp, matched=False), cols)
    unmatched_all = matching.checkouts_in_pairs(vc, vp, matched=False)
    must = must & bag(unmatched_all, cols)
    never = bag(matching.checkouts_in_pairs(validation.valid_checkouts(c.where(on_time)),
                                            validation.valid_payments(p.where(on_time))), cols)
    assert not (must - got)
    assert not (got & never)
    assert not (got - bag(vc, cols))


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def test_join_lateness_script(spark):
    """Payments 1 to 9 minutes behind the newest event time still join; 15 minutes does not."""
    root = job_folder(spark, "test_join_lateness")
    layout = S.Layout(root)
    m = 60_000

    def checkout(name, minute):
        return (f"c_{name}", minute * m, name, "cust", None, None, "STANDARD", "p", None, None, 1, 100.0, 0.0,
                100.0, "INR", "city", "WEB", "STANDARD")

    def payment(name, minute):
        return (f"p_{name}", minute * m, name, f"pay_{name}", "UPI", "AUTHORIZED", 100.0, "INR", "g", 0.1, None)

    c_rows = [checkout(n, 100) for n in "abcd"] + [checkout("e", 90)]
    batches = [
        (c_rows, [payment("zz", 100)]),
        ([], [payment("a", 99), payment("b", 98), payment("c", 95), payment("d", 91), payment("e", 85)]),
    ]
    # A third batch moves both inputs 40 minutes on; the rows of minutes 85-100
    # fall behind the 12-minute watermark and their join state is dropped.
    batches.append(([checkout("late", 140)], [payment("late2", 140)]))
    state_rows = []
    with runs.replay_settings(spark):
        for c, p in batches:
            for rows, schema, folder in [(c, VALID_CHECKOUT_SCHEMA, layout.out("valid_checkouts")),
                                         (p, PAYMENT_SCHEMA, layout.out("valid_payments"))]:
                if rows:
                    P.publish(spark.createDataFrame(rows, schema), folder, len(P.published_batches(spark, folder)))
            q = S.decision_stage(spark, layout)
            S.run_to_end(q)
            state_rows.append(sum(op["numRowsTotal"] for op in q.lastProgress["stateOperators"]))
    joined = {r["order_id"] for r in S.written_decisions(spark, layout).collect()}
    assert joined == set("abcd")
    assert state_rows[-1] < state_rows[1]


def test_window_lateness_script(spark):
    """A window takes late pairs until the newest pair time is two minutes past its end."""
    layout = S.Layout(job_folder(spark, "test_window_lateness"))
    source = layout.out("decision_source")
    m = 60_000

    def pair(minute):
        t = int(minute * m)
        row = dict.fromkeys(DECISION_COLUMNS)
        row.update(order_id=str(uuid.uuid4()), checkout_ts=t, payment_ts=t, shipping_city="x",
                   decision="READY_FOR_FULFILLMENT", paid_amount=1.0, fraud_score=0.1, is_fulfillment_ready=True)
        return tuple(row[c] for c in DECISION_COLUMNS)

    emitted = []
    with runs.replay_settings(spark):
        for minutes in [[1, 6.9], [0.5], [7], [4.9]]:
            _write(spark, [pair(x) for x in minutes], DECISION_SCHEMA, source)
            stream = spark.readStream.schema(DECISION_SCHEMA).parquet(source)
            before = P.published_batches(spark, layout.out("outcomes"))
            S.run_to_end(S.outcomes_stage(spark, layout, decisions=stream))
            new = [b for b in P.published_batches(spark, layout.out("outcomes")) if b not in before]
            rows = []
            for b in new:
                rows += [(r["window_start"] // m, r["order_count"]) for r in table.decode_changelog(
                    spark.read.parquet(f"{layout.out('outcomes')}/{P.batch_name(b)}")).collect()]
            emitted.append(sorted(rows))
    assert emitted[0] == [(0, 1), (5, 1)]
    assert emitted[1] == [(0, 2)]
    assert emitted[2] == [(5, 2)]
    assert emitted[3] == []


def test_order_status_upserts_any_order(spark):
    from orderflow.operators import order_status
    from orderflow.plans import reference_sql as R
    from .compare import assert_same_rows, duck
    base = scale_dir("sf0.01")
    assert_same_rows(runs.order_status_upsert(spark, base), duck(base), R.ORDER_STATUS_UPSERT_SQL)
    decisions = core.payment_decisions(spark, base)
    want = bag(order_status.current_status(decisions))
    layout = S.Layout(job_folder(spark, "test_status"))
    assert S.current_order_status(spark, layout).count() == 0
    source = layout.out("decision_source")
    with runs.replay_settings(spark):
        for i, part in enumerate(reversed(decisions.randomSplit([0.3, 0.3, 0.4], seed=3))):
            P.publish(part, source, i)
            for _ in range(2):  # the second run finds no new batch and must change nothing
                S.run_to_end(S.order_status_stage(spark, layout, decisions=S.read_published_stream(spark, source, DECISION_SCHEMA)))
    assert bag(S.current_order_status(spark, layout)) == want
    state = spark.read.format("statestore").load(layout.checkpoint("order_status"))
    assert state.count() == len(want)


def test_application_run_once_is_idempotent(spark):
    from orderflow.streaming import app
    base = scale_dir("sf0.01")
    root = job_folder(spark, "test_app_once")
    records = spark.read.parquet(f"{base}/topic_records.parquet")
    records.write.parquet(f"{root}/landing")
    stream = app.folder_records(spark, f"{root}/landing")
    with runs.replay_settings(spark):
        app.run_once(spark, stream, root)
        first = S.written_fulfillment(spark, S.Layout(root)).count()
        app.run_once(spark, app.folder_records(spark, f"{root}/landing"), root)
    assert S.written_fulfillment(spark, S.Layout(root)).count() == first > 0


def test_stream_outcomes_within_allowed_error(spark):
    base = scale_dir("odd")
    got = {tuple(r[:4]): r for r in runs.stream_outcomes(spark, base).collect()}
    c, p = tables.checkout_events(spark, base), tables.payment_events(spark, base)
    full = {tuple(r[:4]): r for r in core.payment_outcomes(spark, base).collect()}
    on_time = lateness_ms("record_ts", "event_ts") <= 60_000
    early = correlation.payment_decisions(validation.valid_checkouts(c.where(on_time)),
                                          validation.valid_payments(p.where(on_time)))
    must = {tuple(r[:4]): r for r in outcomes.windowed_outcomes(early).collect()}
    assert set(must) <= set(got) <= set(full)
    for k, r in got.items():
        assert must.get(k, [0] * 5)[4] <= r["order_count"] <= full[k]["order_count"]
    total = sum(r["order_count"] for r in got.values())
    assert early.count() <= total <= core.payment_decisions(spark, base).count()


def test_stream_equals_batch_in_one_micro_batch(spark):
    """With every record in one micro-batch nothing is late, so the stream equals the batch."""
    base = scale_dir("sf0.01")
    layout = S.Layout(job_folder(spark, "test_parity"))

    def join(checkouts, payments):
        return S.decision_stage(spark, layout)

    def outcomes_stage(checkouts, payments):
        return S.outcomes_stage(spark, layout)

    runs.run_table_application(spark, base, layout, [runs._validate_tables(spark, layout), [join],
                                                     [outcomes_stage]], slices=1)
    decisions = S.written_decisions(spark, layout)
    assert bag(decisions) == bag(core.payment_decisions(spark, base))
    assert bag(table.snapshot(spark, layout.out("outcomes"))) == bag(core.payment_outcomes(spark, base))


def test_outcomes_stage_compacts_as_it_goes(spark):
    base = scale_dir("sf0.01")
    layout = S.Layout(job_folder(spark, "test_auto_compaction"))
    runs.write_outcome_changelog(spark, core.payment_decisions(spark, base), layout, slices=5, compact_every=2)
    folder = layout.out("outcomes")
    assert P.published_batches(spark, folder, P.COMPACT_PREFIX)
    assert bag(table.snapshot(spark, folder)) == bag(core.payment_outcomes(spark, base))


def test_outputs_are_keyed_and_followed_from_now_or_from_the_start(spark):
    layout = S.Layout(job_folder(spark, "test_follow"))
    checkouts, payments = core.valid_checkouts(spark, scale_dir("sf0.001")), core.valid_payments(spark, scale_dir("sf0.001"))
    follow = {"decisions": runs.follow_decisions, "fulfillment": runs.follow_fulfillment, "review": runs.follow_review}
    stages = (S.decision_stage, S.fulfillment_stage, S.review_stage)
    half = (F.col("event_ts") > checkouts.approxQuantile("event_ts", [0.5], 0.0)[0]).cast("int")
    counts = {}
    with runs.replay_settings(spark):
        for i in range(2):
            P.publish(checkouts.where(half == i), layout.out("valid_checkouts"), i)
            P.publish(payments.where(half == i), layout.out("valid_payments"), i)
            for stage in stages:
                S.run_to_end(stage(spark, layout))
            for name, subscribe in follow.items():
                files = spark.read.parquet(P.batch_glob(layout.out(name)))
                counts[name, i] = files.count()
                places = files.groupBy("order_id", F.regexp_extract("_metadata.file_path", "/b[0-9]+/", 0)).agg(
                    F.countDistinct("_metadata.file_path").alias("n"))
                assert places.where("n > 1").count() == 0
                S.run_to_end(subscribe(spark, layout, f"all_{name}"))
                S.run_to_end(subscribe(spark, layout, f"new_{name}", from_now=True))
    for name in follow:
        got = [sum(spark.read.parquet(f"{layout.out(f'{kind}_{name}')}/{P.batch_name(b)}").count()
                   for b in P.published_batches(spark, layout.out(f"{kind}_{name}"))) for kind in ("all", "new")]
        assert got == [counts[name, 1], counts[name, 1] - counts[name, 0]] and got[1] > 0


def test_future_dated_events_make_nothing_late(spark, tmp_path):
    """A checkout and a payment dated 2100 must neither hide the other pairs nor miss each other."""
    base = scale_dir("sf0.001")
    future = 4_102_444_800_000
    for name in ("checkout_events", "payment_events"):
        events = spark.read.parquet(f"{base}/{name}.parquet")
        arrivals = sorted(r[0] for r in events.select("record_ts").collect())
        # Made up for the test: the checkout arrives among the first records, its payment among the last.
        at = arrivals[10] if name == "checkout_events" else arrivals[-10]
        one = events.where("order_id is not null and event_ts > 0").limit(1)
        valid = {"order_id": "future", "customer_id": "c", "quantity": 1, "unit_price": 10.0, "discount_amount": 0.0,
                 "currency": "INR", "payment_id": "p", "payment_status": "AUTHORIZED", "amount": 10.0, "fraud_score": 0.1,
                 "event_ts": future}
        for column, value in valid.items():
            if column in events.columns:
                one = one.withColumn(column, F.lit(value).cast(events.schema[column].dataType))
        events.unionByName(one.withColumn("record_ts", F.lit(at))).write.parquet(f"{tmp_path}/{name}.parquet")
    base = str(tmp_path)
    pairs = ["order_id", "checkout_event_id", "payment_event_id", "checkout_ts", "payment_ts"]
    on_time = lateness_ms("record_ts", "event_ts") <= 600_000
    least = correlation.payment_decisions(validation.valid_checkouts(tables.checkout_events(spark, base).where(on_time)),
                                          validation.valid_payments(tables.payment_events(spark, base).where(on_time)))
    layout = S.Layout(job_folder(spark, "test_future"))
    runs.run_table_application(spark, base, layout, [runs._validate_tables(spark, layout), [runs._join_stage(spark, layout)],
                                                     [lambda c, p: S.outcomes_stage(spark, layout)]])
    got = S.written_decisions(spark, layout)
    within(bag(got, pairs), bag(core.payment_decisions(spark, base), pairs), bag(least, pairs))
    assert got.where("order_id = 'future'").count() == 1
    assert table.snapshot(spark, layout.out("outcomes")).agg(F.sum("order_count")).first()[0] > 0.9 * got.count()


def test_late_decisions_are_repaired_and_routed_once(spark, topic_app):
    base, _ = topic_app
    layout = S.Layout(job_folder(spark, "test_repair"))
    runs.run_topic_application(spark, base, layout, runs.TOPIC_STAGES[:5])
    complete = bag(correlation.payment_decisions(validation.valid_checkouts(_decoded(spark, base, "shop.checkout.v1")),
                                                 validation.valid_payments(_decoded(spark, base, "shop.payment.v1"))))
    # Made up for the test: decisions that the live job lost beside those that were late.
    lost = P.published_batches(spark, layout.out("decisions"))[0]
    P.rename(spark, f"{layout.out('decisions')}/{P.batch_name(lost)}", f"{layout.out('decisions')}/_lost")
    routed = [S.written_fulfillment(spark, layout).count(), S.written_reviews(spark, layout).count()]
    added = S.repair_decisions(spark, layout)
    assert added > 0 and bag(S.written_decisions(spark, layout)) == complete
    for _ in range(2):
        with runs.replay_settings(spark):
            S.run_to_end(S.fulfillment_stage(spark, layout))
            S.run_to_end(S.review_stage(spark, layout))
        assert S.written_fulfillment(spark, layout).count() + S.written_reviews(spark, layout).count() == sum(routed) + added
        assert S.repair_decisions(spark, layout) == 0
    assert bag(S.written_decisions(spark, layout)) == complete


def test_runs_start_where_they_are_told(spark):
    from datetime import datetime, timezone

    from orderflow.sources import positions
    base = scale_dir("sf0.01")
    records = tables.topic_records(spark, base)
    rows = [r.asDict() for r in records.select("topic", "kafka_partition", "kafka_offset", F.unix_micros("record_ts").alias("t")).collect()]
    time = positions.parse_start("2026-02-16T00:00")
    assert time == datetime(2026, 2, 16, tzinfo=timezone.utc) == runs.RECENT
    offsets = positions.parse_start('{"shop.checkout.v1": {"0": 50}}')

    def expected(start):
        first = {}
        for r in rows:
            place = r["topic"], r["kafka_partition"]
            if start == "latest":
                first[place] = 1 << 60
            elif start == time and r["t"] >= int(time.timestamp()) * 10**6:
                first[place] = min(first.get(place, 1 << 60), r["kafka_offset"])
        if start == offsets:
            first["shop.checkout.v1", 0] = 50
        unknown = 1 << 60 if start == time else 0
        return sum(r["kafka_offset"] >= first.get((r["topic"], r["kafka_partition"]), unknown) for r in rows)

    for start in ("earliest", "latest", offsets, time):
        got = positions.records_from(records, positions.first_offsets(records, start)).count()
        assert got == expected(start)
    folder = job_folder(spark, "test_positions")
    first = bag(positions.fixed_offsets(spark, folder, records, time))
    assert bag(positions.fixed_offsets(spark, folder, records, "latest")) == first  # a restart keeps its start


def test_replay_from_a_time_pairs_only_later_records(spark):
    from orderflow.sources import positions
    base = scale_dir("sf0.01")
    got = bag(runs.correlation_replay_from_position(spark, base))
    records = tables.topic_records(spark, base)
    later = positions.records_from(records, positions.first_offsets(records, runs.RECENT))

    def batch(late):
        rows = {}
        for topic in ("shop.checkout.v1", "shop.payment.v1"):
            rows[topic] = topics.decoded(topics.classify(later), topic).where(lateness_ms("record_ts", "event_ts") <= late)
        return bag(correlation.payment_decisions(validation.valid_checkouts(rows["shop.checkout.v1"]),
                                                 validation.valid_payments(rows["shop.payment.v1"])))

    within(got, batch(1 << 50), batch(600_000))
    assert got


def test_routed_orders_are_followed_from_now(spark):
    base = scale_dir("sf0.01")
    got = bag(runs.routed_orders_push_follow(spark, base))
    records = tables.topic_records(spark, base)

    def routed(late, part):
        rows = {t: topics.decoded(topics.classify(part), t).where(lateness_ms("record_ts", "event_ts") <= late)
                for t in ("shop.checkout.v1", "shop.payment.v1")}
        decisions = correlation.payment_decisions(validation.valid_checkouts(rows["shop.checkout.v1"]),
                                                  validation.valid_payments(rows["shop.payment.v1"]))
        both = [route(decisions).select(F.lit(name).alias("output"), *runs.ROUTED_COLUMNS)
                for name, route in {"fulfillment_orders": routing.fulfillment_orders, "review_orders": routing.review_orders}.items()]
        return bag(both[0].unionByName(both[1]))

    earlier = records.where(F.col("record_ts") < F.lit(runs.RECENT))
    within(got, routed(1 << 50, records) - routed(1 << 50, earlier), routed(600_000, records) - routed(1 << 50, earlier))
    assert {r[0] for r in got} == {"fulfillment_orders", "review_orders"}


def test_derived_topics_hold_each_row_exactly(spark):
    import json

    from orderflow.operators.json_records import decode_values
    from orderflow.streaming import derived
    base = scale_dir("sf0.01")
    records = runs.derived_topics_publish(spark, base).persist()
    decoded = {name: _decoded(spark, base, name) for name in ("shop.checkout.v1", "shop.payment.v1")}
    exact = {"valid_checkouts": validation.valid_checkouts(decoded["shop.checkout.v1"]),
             "rejected_checkouts": validation.rejected_checkouts(decoded["shop.checkout.v1"]),
             "valid_payments": validation.valid_payments(decoded["shop.payment.v1"])}
    for name, rows in exact.items():
        written = records.where(F.col("topic") == name)
        assert written.where("key is not null").count() == 0
        assert bag(decode_values(written, rows.schema)) == bag(rows)
    decisions = decode_values(records.where("topic = 'payment_decisions'"), DECISION_SCHEMA)
    for name, route in {"fulfillment_orders": routing.fulfillment_orders, "review_orders": routing.review_orders}.items():
        written = records.where(F.col("topic") == name)
        assert bag(decode_values(written, route(decisions).schema)) == bag(route(decisions))
        assert all(json.loads(r["value"])["order_id"] == r["key"] for r in written.collect())
    assert set(derived.TOPICS) >= {r[0] for r in records.select("topic").distinct().collect()}


def test_started_application_works_off_its_input(spark):
    from orderflow.streaming import app
    base, root = scale_dir("sf0.001"), job_folder(spark, "test_start")
    tables.topic_records(spark, base).write.parquet(f"{root}/landing")
    with runs.replay_settings(spark):
        queries = app.start_application(spark, app.folder_records(spark, f"{root}/landing"), root)
        try:
            for query in queries:
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
    layout = S.Layout(root)
    decisions = S.written_decisions(spark, layout)
    assert decisions.count() > 0
    assert bag(S.written_fulfillment(spark, layout)) == bag(routing.fulfillment_orders(decisions))
    assert S.current_order_status(spark, layout).count() == decisions.select("order_id").distinct().count()
