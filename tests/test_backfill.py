"""Backfill writes every output by date and reruns idempotently."""

from collections import Counter

from orderflow.plans import backfill, core
from orderflow.session import job_folder

from .conftest import scale_dir


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_backfill_rerun_replaces_dates(spark):
    base = scale_dir("sf0.01")
    target = job_folder(spark, "test_backfill")
    first = bag(backfill.backfill(spark, base, target))
    outputs = {name: bag(spark.read.parquet(f"{backfill.newest_run(spark, target)}/{name}")) for name in
               ["decisions", "fulfillment", "review", "outcomes"]}
    second = bag(backfill.backfill(spark, base, target))
    assert first == second
    for name, rows in outputs.items():
        assert bag(spark.read.parquet(f"{backfill.newest_run(spark, target)}/{name}")) == rows
    decisions = core.payment_decisions(spark, base)
    assert sum(first.values()) == decisions.count()
    n_ready = decisions.where("is_fulfillment_ready").count()
    assert spark.read.parquet(f"{backfill.newest_run(spark, target)}/fulfillment").count() == n_ready
    out = spark.read.parquet(f"{backfill.newest_run(spark, target)}/outcomes")
    assert out.groupBy().sum("order_count").first()[0] == decisions.count()
    cols = backfill.backfill(spark, base, target).columns
    assert cols == backfill.BACKFILL_COLUMNS


def test_rerun_on_shorter_history_leaves_no_old_date(spark):
    base, shorter = scale_dir("sf0.001"), job_folder(spark, "test_shorter_history")
    target = job_folder(spark, "test_backfill")
    for name in ["checkout_events", "payment_events"]:
        events = spark.read.parquet(f"{base}/{name}.parquet")
        middle = events.approxQuantile("event_ts", [0.5], 0.01)[0]
        events.where(events["event_ts"] <= middle).write.parquet(f"{shorter}/{name}")
    before = backfill.backfill(spark, base, target).count()
    after = backfill.backfill(spark, shorter, target)
    assert after.count() == core.payment_decisions(spark, shorter).count() < before
    dates = {r[0] for r in after.select("event_date").distinct().collect()}
    for name in ["fulfillment", "review", "outcomes"]:
        out = spark.read.parquet(f"{backfill.newest_run(spark, target)}/{name}")
        assert {r[0] for r in out.select("event_date").distinct().collect()} <= dates
