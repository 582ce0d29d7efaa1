"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from orderflow.plans import core, records, reports

from .conftest import scale_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_interval_join_shuffles_on_order_and_bucket(spark, no_broadcast):
    p = plan(core.payment_decisions(spark, scale_dir("sf0.01")))
    assert "SortMergeJoin [order_id" in p and "join_bucket" in p
    assert "Exchange hashpartitioning(order_id" in p and "hashpartitioning(p_order_id" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_scans_prune_columns_and_push_filters(spark):
    p = plan(core.valid_payments(spark, scale_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts,0)" in p
    assert "record_ts" not in p.split("ReadSchema:")[1]
    p = plan(core.payment_outcomes(spark, scale_dir("sf0.01")))
    read = [part.split("\n")[0] for part in p.split("ReadSchema: ")[1:]]
    assert all("customer_name" not in r and "record_ts" not in r for r in read)


def test_aggregates_combine_before_the_shuffle(spark, no_broadcast):
    p = plan(core.payment_outcomes(spark, scale_dir("sf0.01")))
    assert "partial_count" in p and "partial_sum" in p and "partial_avg" in p


def test_group_limits_apply_before_the_shuffle(spark, no_broadcast):
    for df in [reports.review_audit_sample(spark, scale_dir("sf0.01")),
               reports.approx_top_products(spark, scale_dir("sf0.01"))]:
        assert "WindowGroupLimit" in plan(df) and "Partial" in plan(df)


def test_topic_values_are_parsed_once(spark):
    p = plan(records.quarantine_undecodable_records(spark, scale_dir("sf0.01")))
    assert p.count("from_json(") == 1
    assert "Generate inline" in p


def test_no_python_in_batch_plans(spark):
    for df in [core.payment_outcomes(spark, scale_dir("sf0.01")),
               reports.checkout_funnel_daily(spark, scale_dir("sf0.01")),
               records.decode_checkout_records(spark, scale_dir("sf0.01"))]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
