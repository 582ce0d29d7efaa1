"""Report jobs against their reference SQL, and approximate jobs against exact answers."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderflow.operators.reports import duplicate_fulfillment_orders
from orderflow.plans import core, reports as J, reference_sql as R

from .compare import assert_same_rows, duck
from .conftest import scale_dir

EXACT = [
    ("unmatched_checkouts", J.unmatched_checkouts, R.UNMATCHED_CHECKOUTS_SQL),
    ("orphan_payments", J.orphan_payments, R.ORPHAN_PAYMENTS_SQL),
    ("duplicate_fulfillment_orders", J.duplicate_fulfillment_orders, R.DUPLICATE_FULFILLMENT_ORDERS_SQL),
    ("decision_mix_by_city_day", J.decision_mix_by_city_day, R.DECISION_MIX_BY_CITY_DAY_SQL),
    ("gateway_authorization_rate_hourly", J.gateway_authorization_rate_hourly,
     R.GATEWAY_AUTHORIZATION_RATE_HOURLY_SQL),
    ("failure_reason_breakdown", J.failure_reason_breakdown, R.FAILURE_REASON_BREAKDOWN_SQL),
    ("payment_method_outcomes", J.payment_method_outcomes, R.PAYMENT_METHOD_OUTCOMES_SQL),
    ("customer_order_summary", J.customer_order_summary, R.CUSTOMER_ORDER_SUMMARY_SQL),
    ("product_sales_ranking", J.product_sales_ranking, R.PRODUCT_SALES_RANKING_SQL),
    ("ready_revenue_daily", J.ready_revenue_daily, R.READY_REVENUE_DAILY_SQL),
    ("rejection_reason_daily", J.rejection_reason_daily, R.REJECTION_REASON_DAILY_SQL),
    ("duplicate_event_report", J.duplicate_event_report, R.DUPLICATE_EVENT_REPORT_SQL),
    ("late_arrival_profile", J.late_arrival_profile, R.LATE_ARRIVAL_PROFILE_SQL),
    ("city_name_variants", J.city_name_variants, R.CITY_NAME_VARIANTS_SQL),
    ("unknown_product_checkouts", J.unknown_product_checkouts, R.UNKNOWN_PRODUCT_CHECKOUTS_SQL),
    ("catalog_price_drift", J.catalog_price_drift, R.CATALOG_PRICE_DRIFT_SQL),
    ("tier_pricing", J.tier_pricing, R.TIER_PRICING_SQL),
    ("tier_discount_audit", J.tier_discount_audit, R.TIER_DISCOUNT_AUDIT_SQL),
    ("amount_mismatch_report", J.amount_mismatch_report, R.AMOUNT_MISMATCH_REPORT_SQL),
    ("hot_order_fanout", J.hot_order_fanout, R.HOT_ORDER_FANOUT_SQL),
    ("checkout_funnel_daily", J.checkout_funnel_daily, R.CHECKOUT_FUNNEL_DAILY_SQL),
    ("sales_channel_conversion", J.sales_channel_conversion, R.SALES_CHANNEL_CONVERSION_SQL),
    ("value_band_distribution", J.value_band_distribution, R.VALUE_BAND_DISTRIBUTION_SQL),
    ("payment_latency_stats", J.payment_latency_stats, R.PAYMENT_LATENCY_STATS_SQL),
    ("fraud_score_distribution", J.fraud_score_distribution, R.FRAUD_SCORE_DISTRIBUTION_SQL),
    ("order_status_upsert", J.order_status_upsert, R.ORDER_STATUS_UPSERT_SQL),
    ("payment_retry_recovery", J.payment_retry_recovery, R.PAYMENT_RETRY_RECOVERY_SQL),
    ("review_backlog_hourly", J.review_backlog_hourly, R.REVIEW_BACKLOG_HOURLY_SQL),
    ("decision_rule_backtest", J.decision_rule_backtest, R.DECISION_RULE_BACKTEST_SQL),
    ("fulfilment_latency_by_city", J.fulfilment_latency_by_city, R.FULFILMENT_LATENCY_BY_CITY_SQL),
    ("payment_settlement_reconciliation", J.payment_settlement_reconciliation, R.PAYMENT_SETTLEMENT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", EXACT, ids=[c[0] for c in EXACT])
def test_report_matches_reference(spark, scale, name, job, sql):
    base = scale_dir(scale)
    assert_same_rows(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedup_keeps_first_delivery(spark, scale):
    base = scale_dir(scale)
    df = J.dedup_checkout_events(spark, base)
    assert df.columns == spark.read.parquet(f"{base}/checkout_events.parquet").columns
    assert_same_rows(df, duck(base), R.DEDUP_CHECKOUT_EVENTS_SQL, ["event_id", "record_ts"])


def _exact_rank_range(sorted_vals, v):
    lo = sorted_vals.index(v) + 1
    hi = len(sorted_vals) - sorted_vals[::-1].index(v)
    return lo, hi


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_error(spark, scale):
    base = scale_dir(scale)
    got = J.approx_latency_quantiles(spark, base).collect()
    lat = defaultdict(list)
    for r in core.payment_decisions(spark, base).select("shipping_city", "payment_latency_ms").collect():
        lat[r[0]].append(r[1])
    assert len(got) == len(lat)
    for r in got:
        vals = sorted(lat[r["shipping_city"]])
        n = len(vals)
        assert r["pair_count"] == n
        for q, col in [(0.5, "p50_latency_ms"), (0.9, "p90_latency_ms"), (0.99, "p99_latency_ms")]:
            want = math.ceil(q * n)
            lo, hi = _exact_rank_range(vals, r[col])
            assert lo - 0.01 * n <= want <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_error(spark, scale):
    base = scale_dir(scale)
    exact = defaultdict(set)
    rows = Counter()
    from orderflow.functions.timefmt import local_date
    for r in core.valid_checkouts(spark, base).select(
            local_date("event_ts").alias("d"), "shipping_city", "customer_id").collect():
        exact[(r[0], r[1])].add(r[2])
        rows[(r[0], r[1])] += 1
    got = J.approx_distinct_customers(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        k = (r["event_date"], r["shipping_city"])
        e = len(exact[k])
        assert r["checkout_rows"] == rows[k]
        assert abs(r["approx_customers"] - e) <= (2 if e < 40 else 0.05 * e)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_products_within_error(spark, scale):
    base = scale_dir(scale)
    from orderflow.functions.timefmt import local_date
    counts = defaultdict(Counter)
    for r in core.valid_checkouts(spark, base).select(local_date("event_ts"), "product_id").collect():
        counts[r[0]][r[1]] += 1
    got = defaultdict(list)
    for r in J.approx_top_products(spark, base).collect():
        got[r["event_date"]].append(r)
    assert set(got) == set(counts)
    for day, rows in got.items():
        c = counts[day]
        n = sum(c.values())
        k = min(10, len(c))
        assert sorted(r["product_rank"] for r in rows) == list(range(1, k + 1))
        assert len({r["product_id"] for r in rows}) == k
        tenth = sorted(c.values(), reverse=True)[k - 1]
        by_rank = sorted(rows, key=lambda r: r["product_rank"])
        assert all(a["estimated_rows"] >= b["estimated_rows"] for a, b in zip(by_rank, by_rank[1:]))
        for r in rows:
            assert abs(r["estimated_rows"] - c[r["product_id"]]) <= 0.01 * n
            assert c[r["product_id"]] >= tenth - 0.02 * n


def test_review_sample_sizes_and_membership(spark):
    base = scale_dir("sf0.01")
    from orderflow.functions.timefmt import local_date
    cols = ["order_id", "payment_id", "expected_amount", "paid_amount", "fraud_score"]
    pool = defaultdict(Counter)
    for r in core.payment_decisions(spark, base).where("NOT is_fulfillment_ready").select(
            local_date("payment_ts").alias("d"), "decision", *cols).collect():
        pool[(r[0], r[1])][tuple(r[2:])] += 1
    got = defaultdict(Counter)
    for r in J.review_audit_sample(spark, base).collect():
        got[(r["event_date"], r["decision"])][tuple(r[c] for c in cols)] += 1
    assert set(got) == set(pool)
    for k, rows in got.items():
        assert sum(rows.values()) == min(50, sum(pool[k].values()))
        assert not (rows - pool[k])


def small_shop(spark, folder, checkouts, payments):
    """Tables of a few made-up orders: (order, minute, amount) and (order, payment, minute, amount, status, score)."""
    c_rows = [(f"c{i}", int(m * 60_000), o, "cust", 1, a, 0.0, "INR", "Pune") for i, (o, m, a) in enumerate(checkouts)]
    p_rows = [(f"p{i}", int(m * 60_000), o, pid, s, a, "INR", "G", score) for i, (o, pid, m, a, s, score) in enumerate(payments)]
    missing = {"checkout_events": "customer_name customer_email customer_tier product_id product_name category sales_channel",
               "payment_events": "payment_method failure_reason"}
    tables = {"checkout_events": (c_rows, "event_id string, event_ts long, order_id string, customer_id string, quantity int, "
                                          "unit_price double, discount_amount double, currency string, shipping_city string"),
              "payment_events": (p_rows, "event_id string, event_ts long, order_id string, payment_id string, "
                                         "payment_status string, amount double, currency string, gateway string, fraud_score double")}
    for name, (rows, schema) in tables.items():
        extra = [f"cast(null as string) as {c}" for c in missing[name].split()]
        spark.createDataFrame(rows, schema).selectExpr("*", *extra).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_reports_on_a_shop_worked_out_by_hand(spark, tmp_path):
    base = small_shop(spark, tmp_path, [
        ("a", 100, 50.0), ("a", 100, 50.0), ("b", 100, 20.0), ("c", 100, 30.0), ("d", 100, -1.0), ("e", 100, 10.0),
    ], [
        ("a", "a1", 103, 50.0, "AUTHORIZED", 0.1), ("a", "a1", 103, 50.0, "AUTHORIZED", 0.1),
        ("a", "a2", 104, 50.0, "AUTHORIZED", 0.1), ("b", "b1", 102, 20.0, "AUTHORIZED", 0.75),
        ("c", "c1", 115, 30.0, "AUTHORIZED", 0.1), ("d", "d1", 100, 5.0, "AUTHORIZED", 0.1),
        ("x", "x1", 100, 5.0, "AUTHORIZED", 0.1), ("e", "e1", 98, 99.0, "AUTHORIZED", 0.1), ("e", "e2", 98, 10.0, "FAILED", 0.1),
    ])
    settled = {(r["payment_id"], r["settlement"]) for r in J.payment_settlement_reconciliation(spark, base).collect()}
    assert settled == {("a1", "FULFILLED"), ("a2", "EXTRA_CHARGE"), ("b1", "FULFILLED"), ("c1", "OUTSIDE_WINDOW"),
                       ("d1", "CHECKOUT_REJECTED"), ("x1", "NO_CHECKOUT"), ("e1", "IN_REVIEW")}
    assert J.payment_settlement_reconciliation(spark, base).count() == 8  # two deliveries of a1 have ids of their own

    tested = {tuple(r)[:2]: tuple(r)[2:] for r in J.decision_rule_backtest(spark, base).collect()}
    assert len(tested) == 16
    # Order a has two checkouts and three payments: six ready pairs of 50.
    assert tested[10, 0.8] == (9, 7, 2, 320.0)
    assert tested[10, 0.7] == (9, 6, 1, 300.0)
    assert tested[20, 0.7] == (10, 7, 2, 330.0)

    latency = [tuple(r)[1:] for r in J.fulfilment_latency_by_city(spark, base).collect()]
    assert latency == [("Pune", 7, 120_000, 180_000, 240_000, 240_000, 240_000)]

    funnel = J.checkout_funnel_daily(spark, base).first()
    assert (funnel["raw_rows"], funnel["valid_rows"], funnel["matched_rows"], funnel["ready_rows"]) == (6, 5, 4, 3)


def test_abandonment_labels_follow_the_pairs(spark, tmp_path):
    from orderflow.operators import matching
    base = small_shop(spark, tmp_path, [("paid", 1, 10.0), ("paid", 1, 10.0), ("alone", 1, 10.0)], [("paid", "p", 2, 10.0, "FAILED", 0.1)])
    checkouts = core.valid_checkouts(spark, base).withColumn("event_id", F.lit(None).cast("string"))
    flags = matching.checkouts_with_matches(checkouts, core.valid_payments(spark, base)).collect()
    assert sorted((r["order_id"], r["matched"], r["ready"]) for r in flags) == [
        ("alone", False, False), ("paid", True, False), ("paid", True, False)]


def test_distinct_ids_are_counted_for_repeated_orders_only(spark):
    rows = [("a", "p1", "c1", "e1", 1.5, True), ("a", "p1", "c2", "e1", 2.0, True), ("b", "p2", "c3", "e2", 1.0, True),
            ("b", "p3", "c3", "e3", 1.0, False), (None, "p4", "c4", "e4", 1.0, True), (None, "p5", "c4", "e5", 3.0, True)]
    decisions = spark.createDataFrame(rows, "order_id string, payment_id string, checkout_event_id string, "
                                            "payment_event_id string, paid_amount double, is_fulfillment_ready boolean")
    found = duplicate_fulfillment_orders(decisions)
    assert {tuple(r) for r in found.collect()} == {("a", 2, 1, 2, 1, 3.5), (None, 2, 2, 1, 2, 4.0)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Expand"):]
