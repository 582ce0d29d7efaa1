"""Boundary cases of the validation, banding, pairing, decision and window rules.

Every row here is made up for the test.
"""

import pytest

from pyspark.sql import functions as F

from orderflow.operators import correlation, outcomes, validation
from orderflow.schemas import CHECKOUT_TABLE_SCHEMA, PAYMENT_TABLE_SCHEMA

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC, 05:30:00 at UTC+05:30


def checkout(**kw):
    row = dict(event_id="c1", event_ts=T0, order_id="o1", customer_id="cust", customer_name="n",
               customer_email="e", customer_tier="silver", product_id="p", product_name="pn",
               category="home", quantity=2, unit_price=899.0, discount_amount=89.9, currency="inr",
               shipping_city="city", sales_channel="web", record_ts=None)
    row.update(kw)
    return tuple(row[f.name] for f in CHECKOUT_TABLE_SCHEMA.fields)


def payment(**kw):
    row = dict(event_id="p1", event_ts=T0 + 60000, order_id="o1", payment_id="pay1", payment_method="upi",
               payment_status="authorized", amount=1708.1, currency="INR", gateway="g", fraud_score=0.1,
               failure_reason=None, record_ts=None)
    row.update(kw)
    return tuple(row[f.name] for f in PAYMENT_TABLE_SCHEMA.fields)


def checkouts(spark, *rows):
    return spark.createDataFrame(list(rows), CHECKOUT_TABLE_SCHEMA)


def payments(spark, *rows):
    return spark.createDataFrame(list(rows), PAYMENT_TABLE_SCHEMA)


def decide(spark, c_rows, p_rows):
    return correlation.payment_decisions(validation.valid_checkouts(checkouts(spark, *c_rows)),
                                         validation.valid_payments(payments(spark, *p_rows)))


def test_base_pair(spark):
    r = decide(spark, [checkout()], [payment()]).first()
    assert r["expected_amount"] == 1708.1 and r["order_value_band"] == "STANDARD"
    assert r["decision"] == "READY_FOR_FULFILLMENT" and r["is_fulfillment_ready"] is True
    assert r["payment_latency_ms"] == 60000
    assert r["checkout_time_ist"] == "2024-01-01 05:30:00" and r["payment_time_ist"] == "2024-01-01 05:31:00"
    assert r["customer_tier"] == "SILVER" and r["order_currency"] == "INR" and r["sales_channel"] == "WEB"


def test_value_bands_on_unrounded_net(spark):
    rows = [checkout(event_id=str(net), quantity=1, unit_price=net, discount_amount=0.0)
            for net in [4999.99, 5000.0, 19999.99, 20000.0]]
    rows.append(checkout(event_id="x", quantity=1, unit_price=19999.996, discount_amount=0.0))
    got = {r["event_id"]: (r["order_value_band"], r["expected_amount"])
           for r in validation.valid_checkouts(checkouts(spark, *rows)).collect()}
    assert got["4999.99"][0] == "STANDARD" and got["5000.0"][0] == "MEDIUM"
    assert got["19999.99"][0] == "MEDIUM" and got["20000.0"][0] == "HIGH"
    assert got["x"] == ("MEDIUM", 20000.0)


def test_half_up_on_shortest_form(spark):
    rows = [checkout(quantity=1, unit_price=1.005, discount_amount=0.0)]
    assert validation.valid_checkouts(checkouts(spark, *rows)).first()["expected_amount"] == 1.01


def test_rejection_reasons_first_wins(spark):
    rows = [
        checkout(event_id="a", order_id=None, quantity=0),
        checkout(event_id="b", customer_id=None),
        checkout(event_id="c", quantity=None),
        checkout(event_id="d", unit_price=-1.0),
        checkout(event_id="e", discount_amount=None),
        checkout(event_id="f", discount_amount=1798.0),
        checkout(event_id="g", currency=None),
        checkout(event_id="h", discount_amount=0.0),
        checkout(event_id="i", order_id=""),
        checkout(event_id="j", event_ts=None, order_id=None),
        checkout(event_id="k", event_ts=-5),
    ]
    df = checkouts(spark, *rows)
    got = {r["event_id"]: r["rejection_reason"] for r in validation.rejected_checkouts(df).collect()}
    assert got == {"a": "MISSING_ORDER_ID", "b": "MISSING_CUSTOMER_ID", "c": "INVALID_QUANTITY",
                   "d": "INVALID_UNIT_PRICE", "e": "INVALID_DISCOUNT", "f": "DISCOUNT_EXCEEDS_SUBTOTAL",
                   "g": "MISSING_CURRENCY"}
    valid = {r["event_id"] for r in validation.valid_checkouts(df).collect()}
    assert valid == {"h", "i"}
    rejected = {r["event_id"]: r for r in validation.rejected_checkouts(df).collect()}
    assert rejected["a"]["customer_tier"] == "silver"


def test_payment_validation(spark):
    rows = [payment(event_id=str(s), fraud_score=s) for s in [0.0, 1.0, 1.001]]
    rows += [payment(event_id="null", fraud_score=None), payment(event_id="amt", amount=None),
             payment(event_id="zero", amount=0.0), payment(event_id="st", payment_status="Authorized ")]
    got = {r["event_id"]: r for r in validation.valid_payments(payments(spark, *rows)).collect()}
    assert set(got) == {"0.0", "1.0", "st"}
    assert got["st"]["payment_status"] == "AUTHORIZED "


def test_decision_rules(spark):
    cases = {
        "score_0.799": ([checkout()], [payment(fraud_score=0.799)], "READY_FOR_FULFILLMENT"),
        "score_0.8": ([checkout()], [payment(fraud_score=0.8)], "HIGH_FRAUD_RISK"),
        "paid_1001": ([checkout(quantity=1, unit_price=1000.0, discount_amount=0.0)], [payment(amount=1001.0)],
                      "READY_FOR_FULFILLMENT"),
        "paid_1001.01": ([checkout(quantity=1, unit_price=1000.0, discount_amount=0.0)],
                         [payment(amount=1001.01)], "AMOUNT_MISMATCH"),
        "doubles": ([checkout(quantity=1, unit_price=1023.13, discount_amount=0.0)], [payment(amount=1024.13)],
                    "AMOUNT_MISMATCH"),
        "pending": ([checkout()], [payment(payment_status="pending", currency="USD", fraud_score=0.9)],
                    "PAYMENT_NOT_AUTHORIZED"),
        "usd": ([checkout()], [payment(currency="USD", amount=5.0)], "CURRENCY_MISMATCH"),
        "status_space": ([checkout()], [payment(payment_status="authorized ")], "PAYMENT_NOT_AUTHORIZED"),
    }
    for name, (c, p, want) in cases.items():
        rows = decide(spark, c, p).collect()
        assert [r["decision"] for r in rows] == [want], name
        assert rows[0]["is_fulfillment_ready"] == (want == "READY_FOR_FULFILLMENT")


def test_interval_bounds_and_fanout(spark):
    near = [payment(event_id=f"p{d}", event_ts=T0 + d) for d in [600000, -600000, 600001, -600001]]
    got = {r["payment_event_id"] for r in decide(spark, [checkout()], near).collect()}
    assert got == {"p600000", "p-600000"}
    two_by_two = decide(spark, [checkout(event_id="c1"), checkout(event_id="c2", event_ts=T0 + 1000)],
                        [payment(event_id="p1"), payment(event_id="p2", event_ts=T0 + 2000)])
    assert two_by_two.count() == 4
    assert decide(spark, [checkout(order_id="o1")], [payment(order_id="O1")]).count() == 0
    assert decide(spark, [checkout(order_id="")], [payment(order_id="")]).count() == 1


def test_bucket_edges_pair_once(spark):
    hour = 3_600_000
    c_rows = [checkout(event_id=f"c{i}", event_ts=hour * 10 + off) for i, off in
              enumerate([-1, 0, 1, 599_999, 600_000, hour - 600_000, hour - 1])]
    p_rows = [payment(event_id=f"p{j}", event_ts=hour * 10 + off) for j, off in
              enumerate([-600_001, -1, 0, 1, 599_999, 600_000, 1_200_000, hour - 1, hour, hour + 599_999])]
    got = sorted((r["checkout_event_id"], r["payment_event_id"]) for r in decide(spark, c_rows, p_rows).collect())
    want = sorted((c[0], p[0]) for c in c_rows for p in p_rows if abs(p[1] - c[1]) <= 600_000)
    assert got == want


def test_window_assignment_uses_later_time(spark):
    m = 60_000
    d = decide(spark, [checkout(event_id="a", order_id="a"), checkout(event_id="b", order_id="b"),
                       checkout(event_id="c", order_id="c", event_ts=T0 + 11 * m)],
               [payment(order_id="a", event_ts=T0 + 299_999), payment(order_id="b", event_ts=T0 + 300_000),
                payment(order_id="c", event_ts=T0 + 9 * m)])
    got = {r["order_id"]: r for r in d.collect()}
    assert got["c"]["payment_latency_ms"] == -120_000
    windows = {r["window_start"]: r["order_count"] for r in outcomes.windowed_outcomes(d).collect()}
    assert windows == {T0: 1, T0 + 5 * m: 1, T0 + 10 * m: 1}
    assert outcomes.windowed_outcomes(d).where(F.col("window_end") - F.col("window_start") != 300000).count() == 0


def test_money_sums_exact_and_robust(spark):
    from orderflow.functions.money import mean_score, sum_money
    # Made-up amounts: 1.0049999999999999 is the double whose shortest form is 1.005, so
    # group a sums to the tie 1.015 on shortest forms; group b holds an infinity.
    rows = [("a", 0.005), ("a", 0.005), ("a", 1.0049999999999999), ("b", 1e300), ("b", float("inf")),
            ("c", 0.1), ("c", 0.2), ("d", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["s"] for r in df.groupBy("g").agg(sum_money("x").alias("s")).collect()}
    assert got["a"] == 1.02 and got["c"] == 0.3 and got["b"] == float("inf") and got["d"] is None
    scores = spark.createDataFrame([("a", 0.0015), ("a", 0.001), ("b", 0.0005)], "g string, x double")
    means = {r["g"]: r["m"] for r in scores.groupBy("g").agg(mean_score("x").alias("m")).collect()}
    assert means == {"a": 0.001, "b": 0.001}


def test_time_helpers_survive_extreme_instants(spark):
    from orderflow.functions.timefmt import local_date, local_time_string, millis_to_timestamp
    df = spark.createDataFrame([(0,), (-1,), (253402300799999,), (9_000_000_000_000_000_000,)], "t long")
    rows = df.select(local_date("t").cast("string").alias("d"), local_time_string("t").alias("s"),
                     millis_to_timestamp("t").alias("ts")).collect()
    assert rows[0]["s"] == "1970-01-01 05:30:00" and rows[1]["s"] == "1970-01-01 05:29:59"
    assert rows[2]["s"].endswith("05:29:59") and rows[2]["d"] is not None
    assert rows[3]["d"] is None and rows[3]["s"] is None and rows[3]["ts"] is None


def test_join_ignores_instants_beyond_timestamps(spark):
    big = 9_000_000_000_000_000_000
    rows = decide(spark, [checkout(), checkout(event_id="c_big", event_ts=big)],
                  [payment(), payment(event_id="p_big", event_ts=big)]).collect()
    assert [(r["checkout_event_id"], r["payment_event_id"]) for r in rows] == [("c1", "p1")]


def test_pairs_match_in_any_year_that_events_may_have(spark):
    for ts in (9_290_000_000_000, 253_402_200_000_000):  # made-up instants in 2264 and 9999
        rows = decide(spark, [checkout(event_ts=ts)], [payment(event_ts=ts + 60_000)]).collect()
        assert [(r["checkout_event_id"], r["payment_event_id"]) for r in rows] == [("c1", "p1")]


def test_money_sums_keep_small_and_large_values(spark):
    from orderflow.functions.money import sum_money
    cases = {"just below half a cent": [0.0049999999999999], "huge": [9e23] * 200,
             "mixed": [1e10, 0.005], "large": [12345678901.25, 0.5], "none": [None]}
    rows = [(name, x) for name, xs in cases.items() for x in xs]
    df = spark.createDataFrame(rows, "g string, x double").repartition(4)
    got = {r["g"]: r["s"] for r in df.groupBy("g").agg(sum_money("x").alias("s")).collect()}
    assert got.pop("huge") == pytest.approx(1.8e26)
    assert got == {"just below half a cent": 0.0, "mixed": 10000000000.01, "large": 12345678901.75, "none": None}


def test_fraud_score_buckets_at_their_bounds(spark):
    from orderflow.operators.reports import fraud_score_distribution
    expected = {0.04999999999999999: 0.0, 0.05: 0.05, 0.15: 0.15, 0.3: 0.3, 0.8: 0.8, 0.95: 0.95, 1.0: 0.95, 0.0: 0.0}
    df = spark.createDataFrame([(str(x), x, "FAILED") for x in expected], "gateway string, fraud_score double, payment_status string")
    got = {float(r["gateway"]): r["bucket_start"] for r in fraud_score_distribution(df).collect()}
    assert got == expected
