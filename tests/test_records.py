"""Topic decoding against a plain-Python decoder, and JSON round trips."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql import Row

from orderflow.plans import records as J
from orderflow.plans.core import payment_decisions
from orderflow.schemas import CHECKOUT_FIELDS, CHECKOUT_TABLE_SCHEMA, DECISION_SCHEMA, PAYMENT_FIELDS
from orderflow.sources import topics
from orderflow.schemas import TOPIC_RECORD_SCHEMA

from .conftest import scale_dir

FIELDS = {"shop.checkout.v1": CHECKOUT_FIELDS, "shop.payment.v1": PAYMENT_FIELDS}


def brute_force(topic, value):
    """Decode one record the slow, obvious way: (reason, values)."""
    if topic not in FIELDS:
        return "UNKNOWN_TOPIC", None
    if value is None or value.strip() == "":
        return "EMPTY_VALUE", None
    try:
        obj = json.loads(value)
    except ValueError:
        return "MALFORMED_JSON", None
    if not isinstance(obj, dict):
        return "MALFORMED_JSON", None
    out = []
    for name, dtype in FIELDS[topic]:
        x = obj.get(name)
        kind = dtype.simpleString()
        if x is not None:
            if kind == "string" and not isinstance(x, str):
                return "TYPE_MISMATCH", None
            if kind in ("bigint", "int"):
                bits = 63 if kind == "bigint" else 31
                if isinstance(x, bool) or not isinstance(x, int) or not -(2 ** bits) <= x < 2 ** bits:
                    return "TYPE_MISMATCH", None
            if kind == "double":
                if isinstance(x, bool) or not isinstance(x, (int, float)) or not math.isfinite(float(x)):
                    return "TYPE_MISMATCH", None
                x = float(x)
        out.append(x)
    ts = obj.get("event_ts")
    if ts is None or not 0 <= ts <= 253402300799999:
        return "BAD_EVENT_TS", None
    return None, tuple(out)


def _check(spark, records):
    rows = records.collect()
    want_q, want_c, want_p = Counter(), Counter(), Counter()
    for r in rows:
        reason, vals = brute_force(r["topic"], r["record_value"])
        coords = (r["kafka_partition"], r["kafka_offset"])
        if reason:
            want_q[(r["topic"],) + coords + (reason,)] += 1
        elif r["topic"] == "shop.checkout.v1":
            want_c[coords + vals] += 1
        else:
            want_p[coords + vals] += 1
    q = Counter((r["topic"], r["kafka_partition"], r["kafka_offset"], r["reason"])
                for r in topics.quarantine_undecodable_records(records).collect())
    c = Counter(tuple(r[:2]) + tuple(r[3:]) for r in topics.decode_checkout_records(records).collect())
    p = Counter(tuple(r[:2]) + tuple(r[3:]) for r in topics.decode_payment_records(records).collect())
    assert q == want_q
    assert c == want_c
    assert p == want_p
    assert sum(q.values()) + sum(c.values()) + sum(p.values()) == len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoding_matches_brute_force(spark, scale):
    _check(spark, spark.read.parquet(f"{scale_dir(scale)}/topic_records.parquet"))


def test_decoding_edge_records(spark):
    # Made-up broker records for the test, one per edge of the decoding rules.
    good = {"event_id": "e", "event_ts": 5, "order_id": "o", "payment_id": "p", "amount": 2,
            "currency": "INR", "payment_status": "AUTHORIZED", "fraud_score": 0.5}
    values = [
        json.dumps(good),
        json.dumps({**good, "amount": "2.0"}),
        json.dumps(good).replace('"amount": 2', '"amount": NaN'),
        json.dumps(good).replace('"amount": 2', '"amount": -Infinity'),
        json.dumps({**good, "event_ts": 2.0}),
        json.dumps({**good, "event_ts": 2 ** 70}),
        json.dumps({**good, "event_ts": -1}),
        json.dumps({**good, "event_ts": None}),
        json.dumps({k: v for k, v in good.items() if k != "event_ts"}),
        json.dumps({**good, "Event_Ts": "x", "extra": [1, 2]}),
        json.dumps({**good, "gateway": 7}),
        json.dumps({**good, "gateway": None, "failure_reason": "café"}),
        json.dumps({**good, "failure_reason": "café"}, ensure_ascii=False),
        json.dumps([good]),
        json.dumps(good, indent=2),
        "null", "42", "", "   ", None, "{", "\x00garbage", "{'a': 1}",
    ]
    rows = [Row(topic="shop.payment.v1", kafka_partition=0, kafka_offset=i, record_ts=None,
                record_key=None, record_value=v) for i, v in enumerate(values)]
    rows.append(Row(topic="other", kafka_partition=0, kafka_offset=999, record_ts=None,
                    record_key=None, record_value=json.dumps(good)))
    big = {**{n: "x" for n, _ in CHECKOUT_FIELDS}, "event_ts": 1, "quantity": 2 ** 31,
           "unit_price": 1.5, "discount_amount": 0}
    rows.append(Row(topic="shop.checkout.v1", kafka_partition=1, kafka_offset=0, record_ts=None,
                    record_key=None, record_value=json.dumps(big)))
    rows.append(Row(topic="shop.checkout.v1", kafka_partition=1, kafka_offset=1, record_ts=None,
                    record_key=None, record_value=json.dumps({**big, "quantity": 2 ** 31 - 1})))
    _check(spark, spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA))


def test_keyless_publish_round_trips(spark):
    base = scale_dir("odd")
    events = spark.read.parquet(f"{base}/checkout_events.parquet")
    published = J.keyless_json_publish(spark, base)
    assert published.columns == ["key", "value"]
    assert published.where("key IS NOT NULL").count() == 0
    back = published.select(topics.F.from_json("value", CHECKOUT_TABLE_SCHEMA).alias("r")).select("r.*")
    cols = [n for n, _ in CHECKOUT_FIELDS]
    assert Counter(map(tuple, back.select(*cols).collect())) == Counter(map(tuple, events.select(*cols).collect()))
    sample = json.loads(published.first()["value"])
    assert list(sample) == cols


def test_keyless_publish_decodes_under_topic_rules(spark):
    base = scale_dir("sf0.01")
    events = spark.read.parquet(f"{base}/checkout_events.parquet").where("event_ts >= 0")
    published = J.keyless_json_publish(spark, base).selectExpr(
        "'shop.checkout.v1' AS topic", "0 AS kafka_partition", "CAST(0 AS BIGINT) AS kafka_offset",
        "CAST(NULL AS TIMESTAMP) AS record_ts", "key AS record_key", "value AS record_value")
    decoded = topics.decode_checkout_records(published).drop("kafka_partition", "kafka_offset", "record_ts")
    cols = [n for n, _ in CHECKOUT_FIELDS]
    assert Counter(map(tuple, decoded.collect())) == Counter(map(tuple, events.select(*cols).collect()))


def test_keyed_sink_round_trips_and_colocates(spark):
    base = scale_dir("sf0.01")
    recs = J.keyed_json_sink(spark, base)
    back = recs.select("key", topics.F.from_json("value", DECISION_SCHEMA).alias("r"))
    assert back.where("NOT (key <=> r.order_id)").count() == 0
    got = Counter(map(tuple, back.select("r.*").collect()))
    want = Counter(map(tuple, payment_decisions(spark, base).collect()))
    assert got == want
    per_key = recs.withColumn("pid", topics.F.spark_partition_id()).groupBy("key").agg(
        topics.F.countDistinct("pid").alias("n"))
    assert per_key.where("n > 1").count() == 0


def test_text_after_the_object_is_quarantined(spark):
    good = '{"order_id": "made-up"}'
    values = [good, f" {good}\n", f"{good} xyz", good + good, good + "}", good + ",", good + ',{"_end":1}]', "null", f"[{good}]"]
    rows = [("shop.checkout.v1", 0, i, None, None, v) for i, v in enumerate(values)]
    got = topics.classify(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).select("kafka_offset", "reason").collect()
    assert {r["kafka_offset"] for r in got if r["reason"] == "MALFORMED_JSON"} == set(range(2, len(values)))
