"""Declared schemas and column orders of every table the jobs exchange."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()


def _struct(fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# The sixteen declared fields of a checkout event, in wire order.
CHECKOUT_FIELDS = [
    ("event_id", S), ("event_ts", L), ("order_id", S), ("customer_id", S),
    ("customer_name", S), ("customer_email", S), ("customer_tier", S),
    ("product_id", S), ("product_name", S), ("category", S), ("quantity", I),
    ("unit_price", D), ("discount_amount", D), ("currency", S),
    ("shipping_city", S), ("sales_channel", S),
]
# The eleven declared fields of a payment event, in wire order.
PAYMENT_FIELDS = [
    ("event_id", S), ("event_ts", L), ("order_id", S), ("payment_id", S),
    ("payment_method", S), ("payment_status", S), ("amount", D),
    ("currency", S), ("gateway", S), ("fraud_score", D), ("failure_reason", S),
]
CHECKOUT_SCHEMA = _struct(CHECKOUT_FIELDS)
PAYMENT_SCHEMA = _struct(PAYMENT_FIELDS)
CHECKOUT_COLUMNS = [n for n, _ in CHECKOUT_FIELDS]
PAYMENT_COLUMNS = [n for n, _ in PAYMENT_FIELDS]

# Event tables as stored: the event fields plus the broker arrival time.
CHECKOUT_TABLE_SCHEMA = _struct(CHECKOUT_FIELDS + [("record_ts", TimestampType())])
PAYMENT_TABLE_SCHEMA = _struct(PAYMENT_FIELDS + [("record_ts", TimestampType())])

# Raw topic records, the envelope a broker hands out.
TOPIC_RECORD_SCHEMA = _struct([
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L),
    ("record_ts", TimestampType()), ("record_key", S), ("record_value", S),
])

# Valid checkouts: the event fields with expected_amount after the discount
# and the value band last.
VALID_CHECKOUT_SCHEMA = _struct(
    CHECKOUT_FIELDS[:13] + [("expected_amount", D)] + CHECKOUT_FIELDS[13:] + [("order_value_band", S)]
)
# Rejected checkouts: the event fields as received and the first failing rule.
REJECTED_CHECKOUT_SCHEMA = _struct(CHECKOUT_FIELDS + [("rejection_reason", S)])
# What stages write for the stages after them: the rows, and when the later of
# their source records reached the broker.
_ARRIVAL = [StructField("record_ts", TimestampType())]
STAGED_CHECKOUT_SCHEMA = StructType(VALID_CHECKOUT_SCHEMA.fields + _ARRIVAL)
STAGED_PAYMENT_SCHEMA = StructType(PAYMENT_SCHEMA.fields + _ARRIVAL)
# Quarantined topic records: the envelope without the key, and the reason.
QUARANTINE_SCHEMA = _struct([
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L),
    ("record_ts", TimestampType()), ("record_value", S), ("reason", S),
])

VALID_CHECKOUT_COLUMNS = [
    "event_id", "event_ts", "order_id", "customer_id", "customer_name",
    "customer_email", "customer_tier", "product_id", "product_name",
    "category", "quantity", "unit_price", "discount_amount",
    "expected_amount", "currency", "shipping_city", "sales_channel",
    "order_value_band",
]
REJECTED_CHECKOUT_COLUMNS = CHECKOUT_COLUMNS + ["rejection_reason"]

DECISION_COLUMNS = [
    "order_id", "checkout_event_id", "payment_event_id", "customer_id",
    "customer_name", "customer_email", "customer_tier", "product_id",
    "product_name", "category", "quantity", "expected_amount", "paid_amount",
    "order_currency", "payment_currency", "payment_id", "payment_method",
    "payment_status", "payment_gateway", "fraud_score", "failure_reason",
    "shipping_city", "sales_channel", "order_value_band", "checkout_ts",
    "payment_ts", "payment_latency_ms", "checkout_time_ist",
    "payment_time_ist", "decision", "is_fulfillment_ready",
]
DECISION_SCHEMA = _struct([
    ("order_id", S), ("checkout_event_id", S), ("payment_event_id", S),
    ("customer_id", S), ("customer_name", S), ("customer_email", S),
    ("customer_tier", S), ("product_id", S), ("product_name", S),
    ("category", S), ("quantity", I), ("expected_amount", D),
    ("paid_amount", D), ("order_currency", S), ("payment_currency", S),
    ("payment_id", S), ("payment_method", S), ("payment_status", S),
    ("payment_gateway", S), ("fraud_score", D), ("failure_reason", S),
    ("shipping_city", S), ("sales_channel", S), ("order_value_band", S),
    ("checkout_ts", L), ("payment_ts", L), ("payment_latency_ms", L),
    ("checkout_time_ist", S), ("payment_time_ist", S), ("decision", S),
    ("is_fulfillment_ready", B),
])

STAGED_DECISION_SCHEMA = StructType(DECISION_SCHEMA.fields + _ARRIVAL)

FULFILMENT_COLUMNS = [
    "order_id", "customer_id", "customer_name", "customer_email",
    "product_id", "product_name", "quantity", "paid_amount", "payment_id",
    "payment_method", "shipping_city", "order_value_band",
    "checkout_time_ist", "payment_time_ist", "payment_latency_ms",
    "next_action",
]
REVIEW_COLUMNS = [
    "order_id", "customer_id", "customer_name", "customer_email",
    "payment_id", "payment_status", "expected_amount", "paid_amount",
    "fraud_score", "failure_reason", "decision", "next_action",
]
OUTCOME_COLUMNS = [
    "window_start", "window_end", "shipping_city", "decision", "order_count",
    "total_payment_amount", "average_fraud_score",
]
OUTCOME_KEY = ["window_start", "shipping_city", "decision"]
