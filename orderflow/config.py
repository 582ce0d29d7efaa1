"""Business constants of the correlation rules, with their defaults.

Every operator takes these as keyword arguments so a deployment can
override them; the defaults are the shop's published rules.
"""

# Pairing: a payment matches a checkout of the same order when their event
# times differ by at most this many milliseconds, in either direction.
MATCH_WITHIN_MS = 600_000
# Extra event time that unmatched rows are kept for after the interval closes.
JOIN_GRACE_MS = 120_000
# Width of the time buckets that split an order's rows for the interval join.
JOIN_BUCKET_MS = 3_600_000

# Outcome windows: tumbling, epoch-aligned.
OUTCOME_WINDOW_MS = 300_000
OUTCOME_GRACE_MS = 120_000

# Payment rules.
AUTHORIZED_STATUS = "AUTHORIZED"
AMOUNT_TOLERANCE = 1.0
HIGH_FRAUD_SCORE = 0.80

# Order value bands, on the unrounded net amount, whatever the currency.
HIGH_VALUE_FROM = 20000
MEDIUM_VALUE_FROM = 5000

# Local business time is UTC+05:30 (India Standard Time, no daylight saving).
LOCAL_OFFSET_MS = 19_800_000

# Largest event_ts accepted from the wire: 9999-12-31 23:59:59.999 UTC.
MAX_EVENT_TS = 253_402_300_799_999

# Topics of the raw records.
CHECKOUT_TOPIC = "shop.checkout.v1"
PAYMENT_TOPIC = "shop.payment.v1"

# Decisions, in rule order, and the review action for each.
DECISION_NOT_AUTHORIZED = "PAYMENT_NOT_AUTHORIZED"
DECISION_CURRENCY_MISMATCH = "CURRENCY_MISMATCH"
DECISION_AMOUNT_MISMATCH = "AMOUNT_MISMATCH"
DECISION_HIGH_FRAUD = "HIGH_FRAUD_RISK"
DECISION_READY = "READY_FOR_FULFILLMENT"
FULFILMENT_ACTION = "ALLOCATE_INVENTORY"
REVIEW_ACTIONS = {
    DECISION_HIGH_FRAUD: "SEND_TO_FRAUD_TEAM",
    DECISION_AMOUNT_MISMATCH: "VERIFY_ORDER_TOTAL",
    DECISION_CURRENCY_MISMATCH: "VERIFY_CURRENCY",
}
DEFAULT_REVIEW_ACTION = "RETRY_OR_CONTACT_CUSTOMER"
