"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

The statements run over the tables registered as views under their own
names. They are the tests' independent statement of each job: plain SQL,
written from the rules rather than from the Spark plans. Money is rounded
on the shortest decimal text of a double, as the jobs do.
"""


def _r(x: str, places: int = 2) -> str:
    """Round a double half away from zero on its shortest decimal form."""
    return f"CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,12)), {places}) AS DOUBLE)"


def _sum_money(x: str) -> str:
    return f"CAST(round(sum(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,12))), 2) AS DOUBLE)"


def _mean_score(x: str) -> str:
    return f"CAST(round(avg(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18))), 3) AS DOUBLE)"


def _ist_string(ts: str) -> str:
    return f"strftime(make_timestamp(({ts} + 19800000) * 1000), '%Y-%m-%d %H:%M:%S')"


def _ist_date(ts: str) -> str:
    return f"CAST(make_timestamp(({ts} + 19800000) * 1000) AS DATE)"


_NET = "(quantity * unit_price - discount_amount)"

# Validated inputs and decision pairs, shared by the statements below.
BASE_CTES = f"""
WITH usable_checkouts AS (
  SELECT * FROM checkout_events WHERE event_ts IS NOT NULL AND event_ts >= 0
),
valid_checkouts AS (
  SELECT event_id, event_ts, order_id, customer_id, customer_name, customer_email,
         upper(customer_tier) AS customer_tier, product_id, product_name,
         upper(category) AS category, quantity, unit_price, discount_amount,
         {_r(_NET)} AS expected_amount, upper(currency) AS currency, shipping_city,
         upper(sales_channel) AS sales_channel,
         CASE WHEN {_NET} >= 20000 THEN 'HIGH' WHEN {_NET} >= 5000 THEN 'MEDIUM'
              ELSE 'STANDARD' END AS order_value_band
  FROM usable_checkouts
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0
    AND unit_price > 0 AND discount_amount >= 0
    AND discount_amount < quantity * unit_price AND currency IS NOT NULL
),
valid_payments AS (
  SELECT event_id, event_ts, order_id, payment_id, upper(payment_method) AS payment_method,
         upper(payment_status) AS payment_status, amount, upper(currency) AS currency,
         upper(gateway) AS gateway, fraud_score, failure_reason
  FROM payment_events
  WHERE event_ts IS NOT NULL AND event_ts >= 0 AND order_id IS NOT NULL
    AND payment_id IS NOT NULL AND currency IS NOT NULL AND payment_status IS NOT NULL
    AND amount > 0 AND fraud_score BETWEEN 0.0 AND 1.0
),
pairs AS (
  SELECT c.order_id, c.event_id AS checkout_event_id, p.event_id AS payment_event_id,
         c.customer_id, c.customer_name, c.customer_email, c.customer_tier, c.product_id,
         c.product_name, c.category, c.quantity, c.expected_amount, p.amount AS paid_amount,
         c.currency AS order_currency, p.currency AS payment_currency, p.payment_id,
         p.payment_method, p.payment_status, p.gateway AS payment_gateway, p.fraud_score,
         p.failure_reason, c.shipping_city, c.sales_channel, c.order_value_band,
         c.event_ts AS checkout_ts, p.event_ts AS payment_ts,
         p.event_ts - c.event_ts AS payment_latency_ms,
         {_ist_string('c.event_ts')} AS checkout_time_ist,
         {_ist_string('p.event_ts')} AS payment_time_ist,
         CASE WHEN p.payment_status <> 'AUTHORIZED' THEN 'PAYMENT_NOT_AUTHORIZED'
              WHEN c.currency <> p.currency THEN 'CURRENCY_MISMATCH'
              WHEN abs(c.expected_amount - p.amount) > 1.0 THEN 'AMOUNT_MISMATCH'
              WHEN p.fraud_score >= 0.80 THEN 'HIGH_FRAUD_RISK'
              ELSE 'READY_FOR_FULFILLMENT' END AS decision
  FROM valid_checkouts c JOIN valid_payments p
    ON c.order_id = p.order_id AND abs(p.event_ts - c.event_ts) <= 600000
),
payment_decisions AS (
  SELECT *, decision = 'READY_FOR_FULFILLMENT' AS is_fulfillment_ready FROM pairs
)
"""

VALID_CHECKOUTS_SQL = BASE_CTES + "SELECT * FROM valid_checkouts"

REJECTED_CHECKOUTS_SQL = BASE_CTES + """
SELECT event_id, event_ts, order_id, customer_id, customer_name, customer_email,
       customer_tier, product_id, product_name, category, quantity, unit_price,
       discount_amount, currency, shipping_city, sales_channel,
       CASE WHEN order_id IS NULL THEN 'MISSING_ORDER_ID'
            WHEN customer_id IS NULL THEN 'MISSING_CUSTOMER_ID'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'INVALID_QUANTITY'
            WHEN unit_price IS NULL OR unit_price <= 0 THEN 'INVALID_UNIT_PRICE'
            WHEN discount_amount IS NULL OR discount_amount < 0 THEN 'INVALID_DISCOUNT'
            WHEN discount_amount >= quantity * unit_price THEN 'DISCOUNT_EXCEEDS_SUBTOTAL'
            WHEN currency IS NULL THEN 'MISSING_CURRENCY' END AS rejection_reason
FROM usable_checkouts
WHERE order_id IS NULL OR customer_id IS NULL OR quantity IS NULL OR quantity <= 0
   OR unit_price IS NULL OR unit_price <= 0 OR discount_amount IS NULL
   OR discount_amount < 0 OR discount_amount >= quantity * unit_price OR currency IS NULL
"""

VALID_PAYMENTS_SQL = BASE_CTES + "SELECT * FROM valid_payments"

PAYMENT_DECISIONS_SQL = BASE_CTES + "SELECT * FROM payment_decisions"

FULFILLMENT_ORDERS_SQL = BASE_CTES + """
SELECT order_id, customer_id, customer_name, customer_email, product_id, product_name,
       quantity, paid_amount, payment_id, payment_method, shipping_city, order_value_band,
       checkout_time_ist, payment_time_ist, payment_latency_ms,
       'ALLOCATE_INVENTORY' AS next_action
FROM payment_decisions WHERE is_fulfillment_ready
"""

REVIEW_ORDERS_SQL = BASE_CTES + """
SELECT order_id, customer_id, customer_name, customer_email, payment_id, payment_status,
       expected_amount, paid_amount, fraud_score, failure_reason, decision,
       CASE decision WHEN 'HIGH_FRAUD_RISK' THEN 'SEND_TO_FRAUD_TEAM'
                     WHEN 'AMOUNT_MISMATCH' THEN 'VERIFY_ORDER_TOTAL'
                     WHEN 'CURRENCY_MISMATCH' THEN 'VERIFY_CURRENCY'
                     ELSE 'RETRY_OR_CONTACT_CUSTOMER' END AS next_action
FROM payment_decisions WHERE NOT is_fulfillment_ready
"""

PAYMENT_OUTCOMES_SQL = BASE_CTES + f"""
SELECT w AS window_start, w + 300000 AS window_end, shipping_city, decision,
       count(*) AS order_count, {_sum_money('paid_amount')} AS total_payment_amount,
       {_mean_score('fraud_score')} AS average_fraud_score
FROM (SELECT *, (greatest(checkout_ts, payment_ts) // 300000) * 300000 AS w
      FROM payment_decisions)
GROUP BY w, shipping_city, decision
"""

HOURLY_OUTCOMES_ROLLUP_SQL = BASE_CTES + f"""
SELECT h AS hour_start, shipping_city, decision, count(*) AS order_count,
       {_sum_money('paid_amount')} AS total_payment_amount,
       {_mean_score('fraud_score')} AS average_fraud_score
FROM (SELECT *, (greatest(checkout_ts, payment_ts) // 3600000) * 3600000 AS h
      FROM payment_decisions)
GROUP BY h, shipping_city, decision
"""


def _ratio(a: str, b: str) -> str:
    return f"CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE)"


_MATCHES = "v.order_id = p.order_id AND abs(p.event_ts - v.event_ts) <= 600000"

UNMATCHED_CHECKOUTS_SQL = BASE_CTES + f"""
SELECT v.event_id, v.event_ts, v.order_id, v.customer_id, v.expected_amount, v.currency,
       v.shipping_city, v.order_value_band,
       EXISTS (SELECT 1 FROM valid_payments p WHERE p.order_id = v.order_id) AS has_late_payment
FROM valid_checkouts v
WHERE NOT EXISTS (SELECT 1 FROM valid_payments p WHERE {_MATCHES})
"""

ORPHAN_PAYMENTS_SQL = BASE_CTES + f"""
SELECT p.event_id, p.event_ts, p.order_id, p.payment_id, p.payment_status, p.amount,
       p.currency, p.gateway,
       EXISTS (SELECT 1 FROM valid_checkouts v WHERE v.order_id = p.order_id) AS has_checkout_elsewhere
FROM valid_payments p
WHERE NOT EXISTS (SELECT 1 FROM valid_checkouts v WHERE {_MATCHES})
"""

DUPLICATE_FULFILLMENT_ORDERS_SQL = BASE_CTES + f"""
SELECT order_id, count(*) AS ready_rows, count(DISTINCT payment_id) AS distinct_payment_ids,
       count(DISTINCT checkout_event_id) AS distinct_checkout_events,
       count(DISTINCT payment_event_id) AS distinct_payment_events,
       {_sum_money('paid_amount')} AS ready_paid_total
FROM payment_decisions WHERE is_fulfillment_ready
GROUP BY order_id HAVING count(*) >= 2
"""

DECISION_MIX_BY_CITY_DAY_SQL = BASE_CTES + f"""
SELECT event_date, shipping_city, decision, pair_count, paid_total,
       {_ratio('pair_count', 'sum(pair_count) OVER (PARTITION BY event_date, shipping_city)')} AS share_of_city_day
FROM (SELECT {_ist_date('greatest(checkout_ts, payment_ts)')} AS event_date, shipping_city, decision,
             count(*) AS pair_count, {_sum_money('paid_amount')} AS paid_total
      FROM payment_decisions GROUP BY ALL)
"""

GATEWAY_AUTHORIZATION_RATE_HOURLY_SQL = BASE_CTES + f"""
SELECT gateway, hour_start, payments, authorized, failed, payments - authorized - failed AS other_status,
       {_ratio('authorized', 'payments')} AS authorization_rate
FROM (SELECT gateway, make_timestamp((event_ts // 3600000) * 3600000 * 1000) AS hour_start,
             count(*) AS payments,
             count(*) FILTER (WHERE payment_status = 'AUTHORIZED') AS authorized,
             count(*) FILTER (WHERE payment_status = 'FAILED') AS failed
      FROM valid_payments GROUP BY ALL)
"""

_STRIP = r"regexp_replace(failure_reason, '^\s+|\s+$', '', 'g')"

FAILURE_REASON_BREAKDOWN_SQL = BASE_CTES + f"""
SELECT gateway, CASE WHEN r IS NULL OR r = '' THEN 'UNKNOWN' ELSE r END AS failure_reason,
       count(*) AS failed_count, {_sum_money('amount')} AS failed_amount,
       count(DISTINCT order_id) AS distinct_orders
FROM (SELECT *, upper({_STRIP}) AS r FROM valid_payments WHERE payment_status = 'FAILED')
GROUP BY 1, 2
"""

PAYMENT_METHOD_OUTCOMES_SQL = BASE_CTES + f"""
SELECT payment_method, decision, count(*) AS pair_count, {_sum_money('paid_amount')} AS paid_total,
       avg(payment_latency_ms) AS mean_latency_ms,
       count(*) FILTER (WHERE payment_latency_ms < 0) AS negative_latency_pairs
FROM payment_decisions GROUP BY ALL
"""

CUSTOMER_ORDER_SUMMARY_SQL = BASE_CTES + f"""
SELECT c.customer_id, c.checkout_rows, c.distinct_orders, c.first_event_ts, c.last_event_ts,
       coalesce(d.ready_pairs, 0) AS ready_pairs, coalesce(d.ready_paid_total, 0.0) AS ready_paid_total,
       coalesce(d.review_pairs, 0) AS review_pairs
FROM (SELECT customer_id, count(*) AS checkout_rows, count(DISTINCT order_id) AS distinct_orders,
             min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
      FROM valid_checkouts GROUP BY customer_id) c
LEFT JOIN (SELECT customer_id,
                  count(*) FILTER (WHERE decision = 'READY_FOR_FULFILLMENT') AS ready_pairs,
                  CAST(round(sum(CAST(CAST(paid_amount AS VARCHAR) AS DECIMAL(38,12)))
                       FILTER (WHERE decision = 'READY_FOR_FULFILLMENT'), 2) AS DOUBLE) AS ready_paid_total,
                  count(*) FILTER (WHERE decision <> 'READY_FOR_FULFILLMENT') AS review_pairs
           FROM payment_decisions GROUP BY customer_id) d
ON c.customer_id = d.customer_id
"""

PRODUCT_SALES_RANKING_SQL = BASE_CTES + f"""
SELECT category, CAST(product_rank AS INTEGER) AS product_rank, product_id, ready_quantity, ready_paid_total
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY ready_quantity DESC,
                                   product_id ASC NULLS LAST) AS product_rank
      FROM (SELECT category, product_id, CAST(sum(quantity) AS BIGINT) AS ready_quantity,
                   {_sum_money('paid_amount')} AS ready_paid_total
            FROM payment_decisions WHERE decision = 'READY_FOR_FULFILLMENT' GROUP BY ALL))
WHERE product_rank <= 10
"""

READY_REVENUE_DAILY_SQL = BASE_CTES + f"""
SELECT {_ist_date('payment_ts')} AS event_date, shipping_city, payment_currency,
       count(*) AS ready_pairs, {_sum_money('paid_amount')} AS revenue,
       count(DISTINCT order_id) AS distinct_orders
FROM payment_decisions WHERE decision = 'READY_FOR_FULFILLMENT' GROUP BY ALL
"""

REJECTION_REASON_DAILY_SQL = REJECTED_CHECKOUTS_SQL.replace(BASE_CTES, BASE_CTES + ", rejected AS (", 1) + f"""
), days AS (SELECT {_ist_date('event_ts')} AS event_date, count(*) AS day_rows
            FROM usable_checkouts GROUP BY 1)
SELECT r.event_date, r.rejection_reason, r.rejected_count, d.day_rows,
       {_ratio('r.rejected_count', 'd.day_rows')} AS share
FROM (SELECT {_ist_date('event_ts')} AS event_date, rejection_reason, count(*) AS rejected_count
      FROM rejected GROUP BY 1, 2) r JOIN days d USING (event_date)
"""


def _duplicates(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, event_id, sum(n) AS copies, count(*) AS distinct_versions,
       min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM (SELECT *, count(*) AS n FROM {table} WHERE event_id IS NOT NULL GROUP BY ALL)
GROUP BY event_id HAVING sum(n) > 1
"""


DUPLICATE_EVENT_REPORT_SQL = _duplicates("checkout_events") + " UNION ALL " + _duplicates("payment_events")

_LATENESS = "(epoch_ms(record_ts) - event_ts)"


def _lateness(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {_ist_date('event_ts')} AS event_date,
       CASE WHEN {_LATENESS} < 0 THEN '<0' WHEN {_LATENESS} <= 3000 THEN '0-3s'
            WHEN {_LATENESS} <= 60000 THEN '3s-1m' WHEN {_LATENESS} <= 600000 THEN '1m-10m'
            WHEN {_LATENESS} <= 3600000 THEN '10m-1h' ELSE '>1h' END AS lateness_bucket,
       count(*) AS row_count, max({_LATENESS}) AS max_lateness_ms
FROM {table} WHERE event_ts IS NOT NULL GROUP BY ALL
"""


LATE_ARRIVAL_PROFILE_SQL = _lateness("checkout_events") + " UNION ALL " + _lateness("payment_events")

CITY_NAME_VARIANTS_SQL = r"""
SELECT normalized_city, list_sort(list(shipping_city)) AS variants, sum(n) AS row_count
FROM (SELECT upper(regexp_replace(shipping_city, '^\s+|\s+$', '', 'g')) AS normalized_city,
             shipping_city, count(*) AS n
      FROM checkout_events WHERE shipping_city IS NOT NULL GROUP BY ALL)
GROUP BY normalized_city HAVING count(*) >= 2
"""

UNKNOWN_PRODUCT_CHECKOUTS_SQL = BASE_CTES + f"""
SELECT product_id, count(*) AS checkout_rows, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts, {_sum_money('expected_amount')} AS expected_total
FROM valid_checkouts v
WHERE NOT EXISTS (SELECT 1 FROM product_catalog k WHERE k.product_id = v.product_id)
GROUP BY product_id
"""

CATALOG_PRICE_DRIFT_SQL = BASE_CTES + f"""
SELECT product_id, list_price, drift_rows, product_rows, {_ratio('drift_rows', 'product_rows')} AS drift_share,
       min_unit_price, max_unit_price
FROM (SELECT v.product_id, k.list_price,
             count(*) FILTER (WHERE v.unit_price <> k.list_price) AS drift_rows, count(*) AS product_rows,
             min(v.unit_price) FILTER (WHERE v.unit_price <> k.list_price) AS min_unit_price,
             max(v.unit_price) FILTER (WHERE v.unit_price <> k.list_price) AS max_unit_price
      FROM valid_checkouts v JOIN product_catalog k ON v.product_id = k.product_id GROUP BY ALL)
WHERE drift_rows > 0
"""

TIER_PRICING_SQL = f"""
SELECT c.event_id, c.order_id, c.product_id, c.customer_tier, c.quantity, k.list_price, t.discount_rate,
       {_r('k.list_price * c.quantity * t.discount_rate')} AS priced_discount,
       {_r('k.list_price * c.quantity - ' + _r('k.list_price * c.quantity * t.discount_rate'))} AS priced_amount
FROM checkout_events c
LEFT JOIN product_catalog k ON c.product_id = k.product_id
LEFT JOIN tier_discounts t ON upper(c.customer_tier) = t.customer_tier
"""

TIER_DISCOUNT_AUDIT_SQL = BASE_CTES + f"""
SELECT event_id, order_id, customer_id, customer_tier, quantity, unit_price, discount_amount, expected_discount
FROM (SELECT v.*, {_r('v.quantity * v.unit_price * t.discount_rate')} AS expected_discount
      FROM valid_checkouts v LEFT JOIN tier_discounts t ON v.customer_tier = t.customer_tier)
WHERE expected_discount IS NULL OR abs(discount_amount - expected_discount) > 0.01
"""

AMOUNT_MISMATCH_REPORT_SQL = BASE_CTES + """
SELECT order_id, payment_id, payment_gateway, expected_amount, paid_amount,
       paid_amount - expected_amount AS difference, payment_ts
FROM payment_decisions WHERE decision = 'AMOUNT_MISMATCH'
"""

HOT_ORDER_FANOUT_SQL = BASE_CTES + """
SELECT d.order_id, c.checkout_rows, p.payment_rows, d.decision_rows, d.ready_rows
FROM (SELECT order_id, count(*) AS decision_rows, count(*) FILTER (WHERE is_fulfillment_ready) AS ready_rows
      FROM payment_decisions GROUP BY order_id HAVING count(*) >= 2) d
JOIN (SELECT order_id, count(*) AS checkout_rows FROM valid_checkouts GROUP BY order_id) c USING (order_id)
JOIN (SELECT order_id, count(*) AS payment_rows FROM valid_payments GROUP BY order_id) p USING (order_id)
"""

_FLAGGED_CHECKOUTS = f"""
, flagged AS (
  SELECT v.*,
         EXISTS (SELECT 1 FROM valid_payments p WHERE {_MATCHES}) AS matched,
         EXISTS (SELECT 1 FROM valid_payments p WHERE {_MATCHES} AND p.payment_status = 'AUTHORIZED'
                 AND v.currency = p.currency AND abs(v.expected_amount - p.amount) <= 1.0
                 AND p.fraud_score < 0.80) AS ready
  FROM valid_checkouts v
)
"""

CHECKOUT_FUNNEL_DAILY_SQL = BASE_CTES + _FLAGGED_CHECKOUTS + f"""
SELECT r.event_date, r.raw_rows, coalesce(f.valid_rows, 0) AS valid_rows,
       coalesce(f.matched_rows, 0) AS matched_rows, coalesce(f.ready_rows, 0) AS ready_rows,
       {_ratio('f.ready_rows', 'f.valid_rows')} AS ready_rate
FROM (SELECT {_ist_date('event_ts')} AS event_date, count(*) AS raw_rows FROM usable_checkouts GROUP BY 1) r
LEFT JOIN (SELECT {_ist_date('event_ts')} AS event_date, count(*) AS valid_rows,
                  count(*) FILTER (WHERE matched) AS matched_rows, count(*) FILTER (WHERE ready) AS ready_rows
           FROM flagged GROUP BY 1) f USING (event_date)
"""

SALES_CHANNEL_CONVERSION_SQL = BASE_CTES + _FLAGGED_CHECKOUTS + f"""
SELECT sales_channel, order_value_band, count(*) AS valid_rows,
       count(*) FILTER (WHERE matched) AS matched_rows, count(*) FILTER (WHERE ready) AS ready_rows,
       {_ratio('count(*) FILTER (WHERE ready)', 'count(*)')} AS conversion_rate
FROM flagged GROUP BY ALL
"""

VALUE_BAND_DISTRIBUTION_SQL = BASE_CTES + f"""
SELECT order_value_band, currency, count(*) AS checkout_rows,
       {_sum_money('expected_amount')} AS expected_total, max(expected_amount) AS max_expected
FROM valid_checkouts GROUP BY ALL
"""

PAYMENT_LATENCY_STATS_SQL = BASE_CTES + """
SELECT shipping_city, count(*) AS pair_count, min(payment_latency_ms) AS min_latency_ms,
       max(payment_latency_ms) AS max_latency_ms, avg(payment_latency_ms) AS mean_latency_ms,
       count(*) FILTER (WHERE payment_latency_ms < 0) AS negative_pairs,
       count(*) FILTER (WHERE payment_latency_ms > 300000) AS over_5m_pairs
FROM payment_decisions GROUP BY ALL
"""

FRAUD_SCORE_DISTRIBUTION_SQL = BASE_CTES + """
SELECT gateway,
       CAST(least(floor(CAST(CAST(fraud_score AS VARCHAR) AS DECIMAL(38,18)) * 20), 19) / 20 AS DOUBLE) AS bucket_start,
       count(*) AS payments, count(*) FILTER (WHERE payment_status = 'AUTHORIZED') AS authorized
FROM valid_payments GROUP BY ALL
"""

ORDER_STATUS_UPSERT_SQL = BASE_CTES + """
SELECT order_id,
       arg_max(decision, (payment_ts, payment_event_id, checkout_event_id)) AS decision,
       arg_max(payment_id, (payment_ts, payment_event_id, checkout_event_id)) AS payment_id,
       arg_max(paid_amount, (payment_ts, payment_event_id, checkout_event_id)) AS paid_amount,
       max(payment_ts) AS payment_ts, count(*) AS pair_count,
       bool_or(decision = 'READY_FOR_FULFILLMENT') AS ever_ready
FROM payment_decisions GROUP BY order_id
"""

DEDUP_CHECKOUT_EVENTS_SQL = """
SELECT event_id, min(record_ts) AS record_ts FROM checkout_events
WHERE event_id IS NOT NULL GROUP BY event_id
"""

PAYMENT_RETRY_RECOVERY_SQL = BASE_CTES + f"""
SELECT {_ist_date('first_failure_ts')} AS event_date, count(*) AS failed_orders,
       count(*) FILTER (WHERE last_authorized_ts > first_failure_ts) AS recovered_orders,
       sum(failures) AS failed_payments,
       {_ratio("count(*) FILTER (WHERE last_authorized_ts > first_failure_ts)", "count(*)")} AS recovery_rate
FROM (SELECT order_id,
             min(event_ts) FILTER (WHERE payment_status = 'FAILED') AS first_failure_ts,
             max(event_ts) FILTER (WHERE payment_status = 'AUTHORIZED') AS last_authorized_ts,
             count(*) FILTER (WHERE payment_status = 'FAILED') AS failures
      FROM valid_payments GROUP BY order_id)
WHERE first_failure_ts IS NOT NULL
GROUP BY 1
"""

REVIEW_BACKLOG_HOURLY_SQL = BASE_CTES + """
SELECT (r.payment_ts // 3600000) * 3600000 AS hour_start, r.decision, count(*) AS review_pairs,
       count(*) FILTER (WHERE g.last_ready_ts > r.payment_ts) AS resolved_pairs,
       count(*) - count(*) FILTER (WHERE g.last_ready_ts > r.payment_ts) AS open_pairs
FROM (SELECT * FROM payment_decisions WHERE NOT is_fulfillment_ready) r
LEFT JOIN (SELECT order_id, max(payment_ts) AS last_ready_ts FROM payment_decisions
           WHERE is_fulfillment_ready GROUP BY order_id) g USING (order_id)
GROUP BY 1, 2
"""

DECISION_RULE_BACKTEST_SQL = BASE_CTES + """
, wide AS (
  SELECT c.order_id, abs(p.event_ts - c.event_ts) AS distance, p.amount, p.fraud_score,
         p.payment_status = 'AUTHORIZED' AND c.currency = p.currency
           AND abs(c.expected_amount - p.amount) <= 1.0 AS passes
  FROM valid_checkouts c JOIN valid_payments p
    ON c.order_id = p.order_id AND abs(p.event_ts - c.event_ts) <= 2400000
),
settings AS (
  SELECT CAST(m AS INTEGER) AS match_minutes, CAST(f AS DOUBLE) AS fraud_threshold
  FROM (SELECT unnest([5, 10, 20, 40]) AS m), (SELECT unnest([0.6, 0.7, 0.8, 0.9]) AS f)
)
SELECT match_minutes, fraud_threshold, count(distance) AS matched_pairs,
       count(distance) FILTER (passes AND fraud_score < fraud_threshold) AS ready_pairs,
       count(DISTINCT order_id) FILTER (passes AND fraud_score < fraud_threshold) AS ready_orders,
       CAST(round(coalesce(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,12)))
         FILTER (passes AND fraud_score < fraud_threshold), 0), 2) AS DOUBLE) AS ready_paid_total
FROM settings LEFT JOIN wide ON distance <= match_minutes * 60000
GROUP BY ALL
"""

FULFILMENT_LATENCY_BY_CITY_SQL = BASE_CTES + f"""
, sorted AS (
  SELECT {_ist_date('payment_ts')} AS event_date, shipping_city,
         list(payment_latency_ms ORDER BY payment_latency_ms) AS l
  FROM payment_decisions WHERE is_fulfillment_ready GROUP BY ALL
)
SELECT event_date, shipping_city, len(l) AS ready_pairs, l[1] AS min_latency_ms,
       l[(len(l) * 50 + 99) // 100] AS p50_latency_ms, l[(len(l) * 90 + 99) // 100] AS p90_latency_ms,
       l[(len(l) * 99 + 99) // 100] AS p99_latency_ms, l[len(l)] AS max_latency_ms
FROM sorted
"""

PAYMENT_SETTLEMENT_RECONCILIATION_SQL = BASE_CTES + """
, authorized AS (SELECT DISTINCT * FROM valid_payments WHERE payment_status = 'AUTHORIZED'),
judged AS (
  SELECT a.*, EXISTS (FROM payment_decisions d WHERE d.order_id = a.order_id AND d.payment_ts = a.event_ts
                      AND d.payment_id = a.payment_id AND d.paid_amount = a.amount AND d.fraud_score = a.fraud_score
                      AND d.payment_currency = a.currency AND d.payment_status = 'AUTHORIZED') AS paired,
         EXISTS (FROM payment_decisions d WHERE d.order_id = a.order_id AND d.payment_ts = a.event_ts
                 AND d.payment_id = a.payment_id AND d.paid_amount = a.amount AND d.fraud_score = a.fraud_score
                 AND d.payment_currency = a.currency AND d.is_fulfillment_ready) AS ready
  FROM authorized a
),
firsts AS (
  SELECT order_id, first(payment_id ORDER BY event_ts, payment_id) AS settled FROM judged WHERE ready GROUP BY order_id
)
SELECT event_id, event_ts, order_id, payment_id, gateway, amount, currency,
       CASE WHEN ready AND payment_id = settled THEN 'FULFILLED' WHEN ready THEN 'EXTRA_CHARGE'
            WHEN paired THEN 'IN_REVIEW'
            WHEN order_id IN (SELECT order_id FROM valid_checkouts) THEN 'OUTSIDE_WINDOW'
            WHEN order_id IN (SELECT order_id FROM usable_checkouts WHERE order_id IS NOT NULL) THEN 'CHECKOUT_REJECTED'
            ELSE 'NO_CHECKOUT' END AS settlement
FROM judged LEFT JOIN firsts USING (order_id)
"""
