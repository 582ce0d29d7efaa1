"""Batch report jobs over the event and reference tables.

Each job takes a SparkSession and the folder holding the tables and
returns a DataFrame plan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import rules
from orderflow.functions.timefmt import local_date
from orderflow.operators import backtest, matching, order_status, pricing, reports, settlement, sketches
from orderflow.plans.core import payment_decisions, rejected_checkouts, valid_checkouts, valid_payments
from orderflow.plans.stored import stored
from orderflow.sources import tables


def unmatched_checkouts(spark: SparkSession, base: str) -> DataFrame:
    """Valid checkouts that no valid payment matched within ten minutes."""
    vc, vp = valid_checkouts(spark, base), valid_payments(spark, base)
    alone = matching.checkouts_in_pairs(vc, vp, matched=False)
    flagged = matching.with_order_presence(alone, vp, "has_late_payment")
    return flagged.select("event_id", "event_ts", "order_id", "customer_id", "expected_amount",
                          "currency", "shipping_city", "order_value_band", "has_late_payment")


def orphan_payments(spark: SparkSession, base: str) -> DataFrame:
    """Valid payments that matched no valid checkout within ten minutes."""
    vc, vp = valid_checkouts(spark, base), valid_payments(spark, base)
    alone = matching.payments_in_pairs(vc, vp, matched=False)
    flagged = matching.with_order_presence(alone, vc, "has_checkout_elsewhere")
    return flagged.select("event_id", "event_ts", "order_id", "payment_id", "payment_status",
                          "amount", "currency", "gateway", "has_checkout_elsewhere")


def duplicate_fulfillment_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders sent to fulfilment more than once."""
    ready = payment_decisions(spark, base).where("is_fulfillment_ready").select(
        "order_id", "payment_id", "checkout_event_id", "payment_event_id", "paid_amount", "is_fulfillment_ready")
    return reports.duplicate_fulfillment_orders(stored(ready, "duplicate-fulfilment"))


def decision_mix_by_city_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily decision counts and totals per city, with shares."""
    return reports.decision_mix_by_city_day(payment_decisions(spark, base))


def gateway_authorization_rate_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly authorization rates per gateway."""
    return reports.gateway_authorization_rate_hourly(valid_payments(spark, base))


def failure_reason_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Failed payments by gateway and reason."""
    return reports.failure_reason_breakdown(valid_payments(spark, base))


def payment_method_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Decisions and latency per payment method."""
    return reports.payment_method_outcomes(payment_decisions(spark, base))


def customer_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer checkout and fulfilment totals."""
    return reports.customer_order_summary(valid_checkouts(spark, base), payment_decisions(spark, base))


def product_sales_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Ten products with the largest fulfilled quantity per category."""
    return reports.product_sales_ranking(payment_decisions(spark, base))


def ready_revenue_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily fulfilled revenue per city and currency."""
    return reports.ready_revenue_daily(payment_decisions(spark, base))


def rejection_reason_daily(spark: SparkSession, base: str) -> DataFrame:
    """Rejected checkouts per local day and reason, with shares."""
    events = tables.checkout_events(spark, base)
    usable = events.where(rules.usable_event_time()).select(
        "event_ts", rules.checkout_rejection_reason().alias("rejection_reason")
    )
    return reports.rejection_reason_daily(usable)


def duplicate_event_report(spark: SparkSession, base: str) -> DataFrame:
    """Event ids delivered more than once in either event table."""
    return reports.duplicate_events(tables.checkout_events(spark, base), "checkout_events").unionByName(
        reports.duplicate_events(tables.payment_events(spark, base), "payment_events")
    )


def dedup_checkout_events(spark: SparkSession, base: str) -> DataFrame:
    """One checkout row per event id, the first delivered."""
    return stored(reports.first_delivery_per_event(tables.checkout_events(spark, base)), "dedup_checkout_events")


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Arrival lateness profile per table, local day and bucket."""
    return reports.late_arrival_profile(tables.checkout_events(spark, base), "checkout_events").unionByName(
        reports.late_arrival_profile(tables.payment_events(spark, base), "payment_events")
    )


def city_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """City spellings differing only in case or surrounding space."""
    return reports.city_name_variants(tables.checkout_events(spark, base))


def unknown_product_checkouts(spark: SparkSession, base: str) -> DataFrame:
    """Valid checkouts of products missing from the catalogue."""
    return reports.unknown_product_checkouts(valid_checkouts(spark, base), tables.product_catalog(spark, base))


def catalog_price_drift(spark: SparkSession, base: str) -> DataFrame:
    """Products sold at a price other than their list price."""
    return reports.catalog_price_drift(valid_checkouts(spark, base), tables.product_catalog(spark, base))


def tier_pricing(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue and tier pricing of every checkout."""
    return pricing.tier_pricing(tables.checkout_events(spark, base), tables.product_catalog(spark, base),
                                tables.tier_discounts(spark, base))


def tier_discount_audit(spark: SparkSession, base: str) -> DataFrame:
    """Valid checkouts whose discount disagrees with their tier."""
    return pricing.tier_discount_audit(valid_checkouts(spark, base), tables.tier_discounts(spark, base))


def amount_mismatch_report(spark: SparkSession, base: str) -> DataFrame:
    """Pairs failing the amount rule, with the difference."""
    return reports.amount_mismatch_report(payment_decisions(spark, base))


def hot_order_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Order ids producing more than one pair."""
    return reports.hot_order_fanout(valid_checkouts(spark, base), valid_payments(spark, base),
                                    payment_decisions(spark, base))


def checkout_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily funnel from raw to valid, matched and ready checkouts."""
    usable = tables.checkout_events(spark, base).where(rules.usable_event_time())
    day = local_date("event_ts").alias("event_date")
    return reports.with_rate(reports.funnel_counts([day], _matched_checkouts(spark, base), usable), "ready_rate")


def _matched_checkouts(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Valid checkouts with their match flags, narrowed before the join."""
    needed = valid_checkouts(spark, base).select("order_id", "event_ts", "currency", "expected_amount", *columns)
    return matching.checkouts_with_matches(needed, valid_payments(spark, base))


def sales_channel_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Conversion from valid checkout to ready pair per channel and band."""
    groups = ["sales_channel", "order_value_band"]
    return reports.with_rate(reports.funnel_counts(groups, _matched_checkouts(spark, base, *groups)), "conversion_rate")


def value_band_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Valid checkouts over value bands and currencies."""
    return reports.value_band_distribution(valid_checkouts(spark, base))


def payment_latency_stats(spark: SparkSession, base: str) -> DataFrame:
    """Exact latency statistics per city."""
    return reports.payment_latency_stats(payment_decisions(spark, base))


def fraud_score_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Fraud-score histogram per gateway."""
    return reports.fraud_score_distribution(valid_payments(spark, base))


def order_status_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current status per order from all decision pairs."""
    return order_status.current_status(payment_decisions(spark, base))


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate latency percentiles per city."""
    return sketches.latency_quantiles(payment_decisions(spark, base))


def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct customers per local day and city."""
    return sketches.distinct_customers(valid_checkouts(spark, base))


def approx_top_products(spark: SparkSession, base: str) -> DataFrame:
    """Ten most checked-out products per local day."""
    return sketches.top_products(valid_checkouts(spark, base))


def review_audit_sample(spark: SparkSession, base: str) -> DataFrame:
    """Up to fifty random review pairs per local day and decision."""
    review = payment_decisions(spark, base).where(~F.col("is_fulfillment_ready")).select(
        local_date("payment_ts").alias("event_date"), "decision", "order_id", "payment_id",
        "expected_amount", "paid_amount", "fraud_score",
    )
    return sketches.sample_per_group(review, ["event_date", "decision"], 50)


def payment_failure_model(spark: SparkSession, base: str) -> DataFrame:
    """Held-out payment failure probabilities from a model trained on older pairs."""
    from orderflow.operators import models
    return models.payment_failure_scores(stored(payment_decisions(spark, base), "decisions"))


def checkout_abandonment_model(spark: SparkSession, base: str) -> DataFrame:
    """Held-out probabilities that a valid checkout stays unpaid."""
    from orderflow.operators import models
    flagged = matching.checkouts_with_matches(valid_checkouts(spark, base), valid_payments(spark, base))
    return models.abandonment_scores(stored(flagged, "matched_checkouts"))


def amount_anomaly_detector(spark: SparkSession, base: str) -> DataFrame:
    """Decision pairs scored for unusual paid amounts per product, tier and gateway."""
    from orderflow.operators import models
    return models.amount_anomalies(stored(payment_decisions(spark, base), "decisions"), tables.product_catalog(spark, base))


def customer_email_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids linked through shared email addresses."""
    from orderflow.operators import clusters
    return clusters.email_clusters(valid_checkouts(spark, base))


def payment_retry_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of orders whose failed payment was followed by an authorized one."""
    return reports.payment_retry_recovery(valid_payments(spark, base))


def review_backlog_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly review pairs per decision, resolved by a later ready pair or still open."""
    return reports.review_backlog_hourly(stored(payment_decisions(spark, base), "decisions"))


def decision_rule_backtest(spark: SparkSession, base: str) -> DataFrame:
    """What other match intervals and fraud thresholds would have sent to fulfilment."""
    return backtest.rule_backtest(valid_checkouts(spark, base), valid_payments(spark, base))


def fulfilment_latency_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Exact latency quantiles of ready pairs per local day and shipping city."""
    return reports.fulfilment_latency(payment_decisions(spark, base))


def payment_settlement_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Every authorized payment as fulfilled, charged twice, in review or without a usable checkout."""
    return settlement.settlements(valid_checkouts(spark, base), valid_payments(spark, base),
                                  rejected_checkouts(spark, base))
