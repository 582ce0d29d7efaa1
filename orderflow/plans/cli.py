"""Run one batch job over a table folder and write its result as Parquet.

    python -m orderflow.plans.cli payment_outcomes --tables /data/shop --out /data/out/outcomes
    python -m orderflow.plans.cli --list
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orderflow.plans import backfill, core, records, reports

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (core, ["valid_checkouts", "rejected_checkouts", "valid_payments", "payment_decisions",
                "fulfillment_orders", "review_orders", "payment_outcomes", "hourly_outcomes_rollup"]),
        (records, ["decode_checkout_records", "decode_payment_records", "quarantine_undecodable_records",
                   "keyless_json_publish", "keyed_json_sink"]),
        (reports, ["unmatched_checkouts", "orphan_payments", "duplicate_fulfillment_orders",
                   "decision_mix_by_city_day", "gateway_authorization_rate_hourly", "failure_reason_breakdown",
                   "payment_method_outcomes", "customer_order_summary", "product_sales_ranking",
                   "ready_revenue_daily", "rejection_reason_daily", "duplicate_event_report",
                   "dedup_checkout_events", "late_arrival_profile", "city_name_variants",
                   "unknown_product_checkouts", "catalog_price_drift", "tier_pricing", "tier_discount_audit",
                   "amount_mismatch_report", "hot_order_fanout", "checkout_funnel_daily",
                   "sales_channel_conversion", "value_band_distribution", "payment_latency_stats",
                   "fraud_score_distribution", "order_status_upsert", "approx_latency_quantiles",
                   "approx_distinct_customers", "approx_top_products", "review_audit_sample",
                   "customer_email_clusters", "payment_failure_model", "checkout_abandonment_model",
                   "amount_anomaly_detector", "payment_retry_recovery", "review_backlog_hourly",
                   "decision_rule_backtest", "fulfilment_latency_by_city", "payment_settlement_reconciliation"]),
        (backfill, ["historical_decision_backfill"]),
    ]
    for name in names
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run one orderflow batch job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("--tables", help="folder holding the input tables")
    parser.add_argument("--out", help="Parquet folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(f"{name}: {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return
    spark = SparkSession.builder.appName(f"orderflow-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
