"""Operational reports over validated events and decision pairs.

Every report is a grouped aggregate whose measures are algebraic (counts,
exact sums, minima, maxima) or distinct counts, so Spark combines them
map-side before shuffling and a hot key (the guest account, a busy city,
the empty order id) never gathers its raw rows in one task. Windows run
only over already-aggregated rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow import config as C
from orderflow.functions.money import sum_money
from orderflow.functions.timefmt import lateness_ms, local_date, millis_to_timestamp
from orderflow.operators.outcomes import pair_event_ts


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def decision_mix_by_city_day(decisions: DataFrame) -> DataFrame:
    """Daily pairs and paid totals per city and decision, with city-day shares."""
    daily = decisions.groupBy(
        local_date(pair_event_ts()).alias("event_date"), "shipping_city", "decision"
    ).agg(F.count(F.lit(1)).alias("pair_count"), sum_money("paid_amount").alias("paid_total"))
    city_day = Window.partitionBy("event_date", "shipping_city")
    return daily.withColumn(
        "share_of_city_day", _ratio(F.col("pair_count"), F.sum("pair_count").over(city_day))
    )


def gateway_authorization_rate_hourly(valid_payments: DataFrame) -> DataFrame:
    """Hourly authorization and failure counts and rate per gateway."""
    status = F.col("payment_status")
    hour = millis_to_timestamp(F.floor(F.col("event_ts") / F.lit(3_600_000)) * F.lit(3_600_000))
    return (
        valid_payments.groupBy("gateway", hour.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count(F.when(status == "AUTHORIZED", 1)).alias("authorized"),
            F.count(F.when(status == "FAILED", 1)).alias("failed"),
        )
        .withColumn("other_status", F.col("payments") - F.col("authorized") - F.col("failed"))
        .withColumn("authorization_rate", _ratio(F.col("authorized"), F.col("payments")))
        .select("gateway", "hour_start", "payments", "authorized", "failed", "other_status",
                "authorization_rate")
    )


def strip_space(c):
    """Remove leading and trailing white space (Unicode)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def failure_reason_breakdown(valid_payments: DataFrame) -> DataFrame:
    """Failed payments by gateway and normalised failure reason."""
    reason = F.upper(strip_space(F.col("failure_reason")))
    reason = F.when(reason.isNull() | (reason == ""), "UNKNOWN").otherwise(reason)
    return (
        valid_payments.where(F.col("payment_status") == "FAILED")
        .groupBy("gateway", reason.alias("failure_reason"))
        .agg(
            F.count(F.lit(1)).alias("failed_count"),
            sum_money("amount").alias("failed_amount"),
            F.countDistinct("order_id").alias("distinct_orders"),
        )
    )


def payment_method_outcomes(decisions: DataFrame) -> DataFrame:
    """Pairs, paid totals and latency per payment method and decision."""
    lat = F.col("payment_latency_ms")
    return decisions.groupBy("payment_method", "decision").agg(
        F.count(F.lit(1)).alias("pair_count"),
        sum_money("paid_amount").alias("paid_total"),
        F.avg(lat).cast("double").alias("mean_latency_ms"),
        F.count(F.when(lat < 0, 1)).alias("negative_latency_pairs"),
    )


def customer_order_summary(valid_checkouts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per-customer checkout, fulfilment and review totals."""
    ready = F.col("decision") == C.DECISION_READY
    checkouts = valid_checkouts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("checkout_rows"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    pairs = decisions.groupBy("customer_id").agg(
        F.count(F.when(ready, 1)).alias("ready_pairs"),
        sum_money(F.when(ready, F.col("paid_amount"))).alias("ready_paid_total"),
        F.count(F.when(~ready, 1)).alias("review_pairs"),
    )
    return (
        checkouts.join(pairs, "customer_id", "left")
        .select(
            "customer_id", "checkout_rows", "distinct_orders", "first_event_ts", "last_event_ts",
            F.coalesce("ready_pairs", F.lit(0)).cast("long").alias("ready_pairs"),
            F.coalesce("ready_paid_total", F.lit(0.0)).alias("ready_paid_total"),
            F.coalesce("review_pairs", F.lit(0)).cast("long").alias("review_pairs"),
        )
    )


def product_sales_ranking(decisions: DataFrame, top: int = 10) -> DataFrame:
    """Top products by fulfilled quantity within each category."""
    per_product = (
        decisions.where(F.col("decision") == C.DECISION_READY)
        .groupBy("category", "product_id")
        .agg(
            F.sum("quantity").cast("long").alias("ready_quantity"),
            sum_money("paid_amount").alias("ready_paid_total"),
        )
    )
    order = Window.partitionBy("category").orderBy(
        F.col("ready_quantity").desc(), F.col("product_id").asc_nulls_last()
    )
    return (
        per_product.withColumn("product_rank", F.row_number().over(order))
        .where(F.col("product_rank") <= top)
        .select("category", F.col("product_rank").cast("int"), "product_id", "ready_quantity",
                "ready_paid_total")
    )


def ready_revenue_daily(decisions: DataFrame) -> DataFrame:
    """Daily fulfilled revenue per city and payment currency."""
    return (
        decisions.where(F.col("decision") == C.DECISION_READY)
        .groupBy(local_date("payment_ts").alias("event_date"), "shipping_city", "payment_currency")
        .agg(
            F.count(F.lit(1)).alias("ready_pairs"),
            sum_money("paid_amount").alias("revenue"),
            F.countDistinct("order_id").alias("distinct_orders"),
        )
    )


def rejection_reason_daily(usable_checkouts_with_reason: DataFrame) -> DataFrame:
    """Rejections per local day and reason, with their share of the day's rows.

    Input: usable checkout rows with a rejection_reason column that is null
    for valid rows.
    """
    counts = usable_checkouts_with_reason.groupBy(
        local_date("event_ts").alias("event_date"), "rejection_reason"
    ).agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("event_date")
    return (
        counts.withColumn("day_rows", F.sum("n").over(day))
        .where(F.col("rejection_reason").isNotNull())
        .select(
            "event_date", "rejection_reason", F.col("n").alias("rejected_count"),
            F.col("day_rows").cast("long"), _ratio(F.col("n"), F.col("day_rows")).alias("share"),
        )
    )


def duplicate_events(events: DataFrame, table_name: str) -> DataFrame:
    """Event ids delivered more than once, with copies and distinct versions.

    Only ids, times and digests of the rows are shuffled. Two rows are the same
    version when their digests of 96 bits, taken over values and nulls, are equal.
    """
    values = [x for c in events.columns for x in (F.col(c), F.col(c).isNull())]
    digest = [F.xxhash64(*values).alias("x"), F.hash(*values).alias("y")]
    versions = events.where(F.col("event_id").isNotNull()).groupBy("event_id", *digest).agg(
        F.count(F.lit(1)).alias("copies"), F.min("record_ts").alias("first"), F.max("record_ts").alias("last"))
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("copies").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("distinct_versions"),
            F.min("first").alias("first_record_ts"),
            F.max("last").alias("last_record_ts"),
        )
        .where(F.col("copies") > 1)
        .select(F.lit(table_name).alias("table_name"), "event_id", "copies", "distinct_versions",
                "first_record_ts", "last_record_ts")
    )


def first_delivery_per_event(events: DataFrame) -> DataFrame:
    """One row per non-null event id: a copy with the earliest record_ts.

    min_by is a map-side combinable aggregate, so an event id redelivered
    many times never sorts its copies in one task.
    """
    cols = events.columns
    return (
        events.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols if c != "event_id"]), F.col("record_ts")).alias("r"))
        .select("event_id", *[F.col(f"r.{c}").alias(c) for c in cols if c != "event_id"])
        .select(*cols)
    )


LATENESS_BUCKETS = [("<0", 0), ("0-3s", 3_000), ("3s-1m", 60_000), ("1m-10m", 600_000),
                    ("10m-1h", 3_600_000)]


def lateness_bucket(late):
    """'<0', '0-3s', '3s-1m', '1m-10m', '10m-1h' or '>1h' for a lateness in ms."""
    expr = F.when(late < 0, "<0")
    for label, upper in LATENESS_BUCKETS[1:]:
        expr = expr.when(late <= upper, label)
    return expr.otherwise(">1h")


def late_arrival_profile(events: DataFrame, table_name: str) -> DataFrame:
    """Rows and worst lateness per local day and lateness bucket."""
    late = lateness_ms("record_ts", "event_ts")
    return (
        events.where(F.col("event_ts").isNotNull())
        .select(local_date("event_ts").alias("event_date"), late.alias("late"))
        .groupBy("event_date", lateness_bucket(F.col("late")).alias("lateness_bucket"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.max("late").alias("max_lateness_ms"))
        .select(F.lit(table_name).alias("table_name"), "event_date", "lateness_bucket",
                "row_count", "max_lateness_ms")
    )


def city_name_variants(checkout_events: DataFrame) -> DataFrame:
    """City spellings that differ only in case or surrounding white space."""
    per_spelling = checkout_events.where(F.col("shipping_city").isNotNull()) \
        .groupBy("shipping_city").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy(F.upper(strip_space(F.col("shipping_city"))).alias("normalized_city"))
        .agg(
            F.sort_array(F.collect_list("shipping_city")).alias("variants"),
            F.sum("n").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("spellings"),
        )
        .where(F.col("spellings") >= 2)
        .select("normalized_city", "variants", "row_count")
    )


def unknown_product_checkouts(valid_checkouts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid checkouts of products missing from the catalogue, per product id."""
    known = catalog.select("product_id")
    return (
        valid_checkouts.join(known, "product_id", "left_anti")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("checkout_rows"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            sum_money("expected_amount").alias("expected_total"),
        )
    )


def catalog_price_drift(valid_checkouts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue products sold at a unit price other than the list price."""
    drift = F.col("unit_price") != F.col("list_price")
    return (
        valid_checkouts.select("product_id", "unit_price")
        .join(catalog.select("product_id", "list_price"), "product_id")
        .groupBy("product_id", "list_price")
        .agg(
            F.count(F.when(drift, 1)).alias("drift_rows"),
            F.count(F.lit(1)).alias("product_rows"),
            F.min(F.when(drift, F.col("unit_price"))).alias("min_unit_price"),
            F.max(F.when(drift, F.col("unit_price"))).alias("max_unit_price"),
        )
        .where(F.col("drift_rows") > 0)
        .select("product_id", "list_price", "drift_rows", "product_rows",
                _ratio(F.col("drift_rows"), F.col("product_rows")).alias("drift_share"),
                "min_unit_price", "max_unit_price")
    )


def value_band_distribution(valid_checkouts: DataFrame) -> DataFrame:
    """Valid checkouts per value band and currency, with totals."""
    return valid_checkouts.groupBy("order_value_band", "currency").agg(
        F.count(F.lit(1)).alias("checkout_rows"),
        sum_money("expected_amount").alias("expected_total"),
        F.max("expected_amount").alias("max_expected"),
    )


def payment_latency_stats(decisions: DataFrame) -> DataFrame:
    """Exact latency statistics per shipping city."""
    lat = F.col("payment_latency_ms")
    return decisions.groupBy("shipping_city").agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.min(lat).alias("min_latency_ms"),
        F.max(lat).alias("max_latency_ms"),
        F.avg(lat).cast("double").alias("mean_latency_ms"),
        F.count(F.when(lat < 0, 1)).alias("negative_pairs"),
        F.count(F.when(lat > 300_000, 1)).alias("over_5m_pairs"),
    )


def fraud_score_distribution(valid_payments: DataFrame) -> DataFrame:
    """Fraud-score histogram in twentieths per gateway.

    A score is compared with the bounds themselves, as a product with 20 could
    round it up into the next bucket. A score of 1 belongs to the last bucket.
    """
    score = F.col("fraud_score")
    reached = [F.when(score >= F.lit(k / 20), 1).otherwise(0) for k in range(1, 20)]
    bucket = sum(reached, F.lit(0)) / F.lit(20)
    return valid_payments.groupBy("gateway", bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(F.col("payment_status") == "AUTHORIZED", 1)).alias("authorized"),
    )


def amount_mismatch_report(decisions: DataFrame) -> DataFrame:
    """Pairs that failed the amount rule, with the signed difference."""
    return decisions.where(F.col("decision") == C.DECISION_AMOUNT_MISMATCH).select(
        "order_id", "payment_id", "payment_gateway", "expected_amount", "paid_amount",
        (F.col("paid_amount") - F.col("expected_amount")).alias("difference"), "payment_ts",
    )


def hot_order_fanout(valid_checkouts: DataFrame, valid_payments: DataFrame,
                     decisions: DataFrame) -> DataFrame:
    """Orders with two or more pairs, with their row counts on each side."""
    fan = decisions.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("decision_rows"),
        F.count(F.when(F.col("is_fulfillment_ready"), 1)).alias("ready_rows"),
    ).where(F.col("decision_rows") >= 2)
    c = valid_checkouts.groupBy("order_id").agg(F.count(F.lit(1)).alias("checkout_rows"))
    p = valid_payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payment_rows"))
    return fan.join(c, "order_id").join(p, "order_id").select(
        "order_id", "checkout_rows", "payment_rows", "decision_rows", "ready_rows"
    )


def duplicate_fulfillment_orders(decisions: DataFrame) -> DataFrame:
    """Orders sent to fulfilment more than once.

    decisions is read twice. Most orders have one ready row, so they are left out
    before distinct ids are counted, which takes several rows for each.
    """
    ready = decisions.where(F.col("is_fulfillment_ready"))
    several = ready.groupBy(F.col("order_id").alias("_id")).count().where(F.col("count") >= 2)
    return (
        ready.join(several, F.col("order_id").eqNullSafe(F.col("_id")), "left_semi")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("ready_rows"),
            F.countDistinct("payment_id").alias("distinct_payment_ids"),
            F.countDistinct("checkout_event_id").alias("distinct_checkout_events"),
            F.countDistinct("payment_event_id").alias("distinct_payment_events"),
            sum_money("paid_amount").alias("ready_paid_total"),
        )
    )


def funnel_counts(groups, flagged: DataFrame, raw: DataFrame = None) -> DataFrame:
    """Valid, matched and ready checkout rows per group, and raw ones if given.

    flagged has valid checkouts with their match flags. Groups without a raw row
    are left out where raw rows are given. Null groups stay groups of their own.
    """
    rows = flagged.select(*groups, F.lit(0).alias("a"), F.lit(1).alias("v"), F.col("matched").cast("int").alias("m"),
                          F.col("ready").cast("int").alias("r"))
    measures = {"v": "valid_rows", "m": "matched_rows", "r": "ready_rows"}
    if raw is not None:
        rows = rows.unionByName(raw.select(*groups, *[F.lit(int(c == "a")).alias(c) for c in "avmr"]))
        measures = {"a": "raw_rows"} | measures
    keys = rows.columns[: len(groups)]
    counts = rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(name) for c, name in measures.items()])
    return counts if raw is None else counts.where(F.col("raw_rows") > 0)


def with_rate(counts: DataFrame, name: str) -> DataFrame:
    """Funnel counts with the share of valid checkouts that got ready."""
    return counts.withColumn(name, F.try_divide(F.col("ready_rows").cast("double"), F.col("valid_rows").cast("double")))


QUANTILES = {"p50_latency_ms": 50, "p90_latency_ms": 90, "p99_latency_ms": 99}


def fulfilment_latency(decisions: DataFrame) -> DataFrame:
    """Ready pairs per local payment day and city, with latencies at exact ranks.

    Equal latencies are counted before anything is ordered, so a day of a city has
    at most one row per millisecond of the match interval, whatever it sells. The
    value of a quantile q of n pairs is that at rank ceil(q * n); nothing is
    interpolated.
    """
    group = ["event_date", "shipping_city"]
    counted = decisions.where("is_fulfillment_ready").groupBy(
        local_date("payment_ts").alias("event_date"), "shipping_city", "payment_latency_ms").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy(*group).orderBy("payment_latency_ms").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("reached", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(Window.partitionBy(*group)))
    latency = F.col("payment_latency_ms")
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("ready_pairs"), F.min(latency).alias("min_latency_ms"),
        *[F.min(F.when(F.col("reached") * 100 >= F.col("total") * q, latency)).alias(name) for name, q in QUANTILES.items()],
        F.max(latency).alias("max_latency_ms"))


def payment_retry_recovery(valid_payments: DataFrame) -> DataFrame:
    """How often a failed payment is followed by an authorized one, per day.

    Per order id (exact; '' is an order) with at least one FAILED payment:
    it is recovered when an AUTHORIZED payment of the order has a later
    event time than its first failure. Grouped by the local date of the
    first failure. The per-order step is a combinable aggregate (minimum
    and maximum times, counts), so a hot order id costs one row per task.
    """
    status = F.col("payment_status")
    per_order = valid_payments.groupBy("order_id").agg(
        F.min(F.when(status == "FAILED", F.col("event_ts"))).alias("first_failure_ts"),
        F.max(F.when(status == C.AUTHORIZED_STATUS, F.col("event_ts"))).alias("last_authorized_ts"),
        F.count(F.when(status == "FAILED", 1)).alias("failures"),
    ).where(F.col("first_failure_ts").isNotNull())
    recovered = F.coalesce(F.col("last_authorized_ts") > F.col("first_failure_ts"), F.lit(False))
    return (
        per_order.groupBy(local_date("first_failure_ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("failed_orders"),
            F.count(F.when(recovered, 1)).alias("recovered_orders"),
            F.sum("failures").cast("long").alias("failed_payments"),
        )
        .withColumn("recovery_rate", _ratio(F.col("recovered_orders"), F.col("failed_orders")))
    )


def review_backlog_hourly(decisions: DataFrame) -> DataFrame:
    """Review pairs per hour and decision, and how many a later ready pair resolved.

    A review pair is resolved when the same order id has a ready pair with a
    later payment time. Each order's latest ready payment time is one
    combinable aggregate, joined back with one row per order, so a hot order
    id never pairs its review rows with its ready rows.
    """
    ready = decisions.where(F.col("is_fulfillment_ready")).groupBy("order_id").agg(
        F.max("payment_ts").alias("last_ready_ts"))
    review = decisions.where(~F.col("is_fulfillment_ready")).select("order_id", "decision", "payment_ts")
    resolved = F.coalesce(F.col("last_ready_ts") > F.col("payment_ts"), F.lit(False))
    return (
        review.join(ready, "order_id", "left")
        .groupBy((F.floor(F.col("payment_ts") / F.lit(3_600_000)) * F.lit(3_600_000)).alias("hour_start"),
                 "decision")
        .agg(F.count(F.lit(1)).alias("review_pairs"), F.count(F.when(resolved, 1)).alias("resolved_pairs"))
        .withColumn("open_pairs", F.col("review_pairs") - F.col("resolved_pairs"))
    )
