"""Approximate and sampled summaries that stay cheap over the full history.

Quantiles and distinct counts use Spark's mergeable sketches (the
Greenwald-Khanna summary behind percentile_approx, HyperLogLog++ behind
approx_count_distinct): each task builds a partial sketch, so the shuffle
carries sketches, not rows. Top lists and samples use a per-group row
limit, which Spark applies partially before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.timefmt import local_date


def latency_quantiles(decisions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 payment latency per shipping city."""
    q = F.percentile_approx("payment_latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        decisions.groupBy("shipping_city")
        .agg(F.count(F.lit(1)).alias("pair_count"), q.alias("q"))
        .select(
            "shipping_city", "pair_count",
            F.col("q")[0].cast("long").alias("p50_latency_ms"),
            F.col("q")[1].cast("long").alias("p90_latency_ms"),
            F.col("q")[2].cast("long").alias("p99_latency_ms"),
        )
    )


def distinct_customers(valid_checkouts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Checkout rows and approximate distinct customers per local day and city."""
    return valid_checkouts.groupBy(local_date("event_ts").alias("event_date"), "shipping_city").agg(
        F.count(F.lit(1)).alias("checkout_rows"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def top_products(valid_checkouts: DataFrame, top: int = 10) -> DataFrame:
    """Most checked-out products per local day.

    Counts per (day, product) are combined map-side, and the per-day rank
    limit is applied to those counts, so the list costs one small shuffle.
    """
    counts = valid_checkouts.groupBy(local_date("event_ts").alias("event_date"), "product_id").agg(
        F.count(F.lit(1)).alias("estimated_rows")
    )
    order = Window.partitionBy("event_date").orderBy(
        F.col("estimated_rows").desc(), F.col("product_id").asc_nulls_last()
    )
    return (
        counts.withColumn("product_rank", F.row_number().over(order))
        .where(F.col("product_rank") <= top)
        .select("event_date", F.col("product_rank").cast("int"), "product_id", "estimated_rows")
    )


def sample_per_group(df: DataFrame, groups, size: int, seed: int = 17) -> DataFrame:
    """A uniform random sample of min(n, size) rows of each group.

    Rows are ranked by a seeded random key within their group and the top
    `size` kept; Spark applies the per-group limit in each task before the
    shuffle, so a hot group ships at most `size` rows per task.
    """
    order = Window.partitionBy(*groups).orderBy("_sample_key")
    return (
        df.withColumn("_sample_key", F.rand(seed))
        .withColumn("_sample_rank", F.row_number().over(order))
        .where(F.col("_sample_rank") <= size)
        .drop("_sample_key", "_sample_rank")
    )
