"""Customer accounts linked through shared email addresses.

Customers and normalised emails form a bipartite graph; a cluster is a
connected component, labelled by its smallest customer id. Only emails used
by two or more customer ids can link anything, so the graph is reduced to
those edges first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.components import connected_components


def normalised_email(col="customer_email"):
    """Email with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def shared_email_edges(valid_checkouts: DataFrame) -> DataFrame:
    """Distinct (customer_id, email) pairs of emails used by 2+ customer ids."""
    edges = (
        valid_checkouts.select("customer_id", normalised_email().alias("email"))
        .where(F.col("customer_id").isNotNull() & F.col("email").isNotNull() & (F.col("email") != ""))
        .distinct()
    )
    shared = edges.groupBy("email").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") >= 2).select("email")
    return edges.join(shared, "email")


def connected_labels(edges: DataFrame) -> DataFrame:
    """(customer_id, label): the smallest customer id of its component."""
    # Every customer of an email hangs on the email's smallest one.
    first = edges.groupBy("email").agg(F.min("customer_id").alias("b"))
    links = edges.join(first, "email").select(F.col("customer_id").alias("a"), "b")
    return connected_components(links).select(F.col("node").alias("customer_id"), F.col("component").alias("label"))


def email_clusters(valid_checkouts: DataFrame) -> DataFrame:
    """One row per customer id in a component of two or more ids."""
    edges = shared_email_edges(valid_checkouts)
    labels = connected_labels(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    shared = (
        edges.join(labels, "customer_id").select("email", "label").distinct()
        .groupBy("label").agg(F.count(F.lit(1)).alias("shared_emails"))
    )
    return (
        labels.join(sizes, "label").join(shared, "label", "left")
        .where(F.col("cluster_size") >= 2)
        .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size",
                F.coalesce("shared_emails", F.lit(0)).cast("long").alias("shared_emails"))
    )
