"""Email clusters against a union-find over the same rows."""

from collections import defaultdict

from orderflow.operators import clusters
from orderflow.plans import core, reports

from .conftest import scale_dir


def brute_force(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_email = defaultdict(set)
    for cust, email in rows:
        if cust is None or email is None or email.strip() == "":
            continue
        by_email[email.strip().lower()].add(cust)
    for ids in by_email.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(set)
    for ids in by_email.values():
        for c in ids:
            comps[find(c)].add(c)
    out = {}
    for members in comps.values():
        if len(members) < 2:
            continue
        shared = sum(1 for ids in by_email.values() if len(ids) >= 2 and ids <= members)
        for c in members:
            out[c] = (min(members), len(members), shared)
    return out


def test_clusters_match_union_find(spark):
    # Made-up accounts for the test: a chain a-b-c through two emails, a pair d-e, a loner f.
    rows = [("cust_c", " X@Mail.test "), ("cust_b", "x@mail.test"), ("cust_b", "y@mail.test"),
            ("cust_a", "Y@MAIL.TEST"), ("cust_e", "z@mail.test"), ("cust_d", "z@mail.test"),
            ("cust_f", "f@mail.test"), ("cust_f", None), ("cust_g", ""), ("cust_h", "")]
    for i in range(30):
        rows.append((f"cust_{i:03d}", f"chain{i // 2}@mail.test"))
        rows.append((f"cust_{i:03d}", f"chain{(i + 1) // 2}@mail.test"))
    df = spark.createDataFrame(rows, "customer_id string, customer_email string")
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"], r["shared_emails"])
           for r in clusters.email_clusters(df).collect()}
    assert got == brute_force(rows)
    assert got["cust_c"] == ("cust_a", 3, 2)


def test_clusters_on_tables(spark):
    base = scale_dir("sf0.01")
    rows = [(r[0], r[1]) for r in core.valid_checkouts(spark, base).select("customer_id", "customer_email").collect()]
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"], r["shared_emails"])
           for r in reports.customer_email_clusters(spark, base).collect()}
    assert got == brute_force(rows)
