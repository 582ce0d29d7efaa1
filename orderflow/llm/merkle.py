"""A manifest of a table as hash trees, by which any row can be checked alone.

Every row is a leaf. The leaves of a source form a tree in the order of doc_id, in
which FANOUT neighbours at a time are hashed to their parent; the sources' roots
form another such tree. Each level is one table: lag and lead columns at fixed
offsets give a node its siblings, and the first child of each parent hashes them.
A row's proof lists the siblings on its way up. With it, the row's own digest
folds to the root, but only while the row is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.storage import materialize

FANOUT = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def manifest(docs: DataFrame, columns: Sequence[str] = LEAF_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of docs: doc_id, leaf, subroot, root, proof and the columns keep.

    leaf is the digest of the given columns, subroot the root of the row's source
    and root that of the whole table. proof has, level by level, the joined digests
    of the siblings left and right of the row's way up; a node without siblings on a
    level that has other nodes is hashed alone. A missing source is a source of its
    own and comes first, as do missing ids within a source. Rows that share an id
    are in the order of their digests, so repeated rows have equal digests but
    proofs of their own. An empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    digest = leaf_digest(*[F.col(c) for c in columns]).alias("digest")
    kept = F.struct(F.col("doc_id").alias("_id"), *keep).alias("row")
    leaves = materialize(docs.select(tree, F.col("doc_id").alias("place"), digest, kept), "merkle-leaves")

    levels, subroots = _climb(leaves)
    top_leaves = subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree", "height").alias("row")
    )
    top_levels, top = _climb(top_leaves)
    root = top.select("tree", "height", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    placed = _descend(top_levels, root, ["root"]).select(
        "row.tree", "row.height", F.col("digest").alias("subroot"), "root", "proof"
    )
    found = _descend(levels, materialize(placed, "merkle-sources"), ["subroot", "root"])
    return found.select(F.col("row._id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof",
                        *[F.col("row")[c].alias(c) for c in keep])


def verify(docs: DataFrame, stored: DataFrame, columns: Sequence[str] = LEAF_COLUMNS) -> DataFrame:
    """doc_id, folded_root and verified for every row of docs, against a manifest of earlier.

    A row whose id the manifest lacks has no folded root and isn't verified. With
    several rows of an id in the manifest, one that fits is enough.
    """
    now = docs.select(F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row"),
                      leaf_digest(*[F.col(c) for c in columns]).alias("now"))
    now = materialize(now, "merkle-received")
    folded = folded_root(F.col("now"), F.col("proof"))
    pairs = now.join(stored.select("doc_id", "root", "proof"), F.col("id").eqNullSafe(F.col("doc_id")), "left")
    best = F.max(F.struct(F.coalesce(folded == F.col("root"), F.lit(False)).alias("verified"), folded.alias("folded_root")))
    return pairs.groupBy("row", "id").agg(best.alias("best")).select(
        F.col("id").alias("doc_id"), "best.folded_root", "best.verified")


def _numbered(nodes: DataFrame) -> DataFrame:
    """Each tree's nodes with their position in the order of place, and the tree's size.

    The order comes from range partitions, so a tree may span many tasks; only the
    counts of trees per partition are summed up.
    """
    order = ["tree", "place", "digest"]
    ranged = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(
        ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line")), "merkle-order")
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("line").alias("first"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return ranged.join(shifts, ["tree", "part"]).select(
        "tree", (F.col("line") + F.col("shift")).alias("position"), "size", "digest", "row")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with their parent's position and the joined digests of their siblings on both sides."""
    slot, parent = F.col("position") % FANOUT, F.floor(F.col("position") / FANOUT)
    run = F.least(F.lit(FANOUT), F.col("size") - F.col("position") + slot)
    row = Window.partitionBy("tree", "parent").orderBy("position")
    left = [F.when(slot >= k, F.lag("digest", k).over(row)) for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + k < run, F.lead("digest", k).over(row)) for k in range(1, FANOUT)]
    return nodes.withColumn("parent", parent).select(
        "*", F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))


def _climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees from the leaves up, and each tree's root with its height."""
    levels = [materialize(_numbered(leaves), "merkle-level")]
    largest = levels[0].agg(F.max("size")).first()[0] or 1
    while largest > 1:
        first = _with_siblings(levels[-1].drop("row")).filter((F.col("size") > 1) & (F.col("position") % FANOUT == 0))
        parents = first.select(
            "tree", F.col("parent").alias("position"), F.ceil(F.col("size") / FANOUT).alias("size"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"))
        levels.append(materialize(parents, "merkle-level"))
        largest = -(-largest // FANOUT)
    roots = [x.filter("size = 1").select("tree", F.lit(i).alias("height"), "digest") for i, x in enumerate(levels)]
    joined = roots[0]
    for other in roots[1:]:
        joined = joined.unionByName(other)
    return levels, joined


def _descend(levels: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """The leaves with their proofs, which go on with those that tops has for the trees' roots."""
    above = None
    for height in reversed(range(len(levels))):
        mine = tops.filter(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("parent"), *carried, "proof")
        above = mine if above is None else mine.unionByName(above)
        nodes = _with_siblings(levels[height]).join(above, ["tree", "parent"])
        own = F.array(F.struct("left", "right"))
        proof = F.when(F.col("size") > 1, F.concat(own, "proof")).otherwise(F.col("proof")).alias("proof")
        if height == 0:
            return nodes.select("row", "digest", *carried, proof)
        above = materialize(nodes.select("tree", F.col("position").alias("parent"), *carried, proof), "merkle-proofs")
