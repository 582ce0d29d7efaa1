"""Joins on keys of which a few hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows is hot. There are never more hot
#: keys than the inverse of the share, which bounds the table that is broadcast.
HOT_SHARE = 1 / 2000


def left_join(rows: DataFrame, groups: DataFrame, key: str, copies: str, total: int, spread: str) -> DataFrame:
    """Left join of rows with groups, which has each key once.

    groups tells in its column copies how many rows have the key, total is the
    number of rows. Hot groups are broadcast, and their rows are dealt out by the
    column spread, so no task of the shuffled join for the others receives them.
    """
    names = [c for c in groups.columns if c != key]
    packed = groups.withColumn("_group", F.struct(*names)).select(key, copies, "_group")
    hot = packed.filter(F.col(copies) > total * HOT_SHARE).select(key, F.col("_group").alias("_hot"))
    rest = packed.filter(F.col(copies) <= total * HOT_SHARE).select(F.col(key).alias("_key"), "_group")
    kind = rows.schema[key].dataType
    marked = rows.join(F.broadcast(hot), key, "left").withColumn(
        "_key", F.when(F.col("_hot").isNull(), F.col(key)).otherwise(F.xxhash64(spread).cast(kind))
    )
    found = F.coalesce("_hot", "_group")
    joined = marked.join(rest, "_key", "left").withColumn("_found", found)
    return joined.select(*rows.columns, *[F.col("_found")[n].alias(n) for n in names])
