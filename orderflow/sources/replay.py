"""Replay a table as an arrival-ordered stream of files.

Reprocessing history through the streaming jobs needs the stored records
to arrive in the order the broker delivered them. The table is cut into
slices by arrival time (cut points come from a distributed quantile
sketch, not from collecting rows) and written once, one folder per slice.
The folders are then revealed one at a time to a stream that follows them.
Running the streaming jobs after each slice makes every slice its own
micro-batch, so watermarks advance as they would have live.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.streaming import publish as P


def _arrival_key(df: DataFrame, order_by: str) -> Column:
    col = df.schema[order_by].dataType.simpleString()
    c = F.col(order_by)
    return F.unix_micros(c) if col.startswith("timestamp") else c.cast("long")


def arrival_cuts(tables: list, order_by: str, slices: int) -> list:
    """Cut points splitting the tables together into about equal slices by arrival."""
    if slices <= 1:
        return []
    keys = None
    for df in tables:
        k = df.select(_arrival_key(df, order_by).alias("k")).where(F.col("k").isNotNull())
        keys = k if keys is None else keys.unionByName(k)
    probs = [i / slices for i in range(1, slices)]
    return sorted(set(int(c) for c in keys.approxQuantile("k", probs, 0.001)))


def replay_together(tables: list, folders: list, order_by: str, slices: int, cuts: list = None) -> Iterator[int]:
    """Reveal the tables' slices in their folders step by step, cut at the same arrival times.

    A generator: it yields the slice number after each slice is there, so the
    caller can run the streaming jobs in between. Rows without an arrival time
    come first. cuts: where to cut instead of into slices of equal size, in
    microseconds for times.
    """
    cuts = arrival_cuts(tables, order_by, slices) if cuts is None else sorted(cuts)
    for df, folder in zip(tables, folders):
        number = F.lit(0)
        for cut in cuts:
            number = number + F.when(_arrival_key(df, order_by) >= cut, 1).otherwise(0)
        df.withColumn("slice", number).write.partitionBy("slice").parquet(f"{folder}/_slices")
    for i in range(len(cuts) + 1):
        for df, folder in zip(tables, folders):
            if P.exists(df.sparkSession, f"{folder}/_slices/slice={i}"):
                P.rename(df.sparkSession, f"{folder}/_slices/slice={i}", f"{folder}/{P.batch_name(i)}")
        yield i


def replay(df: DataFrame, folder: str, order_by: str, slices: int, cuts: list = None) -> Iterator[int]:
    """Reveal one table's slices in its folder step by step, in arrival order."""
    return replay_together([df], [folder], order_by, slices, cuts)
