"""Exact duplicates, found with counting quotient filters.

Every task builds a counting quotient filter of its texts' fingerprints: the
high bits of a fingerprint (the quotient) name a slot run, the low bits (the
remainder) are stored there in order, each with its count. Runs of the same
quotients from all tasks merge without loss by their sorted remainders. Only
texts whose fingerprint counts more than one go on to the byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.hot_keys import left_join
from orderflow.llm.id_filter import likely_in, not_in
from orderflow.llm.storage import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
QUOTIENT_BITS = 12
FLUSH_ROWS = 1 << 20


def normalized(text: str = "text"):
    """The text with every run of white space as one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


class QuotientFilter:
    """A counting quotient filter over 64-bit fingerprints.

    Remainders lie in one array, ordered by quotient and then by value, with a
    parallel array of counts; starts[q] is where the run of quotient q begins.
    """

    def __init__(self, fingerprints: np.ndarray, counts: np.ndarray | None = None):
        shift = np.uint64(64 - QUOTIENT_BITS)
        order = np.argsort(fingerprints, kind="stable")
        ordered = fingerprints[order]
        first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]) != 0) if len(ordered) else np.zeros(0, np.int64)
        weight = np.ones(len(ordered), np.int64) if counts is None else counts[order]
        self.counts = np.add.reduceat(weight, first) if len(first) else np.zeros(0, np.int64)
        distinct = ordered[first]
        self.remainders = distinct & np.uint64((1 << (64 - QUOTIENT_BITS)) - 1)
        self.starts = np.searchsorted(distinct >> shift, np.arange((1 << QUOTIENT_BITS) + 1, dtype=np.uint64))

    def runs(self) -> Iterator[tuple[int, bytes, bytes]]:
        """(quotient, remainders, counts) of every quotient in use."""
        for q in np.flatnonzero(np.diff(self.starts)):
            a, b = self.starts[q], self.starts[q + 1]
            yield int(q), self.remainders[a:b].tobytes(), self.counts[a:b].tobytes()


def merge_runs(remainders: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge one quotient's runs from several filters: sorted remainders, summed counts."""
    merged = QuotientFilter(
        np.frombuffer(b"".join(remainders), np.uint64), np.frombuffer(b"".join(counts), np.int64)
    )
    return merged.remainders, merged.counts


def repeated_fingerprints(hashed: DataFrame) -> DataFrame:
    """(fingerprint, copies) of every fingerprint that occurs more than once."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            rows = list(QuotientFilter(np.concatenate(held)).runs())
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                names=["quotient", "remainders", "counts"],
            )

        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
                size += batch.num_rows
            if size >= FLUSH_ROWS:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    def merge(table: pa.Table) -> pa.Table:
        quotient = table.column("quotient")[0].as_py()
        remainders, counts = merge_runs(table.column("remainders").to_pylist(), table.column("counts").to_pylist())
        twice = counts > 1
        whole = remainders[twice] | np.uint64(quotient << (64 - QUOTIENT_BITS))
        return pa.table({"fingerprint": whole.view(np.int64), "copies": counts[twice]})

    runs = hashed.select("fingerprint").mapInArrow(build, "quotient int, remainders binary, counts binary")
    return runs.groupBy("quotient").applyInArrow(merge, "fingerprint long, copies long")


def duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, text_sha256, keep_id, group_size, kept.

    Texts are equal when they are the same after each run of white space became
    one space. Of equal texts the one with the smallest doc_id is kept. A missing
    text equals an empty one. A null doc_id sorts after all others and has a
    null keep_id only where the whole group lacks ids; such a row is never kept
    beside one with an id. Rows that repeat both id and text all carry that id
    as keep_id and count in group_size. Other columns are ignored.
    """
    text = docs.select("doc_id", normalized().alias("body"))
    digest = F.sha2("body", 256)
    hashed = materialize(text.select("doc_id", digest.alias("text_sha256")), "exact-dedup-digests")
    total = hashed.count()
    fingerprints = hashed.select(F.xxhash64("text_sha256").alias("fingerprint"))
    repeated = materialize(repeated_fingerprints(fingerprints), "exact-dedup-repeated")

    # Byte comparison: texts are grouped by their bytes, so each task first folds
    # its own copies and sends one row per different text. Texts that occur once
    # are nearly all left out before that.
    marked = likely_in(text.withColumn("fingerprint", F.xxhash64(digest)), "fingerprint", repeated.select("fingerprint"))
    groups = materialize(
        marked.groupBy("body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "exact-dedup-groups",
    )
    found = left_join(hashed, groups, "text_sha256", "group_size", total, "doc_id")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs that duplicates() keeps, with all their columns.

    Rows that repeat both the id and the text of a kept row are one document
    given several times; one of them stays.
    """
    found = materialize(duplicates(docs).select("doc_id", "text_sha256", "kept"), "exact-dedup-found")
    by_id = found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept"))
    marked = materialize(by_id.filter("doc_id is null or rows > 1 or not kept"), "exact-dedup-marked")
    # An id that one row has decides by itself, so those rows' texts aren't shuffled.
    single = not_in(docs, "doc_id", marked.select("doc_id")).filter("doc_id is not null")

    several = marked.filter("kept and (doc_id is null or rows > 1)").select("doc_id")
    kept = likely_in(found.filter("kept"), "doc_id", several).select(F.col("doc_id").alias("_kept_id"), "text_sha256").distinct()
    hashed = likely_in(docs, "doc_id", several).withColumn("_sha256", F.sha2(normalized(), 256))
    same = hashed["doc_id"].eqNullSafe(kept["_kept_id"]) & (hashed["_sha256"] == kept["text_sha256"])
    wanted = several.select(F.col("doc_id").alias("_several"))
    repeated = (
        hashed.join(kept, same, "left_semi")
        .join(wanted, F.col("doc_id").eqNullSafe(F.col("_several")), "left_semi")
        .dropDuplicates(["doc_id", "_sha256"])
    )
    return single.select(docs.columns).unionByName(repeated.select(docs.columns))
