"""Exactly-once publishing of micro-batch outputs as atomic batch folders.

A streaming query that writes several outputs, or a changelog of table
updates, does so from foreachBatch. Each output of micro-batch N is
written to a hidden staging folder and then renamed, in one filesystem
operation, to `b<N>` under the output folder. A batch that is replayed
after a failure finds its folder already published and is skipped, so
every batch is visible once, completely or not at all. Readers (batch or
streaming) read the `b*` folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_PREFIX = "b"
# Batches that a repair adds to a stream's own ones; readers take both.
REPAIR_PREFIX = "br"
COMPACT_PREFIX = "c"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    return fs.rename(s, d)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, folder: str) -> list:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def batch_name(batch_id: int, prefix: str = BATCH_PREFIX) -> str:
    return f"{prefix}{batch_id:012d}"


def batch_glob(folder: str) -> str:
    return f"{folder}/{BATCH_PREFIX}*"


def publish(df: DataFrame, folder: str, batch_id: int, prefix: str = BATCH_PREFIX, partition_by=()) -> bool:
    """Atomically publish one batch's rows under folder; False if already there."""
    spark = df.sparkSession
    target = f"{folder}/{batch_name(batch_id, prefix)}"
    if exists(spark, target):
        return False
    staging = f"{folder}/_staging/{batch_name(batch_id, prefix)}-{uuid.uuid4().hex}"
    df.write.parquet(staging, partitionBy=list(partition_by) or None)
    if not rename(spark, staging, target):
        if exists(spark, target):
            return False
        raise RuntimeError(f"could not publish {target}")
    return True


def published_batches(spark: SparkSession, folder: str, prefix: str = BATCH_PREFIX) -> list:
    """Published batch ids under folder, ascending."""
    return [int(n[len(prefix):]) for n in list_names(spark, folder)
            if n.startswith(prefix) and n[len(prefix):].isdigit()]


def read_published(spark: SparkSession, folder: str, schema, after: int = -1) -> DataFrame:
    """All batches published under folder (optionally only those after a batch id)."""
    names = [batch_name(b) for b in published_batches(spark, folder) if b > after]
    if after < 0:
        names += [batch_name(b, REPAIR_PREFIX) for b in published_batches(spark, folder, REPAIR_PREFIX)]
    paths = [f"{folder}/{name}" for name in names]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
