"""Intermediate tables of multi-step jobs, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.session import job_folder


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write a table once and read it back, so that later steps neither repeat
    the work nor depend on executors that may be lost meanwhile."""
    spark = df.sparkSession
    path = job_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")
