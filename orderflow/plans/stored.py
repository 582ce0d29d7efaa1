"""Tables that a job writes once and reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderflow.session import job_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write df to a new folder of the job and return what the folder holds.

    Steps that read the result several times don't repeat the work behind it.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
