"""JSON wire records: keyless event publishing and keyed decision records.

Values are built with to_json over a struct of the columns, writing nulls
explicitly. Keyed records are hash-partitioned by key, so every record of
an order lands in the same partition of the target, the property a
partitioned topic or a downstream per-order consumer relies on.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.schemas import CHECKOUT_COLUMNS, DECISION_COLUMNS

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def json_value(columns) -> F.Column:
    """One JSON object of the given columns, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_WRITE_OPTIONS)


def keyless_records(events: DataFrame, columns=CHECKOUT_COLUMNS) -> DataFrame:
    """Events as keyless records: a null key and a JSON value."""
    return events.select(F.lit(None).cast("string").alias("key"), json_value(columns).alias("value"))


def keyed_records(rows: DataFrame, key: str = "order_id", columns=DECISION_COLUMNS,
                  partitions: int = None) -> DataFrame:
    """Rows as (key, value) records, hash-partitioned by key."""
    records = rows.select(F.col(key).cast("string").alias("key"), json_value(columns).alias("value"))
    if partitions:
        return records.repartition(partitions, "key")
    return records.repartition("key")


def decode_values(records: DataFrame, schema, value: str = "value") -> DataFrame:
    """Decode JSON values written by these writers back into typed columns."""
    return records.select(F.from_json(F.col(value), schema).alias("r")).select("r.*")
