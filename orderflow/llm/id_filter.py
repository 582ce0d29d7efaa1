"""Select rows by their ids without shuffling all rows.

The ids are hashed into bitmaps of 16 bits an id, small enough to broadcast. A row
whose bit is not set can't be among the ids, so it stays where it is; only the others
need a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_ID = 16


def _marked(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """rows with a column _likely, which is true for all whose key is in the only column of ids."""
    bits = BITS_PER_ID * max(ids.count(), 1)
    place = F.pmod(F.xxhash64(F.col(ids.columns[0]).cast(rows.schema[key].dataType)), F.lit(bits)).alias("place")
    maps = ids.select(place).groupBy(F.bitmap_bucket_number("place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits")
    )
    own = F.pmod(F.xxhash64(key), F.lit(bits))
    bit = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = rows.withColumn("_own", F.bitmap_bucket_number(own)).join(F.broadcast(maps), F.col("_own") == F.col("_bucket"), "left")
    is_set = F.expr("shiftright(_byte, cast(_bit % 8 as int)) & 1") == 1
    return (
        found.withColumn("_byte", byte).withColumn("_bit", bit)
        .withColumn("_likely", F.coalesce(is_set, F.lit(False)))
        .drop("_own", "_bucket", "_bits", "_byte", "_bit")
    )


def likely_in(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """All rows whose key is in the only column of ids, and about one in 16 of the others.

    A null key is in ids where ids has a null.
    """
    return _marked(rows, key, ids).filter("_likely").drop("_likely")


def not_in(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose key is not in the only column of ids; rows with a null key stay."""
    marked = _marked(rows, key, ids)
    wanted = ids.select(F.col(ids.columns[0]).alias("_id"))
    unsure = marked.filter("_likely").join(wanted, F.col(key) == F.col("_id"), "left_anti")
    return marked.filter("not _likely").unionByName(unsure).drop("_likely")
