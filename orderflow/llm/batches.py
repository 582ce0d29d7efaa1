"""Apply a Python function to a table's texts in small batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Most rows, and most bytes of text beyond the first row, that a function gets at once.
ROWS = 512
BYTES = 4 << 20

Texts = list[str | None]


def map_texts(
    docs: DataFrame, keep: Sequence[str], added: str, start: Callable[[], Callable[[Texts], Sequence]]
) -> DataFrame:
    """The columns keep of docs, with new columns computed from its column text.

    added is the DDL of the new columns. start() runs once per task and returns
    the function that turns a list of texts into one list or array per new
    column; what it remembers lasts as long as the task. Other columns of docs
    are not read, so their names may clash with the new ones.
    """
    names = list(keep) if "text" in keep else [*keep, "_text"]
    source = docs.withColumn("_text", F.col("text")).select(*names)
    place = names.index("text" if "text" in keep else "_text")
    schema = StructType(source.schema.fields[: len(keep)] + StructType.fromDDL(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, arrow = start(), to_arrow_schema(schema)
        for batch in batches:
            for part in small_parts(batch, place):
                new = compute(part.column(place).to_pylist())
                columns = part.columns[: len(keep)]
                columns += [pa.array(x, type=f.type) for x, f in zip(new, list(arrow)[len(columns) :], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return source.mapInArrow(run, schema)


def small_parts(batch: pa.RecordBatch, place: int, rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most that many rows, with a new part after BYTES bytes of the text column."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        used = ends[at - 1] if at else 0
        stop = min(at + rows, max(at + 1, int(np.searchsorted(ends, used + BYTES, side="right"))))
        yield batch.slice(at, stop - at)
        at = stop
