"""Token ids in files: word-aligned Simple-8b coding, in ascending order of doc_id.

A 64-bit word holds a selector in its top 4 bits and in the other 60 as many ids
as fit at the width that the selector names. Selector 15 is an escape: the next
word is one plain value of any size. Ids are coded in blocks that begin at a word;
a record lists its blocks' offsets, so that any block decodes by itself and all of
them at once with array operations.

The files are Parquet: Spark's writer commits them as a whole in any store, and
a record is one row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import small_parts
from orderflow.llm.pieces import read_definition, shared_encoder

#: How many ids a word holds, by selector; each gets 60 // n bits.
PER_WORD = [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
ESCAPE = 15
BLOCK_IDS = 4096
RECORD_IDS = 1 << 18
#: Most documents encoded at once: the more there are, the fewer pieces are looked up again.
ROWS = 8192

RECORD = "part int, record int, first_id long, doc_ids array<long>, lengths array<long>, offsets array<int>, words binary"


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of the coded ids, and the word at which each block of BLOCK_IDS begins."""
    ids = np.asarray(ids, dtype=np.uint64)
    n = len(ids)
    blocks = np.full((-(-n // BLOCK_IDS), BLOCK_IDS), 2**64 - 1, dtype=np.uint64)  # the last one's rest fits nowhere
    blocks.reshape(-1)[:n] = ids
    choice = np.full(blocks.shape, ESCAPE, dtype=np.uint8)
    for selector in reversed(range(len(PER_WORD))):  # the last that fits, the fullest, wins
        count, covered = PER_WORD[selector], 1
        wide = blocks >= np.uint64(1 << 60 // count)
        while covered < count:  # is any of the next ids too wide?
            more = min(covered, count - covered)
            wide = wide[:, more:] | wide[:, :-more]
            covered += more
        if wide.all():
            break  # nor will more ids with fewer bits each
        np.copyto(choice[:, : wide.shape[1]], selector, where=~wide)
    steps, starts, i = np.array([*PER_WORD, 0, 1], dtype=np.uint8)[choice].tobytes(), [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    begin = np.array(starts, dtype=np.int64)
    chosen = choice.reshape(-1)[begin]
    place = np.arange(len(begin)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(begin) + int((chosen == ESCAPE).sum()), dtype=np.uint64)
    for selector in np.unique(chosen).tolist():
        mine = chosen == selector
        if selector == ESCAPE:
            words[place[mine]], words[place[mine] + 1] = np.uint64(ESCAPE << 60), ids[begin[mine]]
            continue
        count = PER_WORD[selector]
        places = np.arange(count)[:, None]
        packed = np.bitwise_or.reduce(ids[begin[mine] + places] << (places * (60 // count)).astype(np.uint64), axis=0)
        words[place[mine]] = packed | np.uint64(selector << 60)
    return words, place[begin % BLOCK_IDS == 0].astype(np.int32)


def decode_words(words: np.ndarray) -> np.ndarray:
    """The ids that whole blocks of words hold."""
    words = np.asarray(words, dtype=np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    literal = np.zeros(len(words), dtype=bool)
    if (selectors == ESCAPE).any():
        i = 0
        marks = np.flatnonzero(selectors == ESCAPE).tolist()
        for mark in marks:  # a literal may itself look like an escape
            if mark >= i:
                literal[mark + 1] = True
                i = mark + 2
    counts = np.array([*PER_WORD, 0, 0])[selectors]
    counts[literal] = 1
    place = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), dtype=np.uint64)
    ids[place[literal]] = words[literal]
    for selector in np.unique(selectors[~literal]):
        if selector < len(PER_WORD):
            count = PER_WORD[selector]
            mine = (selectors == selector) & ~literal
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(60 // count)
            ids[place[mine][:, None] + np.arange(count)] = (words[mine][:, None] >> shifts) & np.uint64((1 << (60 // count)) - 1)
    return ids


def write_tokens(docs: DataFrame, folder: str, end_id: int = 2, tokenizer: str | None = None) -> None:
    """Encode docs with the tokenizers library and write the ids to a new folder.

    Every document ends with end_id; a missing text has no other id. Documents are
    in ascending order of doc_id, those without one first and those that share one
    in the order of their texts. tokenizer is the path of the definition,
    word_bpe_49k.json in TOKENIZER_DIR by default. Other columns are ignored.
    """
    definition = read_definition("word_bpe_49k.json", tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def record(part: int, number: int, first: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
        words, offsets = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
        values = [part, number, first, doc_ids, [len(x) // 4 for x in ids], offsets.tolist(), words.tobytes()]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        names = [x.split()[0] for x in RECORD.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(definition)
        part, number, first, size, doc_ids, held = 0, 0, 0, 0, [], []
        for batch in batches:
            for some in small_parts(batch, batch.schema.get_field_index("text"), ROWS):
                part = some.column("part")[0].as_py()
                ids = [x + end for x in encode(some.column("text").to_pylist())]
                for doc_id, own in zip(some.column("doc_id").to_pylist(), ids):
                    doc_ids.append(doc_id)
                    held.append(own)
                    size += len(own) // 4
                    if size >= RECORD_IDS:
                        yield record(part, number, first, doc_ids, held)
                        number, first, size, doc_ids, held = number + 1, first + size, 0, [], []
        if held:
            yield record(part, number, first, doc_ids, held)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, RECORD).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder written by write_tokens: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it; ids_crc32 covers the decoded
    ids as little-endian unsigned 32-bit integers.
    """
    records = spark.read.schema(RECORD).parquet(folder)
    # One total per file part, of which there are as many as the writer had tasks.
    sizes = records.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    starts, total = {}, 0
    for row in sorted(sizes.collect()):
        starts[row["part"]] = total
        total += row["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_words(np.frombuffer(row["words"], np.uint64)).astype("<u4").tobytes()
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), lengths.tolist())]
                start = starts[row["part"]] + row["first_id"] + ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return records.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
