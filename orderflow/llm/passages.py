"""Passages that repeat across documents, located with automata of repeated phrases.

Documents are packed into blocks. Phrases of PHRASE words are chosen by content,
at least one in every window of words, so that equal windows hold equal phrases.
Phrases found more than once in the corpus confirm that passages recur. Each block
then gets an Aho-Corasick automaton of just those phrases that it holds, and its
documents stream through it; only windows around an occurrence are compared with
the windows of other blocks. So work and exchanged rows grow with the corpus, and
no automaton exceeds its block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.storage import materialize
from orderflow.llm.words import hash_ngrams, hash_words

PHRASE = 10
BLOCK_BYTES = 4 << 20
#: A word is two characters in the automata, whose nodes search their children one by one:
#: a low one of so many and a high one above them, below the surrogates.
_LOW = 512
_NUMBERS = _LOW * (0xD800 - _LOW - 1) - 1


def _rolling(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """pick over values[i:i + size] for every i that has so many."""
    if len(values) < size:
        return values[:0]
    span = 1
    while 2 * span <= size:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[: len(values) - size + span], values[size - span :])


class Block:
    """The words of a block's documents, as hashes, with their windows and phrases."""

    def __init__(self, texts: list[str], window: int):
        self.words, self.bounds = hash_words(texts, lower=False)
        self.windows, self.whole = hash_ngrams(self.words, self.bounds, window)
        self.window = window

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """(first word, fingerprint) of the chosen phrases: the least of each window."""
        grams, _ = hash_ngrams(self.words, self.bounds, PHRASE)
        room = self.window - PHRASE + 1
        least = _rolling(grams, room, np.minimum)
        least = np.where(self.whole[: len(least)], least, np.uint64(0))
        around = np.pad(least, room - 1) if len(least) else np.zeros(len(grams) + room - 1, np.uint64)
        chosen = _rolling(around, room, np.maximum) == grams
        at = np.flatnonzero(chosen)
        return at, grams[at]

    def characters(self) -> str:
        """The words as two characters each, with a separator after every document."""
        _, numbers = np.unique(self.words, return_inverse=True)
        # Beyond so many, different words may look alike, which adds candidates only.
        numbers = np.insert(numbers % _NUMBERS + 1, self.bounds[1:], 0)
        return np.stack([numbers // _LOW + _LOW + 1, numbers % _LOW + 1], axis=1).astype("<u4").tobytes().decode("utf-32-le")

    def recurring_windows(self, elsewhere: np.ndarray) -> np.ndarray:
        """First words of the windows that hold a phrase known elsewhere or repeated here."""
        at, prints = self.phrases()
        values, first, counts = np.unique(prints, return_index=True, return_counts=True)
        known = (counts > 1) | np.isin(values, elsewhere)
        if not known.any():
            return np.zeros(0, dtype=np.int64)
        stream, document = self.characters(), np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for i in at[first[known]].tolist():
            begin = i + int(document[i])
            automaton.add_word(stream[2 * begin : 2 * (begin + PHRASE)])
        automaton.make_automaton()
        ends = np.fromiter((end for end, _ in automaton.iter(stream)), dtype=np.int64)
        place = np.cumsum(np.insert(np.ones(len(self.words), np.int64), self.bounds[1:], 0)) - 1
        begins = place[ends // 2] - PHRASE + 1
        edges = np.zeros(len(self.words) + 1, dtype=np.int64)
        np.add.at(edges, np.maximum(begins - self.window + PHRASE, 0), 1)
        np.add.at(edges, begins + 1, -1)
        return np.flatnonzero((np.cumsum(edges[:-1]) > 0) & self.whole)

    def repeated_words(self, earlier: np.ndarray) -> np.ndarray:
        """Which words lie in a window that is known to be earlier elsewhere, or is earlier here."""
        at = np.flatnonzero(self.whole)
        values, first, numbers = np.unique(self.windows[at], return_index=True, return_inverse=True)
        again = np.isin(values, earlier)[numbers] | (first[numbers] != np.arange(len(at)))
        edges = np.zeros(len(self.words) + 1, dtype=np.int64)
        edges[at[again]] += 1
        edges[at[again] + self.window] -= 1
        return np.cumsum(edges[:-1]) > 0


def _pack(docs: DataFrame, window: int) -> DataFrame:
    """Blocks of documents in the order of their ids: words, ids and chosen phrases."""
    schema = "block long, doc_ids array<long>, texts binary, phrases array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            held.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
            texts = [text for _, text in held]
            prints = np.unique(Block(texts, window).phrases()[1]).view(np.int64)
            packed = zstandard.compress("\n".join(texts).encode("utf-8", "surrogatepass"), 3)
            values = [number, [doc_id for doc_id, _ in held], packed, prints]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                              names=["block", "doc_ids", "texts", "phrases"])

        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                held.append((doc_id, b" ".join(words).decode("utf-8", "surrogatepass")))
                size += len(held[-1][1]) + 1
                if size >= BLOCK_BYTES:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _texts(packed: bytes) -> list[str]:
    return zstandard.decompress(packed).decode("utf-8", "surrogatepass").split("\n")


def _prints(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False).view(np.uint64) if values.is_valid else np.zeros(0, np.uint64)


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """One row per row of docs: doc_id, n_words, n_removed and text, less what earlier texts say.

    A word goes if any window words in a row that hold it also begin earlier: in a
    document with a smaller id, or before in the same text. Windows are judged in the
    given texts, so a passage's first occurrence stays whole. Words are what lies
    between white space, compared as they are; text has one space between them. A
    missing text has no words. Rows without an id come first, and rows that share
    one count as separate documents. Other columns are ignored.
    """
    if window < PHRASE:
        raise ValueError(f"a passage has at least {PHRASE} words")
    blocks = materialize(_pack(docs, window), "passages-blocks")
    phrases = blocks.select("block", F.explode("phrases").alias("phrase"))
    shared = phrases.withColumn("n", F.count("*").over(Window.partitionBy("phrase"))).filter("n > 1")
    known = shared.groupBy("block").agg(F.collect_list("phrase").alias("known"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                block = Block(_texts(row["texts"].as_py()), window)
                at = block.recurring_windows(_prints(row["known"]))
                values, first = np.unique(block.windows[at], return_index=True)
                owner = np.searchsorted(block.bounds, at[first], side="right") - 1
                doc_ids = pa.array(row["doc_ids"].as_py(), pa.int64()).take(pa.array(owner))
                numbers = pa.array(np.full(len(values), row["block"].as_py()))
                yield pa.RecordBatch.from_arrays([numbers, pa.array(values.view(np.int64)), doc_ids],
                                                 names=["block", "window", "doc_id"])

    holding = blocks.drop("phrases").join(known, "block", "left")
    windows = holding.mapInArrow(candidates, "block long, window long, doc_id long")
    order = Window.partitionBy("window").orderBy("doc_id", "block")
    later = windows.withColumn("nth", F.row_number().over(order)).filter("nth > 1")
    earlier = later.groupBy("block").agg(F.collect_list("window").alias("earlier"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                texts = _texts(batch.column("texts")[i].as_py())
                block = Block(texts, window)
                gone = block.repeated_words(_prints(batch.column("earlier")[i]))
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[block.bounds])
                for d in np.flatnonzero(removed).tolist():
                    stays = ~gone[block.bounds[d] : block.bounds[d + 1]]
                    texts[d] = " ".join(compress(texts[d].split(" "), stays.tolist()))
                ids = pa.array(batch.column("doc_ids")[i].as_py(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(block.bounds)), pa.array(removed), pa.array(texts, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "text"])

    return blocks.drop("phrases").join(earlier, "block", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")
