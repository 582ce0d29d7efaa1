"""Toxic texts by subword embeddings.

A word is the average of the embeddings of its character n-grams, and a passage of
WINDOW words is the average of its words, which a linear softmax layer tells toxic or
clean. Embeddings and layer are trained together. A text is as toxic as its most toxic
passage, so a few words are not drowned by a long text, and a misspelt word is near the
right one because they share most n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import map_texts
from orderflow.llm.words import mix

BUCKETS = 1 << 18
SIZES = (3, 4, 5)
DIMENSIONS = 8
WINDOW = 16
#: The classifier is fitted to at most this many labelled rows of each class, no
#: longer than TRAIN_CHARS code points; everything is scored, in full length.
TRAIN_ROWS = 2000
TRAIN_CHARS = 20_000
STEPS = 80
#: The softmax layer sees averages times SCALE; LENGTHS are the longest first steps of
#: the embeddings, the layer and its bias; later steps are shorter.
SCALE = WINDOW
LENGTHS = (1.5, 0.05, 0.3)
CHUNK_CHARS = 1 << 19

_ASCII_LETTER = np.zeros(128, dtype=bool)
_ASCII_LETTER[[*range(48, 58), *range(97, 123)]] = True


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets of all words, the word of each, and the words' bounds per text.

    A word is a run of letters and digits, in lower case, with a mark at either end.
    """
    codes = np.frombuffer("\n".join(["", *texts, ""]).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    # Lower case can change a text's length, so the texts are told apart by their own.
    ends = np.cumsum([1] + [len(t.lower()) + 1 for t in texts])
    letter = np.where(codes < 128, _ASCII_LETTER[np.minimum(codes, 127)], codes > 0xBF)
    keep = letter | np.append(letter[1:], False) | (np.arange(len(codes)) == len(codes) - 1)
    starts = np.flatnonzero(letter & ~np.append(False, letter[:-1]))
    bounds = np.searchsorted(starts, ends)
    stream, inner = np.where(letter, codes, 0)[keep].astype(np.uint64), letter[keep]
    word = np.cumsum(~inner) - 1  # the mark before a word belongs to it
    buckets, owners = [], []
    for n in SIZES:
        size = len(stream) - n + 1
        if size <= 0:
            continue
        value, whole = np.zeros(size, np.uint64), np.ones(size, bool)
        for k in range(n):
            value = value * np.uint64(0x100000001B3) + stream[k : k + size]
            if 0 < k < n - 1:
                whole &= inner[k : k + size]
        at = np.flatnonzero(whole)
        buckets.append((mix(value[at] + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(word[at])
    if not buckets:
        return np.zeros(0, np.int32), np.zeros(0, np.int64), bounds
    return np.concatenate(buckets), np.concatenate(owners), bounds


def _windows(values: np.ndarray) -> np.ndarray:
    """The average over WINDOW words from each position on; missing words count as 0."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return (sums[np.minimum(np.arange(len(values)) + WINDOW, len(values))] - sums[:-1]) / WINDOW


@dataclass
class Model:
    """The log odds that each n-gram adds, and those of a passage without any."""

    grams: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of being toxic; a text without words has that of an empty passage."""
        found, held, size = [], [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > CHUNK_CHARS:
                found.append(self._best(held))
                held, size = [], 0
        if held:
            found.append(self._best(held))
        odds = np.concatenate(found) + self.bias if found else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))

    def _best(self, texts: list[str]) -> np.ndarray:
        buckets, owners, bounds = subwords(texts)
        n = int(bounds[-1])
        value = np.bincount(owners, self.grams[buckets], n)[:n] / np.maximum(np.bincount(owners, minlength=n)[:n], 1)
        best = np.zeros(len(texts))
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if b > a:
                best[i] = _windows(value[a:b]).max()
        return best


def _take(buckets: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of some words, and how many each has, from those of all words."""
    begin, some = (np.cumsum(sizes) - sizes)[words], sizes[words]
    return buckets[np.arange(some.sum()) + np.repeat(begin - (np.cumsum(some) - some), some)], some


def _different_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of the different words, how many each has, which of them each word is, and the words' bounds per text.

    Texts are read a few at a time, so only the n-grams of different words are held.
    """
    spellings, found, counts = [], [], [np.zeros(1, np.int64)]
    chunk = np.cumsum([len(t) for t in texts]) // CHUNK_CHARS
    for number in np.unique(chunk):
        a, b = np.searchsorted(chunk, [number, number + 1])
        buckets, owners, bounds = subwords(texts[a:b])
        counts.append(np.diff(bounds))
        if not bounds[-1]:
            continue
        buckets = buckets[np.argsort(owners, kind="stable")]
        sizes = np.bincount(owners, minlength=int(bounds[-1]))[: int(bounds[-1])]
        spelling = np.add.reduceat(mix(buckets.astype(np.uint64)), np.cumsum(sizes) - sizes)
        names, example = np.unique(spelling, return_index=True)
        spellings.append(spelling)
        found.append((names, *_take(buckets, sizes, example)))
    bounds = np.cumsum(np.concatenate(counts))
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64), bounds
    names, buckets, sizes = map(np.concatenate, zip(*found))
    names, example = np.unique(names, return_index=True)
    return *_take(buckets, sizes, example), np.searchsorted(names, np.concatenate(spellings)), bounds


def train(texts: list[str], labels: list[int], seed: int = 1) -> Model:
    """Fit embeddings and softmax layer together, by gradient descent over all texts at once.

    Each step takes every text's most toxic passage as the model sees it then. Without
    texts of both classes the model gives every text their share.
    """
    y = np.array(labels, dtype=float)
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return Model(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    buckets, sizes, same, bounds = _different_words(texts)
    n, owners = len(same), np.repeat(np.arange(len(sizes)), sizes)

    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)), rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)]
    used, text = np.flatnonzero(np.diff(bounds)), np.repeat(np.arange(len(y)), np.diff(bounds))
    last = np.minimum(np.arange(n) + WINDOW, bounds[text + 1])
    of_class = np.where(y == 1, 2 * y.sum(), 2 * (len(y) - y.sum()))
    for step in range(STEPS):
        vectors, layer, bias = weights
        toward = layer[:, 1] - layer[:, 0]
        value = (np.add.reduceat((vectors @ toward)[buckets], np.cumsum(sizes) - sizes) / sizes)[same]
        sums = np.concatenate([[0.0], np.cumsum(value)])
        windows = (sums[last] - sums[:-1]) / WINDOW
        best = np.zeros(len(y))
        best[used] = np.maximum.reduceat(windows, bounds[used])
        error = (1 / (1 + np.exp(-np.clip(SCALE * best + bias[1] - bias[0], -50, 50))) - y) / of_class
        hit = np.flatnonzero(windows == best[text])
        hit = hit[np.unique(text[hit], return_index=True)[1]]
        pull = np.zeros(n + 1)
        np.add.at(pull, hit, error[text[hit]] * SCALE / WINDOW)
        np.add.at(pull, last[hit], -error[text[hit]] * SCALE / WINDOW)
        by_word = np.bincount(same, np.cumsum(pull)[:n], len(sizes)) / sizes
        by_gram = np.bincount(buckets, by_word[owners], BUCKETS)
        side = by_gram @ vectors
        slopes = [by_gram[:, None] * toward, np.stack([-side, side], 1), np.array([-error.sum(), error.sum()])]
        # One step length for a whole matrix: n-grams of few texts move little, so
        # the model doesn't learn texts by heart.
        for w, slope, length in zip(weights, slopes, LENGTHS):
            w -= length * (1 - step / STEPS) * slope / max(np.abs(slope).max(), 1e-5)
    vectors, layer, bias = weights
    return Model(SCALE * (vectors @ (layer[:, 1] - layer[:, 0])), float(bias[1] - bias[0]))


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, threshold: float = 0.7) -> DataFrame:
    """Per row of docs: doc_id, held_out, the probability of being toxic, and predicted.

    labels has doc_id and toxic (0 or 1; other values are ignored). A row is held out
    where crc32 of its doc_id as text leaves held_out when divided by folds; those rows'
    labels are never read. A missing text is an empty one. Other columns are ignored.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == held_out
    known = labels.filter(~fold & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    some = [known.filter(F.col("toxic") == y).orderBy(order, "doc_id").limit(TRAIN_ROWS) for y in (0, 1)]
    sample = docs.select("doc_id", "text").filter(F.length("text") <= TRAIN_CHARS).join(F.broadcast(some[0].unionByName(some[1])), "doc_id")
    rows = sorted((r["doc_id"], r["toxic"], r["text"]) for r in sample.collect())
    model = train([r[2] for r in rows], [r[1] for r in rows])
    model.grams = model.grams.astype(np.float32)

    def start():
        def compute(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
            scores = model.score(texts)
            return scores, (scores >= threshold).astype(np.int32)

        return compute

    marked = docs.select("doc_id", "text", fold.alias("held_out"))
    return map_texts(marked, ["doc_id", "held_out"], "score double, predicted int", start)
