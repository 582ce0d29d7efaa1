"""Words and word n-grams of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes outside space, tab, line feed, vertical tab, form feed
and carriage return. Its hash is a polynomial over random byte values, taken
from prefix sums, so the cost per byte doesn't depend on the words' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACES = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=np.int8)
_IS_WORD[list(SPACES)] = 0
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the polynomial's base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, bytes]]:
    """(text number, bytes), with texts over the chunk size cut at white space."""
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        start = 0
        while len(data) - start > CHUNK_BYTES:
            cut = start + CHUNK_BYTES
            while cut < len(data) and data[cut] not in SPACES:
                cut += 1
            yield i, data[start:cut]
            start = cut
        yield i, data[start:]


def _chunks(texts: list[str | None]) -> Iterator[list[tuple[int, bytes]]]:
    held, size = [], 0
    for piece in _pieces(texts):
        if held and size + len(piece[1]) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(piece)
        size += len(piece[1]) + 1
    if held:
        yield held


def hash_words(texts: list[str | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text's share of them.

    Text i has the words hashes[bounds[i]:bounds[i + 1]]. With lower, A-Z count
    as a-z. A missing or blank text has no words.
    """
    parts, counts = [], np.zeros(len(texts) + 1, dtype=np.int64)
    for chunk in _chunks(texts):
        data = np.frombuffer(b"\n".join(p for _, p in chunk) + b"\n", dtype=np.uint8)
        if lower:
            data = _LOWER[data]
        edges = np.diff(_IS_WORD[data], prepend=np.int8(0))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        up, down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data] * up[:-1], out=sums[1:])
        parts.append(mix((sums[ends] - sums[starts]) * down[starts]))
        offsets = np.cumsum([0] + [len(p) + 1 for _, p in chunk])
        share = np.diff(np.searchsorted(starts, offsets))
        np.add.at(counts, np.array([i for i, _ in chunk]) + 1, share)
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), np.cumsum(counts)


def hash_ngrams(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n words from each position on, and whether they all lie in one text."""
    total = len(words)
    grams = np.zeros(total, dtype=np.uint64)
    for k in range(n):
        grams[: max(total - k, 0)] += words[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    lengths = np.diff(bounds)
    left = np.repeat(bounds[1:], lengths) - np.arange(total)
    return mix(grams), left >= n
