"""Periodic runs in texts: stretches of words that say the same thing over and over.

Words are appended to a finder, which catches squares (a passage followed by its
copy) as they complete. The catchers of a level hold the fingerprints of all
completed blocks of b words, b a power of two, and watch for the block's return
within the level's range of periods. A caught square is extended to both sides
until the words no longer repeat; that stretch is a run. A run that reaches the
last word stays open, and words appended later are compared with it first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from orderflow.llm.batches import map_texts

#: Words appended at a time. Long texts need no more memory than their words do.
APPEND = 1 << 16


def _levels(min_length: int, min_periods: int) -> Iterator[tuple[int, int, int]]:
    """(block, shortest period, longest period) of each level of catchers.

    Leaving out its first period, a run of period p still has at least
    max(min_length - p, (min_periods - 1) * p) words. 2 * block - 1 words hold a
    whole aligned block, so that the block and its return both lie in the run.
    """
    repeated = min(max(min_length - p, (min_periods - 1) * p) for p in range(1, min_length + 1))
    block, shortest = 1 << ((repeated + 1) // 2).bit_length() - 1, 1
    while True:
        following = max(shortest, -(-(4 * block - 1) // (min_periods - 1)))
        if following > shortest:
            yield block, shortest, following - 1
        block, shortest = 2 * block, following


class RunFinder:
    """Finds the runs of a sequence of words while it is appended.

    A run is a stretch of at least min_length words and min_periods periods that
    no neighbouring word extends. Words are given as 64-bit values that tell
    them apart.
    """

    def __init__(self, min_length: int = 24, min_periods: int = 3):
        if min_length < 2 or min_periods < 2:
            raise ValueError("a run has at least two words and two periods")
        self.min_length, self.min_periods = min_length, min_periods
        self.n = 0
        self.words = np.zeros(0, dtype=np.uint64)
        self.ends: dict[tuple[int, int], int] = {}  # by start and period
        self.open: set[tuple[int, int]] = set()
        self.covering = np.zeros((0, 2), dtype=np.int64)  # start and period of a run over each word
        self._levels = _levels(min_length, min_periods)
        self._periods: dict[int, tuple[int, int]] = {}  # by block: shortest and longest period of its catchers
        self._prints: dict[int, tuple[int, np.ndarray]] = {}  # by block: first start, fingerprints from there on

    def append(self, words: np.ndarray) -> None:
        """Add words at the end; squares that they complete are caught at once."""
        before, self.n = self.n, self.n + len(words)
        if self.n > len(self.words):
            self.words = np.resize(self.words, max(self.n, 2 * before))
            self.covering = np.concatenate([self.covering, np.zeros((len(self.words) - len(self.covering), 2), np.int64)])
        self.words[before : self.n] = words
        still_open, self.open = self.open, set()
        for start, period in still_open:
            self._keep(start, period, self.ends.pop((start, period)))
        while not self._periods or max(self._periods.values())[0] * self.min_periods <= self.n:
            block, *periods = next(self._levels)
            self._periods[block] = tuple(periods)
        for power in range(max(self._periods).bit_length()):
            block = 1 << power
            first = self._advance(block)
            if block in self._periods:
                self._catch(block, first)

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of all runs so far, in this order, each with its smallest period."""
        found: dict[tuple[int, int], int] = {}
        for (start, period), end in self.ends.items():
            if end - start >= max(self.min_length, self.min_periods * period):
                found[start, end] = min(period, found.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in found.items())

    def _advance(self, block: int) -> int:
        """Fingerprint the windows of block words that the new words complete; the first one's start."""
        base, prints = self._prints.get(block, (0, np.zeros(0, dtype=np.uint64)))
        first, stop = base + len(prints), max(self.n - block + 1, 0)
        if stop <= first:
            return first
        if block == 1:
            new = self.words[first:stop]
        else:
            half = block // 2
            offset, halves = self._prints[half]
            left, right = halves[first - offset : stop - offset], halves[first + half - offset : stop + half - offset]
            new = (left ^ (left >> np.uint64(29))) * np.uint64(pow(0x9E3779B97F4A7C15, half, 1 << 64)) + right
        # Periods are less than 4 blocks long, and the next level begins before 8 blocks.
        drop = max(first - 8 * block - base, 0)
        self._prints[block] = base + drop, np.concatenate([prints[drop:], new])
        return first

    def _catch(self, block: int, first: int) -> None:
        """Compare the new windows with the completed blocks a period before them."""
        shortest, longest = self._periods[block]
        base, prints = self._prints.get(block, (0, np.zeros(0, dtype=np.uint64)))
        here = np.arange(first, base + len(prints))
        if not len(here):
            return
        caught = []
        for back in range(-(-(shortest - block + 1) // block), longest // block + 1):
            blocks = np.maximum((here & -block) - back * block, -(-base // block) * block)
            hit = np.flatnonzero(prints[here - base] == prints[np.minimum(blocks, here) - base])
            period = here[hit] - blocks[hit]
            right = (period >= shortest) & (period <= longest)
            caught.append(np.stack([period[right], blocks[hit][right]]))
        period, start = np.concatenate(caught, axis=1)
        if not len(period):
            return
        order = np.lexsort((start, period))
        period, start = period[order], start[order]
        # Neighbouring blocks that return after the same period belong to one run.
        head = np.ones(len(period), dtype=bool)
        head[1:] = (np.diff(period) != 0) | (np.diff(start) != block)
        for p, at in zip(period[head].tolist(), start[head].tolist()):
            run, q = self.covering[at].tolist()
            if not (q and p % q == 0 and self.ends.get((run, q), 0) >= at + p + block):
                self._keep(at - self._equal_before(at, p), p, at + p)

    def _keep(self, start: int, period: int, end: int) -> None:
        """Store the stretch from start with a period, known to reach end, as far as its words repeat."""
        end += self._equal_from(end, period)
        if end == self.n:
            self.open.add((start, period))
        elif end - start < max(self.min_length, self.min_periods * period):
            return
        if (start, period) not in self.ends:
            self.covering[start:end] = start, period
        self.ends[start, period] = end

    def _equal_from(self, at: int, period: int) -> int:
        """How many words from at on equal those a period before."""
        total, step = 0, 32
        while at + total < self.n:
            a = self.words[at + total : min(at + total + step, self.n)]
            differ = a != self.words[at + total - period : at + total - period + len(a)]
            if differ.any():
                return total + int(differ.argmax())
            total, step = total + len(a), 2 * step
        return total

    def _equal_before(self, at: int, period: int) -> int:
        """How many words before at equal those a period later."""
        total, step = 0, 32
        while total < at:
            low = max(at - total - step, 0)
            differ = self.words[low : at - total] != self.words[low + period : at - total + period]
            if differ.any():
                return total + int(differ[::-1].argmax())
            total, step = at - low, 2 * step
        return total


def find_runs(words: list[bytes], min_length: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of a text, by start and then period."""
    if len(words) < min_length:
        return []
    finder = RunFinder(min_length, min_periods)
    for at in range(0, len(words), APPEND):
        some = words[at : at + APPEND]
        finder.append(np.fromiter(map(hash, some), np.int64, len(some)).view(np.uint64))
    return finder.runs()


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without what runs repeat: of each run only its first period stays."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """One row per row of docs: doc_id, runs and collapsed.

    runs has the start, length and period of every run, counted in words, where a
    word is anything between white space. collapsed is the text with one space
    between words and only the first period of each run. A missing text has no
    runs and an empty collapsed text. Rows are judged one by one, so repeated rows
    and missing ids change nothing; other columns of docs are ignored.
    """

    def start():
        def compute(texts):
            runs, collapsed = [], []
            for text in texts:
                words = (text or "").encode("utf-8", "surrogatepass").split()
                found = find_runs(words, min_length, min_periods)
                runs.append([{"start": a, "length": n, "period": p} for a, n, p in found])
                collapsed.append(b" ".join(collapse(words, found)).decode("utf-8", "surrogatepass"))
            return runs, collapsed

        return compute

    return map_texts(docs, ["doc_id"], "runs array<struct<start: long, length: long, period: long>>, collapsed string", start)
