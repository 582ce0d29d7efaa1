"""A language model as a weighted backoff automaton, learnt from and applied to a corpus.

Every token is a state of the automaton. An arc leads from a state over each token that
follows it in training, and carries the discounted bigram probability. All other tokens
follow the state's failure arc to the root, whose arcs are the smoothed probabilities of
single tokens. An arc's weight includes what the failure path gives its token, so the
probabilities of a state sum to one. One pass over a text from left to right keeps the
state and adds up the logarithms.

The automaton grows with the corpus and stays distributed: documents are dealt to blocks,
every block asks for the arcs and states that it holds, and gets their counts back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.storage import materialize
from orderflow.llm.words import hash_words, mix

BLOCK_BYTES = 8 << 20
DISCOUNT = 0.5
SMOOTHING = 0.1
#: The arcs of so many frequent states are dealt out one by one, those of others by
#: state. Which states these are is read from a sample; it affects only the speed.
SPREAD = 2000
SAMPLE_BYTES = 32 << 20
#: Stands for the end of a text, which is a token like any other.
END = np.uint64(0x5851F42D4C957F2D)


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each followed by END, and their bounds."""
    words, bounds = hash_words(texts)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


class Arcs:
    """The different arcs in a block's texts, in the order in which their counts are asked for.

    A text starts in the state that the end of another one leads to, so every token
    is a state too, as often as it occurs.
    """

    def __init__(self, texts: list[str | None], spread: np.ndarray, parts: int):
        tokens, self.bounds = tokens_of(texts)
        self.tokens, token_at = np.unique(tokens, return_inverse=True)
        del tokens
        arcs = np.roll(token_at, 1)
        arcs[self.bounds[:-1]] = np.searchsorted(self.tokens, END)
        arcs *= len(self.tokens)
        arcs += token_at
        del token_at
        arcs, arc_at = np.unique(arcs, return_inverse=True)
        state, token = np.divmod(arcs, len(self.tokens))
        by = np.where(np.isin(self.tokens, spread)[state], self.tokens[token], self.tokens[state])
        part = (by % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        self.part, self.state, self.token = part[order], state[order], token[order]
        place = np.empty(len(arcs), dtype=np.int32)
        place[order] = np.arange(len(arcs), dtype=np.int32)
        #: The ordered arc that leads over each token of the texts.
        self.at = place[arc_at]
        #: Where the next state begins among the ordered arcs.
        self.first = np.flatnonzero(np.diff(self.part, prepend=-1) | np.diff(self.state, prepend=-1))


def sum_arcs(
    states: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal arcs; states[i] has the next sizes[i] of tokens and n.

    Returns each arc's sum, the different states, where each of states is among them,
    how often they occur and how many different arcs with a count they have.
    """
    different, state_at = np.unique(states, return_inverse=True)
    _, arc_at = np.unique(mix(np.repeat(states, sizes)) + tokens, return_inverse=True)
    sums = np.bincount(arc_at, n).astype(np.int64)
    owner = np.zeros(len(sums), dtype=np.int64)
    owner[arc_at] = np.repeat(state_at, sizes)
    seen = np.bincount(owner, sums, len(different)).astype(np.int64)
    return sums[arc_at], different, state_at, seen, np.bincount(owner[sums > 0], minlength=len(different))


def probability(arc: np.ndarray, seen: np.ndarray, arcs: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Of tokens after a state that occurs seen times and has so many different arcs.

    arc is how often each token follows the state, root its probability at the root.
    """
    often = np.maximum(seen, 1)
    failure = np.where(seen > 0, DISCOUNT * arcs / often, 1.0)
    return np.where(arc > 0, arc - DISCOUNT, 0.0) / often + failure * root


def _frequent(docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent tokens of a sample of bounded size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, n = np.unique(tokens_of(batch.column(0).to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n)], names=["token", "n"])

    sample = docs.select("text").sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=1)
    counts = sample.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "token").limit(SPREAD).collect()
    return np.array([r["token"] for r in top], dtype=np.int64).view(np.uint64)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def score(docs: DataFrame, folds: int = 10, held_out: int = 0) -> DataFrame:
    """Per row of docs its log10 probability, from a model of the rows that aren't held out.

    Tokens are the words, A-Z in lower case, and one end. A row is held out where
    crc32 of its doc_id as text leaves held_out when divided by folds; a null doc_id
    counts as an empty text there. Returns doc_id, held_out, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (single smoothed tokens) and score (the
    automaton). A missing text is an empty one: just the end. Without training rows
    every token is unknown. Other columns are ignored.
    """
    out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == held_out
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    dealt = docs.select("doc_id", "text", out.alias("held_out"), block.alias("block"))
    spread = _frequent(docs, size)

    def ask(table: pa.Table) -> pa.Table:
        """The block's different arcs by part, and how often each occurs in training rows."""
        arcs = Arcs(table.column("text").to_pylist(), spread, blocks)
        train = np.repeat(~table.column("held_out").to_numpy(), np.diff(arcs.bounds))
        n = np.bincount(arcs.at[train], minlength=len(arcs.part))
        states, sizes = arcs.tokens[arcs.state[arcs.first]], np.diff(arcs.first, append=len(n))
        tokens = arcs.tokens[arcs.token]
        parts, starts = np.unique(arcs.part, return_index=True)
        ends = np.append(starts[1:], len(n))
        firsts, lasts = np.searchsorted(arcs.first, starts), np.searchsorted(arcs.first, ends)
        return pa.table({
            "block": np.full(len(parts), table.column("block")[0].as_py(), np.int32),
            "part": parts.astype(np.int32),
            "states": [states[a:b].tobytes() for a, b in zip(firsts, lasts)],
            "sizes": [sizes[a:b].astype(np.uint32).tobytes() for a, b in zip(firsts, lasts)],
            "tokens": [tokens[a:b].tobytes() for a, b in zip(starts, ends)],
            "n": [n[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, ends)],
        })

    def count(table: pa.Table) -> pa.Table:
        """Answers to the blocks in the order of their questions, and sums without a block:
        one of each spread state's share in this part, and one of all other states."""
        states, sizes = _joined(table.column("states"), np.uint64), _joined(table.column("sizes"), np.uint32)
        tokens, n = _joined(table.column("tokens"), np.uint64), _joined(table.column("n"), np.uint32)
        sums, different, state_at, seen, arcs = sum_arcs(states, sizes, tokens, n)
        shared = np.isin(different, spread)
        arc_ends = np.cumsum([len(x) // 8 for x in table.column("tokens").to_pylist()])[:-1]
        state_ends = np.cumsum([len(x) // 8 for x in table.column("states").to_pylist()])[:-1]
        cut = lambda x, ends: [part.tobytes() for part in np.split(x, ends)]
        more = int(shared.sum()) + 1
        return pa.table({
            "block": pa.array(table.column("block").to_pylist() + [None] * more, pa.int32()),
            "part": pa.array(table.column("part").to_pylist() + [None] * more, pa.int32()),
            "arc_n": cut(sums, arc_ends) + [None] * more,
            "state_n": cut(seen[state_at], state_ends) + [None] * more,
            "state_arcs": cut(arcs[state_at], state_ends) + [None] * more,
            "state": pa.array([None] * table.num_rows + different[shared].view(np.int64).tolist() + [None], pa.int64()),
            "seen": pa.array([None] * table.num_rows + seen[shared].tolist() + [int(seen[~shared].sum())], pa.int64()),
            "kinds": pa.array([None] * table.num_rows + arcs[shared].tolist() + [int((seen[~shared] > 0).sum())], pa.int64()),
        })

    asked = dealt.select("text", "held_out", "block").groupBy("block").applyInArrow(
        ask, "block int, part int, states binary, sizes binary, tokens binary, n binary"
    )
    answers = materialize(
        asked.groupBy("part").applyInArrow(
            count, "block int, part int, arc_n binary, state_n binary, state_arcs binary, state long, seen long, kinds long"
        ),
        "language-model-counts",
    )
    sums = answers.filter("block is null").groupBy("state").agg(F.sum("seen").alias("seen"), F.sum("kinds").alias("kinds")).collect()
    total = sum(r["seen"] for r in sums)
    distinct = sum(r["kinds"] if r["state"] is None else r["seen"] > 0 for r in sums)
    shared = sorted((r["state"] % 2**64, r["seen"], r["kinds"]) for r in sums if r["state"] is not None)
    shared_states = np.array([s for s, _, _ in shared], dtype=np.uint64)
    shared_counts = np.array([x for _, *x in shared], dtype=np.int64).reshape(-1, 2)

    def apply(texts: pa.Table, answer: pa.Table) -> pa.Table:
        arcs = Arcs(texts.column("text").to_pylist(), spread, blocks)
        answer = answer.sort_by("part")
        arc_n = _joined(answer.column("arc_n"), np.int64)
        counts = np.zeros((len(arcs.tokens), 2), dtype=np.int64)
        state = arcs.state[arcs.first]
        counts[state, 0], counts[state, 1] = _joined(answer.column("state_n"), np.int64), _joined(answer.column("state_arcs"), np.int64)
        _, own, there = np.intersect1d(arcs.tokens, shared_states, assume_unique=True, return_indices=True)
        counts[own] = shared_counts[there]
        seen, kinds = counts.T
        root = (seen + SMOOTHING) / (total + SMOOTHING * (distinct + 1))
        chance = np.log10(probability(arc_n, seen[arcs.state], kinds[arcs.state], root[arcs.token]))
        known, base, starts = (seen > 0)[arcs.token], np.log10(root)[arcs.token], arcs.bounds[:-1]
        return pa.table({
            "doc_id": texts.column("doc_id"),
            "held_out": texts.column("held_out"),
            "n_tokens": np.diff(arcs.bounds),
            "n_known": np.add.reduceat(known[arcs.at], starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), total, np.int64),
            "base_score": np.add.reduceat(base[arcs.at], starts),
            "score": np.add.reduceat(chance[arcs.at], starts),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    replies = answers.filter("block is not null").select("block", "part", "arc_n", "state_n", "state_arcs").groupBy("block")
    return dealt.groupBy("block").cogroup(replies).applyInArrow(apply, schema)
