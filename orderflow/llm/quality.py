"""Document quality by weak supervision.

Simple rules each vote that a text is junk, vote that it is sound, or abstain.
Expectation-maximisation over the counts of all vote patterns estimates how far
each rule can be trusted, without labels, and gives every pattern a posterior
probability of being sound. That probability replaces the usual filter in which
a text must pass every rule.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import map_texts
from orderflow.llm.words import SPACES, hash_ngrams, hash_words

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_FROM = 0.5
#: Any text repeats more of its words the longer it is, so their variety is measured
#: in windows of so many words.
VARIETY_WORDS = 5000
#: What is assumed about each rule before counting, as a share of all texts: half of
#: these are judged rightly and half wrongly. So no rule is ever taken for flawless, and
#: one vote for junk that all other rules speak against isn't enough.
DOUBT = 0.01

ABSTAIN, SOUND, JUNK = 0, 1, 2

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, votes string"
)
UPPER = bytes(range(65, 91))
_MARKS = re.compile(rb"[#*$%&|<>]+")
_BREAKS = re.compile(rb"[#*$%&|<>\n.!?]+")


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words inside a 3-word window that the text holds twice or more."""
    grams, whole = hash_ngrams(words, bounds, 3)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(whole)
    order = at[np.lexsort((grams[at], text[at]))]
    same = (grams[order][1:] == grams[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(order), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(len(words) + 2, dtype=bool)
    for k in range(3):
        covered[order[twice] + k] = True
    return np.diff(np.concatenate([[0], np.cumsum(covered[: len(words)])])[bounds])


def measure(texts: list[str | None]) -> list[tuple]:
    """Counts and rule votes of each text; a missing text is an empty one."""
    words, bounds = hash_words(texts, lower=False)
    repeated = _repeated_words(words, bounds)
    rows = []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        n = int(bounds[i + 1] - bounds[i])
        spaces = len(data) - len(data.translate(None, SPACES))
        chars = len(text or "") - spaces
        symbols = len(data) - len(data.translate(None, SYMBOLS))
        upper = len(data) - len(data.translate(None, UPPER))
        lines = [x for x in data.split(b"\n") if x.strip(SPACES)]
        different = set(lines)
        dup_lines = len(lines) - len(different)
        dup_bytes = sum(map(len, lines)) - sum(map(len, different))
        windows = range(bounds[i], bounds[i + 1], VARIETY_WORDS)
        distinct = sum(len(np.unique(words[a : min(a + VARIETY_WORDS, bounds[i + 1])])) for a in windows)
        # Share of the text that speaks for junk, the share up to which the text
        # looks sound, and the share from which it looks like junk.
        shares = (
            (symbols / max(chars, 1), 0.02, 0.1),
            (dup_bytes / max(len(data), 1), 0.1, 0.6),
            (repeated[i] / max(n, 1), 0.1, 0.45),
            (1 - distinct / max(n, 1), 0.5, 0.75),
            (upper / max(chars, 1), 0.1, 0.4),
            (abs(chars / max(n, 1) - 5.5), 2.0, 5.0),
            (len(_MARKS.findall(data)) / max(n, 1), 0.05, 0.25),  # symbols spread over many words
            (len(_BREAKS.findall(data)) / max(n, 1), 0.2, 0.4),  # scraps instead of sentences
        )
        votes = "".join(str(SOUND if x <= low else JUNK if x >= high else ABSTAIN) for x, low, high in shares)
        rows.append((n, chars, symbols, dup_lines, int(repeated[i]), votes))
    return list(zip(*rows))


def with_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns keep of docs, with the counts and votes of its column text."""
    return map_texts(docs, keep, MEASURES, lambda: measure)


@dataclass
class VoteModel:
    """tables[class, rule, vote] are the probabilities of a vote that isn't an abstention,
    for sound texts (class 0) and junk (class 1); junk is the share of junk, and posterior
    is P(sound) for each vote pattern seen."""

    tables: np.ndarray
    junk: float
    posterior: dict[str, float]


def fit_votes(patterns: dict[str, int], rounds: int = 200) -> VoteModel:
    """Estimate the rules' reliabilities from how often each vote pattern occurs.

    Patterns with a vote for junk start as junk. From then on only the estimates decide:
    rules that agree with others gain weight, and a vote that the others contradict can be
    overruled. An abstention says nothing. Without texts the model is empty.
    """
    if not patterns:
        return VoteModel(np.zeros((2, 0, 3)), 0.0, {})
    keys = sorted(patterns)
    votes = np.array([[int(v) for v in k] for k in keys])
    weight = np.array([patterns[k] for k in keys], dtype=float)
    weight /= weight.sum()
    cast = np.eye(3)[votes]
    cast[:, :, ABSTAIN] = 0
    sound = np.where((votes == JUNK).any(1), 0.1, 0.95)
    for _ in range(rounds):
        member = np.column_stack([sound, 1 - sound]) * weight[:, None]
        tables = np.einsum("pc,prv->crv", member, cast) + np.array([0, DOUBT / 2, DOUBT / 2])
        tables /= tables.sum(2, keepdims=True)
        shares = (member.sum(0) + DOUBT / 2) / (1 + DOUBT)
        logs = np.log(shares) + np.einsum("prv,crv->pc", cast, np.log(np.maximum(tables, 1e-300)))
        sound = 1 / (1 + np.exp(np.clip(logs[:, 1] - logs[:, 0], -500, 500)))
    return VoteModel(tables, float(shares[1]), dict(zip(keys, sound.tolist())))


def fails_base(n_words, n_repeat_words):
    """Too short, or more than half repetition; for numbers and for columns."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def judge(measured: DataFrame) -> DataFrame:
    """Add base_failed, p_sound and kept to a table of measures and votes.

    The vote patterns number at most 3 to the power of the rules, so they are
    counted by Spark and the small table of posteriors is joined by broadcast.
    """
    counts = {r["votes"]: r["count"] for r in measured.groupBy("votes").count().collect()}
    model = fit_votes(counts)
    spark = measured.sparkSession
    table = spark.createDataFrame(list(model.posterior.items()), "votes string, p_sound double")
    failed = fails_base(F.col("n_words"), F.col("n_repeat_words"))
    return (
        measured.join(F.broadcast(table), "votes", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("p_sound") >= KEEP_FROM))
    )


def keep_sound(docs: DataFrame) -> DataFrame:
    """The rows of docs that judge() keeps, with all their columns.

    The vote patterns are counted in one pass over the texts; a second one drops
    rows where it reads them, so no text is shuffled.
    """
    measured = with_measures(docs, [])
    counts = {r["votes"]: r["count"] for r in measured.groupBy("votes").count().collect()}
    posterior = fit_votes(counts).posterior

    def start():
        def compute(texts: list[str | None]) -> tuple[list]:
            n, _, _, _, repeated, votes = measure(texts)
            return ([not fails_base(a, r) and posterior[v] >= KEEP_FROM for a, r, v in zip(n, repeated, votes)],)

        return compute

    marked = map_texts(docs, docs.columns, "_sound boolean", start)
    return marked.filter("_sound").drop("_sound")
