"""Secrets in texts: known formats, and formats inferred from the secrets found.

Strings that known formats label as credentials are put into a prefix tree per format,
over classes of characters. States whose outcomes don't differ more than chance allows
are merged, which leaves a small probabilistic automaton. Every other long string is
scored by all automata: it is a secret too if its likelihood is what strings of the
format have.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import map_texts

KINDS = ["assign", "access", "hex"]
#: The automata are fitted to at most this many labelled secrets of each kind.
SAMPLE = 2000
CONFIDENCE = 0.01
MIN_CANDIDATE = 16
DEVIATIONS = 3.0
REDACTED = "[secret]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_CANDIDATE)

#: Classes of characters: digits, hexadecimal and other letters by case, the rest.
_CLASSES = str.maketrans(
    {**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"),
     **dict.fromkeys("ABCDEF", "A"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G"), **dict.fromkeys("+/_.=-", "-")}
)
ALPHABET = "0agAG-"

Span = tuple[int, int, int, str]


def known_secrets(text: str) -> list[Span]:
    """(start, kind, end, value) of each match of a known format, by start and kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


class _State:
    def __init__(self):
        self.ends, self.total = 0, 0
        self.next: dict[str, _State] = {}
        self.used: dict[str, int] = defaultdict(int)

    def add(self, word: str) -> None:
        state = self
        for c in word:
            state.total += 1
            state.used[c] += 1
            state = state.next.setdefault(c, _State())
        state.total += 1
        state.ends += 1

    def alike(self, other: _State, depth: int = 0) -> bool:
        """Whether all outcomes of two states agree within the Hoeffding bound."""
        if not self.total or not other.total or depth > 12:
            return True
        slack = math.sqrt(0.5 * math.log(2 / CONFIDENCE)) * (self.total**-0.5 + other.total**-0.5)
        if abs(self.ends / self.total - other.ends / other.total) > slack:
            return False
        for c in self.used.keys() | other.used.keys():
            if abs(self.used.get(c, 0) / self.total - other.used.get(c, 0) / other.total) > slack:
                return False
        return all(self.next[c].alike(other.next[c], depth + 1) for c in self.next.keys() & other.next.keys())

    def fold(self, other: _State) -> None:
        """Add the outcomes of a subtree to this state and those that it leads to."""
        waiting = [(self, other)]
        while waiting:
            into, tree = waiting.pop()
            into.ends += tree.ends
            into.total += tree.total
            for c, n in tree.used.items():
                into.used[c] += n
                if c in into.next:
                    waiting.append((into.next[c], tree.next[c]))
                else:
                    into.next[c] = tree.next[c]


@dataclass
class Automaton:
    """moves[state][class] = (log probability, next state), with the mean and spread
    of the log probability per character over the strings it was inferred from."""

    moves: list[dict[str, tuple[float, int]]]
    mean: float
    spread: float

    def likelihood(self, word: str) -> float | None:
        """Log probability per character; None for a string that the format can't make."""
        state, total = 0, 0.0
        for c in word:
            if c not in self.moves[state]:
                return None
            chance, state = self.moves[state][c]
            total += chance
        return total / max(len(word), 1)

    def accepts(self, word: str) -> bool:
        found = self.likelihood(word)
        return found is not None and abs(found - self.mean) <= DEVIATIONS * self.spread / math.sqrt(len(word)) + 1e-9


def infer(secrets: list[str]) -> Automaton | None:
    """The automaton of labelled secrets of one format; None without any."""
    words = [s.translate(_CLASSES) for s in secrets]
    if not words:
        return None
    root = _State()
    for word in words:
        root.add(word)
    settled, frontier = [root], [(root, c) for c in sorted(root.next)]
    while frontier:
        source, c = frontier.pop(0)
        state = source.next[c]
        if any(state is s for s in settled):
            continue
        for known in settled:
            if known.alike(state):
                source.next[c] = known
                known.fold(state)
                break
        else:
            settled.append(state)
        known = source.next[c]
        waiting = {(id(s), x) for s, x in frontier}
        frontier += [(s, x) for s in settled for x in sorted(s.next) if (id(s), x) not in waiting and not any(s.next[x] is k for k in settled)]
    number = {id(s): i for i, s in enumerate(settled)}
    moves = [{c: (math.log(n / max(sum(s.used.values()), 1)), number[id(s.next[c])]) for c, n in s.used.items()} for s in settled]
    automaton = Automaton(moves, 0.0, 0.0)
    scores = [(automaton.likelihood(w) or 0.0, len(w)) for w in words]
    automaton.mean = sum(x * n for x, n in scores) / max(sum(n for _, n in scores), 1)
    automaton.spread = math.sqrt(sum(n * (x - automaton.mean) ** 2 for x, n in scores) / len(scores))
    return automaton


def _is_plain(value: str) -> bool:
    """Whether a string looks like a number or a word: all digits, or letters of one
    case but for a capital first one. Random keys may well lack digits, but not mix case."""
    return value.isdigit() or value.isalpha() and (value[1:].islower() or value.isupper())


def find_secrets(text: str | None, formats: list[Automaton | None]) -> tuple[list[Span], list[Span]]:
    """Spans of known formats, and further ones whose likelihood fits an inferred format."""
    text = text or ""
    known, more = known_secrets(text), []
    # Both are in the order of the text, so one sweep finds the overlaps.
    at = covered = 0
    for m in _CANDIDATE.finditer(text):
        value = m[0]
        while at < len(known) and known[at][0] < m.end():
            covered = max(covered, known[at][2])
            at += 1
        if covered > m.start() or _is_plain(value):
            continue
        word = value.translate(_CLASSES)
        for kind, automaton in enumerate(formats):
            if automaton and automaton.accepts(word):
                more.append((m.start(), kind, m.end(), value))
                break
    return known, more


def learn_formats(docs: DataFrame) -> list[Automaton | None]:
    """Automata of the kinds, from a fixed sample of the secrets that known formats label."""

    def start():
        def compute(texts: list[str | None]) -> tuple[list]:
            return ([[{"kind": k, "value": v} for _, k, _, v in known_secrets(t or "")] for t in texts],)

        return compute

    found = map_texts(docs, [], "found array<struct<kind:int,value:string>>", start)
    labelled = found.select(F.explode("found").alias("s")).select("s.*").filter(F.length("value") <= 256).distinct()
    labelled = labelled.persist()
    samples = [labelled.filter(F.col("kind") == k).orderBy(F.xxhash64("value"), "value").limit(SAMPLE).collect() for k in range(len(KINDS))]
    labelled.unpersist()
    return [infer([r["value"] for r in rows]) for rows in samples]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Per row of docs: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    The counts and the digest cover the known formats; spans lists these and the
    inferred ones, as kind:start:end in code points, by start. Inferred spans never
    overlap known ones. A missing text is an empty one, without secrets. Rows that
    repeat give repeated results. Other columns are ignored.
    """
    formats = learn_formats(docs)

    def start():
        def compute(texts: list[str | None]) -> list[tuple]:
            rows = []
            for text in texts:
                known, more = find_secrets(text, formats)
                counts = [sum(k == kind for _, k, _, _ in known) for kind in range(len(KINDS))]
                digest = hashlib.sha256(_listed(known).encode()).hexdigest()
                rows.append((*counts, digest, _listed(sorted(known + more))))
            return list(zip(*rows))

        return compute

    return map_texts(docs, ["doc_id"], "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", start)


def redact(docs: DataFrame) -> DataFrame:
    """docs with every secret in the column text replaced by a mark; all rows stay.

    n_chars, where there is such a column, is the length of the new text. A missing
    text stays missing.
    """
    formats = learn_formats(docs)

    def start():
        def compute(texts: list[str | None]) -> tuple[list]:
            cleaned = []
            for text in texts:
                if text is not None:
                    known, more = find_secrets(text, formats)
                    parts, at = [], 0
                    for begin, _, end, _ in sorted(known + more):
                        if end > at:
                            parts += [text[at:begin], REDACTED] if begin >= at else []
                            at = end
                    text = "".join([*parts, text[at:]])
                cleaned.append(text)
            return (cleaned,)

        return compute

    others = [c for c in docs.columns if c != "text"]
    cleaned = map_texts(docs, others, "text string", start)
    if "n_chars" in others:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)
