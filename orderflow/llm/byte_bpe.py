"""Byte-level byte-pair encoding with a segment tree, and its decoding.

Encoding a word merges, again and again, the leftmost adjacent pair of tokens
whose joined bytes have the lowest rank. A segment tree over the word's byte
positions keeps the minimum of (rank, position), so a merge costs a few updates
of logarithmic depth and a long word costs n log n. Words of similar length are
encoded side by side in numpy arrays.
"""

from __future__ import annotations

import base64
import functools
import hashlib

import numpy as np
import regex
from pyspark.sql import DataFrame

from orderflow.llm.batches import map_texts
from orderflow.llm.pieces import PieceEncoder, tokenizer_path

#: Unicode white space, as in the property White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How a text is split into words before merging; the vocabulary was made for it.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    .replace(r"[^\s", "[^" + SPACE).replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]")
)
NEVER = np.iinfo(np.int64).max
SIDE_BY_SIDE = 1 << 19


class BytePairs:
    """A vocabulary of byte strings with ranks, given as lines of base64 and rank."""

    def __init__(self, lines: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int64)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, or -1."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], -1)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        found = [b""] * len(words)
        widths: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if word:
                widths.setdefault(max(4, 1 << (len(word) - 1).bit_length()), []).append(i)
        for width, members in widths.items():
            step = max(1, SIDE_BY_SIDE // width)
            for at in range(0, len(members), step):
                some = members[at : at + step]
                for i, ids in zip(some, self._merge([words[i] for i in some], width)):
                    found[i] = ids
        return found

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        n = len(words)
        lengths = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        ids = np.append(self.byte_ids[raw], np.zeros((n, 1), np.int64), axis=1)
        ids[np.arange(width + 1) >= lengths[:, None]] = -1  # no token here
        after = np.tile(np.arange(1, width + 2), (n, 1))  # next live position
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NEVER)
        rank = self.ranks_of(ids[:, :-1], np.where(ids[:, 1:] < 0, 2**31, ids[:, 1:]))
        rank[ids[:, :-1] < 0] = -1
        tree[:, width:] = np.where(rank < 0, NEVER, rank * width + np.arange(width))
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])

        def put(rows: np.ndarray, position: np.ndarray, value: np.ndarray) -> None:
            node = position + width
            tree[rows, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        def pair(rows: np.ndarray, left: np.ndarray) -> np.ndarray:
            right = ids[rows, np.minimum(after[rows, left], width)]
            rank = self.ranks_of(ids[rows, left], np.where(right < 0, 2**31, right))
            return np.where(rank < 0, NEVER, rank * width + left)

        rows = np.flatnonzero(tree[:, 1] != NEVER)
        while len(rows):
            best = tree[rows, 1]
            left = best % width
            right = after[rows, left]
            ids[rows, left] = best // width  # a token's id is its rank
            ids[rows, right] = -1
            follower = after[rows, right]
            after[rows, left] = follower
            before[rows, np.minimum(follower, width)] = left
            put(rows, right, np.full(len(rows), NEVER))
            put(rows, left, pair(rows, left))
            ahead = before[rows, left]
            inner = ahead >= 0
            put(rows[inner], ahead[inner], pair(rows[inner], ahead[inner]))
            rows = rows[tree[rows, 1] != NEVER]
        live = ids >= 0
        flat, ends = ids[live].astype("<u4").tobytes(), np.cumsum(live.sum(1)) * 4
        return [flat[a:b] for a, b in zip(np.concatenate([[0], ends[:-1]]), ends)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        lengths = self.lengths[ids]
        at = np.repeat(self.starts[ids] - (np.cumsum(lengths) - lengths), lengths)
        return self.bytes[at + np.arange(len(at))].tobytes()


@functools.lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> BytePairs:
    return BytePairs(lines)


def text_encoder(pairs: BytePairs) -> PieceEncoder:
    """Encodes whole texts: each match of the split pattern by itself."""
    split = regex.compile(SPLIT)

    def encode(pieces: list[str]) -> list[bytes]:
        words = [split.findall(p) for p in pieces]
        different = list({w for found in words for w in found})
        ids = dict(zip(different, pairs.encode([w.encode("utf-8", "surrogatepass") for w in different])))
        return [b"".join([ids[w] for w in found]) for found in words]

    return PieceEncoder(encode)


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per row of docs: doc_id, n_tokens, and digests of the ids and of the decoded bytes.

    vocabulary is the path of a rank file that the driver reads; its default is
    byte_bpe_50k.tiktoken in TOKENIZER_DIR. A missing text is an empty one and has
    no ids. ids_sha256 covers the ids as little-endian unsigned 32-bit integers.
    Other columns are ignored; repeated rows give repeated results.
    """
    with open(vocabulary or tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as file:
        lines = file.read()

    def start():
        pairs = _vocabulary(lines)
        encode = text_encoder(pairs)

        def compute(texts: list[str | None]) -> tuple[list, list, list]:
            ids = encode(texts)
            back = [pairs.decode(np.frombuffer(x, "<u4")) for x in ids]
            return [len(x) // 4 for x in ids], [hashlib.sha256(x).hexdigest() for x in ids], [hashlib.sha256(x).hexdigest() for x in back]

        return compute

    return map_texts(docs, ["doc_id"], "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
