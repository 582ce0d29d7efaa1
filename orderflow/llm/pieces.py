"""Tokenise texts piece by piece, each different piece once.

A text is cut before every space that something other than white space follows,
between a letter and a punctuation mark, and around a single line break. Tokenisers
that split there as well give a text the ids of its pieces, one after the other.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Pieces remembered in each of two generations.
MAX_HELD = 400_000

#: Pieces that the tokenizers library gets at once.
AT_ONCE = 1024

_WORD = re.compile(" ?[A-Za-zªµºÀ-ÖØ-öø-ÿ]+")

# Kinds of bytes in UTF-8 texts. ACCENT begins the characters from À to ÿ, and ACCENTED
# ends those of them that are letters. WIDE begins other characters, also white space.
LETTER, DIGIT, MARK, SPACE, LINE, ACCENT, ACCENTED, WIDE = (1 << i for i in range(8))
_KINDS = bytearray(256)
for _bytes, _kind in [
    (string.ascii_letters.encode(), LETTER), (string.digits.encode(), DIGIT), (string.punctuation.encode(), MARK),
    (b" ", SPACE), (b"\n", LINE), (b"\xc3", ACCENT), ({*range(0x80, 0xC0)} - {0x97, 0xB7}, ACCENTED),
    ({*range(0xC2, 0xF5)} - {0xC3}, WIDE),
]:
    for _byte in _bytes:
        _KINDS[_byte] = _kind
_WIDE_SPACE = tuple(c.encode() for c in map(chr, range(128, 0x3001)) if c.isspace())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_pieces(texts: list[str | None]) -> tuple[pa.StringArray, np.ndarray]:
    """The pieces of all texts, and where each text's pieces begin, with their number at the end.

    A missing text is an empty one.
    """
    column = pa.array(texts, pa.string())
    _, offsets, buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[: len(texts) + 1]
    data = buffer.to_pybytes()[: offsets[-1]] if buffer else b""
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    here, after = kinds[:-1], kinds[1:]
    seen = kinds & (LETTER | DIGIT | MARK | ACCENT) != 0

    cut = np.zeros(len(kinds) + 1, dtype=bool)
    cut[:-2] = (here == SPACE) & (seen[1:] | (after == WIDE))
    for at in np.flatnonzero((here == SPACE) & (after == WIDE)).tolist():
        cut[at] = not data.startswith(_WIDE_SPACE, at + 1)
    cut[1:-1] |= (here == LETTER) & (after == MARK)
    cut[2:-1] |= (kinds[:-2] == ACCENT) & (kinds[1:-1] == ACCENTED) & (kinds[2:] == MARK)
    line = (kinds[1:-1] == LINE) & seen[:-2] & seen[2:]
    cut[1:-2] |= line
    cut[2:-1] |= line
    last = offsets[1:][np.diff(offsets) > 0] - 1
    cut[last] &= kinds[last] == MARK  # what follows white space there is another text
    cut[offsets] = True

    places = np.flatnonzero(cut).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data))
    return pieces, np.searchsorted(places, offsets)


def _strings(values: pa.StringArray) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist


class PieceEncoder:
    """Encodes texts with encode(pieces), which gets every different piece once.

    Pieces seen are remembered in two generations, which bounds the memory: when
    the young one is full it becomes the old one, and what is used again returns.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode, self.held, self.old = encode, {}, {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces."""
        ids = list(map(self.held.get, pieces))
        new = [i for i, x in enumerate(ids) if x is None]
        for i in new:
            ids[i] = self.old.get(pieces[i])
        unknown = [i for i in new if ids[i] is None]
        for i, x in zip(unknown, self.encode([pieces[i] for i in unknown])):
            ids[i] = x
        if len(self.held) + len(new) > MAX_HELD:
            self.held, self.old, new = {}, self.held, range(len(pieces))
        self.held.update((pieces[i], ids[i]) for i in new)
        return ids

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if not texts:
            return []
        split, bounds = split_pieces(texts)
        pieces = split.dictionary_encode()
        ids = pa.array(self._ids(_strings(pieces.dictionary)), pa.large_binary()).take(pieces.indices)
        _, ends, found = ids.buffers()
        if not found:
            return [b""] * len(texts)
        found, cuts = found.to_pybytes(), np.frombuffer(ends, np.int64)[bounds].tolist()
        return [found[a:b] for a, b in zip(cuts, cuts[1:])]


def library_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """Encode pieces with a tokenizers definition (the JSON text), special tokens as plain text.

    Most pieces are plain words. These skip the library's normalising and splitting,
    whose result is known for them, and go straight to its model.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Encoding, Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    model = Tokenizer(tokenizer.model)
    model.pre_tokenizer = WhitespaceSplit()
    as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def whole(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    lowers = whole("A") == whole("a")
    # The model knows every byte as a character.
    names = {b: x for c in map(chr, range(256)) for b, x in zip(c.encode(), as_bytes(c)[0][0])} | {10: "\n"}
    if whole(" a") == whole("a"):
        names[32] = " "
    names = "".join(names.get(b, "\ufffe") for b in range(256))

    def spelled(words: list[str]) -> Encoding:
        text = "\n".join(words)
        text, _ = codecs.charmap_decode((text.lower() if lowers else text).encode(), "strict", names)
        return model.encode(text, add_special_tokens=False)

    def normalised(pieces: list[str]) -> Encoding:
        return tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)

    def encode(pieces: list[str]) -> list[bytes]:
        found, words, others = [b""] * len(pieces), [], []
        for i, piece in enumerate(pieces):
            (words if _WORD.fullmatch(piece) else others).append(i)
        for members, run in (words, spelled), (others, normalised):
            for at in range(0, len(members), AT_ONCE):
                some = members[at : at + AT_ONCE]
                encoded = run([pieces[i] for i in some])
                ids = array("I", encoded.ids).tobytes()
                # word_ids tells which piece each id is from.
                cuts = (4 * np.searchsorted(np.array(encoded.word_ids, dtype=np.int64), np.arange(len(some) + 1))).tolist()
                for i, a, b in zip(some, cuts, cuts[1:]):
                    found[i] = ids[a:b]
        return found

    return encode


@functools.lru_cache(maxsize=2)
def shared_encoder(definition: str) -> PieceEncoder:
    """One encoder per vocabulary and Python process, so that tasks share what it remembers."""
    return PieceEncoder(library_encoder(definition))


def read_definition(name: str, path: str | None) -> str:
    """The text of a tokenizers file, read once by the driver and sent with the tasks."""
    with open(path or tokenizer_path(name), encoding="utf-8") as file:
        return file.read()
