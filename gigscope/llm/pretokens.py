"""Cut texts into the pieces that byte-pair encodings merge within, and encode each piece once.

Pieces follow the usual split patterns: English contractions, runs of letters,
digits or other signs, and white space.  Cutting works on arrays of code points
for many texts at once; a cache keeps the ids of pieces already met, so the
tokenizer itself only sees new ones.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable

import numpy as np

from gigscope.llm.arrays import RollingHash, ragged, symbol_values

BOUNDARY, LETTER, NUMBER, OTHER, SPACE = range(5)
TEXT_END = sys.maxunicode + 1
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# What may follow an apostrophe in a contraction.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
_tables: dict[str, np.ndarray] = {}


def _table(name: str) -> np.ndarray:
    if not _tables:
        kinds = {"L": LETTER, "N": NUMBER}
        classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(TEXT_END)),
                              np.uint8, TEXT_END)
        _tables["class"] = np.append(classes, np.uint8(BOUNDARY))
        _tables["class"][WHITE_SPACE] = SPACE
        _tables["value"] = symbol_values(TEXT_END + 1)
    return _tables[name]


def code_points(texts: list[str]) -> np.ndarray:
    """All texts as one array, each followed by ``TEXT_END``."""
    end = TEXT_END.to_bytes(4, "little")
    return np.frombuffer(b"".join(x for t in texts for x in (t.encode("utf-32-le"), end)), np.uint32)


def _contractions(points: np.ndarray, start: np.ndarray, kind: np.ndarray) -> None:
    """Move the piece starts around apostrophes that begin a contraction."""
    at = np.flatnonzero((points[:-1] == ord("'")) & start[:-1] & (kind[1:] == LETTER))
    folded = np.append(points, [TEXT_END, TEXT_END])
    for ending in CONTRACTIONS:
        hit = at
        for k, letter in enumerate(ending, 1):
            hit = hit[folded[hit + k] == ord(letter)]
        start[hit + 1] = False
        if len(ending) == 2:
            start[hit + 2] = False
        start[hit + 1 + len(ending)] = True


def spaced_pieces(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of pieces where one blank before a run belongs to the run."""
    kind = _table("class")[points]
    start = np.ones(len(points), bool)
    start[1:] = kind[1:] != kind[:-1]
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != BOUNDARY))
    start[last] = True
    start[last[points[last] == 32] + 1] = False
    _contractions(points, start, kind)
    return _spans(start, kind, (BOUNDARY,))


def bare_pieces(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of pieces without white space, where every digit is its own piece."""
    kind = _table("class")[points]
    start = np.ones(len(points), bool)
    start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    upper = (points >= 65) & (points <= 90)
    _contractions(points + np.uint32(32) * upper, start, kind)
    return _spans(start, kind, (BOUNDARY, SPACE))


def _spans(start: np.ndarray, kind: np.ndarray, dropped: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], len(start))
    keep = kind[starts] != dropped[0]
    for other in dropped[1:]:
        keep &= kind[starts] != other
    return starts[keep], ends[keep]


class PieceEncoder:
    """Token ids of whole texts, encoding every distinct piece once while it stays in the cache.

    ``encode_pieces`` turns a list of piece strings into lists of ids.  The cache
    is emptied when it holds more than ``limit`` pieces, which bounds its memory.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[list[int]]], spans: Callable,
                 prepare: Callable[[str], str] | None = None, limit: int = 2_000_000):
        self._encode, self._spans, self._prepare, self._limit = encode_pieces, spans, prepare, limit
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = self._encode(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum()))
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        self._ids = np.concatenate([self._ids, ids])
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._starts = np.insert(self._starts, at, starts)
        self._lengths = np.insert(self._lengths, at, lengths)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the ``n + 1`` id offsets of the texts."""
        if self._prepare:
            texts = [self._prepare(t) for t in texts]
        points = code_points(texts)
        starts, ends = self._spans(points)
        hashes = RollingHash(_table("value")[points]).of(starts, ends)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._keys) > self._limit:
            self._clear()
        at = np.searchsorted(self._keys, keys)
        known = np.append(self._keys, np.uint64(0))[at] == keys
        known &= at < len(self._keys)
        if not known.all():
            new = first[~known]
            self._learn(keys[~known], [points[s:e].tobytes().decode("utf-32-le")
                                       for s, e in zip(starts[new].tolist(), ends[new].tolist())])
            at = np.searchsorted(self._keys, keys)
        lengths = self._lengths[at][inverse]
        ids = ragged(self._ids, self._starts[at][inverse], lengths)
        text_ends = np.flatnonzero(points == TEXT_END)
        piece_ends = np.searchsorted(starts, text_ends)
        return ids, np.concatenate([[0], np.append(0, np.cumsum(lengths))[piece_ends]])
