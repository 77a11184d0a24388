"""Byte-level BPE from a rank file: encode in two tiers, and decode.

Tier one is a minimal perfect hash over the vocabulary: it answers at once for
pieces that are one token.  Tier two merges the bytes of all other pieces, taking
the lowest-ranked pair from a heap over linked neighbours.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from gigscope.llm.arrays import binary_column, map_chunks, mix, ragged
from gigscope.llm.pretokens import PieceEncoder, spaced_pieces


class PerfectHash:
    """Maps each of ``n`` distinct byte strings to its own slot among ``n``.

    Keys are dealt into buckets; large buckets first, each takes the first
    displacement that sends its keys to free slots.  Single keys get what is left.
    """

    def __init__(self, keys: list[bytes], values: list[int]):
        n = len(keys)
        hashes = [xxh3_64_intdigest(k) for k in keys]
        self._buckets = max(1, n // 3)
        self._moves = [0] * self._buckets
        self._keys: list[bytes | None] = [None] * n
        self._values = [0] * n
        members: dict[int, list[int]] = {}
        for i, h in enumerate(hashes):
            members.setdefault(h % self._buckets, []).append(i)
        taken = np.zeros(n, bool)
        trials = np.arange(64, dtype=np.uint64)
        groups = sorted(members.items(), key=lambda x: -len(x[1]))
        for bucket, group in groups:
            if len(group) == 1:
                break
            own, base = np.array([hashes[i] for i in group], np.uint64), 0
            while True:
                slots = mix(own[None, :] ^ mix(trials + np.uint64(base + 1))[:, None]) % np.uint64(n)
                free = ~taken[slots].any(1)
                hit = next((k for k in np.flatnonzero(free) if len(set(slots[k].tolist())) == len(group)), None)
                if hit is not None:
                    break
                base += len(trials)
            self._moves[bucket] = base + int(hit) + 1
            for i, slot in zip(group, slots[hit].tolist()):
                taken[slot], self._keys[slot], self._values[slot] = True, keys[i], values[i]
        rest = iter(np.flatnonzero(~taken).tolist())
        for bucket, group in groups:
            if len(group) == 1:
                slot = next(rest)
                self._moves[bucket] = -slot - 1
                self._keys[slot], self._values[slot] = keys[group[0]], values[group[0]]

    def get(self, keys: list[bytes]) -> list[int]:
        """The keys' values, or -1 for strings that are not keys."""
        if not self._keys:
            return [-1] * len(keys)
        hashes = np.array([xxh3_64_intdigest(k) for k in keys], np.uint64)
        moves = np.array(self._moves, np.int64)[(hashes % np.uint64(self._buckets)).astype(np.int64)]
        slots = (mix(hashes ^ mix(np.maximum(moves, 0).astype(np.uint64))) % np.uint64(len(self._keys))).astype(np.int64)
        slots = np.where(moves < 0, -moves - 1, slots)
        stored, values = self._keys, self._values
        return [values[s] if stored[s] == k else -1 for k, s in zip(keys, slots.tolist())]


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: join the lowest-ranked neighbours, leftmost first, until none can be joined."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    following = list(range(1, len(parts) + 1))
    previous = list(range(-1, len(parts) - 1))
    heap = [(r, i, parts[i] + parts[i + 1]) for i in range(len(parts) - 1)
            if (r := ranks.get(parts[i] + parts[i + 1])) is not None]
    heapq.heapify(heap)
    end = len(parts)
    while heap:
        _, i, joined = heapq.heappop(heap)
        j = following[i]
        if parts[i] is None or j == end or len(parts[i]) + len(parts[j]) != len(joined) or parts[i] + parts[j] != joined:
            continue
        parts[i], parts[j] = joined, None
        k = following[i] = following[j]
        if k != end:
            previous[k] = i
            if (r := ranks.get(pair := joined + parts[k])) is not None:
                heapq.heappush(heap, (r, i, pair))
        h = previous[i]
        if h >= 0 and (r := ranks.get(pair := parts[h] + joined)) is not None:
            heapq.heappush(heap, (r, h, pair))
    return [ranks[p] for p in parts if p is not None]


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._whole = PerfectHash(list(self.ranks), list(self.ranks.values()))
        self._encoder = PieceEncoder(self._encode_pieces, spaced_pieces)
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self._lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        raw = [p.encode() for p in pieces]
        return [[i] if i >= 0 else merge_bytes(p, self.ranks) for p, i in zip(raw, self._whole.get(raw))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the ``n + 1`` id offsets of the texts."""
        return self._encoder(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of all texts, and the ``n + 1`` byte offsets."""
        lengths = self._lengths[ids]
        return ragged(self._bytes, self._starts[ids], lengths), np.append(0, np.cumsum(lengths))[offsets]


@lru_cache(2)
def byte_bpe(path: str) -> ByteBpe:
    """The coder for a rank file, kept for the life of the Python process."""
    return ByteBpe(path)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` bytes.

    Null texts count as empty.  Repeated rows stay; other columns are dropped.
    """
    def code(part, data, offsets):
        coder = byte_bpe(ranks_path)
        ids, starts = coder.encode([t or "" for t in part.column("text").to_pylist()])
        decoded, ends = coder.decode(ids, starts)
        return {"doc_id": part.column("doc_id").cast(pa.int64()), "ids": binary_column(ids.astype("<u4"), starts * 4),
                "decoded": binary_column(decoded, ends)}

    return map_chunks(docs.select("doc_id", "text"), "doc_id long, ids binary, decoded binary", code)
