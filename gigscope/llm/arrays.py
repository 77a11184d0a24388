"""Vectorised text helpers for Arrow tasks: bounded chunks, word spans and 64-bit hashes.

Hashes are polynomials modulo 2**64 over random per-symbol values, so the hash
of any substring follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def symbol_values(n: int) -> np.ndarray:
    """A fixed pseudo-random 64-bit value for each of ``n`` symbols."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_MULTIPLIER))


BYTE_VALUES = symbol_values(256)
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse, modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = n + n // 4
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


class RollingHash:
    """Hashes of arbitrary substrings of one symbol array."""

    def __init__(self, values: np.ndarray):
        up, self._down = powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split Arrow batches into row slices of about ``limit`` text bytes.

    Yields the slice, its texts as one UTF-8 byte array and the ``n + 1`` text
    offsets.  Null texts count as empty; a longer text is a slice of its own.
    """
    for batch in batches:
        column_at = batch.schema.get_field_index(column)
        texts = batch.column(column_at).cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def map_chunks(df, schema: str, per_chunk: Callable, column: str = "text"):
    """Apply ``per_chunk(slice, bytes, offsets) -> {name: values}`` over bounded text slices of ``df``."""

    def run(batches):
        for part, data, offsets in text_chunks(batches, column):
            yield pa.RecordBatch.from_pydict(per_chunk(part, data, offsets))

    return df.mapInArrow(run, schema)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of each text, and each text's first word (``n + 1`` entries).

    Words are runs of anything but blanks and the control characters 9 to 13;
    they never cross from one text into the next.
    """
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    before = np.ones(len(data) + 1, bool)
    before[1:] = blank
    before[filled] = True
    starts = np.flatnonzero(~blank & before[:-1])
    after = np.ones(len(data) + 1, bool)
    after[:-1] = blank
    after[filled] = True
    ends = np.flatnonzero(~blank & after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``values[start:start + length]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


def binary_column(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Slices of one array as an Arrow binary column."""
    offsets = np.ascontiguousarray(byte_offsets, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data).tobytes())])
