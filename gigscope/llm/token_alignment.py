"""Align the tokens of two tokenizers over the same texts and count which token ids go together.

Both tokenizers cut the same bytes, so a text's tokens are two lists of end offsets.
Most stretches match one to one: at the current shift between the two indices, the
ends are compared over stretches of doubling length, which skips the whole run.
Where the ends differ, the tokens up to the next common end form a group of their
own, and the shift changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigscope.llm.arrays import binary_column, ragged, text_chunks
from gigscope.session import new_run_dir

CHUNK_BYTES = 1 << 20
PAIR = "array<struct<a: int, b: int, n: int>>"
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Spelling:
    """The bytes that each token id stands for."""

    def __init__(self, entries: list[bytes]):
        self.lengths = np.fromiter(map(len, entries), np.int64, len(entries))
        self._starts, self._data = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(entries), np.uint8)

    def of(self, ids: np.ndarray) -> np.ndarray:
        return ragged(self._data, self._starts[ids], self.lengths[ids])


@lru_cache(2)
def _byte_level(path: str):
    """Encoder of the byte-level model at ``path`` and its entries' bytes."""
    from tokenizers import Tokenizer

    from gigscope.llm.tokenizer import _byte_symbols, text_encoder

    byte_of = {ord(symbol): byte for byte, symbol in _byte_symbols().items()}
    entries = [b""] * (1 + max((vocabulary := Tokenizer.from_file(path).get_vocab(True)).values()))
    for symbols, at in vocabulary.items():
        entries[at] = bytes(byte_of[ord(c)] for c in symbols if ord(c) in byte_of)
    return text_encoder(path), Spelling(entries)


@lru_cache(2)
def _pieces(path: str):
    """The sentence-piece model at ``path`` and its pieces' bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    entries = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
               else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return model, Spelling(entries)


def irregular_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups that are not one token each: first and last index + 1 in ``a``, then in ``b``.

    ``a`` and ``b`` are rising end offsets with the same last value.
    """
    groups, i, j = [], 0, 0
    while i < len(a):
        width, growing = 1, True
        while width:
            if (run := a[i:i + width]) and run == b[j:j + width]:
                i, j = i + len(run), j + len(run)
                width = width * 2 if growing else width // 2
            else:
                width, growing = width // 2, False
        if i < len(a):
            p, q = i, j
            while a[p] != b[q]:
                if a[p] < b[q]:
                    p += 1
                else:
                    q += 1
            groups.append((i, p + 1, j, q + 1))
            i, j = p + 1, q + 1
    return groups


def _spells(spelling: Spelling, ids: np.ndarray, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text's tokens spell its bytes."""
    ends = np.append(0, np.cumsum(spelling.lengths[ids]))
    right = np.diff(ends[starts]) == np.diff(offsets)
    chosen = np.repeat(right, np.diff(starts))
    sizes = np.where(right, np.diff(offsets), 0)
    differ = np.flatnonzero(spelling.of(ids[chosen]) != ragged(data, offsets[:-1], sizes))
    right[np.searchsorted(np.cumsum(sizes), differ, "right")] = False
    return right


@lru_cache(1)
def _decimals(size: int) -> Spelling:
    """All ids in decimal, followed by each of the signs that may come next."""
    return Spelling([b"%d%s" % (i, sign) for sign in (b",", b"|", b";") for i in range(size)])


class Alignment:
    """Groups and links of one chunk of texts, given both sides' ids and end offsets over all its bytes."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray):
        self.a, self.b = a, b
        groups = np.array(irregular_groups(a_ends.tolist(), b_ends.tolist()), np.int64).reshape(-1, 4).T
        self.a_last, a_single = self._last(len(a), *groups[:2])
        self.b_last, b_single = self._last(len(b), *groups[2:])
        # Links of one-to-one tokens, then those inside the other groups: one for each stretch between ends.
        a_at, b_at = np.flatnonzero(~a_single), np.flatnonzero(~b_single)
        cuts = np.union1d(a_ends[a_at], b_ends[b_at])
        self.link_a = np.concatenate([np.flatnonzero(a_single), a_at[np.searchsorted(a_ends[a_at], cuts)]])
        self.link_b = np.concatenate([np.flatnonzero(b_single), b_at[np.searchsorted(b_ends[b_at], cuts)]])
        order = np.argsort(self.link_a + self.link_b, kind="stable")
        self.link_a, self.link_b = self.link_a[order], self.link_b[order]

    @staticmethod
    def _last(n: int, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens end a group, and which are in one-to-one groups."""
        inside = ragged(np.arange(n), first, end - first)
        last, single = np.ones(n, bool), np.ones(n, bool)
        last[inside], single[inside] = False, False
        last[end - 1] = True
        return last, single

    def text(self) -> tuple[np.ndarray, np.ndarray]:
        """``a1,a2|b1;a3|b2;`` as bytes, and the end of each side-``b`` token in it."""
        size = 1 + int(max(self.a.max(initial=0), self.b.max(initial=0)))
        table = _decimals(1 << size.bit_length())
        step = len(table.lengths) // 3
        a_group, b_group = np.cumsum(self.a_last) - self.a_last, np.cumsum(self.b_last) - self.b_last
        a_place = np.arange(len(self.a)) + np.searchsorted(b_group, a_group)
        b_place = np.arange(len(self.b)) + np.searchsorted(a_group, b_group, "right")
        entries = np.empty(len(self.a) + len(self.b), np.int64)
        entries[a_place] = self.a + step * self.a_last
        entries[b_place] = self.b + 2 * step * self.b_last
        return table.of(entries), np.cumsum(table.lengths[entries])[b_place]


def align_texts(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Groups and links of every text under a byte-level model (a) and a sentence-piece model (b).

    The text is encoded with a blank before it, which the second model adds itself;
    special tokens' strings count as plain text.  Returns ``doc_id``, the numbers of
    tokens ``n_a`` and ``n_b``, of groups and of links (pairs of tokens that share
    bytes), and ``groups``, the ids of each group as ``a1,a2|b1;a3|b2``.  Texts that
    are null, empty, or not spelled by their tokens have zeros and an empty string.

    For ``count_links``, texts share a ``chunk``; ``pairs`` lists its distinct id
    pairs with their numbers, on one of its rows, and ``links`` holds each link's
    place in that list.  Rows of the input stay apart, also those with one id or none.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode, a_spelling), (model, b_spelling) = _byte_level(byte_level_path), _pieces(pieces_path)
        chunk = TaskContext.get().partitionId() << 32
        for part, data, offsets in text_chunks(batches, limit=CHUNK_BYTES):
            texts = [t or "" for t in part.column("text").to_pylist()]
            filled = np.diff(offsets) > 0
            a, a_starts = encode([" " + t for t in texts])
            found = model.encode(texts, num_threads=1)
            b_starts = np.append(0, np.cumsum(np.fromiter(map(len, found), np.int64, len(found))))
            b = np.fromiter((i for ids in found for i in ids), np.int64, int(b_starts[-1]))
            data, offsets = np.insert(data, offsets[:-1], 32), offsets + np.arange(len(offsets))
            right = filled & _spells(a_spelling, a, a_starts, data, offsets) & _spells(b_spelling, b, b_starts, data, offsets)
            n_a, n_b = np.diff(a_starts) * right, np.diff(b_starts) * right
            a, b = a[np.repeat(right, np.diff(a_starts))].astype(np.int64), b[np.repeat(right, np.diff(b_starts))]
            both = Alignment(a, b, np.cumsum(a_spelling.lengths[a]), np.cumsum(b_spelling.lengths[b]))

            a_ends, b_ends = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))
            n_groups = np.diff(np.append(0, np.cumsum(both.b_last))[b_ends])
            link_ends = np.searchsorted(both.link_a, a_ends)
            text, token_ends = both.text()
            text_ends = np.append(0, token_ends)[b_ends]
            codes, places, times = np.unique(both.a[both.link_a] << 32 | both.b[both.link_b], return_inverse=True, return_counts=True)
            pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (codes >> 32, codes & 0xFFFFFFFF, times)], ["a", "b", "n"])
            first = np.minimum(np.arange(len(texts) + 1), 1) * len(codes)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").cast(pa.int64()), "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                "n_links": np.diff(link_ends), "groups": _without_last(text, text_ends), "chunk": np.full(len(texts), chunk),
                "pairs": pa.ListArray.from_arrays(first.astype(np.int32), pairs),
                "links": binary_column(places.astype("<u4").view(np.uint8), link_ends * 4)})
            chunk += 1

    schema = ", ".join(f"{n} long" for n in ["doc_id", *COUNTS])
    return docs.select("doc_id", "text").mapInArrow(align, f"{schema}, groups string, chunk long, pairs {PAIR}, links binary")


def _without_last(text: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Slices of ``text`` as strings, each without its last sign."""
    sizes = np.maximum(np.diff(ends) - 1, 0)
    return binary_column(ragged(text, ends[:-1], sizes), np.append(0, np.cumsum(sizes))).cast(pa.string())


def count_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the rows of ``align_texts``.

    A pair's count is the number of links between its two ids in all texts.
    ``count_sum`` adds the counts of a text's links; ``n_best`` counts the links whose
    pair has the highest count of its second id, ties included.

    Every chunk lists its distinct pairs once, so a common pair is one row per chunk.
    The counts return to the chunks, and each text looks up its links there.
    """
    spark, path = aligned.sparkSession, new_run_dir(aligned.sparkSession, "token-links")
    kept = [c for c in aligned.columns if c not in ("pairs", "links", "chunk")]
    aligned.write.parquet(f"{path}/aligned")
    aligned = spark.read.parquet(f"{path}/aligned")

    listed = aligned.where(F.size("pairs") > 0).select("chunk", F.posexplode("pairs").alias("place", "pair")).select("chunk", "place", "pair.*")
    listed.groupBy("a", "b").agg(F.sum("n").alias("count")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    # One row per id of the second vocabulary.
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    scored = counts.join(F.broadcast(highest), "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    returned = listed.join(scored, ["a", "b"]).select(F.col("chunk").alias("owner"), "place", "count", "best")

    def look_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        at = found.column("place").to_numpy()
        count, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        count[at], best[at] = found.column("count").to_numpy(), found.column("best").to_numpy()
        links = [np.frombuffer(x, "<u4") for x in texts.column("links").to_pylist()]
        columns = {name: texts.column(name) for name in kept}
        return pa.table({**columns, "n_best": pa.array([int(best[x].sum()) for x in links], pa.int64()),
                         "count_sum": pa.array([int(count[x].sum()) for x in links], pa.int64())})

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    return aligned.drop("pairs").groupBy("chunk").cogroup(returned.groupBy("owner")).applyInArrow(
        look_up, f"{fields}, n_best long, count_sum long")
