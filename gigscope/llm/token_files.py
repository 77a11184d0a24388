"""Token-id files in Simple-8b: every 64-bit word packs as many ids as its selector says.

A document's ids fall into blocks of ``BLOCK`` ids.  Each block starts a new
word, and its word offset is kept, so any block can be decoded alone and all
blocks together in a few array operations.  The upper four bits of a word select
a width; selector 0 is an escape saying that the next word is one raw 64-bit id.

The file rows are Parquet: ``doc_id``, ``shard`` (write task), ``shard_start``
(ids before the document in its shard), ``n_tokens``, ``words`` and
``block_starts``.  Shards follow ``doc_id`` order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigscope.llm.arrays import binary_column, text_chunks

BLOCK = 256
# Ids in a word and bits of each, by selector; selector 0 is the escape.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
FILE_SCHEMA = ("doc_id long, shard int, shard_start long, n_tokens long, words binary, block_starts array<int>")


def pack(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ragged rows of ids: all words, the blocks' word offsets and the rows' block offsets.

    All blocks advance together, one word each per step.
    """
    values = values.astype(np.uint64)
    lengths = np.diff(offsets)
    blocks = -(-lengths // BLOCK)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    within = np.arange(first_block[-1]) - np.repeat(first_block[:-1], blocks)
    at = np.repeat(offsets[:-1], blocks) + within * BLOCK
    end = np.minimum(at + BLOCK, np.repeat(offsets[1:], blocks))
    padded = np.append(values, np.uint64(0))
    selectors = _selectors(padded)
    words, owner, order = [], [], []
    active, turn = np.flatnonzero(at < end), 0
    while len(active):
        position = at[active]
        chosen = selectors[position]
        took = np.minimum(COUNTS[chosen], end[active] - position)
        word = chosen.astype(np.uint64) << np.uint64(60)
        width = WIDTHS[chosen].astype(np.uint64)
        for k in range(int(took.max(initial=0))):
            more = took > k
            word[more] |= padded[position[more] + k] << (width[more] * np.uint64(k))
        words.append(word)
        owner.append(active)
        order.append(np.full(len(active), 2 * turn))
        raw = chosen == 0
        if raw.any():
            words.append(padded[position[raw]])
            owner.append(active[raw])
            order.append(np.full(int(raw.sum()), 2 * turn + 1))
        at[active] += np.maximum(took, 1)
        active, turn = active[at[active] < end[active]], turn + 1
    if not words:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), first_block
    owner, order = np.concatenate(owner), np.concatenate(order)
    by_block = np.lexsort((order, owner))
    sizes = np.bincount(owner, minlength=first_block[-1])
    return np.concatenate(words)[by_block], np.concatenate([[0], np.cumsum(sizes)]), first_block


def _selectors(values: np.ndarray) -> np.ndarray:
    """For every position, the selector that packs the most ids from there on."""
    narrowest = np.zeros(len(values), np.uint8)  # the widths that are too small for the id
    for width in WIDTHS[1:]:
        narrowest += (values >> np.uint64(width)) != 0
    chosen = np.zeros(len(values), np.uint8)
    widest, size = narrowest, 1  # over the next ``size`` ids
    for selector in range(len(COUNTS) - 1, 0, -1):
        step = int(COUNTS[selector]) - size
        while step:
            move = min(step, size)
            ahead = np.zeros_like(widest)
            ahead[:-move] = widest[move:]
            widest, size, step = np.maximum(widest, ahead), size + move, step - move
        np.copyto(chosen, np.uint8(selector), where=widest < selector)
    return chosen


def unpack(words: np.ndarray, block_starts: np.ndarray, block_lengths: np.ndarray) -> np.ndarray:
    """The ids of all blocks in order; ``block_starts`` has the blocks' word offsets."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    # A raw word follows its escape; a run of zero-selector words alternates unless the raw word looks otherwise.
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selector == 0):
        if not raw[at] and at + 1 < len(words):
            raw[at + 1] = True
    counts = np.where(raw, 1, COUNTS[np.minimum(selector, len(COUNTS) - 1)])
    before = np.cumsum(counts) - counts
    sizes = np.diff(np.append(block_starts, len(words)))
    filled = sizes > 0
    block_before = np.repeat(before[block_starts[filled]], sizes[filled])
    out_starts = np.repeat((np.cumsum(block_lengths) - block_lengths)[filled], sizes[filled]) + before - block_before
    out_ends = np.repeat(np.cumsum(block_lengths)[filled], sizes[filled])
    ids = np.zeros(int(block_lengths.sum()), np.uint64)
    ids[out_starts[raw]] = words[raw]
    for chosen in range(1, len(COUNTS)):
        at = np.flatnonzero((selector == chosen) & ~raw)
        width = np.uint64(WIDTHS[chosen])
        mask = np.uint64((1 << int(WIDTHS[chosen])) - 1)
        for k in range(int(COUNTS[chosen]) if len(at) else 0):
            inside = at[out_starts[at] + k < out_ends[at]]
            ids[out_starts[inside] + k] = (words[inside] >> (width * np.uint64(k))) & mask
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, partitions: int) -> None:
    """Encode every text and write the ids, each document closed by ``end_id``, in ``doc_id`` order.

    Null texts count as empty, rows with the same ``doc_id`` stay separate and
    follow each other.  Other columns are not written.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from gigscope.llm.tokenizer import text_encoder

        encoder, written, shard = text_encoder(tokenizer_path), 0, TaskContext.get().partitionId()
        for part, data, offsets in text_chunks(batches):
            ids, starts = encoder([t or "" for t in part.column("text").to_pylist()])
            ids = np.insert(ids, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
            words, block_words, first_block = pack(ids, starts)
            at = block_words[first_block]
            relative = block_words[:-1] - np.repeat(at[:-1], np.diff(first_block))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "shard": pa.array(np.full(len(part), shard, np.int32)),
                "shard_start": written + starts[:-1], "n_tokens": np.diff(starts),
                "words": binary_column(words, at * 8),
                "block_starts": pa.ListArray.from_arrays(pa.array(first_block, pa.int32()),
                                                         pa.array(relative, pa.int32()))})
            written += int(starts[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all earlier documents), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "words"):
            starts = part.column("block_starts")
            blocks = np.diff(starts.offsets.to_numpy())
            counts = part.column("n_tokens").to_numpy()
            within = np.arange(int(blocks.sum())) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            lengths = np.minimum(BLOCK, np.repeat(counts, blocks) - within * BLOCK)
            at = starts.flatten().to_numpy() + np.repeat(offsets[:-1] // 8, blocks)
            ids = unpack(np.frombuffer(data.tobytes(), "<u8"), at, lengths).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_pydict({
                **{name: part.column(name) for name in ("doc_id", "shard", "shard_start", "n_tokens")},
                "ids": binary_column(ids, ends * 4)})

    decoded = stored.mapInArrow(decode, "doc_id long, shard int, shard_start long, n_tokens long, ids binary")
    return decoded.join(shards, "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")
