"""Pack token pieces into fixed windows with little padding, by minimum bin slack.

Only the number of pieces of each length matters to the plan, so the plan is made
from a histogram with at most ``capacity`` entries.  Each step takes the longest
remaining length and finds, by subset sums over bitsets, which other remaining
lengths fill the window best.  The multiset found is used as often as its lengths
last.  Every piece then finds its place from its length and its number among the
pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigscope.llm.arrays import binary_column, text_chunks
from gigscope.session import new_run_dir

CAPACITY = 4096


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode every text, close it with ``end_id`` and cut it into pieces of ``capacity`` ids and a rest.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit).  Null texts count as empty; other columns
    are dropped.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from gigscope.llm.tokenizer import text_encoder

        encoder = text_encoder(tokenizer_path)
        for part, data, offsets in text_chunks(batches):
            ids, starts = encoder([t or "" for t in part.column("text").to_pylist()])
            ids = np.insert(ids, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
            sizes = np.diff(starts)
            pieces = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            first = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").cast(pa.int64()).take(pa.array(owner)), "start": first,
                "length": np.minimum(capacity, sizes[owner] - first), "doc_tokens": sizes[owner],
                "ids": binary_column(ids.astype("<u4"), np.append(starts[owner] + first, len(ids)) * 4)})

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_fill(counts: dict[int, int], longest: int, capacity: int) -> dict[int, int]:
    """How many pieces of each length share a window with one of length ``longest``."""
    room = capacity - longest
    reached, steps = 1, []
    fits = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not reached >> room & 1:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << (length * take) & fits
            left, take = left - take, take * 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    if room - total > capacity // 64:  # a window of a power of two needs no padding
        powers = (p for p in (1 << k for k in reversed(range(capacity.bit_length()))) if longest <= p < capacity)
        total = next((p - longest for p in powers if reached >> (p - longest) & 1), total)
    fill = {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            fill[length] = fill.get(length, 0) + take
            total -= length * take
    return fill


def plan_windows(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Rows of length, first number, pieces per window, first window and offset, by length and number.

    Piece ``i`` of a length belongs to the last row of that length whose first number is at most ``i``.
    """
    counts = {length: n for length, n in histogram.items() if n > 0}
    used = dict.fromkeys(counts, 0)
    rows, window = [], 0
    while counts:
        fill = best_fill(counts, max(counts), capacity)
        times = min(counts[length] // n for length, n in fill.items())
        offset = 0
        for length, n in fill.items():
            rows.append((length, used[length], n, window, offset))
            used[length] += n * times
            offset += n * length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        window += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Pieces with another length or none get nulls.  All other columns are kept, so
    a piece may carry its ids; columns named like the two new ones are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset", "_task", "_number")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column("length").fill_null(0).to_numpy(zero_copy_only=False)
            lengths = np.where((lengths > 0) & (lengths <= capacity), lengths, 0)
            order = np.argsort(lengths, kind="stable")
            found, first, times = np.unique(lengths[order], return_index=True, return_counts=True)
            numbers = np.empty(len(lengths), np.int64)
            numbers[order] = np.arange(len(lengths)) - np.repeat(first, times) + np.repeat(seen[found], times)
            seen[found] += times
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), task)), pa.array(numbers)],
                names=[*batch.schema.names, "_task", "_number"])

    columns = pieces.columns
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    path = new_run_dir(spark, "packing")
    # Pieces are written before they are numbered, so that no task needs a Python worker for each of both steps.
    pieces.write.parquet(f"{path}/pieces")
    spark.read.parquet(f"{path}/pieces").mapInArrow(number, f"{names}, _task long, _number long").write.parquet(f"{path}/numbered")
    stored = spark.read.parquet(f"{path}/numbered")

    by_task = stored.where(F.col("length").between(1, capacity)).groupBy("length", "_task").count()
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_windows(histogram, capacity))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("length", "_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        keys = (rows[:, 0] << 48) + rows[:, 1]
        for batch in batches:
            lengths = batch.column("length").fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = batch.column("_number").to_numpy() + batch.column("_first").fill_null(0).to_numpy()
            valid = (lengths > 0) & (lengths <= capacity)
            at = np.searchsorted(keys, (np.where(valid, lengths, 0) << 48) + numbers, "right") - 1
            row = rows[at] if len(rows) else np.zeros((len(at), 5), np.int64)
            copy, slot = np.divmod(numbers - row[:, 1], np.maximum(row[:, 2], 1))
            kept = [c for c, n in zip(batch.columns, batch.schema.names) if n in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(row[:, 3] + copy, mask=~valid), pa.array(row[:, 4] + slot * lengths, mask=~valid)],
                names=[*columns, "sequence_id", "offset"])

    located = stored.join(first, ["length", "_task"], "left").select(*columns, "_number", "_first")
    return located.mapInArrow(place, f"{names}, sequence_id long, offset long")
