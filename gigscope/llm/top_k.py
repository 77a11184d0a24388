"""Exact top-k inner products in three phases with one uniform threshold.

A score is the sum of partial scores over ``PARTS`` groups of dimensions.

1. Every task lists its best partial scores per group and totals the vectors
   listed.  The highest k-th total of any task is a safe cutoff for the query.
2. A total that reaches the cutoff has a partial score of at least the cutoff
   divided by ``PARTS``; tasks collect the vectors with such an entry.
3. Their remaining partial scores are added, which gives exact totals.

Queries are taken in blocks of fixed size, so what is broadcast does not grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
PARTS = 4
QUERY_BLOCK = 4096
CELLS = 1 << 21  # scores held at once
NO_SCORE = -(1 << 62)


def integer_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of floor(1024 x) components, without vectors that are null, empty or not finite."""
    value = F.col(column)
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(value.isNotNull() & (F.size(value) > 0) & F.col(id_column).isNotNull()).where(~broken).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(value, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"))


def _matrices(batch: pa.RecordBatch, step: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, by vector length and in blocks of ``step`` rows."""
    ids, vectors = batch.column("id").to_numpy(), batch.column("vector")
    lengths = np.diff(vectors.offsets.to_numpy())
    starts = np.cumsum(lengths) - lengths
    values = vectors.flatten().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for at in range(0, len(rows), step):
            own = rows[at:at + step]
            yield ids[own], values[starts[own][:, None] + np.arange(length)]


def _product(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles are exact while sums stay below 2**53."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if bound < 2.0 ** 53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest-scoring vectors of every query, ties to the smaller id.

    Both tables come from ``integer_vectors``.  Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``.  Rows with a query's own id are no candidates, and
    neither are vectors of another length.  Of queries with one id, the lowest
    vector is searched.  Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    found, last = [], None
    while True:
        rest = queries if last is None else queries.where(F.col("id") > last)
        block = rest.orderBy("id").limit(query_block).toArrow().sort_by("id")
        if not len(block):
            break
        last = block.column("id")[-1].as_py()
        found.append(_search(spark, vectors, block, k))
        if len(block) < query_block:
            break
    schema = "query_id long, vec_id long, score long"
    scores = reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search(spark, vectors: DataFrame, block: pa.Table, k: int) -> DataFrame:
    by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in block.combine_chunks().to_batches():
        for ids, rows in _matrices(batch, len(block)):
            by_length[rows.shape[1]] = ids, rows
    wanted = spark.sparkContext.broadcast(by_length)
    step = max(1, CELLS // len(block))

    def parts(batches):
        for batch in batches:
            for ids, rows in _matrices(batch, step):
                if rows.shape[1] in wanted.value:
                    query_ids, asked = wanted.value[rows.shape[1]]
                    groups = np.array_split(np.arange(rows.shape[1]), PARTS)
                    yield query_ids, ids, np.stack([_product(asked[:, g], rows[:, g]) for g in groups])

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for query_ids, ids, partial in parts(batches):
            own = query_ids[:, None] == ids[None, :]
            totals = partial.sum(0)
            n = min(k, len(ids))
            listed = np.zeros(totals.shape, bool)
            for scores in partial:
                np.put_along_axis(listed, np.argpartition(-scores, n - 1, axis=1)[:, :n], True, axis=1)
            totals = np.where(listed & ~own, totals, NO_SCORE)
            key = len(query_ids), int(query_ids[0])
            held = best.get(key, (query_ids, np.full((len(query_ids), k), NO_SCORE)))[1]
            best[key] = query_ids, -np.partition(-np.concatenate([held, totals], axis=1), k - 1, axis=1)[:, :k]
        for query_ids, held in best.values():
            yield pa.RecordBatch.from_pydict({"query_id": query_ids, "cutoff": held.min(1)})

    cutoffs = vectors.mapInArrow(lists, "query_id long, cutoff long").groupBy("query_id").agg(F.max("cutoff")).collect()
    cutoff = spark.sparkContext.broadcast(dict(map(tuple, cutoffs)))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_ids, ids, partial in parts(batches):
            least = np.array([cutoff.value.get(q, NO_SCORE) for q in query_ids.tolist()])[:, None]
            q, v = np.nonzero((partial >= least // PARTS).any(0) & (query_ids[:, None] != ids[None, :]))
            score = partial[:, q, v].sum(0)
            enough = score >= least[q, 0]
            yield pa.RecordBatch.from_pydict({
                "query_id": query_ids[q[enough]], "vec_id": ids[v[enough]], "score": score[enough]})

    return vectors.mapInArrow(entries, "query_id long, vec_id long, score long")
