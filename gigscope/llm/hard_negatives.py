"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact integer inner products, computed in a residue number system.
Both matrices are reduced modulo several small primes, multiplied in single
precision, where such small numbers stay exact, and the signed scores are put
together again by Chinese remaindering.

Anchors are taken in blocks of fixed size, so what is broadcast does not grow.
Each block reads the vectors twice: once for the positives, multiplying only rows
of equal labels, and once for the negatives in the score window of each positive.
Its result is written before the next block starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigscope.session import new_run_dir

SCALE = 256
ANCHOR_BLOCK = 8192
TILE = 1024  # anchors and rows multiplied at once
PRIMES = [251, 241, 239, 233, 229, 227, 223, 211, 199]
# So many products of two signed residues add up to less than 2**24, exactly in float32.
EXACT_TERMS = 1024
SCHEMA = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long, "
          "positive_rank int")


def labelled_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id``, ``label`` and ``vector`` of floor(scale * x) components.

    ``table`` has ``vec_id``, ``label`` (a whole number) and ``embedding``.  Rows
    with a null id, label or vector, an empty vector, or a component that is null
    or not finite are left out; other columns are dropped.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = table.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(~broken)
    return whole.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def _signed(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from -(prime // 2) to prime // 2."""
    return (values + prime // 2) % prime - prime // 2


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices; they must stay below 2**60 in size."""
    bound = 2 * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    scores, modulus = np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES:
        if modulus > bound:
            break
        a, b = _signed(left, prime).astype(np.float32), _signed(right, prime).astype(np.float32)
        product = -scores
        for at in range(0, left.shape[1], EXACT_TERMS):
            product += (a[:, at:at + EXACT_TERMS] @ b[:, at:at + EXACT_TERMS].T).astype(np.int64)
        # The next digit of the score in the mixed radix of the primes so far.
        scores += _signed(product % prime * pow(modulus, -1, prime), prime) * modulus
        modulus *= prime
    return scores


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of a batch, by vector length."""
    ids, labels, vectors = batch.column("id").to_numpy(), batch.column("label").to_numpy(), batch.column("vector")
    lengths = np.diff(vectors.offsets.to_numpy())
    starts, values = np.cumsum(lengths) - lengths, vectors.flatten().to_numpy()
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        yield ids[own], labels[own], values[starts[own][:, None] + np.arange(length)]


class BestLists:
    """The ``k`` highest scores of every group, ties to the smaller id."""

    def __init__(self, groups: int, k: int):
        self.k, self.least = k, np.full(groups, np.iinfo(np.int64).min)
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
        kept = order[place < self.k]
        self.group, self.score, self.id = group[kept], score[kept], ids[kept]
        self.least[group[order[place == self.k - 1]]] = score[order[place == self.k - 1]]


def _anchor_blocks(anchors: DataFrame, size: int) -> Iterator[pa.Table]:
    """Anchors in blocks of rising ids; of anchors with one id, the lowest label and vector count."""
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    last = None
    while True:
        rest = anchors if last is None else anchors.where(F.col("id") > last)
        block = rest.orderBy("id").limit(size).toArrow()
        if len(block):
            yield block.sort_by("id")
            last = int(np.max(block.column("id").to_numpy()))
        if len(block) < size:
            return


def _positives(vectors: DataFrame, block: dict, k: int) -> DataFrame:
    """Each task's ``k`` best rows of the same label for every anchor."""
    wanted = vectors.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {length: BestLists(len(anchors[0]), k) for length, anchors in wanted.value.items()}
        for batch in batches:
            for ids, labels, rows in _matrices(batch):
                anchor_ids, anchor_labels, anchors = wanted.value.get(rows.shape[1], (ids[:0], labels[:0], rows[:0]))
                for label in np.intersect1d(anchor_labels, labels):
                    own, found = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
                    for a in np.split(own, range(TILE, len(own), TILE)):
                        for r in np.split(found, range(TILE, len(found), TILE)):
                            scores, held = exact_products(anchors[a], rows[r]), best[rows.shape[1]]
                            q, v = np.nonzero((scores >= held.least[a, None]) & (anchor_ids[a, None] != ids[r]))
                            held.add(a[q], scores[q, v], ids[r[v]])
        for length, held in best.items():
            yield pa.RecordBatch.from_pydict({
                "anchor_id": wanted.value[length][0][held.group], "positive_id": held.id, "positive_score": held.score})

    return vectors.mapInArrow(search, "anchor_id long, positive_id long, positive_score long")


def _negatives(vectors: DataFrame, block: dict, windows: dict, k: int) -> DataFrame:
    """Each task's ``k`` best rows of other labels in the score window of every positive.

    ``windows`` holds per vector length the positives of the block's anchors: the
    anchor's place, the positive's id, rank and score, and the lowest and highest score allowed.
    """
    wanted = vectors.sparkSession.sparkContext.broadcast((block, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, windows = wanted.value
        best = {length: BestLists(len(w), k) for length, w in windows.items()}
        for batch in batches:
            for ids, labels, rows in _matrices(batch):
                if rows.shape[1] not in windows:
                    continue
                (_, anchor_labels, anchors), held = block[rows.shape[1]], best[rows.shape[1]]
                place, low, high = windows[rows.shape[1]][:, [0, 4, 5]].T
                for a in range(0, len(anchors), TILE):
                    pairs = np.arange(*np.searchsorted(place, [a, a + TILE]))
                    if not len(pairs):
                        continue
                    for r in range(0, len(rows), TILE):
                        scores = exact_products(anchors[a:a + TILE], rows[r:r + TILE])
                        other = anchor_labels[a:a + TILE, None] != labels[r:r + TILE]
                        # One positive of every anchor at a time, so that no more cells than scores are held.
                        ranks = pairs - np.searchsorted(place, place[pairs])
                        for rank in np.unique(ranks):
                            own = pairs[ranks == rank]
                            at, least = place[own] - a, np.maximum(low[own], held.least[own])
                            fits = (scores[at] >= least[:, None]) & (scores[at] <= high[own, None]) & other[at]
                            q, v = np.nonzero(fits)
                            held.add(own[q], scores[at[q], v], ids[r + v])
        for length, held in best.items():
            found = windows[length][held.group]
            yield pa.RecordBatch.from_pydict({
                "anchor_id": block[length][0][found[:, 0]], "positive_id": found[:, 1], "negative_id": held.id,
                "positive_score": found[:, 3], "negative_score": held.score, "positive_rank": found[:, 2].astype(np.int32)})

    return vectors.mapInArrow(search, "anchor_id long, positive_id long, negative_id long, positive_score long, "
                                      "negative_score long, positive_rank int")


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        lowest_percent: int = 80, highest_percent: int = 100,
                        anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` just below the positive.

    Both tables come from ``labelled_vectors``.  An anchor's positives are the rows
    of its label that score highest with it; its negatives are rows of other labels
    that score from ``lowest_percent`` to ``highest_percent`` of the positive's
    score.  Ties go to the smaller id.  Rows with the anchor's id and vectors of
    another length are no candidates.  Repeated rows each take a place;
    ``positive_rank`` tells a positive's repeats apart.  Without candidates there
    are no rows.  Scores must stay below 2**60.
    """
    spark, path = vectors.sparkSession, new_run_dir(vectors.sparkSession, "hard-negatives")
    blocks = 0
    for table in _anchor_blocks(anchors, anchor_block):
        block = {rows.shape[1]: (ids, labels, rows)
                 for batch in table.combine_chunks().to_batches() for ids, labels, rows in _matrices(batch)}
        order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
        best = _positives(vectors, block, positives).withColumn("rank", F.row_number().over(order)) \
            .where(F.col("rank") <= positives).orderBy("anchor_id", "rank").collect()
        windows = {}
        for length, (ids, _, _) in block.items():
            place = {anchor: at for at, anchor in enumerate(ids.tolist())}
            rows = [(place[p.anchor_id], p.positive_id, p["rank"], p.positive_score, -(-p.positive_score * lowest_percent // 100),
                     p.positive_score * highest_percent // 100) for p in best if p.anchor_id in place]
            if rows:
                windows[length] = np.array(rows, np.int64)
        if not windows:
            continue
        order = Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("negative_score"), "negative_id")
        found = _negatives(vectors, block, windows, negatives).withColumn("rank", F.row_number().over(order))
        found.where(F.col("rank") <= negatives).write.parquet(f"{path}/block={blocks}")
        blocks += 1
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return (spark.read.schema(SCHEMA).parquet(path) if blocks else spark.createDataFrame([], SCHEMA)).select(*names)
