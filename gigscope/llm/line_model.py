"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad, judged by its own statistics, those of its neighbours
and the neighbours' states.  The model learns from labelled documents, whose
lines take the document's label.  A document's score is the mean probability
that its lines are good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigscope.llm.arrays import BYTE_VALUES, RollingHash, binary_column, text_chunks

#: At most so many labelled documents are learnt from, the first by a hash of their id.
LABELLED_ROWS = 10_000
#: Longer chains are cut for learning only.
CHAIN_LINES = 64
STEPS = 150
THRESHOLD = 0.3
BYTE_KINDS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"#*$%&|<>", b"!?", b".,;:'\"()-"]
N_FEATURES = 3 * (len(BYTE_KINDS) + 4) + 1


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, line lengths, and the texts' first lines (``n + 1`` entries).

    A text without line breaks is one line, an empty one too.
    """
    breaks = np.flatnonzero(data == 10)
    text_of = np.searchsorted(offsets, breaks, "right") - 1
    texts = np.arange(len(offsets) - 1)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    owner = np.concatenate([texts, text_of])
    by = np.lexsort((starts, owner))
    starts, owner = starts[by], owner[by]
    ends = np.append(starts[1:] - 1, len(data))
    first = np.searchsorted(owner, np.arange(len(offsets)))
    ends[first[1:] - 1] = offsets[1:]
    length = np.maximum(ends - starts, 0)
    scale = np.maximum(length, 1)
    columns = []
    for kind in BYTE_KINDS:
        flags = np.zeros(256, np.uint8)
        flags[list(kind)] = 1
        counts = np.concatenate([[0], np.cumsum(flags[data], dtype=np.int64)])
        columns.append((counts[ends] - counts[starts]) / scale)
    hashes = RollingHash(BYTE_VALUES[data]).of(starts, np.maximum(ends, starts)) ^ owner.astype(np.uint64)
    _, group, times = np.unique(hashes, return_inverse=True, return_counts=True)
    columns += [np.log1p(length) / 6, (length < 20) * 1.0, (times[group] > 1) & (length > 0), 1 / (1 + 40 * columns[3])]
    own = np.stack([np.asarray(c, np.float32) for c in columns], 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], 1), length, first


def chain_marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains side by side.

    ``scores`` are log odds of good lines, ``moves`` the 2 x 2 log weights of
    neighbouring states.  Returns each line's probability of being good, and of
    each pair of states with the line before (zeros for first lines).
    """
    lengths = np.diff(first)
    by = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][by], lengths[by]
    unary = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], 1)
    unary /= unary.sum(1, keepdims=True)
    weights = np.exp(moves)
    forward, backward = np.zeros_like(unary), np.ones_like(unary)
    longest = int(lengths.max(initial=0))
    active = [int(np.searchsorted(-lengths, -step, "left")) for step in range(longest + 1)]  # chains longer than step
    forward[begin] = unary[begin]
    for step in range(1, longest):
        at = begin[:active[step]] + step
        now = unary[at] * (forward[at - 1] @ weights)
        forward[at] = now / now.sum(1, keepdims=True)
    for step in range(longest - 1, 0, -1):
        at = begin[:active[step]] + step
        now = (unary[at] * backward[at]) @ weights.T
        backward[at - 1] = now / now.sum(1, keepdims=True)
    joint = forward * backward
    pairs = np.zeros((len(scores), 2, 2))
    inner = np.ones(len(scores), bool)
    inner[begin] = False
    at = np.flatnonzero(inner)
    pairs[at] = forward[at - 1][:, :, None] * weights * (unary[at] * backward[at])[:, None, :]
    pairs[at] /= pairs[at].sum((1, 2), keepdims=True)
    return joint[:, 1] / joint.sum(1), pairs


def fit(features: np.ndarray, first: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line weights and state moves by gradient steps on the likelihood of the line labels."""
    cuts = np.concatenate([np.arange(a, b, CHAIN_LINES) for a, b in zip(first[:-1], first[1:])] + [first[-1:]])
    theta, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
    inner = np.ones(len(good), bool)
    inner[cuts[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[at - 1].astype(int), good[at].astype(int)), weight[at])
    total, memory = weight.sum(), [np.zeros(len(theta) + 4), np.zeros(len(theta) + 4)]
    for step in range(1, STEPS + 1):
        marginal, pairs = chain_marginals(features @ theta, moves, cuts)
        slope = np.concatenate([features.T @ (weight * (good - marginal)) / total - 1e-4 * theta,
                                ((seen - (pairs * weight[:, None, None]).sum(0)) / total - 1e-2 * moves).ravel()])
        memory[0] = 0.9 * memory[0] + 0.1 * slope
        memory[1] = 0.99 * memory[1] + 0.01 * slope ** 2
        change = 0.2 * (memory[0] / (1 - 0.9 ** step)) / (np.sqrt(memory[1] / (1 - 0.99 ** step)) + 1e-8)
        theta, moves = theta + change[:-4], moves + change[-4:].reshape(2, 2)
    return theta, moves


def score_documents(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_ROWS) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``THRESHOLD`` on) to every row.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good); null qualities are left
    out, and without any label every score is one half.  Only ``text`` is judged.
    """
    docs = docs.drop("score", "predicted")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches):
            features, _, first = line_features(data, offsets)
            yield pa.RecordBatch.from_pydict({
                "quality": part.column("quality").cast(pa.int64()),
                "features": binary_column(features, first * features.shape[1] * 4)})

    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("quality", "text") \
        .mapInArrow(describe, "quality long, features binary").toArrow()
    theta, moves = np.zeros(N_FEATURES), np.zeros((2, 2))
    if len(sample):
        quality = sample.column("quality").to_numpy()
        rows = [np.frombuffer(x, np.float32).reshape(-1, N_FEATURES) for x in sample.column("features").to_pylist()]
        lines = np.array([len(r) for r in rows])
        share = np.bincount(quality, minlength=2)[quality] / len(quality)  # both labels weigh the same
        theta, moves = fit(np.concatenate(rows), np.append(0, np.cumsum(lines)), np.repeat(quality, lines) * 1.0,
                           np.repeat(1 / (share * lines), lines))
    model = docs.sparkSession.sparkContext.broadcast((theta, moves))
    columns = docs.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        theta, moves = model.value
        for part, data, offsets in text_chunks(batches):
            features, length, first = line_features(data, offsets)
            good, _ = chain_marginals(features @ theta, moves, first)
            weight = length + 1.0
            score = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(np.clip(score, 0, 1)), pa.array((score >= THRESHOLD).astype(np.int32))],
                names=[*columns, "score", "predicted"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(judge, f"{names}, score double, predicted int")
