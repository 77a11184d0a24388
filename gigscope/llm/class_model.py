"""Class-based bigram language model: words fall into classes, classes follow each other.

1. Words get numbers by frequency.  The first ``WORDS`` are clustered by exchange,
   which gives the classes their first meaning.
2. In each of ``ROUNDS`` passes Spark counts the classes next to every word of the
   training texts, and every word takes the class that makes them likeliest.
   Counts travel as packed arrays, in shards of words.
3. A text's probability is the product of class transitions and of words within
   their class.  Each class also leaves room for one unseen word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigscope.llm.arrays import LOWER_BYTE_VALUES, RollingHash, binary_column, mix, text_chunks, word_spans
from gigscope.session import new_run_dir

WORDS = 1024
CLASSES = 48
ROUNDS = 4
ROW_BLOCK = 64
#: So many of the most frequent words have their counts and classes sent to every task; the others are joined.
TABLE_WORDS = 1 << 19
END = np.uint64(0x5EED)
SHARDS = 512
SHARD_TOKENS = 1 << 22
#: A key is a word's name times 128 plus a code: a class after the word, 64 plus a class before it, or ``OWN``.
OWN = 127
BITS = np.uint64(7)
PACKED = "shard long, keys binary, times binary"


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by an end token, and the ``n + 1`` offsets."""
    starts, ends, first = word_spans(data, offsets)
    words = RollingHash(LOWER_BYTE_VALUES[data]).of(starts, ends)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts, added up within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, data, offsets in text_chunks(batches):
            words, times = np.unique(tokens_of(data, offsets)[0], return_counts=True)
            held.append((words, times))
            size += len(words)
            if size > 4_000_000:
                yield _summed(held)
                held, size = [], 0
        if held:
            yield _summed(held)

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    words, inverse = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
    times = np.bincount(inverse, np.concatenate([t for _, t in held]), len(words))
    return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": times.astype(np.int64)})


def _numbers(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Places of words in a sorted table; words that it lacks get its length."""
    at = np.searchsorted(table, words)
    return np.where(np.append(table, END)[at] == words, at, len(table))


def _names(numbers: np.ndarray, size: int, words: np.ndarray) -> np.ndarray:
    """Numbers below ``size`` name their words; ``words``, the hashes of the others, give larger names of 57 bits."""
    names = numbers.astype(np.uint64)
    names[numbers == size] = words >> np.uint64(8) | np.uint64(1 << 56)
    return names


def encode_texts(texts: DataFrame, numbered: Broadcast) -> DataFrame:
    """Word numbers of each chunk of texts (``numbers``) and the names of words without one (``others``).

    ``numbered`` has the sorted hashes of the numbered words and their numbers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, number = numbered.value
        for _, data, offsets in text_chunks(batches):
            tokens = tokens_of(data, offsets)[0]
            numbers = number[_numbers(tokens, table)]
            others = numbers == len(table)
            names = _names(numbers[others], len(table), tokens[others])
            yield pa.RecordBatch.from_pydict({"numbers": [numbers.astype(np.int32).tobytes()], "others": [names.tobytes()]})

    return texts.mapInArrow(encode, "numbers binary, others binary")


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers and names of encoded chunks, each with the end token (number 0) in front."""
    for batch in batches:
        for numbers, others in zip(batch.column("numbers"), batch.column("others")):
            numbers = np.append(np.int32(0), np.frombuffer(numbers.as_buffer(), np.int32))
            names = numbers.astype(np.uint64)
            names[numbers == size] = np.frombuffer(others.as_buffer(), np.uint64)
            yield numbers, names


def count_pairs(encoded: DataFrame, words: int) -> np.ndarray:
    """How often each of the first ``words`` words, or any other, follows each; texts start after an end token."""
    size = words + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for numbers in batch.column("numbers"):
                own = np.minimum(np.append(np.int32(0), np.frombuffer(numbers.as_buffer(), np.int32)), words).astype(np.int64)
                pairs += np.bincount(own[:-1] * size + own[1:], minlength=size * size)
        rows = pairs.reshape(size, size)
        blocks = range(0, size, ROW_BLOCK)
        yield pa.RecordBatch.from_pydict({"block": list(blocks), "pairs": [rows[b:b + ROW_BLOCK].tobytes() for b in blocks]})

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for packed in batch.column("pairs"):
                total = total + np.frombuffer(packed.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"block": [key[0].as_py()], "pairs": [total.tobytes()]})

    summed = encoded.select("numbers").mapInArrow(count, "block long, pairs binary").groupBy("block").applyInArrow(add, "block long, pairs binary")
    rows = sorted(map(tuple, summed.collect()))
    return np.frombuffer(b"".join(bytes(p) for _, p in rows), np.int64).reshape(-1, size) if rows else np.zeros((size, size), np.int64)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """A class for every word of a pair table; the last row stands for all other words and keeps its own class.

    Words start by frequency rank and move one at a time to the class with the
    highest likelihood of class pairs.
    """
    words = len(pairs) - 1
    classes = max(1, min(classes, words))
    own = np.append(np.argsort(np.argsort(-pairs.sum(0)[:words], kind="stable")) % classes, classes)
    one_hot = np.eye(classes + 1)[own]
    joint = one_hot.T @ pairs @ one_hot

    def info(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for word in range(words):
            right, left, self_pair = pairs[word] @ one_hot, pairs[:, word] @ one_hot, float(pairs[word, word])
            old = own[word]
            right[old] -= self_pair
            left[old] -= self_pair
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= self_pair
            # Rows and columns of the class that takes the word change, and so do its totals.
            base = info(joint)
            rows = info(joint + right).sum(1) - base.sum(1)
            columns = info(joint + left[:, None]).sum(0) - base.sum(0)
            inner = np.diag(joint)
            both = info(inner + right + left + self_pair)
            twice = info(inner + right) + info(inner + left) - info(inner)
            totals = sum(info(t + x.sum() + self_pair) - info(t) for t, x in ((joint.sum(1), right), (joint.sum(0), left)))
            gain = (rows + columns + both - twice - totals)[:classes]
            new = int(np.argmax(gain)) if gain.max() > gain[min(old, classes - 1)] + 1e-6 else old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += self_pair
            one_hot[word] = 0
            one_hot[word, new] = 1
            moved += new != old
            own[word] = new
        if not moved:
            break
    return own


def _packed(held: list[tuple[np.ndarray, np.ndarray]], shards: int) -> pa.RecordBatch:
    """Keys with their times as one row a shard; a word's keys share a shard."""
    keys, times = (np.concatenate(x) for x in zip(*held))
    shard = (mix(keys >> BITS) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard.astype(np.uint16) if shards <= 1 << 16 else shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    used = np.flatnonzero(np.diff(edges))
    edges = np.append(edges[used], len(keys))
    return pa.RecordBatch.from_pydict({"shard": used, "keys": binary_column(keys[order], 8 * edges),
                                       "times": binary_column(times[order], times.itemsize * edges)})


def _counted(keys: Iterator[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Count equal keys within a task, in bounded memory."""
    held, size = [], 0
    for some in keys:
        held.append(some)
        size += len(some)
        if size > 12_000_000:
            yield _packed([np.unique(np.concatenate(held), return_counts=True)], shards)
            held, size = [], 0
    if size:
        yield _packed([np.unique(np.concatenate(held), return_counts=True)], shards)


def _joined(batches: Iterator[pa.RecordBatch], *columns: str) -> list[np.ndarray]:
    batches = list(batches)
    return [np.frombuffer(b"".join(x.as_buffer() for b in batches for x in b.column(c)), np.uint64) for c in columns]


def links_to_others(encoded: DataFrame, size: int, shards: int) -> DataFrame:
    """For words without a number, one row a shard: their names (``keys``) and the keys of the words next to them (``times``)."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, names in _chunks(batches, size):
            after, before = numbers[1:] == size, numbers[:-1] == size
            others = np.concatenate([names[1:][after], names[:-1][before]])
            if len(others):
                yield _packed([(others << BITS, np.concatenate(
                    [names[:-1][after] << BITS, names[1:][before] << BITS | np.uint64(64)]))], shards)

    def gather(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others, beside = _joined(batches, "keys", "times")
        order = np.argsort(others)
        yield pa.RecordBatch.from_pydict({"shard": [key[0].as_py()], "others": [others[order].tobytes()], "beside": [beside[order].tobytes()]})

    return encoded.mapInArrow(links, PACKED).groupBy("shard").applyInArrow(gather, "shard long, others binary, beside binary")


def count_neighbours(encoded: DataFrame, links: DataFrame, chosen: DataFrame | None, class_of: np.ndarray, rest: int, shards: int) -> DataFrame:
    """How often each class stands before and after each word.

    ``class_of`` has the classes of numbered words, ``chosen`` those of all words;
    without it the words that have no number are of class ``rest``.
    """
    size = len(class_of)
    known = encoded.sparkSession.sparkContext.broadcast(np.append(class_of, 0).astype(np.uint64))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keys() -> Iterator[np.ndarray]:
            for numbers, names in _chunks(batches, size):
                classes, has = known.value[numbers], numbers < size
                yield (names[:-1] << BITS | classes[1:])[has[1:]]
                yield (names[1:] << BITS | np.uint64(64) | classes[:-1])[has[:-1]]
        return _counted(keys(), shards)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keys() -> Iterator[np.ndarray]:
            for batch in batches:
                for row in range(len(batch)):
                    names, beside = (np.frombuffer(batch.column(c)[row].as_buffer(), np.uint64) for c in ("others", "beside"))
                    classes = np.uint64(rest)
                    if "keys" in batch.schema.names:
                        table, own = (np.frombuffer(batch.column(c)[row].as_buffer(), np.uint64) for c in ("keys", "times"))
                        classes = own[np.searchsorted(table, names | np.uint64(OWN))] - np.uint64(1)
                    yield beside | classes
        return _counted(keys(), shards)

    links = links if chosen is None else links.join(chosen.select("shard", "keys", "times"), "shard")
    return encoded.mapInArrow(numbered, PACKED).unionByName(links.mapInArrow(others, PACKED))


def choose_classes(neighbours: DataFrame, weights: np.ndarray) -> DataFrame:
    """The likeliest class of every word, by the logarithms ``weights`` of each neighbour under each class.

    A word whose class comes with its counts keeps it.  Each shard returns its words
    (``keys``), their classes plus one (``times``), their frequencies (``n``), and the
    neighbours and words of each class (``beside``).
    """
    classes = weights.shape[1]

    def choose(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times = _joined(batches, "keys", "times")
        words, at = np.unique(keys >> BITS, return_inverse=True)
        counts = np.bincount(at * 128 + (keys & np.uint64(127)).astype(np.int64), times, 128 * len(words)).reshape(-1, 128)
        given = counts[:, OWN].astype(np.int64)
        counts[:, OWN] = 0
        own = np.where(given > 0, given - 1, np.argmax(counts @ weights, 1))
        n = counts[:, 64:].sum(1).astype(np.int64)
        counts[:, OWN] = 1
        yield pa.RecordBatch.from_pydict({
            "shard": [key[0].as_py()], "keys": [(words << BITS | np.uint64(OWN)).tobytes()],
            "times": [(own + 1).astype(np.uint64).tobytes()], "n": [n.tobytes()],
            "beside": [(np.eye(classes)[own].T @ counts).tobytes()]})

    return neighbours.groupBy("shard").applyInArrow(choose, PACKED + ", n binary, beside binary")


def _gathered(chosen: DataFrame, class_of: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes of numbered words, and the neighbours and words of each class over all shards."""
    size = np.uint64(len(class_of))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * 128)
        for batch in batches:
            keys, own = _joined([batch], "keys", "times")
            numbered = keys >> BITS < size
            for beside in batch.column("beside"):
                total += np.frombuffer(beside.as_buffer())
            yield pa.RecordBatch.from_pydict({"keys": [(keys[numbered] >> BITS).tobytes()], "own": [own[numbered].tobytes()], "beside": [b""]})
        yield pa.RecordBatch.from_pydict({"keys": [b""], "own": [b""], "beside": [total.tobytes()]})

    class_of, total = class_of.copy(), np.zeros(classes * 128)
    for numbers, own, beside in chosen.select("keys", "times", "beside").mapInArrow(add, "keys binary, own binary, beside binary").collect():
        class_of[np.frombuffer(numbers, np.int64)] = np.frombuffer(own, np.int64) - 1
        total = total + np.frombuffer(beside) if beside else total
    return class_of, total.reshape(classes, 128)


def _weights(beside: np.ndarray) -> np.ndarray:
    """Smoothed logarithms of the classes after and before a word, given its class."""
    sides = []
    for side in (beside[:, :64], beside[:, 64:]):
        share = (side.sum(0) + 1) / (side.sum() + 64)
        sides.append(np.log((side + 5 * share) / (side.sum(1, keepdims=True) + 5)))
    return np.concatenate(sides, 1).T


def learn_classes(encoded: DataFrame, size: int, total: int, path: str) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Give every word of the encoded texts a class.

    Returns all words by shard, the classes of the ``size`` numbered words, and the
    neighbours and words of each class.
    """
    spark, shards = encoded.sparkSession, SHARDS + total // SHARD_TOKENS
    pairs = count_pairs(encoded, min(WORDS, size))
    own = exchange_classes(pairs)
    rest = int(own[-1])
    one_hot = np.eye(64)[own]
    joint = one_hot.T @ pairs @ one_hot
    beside = np.concatenate([joint, joint.T], 1)[:rest]
    class_of = np.append(own[:-1], np.full(size - len(own) + 1, rest))
    links_to_others(encoded, size, shards).write.parquet(path + "/links")
    links, chosen = spark.read.parquet(path + "/links"), None
    for step in range(ROUNDS + 1):
        neighbours = count_neighbours(encoded, links, chosen, class_of, rest, shards)
        if step == ROUNDS:  # all classes stand: count what follows what
            neighbours = neighbours.unionByName(chosen.select("shard", "keys", "times"))
        choose_classes(neighbours, _weights(beside)).write.parquet(f"{path}/classes-{step}")
        chosen = spark.read.parquet(f"{path}/classes-{step}")
        class_of, beside = _gathered(chosen, class_of, rest)
        if step < ROUNDS:
            beside[:, [rest, 64 + rest, OWN]] = 0
    return chosen, class_of, beside


def _other_words(chosen: DataFrame, size: int) -> DataFrame:
    """``word`` (name), ``class`` and ``n`` of all words without a number."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, own, n = _joined([batch], "keys", "times", "n")
            others = keys >> BITS >= np.uint64(size)
            yield pa.RecordBatch.from_pydict({
                "word": (keys[others] >> BITS).view(np.int64), "class": own[others].astype(np.int32) - 1, "n": n[others].view(np.int64)})

    return chosen.select("keys", "times", "n").mapInArrow(unpack, "word long, class int, n long")


def score_texts(docs: DataFrame, held_out: str) -> DataFrame:
    """Learn from the texts whose ``held_out`` column is false and score all.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (the class model), both
    log10 of the text's probability.  Null texts count as empty and hold one end
    token; rows repeat as given and other columns are dropped.
    """
    spark: SparkSession = docs.sparkSession
    path = new_run_dir(spark, "class-model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(held_out).alias("held_out"))
    training = docs.where(~F.col("held_out")).select("text")
    count_words(training).write.parquet(path + "/words")
    words = spark.read.parquet(path + "/words")
    total, distinct = (int(x or 0) for x in words.agg(F.sum("n"), F.count("*")).first())
    # The end token comes first, so it always has number 0.
    top = words.orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(TABLE_WORDS).toArrow()
    names, times = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    if not len(names):
        names, times = np.array([END]), np.zeros(1, np.int64)
    order, size = np.argsort(names), len(names)
    table = spark.sparkContext.broadcast((names[order], np.append(order, size)))
    encode_texts(training, table).write.parquet(path + "/encoded")
    chosen, class_of, beside = learn_classes(spark.read.parquet(path + "/encoded"), size, total, path)

    classes = len(beside)
    joint = beside[:, :classes]
    tokens = joint.sum(0)
    share = (tokens + 1) / (tokens.sum() + classes)
    room = tokens + beside[:, OWN] + 1  # one unseen word included
    follows = np.vstack([(joint + 5 * share) / (joint.sum(1, keepdims=True) + 5), share])
    # Unseen words are one more class, which any class can hold.
    steps = np.log10(np.column_stack([follows, follows @ (1 / room)]))
    rooms = np.append(np.log10(room), 0.0)
    model = spark.sparkContext.broadcast((np.append(class_of, -1), np.append(np.log10(times + 1.0), 0.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (hashes, number), (classes_of, logs) = table.value, model.value
        row = TaskContext.get().partitionId() << 40
        for part, data, offsets in text_chunks(batches):
            tokens, first = tokens_of(data, offsets)
            numbers = number[_numbers(tokens, hashes)]
            own = classes_of[numbers]
            previous, following = np.append(classes_of[0], own[:-1]), np.append(own[1:], classes_of[0])
            missing, begin = own < 0, first[:-1]
            known = np.where(missing, 0.0, logs[numbers] - rooms[own]) + np.where(missing | (previous < 0), 0.0, steps[previous, own])
            at = pa.array(np.append(0, np.cumsum(missing))[first], pa.int32())
            others = _names(numbers[missing], size, tokens[missing]).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "row": row + np.arange(len(part)), "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                "n_tokens": np.diff(first), "logs": np.add.reduceat(logs[numbers], begin), "model": np.add.reduceat(known, begin),
                "missing": pa.ListArray.from_arrays(at, pa.array(others)),
                "before": pa.ListArray.from_arrays(at, pa.array(previous[missing].astype(np.int8))),
                "after": pa.ListArray.from_arrays(at, pa.array(following[missing].astype(np.int8)))})
            row += len(part)

    docs.mapInArrow(score, "row long, doc_id long, held_out boolean, n_tokens long, logs double, model double, "
                           "missing array<long>, before array<byte>, after array<byte>").write.parquet(path + "/scored")
    scored = spark.read.parquet(path + "/scored")
    # Words beyond the table: their classes and counts come by a join.
    found = scored.select("row", F.explode(F.array_distinct("missing")).alias("word")).join(_other_words(chosen, size), "word") \
        .groupBy("row").agg(F.collect_list(F.struct("word", "class", "n")).alias("found"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(len(batch))
            lists = {c: batch.column(c) for c in ("missing", "before", "after", "found")}
            missing, before, after = (lists[c].flatten().to_numpy() for c in ("missing", "before", "after"))
            lengths = {c: lists[c].value_lengths().fill_null(0).to_numpy(zero_copy_only=False) for c in ("missing", "found")}
            text, entries = np.repeat(rows, lengths["missing"]), lists["found"].flatten()
            own, n = np.full(len(missing), len(room)), np.zeros(len(missing), np.int64)
            if len(entries):
                word, classes_found, n_found = (entries.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                names, numbers = np.unique(np.concatenate([word, missing]), return_inverse=True)
                keys = np.repeat(rows, lengths["found"]) * len(names) + numbers[:len(word)]
                order = np.argsort(keys)
                wanted = text * len(names) + numbers[len(word):]
                at = order[np.minimum(np.searchsorted(keys[order], wanted), len(keys) - 1)]
                hit = keys[at] == wanted
                own[hit], n[hit] = classes_found[at[hit]], n_found[at[hit]]
            previous = np.where(before < 0, np.append(0, own[:-1])[:len(own)], before)
            more = np.log10(n + 1.0)
            model = more - rooms[own] + steps[previous, own] + np.where(after < 0, 0.0, steps[own, after])
            sums = [np.bincount(text, x, len(batch)) for x in (n > 0, more, model)]
            n_tokens, unknown = batch.column("n_tokens").to_numpy(), lengths["missing"] - sums[0].astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": n_tokens,
                "n_known": n_tokens - unknown, "train_tokens": np.full(len(batch), total),
                "base_score": batch.column("logs").to_numpy() + sums[1] - n_tokens * np.log10(total + distinct + 1),
                "score": batch.column("model").to_numpy() + sums[2]})

    return scored.join(found, "row", "left").mapInArrow(
        finish, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
