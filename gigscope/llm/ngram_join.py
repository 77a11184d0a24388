"""Exact Jaccard join of documents on word shingles, with a token-group matrix.

Documents with equal shingle sets are one *class* from the start.  Of a set with
``n`` shingles, the *prefix* is the first ``n / 4 + 1`` in one fixed order (rare
ones first); two partners at 0.75 or above have a prefix shingle in common.

1. Grouping: every class joins the group of the class it shares most prefix
   shingles with, and of its own size.  Similar documents meet in one group, linked or not.
2. Token-group matrix: each shingle is stored with the groups whose union holds it.
   That bounds what a class can share with any member of a group.
3. Only groups whose bound allows the threshold are opened: there the class is
   compared with the members by their whole sets.  The texts of a large group are
   dealt over many tasks, and each task reports a spanning set of links only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigscope.llm.arrays import LOWER_BYTE_VALUES, RollingHash, mix, ragged, text_chunks, word_spans
from gigscope.llm.components import connected_components
from gigscope.session import new_run_dir

WORDS = 5
THRESHOLD = 75  # per cent
COMMON_SHINGLES = 1 << 19
BUCKET_SHINGLES = 1 << 19
PART_SHINGLES = 1 << 21
BITMAP_BITS = 1 << 23
MATRIX_CELLS = 1 << 22
TILE_ROWS = 1024
SIZE_BAND = 1.1  # the sets of a group differ in size by less than this factor
BLOCK_ROWS = 64
BLOCK_SHINGLES = 1 << 19


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and their ``n + 1`` offsets.

    Upper-case A-Z count as lower case.  A text with fewer than ``size`` words has
    its whole word sequence as one shingle; one without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = RollingHash(LOWER_BYTE_VALUES[data]).of(starts, ends)
    counts = np.diff(first)
    shingles = np.zeros(len(words), np.uint64)
    for k in range(size):
        ahead = np.zeros_like(words)
        ahead[:len(words) - k] = words[k:]
        shingles = mix(shingles + ahead * np.uint64(2 * k + 3))
    own = np.maximum(counts - size + 1, 0)
    sets, sizes = [], np.zeros(len(counts), np.int64)
    for k, n in enumerate(own.tolist()):
        if n:
            found = np.unique(shingles[first[k]:first[k] + n])
        elif counts[k]:
            short = np.uint64(counts[k])
            for word in words[first[k]:first[k + 1]]:
                short = mix(np.array([short ^ word]) * np.uint64(0x9E3779B97F4A7C15))[0]
            found = np.array([short])
        else:
            continue
        sets.append(found)
        sizes[k] = len(found)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.concatenate([[0], np.cumsum(sizes)])


def _class_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit name for every set: equal sets have equal names."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    return mix((sums[offsets[1:]] - sums[offsets[:-1]]) + np.diff(offsets).astype(np.uint64)).view(np.int64)


def link_documents(docs: DataFrame) -> DataFrame:
    """Components of documents that share three quarters of their shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to.  Null and empty texts have no shingles and no
    links.  Repeated rows each get a row; other columns are dropped.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = new_run_dir(spark, "ngram-join")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and class of each document, then the shingles that most documents of the task share."""
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for part, data, offsets in text_chunks(batches):
            shingles, at = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(at)), pa.array(_class_ids(shingles, at)),
                 pa.nulls(len(part), longs), pa.nulls(len(part), longs)], schema=described)
            found, times = np.unique(shingles, return_counts=True)
            held.append((found[times > 1], times[times > 1]))
        found, inverse = np.unique(np.concatenate([f for f, _ in held]), return_inverse=True)
        times = np.bincount(inverse, np.concatenate([t for _, t in held]), len(found)).astype(np.int64)
        most = np.argsort(-times, kind="stable")[:COMMON_SHINGLES]
        yield pa.RecordBatch.from_pydict({
            "doc_id": [None], "n_shingles": [None], "class": [None],
            "common": [found[most].view(np.int64)], "times": [times[most]]}, schema=described)

    longs = pa.list_(pa.int64())
    described = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.int64()),
                           ("common", longs), ("times", longs)])
    docs.mapInArrow(describe, "doc_id long, n_shingles long, class long, common array<long>, times array<long>") \
        .write.parquet(path + "/described")
    described_rows = spark.read.parquet(path + "/described")
    sizes = described_rows.where("n_shingles is not null").select("doc_id", "n_shingles", "class")
    # The most common shingles come last in the order of prefixes.  This list has a fixed size and only
    # steers the order: results are the same with any list.
    common = described_rows.where("common is not null").select(F.explode(F.arrays_zip("common", "times")).alias("c")) \
        .groupBy("c.common").agg(F.sum("c.times").alias("n")).orderBy(F.desc("n"), "common").limit(COMMON_SHINGLES)
    frequent = spark.sparkContext.broadcast(np.sort(np.array([r[0] for r in common.collect()], np.int64).view(np.uint64)))

    total = sizes.agg(F.sum(F.floor(F.col("n_shingles") / 4) + 1)).first()[0] or 0
    buckets = 1 + int(total) // BUCKET_SHINGLES

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prefix shingles with their classes, gathered by ranges of shingle hashes."""
        late = frequent.value
        for part, data, offsets in text_chunks(batches):
            shingles, at = shingle_sets(data, offsets)
            if not len(shingles):
                continue
            counts = np.diff(at)
            is_late = np.append(late, np.uint64(0))[np.searchsorted(late, shingles)] == shingles
            is_late &= len(late) > 0
            owner = np.repeat(np.arange(len(counts)), counts)
            order = np.lexsort((is_late, owner))  # stable: hashes stay sorted within both parts
            place = np.arange(len(shingles)) - at[owner]
            kept = order[place < counts[owner] // 4 + 1]
            tokens, classes = shingles[kept], _class_ids(shingles, at)[owner[kept]]
            by = np.argsort(tokens, kind="stable")
            tokens, classes = tokens[by], classes[by]
            bucket = ((tokens >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            found, first = np.unique(bucket, return_index=True)
            ends = np.append(first[1:], len(bucket))
            yield pa.RecordBatch.from_pydict({
                "bucket": found, "tokens": [tokens[a:b].tobytes() for a, b in zip(first, ends)],
                "classes": [classes[a:b].tobytes() for a, b in zip(first, ends)]})

    def share(table: pa.Table) -> pa.Table:
        """Shingles that several classes have, each class paired with the lowest class of the shingle."""
        tokens, classes = _gather(table)
        runs = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        lengths = np.diff(np.append(runs, len(tokens)))
        several = np.repeat(lengths > 1, lengths)
        lowest = np.repeat(classes[runs], lengths)
        pairs = np.stack([classes, lowest])[:, several & (classes != lowest)]
        pairs, times = np.unique(pairs, axis=1, return_counts=True) if pairs.size else (pairs, np.zeros(0, np.int64))
        bucket = table.column("bucket")[0].as_py()
        return pa.table({
            "bucket": [bucket], "tokens": [tokens[several].tobytes()], "classes": [classes[several].tobytes()],
            "members": [np.unique(classes[several])], "a": [pairs[0]], "b": [pairs[1]], "times": [times]}, schema=shared_schema)

    shared_schema = pa.schema([("bucket", pa.int64()), ("tokens", pa.binary()), ("classes", pa.binary()), ("members", longs),
                               ("a", longs), ("b", longs), ("times", longs)])
    docs.mapInArrow(prefixes, "bucket long, tokens binary, classes binary").groupBy("bucket").applyInArrow(
        share, "bucket long, tokens binary, classes binary, members array<long>, a array<long>, "
               "b array<long>, times array<long>") \
        .write.parquet(path + "/shared")
    shared = spark.read.parquet(path + "/shared")

    classes = sizes.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    nearest = shared.select(F.explode(F.arrays_zip("a", "b", "times")).alias("p")).groupBy("p.a", "p.b") \
        .agg(F.sum("p.times").alias("times")).groupBy("a").agg(F.max_by("b", F.struct("times", "b")).alias("b"))
    nearest.write.parquet(path + "/nearest")
    nearest = spark.read.parquet(path + "/nearest")
    placed = classes.join(nearest.toDF("class", "near"), "class", "left") \
        .join(nearest.toDF("near", "far"), "near", "left") \
        .select("class", "doc_id", "n", F.xxhash64(F.coalesce("far", "near", "class"), F.floor(F.log(SIZE_BAND, "n"))).alias("group"))
    placed.write.parquet(path + "/placed")
    placed = spark.read.parquet(path + "/placed")

    # A class has shingles in many buckets.  Its group gets there in arrays, not in a row for each bucket.
    parts = 1 + int(total) // PART_SHINGLES
    by_part = placed.select("class", "group", "n", F.pmod("class", F.lit(parts)).alias("part")).groupBy("part")
    members = shared.select("bucket", "members").mapInArrow(
        lambda batches: _deal_members(batches, parts), "part long, bucket long, classes binary")
    members = members.groupBy("part").cogroup(by_part).applyInArrow(
        _with_groups, "bucket long, classes binary, groups binary, sizes binary")
    matrix = spark.read.parquet(path + "/shared").select("bucket", "tokens", "classes")
    queries = matrix.groupBy("bucket").cogroup(members.groupBy("bucket")) \
        .applyInArrow(_overlaps, "class long, group long, times long") \
        .groupBy("class", "group").agg(F.sum("times").alias("times"))
    _able_to_qualify(queries, placed).write.parquet(path + "/queries")
    queries = spark.read.parquet(path + "/queries")
    _exact_links(docs, queries, placed, path + "/links")
    components = connected_components(spark.read.parquet(path + "/links"))

    labelled = sizes.join(components.withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class")))
    lowest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return labelled.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def _deal_members(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The classes of every bucket, dealt over ``parts`` by class."""
    for batch in batches:
        for bucket, members in zip(batch.column("bucket").to_pylist(), batch.column("members")):
            classes = members.values.to_numpy()
            classes = classes[np.argsort(classes % parts, kind="stable")]
            starts, ends = _bounds(classes % parts)
            yield pa.RecordBatch.from_pydict({
                "part": classes[starts] % parts, "bucket": np.full(len(starts), bucket, np.int64),
                "classes": pa.array([classes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})


def _with_groups(members: pa.Table, placed: pa.Table) -> pa.Table:
    """Add the group and the set size of every class."""
    names = placed.column("class").to_numpy()
    by = np.argsort(names)
    names, groups, sizes = names[by], placed.column("group").to_numpy()[by], placed.column("n").to_numpy()[by]
    at = [np.searchsorted(names, np.frombuffer(classes, np.int64)) for classes in members.column("classes").to_pylist()]
    return pa.table({
        "bucket": members.column("bucket"), "classes": members.column("classes"),
        "groups": pa.array([groups[k].tobytes() for k in at], pa.binary()),
        "sizes": pa.array([sizes[k].tobytes() for k in at], pa.binary())})


def _overlaps(matrix: pa.Table, owners: pa.Table) -> pa.Table:
    """How many prefix shingles each class shares with the union of its own group's others, and of lower groups.

    Groups without a set of a size that a partner can have are left out.
    """
    schema = pa.schema([("class", pa.int64()), ("group", pa.int64()), ("times", pa.int64())])
    tokens, classes = _gather(matrix)
    if not len(tokens):
        return schema.empty_table()
    owner, group, size = (np.frombuffer(b"".join(owners.column(c).to_pylist()), np.int64) for c in ("classes", "groups", "sizes"))
    names, at = np.unique(owner, return_index=True)
    groups, group_of = np.unique(group[at], return_inverse=True)
    size = size[at]
    low, high = np.full(len(groups), size.max()), np.zeros(len(groups), np.int64)
    np.minimum.at(low, group_of, size)
    np.maximum.at(high, group_of, size)
    who = np.searchsorted(names, classes)
    group = group_of[who]
    by = np.lexsort((group, tokens))
    tokens, who, group = tokens[by], who[by], group[by]
    new_token = np.append(True, tokens[1:] != tokens[:-1])
    cells = np.flatnonzero(new_token | np.append(True, group[1:] != group[:-1]))  # one per shingle and group
    held_by, holders = group[cells], np.diff(np.append(cells, len(tokens)))
    first = np.flatnonzero(new_token[cells])
    width = np.diff(np.append(first, len(cells)))
    row = np.cumsum(new_token) - 1
    steps = np.cumsum(width[row]) // MATRIX_CELLS
    found = []
    for start, end in zip(*_bounds(steps)):
        widths = width[row[start:end]]
        cell = ragged(np.arange(len(cells)), first[row[start:end]], widths)
        query = np.repeat(np.arange(start, end), widths)
        asked = (held_by[cell] < group[query]) | ((held_by[cell] == group[query]) & (holders[cell] > 1))
        size_of = size[who[query]]
        asked &= (100 * high[held_by[cell]] >= THRESHOLD * size_of) & (100 * size_of >= THRESHOLD * low[held_by[cell]])
        pairs, times = np.unique(who[query[asked]] * len(groups) + held_by[cell[asked]], return_counts=True)
        found.append(pa.table([names[pairs // len(groups)], groups[pairs % len(groups)], times], schema=schema))
    return pa.concat_tables(found)


def _bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return starts, np.append(starts[1:], len(values))[:len(starts)]


def _able_to_qualify(queries: DataFrame, placed: DataFrame) -> DataFrame:
    """Queries whose number of shared prefix shingles (``times``) allows the threshold with a member of the group.

    Of two partners, the one whose prefix ends first shares all its prefix
    shingles but the few that it may miss.  What two sets must share grows up to
    equal sizes and then falls, so the group's smallest and largest possible
    partners give the bound; rounding can lower it by one.
    """
    sizes = placed.groupBy("group").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    low = F.greatest("low", F.ceil(F.col("n") * THRESHOLD / 100))
    high = F.least("high", F.floor(F.col("n") * 100 / THRESHOLD))

    def needed(other):
        spare = F.greatest(*(n - F.floor(n / 4) - 1 for n in (F.col("n"), other)))
        return F.ceil(THRESHOLD * (F.col("n") + other) / (100 + THRESHOLD)) - spare

    return queries.join(placed.select("class", "n", F.col("group").alias("own")), "class").join(sizes, "group") \
        .where((low <= high) & (F.col("times") >= F.least(needed(low), needed(high)) - 1)) \
        .select("class", "group", "own", "n")


def _gather(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All distinct pairs of shingle and class, in that order."""
    if not len(table):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint64)
    classes = np.frombuffer(b"".join(table.column("classes").to_pylist()), np.int64)
    by = np.lexsort((classes, tokens))
    tokens, classes = tokens[by], classes[by]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (classes[1:] != classes[:-1])
    return tokens[new], classes[new]


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for every value of the column ``key``, in a map of fixed size."""
    at = F.pmod(F.col("key"), F.lit(BITMAP_BITS))
    words = keys.groupBy(F.shiftright(at, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {BITMAP_BITS}) & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)


def _spanning_links(table: pa.Table) -> pa.Table:
    """Compare all sets of a task; link each class to the first one of its component."""
    names, sets = table.column("class").to_numpy(), table.column("shingles").combine_chunks()
    n = len(names)
    owner = np.repeat(np.arange(n), sets.value_lengths().to_numpy())
    sizes = np.bincount(owner, minlength=n)
    _, token, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    several = times > 1
    owner, token = owner[several[token]], (np.cumsum(several) - 1)[token[several[token]]]
    by = np.argsort(token, kind="stable")
    owner, token = owner[by], token[by]
    distinct = int(several.sum())
    width = max(1, min(distinct, MATRIX_CELLS // n))
    component = np.arange(n)
    for top in range(0, n, TILE_ROWS):
        shared = np.zeros((min(TILE_ROWS, n - top), n), np.float32)
        for left in range(0, distinct, width):
            start, end = np.searchsorted(token, [left, left + width])
            holds = np.zeros((n, width), np.float32)
            holds[owner[start:end], token[start:end] - left] = 1
            shared += holds[top:top + TILE_ROWS] @ holds.T
        linked = 100 * shared >= THRESHOLD * (sizes[top:top + TILE_ROWS, None] + sizes - shared)
        for row in np.flatnonzero(linked.sum(1) > 1):
            reached = np.unique(component[linked[row]])
            if len(reached) > 1:
                component[np.isin(component, reached)] = reached[0]
    other = component != np.arange(n)
    return pa.table({"a": names[other], "b": names[component[other]]})


def _exact_links(docs: DataFrame, queries: DataFrame, placed: DataFrame, path: str) -> None:
    """Open the groups that queries ask for and write links that connect all partners at the threshold.

    A large group is cut into blocks, and every two blocks meet in one task.  The
    bitmap only spares most other documents the way to the join: of equal sets,
    that of the lowest-numbered document goes there.
    """
    spark = docs.sparkSession
    visited = queries.where("`group` != own").select("group").distinct()
    opened = queries.select("class", "group", "n").union(
        placed.join(visited, "group", "left_semi").select("class", "group", "n")).distinct()
    opened.write.parquet(path + "-opened")
    opened = spark.read.parquet(path + "-opened")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = opened.groupBy("group").agg(F.count("*").alias("rows"), F.sum("n").alias("shingles")).where("rows > 1") \
        .select("group", F.greatest(F.ceil(F.col("shingles") / BLOCK_SHINGLES), F.least(
            F.ceil(F.col("rows") / BLOCK_ROWS), F.lit(math.isqrt(tasks) + 1))).alias("blocks"))
    opened = opened.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
    first_of_class = placed.join(opened.select("class").distinct(), "class", "left_semi") \
        .select(F.col("class").bitwiseXOR(F.coalesce("doc_id", F.lit(0))).alias("key"))
    asked = spark.sparkContext.broadcast(np.packbits(_bitmap(first_of_class)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, seen = np.unpackbits(asked.value).view(bool), np.zeros(0, np.int64)
        for part, data, offsets in text_chunks(batches):
            shingles, at = shingle_sets(data, offsets)
            names = _class_ids(shingles, at)
            wanted = np.flatnonzero(bitmap[(names ^ part.column("doc_id").fill_null(0).to_numpy()) % BITMAP_BITS])
            names, first = np.unique(names[wanted], return_index=True)
            new = ~np.isin(names, seen)
            names, first = names[new], wanted[first[new]]
            seen = np.concatenate([seen, names])
            sizes = np.diff(at)[first]
            yield pa.RecordBatch.from_pydict({
                "class": names, "shingles": pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                    pa.array(ragged(shingles, at[first], sizes).view(np.int64)))})

    found = docs.mapInArrow(sets, "class long, shingles array<long>").groupBy("class").agg(F.first("shingles").alias("shingles"))
    meeting = opened.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .where("blocks = 1 or block != other") \
        .select("class", "group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    meeting.join(found, "class").groupBy("group", "i", "j").applyInArrow(
        lambda table: _spanning_links(table.select(["class", "shingles"])), "a long, b long").write.parquet(path)
