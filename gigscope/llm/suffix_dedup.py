"""Remove every byte covered by a long byte string that also starts elsewhere in the corpus.

1. Each window of ``SPAN`` bytes has an anchor: the gram in it with the lowest
   hash.  Equal windows have equal anchors, so only texts around anchors that
   occur more than once can hold repeats.  Neighbouring windows with one anchor
   form a *slice*.
2. Slices with equal content are repeats as a whole.  One copy of every distinct
   slice goes to a shard chosen by its anchor.
3. A shard sorts its suffixes by Larsson-Sadakane refinement and takes common
   prefixes of neighbours by Kasai's rule.  An anchor with very many slices is
   dealt over several shards, whose window hashes are then merged by binary search.
4. The repeated spans go back to all documents that hold them, which are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigscope.llm.arrays import BYTE_VALUES, RollingHash, mix, text_chunks
from gigscope.session import new_run_dir

SPAN = 400
GRAM = 64
SHARD_BYTES = 1 << 19
CHUNK = 1 << 19
SEPARATOR = b"\xff"  # never part of UTF-8


def slices_of(data: np.ndarray, offsets: np.ndarray, span: int, gram: int) -> dict[str, np.ndarray]:
    """Slices of all texts: text number, start, number of windows, anchor hash and content hash."""
    empty = {"text": np.zeros(0, np.int64), "start": np.zeros(0, np.int64), "windows": np.zeros(0, np.int64),
             "anchor": np.zeros(0, np.uint64), "content": np.zeros(0, np.uint64)}
    if len(data) < span:
        return empty
    rolling = RollingHash(BYTE_VALUES[data])
    at = np.arange(len(data) - gram + 1)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    lowest = rolling.of(at, at + gram) & ~low | at.astype(np.uint64)
    width, size = span - gram + 1, 1
    while size < width:  # minima over ``size`` grams
        step = min(size, width - size)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        size += step
    valid = np.zeros(len(lowest) + 1, np.int64)
    long = np.diff(offsets) >= span
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, offsets[1:][long] - span + 1, -1)
    starts = np.flatnonzero(np.cumsum(valid[:-1]) > 0)
    if not len(starts):
        return empty
    anchors = (lowest[starts] & low).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    texts = np.searchsorted(offsets, starts, "right") - 1
    new[1:] |= texts[1:] != texts[:-1]
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(starts)))
    begin, anchor, text = starts[first], anchors[first], texts[first]
    hashes = rolling.of(anchor, anchor + gram)
    place = mix((anchor - begin).astype(np.uint64) * np.uint64(1 << 32) + windows.astype(np.uint64))
    return {"text": text, "start": begin - offsets[text], "windows": windows, "anchor": hashes,
            "content": mix(rolling.of(begin, begin + windows + span - 1) ^ place) ^ hashes}


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The suffix array: all suffixes in order.

    Every round doubles the sorted length and only touches suffixes that still tie.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k:k + n]
    order = np.argsort(keys)
    ranks = np.empty(n + 1, np.int64)
    ranks[n] = -1
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    sorted_bytes = 8
    while True:
        tied = ~new | np.append(~new[1:], False)
        places = np.flatnonzero(tied)
        if not len(places):
            return order
        suffixes = order[places]
        keys = ranks[suffixes] * (n + 2) + ranks[np.minimum(suffixes + sorted_bytes, n)] + 1
        by = np.argsort(keys)
        suffixes, keys = suffixes[by], keys[by]
        order[places] = suffixes
        new[places] = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes] = np.maximum.accumulate(np.where(new[places], places, 0))
        sorted_bytes *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, cap: int, lane: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix the one sorted before it, and how many bytes both start with, up to ``cap``.

    By Kasai's rule the next suffix in the text shares at least one byte less.
    Lanes of ``lane`` suffixes advance side by side, eight bytes at a time while they can.
    """
    n = len(data)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = n
    padded = np.concatenate([data.astype(np.int16), np.full(cap + lane + 1, -1, np.int16)])
    other = np.concatenate([data.astype(np.int16), np.full(cap + lane + 1, -2, np.int16)])
    words = np.zeros(n + 1, np.uint64)
    for k in range(8):
        words[:n] = words[:n] << np.uint64(8) | padded[k:k + n].astype(np.uint64)
    shared = np.zeros(n, np.int64)
    lanes = np.arange(0, n, lane)
    length = np.zeros(len(lanes), np.int64)
    for step in range(lane):
        inside = lanes + step < n
        lanes, length = lanes[inside], np.maximum(length[inside] - 1, 0)
        here = lanes + step
        there = before[here]
        room = np.minimum(cap, n - np.maximum(here, there)) - 8
        growing = np.flatnonzero(length <= room)
        while len(growing):
            reach = length[growing]
            growing = growing[words[here[growing] + reach] == words[there[growing] + reach]]
            length[growing] += 8
            growing = growing[length[growing] <= room[growing]]
        growing = np.arange(len(here))
        while len(growing):
            reach = length[growing]
            same = (reach < cap) & (padded[here[growing] + reach] == other[there[growing] + reach])
            growing = growing[same]
            length[growing] += 1
        shared[here] = length
    return before, shared


def repeated_starts(data: np.ndarray, span: int) -> np.ndarray:
    """Whether the ``span`` bytes from each position on also start elsewhere in ``data``."""
    order = suffix_order(data)
    before, shared = common_prefixes(data, order, span)
    repeated = shared >= span
    repeated[before[repeated]] = True
    return repeated


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def repeated_spans(docs: DataFrame, span: int = SPAN, gram: int = GRAM, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Repeated byte spans of texts: ``_row`` and ``spans`` (array of start and end, may overlap).

    ``docs`` has ``_row``, a hash of the row, and ``text``.  An anchor whose distinct
    slices exceed ``shard_bytes`` is dealt over several shards.
    """
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, limit=CHUNK):
            found = slices_of(data, offsets, span, gram)
            yield pa.RecordBatch.from_pydict({
                "_row": part.column("_row").take(pa.array(found["text"])), "start": found["start"].astype(np.int32),
                "windows": found["windows"].astype(np.int32), "anchor": found["anchor"].view(np.int64),
                "content": found["content"].view(np.int64)})

    path = new_run_dir(spark, "suffix-dedup")
    docs.select("_row", "text").mapInArrow(
        cut, "_row long, start int, windows int, anchor long, content long").write.parquet(path + "/slices")
    slices = spark.read.parquet(path + "/slices")

    # Most anchors occur once, so everything after this join is far smaller.
    repeated = slices.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    slices.join(repeated, "anchor", "left_semi").write.parquet(path + "/repeated")
    slices = spark.read.parquet(path + "/repeated")

    distinct = slices.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("_row", "start", "windows")).alias("at"))
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum(F.col("at.windows") + span).alias("bytes"))
    distinct.join(anchors, "anchor").write.parquet(path + "/distinct")
    distinct = spark.read.parquet(path + "/distinct")
    whole = distinct.where("copies > 1").select(
        "anchor", "content", F.array(F.struct(F.lit(0).alias("first"), F.col("at.windows").alias("last"))).alias("ranges"))

    compared = distinct.where("contents > 1")
    total = compared.agg(F.sum(F.col("at.windows") + span)).first()[0] or 0
    shards = 1 + 2 * total // shard_bytes
    split = F.ceil(F.col("bytes") / shard_bytes)
    wanted = compared.groupBy(F.col("at._row").alias("_row")).agg(F.collect_list(F.struct(
        F.col("at.start").alias("start"), F.col("at.windows").alias("windows"), "anchor", "content",
        split.alias("dealt"),
        F.pmod(F.xxhash64("anchor", F.pmod("content", split)), F.lit(shards)).alias("shard"))).alias("slices"))
    # Rows repeated in full give their text once.
    texts = docs.select("_row", "text").dropDuplicates(["_row"])
    found = wanted.join(texts, "_row").select(F.explode("slices").alias("s"), F.encode("text", "utf-8").alias("text")) \
        .select("s.anchor", "s.content", "s.windows", "s.dealt", "s.shard",
                F.substring("text", F.col("s.start") + 1, F.col("s.windows") + (span - 1)).alias("bytes"))

    def sort_shard(table: pa.Table) -> pa.Table:
        windows, dealt = table.column("windows").to_numpy(), table.column("dealt").to_numpy() > 1
        parts = table.column("bytes").to_pylist()
        data = np.frombuffer(b"".join(p + SEPARATOR for p in parts), np.uint8)
        begin = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
        repeated = repeated_starts(data, span)
        found, ranges, hashes = [], [], []
        rolling = RollingHash(BYTE_VALUES[data]) if dealt.any() else None
        for k in range(len(parts)):
            first, last = _runs(repeated[begin[k]:begin[k] + windows[k]])
            at = np.arange(begin[k], begin[k] + windows[k]) if dealt[k] else np.zeros(0, np.int64)
            if len(first) or len(at):
                found.append(k)
                ranges.append([{"first": a, "last": b} for a, b in zip(first.tolist(), last.tolist())])
                hashes.append(rolling.of(at, at + span).view(np.int64) if len(at) else None)
        return table.select(["anchor", "content", "dealt"]).take(pa.array(found, pa.int64())) \
            .append_column("ranges", pa.array(ranges, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))) \
            .append_column("hashes", pa.array(hashes, pa.list_(pa.int64())))

    schema = "anchor long, content long, dealt long, ranges array<struct<first:int,last:int>>, hashes array<long>"
    found.groupBy("shard").applyInArrow(sort_shard, schema).write.parquet(path + "/sorted")
    by_shard = spark.read.parquet(path + "/sorted")
    within = by_shard.where(F.size("ranges") > 0).select("anchor", "content", "ranges")
    ranges = whole.unionByName(within).unionByName(_merge_shards(by_shard))
    spans = slices.join(ranges, ["anchor", "content"]).select("_row", F.transform("ranges", lambda r: F.struct(
        (F.col("start") + r["first"]).alias("start"), (F.col("start") + r["last"] + (span - 1)).alias("end"))).alias("spans"))
    return spans.groupBy("_row").agg(F.flatten(F.collect_set("spans")).alias("spans"))


def _merge_shards(by_shard: DataFrame) -> DataFrame:
    """Windows of dealt anchors that occur in several slices, by binary search in sorted segments of hashes.

    Only windows of one anchor are compared, in about as many segments as it has shards.
    They travel in arrays, one for each segment of a batch.
    """
    window = np.dtype([("content", np.int64), ("hash", np.int64), ("first", np.int32)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hashes")
            counts = hashes.value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(batch)), counts)
            windows = np.empty(len(owner), window)
            windows["hash"] = hashes.flatten().to_numpy()
            windows["content"] = batch.column("content").to_numpy()[owner]
            windows["first"] = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            anchor, segment = batch.column("anchor").to_numpy()[owner], windows["hash"] % batch.column("dealt").to_numpy()[owner]
            by = np.lexsort((segment, anchor))
            windows, anchor, segment = windows[by], anchor[by], segment[by]
            starts = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (segment[1:] != segment[:-1])))
            yield pa.RecordBatch.from_pydict({
                "anchor": anchor[starts], "segment": segment[starts],
                "windows": pa.array([part.tobytes() for part in np.split(windows, starts[1:])], pa.binary())})

    def search(table: pa.Table) -> pa.Table:
        windows = np.frombuffer(b"".join(table.column("windows").to_pylist()), window)
        hashes = windows["hash"]
        merged = np.sort(hashes)
        many = windows[np.searchsorted(merged, hashes, "right") - np.searchsorted(merged, hashes, "left") > 1]
        return pa.table({"anchor": np.full(len(many), table.column("anchor")[0].as_py(), np.int64),
                         "content": many["content"].copy(), "first": many["first"].copy()})

    dealt = by_shard.where(F.size("hashes") > 0).select("anchor", "content", "dealt", "hashes")
    hits = dealt.mapInArrow(deal, "anchor long, segment long, windows binary") \
        .groupBy("anchor", "segment").applyInArrow(search, "anchor long, content long, first int")
    return hits.groupBy("anchor", "content").agg(F.collect_list(
        F.struct("first", (F.col("first") + 1).alias("last"))).alias("ranges"))


def remove_repeats(docs: DataFrame, span: int = SPAN, gram: int = GRAM, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Cut repeated byte spans of ``span`` bytes or more out of every text.

    All columns stay, with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``
    and ``n_spans`` added.  Null texts count as empty.  Rows repeated in full are
    copies of each other like any other documents; ``text`` itself is unchanged.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "_row", "spans")
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed.select("_row", "text"), span, gram, shard_bytes)
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, limit=CHUNK):
            kept, counts = [], []
            spans = part.column("spans").to_pylist()
            raw = data.tobytes()
            for k, found in enumerate(spans):
                text = raw[offsets[k]:offsets[k + 1]]
                pieces, at, n = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                    if start > at or not n:
                        pieces.append(text[at:start])
                        n += 1
                    at = max(at, end)
                pieces.append(text[at:])
                kept.append(b"".join(pieces))
                counts.append((len(text), len(text) - len(kept[-1]), n))
            sizes = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in columns), pa.array(kept, pa.binary()), *(pa.array(sizes[:, i]) for i in range(3))],
                names=[*columns, "kept", "n_bytes", "n_removed", "n_spans"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return keyed.join(spans, "_row", "left").select(*columns, "spans").mapInArrow(
        cut, f"{names}, kept binary, n_bytes long, n_removed long, n_spans long")
