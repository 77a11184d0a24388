"""Sparse genre vectors as ``MAP<INT,DOUBLE>`` and the nearest-centre search.

A vector is packed as a map from genre index to value with keys in ascending
order; the empty map is the zero vector.  Centres are small (k x D) and go to the
tasks with the function that compares them to whole batches of vectors, so the
search needs no shuffle and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from gigscope.functions.columns import col


def pack_entries(index: str | Column, value: str | Column) -> Column:
    """Aggregate expression: (index, value) rows -> sorted sparse map.

    Rows with a null index or value add nothing; a group without entries
    packs to the empty map (the zero vector).  Each index must occur once per
    group, so aggregate the long form first.
    """
    entry = F.when(col(index).isNotNull() & col(value).isNotNull(),
                   F.struct(col(index).alias("key"), col(value).alias("value")))
    return F.map_from_entries(F.array_sort(F.collect_list(entry)))


def scale_vector(feature: str | Column, factor: str | Column) -> Column:
    """Multiply every entry of a packed vector by ``factor``."""
    return F.transform_values(col(feature), lambda _k, v: v * col(factor))


def squared_norm(feature: str | Column) -> Column:
    return F.aggregate(F.map_values(col(feature)), F.lit(0.0), lambda acc, v: acc + v * v)


def dense_vector(feature: str | Column, dimension: int) -> Column:
    """Packed map -> dense ``ARRAY<DOUBLE>`` of length ``dimension``.

    One pass over the sorted entries: each follows the zeros since the one before it.
    """
    zero, start = F.lit(0.0), F.lit(-1)

    def fill(entries: Column) -> Column:
        pieces = F.transform(entries, lambda e, i: F.concat(
            F.array_repeat(zero, e["key"] - F.coalesce(F.get(entries, i - 1)["key"], start) - 1), F.array(e["value"])))
        last = F.coalesce(F.get(entries, F.size(entries) - 1)["key"], start)
        return F.concat(F.flatten(pieces), F.array_repeat(zero, F.lit(dimension - 1) - last))

    # Bound to a variable, so that the entries are sorted once.
    return F.get(F.transform(F.array(F.array_sort(F.map_entries(col(feature)))), fill), F.lit(0))


def sparse_vector(feature: str | Column, dimension: int) -> Column:
    """Packed map -> ``pyspark.ml`` vector that holds the map's entries only."""
    def convert(maps: pa.Array) -> pa.Array:
        keys, values, offsets = entries_of(maps)
        order = np.lexsort((keys, np.repeat(np.arange(len(maps)), np.diff(offsets))))
        keys, values = keys[order], values[order]
        return pa.StructArray.from_arrays([
            pa.array(np.zeros(len(maps), np.int8)), pa.array(np.full(len(maps), dimension, np.int32)),
            pa.ListArray.from_arrays(offsets, keys), pa.ListArray.from_arrays(offsets, values)], ["type", "size", "indices", "values"])

    convert.__annotations__ = {"maps": pa.Array, "return": pa.Array}
    return F.arrow_udf(convert, VectorUDT())(col(feature))


def entries_of(maps: pa.MapArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and values of all maps one after the other, and where each map's entries begin and end."""
    offsets = maps.offsets.to_numpy()
    some = slice(offsets[0], offsets[-1])
    return maps.keys.to_numpy()[some], maps.items.to_numpy()[some], offsets - offsets[0]


ENTRIES_AT_ONCE = 1 << 16


def squared_distances(maps: pa.MapArray, centres: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of packed vectors (rows) to centres (columns).

    Uses |x|^2 + |c|^2 - 2 x.c, with x.c summed over the sparse entries of x only and in
    their order, so that equal centres are equally far, and clamps rounding noise below zero.
    """
    keys, values, offsets = entries_of(maps)
    by_genre, norms = np.ascontiguousarray(centres.T), (centres ** 2).sum(1)
    found = np.tile(norms, (len(maps), 1))
    rows = np.flatnonzero(np.diff(offsets))  # those with entries
    cuts = np.searchsorted(offsets[rows], np.arange(0, len(keys), ENTRIES_AT_ONCE)) if len(rows) else []
    for first, last in zip(cuts, [*cuts[1:], len(rows)]):
        if first == last:
            continue
        some = rows[first:last]
        begin, end = offsets[some[0]], offsets[some[-1] + 1]
        starts, part = offsets[some] - begin, values[begin:end]
        dots = np.add.reduceat(by_genre[keys[begin:end]] * part[:, None], starts)
        found[some] = np.maximum(np.add.reduceat(part * part, starts)[:, None] + norms - 2.0 * dots, 0.0)
    return found


def distances_to(feature: str | Column, matrix: Column, norms: Column) -> Column:
    """``ARRAY<DOUBLE>`` of squared Euclidean distances to centres in a column, which come with their squared lengths.

    Uses |x|^2 + |c|^2 - 2 x.c, with x.c summed over the sparse entries of x
    only, and clamps rounding noise below zero.
    """
    entries = F.map_entries(col(feature))
    xx = squared_norm(feature)
    dots = F.transform(matrix, lambda c: F.aggregate(
        entries, F.lit(0.0),
        lambda acc, e: acc + e["value"] * F.element_at(c, e["key"] + 1)))
    return F.zip_with(dots, norms, lambda d, n: F.greatest(xx + n - F.lit(2.0) * d, F.lit(0.0)))


def nearest_centre(distances: str | Column) -> Column:
    """0-based index of the smallest distance; exact ties go to the lowest index."""
    d = col(distances)
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def normalize(feature: str | Column) -> Column:
    """Scale a packed vector to unit Euclidean length; the zero vector stays empty."""
    def scaled(norm: Column) -> Column:
        return F.when(norm > 0, F.transform_values(col(feature), lambda _k, v: v / norm)).otherwise(col(feature))

    # Bound to a variable, so that the length is computed once a vector instead of once an entry.
    return F.get(F.transform(F.array(F.sqrt(squared_norm(feature))), scaled), F.lit(0))


def normalize_rows(rows: Sequence[Sequence[float]]) -> list[list[float]]:
    """Unit-length copies of small dense rows (centres), zero rows unchanged."""
    out = []
    for row in rows:
        n = sum(v * v for v in row) ** 0.5
        out.append([v / n for v in row] if n > 0 else list(row))
    return out
