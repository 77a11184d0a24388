"""One k-means model per metro, all metros fitted side by side.

Each metro starts from centres fitted on a bounded number of its distinct features.
Lloyd steps over all points follow: every step moves the centres of all metros that
have not settled, in one job.  A metro with few distinct features is settled by its
start.  Points are dealt over parts of a metro once and stay in place: a step sends each
part its metro's centres and gets back one sum per centre, so no task holds a large metro.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigscope.functions.vectors import distances_to, entries_of, nearest_centre, squared_distances

START_POINTS = 2000
PART_POINTS = 4096
SETTLED = 1e-6
CENTRES = "metro_id STRING, centres ARRAY<ARRAY<DOUBLE>>"


def fit_rows(points: np.ndarray, weights: np.ndarray, k: int, max_iter: int, seed: int) -> np.ndarray:
    """K-means centres of weighted points: spread-out starts, then Lloyd steps until nothing moves."""
    rng = np.random.default_rng(seed)
    centres = points[[int(rng.choice(len(points), p=weights / weights.sum()))]]
    nearest = ((points - centres[0]) ** 2).sum(1)
    while len(centres) < k and nearest.max() > 0:
        chance = nearest * weights
        centres = np.vstack([centres, points[rng.choice(len(points), p=chance / chance.sum())]])
        nearest = np.minimum(nearest, ((points - centres[-1]) ** 2).sum(1))
    for _ in range(max_iter):
        distances = (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T
        mine = distances.argmin(1)
        moved = centres.copy()
        for cluster in np.unique(mine):
            moved[cluster] = np.average(points[mine == cluster], axis=0, weights=weights[mine == cluster])
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def starting_centres(points: DataFrame, dimension: int, k: int, max_iter: int, seed: int,
                     start_points: int = START_POINTS) -> DataFrame:
    """Per metro, the centres of up to ``start_points`` of its distinct features, drawn by hash."""
    drawn = Window.partitionBy("metro_id").orderBy(F.xxhash64("entries", F.lit(seed)), "entries")
    some = points.withColumn("_place", F.row_number().over(drawn)).where(F.col("_place") <= start_points)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        dense = np.zeros((len(rows), dimension))
        for at, (genres, values) in enumerate(zip(rows["genres"], rows["values"])):
            dense[at, genres] = values
        centres = fit_rows(dense, rows["weight"].to_numpy(float), k, max_iter, seed)
        return pd.DataFrame({"metro_id": [rows["metro_id"].iloc[0]], "centres": [[list(c) for c in centres]]})

    columns = [F.map_keys("feature").alias("genres"), F.map_values("feature").alias("values")]
    return some.select("metro_id", "weight", *columns).groupBy("metro_id").applyInPandas(fit, CENTRES)


def with_cluster(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``cluster``: the nearest of the row's own metro's centres, exact ties to the lowest."""
    norms = F.transform("centres", lambda c: F.aggregate(c, F.lit(0.0), lambda total, x: total + x * x))
    known = centres.withColumn("_norms", norms)
    return points.join(known, "metro_id").withColumn("_d", distances_to("feature", F.col("centres"), F.col("_norms"))) \
        .withColumn("cluster", nearest_centre("_d")).drop("_d", "_norms", "centres")


def dealt_points(points: DataFrame) -> DataFrame:
    """The points in parts of about ``PART_POINTS`` of one metro, each part in one task."""
    sizes = points.groupBy("metro_id").agg(F.ceil(F.count("*") / PART_POINTS).alias("parts"))
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return points.join(sizes, "metro_id").select("metro_id", F.pmod(F.xxhash64("entries"), "parts").alias("part"), "weight", "feature") \
        .repartition(tasks, "metro_id", "part").sortWithinPartitions("metro_id", "part")


def _matrix(model: pa.Table) -> np.ndarray:
    """The centres of a table with one metro, as rows."""
    centres = model.column("centres").combine_chunks().flatten()
    return centres.flatten().to_numpy().reshape(len(centres), -1)


def lloyd_step(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Each metro's centres moved to the mean of their points, and ``moved``, the longest way that one went.

    ``points`` comes from ``dealt_points``.  A centre without points stays.
    """
    sums_schema = pa.schema([("metro_id", pa.string()), ("sizes", pa.list_(pa.float64())), ("sums", pa.list_(pa.float64()))])
    moved_schema = pa.schema([("metro_id", pa.string()), ("centres", pa.list_(pa.list_(pa.float64()))), ("moved", pa.float64())])

    def add_up(rows: pa.Table, model: pa.Table) -> pa.Table:
        if not len(rows) or not len(model):
            return sums_schema.empty_table()
        matrix, features, weights = _matrix(model), rows.column("feature").combine_chunks(), rows.column("weight").to_numpy()
        mine = squared_distances(features, matrix).argmin(1)
        genres, values, offsets = entries_of(features)
        owner = np.repeat(np.arange(len(rows)), np.diff(offsets))
        sums = np.bincount(mine[owner] * matrix.shape[1] + genres, values * weights[owner], matrix.size)
        return pa.table([model.column("metro_id"), pa.array([np.bincount(mine, weights, len(matrix))]), pa.array([sums])], schema=sums_schema)

    def move(parts: pa.Table, model: pa.Table) -> pa.Table:
        if not len(parts) or not len(model):
            return moved_schema.empty_table()
        before = _matrix(model)
        sizes, sums = (parts.column(name).combine_chunks().flatten().to_numpy().reshape(len(parts), -1).sum(0) for name in ("sizes", "sums"))
        after = np.where(sizes[:, None] > 0, sums.reshape(before.shape) / np.maximum(sizes, 1)[:, None], before)
        way = float(np.sqrt(((after - before) ** 2).sum(1)).max())
        return pa.table([model.column("metro_id"), pa.array([list(after)]), pa.array([way])], schema=moved_schema)

    centres = centres.select("metro_id", "centres")
    # New names for the columns, as the parts come from the points.
    asked = centres.join(points.select("metro_id", "part").distinct(), "metro_id").select("metro_id", "part", "centres").toDF("metro_id", "part", "centres")
    sums = points.groupBy("metro_id", "part").cogroup(asked.groupBy("metro_id", "part")) \
        .applyInArrow(add_up, "metro_id STRING, sizes ARRAY<DOUBLE>, sums ARRAY<DOUBLE>")
    return sums.groupBy("metro_id").cogroup(centres.groupBy("metro_id")).applyInArrow(move, f"{CENTRES}, moved DOUBLE")


def distinct_points(venues: DataFrame) -> DataFrame:
    """The distinct features of each metro with the number of venues that have them."""
    return venues.withColumn("entries", F.array_sort(F.map_entries("feature"))).groupBy("metro_id", "entries") \
        .agg(F.count("*").alias("weight")).withColumn("feature", F.map_from_entries("entries"))


def fit(points: DataFrame, dimension: int, store, k: int = 28, max_iter: int = 100, seed: int = 7,
        start_points: int = START_POINTS) -> DataFrame:
    """Centres of every metro: ``metro_id`` and ``centres``.

    ``points`` comes from ``distinct_points``.  ``store(df, name)`` writes a table and
    returns it; every step is written, so a lost executor repeats one step at most.
    """
    open_ = store(starting_centres(points, dimension, k, max_iter, seed, start_points), "start")
    settled: list[DataFrame] = []
    dealt = dealt_points(points).persist()
    try:
        for step in range(max_iter):
            moved = store(lloyd_step(dealt, open_), f"step-{step}")
            settled.append(moved.where(F.col("moved") <= SETTLED).select("metro_id", "centres"))
            open_ = moved.where(F.col("moved") > SETTLED).select("metro_id", "centres")
            if open_.isEmpty():
                break
    finally:
        dealt.unpersist()
    result = open_
    for part in settled:
        result = result.unionByName(part)
    return result
