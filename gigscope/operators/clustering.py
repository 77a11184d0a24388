"""Clustering: fixed centres, nearest-centre assignment, the k-means fit and its cost.

Centres are a k x D matrix (k = 28 in the recommender) and are the only model
state that reaches the driver.  Assignment is a narrow map over batches of
points: no shuffle and no join.  The fit takes sparse vectors, since the
dictionary may hold many times more genres than one venue plays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigscope.functions.columns import is_all_digits, numeric_text_order
from gigscope.functions.vectors import sparse_vector, squared_distances

K_CLUSTERS = 28
MAX_ITER = 100
TASK_ENTRIES = 500_000  # of the vectors that one task of the fit holds, 12 bytes each; some steps read them several times


def dense_rows(features: list[dict[int, float]], dimension: int) -> list[list[float]]:
    """Packed maps (already on the driver, at most k of them) -> dense lists."""
    rows = []
    for feat in features:
        row = [0.0] * dimension
        for key, value in (feat or {}).items():
            row[int(key)] = float(value)
        rows.append(row)
    return rows


def fixed_centres(artist_features: DataFrame, dimension: int, k: int = K_CLUSTERS) -> list[list[float]]:
    """Features of the k artists with the lowest all-digit ids, in ascending id order.

    A distributed top-k: only k rows reach the driver.
    """
    picked = (artist_features.where(is_all_digits("artist_id"))
                             .orderBy(*numeric_text_order("artist_id"))
                             .limit(k)
                             .select("feature")
                             .collect())
    return dense_rows([r["feature"] for r in picked], dimension)


def assign_clusters(points: DataFrame, centres: list[list[float]], feature: str = "feature",
                    with_distance: bool = False) -> DataFrame:
    """Add ``cluster``: index of the nearest centre (ties to the lowest index).

    With ``with_distance`` also add ``dist2``, the squared distance to that centre.
    """
    matrix = np.array(centres, float)
    added = [T.StructField("cluster", T.IntegerType()), T.StructField("dist2", T.DoubleType())][:1 + with_distance]
    kinds, names = [pa.int32(), pa.float64()], [*points.columns, *(field.name for field in added)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(feature)
            found = [pa.nulls(len(batch), kind) for kind in kinds]
            if len(matrix):
                distances, missing = squared_distances(vectors, matrix), vectors.is_null().to_numpy(zero_copy_only=False)
                nearest = (distances.argmin(1), distances.min(1))
                found = [pa.array(values, kind, mask=missing) for kind, values in zip(kinds, nearest)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found][:len(names)], names=names)

    return points.mapInArrow(assign, T.StructType([*points.schema, *added]))


def cluster_sizes(artist_clusters: DataFrame, venue_clusters: DataFrame, k: int) -> DataFrame:
    """Artists and venues per cluster, every cluster 0..k-1 listed, empty ones as 0."""
    spark = artist_clusters.sparkSession
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    a = artist_clusters.groupBy("cluster").agg(F.count("*").alias("n_artists"))
    v = venue_clusters.groupBy("cluster").agg(F.count("*").alias("n_venues"))
    return (ids.join(F.broadcast(a), "cluster", "left").join(F.broadcast(v), "cluster", "left")
               .select("cluster", F.coalesce("n_artists", F.lit(0)).alias("n_artists"),
                       F.coalesce("n_venues", F.lit(0)).alias("n_venues")))


def clustering_cost(artist_features: DataFrame, venue_features: DataFrame,
                    centres: list[list[float]]) -> DataFrame:
    """One row: counts and summed squared distance to the nearest centre, for artists and venues."""
    a = artist_features.select("feature", F.lit(True).alias("is_artist"))
    v = venue_features.select("feature", F.lit(False).alias("is_artist"))
    d = assign_clusters(a.unionByName(v), centres, with_distance=True)
    is_a = F.col("is_artist")
    return d.agg(
        F.count(F.when(is_a, 1)).alias("n_artists"),
        F.coalesce(F.sum(F.when(is_a, F.col("dist2"))), F.lit(0.0)).alias("artist_cost"),
        F.count(F.when(~is_a, 1)).alias("n_venues"),
        F.coalesce(F.sum(F.when(~is_a, F.col("dist2"))), F.lit(0.0)).alias("venue_cost"),
    )


def fit_kmeans(venue_features: DataFrame, dimension: int, k: int = K_CLUSTERS,
               max_iter: int = MAX_ITER, seed: int = 7, tol: float = 1e-6) -> list[list[float]]:
    """Fit k-means on the raw venue vectors (zero vectors included); returns the centres.

    The sparse points are dealt evenly over tasks, persisted for the iterations and
    released afterwards.  Without venues the only centre is the zero vector.
    """
    size = venue_features.agg(F.count("*").alias("rows"), F.sum(F.size("feature")).alias("entries")).first()
    if not size.rows:
        return [[0.0] * dimension]
    tasks = max(venue_features.sparkSession.sparkContext.defaultParallelism, -(-size.entries // TASK_ENTRIES))
    points = venue_features.select("feature").repartition(tasks).select(sparse_vector("feature", dimension).alias("features"))
    points = points.persist()
    try:
        model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, featuresCol="features").fit(points)
    finally:
        points.unpersist()
    return [[float(x) for x in c] for c in model.clusterCenters()]


def centres_frame(spark: SparkSession, centres: list[list[float]]) -> DataFrame:
    """The centres as a ``(cluster, centre)`` table (k rows)."""
    rows = [(i, c) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster INT, centre ARRAY<DOUBLE>")
