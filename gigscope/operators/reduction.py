"""Principal components of genre vectors and projections onto them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigscope.functions.vectors import dense_vector


def principal_components(features: DataFrame, dimension: int, keep: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
    """Variance shares and directions (one row each) of the fewest components that keep the share ``keep``.

    Spark sums the covariance matrix in the tasks; its size is set by the dictionary.
    Without two different features there is no variance and no component.
    """
    if features.select(F.array_sort(F.map_entries("feature"))).distinct().limit(2).count() < 2:
        return np.zeros(0), np.zeros((0, dimension))
    points = features.select(array_to_vector(dense_vector("feature", dimension)).alias("x"))
    model = PCA(k=dimension, inputCol="x", outputCol="y").fit(points)
    shares = model.explainedVariance.toArray()
    kept = min(int(np.searchsorted(np.cumsum(shares), keep - 1e-9)) + 1, dimension)
    return shares[:kept], model.pc.toArray().T[:kept]


def project(features: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add ``reduced``: the packed vector's coordinates along each direction, without a shift to the mean."""
    wanted = features.sparkSession.sparkContext.broadcast(directions.T.copy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("_genres")
            sizes, genres = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            values = batch.column("_values").flatten().to_numpy()
            ends = np.append(0, np.cumsum(sizes))
            rows = [values[a:b] @ wanted.value[genres[a:b]] for a, b in zip(ends, ends[1:])]
            kept = [name for name in batch.schema.names if name not in ("_genres", "_values")]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(rows, pa.list_(pa.float64()))],
                                             names=[*kept, "reduced"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in features.schema if f.name != "feature")
    packed = features.withColumns({"_genres": F.map_keys("feature"), "_values": F.map_values("feature")}).drop("feature")
    return packed.mapInArrow(run, f"{fields}, reduced array<double>")
