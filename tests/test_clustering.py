"""The k-means fit and the refresh, checked by invariants (labels differ between fits)."""

import time

import numpy as np
from pyspark.sql import functions as F

from gigscope.functions.vectors import dense_vector, normalize, sparse_vector
from gigscope.operators import clustering, estimates
from gigscope.plans.model import ModelInputs


def test_assignment_picks_nearest_centre_with_low_index_ties(spark):
    points = spark.createDataFrame([({0: 1.0},), ({},), ({1: 3.0},), ({0: 0.5, 1: 0.5},)], "feature MAP<INT,DOUBLE>")
    centres = [[1.0, 0.0], [0.0, 3.0], [1.0, 0.0], [0.0, 0.0]]
    got = [r.cluster for r in clustering.assign_clusters(points, centres).collect()]
    assert got == [0, 3, 1, 0]


def test_assignment_compares_whole_batches(spark):
    rng = np.random.default_rng(5)
    vectors, centres = rng.normal(size=(300, 40)), rng.normal(size=(7, 40))
    rows = [(i, dict(enumerate(v.tolist()))) for i, v in enumerate(vectors)] + [(300, None)]
    points = spark.createDataFrame(rows, "id INT, feature MAP<INT,DOUBLE>")
    found = clustering.assign_clusters(points, centres.tolist(), with_distance=True)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    assert "lambda" not in plan  # no function that runs entry by entry and centre by centre
    distances = ((vectors[:, None] - centres) ** 2).sum(2)
    *known, missing = found.orderBy("id").collect()
    assert [r.cluster for r in known] == distances.argmin(1).tolist()
    assert np.allclose([r.dist2 for r in known], distances.min(1))
    assert missing.cluster is None and missing.dist2 is None
    assert {r.cluster for r in clustering.assign_clusters(points, []).collect()} == {None}


def test_assigned_clusters_of_scaled_vectors_can_be_joined(spark):
    points = spark.createDataFrame([({0: 3.0},), ({1: 5.0},)], "feature MAP<INT,DOUBLE>").withColumn("feature", normalize("feature"))
    names = spark.createDataFrame([(0, "first"), (1, "second")], "cluster INT, name STRING")
    joined = clustering.assign_clusters(points, [[1.0, 0.0], [0.0, 1.0]]).join(names, "cluster")
    assert sorted((r.name, r.feature) for r in joined.collect()) == [("first", {0: 1.0}), ("second", {1: 1.0})]


def test_kmeans_recovers_separated_blobs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for centre in ([0.0, 0.0], [10.0, 0.0], [0.0, 10.0]):
        for _ in range(30):
            x = np.array(centre) + rng.normal(0, 0.1, 2)
            rows.append(({0: float(x[0]), 1: float(x[1])},))
    pts = spark.createDataFrame(rows, "feature MAP<INT,DOUBLE>")
    centres = clustering.fit_kmeans(pts, 2, k=3)
    found = sorted((round(c[0]), round(c[1])) for c in centres)
    assert found == [(0, 0), (0, 10), (10, 0)]


def test_fit_on_venues_is_consistent(spark, sf001):
    m = ModelInputs(spark, sf001, "test_kmeans")
    centres = clustering.fit_kmeans(m.venue_features, m.dimension)
    assert 1 <= len(centres) <= 28 and all(len(c) == m.dimension for c in centres)
    assigned = clustering.assign_clusters(m.venue_features, centres, with_distance=True)
    assert assigned.count() == m.venue_features.count()
    # Every venue sits at its nearest centre: no centre is closer than the chosen one.
    dense = np.array(centres)
    for r in assigned.select("feature", "cluster", "dist2").collect():
        x = np.zeros(m.dimension)
        for k, v in r.feature.items():
            x[k] = v
        d = ((dense - x) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() * (1 + 1e-9) + 1e-9


def test_dense_vector_fills_gaps(spark):
    rows = [({1: 2.0, 4: 3.0},), ({},), ({0: 1.0, 5: 9.0},)]
    dense = spark.createDataFrame(rows, "feature MAP<INT,DOUBLE>").select(dense_vector("feature", 6))
    assert [r[0] for r in dense.collect()] == [[0, 2, 0, 0, 3, 0], [0] * 6, [1, 0, 0, 0, 0, 9]]


def test_vectors_of_a_long_dictionary_stay_sparse(spark):
    points = spark.createDataFrame([({1: 2.0, 999_999: 3.0},), ({},)], "feature MAP<INT,DOUBLE>")
    found = [r[0] for r in points.select(sparse_vector("feature", 1_000_000)).collect()]
    assert [(len(v), v.indices.tolist(), v.values.tolist()) for v in found] == [(1_000_000, [1, 999_999], [2.0, 3.0]), (1_000_000, [], [])]


def test_long_vectors_are_scaled_in_one_pass(spark):
    # With the length computed again for each entry, this takes 4 billion steps.
    n = 65_536
    entries = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.struct(i, F.lit(2.0)))
    start = time.monotonic()
    value = spark.range(1).select(F.map_from_entries(entries).alias("feature")).select(normalize("feature")[n - 1]).first()[0]
    assert value == 1 / n ** 0.5 and time.monotonic() - start < 20


def test_vector_norms(spark):
    points = spark.createDataFrame([({0: 3.0, 1: 4.0},), ({},)], "feature MAP<INT,DOUBLE>")
    found = {r.kind: r for r in estimates.vector_norms(points, points.limit(0)).collect()}
    assert (found["artist"].n_vectors, found["artist"].n_zero, found["artist"].mean_norm, found["artist"].max_norm) == (2, 1, 2.5, 5.0)
    assert tuple(found["venue"]) == ("venue", 0, 0, *[None] * 7)
