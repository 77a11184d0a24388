"""Approximate counts: distinct names, distinct performers, and heavy-hitter genres.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
per-partition sketches merge in the shuffle.  Frequent names come from
Spark's ``approx_top_k``, a frequent-items sketch that merges the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigscope.functions.vectors import squared_norm

DEFAULT_RSD = 0.01


def approx_genre_count(terms: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    return terms.agg(F.approx_count_distinct("name", rsd).alias("n_genres_est"),
                     F.count("*").alias("n_rows"))


def approx_distinct_performers(performances: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    perf = performances.where(F.col("artist_id").isNotNull())
    agg = perf.groupBy("metro_id").agg(F.count("*").alias("n_performances"),
                                       F.approx_count_distinct("artist_id", rsd).alias("est"))
    return agg.select("metro_id", "n_performances",
                      F.least("est", "n_performances").cast("bigint").alias("n_artists_est"))


def approx_top_names(terms: DataFrame, top: int = 20, tracked: int = 10_000, min_share: float = 0.01) -> DataFrame:
    """Frequent non-null names with estimated row counts, at most ``top`` of them.

    Counts are exact while there are at most three quarters of ``tracked`` names;
    beyond that an estimate may be too high by a few ``tracked``-ths of all rows.
    Listed names have an estimated share of at least ``min_share``.
    """
    found = terms.where(F.col("name").isNotNull()).agg(
        F.expr(f"approx_top_k(name, {int(top)}, {int(tracked)})").alias("top"), F.count("*").alias("n_rows"))
    return (found.select("n_rows", F.inline("top"))
                 .where(F.col("count") >= F.lit(min_share) * F.col("n_rows"))
                 .select(F.col("item").alias("name"), F.col("count").alias("est_rows")))


def vector_norms(artists: DataFrame, venues: DataFrame) -> DataFrame:
    """One row for each of ``artist`` and ``venue``: how the Euclidean lengths of ``feature`` are distributed."""
    kinds = artists.sparkSession.createDataFrame([("artist",), ("venue",)], "kind STRING")
    norms = artists.select(F.lit("artist").alias("kind"), "feature").unionByName(
        venues.select(F.lit("venue").alias("kind"), "feature")).select("kind", F.sqrt(squared_norm("feature")).alias("norm"))
    shares = [0.05, 0.25, 0.5, 0.75, 0.95]
    stats = norms.groupBy("kind").agg(
        F.count("*").alias("n_vectors"), F.count_if(F.col("norm") == 0).alias("n_zero"), F.avg("norm").alias("mean_norm"),
        F.percentile_approx("norm", shares, 10_000).alias("p"), F.max("norm").alias("max_norm"))
    return kinds.join(stats, "kind", "left").select(
        "kind", F.coalesce("n_vectors", F.lit(0)).alias("n_vectors"), F.coalesce("n_zero", F.lit(0)).alias("n_zero"), "mean_norm",
        *(F.get("p", F.lit(i)).alias(f"p{round(100 * share):02d}") for i, share in enumerate(shares)), "max_norm")
