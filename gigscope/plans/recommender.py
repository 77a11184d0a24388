"""Recommender jobs over the fixed centres: vectors, tables, clusters, recommendations, lookups.

The fixed centres are the features of the 28 lowest-numbered artists.  They
make every assignment exactly checkable, unlike a k-means fit whose labels
change from run to run (see ``plans.refresh`` for the fitted model).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigscope.operators import backtest, clustering, estimates, recommend, similarity, upcoming, vectors
from gigscope.operators.events import performances_of, usable_occurrences
from gigscope.plans.model import ModelInputs
from gigscope.sources import sinks, tables

BACKTEST_FROM = datetime(2026, 3, 2, tzinfo=timezone.utc)


def artist_genre_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form artist vectors ``(artist_id, genre_idx, value)``."""
    return ModelInputs(spark, data_dir, "artist_genre_vectors").artist_long


def artist_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artists serving table ``(artist_id, feature)``, written keyed by artist id."""
    return ModelInputs(spark, data_dir, "artist_feature_table").artist_features


def venue_genre_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form venue vectors ``(metro_id, venue_id, genre_idx, value)``."""
    m = ModelInputs(spark, data_dir, "venue_genre_vectors")
    return vectors.venue_vectors(m.pages, m.artist_long)


def venue_vectors_by_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue vectors per weekly crawl, the input of weekly retraining."""
    m = ModelInputs(spark, data_dir, "venue_vectors_by_crawl")
    return vectors.venue_vectors_by_crawl(m.pages, m.artist_long)


def venue_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The venues serving table, written partitioned by metro id."""
    return ModelInputs(spark, data_dir, "venue_feature_table").venue_features


def artist_clusters_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelInputs(spark, data_dir, "artist_clusters_fixed_centres").artist_clusters


def venue_clusters_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ModelInputs(spark, data_dir, "venue_clusters_fixed_centres")
    return m.venue_clusters.select("metro_id", "venue_id", "feature", "cluster")


def cluster_sizes_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ModelInputs(spark, data_dir, "cluster_sizes_fixed_centres")
    return clustering.cluster_sizes(m.artist_clusters, m.venue_clusters, len(m.fixed_centres))


def kmeans_cost_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ModelInputs(spark, data_dir, "kmeans_cost_fixed_centres")
    return clustering.clustering_cost(m.artist_features, m.venue_features, m.fixed_centres)


def metro_cluster_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metro, venues and their listed events per fixed-centre cluster."""
    m = ModelInputs(spark, data_dir, "metro_cluster_listing")
    return (m.venue_clusters.groupBy("metro_id", "cluster")
             .agg(F.count("*").alias("n_venues"), F.sum("n_events").alias("n_events")))


def _recs(m: ModelInputs) -> DataFrame:
    return recommend.recommend_venues(m.requests, m.requested_artist_clusters, m.venue_clusters)


def recommend_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: up to five same-cluster venues of the requested metro for every request."""
    return _recs(ModelInputs(spark, data_dir, "recommend_venues"))


def recommend_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_locations(_recs(ModelInputs(spark, data_dir, "recommend_locations")))


def lookup_artist_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the requested artists, aggregated from their terms only."""
    m = ModelInputs(spark, data_dir, "lookup_artist_features")
    asked = m.requests.select(F.col("artist_id").alias("id")).distinct()
    features = vectors.artist_features(m.terms.join(asked, "id", "left_semi"), m.genres)
    return recommend.lookup_by_artist(m.requests, features, ["feature"])


def lookup_artist_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ModelInputs(spark, data_dir, "lookup_artist_clusters")
    return recommend.lookup_by_artist(m.requests, m.requested_artist_clusters, ["cluster"])


def lookup_venue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ModelInputs(spark, data_dir, "lookup_venue_features")
    return recommend.lookup_venue_features(_recs(m), m.venue_features)


def list_metro_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ModelInputs(spark, data_dir, "list_metro_venues")
    return recommend.list_metro_venues(m.requests, m.venue_features)


def metro_venue_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per requested metro, written as JSON lines and returned."""
    m = ModelInputs(spark, data_dir, "metro_venue_documents")
    docs = recommend.metro_venue_documents(recommend.list_metro_venues(m.requests, m.venue_features))
    path = f"{m.run_dir}/metro_documents"
    docs.write.mode("errorifexists").json(path)
    return spark.read.schema("metro_id STRING, doc STRING").json(path)


def recommendation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per answered request, written as JSON lines and returned."""
    m = ModelInputs(spark, data_dir, "recommendation_documents")
    asked = sinks.materialize(recommend.places_asked(m.requests, m.requested_artist_clusters), f"{m.run_dir}/asked")
    docs = recommend.recommendation_documents(asked, m.venue_clusters)
    path = f"{m.run_dir}/recommendation_documents"
    docs.write.mode("errorifexists").json(path)
    return spark.read.schema("request_id BIGINT, doc STRING").json(path)


def recommend_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for every artist in every metro, written partitioned by metro id."""
    m = ModelInputs(spark, data_dir, "recommend_all_pairs")
    pairs = recommend.recommend_all_pairs(m.artist_clusters, m.venue_clusters)
    path = f"{m.run_dir}/all_pairs"
    sinks.write_parquet(pairs, path, partition_by=["metro_id"])
    return (spark.read.schema("artist_id STRING, rank INT, venue_id STRING, metro_id STRING")
                 .parquet(path).select("artist_id", "metro_id", "rank", "venue_id"))


def unresolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ModelInputs(spark, data_dir, "unresolved_requests")
    return recommend.unresolved_requests(m.requests, _recs(m), m.artist_features, m.venue_features)


def performance_artist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metro: bookings, bookings without artist id, with unknown artists, without a vector.

    Bookings are counted per (metro, artist) before the joins, so an artist
    booked everywhere is one row per metro, not one per booking.
    """
    m = ModelInputs(spark, data_dir, "performance_artist_coverage")
    perf = performances_of(usable_occurrences(m.pages))
    per_artist = perf.groupBy("metro_id", "artist_id").agg(F.count("*").alias("c"))
    known = m.terms.select(F.col("id").cast("string").alias("artist_id")).distinct() \
                   .withColumn("has_terms", F.lit(True))
    with_vec = m.artist_long.select("artist_id").distinct().withColumn("has_vector", F.lit(True))
    j = per_artist.join(known, "artist_id", "left").join(with_vec, "artist_id", "left")
    a, c = F.col("artist_id"), F.col("c")

    def total(pred):
        return F.coalesce(F.sum(F.when(pred, c)), F.lit(0)).cast("bigint")

    return j.groupBy("metro_id").agg(
        total(a.isNotNull()).alias("n_performances"),
        total(a.isNull()).alias("n_null_artist"),
        total(a.isNotNull() & F.col("has_terms").isNull()).alias("n_unknown"),
        total(a.isNotNull() & F.col("has_vector").isNull()).alias("n_no_vector"),
        F.count(a).alias("n_artists"),
    )


def recommend_venues_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations where artists, venues and the fixed centres are scaled to unit length.

    A venue vector sums the vectors of every act it booked, so raw venue
    vectors are far longer than artist vectors and most venues and artists
    crowd into few clusters.  Matching on direction instead of length spreads
    them; ranks and the five-per-request cut are as in ``recommend_venues``.
    """
    from gigscope.functions.vectors import normalize, normalize_rows

    m = ModelInputs(spark, data_dir, "recommend_venues_normalized")
    m.serving_tables()
    centres = normalize_rows(m.fixed_centres)
    artists = clustering.assign_clusters(
        m.artist_features.withColumn("feature", normalize("feature")), centres)
    venues = clustering.assign_clusters(
        m.venue_features.withColumn("feature", normalize("feature")), centres)
    return recommend.recommend_venues(m.requests, artists, venues)


def artist_vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long artist and venue vectors are: the gap that crowds artists into few clusters."""
    return estimates.vector_norms(*ModelInputs(spark, data_dir, "artist_vector_norms").serving_tables())


def recommend_similar_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, the five venues of the metro whose taste is closest to the artist's.

    Taste is the genre vector with rare genres weighted up; closeness is the cosine.
    """
    m = ModelInputs(spark, data_dir, "recommend_similar_venues")
    best = sinks.materialize(_similar_venues(m, m.requests), f"{m.run_dir}/similar")
    names = m.venue_features.select("metro_id", "venue_id", "venue_name")
    return m.requests.join(best.join(names, ["metro_id", "venue_id"]), ["artist_id", "metro_id"]).select(
        "request_id", "artist_id", "metro_id", "rank", "venue_id", "venue_name", "similarity")


def _similar_venues(m: ModelInputs, pairs: DataFrame) -> DataFrame:
    """For each (artist, metro) of ``pairs``, the venues of the metro with the most similar taste."""
    m.serving_tables()
    weights = similarity.genre_weights(m.artist_features, m.dimension)
    artists, venues = (similarity.unit_vectors(t, weights) for t in (m.artist_features, m.venue_features))
    return similarity.similar_venues(pairs, artists, venues)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, the five others that sound most alike: closest genre vectors, rare genres weighted up."""
    m = ModelInputs(spark, data_dir, "similar_artists")
    taste = similarity.unit_vectors(m.artist_features, similarity.genre_weights(m.artist_features, m.dimension))
    return similarity.similar_artists(sinks.materialize(taste, f"{m.run_dir}/taste")).select(
        "artist_id", "rank", "similar_id", "similarity")


def backtest_recommendations(spark: SparkSession, data_dir: str, since: datetime = BACKTEST_FROM) -> DataFrame:
    """How often the venues named for an artist then book the artist, by cluster and by similarity.

    Venues are named from the pages fetched before ``since`` and compared with the
    bookings that only later pages list.
    """
    pages = tables.event_pages(spark, data_dir)
    later = F.coalesce(F.col("fetched_at") >= F.lit(since), F.lit(True))
    m = ModelInputs(spark, data_dir, "backtest_recommendations", pages=pages.where(~later))
    booked = backtest.new_bookings(m.pages, pages.where(later)).join(m.artist_features, "artist_id", "left_semi")
    booked = sinks.materialize(booked, f"{m.run_dir}/bookings")
    cases = booked.select("artist_id", "metro_id").distinct()
    artists = clustering.assign_clusters(m.artist_features.join(cases, "artist_id", "left_semi"), m.fixed_centres)
    by_cluster = recommend.recommend_venues(cases.withColumn("request_id", F.lit(None)), artists, m.venue_clusters)
    return backtest.hit_rates(booked, {"cluster": by_cluster, "cosine": _similar_venues(m, cases)})


def recommend_upcoming_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, the next five events of the metro that share the artist's cluster.

    The events' vectors and clusters are written as a table of their own.
    """
    m = ModelInputs(spark, data_dir, "recommend_upcoming_events")
    centres = m.fixed_centres
    events = upcoming.event_vectors(upcoming.current_listings(m.pages), m.artist_vectors_for_venues)
    events = sinks.materialize(clustering.assign_clusters(events, centres), f"{m.run_dir}/events", partition_by=["metro_id"])
    return upcoming.upcoming_events(m.requests, m.requested_artist_clusters, events)


def metro_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which genres each metro's concerts favour: the genre's share there over its share everywhere."""
    m = ModelInputs(spark, data_dir, "metro_genre_shares")
    return vectors.genre_shares(vectors.venue_vectors(m.pages, m.artist_long), m.genres)


def recommend_for_fans(spark: SparkSession, data_dir: str, likes: DataFrame, fans: DataFrame) -> DataFrame:
    """Up to five venues of each fan's metro in the cluster of all artists that the fan likes together.

    ``likes`` has ``fan_id`` and ``artist_id``, ``fans`` one row per ``fan_id`` with its
    ``metro_id``.  Unknown artists add nothing; fans without a known one get no rows.
    """
    m = ModelInputs(spark, data_dir, "recommend_for_fans")
    m.serving_tables()
    tastes = vectors.summed_features(likes, m.artist_features, "fan_id")
    placed = clustering.assign_clusters(tastes, m.fixed_centres).select("fan_id", "n_artists", "cluster")
    top = recommend.top_venues_per_cluster(m.venue_clusters.select("metro_id", "venue_id", "venue_name", "cluster"))
    return fans.join(placed, "fan_id").join(top, ["metro_id", "cluster"]).select(
        "fan_id", "metro_id", "n_artists", "rank", "venue_id", "venue_name")
