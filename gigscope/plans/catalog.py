"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gigscope.plans import generators, history, incremental, ingest, recommender, refresh, reports, ticks

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    fn.__name__: fn
    for fn in [
        ingest.flatten_term_files, ingest.term_file_outcomes, ingest.build_genre_dictionary, ingest.genre_count,
        ingest.extend_genre_dictionary, ingest.first_performers_to_fetch, ingest.land_event_pages,
        ingest.flatten_events, ingest.flatten_performances, ingest.venue_lineups, ingest.event_page_quality,
        ingest.repeated_events, ingest.venue_attribute_conflicts, incremental.resume_flatten_term_files,
        recommender.artist_genre_vectors, recommender.artist_feature_table, recommender.venue_genre_vectors,
        recommender.venue_vectors_by_crawl, recommender.venue_feature_table,
        recommender.artist_clusters_fixed_centres, recommender.venue_clusters_fixed_centres,
        recommender.cluster_sizes_fixed_centres, recommender.kmeans_cost_fixed_centres,
        recommender.metro_cluster_listing, recommender.recommend_venues, recommender.recommend_locations,
        recommender.recommend_venues_normalized, recommender.lookup_artist_features,
        recommender.lookup_artist_clusters, recommender.lookup_venue_features, recommender.list_metro_venues,
        recommender.metro_venue_documents, recommender.recommendation_documents,
        recommender.recommend_all_pairs, recommender.unresolved_requests,
        recommender.performance_artist_coverage,
        refresh.refresh_recommender, refresh.kmeans_venues, refresh.recommend_venues_after_refresh,
        refresh.upsert_artists, refresh.upsert_venues, refresh.recommend_venues_fitted,
        refresh.venue_cluster_drift, refresh.refresh_from_raw_files,
        ingest.import_raw_files, ingest.import_prepared_files,
        recommender.artist_vector_norms, history.recommend_venues_as_of,
        recommender.recommend_similar_venues, recommender.recommend_upcoming_events, recommender.metro_genre_shares,
        recommender.similar_artists, recommender.backtest_recommendations,
        refresh.fit_metro_models, refresh.reduce_feature_dimensions,
        ticks.roll_up_ticks_30min, ticks.tick_bar_text, ticks.quarantine_bad_ticks,
        reports.artist_term_quality, reports.genres_missing_from_dictionary, reports.genre_spelling_variants,
        reports.approx_genre_count, reports.approx_top_genres, reports.approx_distinct_performers_per_metro,
        generators.generate_artist_terms, generators.generate_genre_profiles, generators.generate_venue_events,
    ]
}
