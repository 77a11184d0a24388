"""Quality and estimate reports over the term history and the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigscope.operators import estimates, events, quality
from gigscope.sources import tables


def _terms_and_genres(spark: SparkSession, data_dir: str):
    return tables.artist_terms(spark, data_dir), tables.genres(spark, data_dir)


def artist_term_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.artist_term_quality(*_terms_and_genres(spark, data_dir))


def genres_missing_from_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.genres_missing_from_dictionary(*_terms_and_genres(spark, data_dir))


def genre_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.genre_spelling_variants(*_terms_and_genres(spark, data_dir))


def approx_genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_genre_count(tables.artist_terms(spark, data_dir))


def approx_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_names(tables.artist_terms(spark, data_dir))


def approx_distinct_performers_per_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = events.flatten_performances(tables.event_pages(spark, data_dir))
    return estimates.approx_distinct_performers(perf)
