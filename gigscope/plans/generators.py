"""Generator jobs: load-test term rows, prototype genre profiles, prototype venue events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigscope.operators import synthetic
from gigscope.session import new_run_dir
from gigscope.sources import sinks, tables

DEFAULT_DRAWS = 900_000
PROFILE_LIST_SIZE = 20
EVENTS_PER_PAGE = 100


def generate_artist_terms(spark: SparkSession, data_dir: str, n_draws: int = DEFAULT_DRAWS,
                          seed: int = 42) -> DataFrame:
    """Generate load-test term rows from the dictionary and write them as JSON lines."""
    genres = tables.genres(spark, data_dir)
    rows = synthetic.generate_artist_terms(spark, genres, n_draws, seed, genres.count())
    run = new_run_dir(spark, "generate_artist_terms")
    table = sinks.materialize(rows, f"{run}/rows")
    sinks.write_flat_terms_json(table, f"{run}/artist_terms_json")
    return table


def generate_genre_profiles(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Six of the twenty lowest-indexed genres for every artist of the term history."""
    short = [r["genre"] for r in tables.genres(spark, data_dir).orderBy("genre_idx")
             .limit(PROFILE_LIST_SIZE).collect()]
    artists = tables.artist_terms(spark, data_dir).select(F.col("id").alias("artist_id")).distinct()
    return synthetic.generate_genre_profiles(artists, short, seed)


def generate_venue_events(spark: SparkSession, data_dir: str, n_venues: int = 10,
                          n_events: int = 100, city: str = "Springfield", metro_id: int = 1,
                          seed: int = 42) -> DataFrame:
    """Invent venues with events drawn from the term history's artists; write them as pages."""
    artists = tables.artist_terms(spark, data_dir).select(F.col("id").alias("artist_id")).distinct()
    rows = synthetic.generate_venue_events(spark, artists, n_venues, n_events, city, seed)
    run = new_run_dir(spark, "generate_venue_events")
    table = sinks.materialize(rows, f"{run}/events")
    pages = (synthetic.events_as_pages(table, metro_id, city)
             .withColumn("page", (F.col("event.id") % n_events / EVENTS_PER_PAGE).cast("int") + 1)
             .groupBy("venue_id", "page")
             .agg(F.array_sort(F.collect_list("event"),
                               lambda a, b: F.when(a["id"] < b["id"], -1)
                                             .when(a["id"] > b["id"], 1).otherwise(0)).alias("event")))
    (pages.select("venue_id", "page",
                  F.struct(F.struct(F.col("event").alias("event")).alias("results")).alias("resultsPage"))
          .write.mode("errorifexists").json(f"{run}/event_pages_json"))
    return table
