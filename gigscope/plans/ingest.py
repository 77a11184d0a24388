"""Preparation jobs: raw term files to flat rows and dictionary, event pages to landed pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigscope.functions.columns import tick_fields
from gigscope.operators import dictionary, events, terms
from gigscope.session import new_run_dir
from gigscope.sources import files, sinks, tables

FLAT_TERM_SCHEMA = "artist_id STRING, line_no INT, pos INT, genre STRING, frequency DOUBLE, weight DOUBLE"


def flatten_term_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw term files and write them as a JSON-lines term dataset.

    Returns the flat rows with line and position, which the JSON shape
    (frequency, id, name, weight) does not carry.
    """
    run = new_run_dir(spark, "flatten_term_files")
    flat = sinks.materialize(terms.flatten_term_files(tables.term_files(spark, data_dir)), f"{run}/flat")
    sinks.write_flat_terms_json(flat, f"{run}/artist_terms_json")
    return flat


def term_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw term file; files set aside are written with their outcome."""
    run = new_run_dir(spark, "term_file_outcomes")
    raw = tables.term_files(spark, data_dir)
    out = sinks.materialize(terms.term_file_outcomes(raw), f"{run}/outcomes")
    aside = raw.join(out.where(F.col("outcome").isin("derived", "malformed", "failed_status")),
                       "file_name")
    sinks.write_parquet(aside.select("file_name", "outcome", "fetched_at", "content"), f"{run}/set_aside",
                        partition_by=["outcome"])
    return out


def build_genre_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dictionary from raw files and write it as headerless CSV in index order."""
    run = new_run_dir(spark, "build_genre_dictionary")
    built = dictionary.build_genre_dictionary(tables.term_files(spark, data_dir))
    table = sinks.materialize(built, f"{run}/dictionary")
    sinks.write_dictionary_csv(table, f"{run}/genres_csv")
    return table


def genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many genres the dictionary built from the raw files would have."""
    return dictionary.genre_count(terms.first_seen_genres(tables.term_files(spark, data_dir)))


def extend_genre_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen term names to the supplied dictionary and write it as CSV in index order."""
    run = new_run_dir(spark, "extend_genre_dictionary")
    genres = tables.genres(spark, data_dir)
    extended = dictionary.extend_genre_dictionary(genres, tables.artist_terms(spark, data_dir),
                                                  genres.count())
    table = sinks.materialize(extended, f"{run}/extended")
    sinks.write_dictionary_csv(table, f"{run}/genres_csv")
    return table


def first_performers_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.first_performers_to_fetch(tables.event_pages(spark, data_dir),
                                            tables.term_files(spark, data_dir))


def land_event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest fetch of each page as a JSON document; return the landing summary."""
    run = new_run_dir(spark, "land_event_pages")
    pages = tables.event_pages(spark, data_dir)
    summary = sinks.materialize(events.land_summary(pages), f"{run}/landed_index")
    sinks.land_pages(events.landed_pages(pages), f"{run}/pages")
    return summary


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.flatten_events(tables.event_pages(spark, data_dir))


def flatten_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.flatten_performances(tables.event_pages(spark, data_dir))


def venue_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.venue_lineups(tables.event_pages(spark, data_dir))


def event_page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_page_quality(tables.event_pages(spark, data_dir))


def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.repeated_events(tables.event_pages(spark, data_dir))


def venue_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.venue_attribute_conflicts(tables.event_pages(spark, data_dir))


def write_model_inputs(responses: DataFrame, target: str) -> None:
    """Write the terms and the dictionary found in raw term files as tables under ``target``.

    Both are also written in their exchange formats, JSON lines and headerless CSV.
    """
    flat = terms.flatten_term_files(responses).select(
        F.col("artist_id").alias("id"), F.col("genre").alias("name"), "frequency", "weight")
    history = sinks.materialize(flat, tables.table_path(target, "artist_terms"))
    sinks.write_flat_terms_json(history.withColumnRenamed("id", "artist_id"), f"{target}/artist_terms_json")
    genres = sinks.materialize(dictionary.build_genre_dictionary(responses), tables.table_path(target, "genres"))
    sinks.write_dictionary_csv(genres, f"{target}/genres_csv")


def import_raw_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Turn raw folders into the tables that all other jobs read; returns their names and row counts.

    ``data_dir`` holds ``term_files`` with raw responses and ``event_pages`` with
    landed pages.  The tables go to ``target``, or to a new folder.
    """
    target = target or new_run_dir(spark, "import_raw_files")
    stored = sinks.materialize(files.scan_term_responses(spark, f"{data_dir}/term_files"), tables.table_path(target, "term_files"))
    sinks.write_parquet(files.scan_event_pages(spark, f"{data_dir}/event_pages"), tables.table_path(target, "event_pages"))
    write_model_inputs(stored, target)
    counts = [tables.read_table(spark, target, name).agg(F.lit(name).alias("name"), F.count("*").alias("n_rows"))
              for name in ("term_files", "event_pages", "artist_terms", "genres")]
    return reduce(DataFrame.unionByName, counts)


def prepared_records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Records of prepared files by table name, each with ``reason``: null, or why it can't be loaded.

    ``record`` is the record's text.  ``data_dir`` has the folders ``artist_terms``
    (JSON lines), ``genres`` (headerless CSV) and ``ticks`` (lines).
    """
    def judged(rows: DataFrame, key: str) -> DataFrame:
        fields = [c for c in rows.columns if c != files.CORRUPT]
        broken = F.col(files.CORRUPT)
        reason = F.when(broken.isNotNull(), "unreadable").when(F.col(key).isNull(), f"no {key}")
        return rows.select(*fields, reason.alias("reason"), F.coalesce(broken, F.to_json(F.struct(*fields))).alias("record"))

    tick = tick_fields("line")
    lines = files.scan_ticks(spark, f"{data_dir}/ticks").select(
        "line", tick["time"].alias("time"), tick["rough_price"].alias("price"), tick["volume"].alias("volume"),
        tick["reason"].alias("reason"), F.col("line").alias("record"))
    return {"artist_terms": judged(files.scan_artist_terms(spark, f"{data_dir}/artist_terms", keep_corrupt=True), "id"),
            "genres": judged(files.scan_genre_dictionary(spark, f"{data_dir}/genres", keep_corrupt=True), "genre_idx"), "ticks": lines}


def import_prepared_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load folders of flat terms, a dictionary and tick lines into the tables that other jobs read.

    Records that can't be read, terms without id and dictionary entries without
    index go to the folder ``quarantine`` with the reason.  The tables go to
    ``target``, or to a new folder.  Returns how many records of each were loaded,
    how many of these differ, and how many were rejected.
    """
    target, counts = target or new_run_dir(spark, "import_prepared_files"), []
    datasets = {"artist_terms": "terms", "genres": "dictionary", "ticks": "ticks"}
    for name, records in prepared_records(spark, data_dir).items():
        loaded = sinks.materialize(records.where("reason IS NULL").drop("reason", "record"), tables.table_path(target, name))
        aside = sinks.materialize(records.where("reason IS NOT NULL").select("record", "reason"), f"{target}/quarantine/{name}")
        values = [c for c in loaded.columns if c != "line"]
        counts.append(loaded.groupBy(*values).agg(F.count("*").alias("n")).agg(
            F.lit(datasets[name]).alias("dataset"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_loaded"),
            F.count("*").alias("n_distinct"), F.lit(aside.count()).cast("long").alias("n_rejected")))
    return reduce(DataFrame.unionByName, counts)
