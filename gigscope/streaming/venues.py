"""Maintain venue genre vectors while event pages stream in.

Each micro-batch records (a) which fetch it saw for each page key and (b)
that fetch's per-venue contribution -- booking weights joined with the static
artist vectors and summed per page.  The venue vectors are the contributions
of the landed fetch of every page, summed: a re-fetched page replaces its
earlier contribution, an older fetch arriving late changes nothing, and a
replayed batch is de-duplicated by fetch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gigscope import schemas
from gigscope.operators.events import PAGE_KEY, performances_of
from gigscope.operators.vectors import venue_vectors_from
from gigscope.streaming.common import UpdateLog, read_stream

FETCH_SCHEMA = "crawl_id BIGINT, metro_tag STRING, page INT, page_id BIGINT, fetched_at TIMESTAMP"
CONTRIB_SCHEMA = "page_id BIGINT, metro_id STRING, venue_id STRING, genre_idx INT, value DOUBLE"
CONTRIB_KEY = ["page_id", "metro_id", "venue_id", "genre_idx"]


def _occurrences(pages: DataFrame) -> DataFrame:
    exploded = pages.select("page_id", "crawl_id",
                            F.posexplode("resultsPage.results.event").alias("pos", "event"))
    return exploded.select(
        "page_id", "crawl_id", "pos", "event", F.col("event.id").alias("event_id"),
        F.col("event.venue.metroArea.id").cast("string").alias("metro_id"),
        F.col("event.venue.id").cast("string").alias("venue_id"),
    ).where(F.col("metro_id").isNotNull() & F.col("venue_id").isNotNull())


def fetch_log(out_dir: str) -> UpdateLog:
    """Fetches seen for each page key; only the landed one counts."""
    return UpdateLog(f"{out_dir}/fetches", FETCH_SCHEMA, lambda rows: rows.join(_landed(rows), "page_id", "left_semi"))


def contribution_log(out_dir: str) -> UpdateLog:
    """What each fetch adds to the venue vectors; superseded fetches no longer count.

    The fetches of a batch are logged before its contributions, so every page here is known there.
    """
    def current(rows: DataFrame) -> DataFrame:
        return rows.join(_landed(fetch_log(out_dir).read(rows.sparkSession)), "page_id", "left_semi").dropDuplicates(CONTRIB_KEY)

    return UpdateLog(f"{out_dir}/contributions", CONTRIB_SCHEMA, current)


def _landed(fetches: DataFrame) -> DataFrame:
    return (fetches.groupBy(*PAGE_KEY).agg(F.max(F.struct("fetched_at", "page_id")).alias("w"))
                   .select(F.col("w.page_id").alias("page_id")))


def contribution_writer(out_dir: str, artist_long: DataFrame):
    def write(batch: DataFrame, batch_id: int) -> None:
        fetch_log(out_dir).append(batch.select(*PAGE_KEY, "page_id", "fetched_at"), batch_id)
        perf = performances_of(_occurrences(batch))
        contrib = venue_vectors_from(perf, artist_long, ["page_id", "metro_id", "venue_id"])
        contribution_log(out_dir).append(contrib, batch_id)
    return write


def start(spark: SparkSession, source_dir: str, artist_long: DataFrame, out_dir: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """``artist_long`` should be a written table, so every micro-batch reads it cheaply."""
    pages = read_stream(spark, schemas.EVENT_PAGES, source_dir, max_files_per_trigger)
    writer = (pages.writeStream.foreachBatch(contribution_writer(out_dir, artist_long))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_vectors(spark: SparkSession, out_dir: str) -> DataFrame:
    log = contribution_log(out_dir)
    return log.compact(log.read(spark)).groupBy("metro_id", "venue_id", "genre_idx").agg(F.sum("value").alias("value"))
