"""Land event pages as fetches stream in; a newer fetch of a page replaces the landed one.

Every micro-batch first notes its fetches in a narrow index, then lands those of
its pages that are the latest fetch of their key so far.  An older fetch that
arrives late is only counted, and a replayed batch lands the same documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gigscope import schemas
from gigscope.functions.columns import length_or_zero, metro_key
from gigscope.operators.events import PAGE_KEY, landed_winners
from gigscope.sources import files, sinks
from gigscope.streaming.common import UpdateLog, read_stream

FETCH_SCHEMA = "metro_tag STRING, page INT, page_id BIGINT, fetched_at TIMESTAMP, n_events INT, crawl_id BIGINT"


def fetch_log(out_dir: str) -> UpdateLog:
    """Every fetch seen so far, once, without its page."""
    return UpdateLog(f"{out_dir}/fetches", FETCH_SCHEMA, lambda rows: rows.dropDuplicates([*PAGE_KEY, "page_id"]))


def read_fetches(spark: SparkSession, out_dir: str) -> DataFrame:
    log = fetch_log(out_dir)
    return log.compact(log.read(spark)).drop("batch_id")


def page_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        fetch_log(out_dir).append(batch.select(*PAGE_KEY, "page_id", "fetched_at",
                                               length_or_zero("resultsPage.results.event").cast("int").alias("n_events")), batch_id)
        known = read_fetches(batch.sparkSession, out_dir).join(batch.select(*PAGE_KEY).distinct(), PAGE_KEY, "left_semi")
        newest = batch.join(landed_winners(known).select("page_id"), "page_id", "left_semi")
        sinks.land_pages(newest, f"{out_dir}/pages")
    return write


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    pages = read_stream(spark, schemas.EVENT_PAGES, source_dir, max_files_per_trigger)
    writer = pages.writeStream.foreachBatch(page_writer(out_dir)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landing(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per page key, the landed fetch, its event count and how often the key was fetched."""
    fetches = read_fetches(spark, out_dir)
    return (landed_winners(fetches).join(fetches.select("page_id", "n_events"), "page_id")
            .select(*PAGE_KEY, metro_key("metro_tag").alias("metro_key"), "page_id", "fetched_at", "n_events", "n_fetches"))


def read_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed pages, in the columns of the event pages."""
    return files.scan_event_pages(spark, f"{out_dir}/pages")
