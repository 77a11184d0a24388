"""Keep the genre dictionary current while raw term files stream in.

The state is one row per genre: where it was first seen in the order of artist, file,
line and position.  Batches merge by the minimum, so neither the order of arrival nor
a replayed batch matters, and files already handled are never read again.  Numbers
follow from the state, as a late file may put its genres first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gigscope import schemas
from gigscope.operators.dictionary import number_genres
from gigscope.operators.terms import first_seen_genres
from gigscope.sources import sinks
from gigscope.streaming.common import read_stream

STATE_SCHEMA = "genre STRING, first_seen STRUCT<artist_id: STRING, file_name: STRING, line_no: INT, pos: INT>"


def read_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest committed state; empty before the first batch."""
    version = sinks.VersionedTable(spark, f"{out_dir}/state").latest()
    return spark.read.schema(STATE_SCHEMA).parquet(f"{version}/genres") if version else spark.createDataFrame([], STATE_SCHEMA)


def state_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = sinks.VersionedTable(spark, f"{out_dir}/state")
        merged = read_state(spark, out_dir).unionByName(first_seen_genres(batch)).groupBy("genre").agg(F.min("first_seen").alias("first_seen"))
        version = table.next_version()
        sinks.write_parquet(merged, f"{version}/genres")
        table.commit(version)
    return write


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    files = read_stream(spark, schemas.TERM_FILES, source_dir, max_files_per_trigger)
    writer = files.writeStream.foreachBatch(state_writer(out_dir)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_dictionary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The dictionary of all files handled so far: ``genre`` and ``genre_idx``."""
    return number_genres(read_state(spark, out_dir))
