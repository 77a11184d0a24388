"""Flatten raw term files as they arrive into an append-only flat-term dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gigscope import schemas
from gigscope.operators.terms import flatten_term_files
from gigscope.streaming.common import read_stream

FLAT_SCHEMA = "artist_id STRING, line_no INT, pos INT, genre STRING, frequency DOUBLE, weight DOUBLE"


def start(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; the file sink commits each micro-batch exactly once."""
    files = read_stream(spark, schemas.TERM_FILES, source_dir, max_files_per_trigger)
    writer = (flatten_term_files(files).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)


def read_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema(FLAT_SCHEMA).parquet(sink_dir)
