"""Answer recommendation requests as they stream in, against fixed model tables.

The model side is static: the artists' clusters and, per (metro, cluster), the
first five venues.  Each arriving request is a stream-static join away from
its answer; the file sink commits each micro-batch exactly once, so a restart
answers no request twice and loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gigscope import schemas
from gigscope.operators.recommend import recommend_venues
from gigscope.streaming.common import read_stream

RESULT_SCHEMA = ("request_id BIGINT, artist_id STRING, metro_id STRING, rank INT, venue_id STRING, "
                 "venue_name STRING, url STRING, lat DOUBLE, lon DOUBLE")


def start(spark: SparkSession, source_dir: str, artist_clusters: DataFrame, venue_clusters: DataFrame,
          sink_dir: str, checkpoint: str, available_now: bool = True,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    requests = read_stream(spark, schemas.REC_REQUESTS, source_dir, max_files_per_trigger)
    answers = recommend_venues(requests, artist_clusters, venue_clusters)
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_dir)


def read_answers(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema(RESULT_SCHEMA).parquet(sink_dir)
