"""Helpers shared by the streams: logs of per-batch rows and their readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gigscope import storage
from gigscope.sources import sinks


class UpdateLog:
    """Rows appended by micro-batches, compacted every ``every`` batches.

    An epoch holds a base and the rows appended since.  ``compact`` turns everything
    read so far into the rows that still count, which become the base of the next
    epoch.  Readers open the newest epoch only, so reading does not grow with the
    number of batches.  An epoch counts once its base is complete.

    Rows carry ``batch_id``.  A replayed batch is appended again: ``compact`` and the
    readers must treat identical rows of one batch as one.
    """

    def __init__(self, path: str, schema: str, compact: Callable[[DataFrame], DataFrame], every: int = 32):
        self.path, self.schema, self.compact, self.every = path, f"{schema}, batch_id BIGINT", compact, every

    def append(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        epochs = sinks.VersionedTable(spark, self.path)
        latest = epochs.latest()
        if latest is None or len(storage.list_children(spark, f"{latest}/updates")) >= self.every:
            base, latest = self.read(spark), epochs.next_version()
            self.compact(base).write.parquet(f"{latest}/base")
            epochs.commit(latest)
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{latest}/updates/{batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The base of the newest epoch and what was appended since."""
        latest = sinks.VersionedTable(spark, self.path).latest()
        if latest is None:
            return spark.createDataFrame([], self.schema)
        updates = [f"{latest}/updates/{name}" for name in storage.list_children(spark, f"{latest}/updates") if name.isdigit()]
        return spark.read.schema(self.schema).parquet(f"{latest}/base", *updates)


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id per key (replayed batches hold identical rows)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name} failed: {exc}")


def read_stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
