"""Resumable flattening of raw term files in fetch-time batches.

Files are taken in batches of increasing ``fetched_at`` (one batch per time
bucket, so files fetched at the same instant share a batch).  Each batch
writes its flat rows into a fresh folder and *then* appends the names of its
files to a ledger.  The dataset is the rows whose (file, batch) pair is in the
ledger, so a stop at any moment leaves either a committed batch or rows that
are never read; the next run skips every file in the ledger and picks up the
rest, including files that arrived in the meantime.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigscope import storage
from gigscope.operators import terms
from gigscope.session import new_run_dir
from gigscope.sources import tables

LEDGER_SCHEMA = "file_name STRING, batch_id STRING"
ROWS_SCHEMA = ("artist_id STRING, line_no INT, pos INT, genre STRING, frequency DOUBLE, weight DOUBLE, "
               "file_name STRING, batch_id STRING")
FLAT_COLUMNS = ["artist_id", "line_no", "pos", "genre", "frequency", "weight"]


def _ledger(spark: SparkSession, target: str) -> DataFrame | None:
    path = f"{target}/ledger"
    if not storage.list_children(spark, path):
        return None
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def flatten_in_batches(files: DataFrame, target: str, bucket: str = "week",
                       max_batches: int | None = None) -> int:
    """Flatten pending files into ``target`` batch by batch; returns the number of batches done.

    ``max_batches`` stops early (as a stop between batches would).
    """
    spark = files.sparkSession
    ledger = _ledger(spark, target)
    pending = files if ledger is None else files.join(ledger.select("file_name"), "file_name", "left_anti")
    start = F.date_trunc(bucket, "fetched_at").alias("start")
    buckets = pending.select(start).distinct().select("start", (F.col("start") + F.expr(f"interval 1 {bucket}")).alias("end")) \
                     .orderBy("start").collect()
    done = 0
    for b, end in buckets:
        if max_batches is not None and done >= max_batches:
            break
        batch_id = f"{b:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        batch_files = pending.where((F.col("fetched_at") >= F.lit(b)) & (F.col("fetched_at") < F.lit(end)))
        rows = terms.flatten_term_files(batch_files.select("file_name", "content"), keep_file=True)
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("errorifexists") \
            .parquet(f"{target}/rows/batch={batch_id}")
        batch_files.select("file_name", F.lit(batch_id).alias("batch_id")).write.mode("errorifexists") \
            .parquet(f"{target}/ledger/batch={batch_id}")
        done += 1
    return done


def read_flattened(spark: SparkSession, target: str) -> DataFrame:
    """The committed flat rows of ``target``: those whose (file, batch) is in the ledger."""
    ledger = _ledger(spark, target)
    if ledger is None:
        return spark.createDataFrame([], ROWS_SCHEMA).select(*FLAT_COLUMNS)
    rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{target}/rows")
    return rows.join(ledger, ["file_name", "batch_id"], "left_semi").select(*FLAT_COLUMNS)


def resume_flatten_term_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Flatten all term files in fetch-time batches into a resumable dataset and return it.

    A run on the ``target`` of an earlier one goes on where that stopped.
    """
    target = target or new_run_dir(spark, "resume_flatten_term_files")
    flatten_in_batches(tables.term_files(spark, data_dir), target)
    return read_flattened(spark, target)
