"""Resumable flattening: stops between batches and new arrivals lose and repeat nothing."""

from datetime import timedelta

from pyspark.sql import functions as F

from gigscope import schemas
from gigscope.operators import terms
from gigscope.plans import incremental
from gigscope.sources import tables
from tests import fixtures
from tests.compare import spark_rows


def test_resume_after_stops_equals_one_pass(spark, sf001, tmp_path):
    files = tables.term_files(spark, sf001)
    target = str(tmp_path / "flat")
    # Stop after two batches, then after three more, then finish.
    assert incremental.flatten_in_batches(files, target, max_batches=2) == 2
    assert incremental.flatten_in_batches(files, target, max_batches=3) == 3
    incremental.flatten_in_batches(files, target)
    assert incremental.flatten_in_batches(files, target) == 0
    got = sorted(spark_rows(incremental.read_flattened(spark, target)))
    want = sorted(spark_rows(terms.flatten_term_files(files)))
    assert got == want


def test_files_arriving_between_runs_are_picked_up(spark, tmp_path):
    target = str(tmp_path / "flat")
    files = fixtures.term_files(spark)
    early = files.where(F.col("file_name") < "artist_3")
    incremental.flatten_in_batches(early, target)
    # A file fetched earlier than the finished batches arrives late.
    late_row = [("artist_7.txt", fixtures.T0 - timedelta(days=30),
                 fixtures.response(0, "Success", [("rock", 0.5, 0.5)]))]
    late = spark.createDataFrame(late_row, schemas.TERM_FILES)
    incremental.flatten_in_batches(files.unionByName(late), target)
    got = sorted((r.artist_id, r.pos, r.genre) for r in incremental.read_flattened(spark, target).collect())
    assert got == [("1", 0, "rock"), ("1", 1, "jazz"), ("2", 0, "jazz"), ("2", 1, "pop"), ("2", 2, "jazz"),
                   ("6", 0, "polka"), ("7", 0, "rock")]


def test_uncommitted_batch_rows_are_invisible(spark, tmp_path):
    target = str(tmp_path / "flat")
    files = fixtures.term_files(spark)
    # Rows written by a run that stopped before recording its ledger entry.
    orphan = terms.flatten_term_files(files, keep_file=True).withColumn("batch_id", F.lit("stopped-run"))
    orphan.write.parquet(f"{target}/rows/batch=stopped-run")
    assert incremental.read_flattened(spark, target).count() == 0
    incremental.flatten_in_batches(files, target)
    assert incremental.read_flattened(spark, target).count() == 6
