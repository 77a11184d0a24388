"""Maintain 30-minute bars while tick lines stream in, late lines included.

The slot aggregate (exact price sum, count, 64-bit volume) lives in Spark's
state store without a watermark, so a line updates its slot however late it
arrives; the state holds one row per slot.  Updated slots are appended to
a compacted log; the bars are the newest row per slot.  Bad lines go to a
quarantine through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gigscope import schemas
from gigscope.operators.ticks import finish_bars, parse_ticks, slot_partials
from gigscope.streaming.common import UpdateLog, newest_rows, read_stream

UPDATES_SCHEMA = "slot STRING, price_sum DECIMAL(38,18), n_exact BIGINT, rough_sum DOUBLE, n BIGINT, total_volume BIGINT"


def bar_log(out_dir: str) -> UpdateLog:
    """Updated slots; only the newest row of a slot counts."""
    return UpdateLog(f"{out_dir}/bar_updates", UPDATES_SCHEMA, lambda rows: newest_rows(rows, ["slot"]))


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_root: str,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    lines = read_stream(spark, schemas.TICKS, source_dir, max_files_per_trigger)
    parsed = parse_ticks(lines)
    bad = (parsed.where(F.col("reason").isNotNull()).select("line", "reason")
           .writeStream.format("parquet").outputMode("append")
           .option("checkpointLocation", f"{checkpoint_root}/quarantine"))
    bars = (slot_partials(parsed).writeStream.outputMode("update")
            .foreachBatch(bar_log(out_dir).append)
            .option("checkpointLocation", f"{checkpoint_root}/bars"))
    if available_now:
        bad, bars = bad.trigger(availableNow=True), bars.trigger(availableNow=True)
    return [bad.start(f"{out_dir}/quarantine"), bars.start()]


def read_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    return finish_bars(newest_rows(bar_log(out_dir).read(spark), ["slot"]))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("line STRING, reason STRING").parquet(f"{out_dir}/quarantine")
