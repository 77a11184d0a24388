"""Tick roll-up jobs: bars, their text lines and the quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigscope.operators import ticks as T
from gigscope.session import new_run_dir
from gigscope.sources import sinks, tables


def roll_up_ticks_30min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the tick lines up into bars; write the sorted text lines and the rejected lines.

    Returns the bars ``(slot, avg_price, total_volume)``.
    """
    run = new_run_dir(spark, "roll_up_ticks_30min")
    lines = tables.ticks(spark, data_dir)
    bars = sinks.materialize(T.roll_up_ticks(lines), f"{run}/bars")
    sinks.write_parquet(T.bad_ticks(lines), f"{run}/quarantine")
    sinks.write_text_lines(T.bar_lines(bars), f"{run}/bar_text", "slot")
    return bars


def tick_bar_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of the bars, written in ascending slot order and read back."""
    run = new_run_dir(spark, "tick_bar_text")
    path = f"{run}/bar_text"
    sinks.write_text_lines(T.bar_lines(T.roll_up_ticks(tables.ticks(spark, data_dir))), path, "slot")
    return spark.read.text(path).withColumnRenamed("value", "line")


def quarantine_bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the roll-up rejects, with the reason, written to a quarantine folder."""
    run = new_run_dir(spark, "quarantine_bad_ticks")
    return sinks.materialize(T.bad_ticks(tables.ticks(spark, data_dir)), f"{run}/quarantine")
