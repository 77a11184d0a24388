"""Price ticks -> 30-minute bars of mean price and total volume.

Lines are ``yyyyMMdd HHmmss;price;volume``.  Invalid lines are set aside with
the reason instead of failing the job.  The slot is the time with the minute
floored to 00 or 30 and seconds zeroed, kept as text in the same form, so no
time zone is involved.  Prices are summed as exact decimals and volumes in 64
bits; the bar mean is therefore independent of line order and partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigscope.functions.columns import tick_fields


def parse_ticks(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid), ``slot``, ``price`` (decimal) and ``volume`` to each line."""
    f = tick_fields("line")
    return lines.select("line", f["reason"].alias("reason"), f["slot"].alias("slot"),
                        f["price"].alias("price"), f["rough_price"].alias("rough_price"), f["volume"].alias("volume"))


def bad_ticks(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first reason: fields, timestamp, price or volume."""
    return parse_ticks(lines).where(F.col("reason").isNotNull()).select("line", "reason")


def slot_partials(parsed: DataFrame) -> DataFrame:
    """Per slot: exact price sum, line count and 64-bit volume sum of valid lines."""
    return (parsed.where(F.col("reason").isNull())
                  .groupBy("slot")
                  .agg(F.sum("price").alias("price_sum"), F.count("price").alias("n_exact"),
                       F.sum("rough_price").alias("rough_sum"), F.count("*").alias("n"),
                       F.sum(F.col("volume").cast("bigint")).alias("total_volume")))


def finish_bars(partials: DataFrame) -> DataFrame:
    """Mean price and total volume; a slot with a price too long for exact sums uses doubles."""
    total = F.when(F.col("n_exact") == F.col("n"), F.col("price_sum").cast("double")).otherwise(F.col("rough_sum"))
    return partials.select("slot", (total / F.col("n")).alias("avg_price"),
                           F.col("total_volume").cast("bigint").alias("total_volume"))


def roll_up_ticks(lines: DataFrame) -> DataFrame:
    """One bar per slot with at least one valid line: ``(slot, avg_price, total_volume)``."""
    return finish_bars(slot_partials(parse_ticks(lines)))


@F.pandas_udf(T.StringType())
def shortest_decimal(values: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back as the same double, never in exponent form."""
    return values.map(lambda v: None if pd.isna(v) else
                      np.format_float_positional(v, unique=True, trim="0"))


def bar_lines(bars: DataFrame) -> DataFrame:
    """``(slot,avg_price,total_volume)`` text lines, with the slot kept for ordering."""
    line = F.concat(F.lit("("), F.col("slot"), F.lit(","), shortest_decimal("avg_price"), F.lit(","),
                    F.col("total_volume").cast("string"), F.lit(")"))
    return bars.select("slot", line.alias("line"))
