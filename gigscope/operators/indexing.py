"""Gapless 0-based numbering of a DataFrame in a given order, without one big task.

Range-partition and sort the rows, tag each with ``monotonically_increasing_id``
(partition id in the high bits, position in the low bits), cut the lineage with
a reliable checkpoint so the tags never change, count rows per partition, and
add each partition's running offset.  Only one count per partition reaches the
driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigscope.session import ensure_checkpoint_dir

_LOW_BITS = 33


def with_row_index(df: DataFrame, order: list[Column], name: str = "row_idx") -> DataFrame:
    """Add ``name`` (BIGINT): the row's 0-based rank under ``order`` (which must be total)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = (df.repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_mono"), _LOW_BITS)
    counts = {r["p"]: r["n"] for r in tagged.groupBy(part.alias("p")).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return tagged.drop("_mono").withColumn(name, F.lit(None).cast("bigint"))
    top = max(counts)
    sizes = [counts.get(p, 0) for p in range(top + 1)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    offset_col = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                              (part + 1).cast("int"))
    low = F.col("_mono").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return tagged.withColumn(name, offset_col + low).drop("_mono")
