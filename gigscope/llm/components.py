"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigscope.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``node`` and ``component``.

    ``links`` has the long columns ``a`` and ``b``.  Each step points nodes at the
    smallest neighbour; the number of links never grows, and every step's links
    are written, so lost executors cost one step at most.
    """
    spark, path = links.sparkSession, new_run_dir(links.sparkSession, "components")

    def store(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{path}/{step}")
        stored = spark.read.parquet(f"{path}/{step}")
        return stored, tuple(stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current, seen = store(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    step = 1
    while True:
        # Larger neighbours of a node join its smallest neighbour; then a node's smaller ones do.
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")) \
            .select("l.*").where("a != b").distinct()
        current, now = store(small, step)
        if now == seen:
            return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                current.select("b", "b").distinct())
        seen, step = now, step + 1
