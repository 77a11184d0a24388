"""Key-based upserts of serving tables, written as new versions.

Parquet has no in-place update, so an upsert is ``old rows whose key is not
among the new rows`` plus ``the new rows``, written to a fresh version.  Only
partitions with changed rows need it; when the new rows are already present
exactly, no version is written at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def upsert(current: DataFrame, new_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` not keyed in ``new_rows``, plus ``new_rows`` (same columns)."""
    kept = current.join(new_rows.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(new_rows.select(*current.columns))


def _same(a: F.Column, b: F.Column, kind: T.DataType) -> F.Column:
    """Equal values; maps of doubles may differ by rounding, which depends on the order of sums."""
    if not isinstance(kind, T.MapType):
        return a.eqNullSafe(b)
    left, right = F.array_sort(F.map_entries(a)), F.array_sort(F.map_entries(b))
    close = F.zip_with(left, right, lambda x, y: F.coalesce((x["key"] == y["key"]) & (
        F.abs(x["value"] - y["value"]) <= 1e-9 * F.greatest(F.abs(x["value"]), F.abs(y["value"]))), F.lit(False)))
    return F.coalesce(F.forall(close, lambda same: same), a.isNull() & b.isNull())


def changed_rows(current: DataFrame, new_rows: DataFrame, keys: list[str]) -> DataFrame:
    """New rows that are missing from ``current`` or differ from the row with their key."""
    values = [f for f in current.schema if f.name not in keys]
    stored = current.select(*keys, F.struct(*(F.col(f.name) for f in values)).alias("_stored"))
    same = F.col("_stored").isNotNull()
    for field in values:
        same = same & _same(F.col(field.name), F.col("_stored")[field.name], field.dataType)
    return new_rows.join(stored, keys, "left").where(~same).drop("_stored")


def changes_anything(current: DataFrame, new_rows: DataFrame, keys: list[str]) -> bool:
    return not changed_rows(current, new_rows, keys).isEmpty()
