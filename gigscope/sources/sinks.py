"""Writers: flat term datasets, the dictionary, landed pages, versioned tables, tick bars.

Tables that readers query while a job rewrites them are *versioned*: every run
writes a brand-new ``v=NNNNNN`` folder and commits it with a marker file only
after all of its parts are written.  Readers take the newest committed
version, so a stopped run leaves nothing visible and the next run simply
takes a higher number.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigscope import storage
from gigscope.functions.columns import metro_key
from gigscope.operators import merge
from gigscope.schemas import DICTIONARY_CSV, LANDED_JSON

COMMIT_MARKER = "_COMMITTED"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  cluster_by: list[str] | None = None) -> None:
    """Write a new Parquet dataset.

    ``cluster_by`` hash-partitions by the key and sorts within files, so point
    lookups by key touch few row groups.
    """
    out = df
    if cluster_by:
        out = out.repartition(*cluster_by).sortWithinPartitions(*cluster_by)
    elif partition_by:
        out = rebalanced(out, partition_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def rebalanced(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group rows by the folder keys of a partitioned write, in evenly sized tasks.

    Adaptive execution splits a hot key (one metro may hold a third of the
    rows) over several tasks and merges small ones, so a write makes few
    files per folder without any task holding a whole hot folder.
    """
    return df.hint("rebalance", *keys)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a dataset with the schema it was written with (partition columns keep their type)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table, cutting the lineage."""
    write_parquet(df, path, partition_by, cluster_by)
    return read_parquet(df.sparkSession, path, df.schema)


def write_flat_terms_json(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Flat term rows as JSON lines with keys frequency, id, name, weight."""
    out = rows.select(F.col("frequency"), F.col("artist_id").alias("id"),
                      F.col("genre").alias("name") if "genre" in rows.columns else F.col("name"),
                      F.col("weight"))
    out.write.mode(mode).json(path)


def write_dictionary_csv(dictionary: DataFrame, path: str) -> None:
    """Headerless ``genre,genre_idx`` CSV with standard quoting, in index order.

    A global sort range-partitions the rows; part files follow index order.
    """
    (dictionary.select("genre", "genre_idx").orderBy("genre_idx")
               .write.mode("errorifexists").options(**DICTIONARY_CSV)
               .csv(path))


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema("genre STRING, genre_idx INT").options(**DICTIONARY_CSV)
                 .csv(path))


def write_text_lines(lines: DataFrame, path: str, order_by: str) -> None:
    """Write one text line per row, globally sorted by ``order_by`` across part files."""
    lines.orderBy(order_by).select("line").write.mode("errorifexists").text(path)


def land_pages(landed: DataFrame, path: str) -> None:
    """Write each landed page as one JSON document under crawl_id / metro_key / page.

    ``landed`` has the columns of the event pages, one row per page, so the task
    holding a page writes its only file and the layout needs no shuffle.
    In a folder that exists, dynamic partition overwrite replaces only the page folders
    this run brings.  A new one has nothing to replace, so tasks put their files in place
    themselves and the driver doesn't move every page folder, one after the other.
    """
    out = landed.select("crawl_id", metro_key("metro_tag").alias("metro_key"), "page",
                        "page_id", "metro_tag", "fetched_at", "resultsPage")
    writer = out.write.options(**LANDED_JSON).option("mapreduce.fileoutputcommitter.algorithm.version", "2") \
                .partitionBy("crawl_id", "metro_key", "page")
    if storage.exists(out.sparkSession, path):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.json(path)


class VersionedTable:
    """A folder of committed versions ``v=000001``, ``v=000002``, ... of one or more datasets."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> tuple[list[int], list[int]]:
        all_nums, committed = [], []
        for name in storage.list_children(self.spark, self.root):
            if name.startswith("v=") and name[2:].isdigit():
                n = int(name[2:])
                all_nums.append(n)
                if storage.exists(self.spark, f"{self.root}/{name}/{COMMIT_MARKER}"):
                    committed.append(n)
        return sorted(all_nums), sorted(committed)

    def path(self, number: int) -> str:
        return f"{self.root}/v={number:06d}"

    def committed(self) -> list[str]:
        """Folders of all committed versions, oldest first."""
        return [self.path(number) for number in self._numbers()[1]]

    def latest(self) -> str | None:
        """Folder of the newest committed version, or None when there is none."""
        _, committed = self._numbers()
        return self.path(committed[-1]) if committed else None

    def next_versions(self, n: int) -> list[str]:
        """``n`` fresh folders numbered above every existing one, committed or not."""
        all_nums, _ = self._numbers()
        first = (all_nums[-1] if all_nums else 0) + 1
        return [self.path(number) for number in range(first, first + n)]

    def next_version(self) -> str:
        return self.next_versions(1)[0]

    def commit(self, version_path: str) -> None:
        storage.write_marker(self.spark, f"{version_path}/{COMMIT_MARKER}", "ok")


class SharedTable(VersionedTable):
    """Versions of one table that share the partitions which an update leaves alone.

    A version holds only the partitions that it changed, and a manifest that names the
    version of every partition.  ``part`` is the partition column, a string that is
    never null; its number of values must suit a manifest of one line each.
    """

    MAX_LIVE = 16  # versions that a reader has to open; an update takes over what older ones hold

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: str):
        super().__init__(spark, root)
        self.schema, self.part = schema, part

    def manifest(self) -> dict[str, str]:
        """Partition value -> folder of the version that holds its rows; empty without a version."""
        version = self.latest()
        if version is None:
            return {}
        return json.loads(self.spark.read.text(f"{version}/manifest.json", wholetext=True).first()[0])

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """The newest version, or only its partitions ``parts``."""
        by_version: dict[str, list[str]] = {}
        for part, version in self.manifest().items():
            if parts is None or part in parts:
                by_version.setdefault(version, []).append(part)
        frames = [read_parquet(self.spark, f"{self.root}/{version}/data", self.schema).where(F.col(self.part).isin(found))
                  for version, found in sorted(by_version.items())]
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, parts: set[str]) -> None:
        """Commit a version in which ``rows`` take the place of the partitions ``parts``."""
        version = self.next_version()
        write_parquet(rows, f"{version}/data", partition_by=[self.part])
        own = version.rsplit("/", 1)[1]
        manifest = {**self.manifest(), **dict.fromkeys(parts, own)}
        storage.write_marker(self.spark, f"{version}/manifest.json", json.dumps(manifest))
        self.commit(version)

    def upsert(self, new_rows: DataFrame, keys: list[str]) -> None:
        """Merge ``new_rows`` by ``keys``, which include or determine the partition.

        Only partitions with a new or changed row are read in full and written;
        without any, no version is.
        """
        def values(df: DataFrame) -> set[str]:
            return {row[0] for row in df.select(self.part).distinct().collect()}

        brought, manifest = values(new_rows), self.manifest()
        changed = values(merge.changed_rows(self.read(brought), new_rows, keys))
        if not changed:
            return
        live = sorted({version for part, version in manifest.items() if part not in changed})
        changed |= {part for part, version in manifest.items() if version in live[:max(0, len(live) + 1 - self.MAX_LIVE)]}
        replaced = merge.upsert(self.read(changed), new_rows.where(F.col(self.part).isin(list(changed))), keys)
        self.write(replaced, changed)
