"""Readers of the raw file formats, each with an explicit schema.

These feed the same operators as the Parquet tables: a folder of raw term
files becomes ``(file_name, fetched_at, content)``, flat terms come back as
the term-history columns, event pages as the nested page struct, the
dictionary as ``(genre, genre_idx)`` and ticks as ``(line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigscope import schemas


def scan_term_responses(spark: SparkSession, folder: str, pattern: str = "artist_*.txt") -> DataFrame:
    """Whole raw term files with their base name and modification time as the fetch time."""
    raw = (spark.read.option("wholetext", "true").option("pathGlobFilter", pattern)
                .option("recursiveFileLookup", "true").text(folder))
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_modification_time").alias("fetched_at"),
                      F.col("value").alias("content"))


# In this column, readers that are asked to keep corrupt records give the text of what does not fit, else null.
CORRUPT = "_corrupt_record"


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema, T.StructField(CORRUPT, T.StringType())])


def scan_artist_terms(spark: SparkSession, folder: str, keep_corrupt: bool = False) -> DataFrame:
    """Flat JSON-lines term rows; ``id`` may be written as a string or a number."""
    schema = _with_corrupt(schemas.ARTIST_TERMS) if keep_corrupt else schemas.ARTIST_TERMS
    return spark.read.schema(schema).option("columnNameOfCorruptRecord", CORRUPT).option("lineSep", "\n").json(folder)


def scan_event_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Event-page documents in the columns of the event pages; landed folders give crawl and page."""
    return (spark.read.schema(schemas.EVENT_PAGES).options(**schemas.LANDED_JSON).json(folder)
                 .select(*schemas.EVENT_PAGES.fieldNames()))


def scan_genre_dictionary(spark: SparkSession, path: str, keep_corrupt: bool = False) -> DataFrame:
    """Headerless ``genre,genre_idx`` CSV with standard quoting; blanks are kept.

    A record that does not fit ends the job unless corrupt ones are kept.
    """
    schema, mode = (_with_corrupt(schemas.GENRES), "PERMISSIVE") if keep_corrupt else (schemas.GENRES, "FAILFAST")
    return (spark.read.schema(schema).options(**schemas.DICTIONARY_CSV).option("columnNameOfCorruptRecord", CORRUPT)
                 .option("mode", mode).csv(path))


def scan_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tick lines, one row per line; validation happens in the roll-up."""
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def union_event_batches(*frames: DataFrame) -> DataFrame:
    """Bag union of page batches: an event present in two batches counts twice."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
