"""Reports on the artist-term history against the genre dictionary.

Names are compared exactly (case, blanks and Unicode all matter).  The
*folded* form of a name -- surrounding spaces removed, then lower-cased --
shows where spellings split one genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def folded(name: str | F.Column) -> F.Column:
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.btrim(c, F.lit(" ")))


def name_counts(terms: DataFrame) -> DataFrame:
    """Per distinct non-null name: row count and distinct artists (one shuffle, partial counts)."""
    return (terms.where(F.col("name").isNotNull())
                 .groupBy("name")
                 .agg(F.count("*").alias("term_rows"), F.count_distinct("id").alias("n_artists")))


def genres_missing_from_dictionary(terms: DataFrame, genres: DataFrame) -> DataFrame:
    """Term names the dictionary lacks, with their row and artist counts and a folded match flag."""
    side = genres.select("genre", "genre_idx")
    missing = name_counts(terms).join(side.select(F.col("genre").alias("name")), "name", "left_anti")
    hits = side.select(F.col("genre").alias("f"), F.lit(True).alias("folded_match"))
    return (missing.join(hits, folded("name") == hits["f"], "left")
                   .select("name", "term_rows", "n_artists",
                           F.coalesce("folded_match", F.lit(False)).alias("folded_match")))


def genre_spelling_variants(terms: DataFrame, genres: DataFrame) -> DataFrame:
    """Folded names shared by two or more raw spellings."""
    counts = (terms.where(F.col("name").isNotNull()).groupBy("name").agg(F.count("*").alias("rows")))
    per_fold = (counts.groupBy(folded("name").alias("folded"))
                      .agg(F.count("*").cast("int").alias("n_spellings"), F.sum("rows").alias("term_rows"))
                      .where(F.col("n_spellings") >= 2))
    side = genres.select("genre", "genre_idx").select(F.col("genre").alias("folded"),
                                                   F.lit(True).alias("in_dictionary"))
    return (per_fold.join(side, "folded", "left")
                    .select("folded", "n_spellings", "term_rows",
                            F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary")))


def artist_term_quality(terms: DataFrame, genres: DataFrame) -> DataFrame:
    """One-row quality report of the term history.

    Rows are first grouped by their full content (nulls equal), which yields the
    distinct-row count; every other measure is a per-row property, so it is
    summed over the groups weighted by their size.
    """
    side = genres.select("genre", "genre_idx")
    exact = side.select(F.col("genre").alias("name"), F.lit(True).alias("known"))
    fold = side.select(F.col("genre").alias("_f"), F.lit(True).alias("fold_known"))
    distinct_rows = terms.groupBy("id", "name", "frequency", "weight").agg(F.count("*").alias("c"))
    rows = (distinct_rows.join(exact, "name", "left")
                         .join(fold, folded("name") == F.col("_f"), "left"))
    name, c = F.col("name"), F.col("c")
    unknown = name.isNotNull() & F.col("known").isNull()

    def weighted(pred):
        return F.coalesce(F.sum(F.when(pred, c)), F.lit(0)).cast("bigint")

    return rows.agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_distinct("id").alias("n_artists"),
        weighted(name.isNull()).alias("null_name"),
        weighted(F.col("frequency").isNull()).alias("null_frequency"),
        weighted(F.col("weight").isNull()).alias("null_weight"),
        (F.coalesce(F.sum(c), F.lit(0)) - F.count("*")).cast("bigint").alias("repeat_rows"),
        weighted(unknown).alias("unknown_genre_rows"),
        weighted(name.isNotNull() & (F.btrim(name, F.lit(" ")) != name)).alias("padded_rows"),
        weighted(unknown & F.col("fold_known").isNotNull()).alias("variant_rows"),
    )
