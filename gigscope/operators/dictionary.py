"""The genre dictionary: building it from raw files, extending it, and checking terms against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigscope.operators.indexing import with_row_index
from gigscope.operators.terms import first_seen_genres


def build_genre_dictionary(files: DataFrame) -> DataFrame:
    """Number distinct successful term names 0, 1, ... in first-seen order: ``(genre, genre_idx)``."""
    return number_genres(first_seen_genres(files))


def number_genres(seen: DataFrame) -> DataFrame:
    """Number genres by where they were first seen: ``(genre, genre_idx)``."""
    order = [F.col("first_seen"), F.col("genre")]
    indexed = with_row_index(seen, order, "idx")
    return indexed.select("genre", F.col("idx").cast("int").alias("genre_idx"))


def genre_count(dictionary: DataFrame) -> DataFrame:
    """One row ``(n_genres)``: the number of distinct genres, i.e. the vector dimension D."""
    return dictionary.agg(F.count_distinct("genre").alias("n_genres"))


def extend_genre_dictionary(genres: DataFrame, terms: DataFrame, n_genres: int) -> DataFrame:
    """Keep every genre row (``is_new`` false) and append unseen term names.

    New names get indices ``n_genres, n_genres + 1, ...`` in ascending code-point order.
    """
    names = terms.where(F.col("name").isNotNull()).select(F.col("name").alias("genre")).distinct()
    new = names.join(genres.select("genre"), "genre", "left_anti")
    indexed = with_row_index(new, [F.col("genre")], "idx")
    added = indexed.select("genre", (F.lit(n_genres) + F.col("idx")).cast("int").alias("genre_idx"),
                           F.lit(True).alias("is_new"))
    return genres.select("genre", "genre_idx", F.lit(False).alias("is_new")).unionByName(added)
