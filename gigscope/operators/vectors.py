"""Artist and venue genre vectors, in long form and packed.

artist[a][g] = sum of frequency * weight over a's term rows whose name is
dictionary genre g.  venue[v][g] = sum over v's performances of the billing
weight times artist[p.artist][g].  Because the venue formula is linear, the
billing weights are summed per (venue, artist) first, which keeps a hot artist
booked everywhere down to one row per venue before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigscope.functions.columns import term_score
from gigscope.functions.vectors import pack_entries
from gigscope.operators.events import performances_of, usable_occurrences

VENUE_KEY = ["metro_id", "venue_id"]


def indexed_terms(terms: DataFrame, genres: DataFrame) -> DataFrame:
    """Term rows with the genre index of an exact name match (null when unknown) and the score.

    ``terms`` has the history's columns (id, name, frequency, weight).
    """
    scored = terms.select(F.col("id").cast("string").alias("artist_id"),
                          F.col("name").alias("genre"), term_score().alias("score"))
    return scored.join(genres.select("genre", "genre_idx"), "genre", "left").select(
        "artist_id", "genre_idx", "score")


def artist_vectors(terms: DataFrame, genres: DataFrame) -> DataFrame:
    """Long-form artist vectors: ``(artist_id, genre_idx, value)``; only entries with a score."""
    rows = indexed_terms(terms, genres).where(
        F.col("genre_idx").isNotNull() & F.col("score").isNotNull())
    return rows.groupBy("artist_id", "genre_idx").agg(F.sum("score").alias("value"))


def artist_features(terms: DataFrame, genres: DataFrame) -> DataFrame:
    """Packed artist vectors ``(artist_id, feature)``, one per artist id, zero vectors included.

    The rows are shuffled once by artist; both aggregation steps reuse that
    partitioning.
    """
    rows = indexed_terms(terms, genres).repartition("artist_id")
    long = rows.groupBy("artist_id", "genre_idx").agg(F.sum("score").alias("value"))
    return long.groupBy("artist_id").agg(pack_entries("genre_idx", "value").alias("feature"))


def unpack(features: DataFrame, keys: list[str], column: str = "feature") -> DataFrame:
    """Packed vectors back to long form ``(keys..., genre_idx, value)``."""
    return features.select(*keys, F.explode(column).alias("genre_idx", "value"))


def booking_weights(performances: DataFrame, keys: list[str]) -> DataFrame:
    """Summed billing weight per (keys..., artist) over performances with an artist id."""
    return (performances.where(F.col("artist_id").isNotNull())
                        .groupBy(*keys, "artist_id")
                        .agg(F.sum("bill_weight").alias("w")))


def venue_vectors_from(performances: DataFrame, artist_long: DataFrame,
                       keys: list[str] = VENUE_KEY) -> DataFrame:
    """Long-form venue vectors ``(keys..., genre_idx, value)`` from performances and artist vectors."""
    weights = booking_weights(performances, keys)
    joined = weights.join(artist_long, "artist_id")
    return (joined.groupBy(*keys, "genre_idx")
                  .agg(F.sum(F.col("w") * F.col("value")).alias("value")))


def venue_vectors(pages: DataFrame, artist_long: DataFrame) -> DataFrame:
    """Long-form venue vectors of landed pages."""
    return venue_vectors_from(performances_of(usable_occurrences(pages)), artist_long)


def venue_vectors_by_crawl(pages: DataFrame, artist_long: DataFrame) -> DataFrame:
    """Venue vectors computed per weekly crawl: ``(crawl_id, metro_id, venue_id, genre_idx, value)``."""
    perf = performances_of(usable_occurrences(pages))
    return venue_vectors_from(perf, artist_long, ["crawl_id", *VENUE_KEY])


def venue_attributes(occurrences: DataFrame) -> DataFrame:
    """Per venue: attributes of its occurrence with the lowest event id, and its occurrence count."""
    v = F.col("event.venue")
    attrs = F.struct(v["displayName"].alias("venue_name"), v["uri"].alias("url"),
                     v["lat"].alias("lat"), v["lng"].alias("lon"),
                     v["metroArea"]["displayName"].alias("metro_name"))
    order = F.struct(F.col("event_id").isNull(), "event_id", "page_id", "pos")
    return (occurrences.groupBy(*VENUE_KEY)
                       .agg(F.min_by(attrs, order).alias("a"), F.count("*").alias("n_events"))
                       .select(*VENUE_KEY, "a.venue_name", "a.url", "a.lat", "a.lon", "a.metro_name",
                               "n_events"))


def venue_features(pages: DataFrame, artist_long: DataFrame) -> DataFrame:
    """Venue serving rows: attributes, occurrence count and packed feature, zero vectors included.

    Attributes come from the occurrences (one row per listed event), vectors
    from the hash-aggregated booking weights; each branch aggregates the rows
    it needs, which is cheaper than carrying attributes through every booking.
    """
    occ = usable_occurrences(pages)
    attrs = venue_attributes(occ)
    long = venue_vectors_from(performances_of(occ), artist_long)
    packed = long.groupBy(*VENUE_KEY).agg(pack_entries("genre_idx", "value").alias("feature"))
    joined = attrs.join(packed, VENUE_KEY, "left")
    return joined.select(*VENUE_KEY, "venue_name", "url", "lat", "lon", "metro_name", "n_events",
                         F.coalesce(F.col("feature"), F.create_map().cast("map<int,double>"))
                          .alias("feature"))


def summed_features(likes: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the sum of the features of its distinct known artists, and ``n_artists``, their number.

    ``likes`` has ``key`` and ``artist_id``.
    """
    # The entry -1 stands for the artist itself, so that artists without genres count too.
    entries = F.map_concat(F.create_map(F.lit(-1), F.lit(1.0)), "feature")
    sums = likes.select(key, "artist_id").distinct().join(features, "artist_id") \
        .select(key, F.explode(entries).alias("genre", "value")).groupBy(key, "genre").agg(F.sum("value").alias("value"))
    return sums.groupBy(key).agg(
        F.max(F.when(F.col("genre") == -1, F.col("value"))).cast("int").alias("n_artists"),
        pack_entries(F.when(F.col("genre") >= 0, F.col("genre")), "value").alias("feature"))


def genre_shares(venue_long: DataFrame, genres: DataFrame) -> DataFrame:
    """Per metro and genre: its share of the metro's summed values, of all metros' values, and their quotient.

    Values are summed per (metro, genre) first, so the windows see at most one row for each.
    A quotient by zero is null.
    """
    per_metro = venue_long.groupBy("metro_id", "genre_idx").agg(F.sum("value").alias("value"))
    in_metro = F.sum("value").over(Window.partitionBy("metro_id"))
    shares = per_metro.withColumn("share", F.try_divide("value", in_metro))
    overall = per_metro.groupBy("genre_idx").agg(F.sum("value").alias("value"))
    # One row per genre: no longer than the dictionary.
    overall = overall.select("genre_idx", F.try_divide("value", F.sum("value").over(Window.partitionBy())).alias("overall_share"))
    return shares.join(overall, "genre_idx").join(genres.select("genre_idx", "genre"), "genre_idx").select(
        "metro_id", "genre_idx", "genre", "share", "overall_share", F.try_divide("share", "overall_share").alias("lift"))
