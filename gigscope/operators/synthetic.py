"""Synthetic tables for load tests and prototypes, generated by Spark at any scale.

Every random value is ``xxhash64(seed, row key, field tag)``, so a table
depends only on its parameters and never on partitioning or task order.
Uniform doubles in [0, 1) take the top 53 bits of the hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigscope.operators.indexing import with_row_index

# Syllables the generators join into invented words and names.
SYLLABLES = ["ba", "ko", "ri", "ten", "mul", "sa", "vor", "li", "dun", "pe",
             "qua", "zel", "mo", "ran", "ti", "gor", "ne", "fa", "lu", "shi"]
STREET_KINDS = ["Street", "Avenue", "Road", "Lane", "Boulevard", "Place"]
VENUE_KINDS = ["Hall", "Club", "Theatre", "Lounge", "Room", "Arena", "Bar", "Ballroom"]


def _h(seed: int, *parts) -> Column:
    return F.xxhash64(F.lit(seed), *[p if isinstance(p, Column) else F.lit(p) for p in parts])


def uniform(seed: int, *parts) -> Column:
    """Uniform double in [0, 1) from the hash of the parts."""
    return F.shiftrightunsigned(_h(seed, *parts), 11).cast("double") / F.lit(float(1 << 53))


def uniform_int(seed: int, lo: int, hi: int, *parts) -> Column:
    """Uniform integer in [lo, hi] from the hash of the parts."""
    return (F.lit(lo) + F.floor(uniform(seed, *parts) * F.lit(hi - lo + 1))).cast("long")


def _pick(words: list[str], idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (idx + 1).cast("int"))


def invented_word(seed: int, *parts, syllables: int = 2) -> Column:
    """A word of ``syllables`` syllables, the first capitalised."""
    pieces = [_pick(SYLLABLES, uniform_int(seed, 0, len(SYLLABLES) - 1, *parts, f"s{i}"))
              for i in range(syllables)]
    return F.initcap(F.concat(*pieces))


def generate_artist_terms(spark: SparkSession, genres: DataFrame, n_draws: int, seed: int,
                          n_genres: int) -> DataFrame:
    """Draws of artists with 6 to 25 random terms each: the flat term shape at load-test scale.

    Columns: draw_id, term_no, artist_id, name, frequency, weight.  Names come
    from the dictionary by uniform index.
    """
    draws = spark.range(n_draws).select(
        F.col("id").alias("draw_id"),
        uniform_int(seed, 1000, 10_000_000, F.col("id"), "artist").cast("string").alias("artist_id"),
        uniform_int(seed, 6, 25, F.col("id"), "n_terms").alias("n_terms"))
    terms = draws.select("draw_id", "artist_id",
                         F.explode(F.sequence(F.lit(0), (F.col("n_terms") - 1).cast("int"))).alias("term_no"))
    d, t = F.col("draw_id"), F.col("term_no")
    terms = terms.select(
        "draw_id", t.cast("int").alias("term_no"), "artist_id",
        uniform_int(seed, 0, n_genres - 1, d, t, "name").cast("int").alias("genre_idx"),
        uniform(seed, d, t, "frequency").alias("frequency"),
        uniform(seed, d, t, "weight").alias("weight"))
    side = genres.select("genre_idx", F.col("genre").alias("name"))
    return terms.join(side, "genre_idx").select("draw_id", "term_no", "artist_id", "name",
                                                "frequency", "weight")


def generate_genre_profiles(artists: DataFrame, short_list: list[str], seed: int) -> DataFrame:
    """Each artist gets a third of ``short_list`` (rounded down), chosen without replacement.

    The choice sorts the list by a per-artist hash inside the row, so no join
    or shuffle is needed.  Columns: artist_id, name, frequency, weight.
    """
    k = len(short_list) // 3
    names = F.array(*[F.lit(g) for g in short_list])
    keyed = F.transform(F.sequence(F.lit(0), F.lit(len(short_list) - 1)),
                        lambda i: F.struct(_h(seed, F.col("artist_id"), i, F.lit("pick")).alias("h"),
                                           i.alias("i")))
    chosen = F.slice(F.array_sort(keyed), 1, k)
    rows = artists.select("artist_id", F.explode(chosen).alias("c"))
    return rows.select(
        "artist_id", F.element_at(names, F.col("c.i") + 1).alias("name"),
        uniform(seed, F.col("artist_id"), F.col("c.i"), "frequency").alias("frequency"),
        uniform(seed, F.col("artist_id"), F.col("c.i"), "weight").alias("weight"))


def generate_venue_events(spark: SparkSession, artist_ids: DataFrame, n_venues: int, n_events: int,
                          city: str, seed: int) -> DataFrame:
    """V venues in one city, each with E events naming two different artists.

    ``artist_ids`` holds distinct ids; they are numbered 0..A-1 (distributed)
    and each event draws two different indices uniformly, then joins them back.
    """
    indexed = with_row_index(artist_ids.select("artist_id"), [F.col("artist_id")], "a_idx")
    n_artists = indexed.count()
    if n_artists < 2:
        raise ValueError("need at least two distinct artists to draw a headliner and an opener")
    ev = spark.range(n_venues * n_events).select(
        (F.col("id") / n_events).cast("long").alias("venue_id"), F.col("id").alias("event_id"))
    v, e = F.col("venue_id"), F.col("event_id")
    head = uniform_int(seed, 0, n_artists - 1, e, "headliner")
    # Opener: uniform over the other A-1 artists, shifted past the headliner.
    other = uniform_int(seed, 0, n_artists - 2, e, "opener")
    ev = ev.select("venue_id", "event_id", head.alias("h_idx"),
                   F.when(other >= head, other + 1).otherwise(other).alias("o_idx"))
    n_words = uniform_int(seed, 1, 12, e, "n_words")
    description = F.array_join(
        F.transform(F.sequence(F.lit(1), n_words.cast("int")),
                    lambda i: F.lower(invented_word(seed, e, i, "word"))), " ")
    venue_name = F.concat_ws(" ", invented_word(seed, v, "vname", syllables=3),
                             _pick(VENUE_KINDS, uniform_int(seed, 0, len(VENUE_KINDS) - 1, v, "vkind")))
    address = F.concat_ws(" ", uniform_int(seed, 1, 9999, v, "number").cast("string"),
                          invented_word(seed, v, "street"),
                          _pick(STREET_KINDS, uniform_int(seed, 0, len(STREET_KINDS) - 1, v, "skind")))
    rows = ev.select(
        "venue_id", "event_id", "h_idx", "o_idx",
        venue_name.alias("venue_name"), address.alias("address"), F.lit(city).alias("city"),
        F.lpad(uniform_int(seed, 0, 99999, v, "zip").cast("string"), 5, "0").alias("zip"),
        (uniform(seed, v, "lat") * 180.0 - 90.0).alias("lat"),
        (uniform(seed, v, "lng") * 360.0 - 180.0).alias("lng"),
        F.concat(F.lit("https://venues.example.org/"), v.cast("string")).alias("url"),
        description.alias("description"))
    heads = indexed.select(F.col("a_idx").alias("h_idx"), F.col("artist_id").alias("headliner_id"))
    opens = indexed.select(F.col("a_idx").alias("o_idx"), F.col("artist_id").alias("opener_id"))
    return (rows.join(heads, "h_idx").join(opens, "o_idx")
                .select("venue_id", "event_id", "venue_name", "address", "city", "zip", "lat", "lng",
                        "url", "description", "headliner_id", "opener_id"))


def events_as_pages(events: DataFrame, metro_id: int, metro_name: str) -> DataFrame:
    """Generated events in the event-page shape, with description and address as extra fields."""
    perf = F.array(
        F.struct(F.struct(F.lit(None).cast("string").alias("displayName"),
                          F.col("headliner_id").cast("long").alias("id")).alias("artist"),
                 F.lit("headline").alias("billing")),
        F.struct(F.struct(F.lit(None).cast("string").alias("displayName"),
                          F.col("opener_id").cast("long").alias("id")).alias("artist"),
                 F.lit("support").alias("billing")))
    venue = F.struct(F.col("venue_name").alias("displayName"), F.col("venue_id").alias("id"),
                     F.col("lat").alias("lat"), F.col("lng").alias("lng"),
                     F.struct(F.lit(metro_name).alias("displayName"), F.lit(metro_id).cast("long").alias("id"))
                      .alias("metroArea"),
                     F.col("url").alias("uri"), F.col("address").alias("address"))
    event = F.struct(F.col("event_id").alias("id"), F.col("description").alias("description"),
                     perf.alias("performance"), venue.alias("venue"))
    return events.select(F.col("venue_id"), event.alias("event"))
