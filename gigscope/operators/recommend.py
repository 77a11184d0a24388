"""Bulk recommendation: which venues of a metro suit a fan of an artist.

A request (artist, metro) is answered with the first five venues, by venue id
as text, of that metro whose cluster equals the artist's.  The five-per-group
cut is taken on the venue side first -- at most five rows per (metro, cluster)
-- so requests never fan out over a whole metro, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigscope.functions.columns import json_doc

TOP_N = 5


def top_venues_per_cluster(venue_clusters: DataFrame, n: int = TOP_N, keys: tuple[str, ...] = ("metro_id", "cluster")) -> DataFrame:
    """Per metro and cluster, the first ``n`` venues by venue id text, with ``rank`` 1..n."""
    w = Window.partitionBy(*keys).orderBy("venue_id")
    return (venue_clusters.withColumn("rank", F.row_number().over(w))
                          .where(F.col("rank") <= n))


def requests_with_cluster(requests: DataFrame, artist_clusters: DataFrame) -> DataFrame:
    """Requests whose artist id matches exactly, with the artist's cluster."""
    return requests.join(artist_clusters.select("artist_id", "cluster"), "artist_id")


def recommend_venues(requests: DataFrame, artist_clusters: DataFrame,
                     venue_clusters: DataFrame, n: int = TOP_N) -> DataFrame:
    """Up to ``n`` same-cluster venues of the requested metro, per request, ranked 1..n."""
    return recommend_with_cluster(requests, artist_clusters, venue_clusters, n).drop("cluster")


def recommend_with_cluster(requests: DataFrame, artist_clusters: DataFrame,
                           venue_clusters: DataFrame, n: int = TOP_N) -> DataFrame:
    """The recommendations together with the cluster that artist and venues share."""
    req = requests_with_cluster(requests.where(F.col("metro_id").isNotNull()), artist_clusters)
    return (with_top_venues(req, venue_clusters, n)
               .select("request_id", "artist_id", "metro_id", "cluster", F.col("rank").cast("int").alias("rank"),
                       "venue_id", "venue_name", "url", "lat", "lon"))


def with_top_venues(asked: DataFrame, venue_clusters: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first ``n`` venues of each row's ``metro_id`` and ``cluster``."""
    top = top_venues_per_cluster(
        venue_clusters.select("metro_id", "venue_id", "venue_name", "url", "lat", "lon", "cluster"), n)
    return asked.join(top, ["metro_id", "cluster"])


def recommend_locations(recs: DataFrame) -> DataFrame:
    """Map form: only the coordinates of each recommended venue."""
    return recs.select("request_id", "rank", "lat", "lon")


def recommend_all_pairs(artist_clusters: DataFrame, venue_clusters: DataFrame,
                        n: int = TOP_N, salts: int = 16) -> DataFrame:
    """Recommendations for every artist in every metro: ``(artist_id, metro_id, rank, venue_id)``.

    Most artists may share one cluster, so each cluster's artists are dealt over
    ``salts`` keys and its short list (at most n per metro) is repeated for each.
    """
    top = top_venues_per_cluster(venue_clusters.select("metro_id", "venue_id", "cluster"), n)
    top = top.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = artist_clusters.select("artist_id", "cluster", F.pmod(F.hash("artist_id"), F.lit(salts)).alias("salt"))
    return (dealt.join(top, ["cluster", "salt"])
                           .select("artist_id", "metro_id", F.col("rank").cast("int").alias("rank"),
                                   "venue_id"))


def lookup_by_artist(requests: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Requests whose artist id exactly matches a table row, with that row's columns."""
    return requests.select("request_id", "artist_id").join(
        table.select("artist_id", *columns), "artist_id").select("request_id", "artist_id", *columns)


def list_metro_venues(requests: DataFrame, venues: DataFrame) -> DataFrame:
    """Every venue of each distinct requested metro."""
    metros = requests.where(F.col("metro_id").isNotNull()).select("metro_id").distinct()
    return venues.join(metros, "metro_id", "left_semi").select(
        "metro_id", "venue_id", "venue_name", "url", "lat", "lon", "feature")


def lookup_venue_features(recs: DataFrame, venues: DataFrame) -> DataFrame:
    """Features of the distinct venues that recommendations returned."""
    keys = recs.select("metro_id", "venue_id").distinct()
    return venues.join(keys, ["metro_id", "venue_id"], "left_semi").select(
        "metro_id", "venue_id", "feature")


def places_asked(requests: DataFrame, artist_clusters: DataFrame) -> DataFrame:
    """``places`` of each request id: the metro and the artist's cluster of all its rows."""
    asked = requests_with_cluster(requests.where(F.col("metro_id").isNotNull()), artist_clusters)
    return asked.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("metro_id", "cluster"))).alias("places"))


def recommendation_documents(asked: DataFrame, venue_clusters: DataFrame) -> DataFrame:
    """One JSON document ``{"recs": [...]}`` per answered request, in rank order.

    ``asked`` comes from ``places_asked`` and is read twice.  Requests for the same
    places have the same document, which is put together once.
    """
    places = asked.select("places").distinct().select("places", F.explode("places").alias("place"))
    recs = with_top_venues(places.select("places", "place.*"), venue_clusters)
    item = F.struct(F.col("rank"), F.col("venue_name").alias("venue"), "url", "lat", "lon")
    grouped = recs.groupBy("places").agg(F.array_sort(F.collect_list(item)).alias("items"))
    recs_arr = F.transform("items", lambda x: F.struct(x["venue"].alias("venue"), x["url"].alias("url"),
                                                      x["lat"].alias("lat"), x["lon"].alias("lon")))
    return asked.join(grouped.select("places", json_doc(recs=recs_arr).alias("doc")), "places").select("request_id", "doc")


def metro_venue_documents(metro_venues: DataFrame) -> DataFrame:
    """One JSON document ``{"vecs": [...]}`` per metro, venues ordered by venue id text."""
    item = F.struct(F.col("venue_id").alias("venid"), F.col("venue_name").alias("venname"),
                    "url", "lat", F.col("lon").alias("long"), "feature")
    by_id = lambda a, b: (F.when(a["venid"] < b["venid"], F.lit(-1))
                          .when(a["venid"] > b["venid"], F.lit(1)).otherwise(F.lit(0)))
    grouped = metro_venues.groupBy("metro_id").agg(F.array_sort(F.collect_list(item), by_id).alias("vecs"))
    return grouped.select("metro_id", json_doc(vecs=F.col("vecs")).alias("doc"))


def unresolved_requests(requests: DataFrame, recs: DataFrame, artists: DataFrame,
                        venues: DataFrame) -> DataFrame:
    """Requests without any recommendation, with the first reason why."""
    answered = recs.select("request_id").distinct()
    missing = requests.join(answered, "request_id", "left_anti")
    known_artists = artists.select("artist_id", F.lit(True).alias("artist_known"))
    known_metros = venues.select("metro_id").distinct().withColumn("metro_known", F.lit(True))
    j = (missing.join(known_artists, "artist_id", "left")
                .join(known_metros, "metro_id", "left"))
    reason = (F.when(F.col("metro_id").isNull(), F.lit("metro_missing"))
               .when(F.col("artist_known").isNull(), F.lit("artist_unknown"))
               .when(F.col("metro_known").isNull(), F.lit("metro_unknown"))
               .otherwise(F.lit("no_match")))
    return j.select("request_id", reason.alias("reason"))


# -- single-key lookups on the written serving tables ------------------------
# Each is a filter on the key columns, which Parquet evaluates from file and
# row-group statistics; on the venues table the metro filter prunes whole
# metro folders.


def artist_feature(artists: DataFrame, artist_id: str) -> DataFrame:
    return artists.where(F.col("artist_id") == artist_id).select("feature")


def artist_cluster(artists: DataFrame, artist_id: str) -> DataFrame:
    return artists.where(F.col("artist_id") == artist_id).select("cluster")


def venue_feature(venues: DataFrame, metro_id: str, venue_id: str) -> DataFrame:
    return venues.where((F.col("metro_id") == metro_id) & (F.col("venue_id") == venue_id)).select("feature")


def metro_venues(venues: DataFrame, metro_id: str) -> DataFrame:
    return venues.where(F.col("metro_id") == metro_id).select(
        "venue_id", "venue_name", "url", "lat", "lon", "feature")
