"""Which concerts come next: event vectors, and the first events from a date on.

Requests ask for a (metro, cluster, date), and the answer never holds more than the
first few events of a day.  So only those events and the distinct dates meet, at most
a few rows for each day of the calendar, however many events or requests a metro has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigscope.functions.vectors import pack_entries
from gigscope.operators.events import event_occurrences, landed_winners, performances_of
from gigscope.operators.vectors import venue_vectors_from

TOP_N = 5


def current_listings(pages: DataFrame) -> DataFrame:
    """Of each event, the listing on the latest fetched page (ties: highest page id, then position).

    Listings need an event, a metro and a venue id and a start date that is a real
    date written yyyy-MM-dd.
    """
    date = F.col("start_date")
    real = date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(date, "yyyy-MM-dd").isNotNull()
    listed = event_occurrences(pages, landed_only=False).where(
        real & F.col("event_id").isNotNull() & F.col("metro_id").isNotNull() & F.col("venue_id").isNotNull())
    listed = listed.join(landed_winners(pages).select("page_id", "fetched_at"), "page_id")
    latest = Window.partitionBy("event_id").orderBy(F.desc("fetched_at"), F.desc("page_id"), F.desc("pos"))
    needed = listed.select("event_id", "page_id", "crawl_id", "pos", "fetched_at", "metro_id", "venue_id", "start_date",
                           F.col("event.displayName").alias("event_name"),
                           F.struct(F.col("event.performance").alias("performance")).alias("event"))
    return needed.withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place")


def event_vectors(listings: DataFrame, artist_vectors: DataFrame) -> DataFrame:
    """The listings with ``feature``: the billing-weighted sum of the line-up's artist vectors, empty without any."""
    long = venue_vectors_from(performances_of(listings), artist_vectors, ["event_id"])
    packed = long.groupBy("event_id").agg(pack_entries("genre_idx", "value").alias("feature"))
    return listings.join(packed, "event_id", "left").select(
        "event_id", "event_name", "start_date", "metro_id", "venue_id",
        F.coalesce("feature", F.create_map().cast("map<int,double>")).alias("feature"))


def upcoming_events(requests: DataFrame, artist_clusters: DataFrame, events: DataFrame, n: int = TOP_N) -> DataFrame:
    """For each request, the next ``n`` events of its metro and its artist's cluster, from its UTC date on."""
    group = ["metro_id", "cluster"]
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / 86_400_000_000).cast("int")).cast("string")
    asked = requests.where("metro_id IS NOT NULL").join(artist_clusters.select("artist_id", "cluster"), "artist_id") \
        .withColumn("day", day)

    of_day = Window.partitionBy(*group, "start_date").orderBy("event_id")
    event = F.struct("start_date", "event_id", "event_name", "venue_id")
    first = events.withColumn("_place", F.row_number().over(of_day)).where(F.col("_place") <= n) \
        .groupBy(*group, F.col("start_date").alias("day")).agg(F.array_sort(F.collect_list(event)).alias("events"))
    days = first.unionByName(asked.select(*group, "day").distinct().withColumn("events", F.lit(None)), allowMissingColumns=True)
    # From each day on, the first ``n`` days with events hold the first ``n`` events.
    days = days.groupBy(*group, "day").agg(F.max("events").alias("events"))
    busy = days.withColumn("_busy", F.count("events").over(Window.partitionBy(*group).orderBy("day")))
    ahead = Window.partitionBy(*group).orderBy("_busy").rangeBetween(0, n)
    answers = busy.withColumn("_next", F.flatten(F.collect_list("events").over(ahead))) \
        .withColumn("_next", F.slice(F.array_sort(F.filter("_next", lambda e: e["start_date"] >= F.col("day"))), 1, n))
    listed = answers.select(*group, "day", F.posexplode("_next").alias("place", "event"))
    return asked.join(listed, [*group, "day"]).select(
        "request_id", "artist_id", "metro_id", (F.col("place") + 1).alias("rank"), "event.event_id", "event.event_name",
        "event.start_date", "event.venue_id")
