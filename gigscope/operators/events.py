"""Concert listing pages -> landed pages, event occurrences, performances and reports.

A page can be fetched more than once under the same (crawl, metro, page); only
the latest fetch is *landed* (ties to the highest page id).  Jobs that read
events find the winners on a few narrow columns and semi-join them back, so the
nested page payload is never shuffled for the choice.  Landing writes the whole
pages: it shuffles them once, by page key, and chooses where it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigscope.functions.columns import billing_weight, length_or_zero, metro_key

PAGE_KEY = ["crawl_id", "metro_tag", "page"]


def landed_winners(pages: DataFrame) -> DataFrame:
    """One row per page key: the landed fetch's ``page_id`` and ``fetched_at`` and ``n_fetches``."""
    best = F.max(F.struct("fetched_at", "page_id"))
    return (pages.groupBy(*PAGE_KEY)
                 .agg(best.alias("w"), F.count("*").cast("int").alias("n_fetches"))
                 .select(*PAGE_KEY, F.col("w.page_id").alias("page_id"),
                         F.col("w.fetched_at").alias("fetched_at"), "n_fetches"))


def landed_pages(pages: DataFrame) -> DataFrame:
    """The event_pages rows that are the latest fetch of their page key.

    One shuffle by page key brings all fetches of a page together; the number of
    partitions is fixed, so that a small input is still written by many tasks.
    """
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    latest = Window.partitionBy(*PAGE_KEY).orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return (pages.repartition(tasks, *PAGE_KEY).withColumn("_place", F.row_number().over(latest))
                 .where("_place = 1").drop("_place"))


def land_summary(pages: DataFrame) -> DataFrame:
    """Per page key, the fetch that is landed, its event count and how often the key was fetched."""
    sizes = pages.select("page_id", length_or_zero("resultsPage.results.event")
                         .cast("int").alias("n_events"))
    winners = landed_winners(pages)
    return (winners.join(sizes, "page_id")
                   .select(*PAGE_KEY, metro_key("metro_tag").alias("metro_key"), "page_id",
                           "fetched_at", "n_events", "n_fetches"))


def event_arrays(pages: DataFrame) -> DataFrame:
    """The nested event list of each page, with the page id: ``(page_id, crawl_id, event)``."""
    return pages.select("page_id", "crawl_id", F.col("resultsPage.results.event").alias("event"))


def event_occurrences(pages: DataFrame, landed_only: bool = True) -> DataFrame:
    """One row per listed event of each (landed) page, keeping the nested structs.

    Columns: page_id, crawl_id, pos, event (struct), event_id, metro_id,
    venue_id, start_date, n_performances.  The events are exploded before the
    landed-page filter, so the optimizer can extract just the event fields a
    caller uses before that join shuffles anything.
    """
    exploded = event_arrays(pages).select("page_id", "crawl_id", F.posexplode("event").alias("pos", "event"))
    occ = exploded.select(
        "page_id", "crawl_id", F.col("pos").cast("int").alias("pos"), "event",
        F.col("event.id").alias("event_id"),
        F.col("event.venue.metroArea.id").cast("string").alias("metro_id"),
        F.col("event.venue.id").cast("string").alias("venue_id"),
        F.col("event.start.date").alias("start_date"),
        length_or_zero("event.performance").cast("int").alias("n_performances"),
    )
    if not landed_only:
        return occ
    return occ.join(landed_winners(pages).select("page_id"), "page_id", "left_semi")


def flatten_events(pages: DataFrame) -> DataFrame:
    """Flat event occurrences of landed pages with venue and metro keys as text."""
    return event_occurrences(pages).select(
        "page_id", "pos", "event_id", "metro_id", "venue_id", "start_date", "n_performances")


def usable_occurrences(pages: DataFrame) -> DataFrame:
    """Landed event occurrences that have both a venue id and a metro id."""
    return event_occurrences(pages).where(F.col("metro_id").isNotNull() & F.col("venue_id").isNotNull())


def performances_of(occurrences: DataFrame) -> DataFrame:
    """One row per performance of the given occurrences, with billing weight."""
    exploded = occurrences.select(
        "page_id", "crawl_id", F.col("pos").alias("event_pos"), "event_id", "metro_id", "venue_id",
        F.posexplode("event.performance").alias("pos", "perf"))
    return exploded.select(
        "page_id", "crawl_id", "event_pos", "event_id", "metro_id", "venue_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("perf.artist.id").cast("string").alias("artist_id"),
        F.col("perf.billing").alias("billing"),
        billing_weight("perf.billing").alias("bill_weight"),
    )


def flatten_performances(pages: DataFrame) -> DataFrame:
    """Performances of every usable landed event occurrence."""
    return performances_of(usable_occurrences(pages)).drop("crawl_id")


def first_performers(pages: DataFrame) -> DataFrame:
    """Element 0 of each non-empty line-up on landed pages, whatever its billing.

    Columns: artist_id (text), artist_name, event_id, page_id.  Repeats are kept.
    """
    occ = event_occurrences(pages).where(F.col("n_performances") > 0)
    first = F.get(F.col("event.performance"), 0)
    return (occ.select(first["artist"]["id"].cast("string").alias("artist_id"),
                       first["artist"]["displayName"].alias("artist_name"), "event_id", "page_id")
               .where(F.col("artist_id").isNotNull()))


def first_performers_to_fetch(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct first performers that have no regular ``artist_<id>.txt`` file yet.

    First places are counted per artist before the file check, so the join
    sees one row per artist however often it opens a show.
    """
    firsts = first_performers(pages)
    pick = F.min_by(F.col("artist_name"),
                    F.struct(F.col("event_id").isNull(), F.col("event_id"), F.col("page_id")))
    per_artist = firsts.groupBy("artist_id").agg(pick.alias("artist_name"), F.count("*").alias("n_events"))
    have = files.select("file_name")
    expected = F.concat(F.lit("artist_"), per_artist["artist_id"], F.lit(".txt"))
    return per_artist.join(have, expected == have["file_name"], "left_anti")


def venue_lineups(pages: DataFrame) -> DataFrame:
    """Per venue, every performance of every occurrence, repeats kept, in a stable order."""
    occ = usable_occurrences(pages)
    perf = F.transform(F.coalesce(F.col("event.performance"), F.array()),
                       lambda p: F.struct(p["artist"]["id"].cast("string").alias("artist_id"),
                                          p["billing"].alias("billing")))
    rows = occ.select("metro_id", "venue_id", perf.alias("perfs"), "n_performances")
    return rows.groupBy("metro_id", "venue_id").agg(
        F.count("*").alias("n_events"),
        F.count(F.when(F.col("n_performances") == 0, 1)).alias("n_empty"),
        F.array_sort(F.flatten(F.collect_list("perfs"))).alias("performances"),
    )


def event_page_quality(pages: DataFrame) -> DataFrame:
    """Per fetched page: landed flag and counts of the defects the model has to tolerate."""
    winners = landed_winners(pages).select("page_id", F.lit(True).alias("landed"))
    events = F.col("resultsPage.results.event")
    no_venue = lambda e: e["venue"].isNull() | e["venue"]["id"].isNull()
    no_metro = lambda e: (e["venue"]["id"].isNotNull()
                          & (e["venue"]["metroArea"].isNull() | e["venue"]["metroArea"]["id"].isNull()))
    empty = lambda e: length_or_zero(e["performance"]) == 0
    null_artists = lambda e: F.size(F.filter(F.coalesce(e["performance"], F.array()),
                                             lambda p: p.isNull() | p["artist"].isNull() | p["artist"]["id"].isNull()))

    def count_where(pred):
        return length_or_zero(F.filter(events, pred)).cast("int")

    per_page = pages.select(
        "page_id",
        events.isNull().alias("no_event_list"),
        length_or_zero(events).cast("int").alias("n_events"),
        count_where(no_venue).alias("n_no_venue"),
        count_where(no_metro).alias("n_no_metro"),
        count_where(empty).alias("n_empty_lineup"),
        F.coalesce(F.aggregate(events, F.lit(0), lambda acc, e: acc + null_artists(e)), F.lit(0))
         .cast("int").alias("n_null_artist"),
    )
    return (per_page.join(winners, "page_id", "left")
                    .select("page_id", F.coalesce("landed", F.lit(False)).alias("landed"),
                            "no_event_list", "n_events", "n_no_venue", "n_no_metro",
                            "n_empty_lineup", "n_null_artist"))


def repeated_events(pages: DataFrame) -> DataFrame:
    """Events listed more than once on landed pages, and whether their line-ups agree."""
    occ = event_occurrences(pages).where(F.col("event_id").isNotNull())
    lineup = F.to_json(F.struct(F.col("event.performance").alias("p")))
    return (occ.groupBy("event_id")
               .agg(F.count("*").cast("int").alias("n_occurrences"),
                    F.count_distinct("page_id").cast("int").alias("n_pages"),
                    (F.min(lineup) == F.max(lineup)).alias("same_lineup"))
               .where(F.col("n_occurrences") > 1))


def venue_attribute_conflicts(pages: DataFrame) -> DataFrame:
    """Venues whose name, URL, coordinates or metro name differ between listed events."""
    occ = usable_occurrences(pages)
    v = F.col("event.venue")
    variant = F.struct(v["displayName"].alias("n"), v["uri"].alias("u"), v["lat"].alias("a"),
                       v["lng"].alias("o"), v["metroArea"]["displayName"].alias("m"))
    return (occ.groupBy("metro_id", "venue_id")
               .agg(F.size(F.collect_set(variant)).cast("int").alias("n_variants"),
                    F.count("*").alias("n_events"))
               .where(F.col("n_variants") > 1))
