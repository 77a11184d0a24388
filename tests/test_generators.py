"""Generated tables obey their laws and do not depend on partitioning."""

from pyspark.sql import functions as F

from gigscope.operators import synthetic
from gigscope.sources import tables
from tests.compare import spark_rows


def test_artist_terms_laws(spark, sf001):
    genres = tables.genres(spark, sf001)
    rows = synthetic.generate_artist_terms(spark, genres, 2000, 5, 960)
    per = rows.groupBy("draw_id").agg(F.count("*").alias("n"), F.count_distinct("artist_id").alias("a"),
                                      F.min(F.col("artist_id").cast("long")).alias("lo"),
                                      F.max(F.col("artist_id").cast("long")).alias("hi"))
    assert per.count() == 2000
    assert per.where("n < 6 OR n > 25 OR a != 1 OR lo < 1000 OR hi > 10000000").count() == 0
    assert rows.join(genres, rows["name"] == genres["genre"], "left_anti").count() == 0
    assert rows.where("frequency < 0 OR frequency >= 1 OR weight < 0 OR weight >= 1").count() == 0
    again = synthetic.generate_artist_terms(spark, genres.repartition(5), 2000, 5, 960)
    assert sorted(spark_rows(rows)) == sorted(spark_rows(again))
    other = synthetic.generate_artist_terms(spark, genres, 2000, 6, 960)
    assert sorted(spark_rows(rows)) != sorted(spark_rows(other))


def test_genre_profiles_laws(spark, sf001):
    artists = tables.artist_terms(spark, sf001).select(F.col("id").alias("artist_id")).distinct()
    short = [f"g{i}" for i in range(20)]
    rows = synthetic.generate_genre_profiles(artists, short, 9)
    per = rows.groupBy("artist_id").agg(F.count("*").alias("n"), F.count_distinct("name").alias("d"))
    assert per.where("n != 6 OR d != 6").count() == 0
    assert per.count() == artists.count()
    assert rows.where(~F.col("name").isin(short)).count() == 0
    again = synthetic.generate_genre_profiles(artists.repartition(3), short, 9)
    assert sorted(spark_rows(rows)) == sorted(spark_rows(again))


def test_venue_events_laws(spark, sf001):
    artists = tables.artist_terms(spark, sf001).select(F.col("id").alias("artist_id")).distinct()
    rows = synthetic.generate_venue_events(spark, artists, 4, 25, "Springfield", 3)
    assert rows.count() == 100
    assert rows.where("headliner_id = opener_id").count() == 0
    attrs = rows.groupBy("venue_id").agg(
        F.count_distinct("venue_name", "address", "zip", "lat", "lng", "url").alias("n"))
    assert attrs.where("n != 1").count() == 0
    assert rows.where("lat < -90 OR lat > 90 OR lng < -180 OR lng > 180 OR length(zip) != 5").count() == 0
    again = synthetic.generate_venue_events(spark, artists.repartition(6), 4, 25, "Springfield", 3)
    assert sorted(spark_rows(rows)) == sorted(spark_rows(again))


def test_generated_events_read_back_as_event_pages(spark, sf0001):
    import glob
    import os

    from gigscope.operators import events
    from gigscope.plans import generators
    from gigscope.session import work_root
    from gigscope.sources.files import scan_event_pages

    table = generators.generate_venue_events(spark, sf0001, n_venues=3, n_events=120, city="Testville")
    assert table.count() == 360
    written = sorted(glob.glob(os.path.join(work_root(spark).replace("file:", ""),
                                            "generate_venue_events", "*", "event_pages_json")))
    pages = scan_event_pages(spark, written[-1])
    pages = pages.select(F.monotonically_increasing_id().alias("page_id"), F.lit(1).cast("long").alias("crawl_id"),
                         F.lit("sk:1").alias("metro_tag"), F.monotonically_increasing_id().cast("int").alias("page"),
                         F.current_timestamp().alias("fetched_at"), "resultsPage")
    flat = events.flatten_events(pages)
    assert flat.count() == 360 and flat.where("metro_id = '1' AND n_performances = 2").count() == 360
    perf = events.flatten_performances(pages)
    billings = {r.billing: r["count"] for r in perf.groupBy("billing").count().collect()}
    assert billings == {"headline": 360, "support": 360}
