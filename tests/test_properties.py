"""Laws the jobs must obey whatever the data or its partitioning."""

import os

from pyspark.sql import functions as F

from gigscope.operators import vectors
from gigscope.plans import recommender
from gigscope.sources import tables
from tests.compare import mismatches, spark_rows


def test_artist_vectors_ignore_order_and_partitioning(spark, sf001):
    terms = tables.artist_terms(spark, sf001)
    genres = tables.genres(spark, sf001)
    a = vectors.artist_vectors(terms, genres)
    b = vectors.artist_vectors(terms.repartition(13).orderBy(F.rand(7)), genres)
    import pandas as pd
    missing, extra = mismatches(a, pd.DataFrame(spark_rows(b), columns=a.columns), 2)
    assert not missing and not extra


def test_doubling_pages_doubles_venue_vectors(spark, sf001):
    pages = tables.event_pages(spark, sf001)
    artist_long = vectors.artist_vectors(tables.artist_terms(spark, sf001), tables.genres(spark, sf001))
    once = vectors.venue_vectors(pages, artist_long)
    # A copy of every page under another crawl doubles every booking.
    copy = pages.withColumn("crawl_id", F.col("crawl_id") + 1_000_000).withColumn("page_id", -F.col("page_id"))
    twice = vectors.venue_vectors(pages.unionByName(copy), artist_long)
    j = once.join(twice.withColumnRenamed("value", "v2"), ["metro_id", "venue_id", "genre_idx"], "full")
    bad = j.where(F.col("value").isNull() | F.col("v2").isNull()
                  | (F.abs(F.col("v2") - 2 * F.col("value")) > 1e-9 * F.abs(F.col("v2"))))
    assert bad.count() == 0


def test_at_most_five_rows_per_request(spark, sf001):
    recs = recommender.recommend_venues(spark, sf001)
    assert recs.groupBy("request_id").count().where("count > 5").count() == 0
    ranks = recs.groupBy("request_id").agg(F.max("rank").alias("m"), F.count("*").alias("n"))
    assert ranks.where("m != n").count() == 0


def test_all_pairs_rows_appear_in_request_answers(spark, sf001):
    pairs = recommender.recommend_all_pairs(spark, sf001).withColumnRenamed("venue_id", "pair_venue")
    recs = recommender.recommend_venues(spark, sf001)
    joined = recs.join(pairs, ["artist_id", "metro_id", "rank"])
    assert joined.count() == recs.count() > 0
    assert joined.where(F.col("venue_id") != F.col("pair_venue")).count() == 0
