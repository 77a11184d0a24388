"""Approximate reports stay within their stated error bounds."""

from pyspark.sql import functions as F

from gigscope.operators import estimates, events
from gigscope.sources import tables


def test_distinct_genre_estimate(spark, sf001):
    terms = tables.artist_terms(spark, sf001)
    est = estimates.approx_genre_count(terms).first()
    exact = terms.where("name IS NOT NULL").select("name").distinct().count()
    assert abs(est.n_genres_est - exact) <= 0.05 * exact
    assert est.n_rows == terms.count()


def test_distinct_performers_estimate(spark, sf001):
    perf = events.flatten_performances(tables.event_pages(spark, sf001))
    est = {r.metro_id: r for r in estimates.approx_distinct_performers(perf).collect()}
    exact = (perf.where("artist_id IS NOT NULL").groupBy("metro_id")
                 .agg(F.count("*").alias("n"), F.count_distinct("artist_id").alias("d")).collect())
    for r in exact:
        e = est[r.metro_id]
        assert e.n_performances == r.n
        assert abs(e.n_artists_est - r.d) <= 0.05 * r.d and e.n_artists_est <= r.n


def test_top_names_bounds(spark, sf001):
    terms = tables.artist_terms(spark, sf001).repartition(7)
    got = {r.name: r.est_rows for r in estimates.approx_top_names(terms).collect()}
    counts = {r.name: r["count"] for r in terms.where("name IS NOT NULL").groupBy("name").count().collect()}
    n = sum(counts.values())
    assert len(got) <= 20
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.005 * n
        assert counts[name] >= 0.01 * n
    for name, c in counts.items():
        if c > 0.05 * n:
            assert name in got
