"""The hand-computed example: raw files and pages through to recommendations and bars."""

from pyspark.sql import functions as F

from gigscope.operators import clustering, dictionary, events, recommend, terms, ticks, vectors
from tests import fixtures


def _as_history(flat):
    return flat.select(F.col("artist_id").alias("id"), F.col("genre").alias("name"), "frequency", "weight")


def _artist_long(spark):
    flat = terms.flatten_term_files(fixtures.term_files(spark))
    return vectors.artist_vectors(_as_history(flat), fixtures.genres(spark))


def test_flatten_skips_derived_malformed_failed_and_empty(spark):
    rows = terms.flatten_term_files(fixtures.term_files(spark)).orderBy("artist_id", "pos").collect()
    assert [(r.artist_id, r.pos, r.genre) for r in rows] == [
        ("1", 0, "rock"), ("1", 1, "jazz"), ("2", 0, "jazz"), ("2", 1, "pop"), ("2", 2, "jazz"),
        ("6", 0, "polka")]


def test_outcomes(spark):
    got = {r.file_name: (r.outcome, r.n_terms, r.n_lines)
           for r in terms.term_file_outcomes(fixtures.term_files(spark)).collect()}
    assert got == {
        "artist_1.txt": ("ok", 2, 1), "artist_2.txt": ("ok", 3, 1), "artist_3.txt": ("failed_status", 0, 1),
        "artist_4.txt": ("malformed", 0, 1), "artist_5.txt": ("no_terms", 0, 1),
        "artist_6.txt": ("ok", 1, 1), "artist_new_1.txt": ("derived", 0, 1)}


def test_dictionary_in_first_seen_order(spark):
    built = dictionary.build_genre_dictionary(fixtures.term_files(spark))
    assert sorted((r.genre_idx, r.genre) for r in built.collect()) == [(0, "rock"), (1, "jazz"), (2, "pop")]


def test_artist_vectors(spark):
    flat = terms.flatten_term_files(fixtures.term_files(spark))
    feats = {r.artist_id: dict(r.feature)
             for r in vectors.artist_features(_as_history(flat), fixtures.genres(spark)).collect()}
    assert feats == {"1": {0: 0.5, 1: 0.25}, "2": {1: 1.25, 2: 0.125}, "6": {}}


def test_first_performers_and_venue_vectors(spark):
    pages = fixtures.event_pages(spark)
    firsts = sorted(r.artist_id for r in events.first_performers(pages).collect())
    assert firsts == ["1", "1", "2"]
    venues = {r.venue_id: dict(r.feature)
              for r in vectors.venue_features(pages, _artist_long(spark)).collect()}
    assert venues == {"9": {}, "10": {0: 1.5, 1: 2.0, 2: 0.125}, "11": {1: 2.5, 2: 0.25}}


def test_clusters_and_recommendations_with_venue_centres(spark):
    pages = fixtures.event_pages(spark)
    artist_long = _artist_long(spark)
    venues = vectors.venue_features(pages, artist_long)
    centres = [[0.0, 0.0, 0.0], [1.5, 2.0, 0.125], [0.0, 2.5, 0.25]]
    vc = clustering.assign_clusters(venues, centres)
    assert {r.venue_id: r.cluster for r in vc.collect()} == {"9": 0, "10": 1, "11": 2}
    flat = terms.flatten_term_files(fixtures.term_files(spark))
    ac = clustering.assign_clusters(vectors.artist_features(_as_history(flat), fixtures.genres(spark)), centres)
    # Artist 2 ties between centres 0 and 2 at 1.578125; the lower index wins.
    assert {r.artist_id: r.cluster for r in ac.collect()} == {"1": 0, "2": 0, "6": 0}
    requests = spark.createDataFrame([(1, "1", "100"), (2, "99", "100"), (3, "2", "200")],
                                     "request_id BIGINT, artist_id STRING, metro_id STRING")
    recs = recommend.recommend_venues(requests, ac, vc).collect()
    assert [(r.request_id, r.rank, r.venue_id) for r in recs] == [(1, 1, "9")]


def test_limit_orders_venue_ids_as_text(spark):
    vc = spark.createDataFrame([("m", v, 0) for v in ["2", "9", "10", "11", "21", "100"]],
                               "metro_id STRING, venue_id STRING, cluster INT")
    top = recommend.top_venues_per_cluster(vc).orderBy("rank").collect()
    assert [r.venue_id for r in top] == ["10", "100", "11", "2", "21"]


def test_tick_bars_and_text(spark):
    lines = fixtures.ticks(spark, ["20150601 090000;10.0;1", "20150601 092959;20.0;2", "20150601 093000;30.0;5"])
    text = sorted(r.line for r in ticks.bar_lines(ticks.roll_up_ticks(lines)).collect())
    assert text == ["(20150601 090000,15.0,3)", "(20150601 093000,30.0,5)"]


def test_bad_ticks_get_first_reason(spark):
    lines = fixtures.ticks(spark, [
        "", "timestamp;price;volume", "20250603 092802;n/a;1306", "20250731 1249;97.01;3",
        "20250230 093000;1.0;1", "20250602 093000;1.0;99999999999", "20250602 093000;1.;1",
        "20250602 093000;-1.5;+7;extra", "20250602 246000;1.0;1"])
    got = {r.line: r.reason for r in ticks.bad_ticks(lines).collect()}
    assert got == {"": "fields", "timestamp;price;volume": "timestamp", "20250603 092802;n/a;1306": "price",
                   "20250731 1249;97.01;3": "timestamp", "20250230 093000;1.0;1": "timestamp",
                   "20250602 093000;1.0;99999999999": "volume", "20250602 093000;1.;1": "price",
                   "20250602 246000;1.0;1": "timestamp"}


def test_volume_sums_do_not_overflow(spark):
    lines = fixtures.ticks(spark, ["20250602 093000;1.0;2147483647", "20250602 093001;3.0;2147483647"])
    bars = ticks.roll_up_ticks(lines).collect()
    assert [(b.slot, b.avg_price, b.total_volume) for b in bars] == [("20250602 093000", 2.0, 4294967294)]


def test_genre_count_is_the_dimension(spark):
    assert dictionary.genre_count(fixtures.genres(spark)).first().n_genres == 3


def test_page_batches_add_up(spark):
    from gigscope.sources.files import union_event_batches

    pages = fixtures.event_pages(spark)
    other = pages.withColumn("crawl_id", F.lit(2))
    both = union_event_batches(pages, other)
    assert events.flatten_events(both).count() == 2 * events.flatten_events(pages).count()


def test_scaling_a_packed_vector(spark):
    from gigscope.functions.vectors import scale_vector

    df = spark.createDataFrame([({0: 0.5, 1: 0.25}, 2), ({}, 3)], "feature MAP<INT,DOUBLE>, w INT")
    got = [dict(r.scaled) for r in df.select(scale_vector("feature", "w").alias("scaled")).collect()]
    assert got == [{0: 1.0, 1: 0.5}, {}]
