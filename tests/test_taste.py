"""Models per metro, similar venues, upcoming events and reduced vectors against brute force."""

import math
import os
from collections import defaultdict
from datetime import timedelta, timezone

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from gigscope.operators import backtest, metro_models, reduction, upcoming, vectors
from gigscope.plans import recommender
from gigscope.plans.model import ModelInputs
from gigscope.sources import sinks
from tests import fixtures


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def dense(features, dimension):
    rows = np.zeros((len(features), dimension))
    for row, feature in zip(rows, features):
        for genre, value in feature.items():
            row[genre] = value
    return rows


def test_upcoming_events_equal_brute_force(spark, folder):
    m = ModelInputs(spark, folder, "test_upcoming")
    found = defaultdict(list)
    for r in recommender.recommend_upcoming_events(spark, folder).orderBy("request_id", "rank").collect():
        found[r.request_id].append((r["rank"], r.start_date, r.event_id, r.event_name, r.venue_id))
    pages, listings = {}, {}
    for p in m.pages.collect():
        key, order = (p.crawl_id, p.metro_tag, p.page), (p.fetched_at, p.page_id)
        if key not in pages or order > pages[key][0]:
            pages[key] = order, p
    for order, p in pages.values():
        for pos, e in enumerate(p.resultsPage.results.event or []):
            date = e.start.date if e.start else None
            if e.id is not None and e.venue and e.venue.id is not None and e.venue.metroArea and e.venue.metroArea.id is not None and date:
                if e.id not in listings or (*order, pos) > listings[e.id][0]:
                    listings[e.id] = (*order, pos), e
    artists = {a.artist_id: a for a in m.artist_clusters.collect()}
    centres, events = np.array(m.fixed_centres), defaultdict(list)
    for _, e in listings.values():
        vector = np.zeros(m.dimension)
        for p in e.performance or []:
            known = artists.get(str(p.artist.id)) if p.artist else None
            for genre, value in (known.feature if known else {}).items():
                vector[genre] += value * (2 if p.billing == "headline" else 1)
        cluster = int(np.argmin(np.round(((centres - vector) ** 2).sum(1), 9)))
        events[str(e.venue.metroArea.id), cluster].append((e.start.date, e.id, e.displayName, str(e.venue.id)))
    answered = 0
    for r in m.requests.collect():
        day = r.requested_at.astimezone(timezone.utc).strftime("%Y-%m-%d")
        listed = events.get((r.metro_id, artists[r.artist_id].cluster), []) if r.artist_id in artists else []
        want = [(k, *e) for k, e in enumerate(sorted(e for e in listed if e[0] >= day)[:5], 1)]
        assert found.pop(r.request_id, []) == want
        answered += bool(want)
    assert not found and answered


def test_next_events_start_on_the_day_of_the_request(spark):
    events = spark.createDataFrame(
        [(i, f"E{i}", f"2026-02-{day:02d}", "m", "v", 0) for i, day in enumerate([1, 3, 3, 3, 3, 3, 3, 9, 20])],
        "event_id BIGINT, event_name STRING, start_date STRING, metro_id STRING, venue_id STRING, cluster INT")
    late = timedelta(hours=23, minutes=59)
    requests = spark.createDataFrame(
        [(d, fixtures.T0.replace(month=2, day=d) + late, "a", "m") for d in (1, 2, 3, 4, 9, 10, 20, 21)],
        "request_id BIGINT, requested_at TIMESTAMP, artist_id STRING, metro_id STRING")
    found = defaultdict(list)
    clusters = spark.createDataFrame([("a", 0)], "artist_id STRING, cluster INT")
    for r in upcoming.upcoming_events(requests, clusters, events).orderBy("request_id", "rank").collect():
        found[r.request_id].append(r.event_id)
    assert found == {1: [0, 1, 2, 3, 4], 2: [1, 2, 3, 4, 5], 3: [1, 2, 3, 4, 5], 4: [7, 8], 9: [7, 8], 10: [8], 20: [8]}


def check_models(rows, venues, dimension):
    models = defaultdict(dict)
    for r in rows:
        models[r.metro_id][r.cluster] = r
    by_metro = defaultdict(list)
    for v in venues:
        by_metro[v.metro_id].append(v.feature)
    assert models.keys() == by_metro.keys()
    for metro, features in by_metro.items():
        points, own = dense(features, dimension), models[metro]
        assert sorted(own) == list(range(len(own)))
        assert len(own) == min(28, len({tuple(p) for p in points}))
        centres = np.array([own[k].centre for k in range(len(own))])
        nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        for k, r in own.items():
            assert r["size"] == (nearest == k).sum()
            assert not r["size"] or np.linalg.norm(points[nearest == k].mean(0) - centres[k]) < 1e-4


def test_large_metros_settle_from_a_partial_start(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [("m", {0: float(x), 1: float(y)}) for x, y in rng.normal(size=(600, 2)) + rng.choice([0.0, 9.0], (600, 2))] + [("n", {})] * 3
    venues = spark.createDataFrame(rows, "metro_id STRING, feature MAP<INT,DOUBLE>")

    def store(df, name):
        return sinks.materialize(df, str(tmp_path / name))

    points = store(metro_models.distinct_points(venues), "points")
    models = metro_models.fit(points, 2, store, k=4, start_points=40)
    found = {r.metro_id: np.array(r.centres) for r in models.collect()}
    data = dense([f for m, f in rows if m == "m"], 2)
    nearest = ((data[:, None] - found["m"]) ** 2).sum(2).argmin(1)
    assert found["n"].tolist() == [[0.0, 0.0]] and len(list(tmp_path.glob("step-*"))) > 1
    for k in range(4):
        assert np.linalg.norm(data[nearest == k].mean(0) - found["m"][k]) < 1e-4


def test_a_step_moves_centres_to_the_mean_over_all_parts(spark, monkeypatch):
    monkeypatch.setattr(metro_models, "PART_POINTS", 5)
    rows = [("m", {0: float(i)}) for i in range(40)] + [("m", {1: 50.0})] * 3 + [("n", {})]
    points = metro_models.dealt_points(metro_models.distinct_points(spark.createDataFrame(rows, "metro_id STRING, feature MAP<INT,DOUBLE>")))
    start = [("m", [[1.0, 0.0], [0.0, 40.0], [-90.0, 0.0]]), ("n", [[0.0, 0.0]])]
    moved = {r.metro_id: r for r in metro_models.lloyd_step(points, spark.createDataFrame(start, metro_models.CENTRES)).collect()}
    assert points.where("metro_id = 'm'").select("part").distinct().count() > 1
    assert moved["m"].centres == [[19.5, 0.0], [0.0, 50.0], [-90.0, 0.0]] and moved["m"].moved == 18.5
    assert moved["n"].centres == [[0.0, 0.0]] and moved["n"].moved == 0


def test_projection_and_no_variance(spark):
    table = spark.createDataFrame([("a", {0: 1.0, 2: 2.0}), ("b", {})], "id STRING, feature MAP<INT,DOUBLE>")
    found = reduction.project(table, np.array([[1.0, 0.0, 0.5], [0.0, 1.0, 1.0]])).collect()
    assert [(r.id, r.reduced) for r in found] == [("a", [2.0, 2.0]), ("b", [0.0, 0.0])]
    assert len(reduction.principal_components(table.where("id = 'b'"), 3)[0]) == 0


def test_genre_shares_of_a_metro_add_up(spark, folder):
    rows = recommender.metro_genre_shares(spark, folder).collect()
    total = defaultdict(float)
    for r in rows:
        total[r.metro_id] += r.share
        assert math.isclose(r.lift, r.share / r.overall_share)
    assert rows and all(math.isclose(x, 1) for x in total.values())


def test_an_update_rewrites_only_the_partitions_it_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks.SharedTable, "MAX_LIVE", 3)
    schema = spark.createDataFrame([], "metro_id STRING, venue_id STRING, name STRING").schema
    rows = {(m, v): "old" for m in ("1", "2", "3", "x y") for v in ("a", "b")}
    table = sinks.SharedTable(spark, str(tmp_path / "venues"), schema, "metro_id")

    def frame(found):
        return spark.createDataFrame([(*k, v) for k, v in found.items()], schema)

    table.write(frame(rows), {"1", "2", "3", "x y"})
    for step, key in enumerate([("2", "a"), ("4", "new"), ("x y", "b"), ("2", "b"), ("1", "a")], 2):
        new = {key: f"step {step}", ("3", "a"): rows["3", "a"]}
        rows |= new
        table.upsert(frame(new), ["metro_id", "venue_id"])
        version = table.latest()
        assert version.endswith(f"v={step:06d}") and {tuple(r) for r in table.read().collect()} == {(*k, v) for k, v in rows.items()}
        written = {r[0] for r in spark.read.schema(schema).parquet(f"{version}/data").select("metro_id").distinct().collect()}
        assert key[0] in written and (step > 3 or written == {key[0]})
        assert len(set(table.manifest().values())) <= 3
    table.upsert(frame(rows), ["metro_id", "venue_id"])
    assert table.latest() == version


def test_landing_shuffles_the_pages_once(spark):
    from gigscope.operators.events import landed_pages

    landed = landed_pages(fixtures.event_pages(spark))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(landed._jdf.queryExecution(), "simple")
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert landed.where(F.col("resultsPage").isNotNull()).count() == 3


def test_fans_of_one_artist_get_its_venues(spark, sf001):
    requests = ModelInputs(spark, sf001, "test_fans").requests
    fans = requests.select(F.col("request_id").alias("fan_id"), "metro_id")
    likes = requests.select(F.col("request_id").alias("fan_id"), "artist_id")
    found = {(r.fan_id, r["rank"]): (r.n_artists, r.venue_id) for r in recommender.recommend_for_fans(
        spark, sf001, likes.unionByName(likes), fans).collect()}
    wanted = {(r.request_id, r["rank"]): (1, r.venue_id) for r in recommender.recommend_venues(spark, sf001).collect()}
    assert found == wanted and found


def test_liked_artists_add_up(spark):
    features = spark.createDataFrame([("a", {0: 1.0, 2: 0.5}), ("b", {2: 0.25}), ("c", {})], "artist_id STRING, feature MAP<INT,DOUBLE>")
    likes = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (1, "x"), (2, "c"), (3, "x"), (4, None)], "fan_id BIGINT, artist_id STRING")
    found = {r.fan_id: (r.n_artists, dict(r.feature)) for r in vectors.summed_features(likes, features, "fan_id").collect()}
    assert found == {1: (2, {0: 1.0, 2: 0.75}), 2: (1, {})}


def test_backtest_counts_bookings_that_only_later_pages_list(spark, folder):
    pages = {}
    for p in ModelInputs(spark, folder, "test_backtest").pages.collect():
        later = p.fetched_at.astimezone(timezone.utc) >= recommender.BACKTEST_FROM
        key, order = (later, p.crawl_id, p.metro_tag, p.page), (p.fetched_at, p.page_id)
        if key not in pages or order > pages[key][0]:
            pages[key] = order, p
    events = [(key[0], e) for key, (_, p) in pages.items() for e in p.resultsPage.results.event or []]
    known = {e.id for later, e in events if not later}
    before = model_before(spark, folder)
    artists = {r.artist_id for r in before.artist_features.collect()}
    booked = defaultdict(set)
    for later, e in events:
        if later and e.id is not None and e.id not in known and e.venue and e.venue.id is not None and e.venue.metroArea and e.venue.metroArea.id is not None:
            for p in e.performance or []:
                if p.artist and str(p.artist.id) in artists:
                    booked[str(p.artist.id), str(e.venue.metroArea.id)].add(str(e.venue.id))
    listed, clusters = defaultdict(list), {r.artist_id: r.cluster for r in before.artist_clusters.collect()}
    for v in before.venue_clusters.collect():
        listed[v.metro_id, v.cluster].append(v.venue_id)
    named = {case: sorted(listed[case[1], clusters[case[0]]])[:5] for case in booked}
    result = {r.method: r for r in recommender.backtest_recommendations(spark, folder).collect()}
    assert result.keys() == {"cluster", "cosine"}
    hits = sum(bool(booked[case] & set(venues)) for case, venues in named.items())
    assert result["cluster"][1:] == (len(booked), sum(map(bool, named.values())), hits, hits / len(booked))
    assert result["cosine"].n_cases == len(booked) >= result["cosine"].n_answered >= result["cosine"].n_hits > 0


def model_before(spark, folder):
    """The model's inputs with only the pages that the backtest may learn from."""
    pages = ModelInputs(spark, folder, "pages").pages
    return ModelInputs(spark, folder, "test_backtest", pages=pages.where(F.col("fetched_at") < F.lit(recommender.BACKTEST_FROM)))


def test_hit_rates_without_cases_or_answers(spark):
    columns = "artist_id STRING, metro_id STRING, venue_id STRING"
    booked = spark.createDataFrame([("a", "m", "1"), ("a", "m", "2"), ("b", "m", "1")], columns)
    named = {"x": spark.createDataFrame([("a", "m", "2"), ("a", "m", "1"), ("b", "m", "3")], columns), "y": booked.limit(0)}
    rates = {tuple(r) for r in backtest.hit_rates(booked, named).collect()}
    assert rates == {("x", 2, 2, 1, 0.5), ("y", 2, 0, 0, 0.0)}
    assert {tuple(r) for r in backtest.hit_rates(booked.limit(0), {"y": booked.limit(0)}).collect()} == {("y", 0, 0, 0, None)}
