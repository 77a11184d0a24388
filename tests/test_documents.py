"""JSON exports, checked by parsing them back against the rows they describe."""

import json
import math

from gigscope.operators import recommend
from gigscope.plans import recommender


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9)
    return a == b


def test_recommendation_documents_follow_rank_order(spark, sf001):
    recs = recommender.recommend_venues(spark, sf001).collect()
    docs = {r.request_id: json.loads(r.doc) for r in recommender.recommendation_documents(spark, sf001).collect()}
    by_request = {}
    for r in recs:
        by_request.setdefault(r.request_id, []).append(r)
    assert set(docs) == set(by_request)
    for rid, rows in by_request.items():
        rows.sort(key=lambda r: r.rank)
        items = docs[rid]["recs"]
        assert list(docs[rid]) == ["recs"] and len(items) == len(rows)
        for item, row in zip(items, rows):
            assert set(item) == {"venue", "url", "lat", "lon"}
            assert item["venue"] == row.venue_name and item["url"] == row.url
            assert (item["lat"] is None and row.lat is None) or _same(item["lat"], row.lat)
            assert (item["lon"] is None and row.lon is None) or _same(item["lon"], row.lon)


def test_requests_for_the_same_places_share_a_document(spark):
    requests = spark.createDataFrame([(1, "a", "m"), (2, "b", "m"), (3, "a", "m"), (3, "c", "m"), (4, "c", "x"), (5, "a", None)],
                                     "request_id long, artist_id string, metro_id string")
    artists = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1)], "artist_id string, cluster int")
    venues = spark.createDataFrame([("m", f"v{k}", f"name {k}", None, 1.0, 2.0, int(k == 7)) for k in range(8)],
                                   "metro_id string, venue_id string, venue_name string, url string, lat double, lon double, cluster int")
    asked = recommend.places_asked(requests, artists)
    assert {r.request_id: len(r.places) for r in asked.collect()} == {1: 1, 2: 1, 3: 2, 4: 1}
    docs = {r.request_id: [item["venue"] for item in json.loads(r.doc)["recs"]]
            for r in recommend.recommendation_documents(asked, venues).collect()}
    first = [f"name {k}" for k in range(5)]
    assert docs == {1: first, 2: first, 3: ["name 0", "name 7", *first[1:]]}


def test_metro_documents_list_every_venue_in_id_order(spark, sf001):
    venues = recommender.list_metro_venues(spark, sf001).collect()
    docs = {r.metro_id: json.loads(r.doc) for r in recommender.metro_venue_documents(spark, sf001).collect()}
    by_metro = {}
    for v in venues:
        by_metro.setdefault(v.metro_id, []).append(v)
    assert set(docs) == set(by_metro)
    for metro, rows in by_metro.items():
        rows.sort(key=lambda r: r.venue_id.encode("utf-8"))
        items = docs[metro]["vecs"]
        assert [i["venid"] for i in items] == [r.venue_id for r in rows]
        for item, row in zip(items, rows):
            assert set(item) == {"venid", "venname", "url", "lat", "long", "feature"}
            assert item["venname"] == row.venue_name
            feature = {int(k): v for k, v in item["feature"].items()}
            assert feature.keys() == row.feature.keys()
            assert all(_same(feature[k], row.feature[k]) for k in feature)
