"""Single-key lookups read only what they need from the written tables."""

from gigscope.operators import recommend
from gigscope.plans.model import ModelInputs


def _plan(df) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_single_key_lookups_prune_and_agree_with_bulk(spark, sf0001):
    m = ModelInputs(spark, sf0001, "lookup_check")
    artists, venues = m.serving_tables()
    some = venues.orderBy("metro_id", "venue_id").first()
    one = recommend.venue_feature(venues, some.metro_id, some.venue_id).collect()
    assert [r.feature for r in one] == [some.feature]
    plan = _plan(recommend.venue_feature(venues, some.metro_id, some.venue_id))
    assert "PartitionFilters: [isnotnull(metro_id" in plan and "PushedFilters: [IsNotNull(venue_id), EqualTo(venue_id" in plan
    listed = recommend.metro_venues(venues, some.metro_id).count()
    assert listed == venues.where(venues.metro_id == some.metro_id).count()
    a = artists.orderBy("artist_id").first()
    assert recommend.artist_feature(artists, a.artist_id).first().feature == a.feature
    assert "EqualTo(artist_id" in _plan(recommend.artist_feature(artists, a.artist_id))
    assert recommend.artist_feature(artists, "no such artist").count() == 0
