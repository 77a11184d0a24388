"""Physical plans: the flagship runs in the JVM, without cartesian products, with pruned scans."""

import re

import numpy as np

from gigscope.operators import clustering
from gigscope.plans import recommender
from gigscope.plans.model import ModelInputs


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(qe, "formatted")


def test_flagship_plan_has_no_python_and_no_cartesian(spark, sf0001):
    plan = _plan(recommender.recommend_venues(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(recommender.recommend_venues(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert any(s.startswith("struct<request_id:bigint,artist_id:string") and "requested_at" not in s
               for s in schemas)


def test_normalized_assignment_matches_brute_force(spark, sf0001):
    m = ModelInputs(spark, sf0001, "normalized_check")
    m.serving_tables()
    from gigscope.functions.vectors import normalize, normalize_rows

    centres = normalize_rows(m.fixed_centres)
    got = clustering.assign_clusters(m.venue_features.withColumn("feature", normalize("feature")), centres,
                                     with_distance=True).collect()
    c = np.array(centres)
    for r in got:
        x = np.zeros(m.dimension)
        for k, v in r.feature.items():
            x[k] = v
        d = ((c - x) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-9
        assert abs(r.dist2 - d.min()) <= 1e-9 + 1e-9 * d.min()
    recs = recommender.recommend_venues_normalized(spark, sf0001)
    assert recs.groupBy("request_id").count().where("count > 5").count() == 0


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from gigscope.__main__ import main
    from gigscope.plans.catalog import JOBS

    assert {"recommend_venues", "land_event_pages", "roll_up_ticks_30min"} < set(JOBS)
    out = str(tmp_path / "genre_count")
    main(["approx_genre_count", sf0001, out])
    assert spark.read.parquet(out).count() == 1
