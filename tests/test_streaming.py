"""Streams over files that arrive in steps, including restarts from the checkpoint."""

import pytest
from pyspark.sql import functions as F

from gigscope.__main__ import main
from gigscope.operators import dictionary, recommend, terms, ticks, vectors
from gigscope.streaming import dictionary as dictionary_stream
from gigscope.streaming import pages as page_stream
from gigscope.streaming import requests as request_stream
from gigscope.streaming import terms as term_stream
from gigscope.streaming import ticks as tick_stream
from gigscope.streaming import venues as venue_stream
from gigscope.streaming.common import UpdateLog, newest_rows, run_to_end
from tests import fixtures
from tests.compare import spark_rows


def _arrive(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_term_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    src, sink, ckpt = (str(tmp_path / p) for p in ("src", "sink", "ckpt"))
    files = fixtures.term_files(spark)
    _arrive(files.where(F.col("file_name") < "artist_3"), src)
    run_to_end(term_stream.start(spark, src, sink, ckpt))
    _arrive(files.where(F.col("file_name") >= "artist_3"), src)
    run_to_end(term_stream.start(spark, src, sink, ckpt))
    run_to_end(term_stream.start(spark, src, sink, ckpt))
    got = sorted(spark_rows(term_stream.read_result(spark, sink)))
    assert got == sorted(spark_rows(terms.flatten_term_files(files)))


def test_tick_stream_updates_slots_with_late_lines(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    first = ["20250602 093000;10.0;1", "20250602 100000;5.0;2", "bad line"]
    late = ["20250602 093500;20.0;3", "20250602 093000;10.0;1"]
    _arrive(fixtures.ticks(spark, first), src)
    for q in tick_stream.start(spark, src, out, ckpt):
        run_to_end(q)
    _arrive(fixtures.ticks(spark, late), src)
    for q in tick_stream.start(spark, src, out, ckpt):
        run_to_end(q)
    got = sorted(spark_rows(tick_stream.read_bars(spark, out)))
    want = sorted(spark_rows(ticks.roll_up_ticks(fixtures.ticks(spark, first + late))))
    assert got == want
    assert [r.reason for r in tick_stream.read_quarantine(spark, out).collect()] == ["fields"]


def _page(spark, page_id, fetched_offset_days, events_list):
    from datetime import timedelta

    from gigscope import schemas
    results_page = ("ok", (events_list,), 100, 1, 1)
    row = (page_id, 1, "sk:100", 1, fixtures.T0 + timedelta(days=fetched_offset_days), results_page)
    return spark.createDataFrame([row], schemas.EVENT_PAGES)


def test_page_landing_and_venue_vectors_replace_refetched_pages(spark, tmp_path):
    src = str(tmp_path / "src")
    artist_long = spark.createDataFrame([("1", 0, 1.0), ("2", 1, 2.0)], "artist_id STRING, genre_idx INT, value DOUBLE")
    ev = fixtures._event
    newer = _page(spark, 2, 2, [ev(1, 100, 10, [(2, "headline")])])
    older_late = _page(spark, 1, 1, [ev(1, 100, 10, [(1, "headline")])])
    first = _page(spark, 3, 0, [ev(1, 100, 10, [(1, "support")])])
    for df in (first, newer, older_late):
        _arrive(df, src)
        run_to_end(page_stream.start(spark, src, str(tmp_path / "land"), str(tmp_path / "ck1")))
        run_to_end(venue_stream.start(spark, src, artist_long, str(tmp_path / "vec"), str(tmp_path / "ck2")))
    landed = page_stream.read_landing(spark, str(tmp_path / "land")).collect()
    assert [(r.page_id, r.n_fetches, r.metro_key) for r in landed] == [(2, 3, "sk100")]
    pages = page_stream.read_pages(spark, str(tmp_path / "land"))
    assert pages.collect() == newer.collect()
    vec = [(r.venue_id, r.genre_idx, r.value) for r in venue_stream.read_vectors(spark, str(tmp_path / "vec")).collect()]
    assert vec == [("10", 1, 4.0)]
    batch = vectors.venue_vectors(first.unionByName(newer).unionByName(older_late), artist_long)
    assert sorted(spark_rows(batch)) == [("100", "10", 1, 4.0)]


def test_request_stream_answers_each_request_once(spark, tmp_path):
    src, sink, ckpt = (str(tmp_path / p) for p in ("src", "sink", "ckpt"))
    artists = spark.createDataFrame([("1", 0), ("2", 1)], "artist_id STRING, cluster INT")
    venues = spark.createDataFrame(
        [("100", str(v), f"V{v}", None, 1.0, 2.0, v % 2) for v in range(8)],
        "metro_id STRING, venue_id STRING, venue_name STRING, url STRING, lat DOUBLE, lon DOUBLE, cluster INT")
    reqs = spark.createDataFrame(
        [(i, fixtures.T0, a, m) for i, a, m in [(1, "1", "100"), (2, "2", "100"), (3, "3", "100"), (4, "1", None)]],
        "request_id BIGINT, requested_at TIMESTAMP, artist_id STRING, metro_id STRING")
    _arrive(reqs.where("request_id <= 2"), src)
    run_to_end(request_stream.start(spark, src, artists, venues, sink, ckpt))
    _arrive(reqs.where("request_id > 2"), src)
    run_to_end(request_stream.start(spark, src, artists, venues, sink, ckpt))
    got = sorted(spark_rows(request_stream.read_answers(spark, sink)))
    want = sorted(spark_rows(recommend.recommend_venues(reqs, artists, venues)))
    assert got == want and len(got) == 8


def test_dictionary_stream_equals_a_full_build_in_any_order(spark, tmp_path):
    files = fixtures.term_files(spark)
    wanted = sorted(spark_rows(dictionary.build_genre_dictionary(files)))
    for run, steps in {"up": ["artist_1.txt", "artist_2.txt"], "down": ["artist_2.txt", "artist_1.txt"]}.items():
        src, out, ckpt = (str(tmp_path / run / p) for p in ("src", "out", "ckpt"))
        rest = ~F.col("file_name").isin(steps)
        for part in [F.col("file_name") == steps[0], F.col("file_name") == steps[1], rest]:
            _arrive(files.where(part), src)
            run_to_end(dictionary_stream.start(spark, src, out, ckpt))
        assert sorted(spark_rows(dictionary_stream.read_dictionary(spark, out))) == wanted
        # A batch that is written twice changes nothing.
        dictionary_stream.state_writer(out)(files.where(rest), 2)
        assert sorted(spark_rows(dictionary_stream.read_dictionary(spark, out))) == wanted


def test_logs_are_read_from_their_newest_epoch(spark, tmp_path):
    log = UpdateLog(str(tmp_path / "log"), "k INT, v STRING", lambda rows: newest_rows(rows, ["k"]), every=3)
    assert log.read(spark).count() == 0
    expected = {}
    for batch in range(8):
        rows = {batch % 4: f"v{batch}", 9: f"w{batch}"}
        expected |= rows
        for _ in range(2 if batch in (2, 3) else 1):  # replayed after a stop, also just after a compaction
            log.append(spark.createDataFrame(list(rows.items()), "k INT, v STRING"), batch)
        assert {r.k: r.v for r in log.compact(log.read(spark)).collect()} == expected
        assert len(log.read(spark).inputFiles()) <= 4 * 8
    assert log.read(spark).count() < 16


def test_command_line_goes_on_with_a_stream(spark, tmp_path):
    src, target, *outs = (str(tmp_path / p) for p in ("src", "target", "first", "second"))
    files = fixtures.term_files(spark)
    for part, out in zip(("file_name < 'artist_2'", "file_name >= 'artist_2'"), outs):
        _arrive(files.where(part), src)
        main(["stream", "terms", src, target, "--result", out])
    first, second = (spark_rows(spark.read.parquet(out)) for out in outs)
    assert sorted(second) == sorted(spark_rows(terms.flatten_term_files(files))) and 0 < len(first) < len(second)
