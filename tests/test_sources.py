"""Readers and writers by round trip, on files the tests write themselves."""

import os

from pyspark.sql import functions as F

from gigscope.functions.columns import metro_key
from gigscope.operators import events, terms, ticks
from gigscope.sources import files, sinks
from tests import fixtures
from tests.compare import spark_rows


def test_raw_term_files_read_like_the_table(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    for r in fixtures.term_files(spark).collect():
        (folder / r.file_name).write_text(r.content, encoding="utf-8")
    (folder / "notes.md").write_text("not a term file")
    scanned = files.scan_term_responses(spark, str(folder))
    assert scanned.count() == 7
    got = sorted(spark_rows(terms.flatten_term_files(scanned)))
    assert got == sorted(spark_rows(terms.flatten_term_files(fixtures.term_files(spark))))


def test_flat_terms_round_trip(spark, tmp_path):
    flat = terms.flatten_term_files(fixtures.term_files(spark))
    path = str(tmp_path / "flat")
    sinks.write_flat_terms_json(flat, path)
    back = files.scan_artist_terms(spark, path)
    assert sorted(spark_rows(back.select("id", "name", "frequency", "weight"))) == sorted(
        spark_rows(flat.select("artist_id", "genre", "frequency", "weight")))


def test_numeric_ids_read_as_text(spark, tmp_path):
    path = tmp_path / "gen.json"
    path.write_text('{"frequency": 0.5, "name": "rock", "weight": 1.0, "id": 4021}\n')
    assert [r.id for r in files.scan_artist_terms(spark, str(path)).collect()] == ["4021"]


def test_dictionary_csv_round_trip_keeps_quotes_and_blanks(spark, tmp_path):
    rows = [(" brelk", 0), ("rock, roll", 1), ('say "hi"', 2), ("drum & bass", 3)]
    d = spark.createDataFrame(rows, "genre STRING, genre_idx INT")
    path = str(tmp_path / "dict")
    sinks.write_dictionary_csv(d, path)
    assert sorted(spark_rows(files.scan_genre_dictionary(spark, path))) == sorted(rows)
    text = "".join(open(os.path.join(path, p)).read() for p in sorted(os.listdir(path)) if p.endswith(".csv"))
    assert text.splitlines()[0] == " brelk,0"


def test_landed_pages_round_trip_and_replace(spark, tmp_path):
    pages = fixtures.event_pages(spark)
    landed = events.landed_pages(pages).withColumn("metro_key", metro_key("metro_tag"))
    path = str(tmp_path / "landing")
    sinks.land_pages(landed, path)
    # Written in place: moving page folders from a staging folder would leave no marker.
    assert os.path.exists(os.path.join(path, "_SUCCESS"))
    sinks.land_pages(landed.where("page = 1"), path)
    back = files.scan_event_pages(spark, path)
    assert back.count() == 3
    n_events = sorted(r.n for r in back.select(
        F.coalesce(F.size("resultsPage.results.event"), F.lit(-1)).alias("n")).collect())
    assert n_events == [-1, 2, 2]


def test_tick_text_round_trip(spark, tmp_path):
    lines = fixtures.ticks(spark, ["20150601 090000;10.0;1", "20150601 093000;30.0;5"])
    path = str(tmp_path / "ticks")
    lines.write.text(path)
    back = files.scan_ticks(spark, path)
    bars = ticks.bar_lines(ticks.roll_up_ticks(back))
    out = str(tmp_path / "bars")
    sinks.write_text_lines(bars, out, "slot")
    written = [ln for p in sorted(os.listdir(out)) if p.startswith("part-")
               for ln in open(os.path.join(out, p)).read().splitlines()]
    assert written == ["(20150601 090000,10.0,1)", "(20150601 093000,30.0,5)"]
