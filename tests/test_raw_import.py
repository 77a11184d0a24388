"""From raw files to recommendations, and tables that further runs go on with."""

import pytest

from gigscope import __main__ as command_line
from gigscope.plans import incremental, ingest, ticks
from gigscope.sources import tables
from tests.compare import spark_rows


def test_flattening_goes_on_in_its_target(spark, sf0001, tmp_path):
    target = str(tmp_path / "flat")
    incremental.flatten_in_batches(tables.term_files(spark, sf0001), target, max_batches=2)
    whole = sorted(spark_rows(ingest.flatten_term_files(spark, sf0001)), key=repr)
    for _ in range(2):
        assert sorted(spark_rows(incremental.resume_flatten_term_files(spark, sf0001, target)), key=repr) == whole


def test_target_is_refused_where_nothing_is_kept(tmp_path):
    with pytest.raises(SystemExit):
        command_line.main(["genre_count", "data", "out", "--target", str(tmp_path)])


def test_prepared_folders_become_tables(spark, tmp_path):
    # All records are made up, some of them broken on purpose.
    files = {
        "artist_terms/a.json": ['{"frequency": 1.0, "id": 4021, "name": "ro\\nck", "weight": 0.5}', '{"name": "no id"}', '{"id": "7", "na',
                                '{"id": "7", "frequency": "often"}', '{"id": "7"}', '{"id": "7"}'],
        "genres/one.csv": ['"say ""hi"", you",0', "jazz,1", "pop,x", "folk", '"two', 'lines",2'],
        "ticks/day.txt": ["20250602 090000;10.0;1", "20250602 091000;20.0;2", "", "time;price;volume", "20250602 091000;20.00;2"]}
    for name, lines in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    data = str(tmp_path / "tables")
    counts = {tuple(r) for r in ingest.import_prepared_files(spark, str(tmp_path / "in"), data).collect()}
    assert counts == {("terms", 3, 2, 3), ("dictionary", 3, 3, 2), ("ticks", 3, 2, 2)}
    assert {(r.id, r.name) for r in tables.artist_terms(spark, data).collect()} == {("4021", "ro\nck"), ("7", None)}
    assert {tuple(r) for r in tables.genres(spark, data).collect()} == {('say "hi", you', 0), ("jazz", 1), ("two\nlines", 2)}
    bars = ticks.roll_up_ticks_30min(spark, data).collect()
    assert [(b.slot, b.total_volume) for b in bars] == [("20250602 090000", 5)] and abs(bars[0].avg_price - 50 / 3) < 1e-9
    aside = {r.reason for r in spark.read.parquet(f"{data}/quarantine/artist_terms").collect()}
    assert aside == {"unreadable", "no id"}
