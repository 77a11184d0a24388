"""Hand-written cases of malformed or unusual input; all values are made up for the tests."""

import csv
import glob

from pyspark.sql import functions as F

from gigscope.operators import merge, terms, ticks
from gigscope.plans import generators
from gigscope.sources import sinks


def test_only_one_json_value_is_a_valid_line(spark):
    lines = {'{"response": {}}': True, "5": True, "[]": True, "{'a': 1}": False, "NaN": False, "": False,
             '{"a": 1}<html>': False, '{"a": 1} {"b": 2}': False, '{"a": 1, "a": 2}': True}
    rows = spark.createDataFrame(list(lines.items()), "line string, valid boolean")
    found = rows.select("line", terms.parse_response(F.col("line"))["valid"].alias("valid")).collect()
    assert {r["line"]: r["valid"] for r in found} == lines


def test_dictionary_csv_keeps_every_name(spark, tmp_path):
    names = ['say "hi"', "two\nlines", "back\\slash", "", " blank ", "a,b"]
    table = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "genre string, genre_idx int")
    path = str(tmp_path / "genres")
    sinks.write_dictionary_csv(table.coalesce(1), path)
    assert [r["genre"] for r in sinks.read_dictionary_csv(spark, path).orderBy("genre_idx").collect()] == names
    read = []
    for part in sorted(glob.glob(path + "/part-*")):
        with open(part, newline="") as lines:
            read += list(csv.reader(lines))
    assert [r[0] for r in read] == names


def test_tick_fields_end_at_the_line_end_and_long_prices_count(spark):
    rows = spark.createDataFrame([("20260105 090000;2;5\r",), ("20260105 090000;1;5",),
                                  ("20260105 090100;" + "9" * 25 + ";1",)], "line string")
    assert [r["reason"] for r in ticks.bad_ticks(rows).collect()] == ["volume"]
    bar = ticks.roll_up_ticks(rows).first()
    assert abs(bar["avg_price"] / 5e24 - 1) < 1e-9 and bar["total_volume"] == 6


def test_rounding_is_no_change_but_other_values_are(spark):
    schema = "id string, name string, feature map<int,double>"
    old = spark.createDataFrame([("1", "a", {0: 0.3, 2: 1.0}), ("2", None, {})], schema)
    same = spark.createDataFrame([("1", "a", {2: 1.0, 0: 0.1 + 0.2}), ("2", None, {})], schema)
    assert not merge.changes_anything(old, same, ["id"])
    for changed in [("1", "b", {0: 0.3, 2: 1.0}), ("1", "a", {0: 0.4, 2: 1.0}), ("1", "a", {0: 0.3}), ("3", "a", {})]:
        assert merge.changes_anything(old, spark.createDataFrame([changed], schema), ["id"])


def test_generator_draws_its_documented_number(spark, sf0001):
    rows = generators.generate_artist_terms(spark, sf0001)
    assert rows.select("draw_id").distinct().count() == generators.DEFAULT_DRAWS == 900_000
