"""Generated inputs checked against brute-force Python versions of the same rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gigscope.operators import events, ticks
from gigscope.operators.indexing import with_row_index
from tests import fixtures

PIECES = ["20250602", "20250230", "20251301", "2025060", " ", "093000", "240000", "0930", "235959",
          ";", ";", ";", "1.5", "-2", "+3.25", "1.", ".5", "n/a", "", "7", "-7", "2147483647", "2147483648",
          "-2147483648", "-2147483649", "00012", "abc"]


def expected_reason(line: str):
    """The validation rules, written out directly."""
    f = line.split(";")
    if len(f) < 3:
        return "fields"
    t = f[0]
    ok_time = bool(re.fullmatch(r"[0-9]{8} [0-9]{6}", t))
    if ok_time:
        try:
            dt.datetime.strptime(t, "%Y%m%d %H%M%S")
        except ValueError:
            ok_time = False
    if not ok_time:
        return "timestamp"
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", f[1]):
        return "price"
    if not re.fullmatch(r"[+-]?[0-9]+", f[2]) or not (-2**31 <= int(f[2]) < 2**31):
        return "volume"
    return None


line_strategy = st.lists(st.sampled_from(PIECES), min_size=0, max_size=7).map("".join)
valid_line = st.tuples(st.sampled_from(["20250602 093000", "20240229 235959", "20250101 000000"]),
                       st.sampled_from(["1.5", "-2", "+3.25", "100"]),
                       st.sampled_from(["7", "-7", "2147483647"])).map(";".join)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(line_strategy, valid_line), min_size=1, max_size=60))
def test_tick_reasons_match_brute_force(spark, lines):
    got = [(r.line, r.reason) for r in ticks.parse_ticks(fixtures.ticks(spark, lines)).collect()]
    assert sorted(got, key=str) == sorted(((x, expected_reason(x)) for x in lines), key=str)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab z", max_size=4), min_size=1, max_size=80, unique=True),
       st.integers(min_value=1, max_value=9))
def test_row_index_is_gapless_in_order(spark, names, n_parts):
    df = spark.createDataFrame([(n,) for n in names], "name STRING").repartition(n_parts)
    got = sorted((r.row_idx, r.name) for r in with_row_index(df, [F.col("name")]).collect())
    assert [i for i, _ in got] == list(range(len(names)))
    assert [n for _, n in got] == sorted(names, key=lambda s: s.encode("utf-8"))


def test_event_reports_do_not_depend_on_ansi_mode(spark):
    pages = fixtures.event_pages(spark)
    before = sorted(map(tuple, events.event_page_quality(pages).collect()))
    flat_before = sorted(map(tuple, events.flatten_events(pages).collect()), key=str)
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = sorted(map(tuple, events.event_page_quality(pages).collect()))
        flat_after = sorted(map(tuple, events.flatten_events(pages).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert before == after and flat_before == flat_after
    assert [r[3] for r in before] == [2, 2, 0]
