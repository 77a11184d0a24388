"""Statistics of whole texts as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def count_signs(text: Column, signs: str) -> Column:
    return F.length(text) - F.length(F.translate(text, signs, ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words_: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in the text.

    Windows are compared by 64-bit hashes.  Most texts have no repeated window
    and stop at counting distinct ones; the others sort windows by hash.
    """
    def hashes(w: Column) -> Column:
        return let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.transform(
            F.sequence(F.lit(1), F.size(h) - (window - 1)), lambda i: F.xxhash64(F.slice(h, i, window))))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        places = let(ordered, lambda s: F.filter(s, lambda x, j: F.coalesce(
            (F.get(s, j + 1)["h"] == x["h"]) | (F.when(j > 0, F.get(s, j - 1)["h"]) == x["h"]),
            F.get(s, j + 1)["h"] == x["h"], F.when(j > 0, F.get(s, j - 1)["h"]) == x["h"], F.lit(False))))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(F.transform(places, lambda x: x["i"])), start, lambda a, p: F.struct(
            (a["n"] + window - F.greatest(F.lit(0), a["end"] - p)).alias("n"), (p + window).alias("end")), lambda a: a["n"])

    return let(words_, lambda w: F.when(F.size(w) <= window, 0).otherwise(
        let(hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))))
