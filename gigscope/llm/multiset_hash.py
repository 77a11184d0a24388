"""Document fingerprints that can be added up: a homomorphic multiset hash of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, lane by lane modulo 2**16.  Documents with the same
paragraphs in any order have equal fingerprints, and a paragraph is inserted or
deleted by adding or subtracting its vector, without the rest of the text.

A paragraph's vector is itself a sum, over the paragraph and its three-word windows,
of one +1 or -1 per lane.  The difference of two fingerprints then tells how much of
the two texts differs, so fingerprints of similar texts are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigscope.llm.text_stats import let, words

LANES = 128
MODULUS = 1 << 16
_PAIR = (1 << 32) | 1  # the lowest bits of two counters in one 64-bit number


def _parts(text: Column) -> Column:
    """64-bit hashes of all paragraphs and of the word windows within each."""
    def windows(line: Column) -> Column:
        return let(words(line), lambda w: F.transform(
            w, lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2))))

    return F.flatten(F.transform(F.split(text, "\n"), lambda line: F.concat(
        F.array(F.xxhash64(F.lit("paragraph"), line)), windows(line))))


def _wrapped(lane: Column) -> Column:
    """The lane modulo 2**16, from -2**15 to 2**15 - 1."""
    return (F.pmod(lane + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast("smallint")


def fingerprint_texts(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (``LANES`` small integers) of every document.

    Paragraphs are the text's lines, empty ones included.  Null texts count as
    empty.  Rows with equal keys, null ones included, are parts of one document: their
    vectors add up.  Other columns are dropped.
    """
    # Each hash gives one bit a lane.  Two lanes are counted in one sum: a text has fewer than 2**31 parts.
    parts = docs.select(*keys, F.explode(_parts(F.coalesce(F.col(text), F.lit("")))).alias("_first"))
    parts = parts.withColumn("_second", F.xxhash64("_first"))
    sums = [F.sum(F.shiftrightunsigned(half, bit).bitwiseAND(F.lit(_PAIR))).alias(f"{half}{bit}")
            for half in ("_first", "_second") for bit in range(LANES // 4)]
    counted = parts.groupBy(*keys).agg(F.count("*").alias("_n"), *sums)
    pairs = F.array(*[F.col(f"{half}{bit}") for half in ("_first", "_second") for bit in range(LANES // 4)])
    lanes = F.flatten(F.transform(pairs, lambda x: F.array(x.bitwiseAND(F.lit((1 << 32) - 1)), F.shiftright(x, 32))))
    return counted.select(*keys, F.transform(lanes, lambda x: _wrapped(2 * x - F.col("_n"))).alias("fingerprint"))


def combined(left: str | Column, right: str | Column) -> Column:
    """Fingerprint of the paragraphs of both."""
    return F.zip_with(left, right, lambda x, y: _wrapped(x.cast("int") + y.cast("int")))


def without(left: str | Column, right: str | Column) -> Column:
    """Fingerprint of the paragraphs of ``left`` after those of ``right`` are deleted."""
    return F.zip_with(left, right, lambda x, y: _wrapped(x.cast("int") - y.cast("int")))


def as_text(fingerprint: str | Column) -> Column:
    """The lanes as four hexadecimal digits each."""
    lane = F.transform(fingerprint, lambda x: F.lpad(F.hex(F.pmod(x.cast("int"), F.lit(MODULUS))), 4, "0"))
    return F.lower(F.array_join(lane, ""))


def likeness(left: str | Column, right: str | Column) -> Column:
    """Estimated share of common paragraphs and word windows, from 0 to 1; 1 for equal fingerprints.

    The squared length of a fingerprint estimates its number of parts, that of a
    difference the parts that only one side has.  The standard error is below 0.09.
    """
    def size(lanes: Column) -> Column:
        return F.aggregate(lanes, F.lit(0.0), lambda total, x: total + x.cast("double") * x)

    whole = size(F.col(left) if isinstance(left, str) else left) + size(F.col(right) if isinstance(right, str) else right)
    return F.when(whole == 0, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - size(without(left, right)) / whole))
