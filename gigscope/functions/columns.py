"""Scalar column expressions of the recommender and the tick roll-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def artist_id_from_filename(file_name: str | Column) -> Column:
    """``artist_123.txt`` -> ``123``: the text between ``artist_`` and the next ``_`` or ``.``."""
    return F.regexp_extract(col(file_name), r"artist_([^_.]*)", 1)


def metro_key(metro_tag: str | Column) -> Column:
    """``sk:9426`` -> ``sk9426``: the first two ``:``-separated parts, joined without the colon."""
    return F.array_join(F.slice(F.split(col(metro_tag), ":"), 1, 2), "")


def term_score(frequency: str | Column = "frequency", weight: str | Column = "weight") -> Column:
    """Score of one term row: frequency times weight."""
    return col(frequency) * col(weight)


def billing_weight(billing: str | Column = "billing") -> Column:
    """A headliner counts twice; support acts, guests, unknown and null billings once."""
    return F.when(col(billing) == F.lit("headline"), F.lit(2)).otherwise(F.lit(1))


def length_or_zero(array: str | Column) -> Column:
    """Element count of an array, 0 when the array is null (under any ANSI setting)."""
    a = col(array)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))


def is_all_digits(c: str | Column) -> Column:
    return col(c).rlike(r"^[0-9]+\z")


def numeric_text_order(c: str | Column) -> list[Column]:
    """Sort keys that order all-digit strings by integer value, of any length."""
    stripped = F.regexp_replace(col(c), "^0+", "")
    return [F.length(stripped), stripped, col(c)]


def json_doc(**fields: Column) -> Column:
    """A JSON object text with the given keys; null values are written as null."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()]),
                     {"ignoreNullFields": "false"})


# -- ticks -------------------------------------------------------------------

TICK_TIME_PATTERN = "yyyyMMdd HHmmss"
# Tick lines are read with this explicit three-field schema; further fields are
# ignored and quoting is switched off, so a field is exactly the text between
# semicolons.
TICK_SCHEMA = "time STRING, price STRING, volume STRING"
TICK_CSV_OPTIONS = {"sep": ";", "quote": "\u0000", "escape": "\u0000", "mode": "PERMISSIVE",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_TIME_RE = r"^[0-9]{8} [0-9]{6}\z"
_PRICE_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_VOLUME_RE = r"^[+-]?[0-9]+\z"
# Prices are summed exactly as decimals, so a bar's mean does not depend on
# the order in which lines arrive or partitions are combined.
PRICE_DECIMAL = "decimal(38,18)"


def tick_fields(line: str | Column = "line") -> dict[str, Column]:
    """Split a ``time;price;volume`` line and validate each field.

    Returns columns ``reason`` (null for a valid line, else the first failing
    check), ``time`` as delivered, and the parsed ``slot``, ``price`` (decimal),
    ``rough_price`` (double) and ``volume`` (int).
    """
    n_fields = F.size(F.split(col(line), ";", -1))
    fields = F.from_csv(col(line), TICK_SCHEMA, TICK_CSV_OPTIONS)
    ts_text = F.coalesce(fields["time"], F.lit(""))
    price_text = F.coalesce(fields["price"], F.lit(""))
    volume_text = F.coalesce(fields["volume"], F.lit(""))
    hh = F.substring(ts_text, 10, 2).try_cast("int")
    mm = F.substring(ts_text, 12, 2).try_cast("int")
    ss = F.substring(ts_text, 14, 2).try_cast("int")
    time_ok = (ts_text.rlike(_TIME_RE)
               & F.try_to_date(F.substring(ts_text, 1, 8), "yyyyMMdd").isNotNull()
               & (hh <= 23) & (mm <= 59) & (ss <= 59))
    price_ok = price_text.rlike(_PRICE_RE)
    volume = F.when(volume_text.rlike(_VOLUME_RE), volume_text.try_cast("int"))
    reason = (F.when(n_fields < 3, F.lit("fields"))
              .when(~F.coalesce(time_ok, F.lit(False)), F.lit("timestamp"))
              .when(~F.coalesce(price_ok, F.lit(False)), F.lit("price"))
              .when(volume.isNull(), F.lit("volume")))
    slot = F.concat(F.substring(ts_text, 1, 11),
                    F.when(mm < 30, F.lit("00")).otherwise(F.lit("30")), F.lit("00"))
    return {
        "reason": reason,
        "time": ts_text,
        "slot": slot,
        "rough_price": price_text.try_cast("double"),
        "price": price_text.try_cast(PRICE_DECIMAL),
        "volume": volume,
    }
