"""Raw term-service files -> flat artist-term rows, outcomes and the genre dictionary.

A raw file holds one JSON response per line.  Earlier flat outputs share the
folder and are recognised by ``new`` in their name.  Flattening reads line 0
only and trusts the status code; the dictionary reads every line and trusts
the status message.  Both skip lines that are not valid JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigscope import schemas
from gigscope.functions.columns import artist_id_from_filename, length_or_zero

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def parse_response(text: F.Column) -> F.Column:
    """Parse one line as a term response; returns a struct with ``valid``."""
    parsed = F.from_json(text, schemas.TERM_RESPONSE_DDL, _JSON_OPTIONS)
    # The response parser is lenient; a valid line is exactly one JSON value.  The 0 after it
    # is only found if the line closes no bracket that it did not open.
    values = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _STRICT_JSON)
    valid = F.coalesce(F.size(values) == 2, F.lit(False))
    return F.struct(valid.alias("valid"), parsed["response"].alias("response"))


def without_derived_files(files: DataFrame) -> DataFrame:
    """Drop earlier flat outputs, whose names contain ``new``."""
    return files.where(~F.col("file_name").contains("new"))


def first_line(content: F.Column) -> F.Column:
    return F.substring_index(content, "\n", 1)


def content_lines(files: DataFrame) -> DataFrame:
    """One row per newline-separated line; an empty piece after a final newline is not a line."""
    pieces = F.split(F.col("content"), "\n", -1)
    n = F.size(pieces)
    n_lines = (F.when(F.col("content") == "", F.lit(0))
               .when(F.element_at(pieces, -1) == "", n - 1)
               .otherwise(n))
    return (files
            .select("file_name", F.posexplode(F.slice(pieces, 1, F.greatest(n_lines, F.lit(1))))
                    .alias("line_no", "line"), n_lines.alias("n_lines"))
            .where(F.col("line_no") < F.col("n_lines"))
            .drop("n_lines"))


def flatten_term_files(files: DataFrame, keep_file: bool = False) -> DataFrame:
    """Flat term rows from raw files: ``(artist_id, line_no, pos, genre, frequency, weight)``.

    Skips derived files, files whose first line is not valid JSON, responses
    whose status code is missing or above 0, and responses without terms.
    Terms named twice stay twice.  ``keep_file`` adds the source ``file_name``.
    """
    parsed = (without_derived_files(files)
              .select("file_name", parse_response(first_line(F.col("content"))).alias("p")))
    ok = parsed.where(F.col("p.valid") & (F.col("p.response.status.code") <= 0))
    extra = ["file_name"] if keep_file else []
    return ok.select(
        artist_id_from_filename("file_name").alias("artist_id"),
        F.lit(0).alias("line_no"),
        F.posexplode("p.response.terms").alias("pos", "term"),
        *extra,
    ).select(
        "artist_id", "line_no", F.col("pos").cast("int").alias("pos"),
        F.col("term.name").alias("genre"),
        F.col("term.frequency").alias("frequency"),
        F.col("term.weight").alias("weight"),
        *extra,
    )


def term_file_outcomes(files: DataFrame) -> DataFrame:
    """Classify each raw file by what flattening does with it.

    ``outcome`` is ``derived``, ``malformed``, ``failed_status``, ``no_terms`` or
    ``ok``; ``n_terms`` counts line-0 terms of ``ok`` files; ``n_lines`` counts lines.
    """
    p = parse_response(first_line(F.col("content")))
    pieces = F.split(F.col("content"), "\n", -1)
    n_lines = (F.when(F.col("content") == "", F.lit(0))
               .when(F.element_at(pieces, -1) == "", F.size(pieces) - 1)
               .otherwise(F.size(pieces)))
    scored = files.select("file_name", "content", p.alias("p"))
    code = F.col("p.response.status.code")
    n_terms = length_or_zero("p.response.terms")
    outcome = (F.when(F.col("file_name").contains("new"), F.lit("derived"))
               .when(~F.col("p.valid"), F.lit("malformed"))
               .when(code.isNull() | (code > 0), F.lit("failed_status"))
               .when(n_terms == 0, F.lit("no_terms"))
               .otherwise(F.lit("ok")))
    return scored.select(
        "file_name",
        outcome.alias("outcome"),
        F.when(outcome == "ok", n_terms).otherwise(F.lit(0)).cast("int").alias("n_terms"),
        n_lines.cast("int").alias("n_lines"),
    )


def successful_terms(files: DataFrame) -> DataFrame:
    """Every term of every line whose status message is exactly ``Success``.

    Returns ``(artist_id, file_name, line_no, pos, genre)`` with null names dropped.
    """
    lines = content_lines(without_derived_files(files))
    parsed = lines.select("file_name", "line_no", parse_response(F.col("line")).alias("p"))
    ok = parsed.where(F.col("p.valid") & (F.col("p.response.status.message") == "Success"))
    return (ok.select(artist_id_from_filename("file_name").alias("artist_id"), "file_name",
                      "line_no", F.posexplode("p.response.terms").alias("pos", "term"))
              .select("artist_id", "file_name", "line_no", "pos", F.col("term.name").alias("genre"))
              .where(F.col("genre").isNotNull()))


def first_seen_genres(files: DataFrame) -> DataFrame:
    """Distinct genre names with the position of their first appearance.

    Files are ordered by artist id text, then file name; then line and term
    position.  Returns ``(genre, first_seen STRUCT)``.
    """
    terms = successful_terms(files)
    return terms.groupBy("genre").agg(
        F.min(F.struct("artist_id", "file_name", "line_no", "pos")).alias("first_seen"))
