"""Explicit schemas of every input, so no reader infers or reads by position."""

from __future__ import annotations

from pyspark.sql import types as T

GENRES = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("genre_idx", T.IntegerType()),
])

# Flat artist-term rows as the term history stores them.
ARTIST_TERMS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("frequency", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])

TERM_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

TICKS = T.StructType([T.StructField("line", T.StringType())])

REC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("metro_id", T.StringType()),
])

# One term-service response, as found on each line of a raw term file.
TERM_RESPONSE_DDL = (
    "response STRUCT<status: STRUCT<version: STRING, code: INT, message: STRING>, "
    "terms: ARRAY<STRUCT<frequency: DOUBLE, name: STRING, weight: DOUBLE>>>, "
    "_corrupt_record STRING"
)

PERFORMANCE = T.StructType([
    T.StructField("artist", T.StructType([
        T.StructField("displayName", T.StringType()),
        T.StructField("id", T.LongType()),
    ])),
    T.StructField("billing", T.StringType()),
])

VENUE = T.StructType([
    T.StructField("displayName", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("metroArea", T.StructType([
        T.StructField("displayName", T.StringType()),
        T.StructField("id", T.LongType()),
    ])),
    T.StructField("uri", T.StringType()),
])

EVENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("displayName", T.StringType()),
    T.StructField("start", T.StructType([T.StructField("date", T.StringType())])),
    T.StructField("location", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ])),
    T.StructField("performance", T.ArrayType(PERFORMANCE)),
    T.StructField("venue", VENUE),
])

RESULTS_PAGE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("results", T.StructType([T.StructField("event", T.ArrayType(EVENT))])),
    T.StructField("perPage", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("totalEntries", T.IntegerType()),
])

EVENT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("metro_tag", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("resultsPage", RESULTS_PAGE),
])

TABLES = {
    "genres": GENRES,
    "artist_terms": ARTIST_TERMS,
    "term_files": TERM_FILES,
    "event_pages": EVENT_PAGES,
    "ticks": TICKS,
    "rec_requests": REC_REQUESTS,
}

# Landed pages keep their fetch time to the microsecond.
LANDED_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Standard CSV quoting: quotes inside a field are doubled, names may hold line breaks,
# and no name reads as null.
DICTIONARY_CSV = {"header": "false", "escape": '"', "quote": '"', "multiLine": "true", "nullValue": "\u0001",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
