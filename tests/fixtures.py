"""Small inputs built by the tests, in the shapes of the real tables.

All names, ids and values here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from gigscope import schemas

T0 = datetime(2026, 1, 5, tzinfo=timezone.utc)


def response(code, message, terms=None):
    body = {"response": {"status": {"version": "4.2", "code": code, "message": message}}}
    if terms is not None:
        body["response"]["terms"] = [{"frequency": f, "name": n, "weight": w} for n, f, w in terms]
    return json.dumps(body)


def term_files(spark):
    """The hand-computed example: six responses and one earlier flat output."""
    rows = [
        ("artist_1.txt", response(0, "Success", [("rock", 1.0, 0.5), ("jazz", 0.5, 0.5)]) + "\n"),
        ("artist_2.txt", response(0, "Success", [("jazz", 1.0, 1.0), ("pop", 0.5, 0.25), ("jazz", 0.25, 1.0)])),
        ("artist_3.txt", response(5, "Missing")),
        ("artist_4.txt", '{"response": {"status": {"code": 0, "mess'),
        ("artist_5.txt", response(0, "Success", [])),
        ("artist_6.txt", response(0, "Partial", [("polka", 1.0, 1.0)])),
        ("artist_new_1.txt", json.dumps({"frequency": 1.0, "name": "rock", "weight": 1.0, "id": "1"})),
    ]
    return spark.createDataFrame([(f, T0, c) for f, c in rows], schemas.TERM_FILES)


def genres(spark):
    return spark.createDataFrame([("rock", 0), ("jazz", 1), ("pop", 2)], schemas.GENRES)


def _event(event_id, metro, venue, perfs):
    performance = None if perfs is None else [((f"Artist {a}", a), b) for a, b in perfs]
    venue_struct = (f"Venue {venue}", venue, 1.0 * venue, -1.0 * venue, (f"Metro {metro}", metro),
                    f"https://venues.example.org/{venue}")
    return (event_id, f"Event {event_id}", ("2026-02-01",), ("City", 0.0, 0.0), performance, venue_struct)


def event_pages(spark, pages=None):
    """Pages of the hand-computed example; page 3 has no event list."""
    if pages is None:
        pages = [
            (1, [_event(1, 100, 10, [(1, "headline"), (2, "support")]), _event(2, 100, 9, [])]),
            (2, [_event(3, 100, 10, [(1, "guest"), (99, "headline")]), _event(4, 200, 11, [(2, "headline")])]),
            (3, None),
        ]
    rows = []
    for page_no, events in pages:
        results_page = ("ok", (events,), 100, page_no, 4)
        rows.append((page_no, 1, "sk:100", page_no, T0, results_page))
    return spark.createDataFrame(rows, schemas.EVENT_PAGES)


def ticks(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], schemas.TICKS)
