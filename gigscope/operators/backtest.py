"""How well recommendations foresee bookings: venues named from the past against what was booked later."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigscope.operators.events import event_occurrences, performances_of, usable_occurrences

CASE = ["artist_id", "metro_id"]


def new_bookings(history: DataFrame, future: DataFrame) -> DataFrame:
    """Distinct (artist_id, metro_id, venue_id) of events that ``future`` pages list and ``history`` pages don't."""
    known = event_occurrences(history).select("event_id").distinct()
    booked = performances_of(usable_occurrences(future)).where("event_id IS NOT NULL AND artist_id IS NOT NULL")
    return booked.join(known, "event_id", "left_anti").select(*CASE, "venue_id").distinct()


def hit_rates(bookings: DataFrame, named: dict[str, DataFrame]) -> DataFrame:
    """Per method, how many cases there are, how many got a venue and how many a venue that was then booked.

    A case is an artist and a metro of ``bookings``.  ``named`` has each method's
    venues: ``artist_id``, ``metro_id`` and ``venue_id``.
    """
    methods = F.explode(F.array(*(F.lit(method) for method in named)))
    cases = bookings.select(*CASE).distinct().agg(F.count("*").alias("n_cases")).select(methods.alias("method"), "n_cases")
    venues = reduce(DataFrame.unionByName, (rows.select(F.lit(method).alias("method"), *CASE, "venue_id") for method, rows in named.items()))
    answers = venues.join(bookings.withColumn("hit", F.lit(1)), [*CASE, "venue_id"], "left") \
        .groupBy("method", *CASE).agg(F.max("hit").alias("hit")).groupBy("method").agg(F.count("*").alias("answered"), F.count("hit").alias("hits"))
    n_answered, n_hits = (F.coalesce(name, F.lit(0)).alias(f"n_{name}") for name in ("answered", "hits"))
    return cases.join(answers, "method", "left").select("method", "n_cases", n_answered, n_hits) \
        .withColumn("hit_rate", F.try_divide("n_hits", "n_cases"))
