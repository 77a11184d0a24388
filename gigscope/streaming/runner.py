"""Run one stream over the Parquet files in a landing folder.

    spark-submit gigscope/__main__.py stream terms /landing/term_files /streams/terms --result /out/flat_terms

A run handles what has arrived since the last one and ends, so it can be
scheduled; with ``--follow`` it goes on until it is stopped.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from gigscope.operators import recommend, vectors
from gigscope.plans.refresh import read_model
from gigscope.session import build_session, new_run_dir
from gigscope.sources import sinks
from gigscope.streaming import dictionary, pages, requests, terms, ticks, venues
from gigscope.streaming.common import run_to_end

READERS = {"terms": terms.read_result, "dictionary": dictionary.read_dictionary, "ticks": ticks.read_bars,
           "pages": pages.read_landing, "venues": venues.read_vectors, "requests": requests.read_answers}
STARTERS = {"terms": terms.start, "dictionary": dictionary.start, "ticks": ticks.start, "pages": pages.start}
NEED_MODEL = ("requests", "venues")


def with_model(spark: SparkSession, stream: str, version: str, source: str) -> Callable:
    """The starter of a stream that reads the tables of a fitted model."""
    model = read_model(spark, version)
    if stream == "venues":
        return partial(venues.start, spark, source, vectors.unpack(model["artists"], ["artist_id"]))
    listed = model["venues"].select("metro_id", "venue_id", "venue_name", "url", "lat", "lon", "cluster")
    # Written once, so that no batch ranks the venues again.
    top = sinks.materialize(recommend.top_venues_per_cluster(listed).drop("rank"), f"{new_run_dir(spark, 'answer-requests')}/venues")
    return partial(requests.start, spark, source, model["artists"], top)


def main(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="gigscope stream", description=__doc__.splitlines()[0])
    parser.add_argument("stream", choices=sorted(READERS))
    parser.add_argument("source", help="landing folder of Parquet files")
    parser.add_argument("target", help="folder in which the stream keeps its tables and its checkpoint")
    parser.add_argument("--model", help="model folder that refresh_recommender keeps; its newest version is read at the start")
    parser.add_argument("--result", help="where to write the result so far as Parquet when the run ends (must not exist)")
    parser.add_argument("--follow", action="store_true", help="go on until stopped")
    args = parser.parse_args(argv)
    if (args.stream in NEED_MODEL) != bool(args.model):
        parser.error(f"{args.stream} {'needs' if args.stream in NEED_MODEL else 'takes no'} --model")
    if args.follow and args.result:
        parser.error("--result needs a run that ends")
    spark = build_session(app_name=f"gigscope-stream-{args.stream}")
    if args.model:
        version = sinks.VersionedTable(spark, args.model).latest()
        if version is None:
            parser.error(f"no model in {args.model}")
        start = with_model(spark, args.stream, version, args.source)
    else:
        start = partial(STARTERS[args.stream], spark, args.source)
    tables = f"{args.target}/tables"
    started = start(tables, f"{args.target}/checkpoint", available_now=not args.follow)
    queries = started if isinstance(started, list) else [started]
    if args.follow:
        spark.streams.awaitAnyTermination()
    for query in queries:
        run_to_end(query)
    if args.result:
        READERS[args.stream](spark, tables).write.mode("errorifexists").parquet(args.result)
