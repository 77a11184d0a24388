"""Run one job and write its result as Parquet.

    spark-submit gigscope/__main__.py recommend_venues /data/music /out/recs

After the word ``stream`` it runs a stream instead (see ``gigscope.streaming.runner``).

The session takes its settings from spark-submit; set ``spark.checkpoint.dir``
(or ``gigscope.output.dir``) to shared storage for jobs that write tables.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def main(argv: list[str] | None = None) -> None:
    from gigscope.plans.catalog import JOBS
    from gigscope.session import build_session
    from gigscope.streaming import runner

    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["stream"]:
        return runner.main(argv[1:])
    parser = argparse.ArgumentParser(prog="gigscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the job's result as Parquet (must not exist)")
    parser.add_argument("--target", help="table or model folder that the job goes on with, if it keeps one")
    args = parser.parse_args(argv)
    kept = {"target": args.target} if args.target else {}
    if kept and "target" not in inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} keeps no table to go on with")
    spark = build_session(app_name=f"gigscope-{args.job}")
    JOBS[args.job](spark, args.data_dir, **kept).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
