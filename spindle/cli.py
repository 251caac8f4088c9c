"""Run one job from the command line.

    spark-submit --py-files spindle.zip spindle/cli.py JOB TABLE_DIR [--out PATH] [--show N]

JOB is a ``run_*`` function name without the prefix, e.g. ``temperature_range``
or ``spend_by_origin``; ``--list`` prints them. The result is written as
Parquet to ``--out`` when given, otherwise its first rows are printed.

TABLE_DIR holds the tables as Parquet. ``--input comments=PATH`` reads one of
them from its raw files instead. Jobs that load raw files, such as
``weather_etl`` and ``load_pagecounts``, take their path as TABLE_DIR.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = ["spindle.plans.text", "spindle.plans.comments", "spindle.plans.pageviews",
               "spindle.plans.weather", "spindle.plans.logs", "spindle.plans.graph",
               "spindle.plans.purchases", "spindle.plans.customers", "spindle.plans.amenities",
               "spindle.streaming.points", "spindle.ml.forecast"]


def available_jobs() -> dict:
    """Job name -> function, found as the ``run_*`` functions of the job modules."""
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.startswith("run_") and fn.__module__ == name:
                jobs[attr[len("run_"):]] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spindle", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("table_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--input", action="append", default=[], metavar="TABLE=PATH", help="read a table from raw files")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.table_dir and not args.input:
        parser.error("TABLE_DIR or --input is required")
    from spindle.session import build_session
    from spindle.sources.readers import RAW_INPUT
    spark = build_session(app_name=f"spindle-{args.job}")
    for item in args.input:
        name, _, path = item.partition("=")
        spark.conf.set(RAW_INPUT + name, path)
    result = jobs[args.job](spark, args.table_dir or "")
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
