"""Run one catalogue job from the command line.

    python -m larder JOB TABLES [--out PATH] [--show N]
    python -m larder --list
    spark-submit --py-files larder.zip larder/__main__.py JOB TABLES --out PATH

JOB is a job of ``catalogue``, ``catalogue_models`` or ``updates`` in ``larder.plans``
and TABLES the folder holding the catalogue tables.  With ``--out`` the
result is written there as Parquet (replacing older output); otherwise the
first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from larder.plans import catalogue, catalogue_models, updates


def catalogue_jobs() -> dict:
    """Public functions of the catalogue modules taking (spark, root, ...)."""
    jobs = {}
    for module in (catalogue, catalogue_models, updates):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = catalogue_jobs()
    parser = argparse.ArgumentParser(prog="larder", description="Run one catalogue job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("tables", nargs="?", metavar="TABLES")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            summary = " ".join((inspect.getdoc(jobs[name]) or "").split("\n\n")[0].split())
            print(f"{name:36s} {summary}")
        return 0
    if not args.tables:
        parser.error("TABLES is required")

    from pyspark.sql import SparkSession

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"larder-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
