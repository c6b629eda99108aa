"""Run one job from the command line.

    spark-submit --py-files tidemark.zip tidemark/__main__.py customer_360 /data/marketing \
        --output /data/out/customer_360
    python -m tidemark --list

The job reads the input tables from the given folder; with ``--output`` its
result is written there as Parquet, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemark.plans import queries
from tidemark.session import build_session

HELPERS = {"extraction_records"}


def jobs() -> dict:
    """Every job of ``tidemark.plans.queries`` that takes (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ == queries.__name__ and not name.startswith("_") \
                and name not in HELPERS:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error("give a job from --list and the input folder")
    spark = build_session(f"tidemark-{args.job}", master=args.master)
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
