"""Run one casetally job over a folder of tables and write its result.

    python -m casetally JOB TABLES_ROOT OUTPUT [--format parquet|csv|json] [--master local[*]]
    python -m casetally dashboard_for_selection TABLES_ROOT OUTPUT [--year YEAR] [--district NAME ...]
    python -m casetally --list

The job's result is written by the executors to OUTPUT (nothing is collected
to the driver). Jobs that write files themselves (exports, ingest) also put
those under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from casetally.plans import (canonical, corrected, dashboard, exports, facilities, ingest, outlook, quality, regional, requests,
                             yearly)
from casetally.session import build_session

JOB_MODULES = (yearly, regional, requests, dashboard, quality, canonical, corrected, facilities, outlook, exports, ingest)


def jobs() -> dict:
    """Every job of the plan modules: public functions taking (spark, root) and returning a DataFrame."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) is None:
                continue
            try:
                signature = inspect.signature(fn)
            except (TypeError, ValueError):
                continue
            takes_root = list(signature.parameters)[:2] == ["spark", "root"]
            if takes_root and signature.return_annotation == "DataFrame" and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit status."""
    parser = argparse.ArgumentParser(prog="casetally", description="Run a case-table job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the tables, one Parquet file or folder each")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--master", default=None)
    parser.add_argument("--year", type=int, help="year of a single selection")
    parser.add_argument("--district", action="append", dest="regions", help="district of a single selection; may be repeated")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.root or not args.output:
        parser.error(f"unknown job {args.job!r} or missing paths; see --list")
    selection = {name: value for name in ("year", "regions") if (value := getattr(args, name)) is not None}
    if selection.keys() - inspect.signature(available[args.job]).parameters.keys():
        parser.error(f"{args.job} doesn't take a year or districts")
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.root, **selection)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    elif args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
