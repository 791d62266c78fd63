"""Command line: run the nightly build or one job.

    python -m enerflow nightly --raw <folder> --out <folder> [--run-id ID]
    python -m enerflow job <name> --raw <folder> --out <path>
    python -m enerflow lists --csv <folder> --out <folder>
    python -m enerflow list

``--raw`` is the folder holding the raw tables and reference lists as
``<table>.parquet``. A single job's result replaces ``--out`` as a committed
version (see ``sources.sinks.replace_table``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from enerflow import jobs
from enerflow.plans.refresh import nightly_refresh
from enerflow.session import build_session
from enerflow.sources.lists import load_lists
from enerflow.sources.sinks import replace_table


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "replaces_table")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m enerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="build every nightly table")
    nightly.add_argument("--raw", required=True)
    nightly.add_argument("--out", required=True)
    nightly.add_argument("--run-id")
    one = sub.add_parser("job", help="run one job and write its result")
    one.add_argument("name", choices=job_names())
    one.add_argument("--raw", required=True)
    one.add_argument("--out", required=True)
    lists = sub.add_parser("lists", help="load the reference lists from CSV files")
    lists.add_argument("--csv", required=True, help="folder with countries.csv, instruments.csv and so on")
    lists.add_argument("--out", required=True)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command == "nightly":
        nightly_refresh(spark, args.raw, args.out, args.run_id).show(truncate=False)
    elif args.command == "lists":
        for name, rows in load_lists(spark, args.csv, args.out).items():
            print(f"{name}: {rows.count()} rows")
    else:
        entry = replace_table(inspect.unwrap(getattr(jobs, args.name))(spark, args.raw), args.out)
        print(f"{args.name}: {entry['row_count']} rows, version {entry['version']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
