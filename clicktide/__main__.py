"""Run one job from the command line.

    python -m clicktide JOB FOLDER [--as-of DATE] [--day DATE] [--store PATH] [--show N] [--output PATH]

FOLDER holds the project's tables as Parquet. Without --output the first N
rows (default 20) are printed; with it the result is written as Parquet.
weekly_refresh and ingest_and_refresh take --as-of and --store, a lasting store
that each run updates; dashboard and dashboard_pages take --day.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
import sys

from clicktide.plans import jobs


def available_jobs() -> dict:
    """Every public function of the jobs module that takes (spark, root)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"] and set(params[2:]) <= {"as_of", "day", "store"}:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m clicktide", description="Run one clicktide job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding the tables as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing")
    parser.add_argument("--as-of", type=_dt.date.fromisoformat, help="refresh the days before this date")
    parser.add_argument("--day", type=_dt.date.fromisoformat, help="day to show")
    parser.add_argument("--store", help="folder of a lasting result store")
    args = parser.parse_args(argv)
    given = {k: v for k, v in (("as_of", args.as_of), ("day", args.day), ("store", args.store)) if v is not None}
    unknown = set(given) - set(inspect.signature(known[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clicktide-{args.job}").getOrCreate()
    result = known[args.job](spark, args.folder, **given)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
