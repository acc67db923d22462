"""Command line: run one job on a folder of input tables.

    python -m cohortspark JOB FOLDER [--out PATH] [--show N]

With ``--out`` the result is written as Parquet to PATH, which must not exist yet; otherwise the
first N rows are printed. ``python -m cohortspark --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortspark.plans import jobs


def available_jobs() -> dict:
    """Public (spark, folder) functions of ``cohortspark.plans.jobs``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cohortspark", description="Run one cohort or survival job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name:35s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"give a job name and a folder; jobs: {', '.join(sorted(registry))}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cohortspark-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
