"""Run one job over a folder of stored tables from the command line.

    python -m yieldlake unified_yields /data/yield --out /data/reports/unified
    python -m yieldlake pool_reserves /data/yield --show 20

Without ``--out`` the first rows are printed.  The job names are those of the
plan and streaming modules (``python -m yieldlake --list``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from yieldlake.plans import current, history, ingest, landing, liquidity, snapshot
from yieldlake.streaming import collectors, freshness, reserves, unified

MODULES = [current, history, landing, liquidity, ingest, snapshot, collectors, freshness, reserves, unified]


def jobs() -> dict:
    """Public functions of the job modules that need only (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "tables_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_folder and rest_optional:
                found.setdefault(name, fn)
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m yieldlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"yieldlake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
