"""Run one named job from the command line.

    python -m keelson <job> <tables_dir> [--out PATH] [--show N]
    python -m keelson --list

With ``--out`` the job's result is written as Parquet to PATH, which must
not exist yet; otherwise the first N rows are printed. The session is built
with the recommended settings of :mod:`keelson.session`; ``spark-submit``
settings (master, checkpoint folder, memory) take precedence as usual.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keelson", description="Run a keelson job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    from keelson.plans.catalog import JOBS

    if args.list:
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("a job name and a tables folder are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from keelson.session import apply_recommended

    spark = apply_recommended(SparkSession.builder.appName(f"keelson-{args.job}")).getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
