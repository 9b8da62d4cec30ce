"""Command line: list the jobs, or run one on a folder of tables.

    python -m casework list
    python -m casework run <job> <data_dir> [--show N] [--out PATH]
"""

from __future__ import annotations

import argparse
import sys

from casework.catalog import describe, find_job, list_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="casework")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and what they return")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="also write the result as Parquet to this new path")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(list_jobs()):
            print(f"{name:45s} {describe(name)}")
        return 0
    job = find_job(args.job)
    if job is None:
        print(f"unknown job: {args.job}", file=sys.stderr)
        return 2
    from casework.session import build_session
    spark = build_session()
    df = job(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
