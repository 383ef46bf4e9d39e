"""Command line: run one job over a folder of tables.

    python -m changelane <job> <base_dir> [--output PATH] [--show N] [--master URL]

``--output`` writes the result as parquet (a new folder); otherwise the first
``--show`` rows are printed.  ``python -m changelane --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from changelane.plans import jobs
from changelane.session import build_session


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job") and callable(getattr(jobs, n)))


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="changelane", description="Run a change-log job over a folder of tables.")
    ap.add_argument("job", nargs="?", help="job name (see --list)")
    ap.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    ap.add_argument("--output", help="write the result as parquet to this new folder")
    ap.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    ap.add_argument("--master", default=None, help="Spark master (default: from spark-submit or local[*])")
    ap.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = ap.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.base_dir:
        ap.error("job and base_dir are required")
    if args.job not in job_names():
        ap.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master or "local[*]")
    df = getattr(jobs, f"{args.job}_job")(spark, args.base_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
