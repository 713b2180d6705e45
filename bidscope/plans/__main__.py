"""Run one job from the command line, e.g. under spark-submit.

    spark-submit --py-files bidscope.zip -m bidscope.plans funnel_by_region /data/adlog --output /data/reports/funnel

Without ``--output`` the first rows are shown; with it the result is written
as Parquet (the folder must not exist).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from bidscope.plans import jobs

JOB_NAMES = sorted(
    name
    for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bidscope.plans", description="Run one bidscope job.")
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("base_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"bidscope-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
