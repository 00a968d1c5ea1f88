"""Run one job over the tables in a folder and write its result as Parquet.

    python -m callsight JOB BASE_DIR OUT_DIR [--master local[8]]
    python -m callsight --list
"""

from __future__ import annotations

import argparse
import sys

from callsight.plans.registry import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="callsight", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.base and args.out):
        parser.error("job, base and out are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    from callsight.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"callsight-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    JOBS[args.job](spark, args.base).write.mode("overwrite").parquet(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
