"""Command line: run one job over a dataset folder.

    python -m tallyshop list
    python -m tallyshop run hourly_report --tables /data/shop --show 20
    spark-submit --py-files tallyshop.zip tallyshop/__main__.py \
        run events_per_location_per_hour --tables /data/shop --out /data/reports/hourly

Without ``--out`` or ``--show`` the result is counted. ``--out`` writes Parquet
(overwriting). Jobs that store views or archives write below
``spark.checkpoint.dir``, which must be set for them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tallyshop import jobs


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyshop", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, help="print this many rows")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return

    spark = SparkSession.builder.appName(f"tallyshop-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
