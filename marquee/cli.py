"""Run one job as a submitted application.

    zip -r marquee.zip marquee
    spark-submit --py-files marquee.zip marquee/cli.py longest-movie-per-year \\
        --export s3a://data-lake/exports/movies/ --output s3a://data-lake/processed/longest/

    python -m marquee.cli run genre_counts --tables /data/raw --output /data/reports/genres

Object-store endpoints and keys are Spark settings (``spark.hadoop.fs.s3a.*``) given with
``--conf`` or the cluster's defaults, never arguments or code. A failing job exits non-zero.
"""

from __future__ import annotations

import argparse
import logging
import sys

from marquee.plans import landing, models, movies, profiling, staff, users
from marquee.session import build_session

MODULES = [movies, profiling, users, staff, landing, models]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    flagship = sub.add_parser("longest-movie-per-year", help="longest movie of each year")
    flagship.add_argument("--export", required=True, help="CSV export file or folder")
    flagship.add_argument("--output", required=True, help="folder replaced with the CSV result")
    flagship.add_argument("--format", default="csv")
    run = sub.add_parser("run", help="run a job over a folder of raw tables")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--output", required=True, help="Parquet folder for the result")
    parser.add_argument("--master", default=None, help="only for local runs, e.g. local[8]")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = build_session(master=args.master, app_name="marquee")
    try:
        if args.command == "longest-movie-per-year":
            result = movies.longest_movie_per_year_from_export(spark, args.export, args.output, args.format)
            result.count()
        else:
            result = find_job(args.job)(spark, args.tables)
            result.write.mode("overwrite").parquet(args.output)
    except Exception:
        logging.exception("job failed")
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
