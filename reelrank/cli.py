"""Run one job from the command line and store its result.

    spark-submit reelrank/cli.py movie_rating_stats --data /tables --out /reports/stats
    python -m reelrank.cli titled_recommendations_all_users --data /tables --out /out --format csv

A job is any ``<name>_job(spark, data_dir)`` function of the plan modules or of
``reelrank.streaming.ratings``.  The result is written with Spark's overwrite
mode to ``--out``; without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from pyspark.sql import SparkSession

from reelrank import plans
from reelrank.session import build_session
from reelrank.sources.files import write_csv

JOB_MODULES = [f"reelrank.plans.{m.name}" for m in pkgutil.iter_modules(plans.__path__)] + [
    "reelrank.streaming.ratings"]


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(importlib.import_module(module), f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one reelrank job.")
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="only for runs outside spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else _submitted_session()
    result = find_job(args.job)(spark, args.data)
    if args.out is None:
        result.show(20, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)


def _submitted_session() -> SparkSession:
    """The session spark-submit configured (master, memory, checkpoint folder)."""
    return SparkSession.builder.appName("reelrank").getOrCreate()


if __name__ == "__main__":
    main()
