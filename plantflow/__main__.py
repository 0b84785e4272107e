"""Run one job from the command line.

    spark-submit -m plantflow <job> <source_dir> [--show N]
    python -m plantflow <job> <source_dir> [--show N]

Without a cluster master in the environment a local session is used.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from plantflow import jobs
from plantflow.session import local_session


def job_names() -> list[str]:
    """Names of the jobs that take (spark, source_dir)."""
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    """Run the job named on the command line and print its result."""
    parser = argparse.ArgumentParser(prog="plantflow", description="Run a plantflow job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    active = SparkSession.getActiveSession()
    spark = active if active is not None else local_session()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
