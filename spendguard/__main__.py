"""Run one job from the command line and write its result as Parquet.

    python -m spendguard budget_alerts /data/budget-service /data/out/alerts

The job name is that of a ``<name>_job`` function in ``spendguard.plans``; the output directory
must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from spendguard.plans import budget_jobs, requests, spend_jobs, write_jobs

MODULES = (spend_jobs, budget_jobs, write_jobs, requests)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, f"{name}_job", None)
        if callable(job):
            return job
    return None


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for m in MODULES for n in dir(m) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendguard", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="one of: " + ", ".join(job_names()))
    parser.add_argument("data_dir", help="folder holding the service's tables")
    parser.add_argument("output_dir", help="new directory for the result")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"spendguard-{args.job}").getOrCreate()
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
