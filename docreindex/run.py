"""Run one job from the command line and write its result as Parquet.

    python -m docreindex.run writes.reindex_versioned /data/tables /data/out/reindex-2026-07-01
    spark-submit --py-files docreindex.zip docreindex/run.py writes.reindex_versioned /data/tables /data/out/r1

The job is named ``<module>.<function>`` inside :mod:`docreindex.jobs`; the
session comes from ``SparkSession.builder.getOrCreate()`` so ``spark-submit``
settings (master, ``spark.checkpoint.dir``, shuffle partitions) apply.  The
output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import logging

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"name the job as <module>.<function>, got {name!r}")
    job = getattr(importlib.import_module(f"docreindex.jobs.{module}"), function, None)
    if job is None:
        raise SystemExit(f"no job {name!r} in docreindex.jobs")
    return job


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a docreindex job over stored tables.")
    parser.add_argument("job", help="<module>.<function> in docreindex.jobs, e.g. writes.reindex_versioned")
    parser.add_argument("table_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="new folder for the job's result (Parquet)")
    parser.add_argument("--state", help="folder in which a streaming job keeps its progress between runs")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    job = resolve(args.job)
    session = spark or SparkSession.builder.appName(f"docreindex {args.job}").getOrCreate()
    options = {"state_dir": args.state} if args.state else {}
    job(session, args.table_dir, **options).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
