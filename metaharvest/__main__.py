"""Run one job from the command line and write its result as Parquet.

    python -m metaharvest plans.harvest.harvest_upsert /data/store /data/out/merged
    python -m metaharvest --explain plans.page_reports.scan_records /data/store

The job is named by module and function below the package; it is called
with the session and the store folder, and its DataFrame is written to the
output folder (which must not exist yet) or, with ``--explain``, its
physical plan is printed instead.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="metaharvest", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function below the package, e.g. plans.harvest.harvest_upsert")
    parser.add_argument("store", help="folder holding the store tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"metaharvest.{module}"), name)
    spark = SparkSession.builder.appName(f"metaharvest {args.job}").getOrCreate()
    df = job(spark, args.store)
    if args.explain or not args.output:
        df.explain("formatted")
        return
    df.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
