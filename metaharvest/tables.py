"""Access to the tables of a harvest store folder.

A store folder holds one Parquet dataset per table (``<name>.parquet``).
Every job takes the folder as an argument and reads only the columns it
uses, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "repositories",
    "repository_formats",
    "repository_sets",
    "harvest_requests",
    "oai_responses",
    "record_changes",
    "harvested_records",
    "harvest_runs",
    "live_endpoints",
    "recorded_exchanges",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the store folder."""
    return spark.read.parquet(table_path(folder, name))
