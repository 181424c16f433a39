"""The record change feed (``record_changes``) and views derived from it.

The feed holds every version of every record as landed by an upstream
harvester, including tombstones, repeated deliveries and late rows.  Raw
datestamps are parsed here once (``ts``), and the common "latest version
per record" views are built with a partial-aggregating ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import session, tables
from metaharvest.functions import payload
from metaharvest.functions.datestamps import parse_datestamp
from metaharvest.operators.latest import latest_by

DUBLIN_CORE = "oai_dc"

# Columns that identify one delivered change: everything except the
# feed's own sequence number and arrival time.
CHANGE_COLUMNS = ("identifier", "repo_id", "datestamp", "metadata_prefix", "sets", "deleted", "content")


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed as stored."""
    session.prepare(spark)
    return tables.read(spark, folder, "record_changes")


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with ``ts``, the parsed datestamp (null when unparsable)."""
    return changes(spark, folder).withColumn("ts", parse_datestamp("datestamp"))


def dated(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with a parseable datestamp."""
    return parsed(spark, folder).where(F.col("ts").isNotNull())


def keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with an identifier and a parseable datestamp."""
    return dated(spark, folder).where(F.col("identifier").isNotNull())


def dublin_core_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The latest ``oai_dc`` feed row per identifier (latest datestamp, then
    greater change_id), as a record of the local copy's shape."""
    rows = keyed(spark, folder).where(F.col("metadata_prefix") == DUBLIN_CORE)
    rows = rows.select("identifier", "repo_id", "content", "sets", "ts", "metadata_prefix", "deleted", "change_id")
    latest = latest_by(rows, ["identifier"], ["ts", "change_id"])
    return latest.select(
        "identifier",
        "repo_id",
        "content",
        "sets",
        F.col("ts").alias("datestamp"),
        "metadata_prefix",
        "deleted",
        "change_id",
    )


def live_dublin_core(spark: SparkSession, folder: str) -> DataFrame:
    """Live Dublin Core records: per identifier the latest ``oai_dc`` row,
    kept when it is not a tombstone and its payload is well-formed.

    Adds ``dc``, the parsed Dublin Core struct of the payload; the payload
    is parsed once, after the reduction to one row per record.
    """
    latest = dublin_core_batch(spark, folder).where(~F.col("deleted") & F.col("content").isNotNull())
    with_dc = latest.withColumn("dc", payload.dublin_core("content"))
    return with_dc.where(F.col("dc.well_formed"))


def current_marc(spark: SparkSession, folder: str, per_format: bool = True) -> DataFrame:
    """Current MARC records: per identifier (and format, unless
    ``per_format`` is false) the latest non-``oai_dc`` row, not deleted,
    with a well-formed MARCXML payload.  Adds ``marc``, the parsed struct."""
    rows = keyed(spark, folder).where(F.col("metadata_prefix") != DUBLIN_CORE)
    rows = rows.select("identifier", "metadata_prefix", "repo_id", "content", "ts", "deleted", "change_id")
    keys = ["identifier", "metadata_prefix"] if per_format else ["identifier"]
    latest = latest_by(rows, keys, ["ts", "change_id"]).where(~F.col("deleted") & F.col("content").isNotNull())
    with_marc = latest.withColumn("marc", payload.marc_record("content"))
    return with_marc.where(F.col("marc.is_marc"))
