"""Ingestion of the landed change feed.

Repeated deliveries (rows equal in everything but the feed's sequence
number and arrival time) are collapsed to the first one; the kept rows are
validated, and clean rows are stored with parsed datestamps while rejected
rows go to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.functions import payload
from metaharvest.sources import feed

OUTPUT_COLUMNS = (
    "change_id", "identifier", "repo_id", "datestamp", "metadata_prefix", "sets", "deleted", "content", "received_at",
)


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per distinct change: the delivery with the smallest change_id.

    Grouped on a hash of the change columns plus the columns themselves;
    ``min_by`` combines map-side, so a change delivered many times is
    reduced before the shuffle.
    """
    key = F.struct(*[F.col(c) for c in feed.CHANGE_COLUMNS])
    g = rows.groupBy(F.xxhash64(*feed.CHANGE_COLUMNS).alias("_h"), key.alias("_k")).agg(
        F.min_by(F.struct("change_id", "received_at"), "change_id").alias("_first"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return g.select("_first.change_id", *[F.col("_k." + c).alias(c) for c in feed.CHANGE_COLUMNS], "_first.received_at", "deliveries")


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    kept = first_deliveries(feed.changes(spark, folder))
    kept = kept.withColumn("ts", feed.parse_datestamp("datestamp"))
    doc = payload.strict_document("content")
    reason = (
        F.when(F.col("identifier").isNull(), F.lit("missing identifier"))
        .when(F.col("ts").isNull(), F.lit("unparsable datestamp"))
        .when(F.col("deleted") & F.col("content").isNotNull(), F.lit("tombstone with payload"))
        .when(~F.col("deleted") & F.col("content").isNull(), F.lit("missing payload"))
        .when(~F.col("deleted") & ~doc, F.lit("payload is not a well-formed XML document without DTD"))
    )
    return kept.withColumn("reason", reason)


def ingest_record_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Clean feed rows: first deliveries only, identifier present, datestamp
    parsed, tombstones without payload, live rows with a well-formed payload."""
    c = _classified(spark, folder).where(F.col("reason").isNull())
    return c.withColumn("datestamp", F.col("ts")).select(*OUTPUT_COLUMNS)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected first deliveries with the reason."""
    c = _classified(spark, folder).where(F.col("reason").isNotNull())
    return c.select("change_id", "identifier", "repo_id", "datestamp", "metadata_prefix", "reason")


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of clean, repeated and rejected feed rows."""
    c = _classified(spark, folder)
    return c.agg(
        F.count_if(F.col("reason").isNull()).alias("clean"),
        F.sum(F.col("deliveries") - 1).cast("long").alias("repeated"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def write_ingested(spark: SparkSession, folder: str, path: str) -> None:
    """Store clean rows partitioned by repository and datestamp day, and
    rejected rows in a quarantine table next to them."""
    clean = ingest_record_changes(spark, folder).withColumn("day", F.to_date("datestamp"))
    clean.write.mode("errorifexists").partitionBy("repo_id", "day").parquet(f"{path.rstrip('/')}/records")
    quarantine(spark, folder).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/quarantine")
