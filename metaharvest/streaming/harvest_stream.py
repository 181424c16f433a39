"""Keep the local ``oai_dc`` copy current from the change feed as a stream.

Every micro-batch reduces its rows to one per identifier and commits them as
a version of the copy, which is merged bucket by bucket and never rewritten
as a whole.  A replayed batch finds its version complete, so a restart after
a stop neither loses nor repeats changes.  Across batches the row with the
latest datestamp (then greater change_id) wins; any stream row replaces a row
the copy held before streaming started, even an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import tables
from metaharvest.functions.datestamps import parse_datestamp
from metaharvest.operators.latest import latest_by
from metaharvest.operators.versioned_copy import VersionedCopy
from metaharvest.sources import feed
from metaharvest.streaming import runner

COPY_COLUMNS = ("identifier", "repo_id", "content", "sets", "datestamp", "metadata_prefix", "deleted", "harvested_at")
COPY_SCHEMA = (
    "identifier string, repo_id long, content string, sets array<string>, datestamp timestamp_ntz, metadata_prefix string, "
    "deleted boolean, harvested_at timestamp_ntz, streamed boolean, _change_id long"
)


def streamed_copy(spark: SparkSession, root: str) -> VersionedCopy:
    """The copy that a stream keeps below ``root``.  Any streamed row replaces
    the row that the copy started with, even when it is older."""
    return VersionedCopy(spark, root, COPY_SCHEMA, ["identifier"], ["streamed", "datestamp", "_change_id"])


def stream_rows(changes: DataFrame) -> DataFrame:
    rows = changes.withColumn("ts", parse_datestamp("datestamp")).where(
        (F.col("metadata_prefix") == feed.DUBLIN_CORE) & F.col("identifier").isNotNull() & F.col("ts").isNotNull()
    )
    return rows.select(
        "identifier", "repo_id", "content", "sets", F.col("ts").alias("datestamp"), "metadata_prefix", "deleted",
        "received_at", F.col("change_id").alias("_change_id"),
    )


def harvest_stream(spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming upsert on everything landed and return the copy.

    Each micro-batch is committed as a version that holds its changes only; a
    batch that is run again after a stop finds its version complete.
    """
    out, ckpt = runner.job_dirs(spark, "harvest-stream", root)
    copy = streamed_copy(spark, out)
    base = tables.read(spark, folder, "harvested_records").select(*COPY_COLUMNS)
    copy.commit(0, base.select("*", F.lit(False).alias("streamed"), F.lit(None).cast("long").alias("_change_id")))

    def write(batch: DataFrame, batch_id: int) -> None:
        reduced = latest_by(batch, ["identifier"], ["datestamp", "_change_id"]).withColumnRenamed("received_at", "harvested_at")
        copy.commit(batch_id + 1, reduced.withColumn("streamed", F.lit(True)))
        copy.compact()

    stream = stream_rows(runner.stream_table(spark, folder, "record_changes", max_files_per_trigger))
    runner.run_to_end(stream, write, ckpt, "append")
    return copy.read().select(*COPY_COLUMNS)
