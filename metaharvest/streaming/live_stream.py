"""Keep one local copy current from many live repositories.

Each repository is a stream of date windows.  Window N of all streams is
committed as version N of the copy before window N + 1 begins, so a harvest
that is stopped goes on after the last committed window.  A stream ends at the
first window that its repository does not answer completely; what it brought
before stays.  The progress table says what each window changed and why a
stream ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import session, tables
from metaharvest.operators.latest import latest_by
from metaharvest.operators.versioned_copy import VersionedCopy
from metaharvest.plans.live_reports import read_endpoints

KEYS = ["identifier", "metadata_prefix"]
COPY_COLUMNS = ("identifier", "metadata_prefix", "endpoint_id", "datestamp", "sets", "deleted", "content")
COPY_SCHEMA = (
    "identifier string, metadata_prefix string, endpoint_id long, datestamp timestamp_ntz, sets array<string>, "
    "deleted boolean, content string, page_no int, number int"
)
PROGRESS_SCHEMA = "endpoint_id long, window_no int, inserted long, updated long, failure string"
NOTHING_FOUND = "noRecordsMatch"


def live_copy(spark: SparkSession, root: str) -> VersionedCopy:
    """The copy below ``root``.  Of the rows that repositories offer for a
    record, the latest counts, then that of the greatest endpoint, then the
    one that arrived last."""
    return VersionedCopy(spark, f"{root}/copy", COPY_SCHEMA, KEYS, ["datestamp", "endpoint_id", "version", "page_no", "number"])


def live_progress(spark: SparkSession, root: str) -> VersionedCopy:
    """One row per stream and window, up to the window that ended the stream."""
    return VersionedCopy(spark, f"{root}/progress", PROGRESS_SCHEMA, ["endpoint_id", "window_no"], buckets=1)


def _new_windows(endpoints: DataFrame, exchanges: DataFrame, done: int) -> tuple[DataFrame, DataFrame]:
    """The records of each stream's windows after ``done``, and one row per
    window with the reason if the stream ends there."""
    records, outcomes = read_endpoints(endpoints, exchanges, after=done)
    refused = F.when(F.col("code") != NOTHING_FOUND, F.concat(F.lit("protocol error "), "code"))
    outcomes = outcomes.select("endpoint_id", "window_no", F.coalesce("failure", refused).alias("failure")).checkpoint()
    ends = outcomes.where(F.col("failure").isNotNull()).groupBy("endpoint_id").agg(F.min("window_no").alias("end"))
    reached = outcomes.join(ends, "endpoint_id", "left").where("end is null or window_no <= end").drop("end").checkpoint()
    # Bounds go out as whole seconds or days, both inclusive; the rest is cut off here.
    within = (F.col("datestamp") >= F.col("window_from")) & (F.col("datestamp") < F.col("window_until"))
    answered = reached.where(F.col("failure").isNull()).select("endpoint_id", "window_no")
    records = records.where(within).join(answered, ["endpoint_id", "window_no"])
    return records.select(*COPY_COLUMNS, "page_no", "number", "window_no"), reached


def harvest_live(endpoints: DataFrame, exchanges: DataFrame, root: str, max_commits: int | None = None) -> None:
    """Bring the copy below ``root`` up to date, window by window.

    ``endpoints`` that want a single record are no streams and are left out.
    ``max_commits`` stops after that many windows.  A row counts as inserted if
    the copy lacked its record and as updated if it replaced the copy's row;
    rows that lose against another endpoint's count as neither, so the
    inserted rows add up to the size of the copy.
    """
    spark = session.prepare(endpoints.sparkSession)
    session.shared_dir(spark)
    copy, progress = live_copy(spark, root), live_progress(spark, root)
    done = max(copy.versions(), default=0)
    # A stop between the two commits of a window leaves progress that is made again.
    ended = progress.read().where(F.col("failure").isNotNull() & (F.col("window_no") <= done)).select("endpoint_id")
    streams = endpoints.where(F.col("identifier").isNull()).join(ended, "endpoint_id", "left_anti")
    records, reached = _new_windows(streams, exchanges, done)
    landed = session.new_location(spark, "live-windows")
    records.write.partitionBy("window_no").parquet(landed)
    records = spark.read.schema(records.schema).parquet(landed)

    last = reached.agg(F.max("window_no")).first()[0] or done
    stop = last if max_commits is None else min(last, done + max_commits)
    rank = F.struct("datestamp", "endpoint_id")
    for window in range(done + 1, stop + 1):
        batch = latest_by(records.where(F.col("window_no") == window), KEYS, ["datestamp", "endpoint_id", "page_no", "number"])
        held = copy.read().select(*(F.col(key).alias(f"held_{key}") for key in KEYS), rank.alias("held"))
        same = F.col("identifier").eqNullSafe(F.col("held_identifier")) & (F.col("metadata_prefix") == F.col("held_metadata_prefix"))
        changes = batch.join(held, same, "left").where(F.col("held").isNull() | (rank >= F.col("held")))
        counts = changes.groupBy("endpoint_id").agg(
            F.count_if(F.col("held").isNull()).alias("inserted"), F.count_if(F.col("held").isNotNull()).alias("updated")
        )
        counts = reached.where(F.col("window_no") == window).join(counts, "endpoint_id", "left").fillna(0, ["inserted", "updated"])
        progress.commit(max(progress.versions(), default=0) + 1, counts)
        copy.commit(window, batch)
        copy.compact()


def _harvested(spark: SparkSession, folder: str) -> str:
    session.prepare(spark)
    root = session.new_location(spark, "live-copy")
    harvest_live(tables.read(spark, folder, "live_endpoints"), tables.read(spark, folder, "recorded_exchanges"), root)
    return root


def stream_live_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """The copy after every stream has been read as far as it was answered."""
    return live_copy(spark, _harvested(spark, folder)).read().select(*COPY_COLUMNS)


def live_stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted and updated per endpoint and window, and the reason in the
    window at which a stream ended early."""
    return live_progress(spark, _harvested(spark, folder)).read()
