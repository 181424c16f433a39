"""Harvesting into the local copy.

The local copy (``harvested_records``) is keyed by identifier.  A harvest
merges a batch of incoming records into it: a batch row overwrites every
column of its key, even when it is older than the stored row, and new keys
are added; tombstones are stored, never removed.  A harvest without an
identifier cannot match keys and appends, so a rerun duplicates rows.

Harvest runs cut their time range into windows (``operators.windows``);
inserted and updated counts are computed for all windows of all runs in one
pass: a key counts as inserted only in the first window of the run that
carries it and only if the copy lacked it, and as updated everywhere else.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import session, tables
from metaharvest.functions.datestamps import duckdb_parse_datestamp
from metaharvest.operators.latest import latest_by
from metaharvest.operators.sets import distinct_members
from metaharvest.operators.versioned_copy import VersionedCopy
from metaharvest.operators.windows import assign_windows, harvest_windows
from metaharvest.sources import feed

log = logging.getLogger(__name__)

COPY_COLUMNS = ("identifier", "repo_id", "content", "sets", "datestamp", "metadata_prefix", "deleted")


def local_copy(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return tables.read(spark, folder, "harvested_records")


def upsert(target: DataFrame, batch: DataFrame, key: str = "identifier", order: tuple[str, ...] = ()) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``key``.

    Every key present in the batch takes a batch row (the greatest by
    ``order`` when the batch holds several); other target rows stay.  The
    target rows and the batch rows go through one grouped ``max_by`` with
    the source as the first ordering field, so the merge is a single
    map-side-combined shuffle by key, whatever the batch size.
    """
    cols = [c for c in target.columns if c in batch.columns]
    extra = [c for c in order if c not in cols]
    types = dict(batch.dtypes)
    t = target.select(*cols, F.lit(0).alias("_source"), *[F.lit(None).cast(types[c]).alias(c) for c in extra])
    b = batch.select(*cols, F.lit(1).alias("_source"), *extra)
    merged = latest_by(t.unionByName(b), [key], ["_source", *order])
    return merged.select(*cols)


def write_version(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write ``df`` as a new version folder below ``root``; never overwrites.

    Returns the path written.  Readers pick the latest complete version,
    so a merge can read the current version while writing the next one.
    """
    import uuid

    path = f"{root.rstrip('/')}/version={version or uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def harvest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole ``oai_dc`` change feed into the local copy.

    Batch: per identifier the feed row with the latest parsed datestamp,
    then the greater change_id.  Identifiers compare exactly.
    """
    rows = feed.keyed(spark, folder).where(F.col("metadata_prefix") == feed.DUBLIN_CORE)
    batch = rows.select(
        "identifier", "repo_id", "content", "sets", F.col("ts").alias("datestamp"), "metadata_prefix", "deleted",
        "change_id",
    )
    target = local_copy(spark, folder).select(*COPY_COLUMNS)
    return upsert(target, batch, order=("datestamp", "change_id"))


def current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Live records now: the merged copy without tombstones."""
    merged = harvest_upsert(spark, folder)
    return merged.where(~F.col("deleted")).select("identifier", "repo_id", "content", "sets", "datestamp")


def harvest_append(spark: SparkSession, folder: str) -> DataFrame:
    """Keyless harvest: the local copy followed by every ``oai_dc`` change
    with a parseable datestamp, nothing matched or replaced."""
    log.warning("source maps no identifier: appending without matching keys; a rerun duplicates rows")
    target = local_copy(spark, folder).select(*COPY_COLUMNS)
    rows = feed.dated(spark, folder).where(F.col("metadata_prefix") == feed.DUBLIN_CORE)
    batch = rows.select(
        "identifier", "repo_id", "content", "sets", F.col("ts").alias("datestamp"), "metadata_prefix", "deleted"
    )
    return target.unionByName(batch)


def set_membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose sets differ between the local copy and their latest
    ``oai_dc`` change, as sorted ``added`` / ``removed`` lists."""
    latest = feed.dublin_core_batch(spark, folder).select("identifier", F.col("sets").alias("new_sets"))
    stored = local_copy(spark, folder).select("identifier", F.col("sets").alias("old_sets"))
    empty = F.array().cast("array<string>")
    new = F.array_compact(F.coalesce(F.col("new_sets"), empty))
    old = F.array_compact(F.coalesce(F.col("old_sets"), empty))
    both = stored.join(latest, "identifier")
    out = both.select(
        "identifier",
        F.array_sort(F.array_except(new, old)).alias("added"),
        F.array_sort(F.array_except(old, new)).alias("removed"),
    )
    return out.where((F.size("added") > 0) | (F.size("removed") > 0))


# ------------------------------------------------------------------ windows


def runs(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return tables.read(spark, folder, "harvest_runs")


def harvest_windows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every window of every run with ``start_date <= end_date``."""
    w = harvest_windows(runs(spark, folder))
    return w.select("run_id", "window_no", "window_from", "window_until")


def rejected_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs a harvest refuses, with the reason (start after end)."""
    r = runs(spark, folder)
    return r.where(F.col("start_date") > F.col("end_date")).select(
        "run_id", F.lit("start_date is after end_date").alias("error")
    )


def _run_source(spark: SparkSession, folder: str, run_rows: DataFrame) -> DataFrame:
    """Feed rows each run harvests, joined to the run: same repository and
    format, the run's set (if any) among the record's sets, a datestamp
    within the run's dates.  Identifiers may still be null here."""
    rows = feed.dated(spark, folder).select(
        "change_id", "identifier", "repo_id", "metadata_prefix", "sets", "ts", "deleted", "content"
    )
    r = run_rows.select(
        "run_id", "repo_id", "metadata_prefix", F.col("setspec").alias("run_setspec"),
        "start_date", "end_date", "step_seconds", "step_months", "keyed",
    )
    joined = rows.join(r, ["repo_id", "metadata_prefix"]).where("ts >= start_date and ts < end_date")
    return joined.where(F.col("run_setspec").isNull() | F.array_contains(F.col("sets"), F.col("run_setspec")))


def windowed_source(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All windows, and the feed rows of each run with the window they fall in."""
    from metaharvest.operators.windows import with_page_size

    all_runs = with_page_size(runs(spark, folder))
    windows = harvest_windows(runs(spark, folder))
    src = _run_source(spark, folder, all_runs.where(F.col("start_date") <= F.col("end_date")))
    return windows, assign_windows(src, windows, "ts")


def _counts(spark: SparkSession, folder: str):
    """Inserted / updated counts per (run, window) and per run, in one pass.

    Keyed runs count one row per identifier and window: inserted when the
    window is the first of the run to carry the key and the run's starting
    copy (local records of its repository) lacks it, updated otherwise.
    Keyless runs insert every source row.  The feed is read, windowed and
    aggregated once; a ``rollup`` yields the run totals alongside.
    """
    windows, src = windowed_source(spark, folder)
    rows = src.where(F.col("identifier").isNotNull())
    per_window = rows.groupBy("run_id", "repo_id", "keyed", "identifier", "window_no").agg(F.count(F.lit(1)).alias("n"))
    # The windows a key appears in are bounded by the run's window count.
    per_key = per_window.groupBy("run_id", "repo_id", "keyed", "identifier").agg(
        F.collect_list(F.struct("window_no", "n")).alias("w"), F.min("window_no").alias("first_window")
    )
    stored = local_copy(spark, folder).select("identifier", "repo_id").withColumn("stored", F.lit(True))
    per_key = per_key.join(stored, ["identifier", "repo_id"], "left")
    ex = per_key.select("run_id", "keyed", "first_window", "stored", F.explode("w").alias("e"))
    new_key = ((F.col("e.window_no") == F.col("first_window")) & F.col("stored").isNull()).cast("long")
    inserted = F.when(F.col("keyed"), new_key).otherwise(F.col("e.n"))
    updated = F.when(F.col("keyed"), F.lit(1) - new_key).otherwise(F.lit(0))
    counts = (
        ex.select("run_id", F.col("e.window_no").alias("window_no"), inserted.alias("i"), updated.alias("u"))
        .rollup("run_id", "window_no")
        .agg(F.sum("i").cast("long").alias("inserted"), F.sum("u").cast("long").alias("updated"), F.grouping("window_no").alias("_total"))
        .where(F.col("run_id").isNotNull())
    )
    return windows, counts


def window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted and updated counts for every window of every valid run;
    windows without source rows give 0, 0."""
    windows, counts = _counts(spark, folder)
    return _per_window(windows, counts)


def _per_window(windows: DataFrame, counts: DataFrame) -> DataFrame:
    per = counts.where(F.col("_total") == 0).drop("_total")
    out = windows.select("run_id", "window_no", "window_from", "window_until").join(per, ["run_id", "window_no"], "left")
    return out.select(
        "run_id",
        "window_no",
        "window_from",
        "window_until",
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        F.coalesce("updated", F.lit(0)).cast("long").alias("updated"),
    )


def harvest_table(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted and updated counts per window of each requested harvest."""
    return window_counts(spark, folder).drop("window_no")


def harvest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-window counts plus one total row per run (null bounds)."""
    windows, counts = _counts(spark, folder)
    per_window = _per_window(windows, counts).drop("window_no")
    valid = runs(spark, folder).where(F.col("start_date") <= F.col("end_date")).select("run_id")
    totals = valid.join(counts.where(F.col("_total") == 1).select("run_id", "inserted", "updated"), "run_id", "left")
    totals = totals.select(
        "run_id",
        F.lit(None).cast("timestamp_ntz").alias("window_from"),
        F.lit(None).cast("timestamp_ntz").alias("window_until"),
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        F.coalesce("updated", F.lit(0)).cast("long").alias("updated"),
    )
    return per_window.unionByName(totals)


def run_window_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Windows in which the source had no record at all."""
    windows, src = windowed_source(spark, folder)
    hit = src.select("run_id", "window_no").distinct()
    gaps = windows.join(hit, ["run_id", "window_no"], "left_anti")
    return gaps.select("run_id", "window_from", "window_until")


# Reference SQL (DuckDB, tables as views under their names) stating what
# the merges and windows above return.

_TS = duckdb_parse_datestamp("datestamp")

_DC_BATCH = f"""
SELECT identifier, repo_id, content, sets, {_TS} AS datestamp, metadata_prefix, deleted
FROM record_changes WHERE metadata_prefix = 'oai_dc' AND identifier IS NOT NULL AND {_TS} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY {_TS} DESC, change_id DESC) = 1
"""

HARVEST_UPSERT_SQL = f"""
WITH b AS ({_DC_BATCH})
SELECT identifier, repo_id, content, sets, datestamp, metadata_prefix, deleted FROM harvested_records
WHERE identifier NOT IN (SELECT identifier FROM b)
UNION ALL SELECT identifier, repo_id, content, sets, datestamp, metadata_prefix, deleted FROM b
"""

CURRENT_SNAPSHOT_SQL = f"""
SELECT identifier, repo_id, content, sets, datestamp FROM ({HARVEST_UPSERT_SQL}) WHERE NOT deleted
"""

HARVEST_APPEND_SQL = f"""
SELECT identifier, repo_id, content, sets, datestamp, metadata_prefix, deleted FROM harvested_records
UNION ALL
SELECT identifier, repo_id, content, sets, {_TS}, metadata_prefix, deleted FROM record_changes
WHERE metadata_prefix = 'oai_dc' AND {_TS} IS NOT NULL
"""

SET_MEMBERSHIP_CHANGES_SQL = f"""
WITH b AS ({_DC_BATCH}),
j AS (SELECT h.identifier,
             list_distinct(coalesce(b.sets, [])) AS n, list_distinct(coalesce(h.sets, [])) AS o
      FROM harvested_records h JOIN b ON b.identifier = h.identifier),
d AS (SELECT identifier, list_sort(list_filter(n, lambda x: NOT list_contains(o, x))) AS added,
             list_sort(list_filter(o, lambda x: NOT list_contains(n, x))) AS removed FROM j)
SELECT identifier, added, removed FROM d WHERE len(added) > 0 OR len(removed) > 0
"""

HARVEST_WINDOWS_SQL = """
WITH RECURSIVE p AS (
  SELECT run_id, start_date, end_date,
         CAST(regexp_extract(lower(page_size), '^\\s*([0-9]+)\\s*([a-z]+)\\s*$', 1) AS BIGINT) AS n,
         regexp_extract(lower(page_size), '^\\s*([0-9]+)\\s*([a-z]+)\\s*$', 2) AS unit
  FROM harvest_runs WHERE start_date <= end_date),
s AS (SELECT run_id, end_date, CASE WHEN unit LIKE 'mon%' THEN to_months(n) WHEN unit LIKE 'hour%' THEN to_hours(n)
                                    WHEN unit LIKE 'day%' THEN to_days(n) WHEN unit LIKE 'week%' THEN to_days(7 * n)
                                    WHEN unit LIKE 'year%' THEN to_months(12 * n) WHEN unit LIKE 'min%' THEN to_minutes(n)
                                    WHEN unit LIKE 'sec%' THEN to_seconds(n) END AS step, start_date
      FROM p WHERE n > 0),
b AS (SELECT run_id, 0 AS i, start_date AS t, end_date, step FROM s
      UNION ALL SELECT run_id, i + 1, t + step, end_date, step FROM b WHERE t + step <= end_date)
SELECT run_id, CAST(i + 1 AS INTEGER) AS window_no, t AS window_from, t + step AS window_until
FROM b WHERE t + step <= end_date
"""


# ------------------------------------------------------------------ harvest job


#: A run's copy: keyless runs append, so each of their rows has a key of its own.
RUN_COPY_SCHEMA = (
    "run_id long, row_key string, identifier string, repo_id long, content string, sets array<string>, "
    "datestamp timestamp_ntz, metadata_prefix string, deleted boolean, change_id long"
)


def refused_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that cannot be harvested, with the reason: the dates are reversed,
    or their repository has no local copy yet and none may be created."""
    targets = local_copy(spark, folder).select("repo_id").distinct()
    missing = runs(spark, folder).where(~F.col("create_table")).join(targets, "repo_id", "left_anti")
    missing = missing.where(F.col("start_date") <= F.col("end_date"))
    reason = F.lit("the target does not exist and create_table is false").alias("error")
    return rejected_runs(spark, folder).unionByName(missing.select("run_id", reason))


def run_copies(spark: SparkSession, target_root: str) -> VersionedCopy:
    """The local copies of all runs of a harvest job, one version per window."""
    return VersionedCopy(
        spark, f"{target_root.rstrip('/')}/copies", RUN_COPY_SCHEMA, ["run_id", "row_key"], ["version", "datestamp", "change_id"]
    )


def run_harvest(spark: SparkSession, folder: str, target_root: str, max_commits: int | None = None) -> DataFrame:
    """Harvest every requested run into its local copy, window by window.

    Version 0 holds the copies that the runs start from.  Version N adds the
    rows of each run's window N and is committed before the next window
    begins.  A window's row replaces every column of its key, even when older;
    keyless runs append, so another harvest into the same copy duplicates rows.
    A restart goes on after the last committed window with the same result;
    ``max_commits`` stops after that many windows.  Refused runs are written to
    ``target_root/errors`` with the reason.  Returns the inserted and updated
    counts of the harvested runs per window, with a total per run.
    """
    session.prepare(spark)
    root = target_root.rstrip("/")
    refused = refused_runs(spark, folder)
    copies = run_copies(spark, root)
    done = copies.versions()
    valid = runs(spark, folder).join(refused, "run_id", "left_anti")
    windows, src = windowed_source(spark, folder)
    last = windows.join(valid, "run_id", "left_semi").agg(F.max("window_no")).first()[0] or 0

    def key(keyed: str) -> Column:
        return F.when(F.col(keyed), F.concat(F.lit("="), "identifier")).otherwise(F.expr("uuid()")).alias("row_key")

    if not done:
        refused.write.parquet(f"{root}/errors")
        stored = local_copy(spark, folder).select(*COPY_COLUMNS).join(valid.select("run_id", "repo_id", "keyed"), "repo_id")
        copies.commit(0, stored.select("*", key("keyed"), F.lit(None).cast("long").alias("change_id")))
        done = [0]
    stop = last if max_commits is None else min(last, done[-1] + max_commits)
    if done[-1] < stop:
        # The feed is read and dealt into windows once, then read window by window.
        landed = session.new_location(spark, "harvest-windows")
        rows = src.where(F.col("identifier").isNotNull() & (F.col("window_no") > done[-1])).join(valid, "run_id", "left_semi")
        rows = rows.withColumn("datestamp", F.col("ts"))
        rows.write.partitionBy("window_no").parquet(landed)
        feed_rows = spark.read.schema(rows.schema).parquet(landed)
    for window in range(done[-1] + 1, stop + 1):
        batch = feed_rows.where(F.col("window_no") == window)
        replacing = latest_by(batch.where("keyed"), ["run_id", "identifier"], ["datestamp", "change_id"])
        batch = replacing.unionByName(batch.where("not keyed"))
        copies.commit(window, batch.select("*", key("keyed")))
        copies.compact()
    return harvest_counts(spark, folder).join(valid, "run_id", "left_semi")


def harvested_copies(spark: SparkSession, target_root: str, window: int | None = None) -> DataFrame:
    """The run copies of a harvest job after a window, by default the last."""
    copies = run_copies(spark, target_root)
    if not copies.versions():
        raise FileNotFoundError(f"no complete commit below {target_root}")
    return copies.read(window).select("run_id", *COPY_COLUMNS)


_RUN_SOURCE = f"""
SELECT r.run_id, r.repo_id, r.keyed, c.identifier, {_TS} AS ts
FROM harvest_runs r JOIN record_changes c ON c.repo_id = r.repo_id AND c.metadata_prefix = r.metadata_prefix
WHERE r.start_date <= r.end_date AND {_TS} IS NOT NULL AND (r.setspec IS NULL OR list_contains(c.sets, r.setspec))
"""

RUN_WINDOW_GAPS_SQL = f"""
WITH w AS (SELECT * FROM ({HARVEST_WINDOWS_SQL})), s AS ({_RUN_SOURCE})
SELECT w.run_id, w.window_from, w.window_until FROM w
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.run_id = w.run_id AND s.ts >= w.window_from AND s.ts < w.window_until)
"""

_WINDOW_COUNTS = f"""
WITH w AS (SELECT * FROM ({HARVEST_WINDOWS_SQL})),
m AS (SELECT w.run_id, w.window_no, s.repo_id, s.keyed, s.identifier FROM w
      JOIN ({_RUN_SOURCE}) s ON s.run_id = w.run_id AND s.ts >= w.window_from AND s.ts < w.window_until
      WHERE s.identifier IS NOT NULL),
k AS (SELECT run_id, identifier, min(window_no) AS first_w FROM m GROUP BY ALL),
f AS (SELECT m.*, (m.window_no = k.first_w AND h.identifier IS NULL) AS new_key FROM m
      JOIN k ON k.run_id = m.run_id AND k.identifier = m.identifier
      LEFT JOIN (SELECT DISTINCT identifier, repo_id FROM harvested_records) h
        ON h.identifier = m.identifier AND h.repo_id = m.repo_id),
c AS (SELECT run_id, window_no,
             CASE WHEN bool_and(keyed) THEN count(DISTINCT identifier) FILTER (WHERE new_key) ELSE count(*) END AS inserted,
             CASE WHEN bool_and(keyed) THEN count(DISTINCT identifier) - count(DISTINCT identifier) FILTER (WHERE new_key)
                  ELSE 0 END AS updated
      FROM f GROUP BY run_id, window_no)
SELECT w.run_id, w.window_from, w.window_until, CAST(coalesce(c.inserted, 0) AS BIGINT) AS inserted,
       CAST(coalesce(c.updated, 0) AS BIGINT) AS updated
FROM w LEFT JOIN c ON c.run_id = w.run_id AND c.window_no = w.window_no
"""

HARVEST_TABLE_SQL = _WINDOW_COUNTS

HARVEST_COUNTS_SQL = f"""
WITH t AS ({_WINDOW_COUNTS})
SELECT * FROM t
UNION ALL
SELECT r.run_id, CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP),
       CAST(coalesce(sum(t.inserted), 0) AS BIGINT), CAST(coalesce(sum(t.updated), 0) AS BIGINT)
FROM harvest_runs r LEFT JOIN t ON t.run_id = r.run_id WHERE r.start_date <= r.end_date GROUP BY r.run_id
"""

REJECTED_RUNS_SQL = "SELECT run_id, 'start_date is after end_date' AS error FROM harvest_runs WHERE start_date > end_date"
