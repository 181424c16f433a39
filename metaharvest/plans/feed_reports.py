"""Reports over the record change feed.

Activity, growth, lag, repeated deliveries, late rows and version history
of the feed.  Every report is a grouped aggregate or a join that Spark
combines map-side before shuffling; none groups a whole repository or a
whole record into one task except where an exact per-group order is the
result itself (version numbering), which is then ordered by a window over
the record's own versions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaharvest import tables
from metaharvest.functions import payload
from metaharvest.functions.identifiers import strip_whitespace
from metaharvest.functions.datestamps import (
    canonical_datestamp,
    datestamp_granularity,
    duckdb_parse_datestamp,
    parse_datestamp,
)
from metaharvest.operators.latest import earliest_by, latest_by
from metaharvest.operators.sets import distinct_members
from metaharvest.sources import feed


def _month(c) -> F.Column:
    return F.trunc(c, "MM")


def deletion_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Changes and deletions per repository and datestamp month."""
    rows = feed.dated(spark, folder)
    g = rows.groupBy("repo_id", _month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if("deleted").alias("deletions"),
        F.count_distinct(F.when(F.col("deleted"), F.col("identifier"))).alias("deleted_records"),
    )
    return g.withColumn("deletion_share", F.col("deletions") / F.col("changes"))


def repository_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """New records per repository and month (by the first datestamp each
    identifier shows), with running totals per repository."""
    rows = feed.keyed(spark, folder).select("identifier", "repo_id", "ts", "change_id")
    first = earliest_by(rows, ["identifier"], ["ts", "change_id"])
    monthly = first.groupBy("repo_id", _month("ts").alias("month")).agg(F.count(F.lit(1)).alias("new_records"))
    running = Window.partitionBy("repo_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_records", F.sum("new_records").over(running))


def orphan_set_references(spark: SparkSession, folder: str) -> DataFrame:
    """Set names used by feed rows that their repository does not declare."""
    rows = feed.changes(spark, folder).select(
        "repo_id", "identifier", F.explode(F.array_distinct("sets")).alias("setspec")
    ).where(F.col("setspec").isNotNull())
    declared = tables.read(spark, folder, "repository_sets").select("repo_id", "setspec").distinct()
    orphans = rows.join(declared, ["repo_id", "setspec"], "left_anti")
    return orphans.groupBy("repo_id", "setspec").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("identifier").alias("records")
    )


def _nearest_rank(values: DataFrame, group: str, value: str, pcts: dict[str, int], width: int = 1024) -> DataFrame:
    """Exact nearest-rank percentiles of an integer ``value`` per ``group``:
    the smallest value whose rank reaches ``ceil(p / 100 * n)``.

    Two histogram passes instead of a sort of each group: counts per
    (group, value // width) and a running count over those buckets locate
    the bucket holding each target rank; only the values of that bucket are
    then counted exactly.  No task ever sees more than one bucket's
    distinct values of one group, however large the group.
    """
    bucketed = values.select(group, value, F.floor(F.col(value) / F.lit(width)).alias("_k"))
    hist = bucketed.groupBy(group, "_k").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(group).orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
    targets = []
    for name, p in pcts.items():
        reached = F.col("_cum") * 100 >= F.col("_n") * F.lit(p)
        t = hist.groupBy(group).agg(
            F.min(F.when(reached, F.col("_k"))).alias("_k"),
            F.min(F.when(reached, F.col("_cum") - F.col("_c"))).alias("_before"),
            F.first("_n").alias("_n"),
        )
        targets.append(t.withColumn("_p", F.lit(name)).withColumn("_pct", F.lit(p)))
    target = targets[0]
    for t in targets[1:]:
        target = target.unionByName(t)
    inside = bucketed.join(target, [group, "_k"]).groupBy(group, "_p", "_pct", "_before", "_n", value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    within = Window.partitionBy(group, "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.col("_before") + F.sum("_c").over(within))
    picked = inside.where(F.col("_cum") * 100 >= F.col("_n") * F.col("_pct")).groupBy(group, "_p").agg(
        F.min(value).alias("_v")
    )
    return picked.groupBy(group).pivot("_p", list(pcts)).agg(F.first("_v"))


def harvest_freshness_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lag percentiles (arrival minus datestamp, whole seconds) per
    repository, with the maximum and the number of rows over one day late."""
    rows = feed.dated(spark, folder)
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at")) / F.lit(1_000_000)).cast("long")
    lags = rows.select("repo_id", lag.alias("lag"))
    pct = _nearest_rank(lags, "repo_id", "lag", {"p50_s": 50, "p90_s": 90, "p99_s": 99})
    summary = lags.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("lag").alias("max_s"),
        F.count_if(F.col("lag") > 86400).alias("late_rows"),
    )
    out = summary.join(pct, "repo_id")
    return out.select("repo_id", "rows", "p50_s", "p90_s", "p99_s", "max_s", "late_rows")


def _delivery_key() -> F.Column:
    """One value per distinct change: every column except the feed's
    sequence number and arrival time (nulls equal, sets as ordered arrays)."""
    return F.struct(*[F.col(c) for c in feed.CHANGE_COLUMNS])


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of repeated deliveries of one change.

    Grouping on a hash of the change columns keeps the shuffle key small;
    the full columns are compared inside the group key too, so a hash
    collision cannot merge different changes.
    """
    rows = feed.changes(spark, folder)
    g = rows.groupBy(F.xxhash64(*feed.CHANGE_COLUMNS).alias("_h"), _delivery_key().alias("_k")).agg(
        F.min("change_id").alias("first_change_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    g = g.where(F.col("copies") >= 2)
    spread = F.floor(F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last")) / F.lit(1_000_000)).cast("long")
    return g.select(
        "first_change_id", F.col("_k.identifier").alias("identifier"), F.col("_k.repo_id").alias("repo_id"),
        "copies", spread.alias("spread_s"),
    )


def format_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Records per repository carried only in Dublin Core, only in MARC, or both."""
    rows = feed.changes(spark, folder).where(F.col("identifier").isNotNull())
    per = rows.groupBy("repo_id", "identifier").agg(
        F.max((F.col("metadata_prefix") == feed.DUBLIN_CORE).cast("int")).alias("dc"),
        F.max((F.col("metadata_prefix") != feed.DUBLIN_CORE).cast("int")).alias("marc"),
    )
    return per.groupBy("repo_id").agg(
        F.count_if((F.col("dc") == 1) & (F.col("marc") == 0)).alias("dc_only"),
        F.count_if((F.col("dc") == 0) & (F.col("marc") == 1)).alias("marc_only"),
        F.count_if((F.col("dc") == 1) & (F.col("marc") == 1)).alias("both"),
    )


def group_records(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows and distinct records per set and datestamp day; rows
    without sets count under a null set."""
    rows = feed.dated(spark, folder).select(
        "identifier", F.to_date("ts").alias("day"), F.explode(distinct_members(F.col("sets"))).alias("setspec")
    )
    return rows.groupBy("setspec", "day").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("identifier").alias("records")
    )


def identifier_hygiene(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers that collide once surrounding white space and case are
    ignored.  Raw identifiers are counted first, so the grouping by the
    normalised value sees one row per raw identifier."""
    rows = feed.changes(spark, folder).where(F.col("identifier").isNotNull())
    raw = rows.groupBy("identifier").agg(F.count(F.lit(1)).alias("n"))
    norm = F.lower(strip_whitespace(F.col("identifier")))
    g = raw.groupBy(norm.alias("normalized")).agg(
        F.array_sort(F.collect_list("identifier")).alias("variants"), F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("_v"),
    )
    return g.where(F.col("_v") >= 2).select("normalized", "variants", F.col("rows").cast("long").alias("rows"))


def _epoch_micros(c) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that arrived after a newer version of the same record.

    A row is late when an earlier arrival of the same (identifier, format)
    carries a newer datestamp.  The newest datestamp among earlier arrivals
    is a running maximum in arrival order, computed per arrival-hour bucket
    (a running maximum over the record's buckets plus one within the
    bucket), so no task sorts a whole record's history.  Only the late rows
    are then paired with the earlier, newer rows of their record to count
    them and find the first one's arrival.
    """
    rows = feed.keyed(spark, folder).select("change_id", "identifier", "metadata_prefix", "ts", "received_at")
    key = ["identifier", "metadata_prefix"]
    rows = rows.withColumn("_at", _epoch_micros(F.col("received_at"))).withColumn(
        "_hour", F.date_trunc("HOUR", "received_at")
    )
    hist = rows.groupBy(*key, "_hour").agg(F.max("ts").alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(*key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_max_before_bucket", F.max("_bucket_max").over(earlier_buckets)).drop("_bucket_max")
    earlier_in_bucket = Window.partitionBy(*key, "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    flagged = rows.join(hist, [*key, "_hour"]).withColumn(
        "_max_before", F.greatest(F.col("_max_before_bucket"), F.max("ts").over(earlier_in_bucket))
    )
    late = flagged.where(F.col("_max_before") > F.col("ts")).select(
        "change_id", *key, F.col("ts").alias("r_ts"), F.col("received_at").alias("r_at")
    )
    others = rows.select(*key, F.col("ts").alias("s_ts"), F.col("received_at").alias("s_at"))
    pairs = late.join(others, key).where((F.col("s_at") < F.col("r_at")) & (F.col("s_ts") > F.col("r_ts")))
    out = pairs.groupBy("change_id", *key, "r_at").agg(
        F.count(F.lit(1)).alias("newer_rows"), F.min("s_at").alias("_first")
    )
    lateness = F.floor(F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("r_at")) / F.lit(1_000_000)).cast("long")
    return out.select("change_id", "identifier", "metadata_prefix", "newer_rows", lateness.alias("lateness_s"))


def change_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions per (identifier, format): each distinct datestamp is one
    version, valid until the next; the greatest change_id decides the
    deletion flag of a datestamp seen several times.

    A record may have millions of versions, so versions are not numbered
    by one window over the whole record: they are counted per hour bucket,
    a running count over the record's buckets gives each bucket's offset
    (and the next bucket's first datestamp), and only the versions inside
    one bucket are ranked together.
    """
    rows = feed.keyed(spark, folder).select("identifier", "metadata_prefix", "ts", "change_id", "deleted")
    key = ["identifier", "metadata_prefix"]
    versions = latest_by(rows, [*key, "ts"], ["change_id"]).withColumn("_hour", F.date_trunc("HOUR", "ts"))
    hist = versions.groupBy(*key, "_hour").agg(F.count(F.lit(1)).alias("_c"), F.min("ts").alias("_first"))
    buckets = Window.partitionBy(*key).orderBy("_hour")
    hist = hist.withColumn("_offset", F.sum("_c").over(buckets.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c"))
    hist = hist.withColumn("_next", F.lead("_first").over(buckets)).drop("_c", "_first")
    inside = Window.partitionBy(*key, "_hour").orderBy("ts")
    j = versions.join(hist, [*key, "_hour"])
    return j.select(
        "identifier",
        "metadata_prefix",
        (F.col("_offset") + F.row_number().over(inside)).cast("int").alias("version_no"),
        F.col("ts").alias("valid_from"),
        F.coalesce(F.lead("ts").over(inside), F.col("_next")).alias("valid_until"),
        "deleted",
    )


def normalize_datestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed, canonical and granularity form of every raw datestamp."""
    rows = feed.changes(spark, folder).select("change_id", "datestamp")
    ts = parse_datestamp("datestamp")
    return rows.select(
        "change_id",
        ts.alias("datestamp"),
        canonical_datestamp(ts).alias("canonical"),
        datestamp_granularity("datestamp").alias("granularity"),
    )


def check_well_formed(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each payload is a well-formed XML document (null for none)."""
    rows = feed.changes(spark, folder).select("change_id", "content")
    return rows.select("change_id", payload.well_formed("content").alias("well_formed"))


def select_format(spark: SparkSession, folder: str, prefix: str = "MARC21-xml") -> DataFrame:
    """Feed rows in exactly one metadata format (case-sensitive)."""
    rows = feed.changes(spark, folder).where(F.col("metadata_prefix") == prefix)
    return rows.select("change_id", "identifier", "repo_id", "datestamp", "deleted")


def approx_distinct_records(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct records per repository and arrival month.

    HyperLogLog++ with relative standard deviation ``rsd``: sketches merge
    map-side, so the shuffle carries one sketch per group and map task.
    At ``rsd = 0.01`` the error stays well inside 5 percent.
    """
    rows = feed.changes(spark, folder).where(F.col("identifier").isNotNull())
    g = rows.groupBy("repo_id", _month("received_at").alias("month")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("identifier", rsd).cast("double").alias("distinct_records"),
    )
    return g


def approx_payload_size_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 payload sizes (code points) per format.

    ``percentile_approx`` keeps a mergeable quantile summary per group;
    ``accuracy`` 10000 bounds the rank error by 1/10000 of the rows.
    """
    rows = feed.changes(spark, folder).where(F.col("content").isNotNull())
    size = F.char_length("content").cast("long")
    g = rows.groupBy("metadata_prefix").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max(size).alias("max_size"),
    )
    return g.select(
        "metadata_prefix",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "max_size",
    )


# Reference SQL (DuckDB, tables as views under their names) stating what
# the reports above return.

_TS = duckdb_parse_datestamp("datestamp")

DELETION_ACTIVITY_SQL = f"""
WITH r AS (SELECT repo_id, identifier, deleted, {_TS} AS ts FROM record_changes)
SELECT repo_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS changes,
       count(*) FILTER (WHERE deleted) AS deletions,
       count(DISTINCT identifier) FILTER (WHERE deleted) AS deleted_records,
       count(*) FILTER (WHERE deleted) / count(*) AS deletion_share
FROM r WHERE ts IS NOT NULL GROUP BY ALL
"""

REPOSITORY_MONTHLY_GROWTH_SQL = f"""
WITH r AS (SELECT identifier, repo_id, change_id, {_TS} AS ts FROM record_changes WHERE identifier IS NOT NULL),
f AS (SELECT * FROM r WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY ts, change_id) = 1),
m AS (SELECT repo_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS new_records FROM f GROUP BY ALL)
SELECT repo_id, month, new_records,
       CAST(sum(new_records) OVER (PARTITION BY repo_id ORDER BY month) AS BIGINT) AS cumulative_records
FROM m
"""

ORPHAN_SET_REFERENCES_SQL = """
WITH e AS (SELECT DISTINCT change_id, repo_id, identifier, setspec FROM (
             SELECT change_id, repo_id, identifier, unnest(sets) AS setspec FROM record_changes))
SELECT repo_id, setspec, count(*) AS changes, count(DISTINCT identifier) AS records
FROM e WHERE setspec IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM repository_sets s WHERE s.repo_id = e.repo_id AND s.setspec = e.setspec)
GROUP BY ALL
"""

HARVEST_FRESHNESS_LAG_SQL = f"""
WITH l AS (SELECT repo_id, CAST(floor(date_diff('microsecond', {_TS}, received_at) / 1000000.0) AS BIGINT) AS lag
           FROM record_changes WHERE {_TS} IS NOT NULL),
r AS (SELECT repo_id, lag, row_number() OVER (PARTITION BY repo_id ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY repo_id) AS n FROM l)
SELECT repo_id, count(*) AS rows,
       min(lag) FILTER (WHERE rn >= ceil(n * 50 / 100.0)) AS p50_s,
       min(lag) FILTER (WHERE rn >= ceil(n * 90 / 100.0)) AS p90_s,
       min(lag) FILTER (WHERE rn >= ceil(n * 99 / 100.0)) AS p99_s,
       max(lag) AS max_s, count(*) FILTER (WHERE lag > 86400) AS late_rows
FROM r GROUP BY repo_id
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT min(change_id) AS first_change_id, identifier, repo_id, count(*) AS copies,
       CAST(floor(date_diff('microsecond', min(received_at), max(received_at)) / 1000000.0) AS BIGINT) AS spread_s
FROM record_changes
GROUP BY identifier, repo_id, datestamp, metadata_prefix, sets, deleted, content
HAVING count(*) >= 2
"""

FORMAT_COVERAGE_SQL = """
WITH p AS (SELECT repo_id, identifier, bool_or(metadata_prefix = 'oai_dc') AS dc, bool_or(metadata_prefix <> 'oai_dc') AS marc
           FROM record_changes WHERE identifier IS NOT NULL GROUP BY ALL)
SELECT repo_id, count(*) FILTER (WHERE dc AND NOT marc) AS dc_only, count(*) FILTER (WHERE marc AND NOT dc) AS marc_only,
       count(*) FILTER (WHERE dc AND marc) AS both
FROM p GROUP BY repo_id
"""

GROUP_RECORDS_SQL = f"""
WITH r AS (SELECT change_id, identifier, CAST({_TS} AS DATE) AS day,
                  CASE WHEN sets IS NULL OR len(sets) = 0 THEN [CAST(NULL AS VARCHAR)] ELSE list_distinct(sets) END AS s
           FROM record_changes WHERE {_TS} IS NOT NULL),
e AS (SELECT change_id, identifier, day, unnest(s) AS setspec FROM r)
SELECT setspec, day, count(*) AS changes, count(DISTINCT identifier) AS records FROM e GROUP BY ALL
"""

IDENTIFIER_HYGIENE_SQL = """
WITH r AS (SELECT identifier, lower(trim(identifier)) AS normalized FROM record_changes WHERE identifier IS NOT NULL)
SELECT normalized, list_sort(list_distinct(list(identifier))) AS variants, count(*) AS rows
FROM r GROUP BY normalized HAVING count(DISTINCT identifier) >= 2
"""

LATE_CHANGES_SQL = f"""
WITH r AS (SELECT change_id, identifier, metadata_prefix, {_TS} AS ts, received_at FROM record_changes
           WHERE identifier IS NOT NULL AND {_TS} IS NOT NULL)
SELECT r.change_id, r.identifier, r.metadata_prefix, count(*) AS newer_rows,
       CAST(floor(date_diff('microsecond', min(s.received_at), r.received_at) / 1000000.0) AS BIGINT) AS lateness_s
FROM r JOIN r AS s ON s.identifier = r.identifier AND s.metadata_prefix = r.metadata_prefix
  AND s.received_at < r.received_at AND s.ts > r.ts
GROUP BY r.change_id, r.identifier, r.metadata_prefix, r.received_at
"""

CHANGE_HISTORY_VERSIONS_SQL = f"""
WITH r AS (SELECT identifier, metadata_prefix, {_TS} AS ts, change_id, deleted FROM record_changes
           WHERE identifier IS NOT NULL AND {_TS} IS NOT NULL),
v AS (SELECT identifier, metadata_prefix, ts, arg_max(deleted, change_id) AS deleted FROM r GROUP BY ALL)
SELECT identifier, metadata_prefix, CAST(row_number() OVER w AS INTEGER) AS version_no, ts AS valid_from,
       lead(ts) OVER w AS valid_until, deleted
FROM v WINDOW w AS (PARTITION BY identifier, metadata_prefix ORDER BY ts)
"""

NORMALIZE_DATESTAMPS_SQL = f"""
SELECT change_id, {_TS} AS datestamp, strftime({_TS}, '%Y-%m-%dT%H:%M:%SZ') AS canonical,
       CASE WHEN {_TS} IS NULL THEN NULL WHEN regexp_matches(datestamp, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN 'day'
            ELSE 'second' END AS granularity
FROM record_changes
"""

SELECT_FORMAT_SQL = "SELECT change_id, identifier, repo_id, datestamp, deleted FROM record_changes WHERE metadata_prefix = 'MARC21-xml'"
