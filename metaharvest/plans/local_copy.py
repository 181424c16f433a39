"""Queries over the local copy (``harvested_records``).

These are the selections a harvested table answers directly: column
mappings, datestamp, set and format predicates, tombstone filtering,
lookups and joins with the catalogue.  All of them are plain DataFrame
plans, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import session, tables
from metaharvest.operators import sets as set_ops

# Record fields a user column can be bound to.
RECORD_FIELDS = ("identifier", "content", "sets", "datestamp", "metadata_prefix", "deleted")
FIELD_TYPES = {
    "identifier": "string",
    "content": "string",
    "sets": "array<string>",
    "datestamp": "timestamp_ntz",
    "metadata_prefix": "string",
    "deleted": "boolean",
}


def local_copy(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return tables.read(spark, folder, "harvested_records")


def map_columns(records: DataFrame, mapping: dict[str, str | None], types: dict[str, str] | None = None) -> DataFrame:
    """Present records under user column names.

    ``mapping`` maps each output column to a record field, or to ``None``
    for an unmapped column, which is null in every row (typed from
    ``types``, default string); a bound column given a type in ``types``
    must have the field's type.  A mapping without any bound column returns
    no rows, as there is nothing to read.
    """
    types = types or {}
    for name, field in mapping.items():
        if field is not None and field not in RECORD_FIELDS:
            raise ValueError(f"column {name!r}: unknown record field {field!r}")
        if field is not None and name in types and types[name] != FIELD_TYPES[field]:
            raise TypeError(f"column {name!r} of type {types[name]} cannot hold {field} ({FIELD_TYPES[field]})")
    cols = [
        F.col(field).alias(name) if field is not None else F.lit(None).cast(types.get(name, "string")).alias(name)
        for name, field in mapping.items()
    ]
    out = records.select(*cols)
    if all(field is None for field in mapping.values()):
        out = out.limit(0)
    return out


def full_record_table(spark: SparkSession, folder: str) -> DataFrame:
    """The six record fields under the names of a full-record table, plus
    one unmapped ``note`` column."""
    mapping = {
        "id": "identifier",
        "xmldoc": "content",
        "sets": "sets",
        "updatedate": "datestamp",
        "format": "metadata_prefix",
        "status": "deleted",
        "note": None,
    }
    return map_columns(local_copy(spark, folder), mapping)


def filter_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Live records only (tombstones dropped)."""
    return local_copy(spark, folder).where(~F.col("deleted")).select("identifier", "repo_id", "datestamp")


def filter_date_range(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2024, 1, 1),
    until: dt.datetime = dt.datetime(2024, 2, 1),
) -> DataFrame:
    """Records with ``start <= datestamp < until`` (inclusive from, strict until)."""
    c = F.col("datestamp")
    rows = local_copy(spark, folder).where((c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(until).cast("timestamp_ntz")))
    return rows.select("identifier", "datestamp")


def filter_date_equal(spark: SparkSession, folder: str, when: dt.datetime = dt.datetime(2024, 3, 1)) -> DataFrame:
    """Records whose datestamp equals ``when`` to the microsecond."""
    rows = local_copy(spark, folder).where(F.col("datestamp") == F.lit(when).cast("timestamp_ntz"))
    return rows.select("identifier", "repo_id")


def filter_sets_contain(spark: SparkSession, folder: str, wanted: Sequence[str] = ("doc-type:book", "open_access")) -> DataFrame:
    rows = local_copy(spark, folder)
    return rows.where(set_ops.contains_all(F.col("sets"), wanted)).select("identifier", "sets")


def filter_sets_within(
    spark: SparkSession, folder: str, allowed: Sequence[str] = ("doc-type:article", "ddc:500", "open_access")
) -> DataFrame:
    rows = local_copy(spark, folder)
    return rows.where(set_ops.within(F.col("sets"), allowed)).select("identifier", "sets")


def filter_sets_overlap(spark: SparkSession, folder: str, listed: Sequence[str] = ("ddc:900", "ddc:900:940")) -> DataFrame:
    rows = local_copy(spark, folder)
    return rows.where(set_ops.overlaps(F.col("sets"), listed)).select("identifier", "sets")


def filter_residual(spark: SparkSession, folder: str, repos: Sequence[int] = (2, 3, 5)) -> DataFrame:
    """Predicates a repository cannot answer, applied after reading:
    ``sets IS NULL OR identifier LIKE '%&%' OR (repo_id IN (...) AND deleted)``."""
    rows = local_copy(spark, folder)
    cond = (
        F.col("sets").isNull()
        | F.col("identifier").contains("&")
        | (F.col("repo_id").isin(*repos) & F.col("deleted"))
    )
    return rows.where(cond).select("identifier", "repo_id", "deleted")


def count_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Records, tombstones and records without payload per repository."""
    rows = local_copy(spark, folder)
    return rows.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("deleted")).alias("deleted_records"),
        F.count_if(F.col("content").isNull()).alias("without_content"),
    )


def lookup_records(spark: SparkSession, folder: str) -> DataFrame:
    """Answer ``GetRecord`` requests for ``oai_dc`` from the local copy.

    One row per distinct requested identifier that exists exactly; set and
    date scope do not apply to lookups; tombstones come back as deleted.
    """
    reqs = tables.read(spark, folder, "harvest_requests")
    wanted = reqs.where(
        (F.col("verb") == "GetRecord") & (F.col("metadata_prefix") == "oai_dc") & F.col("identifier").isNotNull()
    ).select("identifier")
    rows = local_copy(spark, folder).select("identifier", "repo_id", "content", "sets", "datestamp", "deleted")
    return rows.join(wanted, "identifier", "left_semi")


def join_local_table(spark: SparkSession, folder: str) -> DataFrame:
    """Local records with their repository name (outer join) and whether the
    change feed carries their identifier (semi join, as a flag)."""
    rows = local_copy(spark, folder).select("identifier", "repo_id")
    repos = tables.read(spark, folder, "repositories").select("repo_id", "repository_name")
    in_feed = (
        tables.read(spark, folder, "record_changes")
        .where(F.col("identifier").isNotNull())
        .select("identifier")
        .distinct()
        .withColumn("in_feed", F.lit(True))
    )
    out = rows.join(repos, "repo_id", "left").join(in_feed, "identifier", "left")
    return out.select("identifier", "repo_id", "repository_name", F.coalesce("in_feed", F.lit(False)).alias("in_feed"))


def correlated_set_count(spark: SparkSession, folder: str) -> DataFrame:
    """For each declared set row, the number of local records in that set.

    The correlated subquery is decorrelated: memberships are counted once
    per (repo_id, setspec) and left-joined to the set rows, so repeated set
    rows stay repeated and unused sets get 0.
    """
    sets_tbl = tables.read(spark, folder, "repository_sets").select("repo_id", "setspec", "setname")
    members = (
        local_copy(spark, folder)
        .select("repo_id", F.explode(F.array_distinct("sets")).alias("setspec"))
        .groupBy("repo_id", "setspec")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    out = sets_tbl.join(members, ["repo_id", "setspec"], "left")
    return out.select("repo_id", "setspec", "setname", F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"))


def join_set_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Theta join ``record.sets <@ ARRAY[set.setspec]``.

    A record matches a single set only if all its set entries are that
    set, so the theta join becomes an equi-join on the record's only
    distinct set name.  Empty set lists would match every set of the
    repository; they are joined on the repository alone.
    """
    sets_tbl = tables.read(spark, folder, "repository_sets").select("repo_id", "setspec")
    rows = local_copy(spark, folder).where(F.col("sets").isNotNull()).select("repo_id", "identifier", "sets")
    distinct = F.array_distinct("sets")
    single = rows.where((F.size(distinct) == 1) & F.forall("sets", lambda s: s.isNotNull())).select(
        "repo_id", "identifier", F.try_element_at(distinct, F.lit(1)).alias("setspec")
    )
    matched = single.join(sets_tbl, ["repo_id", "setspec"])
    empty = rows.where(F.size("sets") == 0).select("repo_id", "identifier").join(sets_tbl, "repo_id")
    return matched.select("repo_id", "setspec", "identifier").unionByName(empty.select("repo_id", "setspec", "identifier"))


def sort_top_k(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """The first ``k`` distinct (repo_id, setspec) pairs in byte order of
    setspec, then repo_id (a C-collated ``ORDER BY ... FETCH FIRST``).

    Spark's default collation compares UTF-8 bytes; the top-k runs as a
    per-partition top-k followed by a merge of ``k`` rows per partition.
    """
    from pyspark.sql import Window

    pairs = tables.read(spark, folder, "repository_sets").select("repo_id", "setspec").distinct()
    top = pairs.orderBy("setspec", "repo_id").limit(k)
    w = Window.orderBy("setspec", "repo_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "repo_id", "setspec")


def set_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Live records per declared set, directly and with all descendant sets.

    A record counts towards a set and each of its ancestors in the
    colon-separated hierarchy.  Instead of a prefix (LIKE) join, every
    record set name is expanded into its ancestor chain (``a``, ``a:b``,
    ``a:b:c``), deduplicated per record, and equi-joined to the declared
    sets, so the work is linear in memberships times depth.
    """
    declared = tables.read(spark, folder, "repository_sets").select("repo_id", "setspec").distinct()
    live = local_copy(spark, folder).where(~F.col("deleted")).select("repo_id", "identifier", "sets")
    member = live.select("repo_id", "identifier", F.explode(F.array_distinct("sets")).alias("member")).where(
        F.col("member").isNotNull()
    )
    parts = F.split(F.col("member"), ":", -1)
    ancestors = F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), ":")
    )
    expanded = member.select(
        "repo_id", "identifier", "member", F.explode(ancestors).alias("setspec")
    )
    per_record = expanded.groupBy("repo_id", "identifier", "setspec").agg(
        F.max((F.col("member") == F.col("setspec")).cast("int")).alias("direct")
    )
    counts = per_record.groupBy("repo_id", "setspec").agg(
        F.sum("direct").alias("direct_records"), F.count(F.lit(1)).alias("total_records")
    )
    out = declared.join(counts, ["repo_id", "setspec"], "left")
    return out.select(
        "repo_id",
        "setspec",
        (F.size(F.split(F.col("setspec"), ":", -1))).cast("int").alias("depth"),
        F.coalesce("direct_records", F.lit(0)).cast("long").alias("direct_records"),
        F.coalesce("total_records", F.lit(0)).cast("long").alias("total_records"),
    )


def import_sets(
    spark: SparkSession,
    folder: str,
    limit_to: Sequence[str] | None = None,
    except_: Sequence[str] | None = None,
) -> DataFrame:
    """Split the local copy into one slice per chosen declared set.

    ``limit_to`` keeps only the listed setspecs, ``except_`` drops them
    (names compare exactly; unknown names choose nothing).  A record in
    three chosen sets gives three rows; tombstones are included.
    """
    if limit_to is not None and except_ is not None:
        raise ValueError("give either limit_to or except_, not both")
    chosen = tables.read(spark, folder, "repository_sets").select("repo_id", "setspec").distinct()
    if limit_to is not None:
        chosen = chosen.where(F.col("setspec").isin(*limit_to)) if limit_to else chosen.limit(0)
    if except_:
        chosen = chosen.where(~F.col("setspec").isin(*except_))
    rows = local_copy(spark, folder).select(
        "repo_id", "identifier", "datestamp", "deleted", F.explode(F.array_distinct("sets")).alias("setspec")
    )
    out = rows.join(chosen, ["repo_id", "setspec"])
    return out.select("repo_id", "setspec", "identifier", "datestamp", "deleted")


def write_set_slices(df: DataFrame, path: str) -> None:
    """Write set slices as one dataset partitioned by repository and set;
    set names stay data (a partition value), so any setspec works."""
    df.write.mode("errorifexists").partitionBy("repo_id", "setspec").parquet(path)


def sample_records_by_repository(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A uniform stratified sample: exactly ``ceil(n * fraction)`` of the
    ``n`` live records of each repository.

    Every record gets a seeded 40-bit hash; the sample of a repository is
    its ``q`` records with the smallest hashes.  To find them without
    sorting a whole repository in one task, the hashes are first counted in
    2^20 buckets per repository; a running count over the (at most 2^20)
    buckets gives the bucket holding the ``q``-th record; all records below
    it are taken, and only the records of that one bucket are ranked.
    """
    from pyspark.sql import Window

    live = local_copy(spark, folder).where(~F.col("deleted")).select("identifier", "repo_id", "datestamp")
    hashed = live.withColumn("_h", F.pmod(F.xxhash64(F.lit(seed), "identifier"), F.lit(1 << 40))).withColumn(
        "_b", F.shiftright("_h", 20)
    )
    hist = hashed.groupBy("repo_id", "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("repo_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy("repo_id"))
    )
    hist = hist.withColumn("_q", F.ceil(F.col("_n") * F.lit(fraction)).cast("long"))
    cut = hist.where(F.col("_cum") >= F.col("_q")).groupBy("repo_id").agg(
        F.min_by(F.struct(F.col("_b").alias("b"), (F.col("_q") - F.col("_cum") + F.col("_c")).alias("take")), "_b").alias("cut")
    ).select("repo_id", "cut.b", "cut.take")
    j = hashed.join(cut, "repo_id")
    below = j.where(F.col("_b") < F.col("b"))
    edge = j.where(F.col("_b") == F.col("b"))
    ranked = edge.withColumn("_r", F.row_number().over(Window.partitionBy("repo_id").orderBy("_h", "identifier")))
    picked = ranked.where(F.col("_r") <= F.col("take"))
    cols = ["identifier", "repo_id", "datestamp"]
    return below.select(*cols).unionByName(picked.select(*cols))


# Reference SQL (DuckDB, tables as views under their names) stating what
# the queries above return.

COUNT_FILTERED_SQL = """
SELECT repo_id, count(*) AS records, count(*) FILTER (WHERE deleted) AS deleted_records,
       count(*) FILTER (WHERE content IS NULL) AS without_content
FROM harvested_records GROUP BY repo_id
"""

FILTER_DELETED_SQL = "SELECT identifier, repo_id, datestamp FROM harvested_records WHERE NOT deleted"

FILTER_DATE_RANGE_SQL = """
SELECT identifier, datestamp FROM harvested_records
WHERE datestamp >= TIMESTAMP '2024-01-01 00:00:00' AND datestamp < TIMESTAMP '2024-02-01 00:00:00'
"""

FILTER_DATE_EQUAL_SQL = "SELECT identifier, repo_id FROM harvested_records WHERE datestamp = TIMESTAMP '2024-03-01 00:00:00'"

FILTER_SETS_CONTAIN_SQL = (
    "SELECT identifier, sets FROM harvested_records WHERE list_has_all(sets, ['doc-type:book', 'open_access'])"
)

FILTER_SETS_OVERLAP_SQL = "SELECT identifier, sets FROM harvested_records WHERE list_has_any(sets, ['ddc:900', 'ddc:900:940'])"

FILTER_SETS_WITHIN_SQL = """
SELECT identifier, sets FROM harvested_records
WHERE sets IS NOT NULL AND list_has_all(['doc-type:article', 'ddc:500', 'open_access'], sets)
"""

FILTER_RESIDUAL_SQL = """
SELECT identifier, repo_id, deleted FROM harvested_records
WHERE sets IS NULL OR identifier LIKE '%&%' OR (repo_id IN (2, 3, 5) AND deleted)
"""

MAP_COLUMNS_SQL = """
SELECT identifier AS id, content AS xmldoc, sets, datestamp AS updatedate, metadata_prefix AS format,
       deleted AS status, CAST(NULL AS VARCHAR) AS note
FROM harvested_records
"""

LOOKUP_RECORDS_SQL = """
SELECT identifier, repo_id, content, sets, datestamp, deleted FROM harvested_records
WHERE identifier IN (SELECT identifier FROM harvest_requests
                     WHERE verb = 'GetRecord' AND metadata_prefix = 'oai_dc' AND identifier IS NOT NULL)
"""

JOIN_LOCAL_TABLE_SQL = """
SELECT h.identifier, h.repo_id, r.repository_name,
       EXISTS (SELECT 1 FROM record_changes c WHERE c.identifier = h.identifier) AS in_feed
FROM harvested_records h LEFT JOIN repositories r ON r.repo_id = h.repo_id
"""

CORRELATED_SET_COUNT_SQL = """
SELECT s.repo_id, s.setspec, s.setname,
       (SELECT count(*) FROM harvested_records h
        WHERE h.repo_id = s.repo_id AND list_contains(h.sets, s.setspec)) AS record_count
FROM repository_sets s
"""

JOIN_SET_CONTAINMENT_SQL = """
SELECT v.repo_id, v.setspec, h.identifier
FROM repository_sets v JOIN harvested_records h
  ON h.repo_id = v.repo_id AND h.sets IS NOT NULL AND list_has_all([v.setspec], h.sets)
"""

SORT_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY setspec, repo_id) AS INTEGER) AS rank, repo_id, setspec
FROM (SELECT DISTINCT repo_id, setspec FROM repository_sets) ORDER BY setspec, repo_id LIMIT 25
"""

SET_HIERARCHY_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT repo_id, setspec FROM repository_sets),
m AS (SELECT DISTINCT repo_id, identifier, s FROM (
        SELECT repo_id, identifier, unnest(sets) AS s FROM harvested_records WHERE NOT deleted))
SELECT d.repo_id, d.setspec, CAST(len(string_split(d.setspec, ':')) AS INTEGER) AS depth,
       count(DISTINCT m.identifier) FILTER (WHERE m.s = d.setspec) AS direct_records,
       count(DISTINCT m.identifier) AS total_records
FROM d LEFT JOIN m ON m.repo_id = d.repo_id AND (m.s = d.setspec OR starts_with(m.s, d.setspec || ':'))
GROUP BY d.repo_id, d.setspec
"""

IMPORT_SETS_SQL = """
SELECT c.repo_id, c.setspec, h.identifier, h.datestamp, h.deleted
FROM (SELECT DISTINCT repo_id, setspec FROM repository_sets) c
JOIN harvested_records h ON h.repo_id = c.repo_id AND list_contains(h.sets, c.setspec)
"""
