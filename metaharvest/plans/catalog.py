"""Repository catalogue: endpoints, connection options and discovery facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import tables
from metaharvest.plans import page_reports

# Connection defaults applied when an option is not set.
DEFAULT_CONNECT_TIMEOUT = 300
DEFAULT_CONNECT_RETRY = 3
# URL schemes the page fetcher can retrieve.
FETCHABLE_SCHEMES = ("http", "https")

_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)(.*)$"


def _strip(c) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_url(c) -> F.Column:
    """Trim, lower-case scheme and host, keep the path, drop one trailing slash."""
    trimmed = _strip(c)
    scheme = F.regexp_extract(trimmed, _URL_PATTERN, 1)
    host = F.regexp_extract(trimmed, _URL_PATTERN, 2)
    rest = F.regexp_extract(trimmed, _URL_PATTERN, 3)
    rebuilt = F.when(
        trimmed.rlike(_URL_PATTERN), F.concat(F.lower(scheme), F.lit("://"), F.lower(host), rest)
    ).otherwise(trimmed)
    return F.regexp_replace(rebuilt, "/$", "")


def repository_config_check(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised endpoint and connection options of every repository, with
    flags for unusable and duplicate endpoints."""
    repos = tables.read(spark, folder, "repositories")
    out = repos.select(
        "repo_id",
        normalize_url(F.col("base_url")).alias("url"),
        F.coalesce(F.col("connect_timeout"), F.lit(DEFAULT_CONNECT_TIMEOUT)).cast("int").alias("connect_timeout_s"),
        F.coalesce(F.col("connect_retry"), F.lit(DEFAULT_CONNECT_RETRY)).cast("int").alias("connect_retry_n"),
    )
    out = out.withColumn(
        "fetchable", F.lower(F.regexp_extract("url", _URL_PATTERN, 1)).isin(*FETCHABLE_SCHEMES)
    ).withColumn("valid", (F.col("connect_timeout_s") >= 0) & (F.col("connect_retry_n") >= 0))
    dupes = out.groupBy("url").agg(F.count(F.lit(1)).alias("_n"))
    j = out.join(dupes, "url")
    return j.select(
        "repo_id", "url", "fetchable", "connect_timeout_s", "connect_retry_n", "valid", (F.col("_n") > 1).alias("duplicate_url")
    )


def repository_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per repository: trimmed identity, declared granularity
    against the one its latest Identify page reports, and the number of
    declared sets and offered formats."""
    repos = tables.read(spark, folder, "repositories").select(
        "repo_id",
        _strip(F.col("base_url")).alias("base_url"),
        _strip(F.col("repository_name")).alias("repository_name"),
        "granularity",
    )
    ident = page_reports.identify_repositories(spark, folder).where(F.col("name") == "granularity")
    ident = ident.groupBy("repo_id").agg(F.min_by("description", "position").alias("identify_granularity"))
    sets = tables.read(spark, folder, "repository_sets").groupBy("repo_id").agg(
        F.count_distinct("setspec").alias("set_count")
    )
    formats = tables.read(spark, folder, "repository_formats").groupBy("repo_id").agg(
        F.count_distinct("metadata_prefix").alias("format_count")
    )
    j = repos.join(ident, "repo_id", "left").join(sets, "repo_id", "left").join(formats, "repo_id", "left")
    return j.select(
        "repo_id",
        "base_url",
        "repository_name",
        "granularity",
        "identify_granularity",
        F.coalesce("set_count", F.lit(0)).cast("long").alias("set_count"),
        F.coalesce("format_count", F.lit(0)).cast("long").alias("format_count"),
        F.coalesce(
            F.col("identify_granularity").isNotNull() & (F.col("identify_granularity") != F.col("granularity")),
            F.lit(False),
        ).alias("granularity_mismatch"),
    )


def write_discovery_tables(spark: SparkSession, folder: str, path: str) -> dict[str, str]:
    """Write the identity, set and format tables read from landed discovery
    pages below ``path``; returns the table paths."""
    out = {
        "identity": page_reports.identify_repositories(spark, folder),
        "sets": page_reports.list_sets(spark, folder),
        "formats": page_reports.list_formats(spark, folder),
    }
    paths = {}
    for name, df in out.items():
        target = f"{path.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(target)
        paths[name] = target
    return paths


# Reference SQL (DuckDB, tables as views under their names).

REPOSITORY_CONFIG_CHECK_SQL = """
WITH u AS (SELECT repo_id, regexp_replace(base_url, '^\\s+|\\s+$', '', 'g') AS t, connect_timeout, connect_retry FROM repositories),
n AS (SELECT repo_id,
             regexp_replace(CASE WHEN regexp_matches(t, '^[A-Za-z][A-Za-z0-9+.-]*://')
                                 THEN lower(regexp_extract(t, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1)) || '://'
                                      || lower(regexp_extract(t, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1))
                                      || regexp_extract(t, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(.*)$', 1)
                                 ELSE t END, '/$', '') AS url,
             CAST(coalesce(connect_timeout, 300) AS INTEGER) AS connect_timeout_s,
             CAST(coalesce(connect_retry, 3) AS INTEGER) AS connect_retry_n
      FROM u)
SELECT repo_id, url, lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1)) IN ('http', 'https') AS fetchable,
       connect_timeout_s, connect_retry_n, connect_timeout_s >= 0 AND connect_retry_n >= 0 AS valid,
       count(*) OVER (PARTITION BY url) > 1 AS duplicate_url
FROM n
"""
