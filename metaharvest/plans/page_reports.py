"""Jobs over landed protocol response pages.

Triage (ok / empty / error), shredding of record and header pages, the
discovery lists (sets, formats, identity), scans with scope, request and
retry bookkeeping and token-chain ordering.  Pages are parsed once per job
inside Arrow-batched tasks (``sources.pages``); everything after parsing
is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import tables
from metaharvest.functions.datestamps import duckdb_parse_datestamp, parse_datestamp, parse_until
from metaharvest.operators.chains import chain_pages
from metaharvest.operators.latest import earliest_by, latest_by
from metaharvest.sources import pages as P


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "harvest_requests")


def _seconds_between(a, b) -> F.Column:
    return F.floor(F.timestamp_diff("MICROSECOND", a, b) / F.lit(1_000_000)).cast("long")


# ------------------------------------------------------------------ triage


def triage_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed page classified as ok, empty or error."""
    t = P.triaged(spark, folder)
    return t.select(
        "response_id",
        "request_id",
        "status",
        F.col("status_code").alias("error_code"),
        F.when(F.col("status") == "ok", F.col("item_count")).otherwise(F.lit(0)).cast("int").alias("item_count"),
    )


def quarantine_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Error pages with the reason, for a quarantine table."""
    t = P.triaged(spark, folder).where(F.col("status") == "error")
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
        .when(~F.col("well_formed"), F.lit("not a well-formed XML document"))
        .when(F.col("status_code").isNull(), F.lit("error element without code"))
        .otherwise(F.concat(F.lit("protocol error "), F.col("status_code")))
    )
    return t.select("response_id", "request_id", "request_token", "fetched_at", "http_status", reason.alias("reason"))


def write_page_quarantine(spark: SparkSession, folder: str, path: str) -> None:
    """Store the rejected pages with their reasons as a new table at ``path``."""
    quarantine_pages(spark, folder).write.mode("errorifexists").parquet(path)


def error_code_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pages per repository, fetch day, outcome and error code."""
    t = P.triaged(spark, folder).select("request_id", "fetched_at", "status", "status_code")
    reqs = _requests(spark, folder).select("request_id", "repo_id")
    j = t.join(reqs, "request_id")
    return j.groupBy(
        "repo_id", F.to_date("fetched_at").alias("day"), "status", F.col("status_code").alias("error_code")
    ).agg(F.count(F.lit(1)).alias("pages"))


def request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For every issued request: pages landed, usable pages, empty pages and
    the first and last fetch time."""
    t = P.triaged(spark, folder)
    usable = (F.col("http_status") == 200) & F.col("well_formed") & ~F.col("has_error")
    stats = t.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(usable).alias("ok_pages"),
        F.count_if(F.col("status") == "empty").alias("empty_pages"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    reqs = _requests(spark, folder).select("request_id", "verb")
    j = reqs.join(stats, "request_id", "left")
    return j.select(
        "request_id",
        "verb",
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("ok_pages", F.lit(0)).cast("long").alias("ok_pages"),
        F.coalesce("empty_pages", F.lit(0)).cast("long").alias("empty_pages"),
        "first_fetched",
        "last_fetched",
    )


def retry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per page request (request and token sent) that failed at
    least once, whether a retry succeeded and how long recovery took."""
    t = P.triaged(spark, folder).select("request_id", "request_token", "fetched_at", "status")
    failed = F.col("status") == "error"
    g = t.groupBy("request_id", "request_token").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.col("fetched_at"))).alias("_first_fail"),
        F.min(F.when(~failed, F.col("fetched_at"))).alias("_first_ok"),
    )
    g = g.where(F.col("failures") > 0)
    recovered = F.col("_first_ok").isNotNull()
    recovery = F.when(recovered & (F.col("_first_ok") >= F.col("_first_fail")), _seconds_between(F.col("_first_fail"), F.col("_first_ok")))
    return g.select("request_id", "request_token", "attempts", "failures", recovered.alias("recovered"), recovery.alias("recovery_s"))


# ------------------------------------------------------------------ shredding


def _record_items(spark: SparkSession, folder: str, want: str, verbs=None, requests: DataFrame | None = None) -> DataFrame:
    items = P.usable_items(spark, folder, want, verbs, requests)
    return items.withColumn("datestamp", parse_datestamp("datestamp_raw"))


def shred_record_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every usable ListRecords or GetRecord page,
    the payload kept as XML with its inherited namespace declarations."""
    items = _record_items(spark, folder, "records")
    reqs = _requests(spark, folder).select("request_id", "metadata_prefix")
    j = items.join(reqs, "request_id", "left")
    return j.select("response_id", "position", "identifier", "datestamp", "sets", "deleted", "content", "metadata_prefix")


def shred_header_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per header of every usable ListIdentifiers page."""
    items = _record_items(spark, folder, "headers")
    return items.select("response_id", "position", "identifier", "datestamp_raw", "datestamp", "sets", "deleted")


def scan_records(
    spark: SparkSession,
    folder: str,
    prefix: str = "oai_dc",
    setspec: str | None = None,
    start: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Records of one format from landed ListRecords pages, narrowed by an
    optional set and inclusive datestamp bounds (a day-only ``until``
    covers that whole day).  One row per (identifier, datestamp), the
    latest fetched copy winning."""
    reqs = _requests(spark, folder).where((F.col("verb") == "ListRecords") & (F.col("metadata_prefix") == prefix))
    items = _record_items(spark, folder, "records", ("ListRecords",), reqs)
    j = items.join(reqs.select("request_id", "repo_id", "metadata_prefix"), "request_id")
    if setspec is not None:
        j = j.where(F.array_contains("sets", F.lit(setspec)))
    if start is not None:
        j = j.where(F.col("datestamp") >= parse_datestamp(F.lit(start)))
    if until is not None:
        bound = parse_datestamp(F.lit(until))
        if len(until.strip()) == 10:
            # A day-only bound covers the whole day, fractions of a second included.
            j = j.where(F.col("datestamp") < bound + F.expr("INTERVAL 1 DAY"))
        else:
            j = j.where(F.col("datestamp") <= bound)
    rows = j.select(
        "identifier", "datestamp", "content", "sets", "metadata_prefix", "deleted", "repo_id", "fetched_at", "position"
    )
    latest = latest_by(rows, ["identifier", "datestamp"], ["fetched_at", "position"])
    return latest.select("identifier", "content", "sets", "datestamp", "metadata_prefix", "deleted", "repo_id")


def scan_headers(spark: SparkSession, folder: str, prefix: str = "oai_dc") -> DataFrame:
    """Distinct record headers of one format from landed ListIdentifiers pages."""
    reqs = _requests(spark, folder).where((F.col("verb") == "ListIdentifiers") & (F.col("metadata_prefix") == prefix))
    items = _record_items(spark, folder, "headers", ("ListIdentifiers",), reqs)
    j = items.join(reqs.select("request_id", "repo_id", "metadata_prefix"), "request_id")
    return j.select("identifier", "datestamp", "sets", "deleted", "metadata_prefix", "repo_id").distinct()


def limit_scan(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Some ``n`` records (entity-decoded identifier and page) of usable
    ListRecords pages, each record once, without reading every page.

    The scan stays narrow (parse, filter, explode; no shuffle), so Spark's
    limit reads partitions incrementally and stops early.  Pages landed
    twice are removed among the rows taken; if that leaves fewer than ``n``
    records while more exist, the limit is doubled and the scan repeated.
    """
    pages = P.parse_pages(P.responses(spark, folder).select("response_id", "http_status", "body"), "headers")
    items = pages.where(P.is_usable(("ListRecords",))).select("response_id", F.explode("items").alias("item"))
    items = items.select("response_id", F.col("item.position").alias("position"), F.col("item.identifier").alias("identifier"))
    want = n
    while True:
        taken = items.limit(want).collect()
        seen = {}
        for r in taken:
            seen.setdefault((r.response_id, r.position), r.identifier)
        if len(seen) >= n or len(taken) < want:
            break
        want *= 2
    rows = [(rid, ident) for (rid, _), ident in sorted(seen.items())[:n]]
    return spark.createDataFrame(rows, "response_id long, identifier string")


def import_repository(spark: SparkSession, folder: str, prefix: str = "oai_dc", repo_id: int | None = None) -> DataFrame:
    """Records of every repository that offers ``prefix``, from its landed
    ListRecords pages in that format; one row per (repo_id, identifier,
    datestamp), the latest fetched copy winning.

    With ``repo_id``, only that repository is imported, and a ``ValueError``
    says so if it does not offer the format.
    """
    offering = (
        tables.read(spark, folder, "repository_formats")
        .where(F.col("metadata_prefix") == prefix)
        .select("repo_id")
        .distinct()
    )
    if repo_id is not None:
        offering = offering.where(F.col("repo_id") == repo_id)
        if offering.isEmpty():
            raise ValueError(f"repository {repo_id} does not offer metadata format {prefix}")
    reqs = _requests(spark, folder).where(F.col("metadata_prefix") == prefix).select("request_id", "repo_id", "metadata_prefix")
    reqs = reqs.join(offering, "repo_id", "left_semi")
    items = _record_items(spark, folder, "records", ("ListRecords",), reqs)
    j = items.join(reqs, "request_id")
    rows = j.select("repo_id", "identifier", "datestamp", "sets", "deleted", "content", "metadata_prefix", "fetched_at", "response_id", "position")
    latest = latest_by(rows, ["repo_id", "identifier", "datestamp"], ["fetched_at", "response_id", "position"])
    return latest.select("repo_id", "identifier", "datestamp", "sets", "deleted", "content", "metadata_prefix")


def refused_imports(spark: SparkSession, folder: str, prefix: str = "oai_dc") -> DataFrame:
    """Repositories an import of ``prefix`` refuses, with the error."""
    repos = tables.read(spark, folder, "repositories").select("repo_id")
    offering = tables.read(spark, folder, "repository_formats").where(F.col("metadata_prefix") == prefix)
    refused = repos.join(offering, "repo_id", "left_anti")
    return refused.select("repo_id", F.lit(f"repository does not offer metadata format {prefix}").alias("error"))


def write_repository_tables(df: DataFrame, path: str) -> None:
    """Write imported records as one dataset per repository (a partition
    per ``repo_id``, each directory named after the repository)."""
    df.write.mode("errorifexists").partitionBy("repo_id").parquet(path)


# ------------------------------------------------------------------ discovery


def _discovery(spark: SparkSession, folder: str, want: str) -> DataFrame:
    """Items of usable discovery pages with the repository of their request;
    only pages of requests with the matching verb are parsed."""
    reqs = _requests(spark, folder).where(F.col("verb").isin(*P.VERBS_OF[want])).select("request_id", "repo_id")
    items = P.usable_items(spark, folder, want, requests=reqs)
    return items.join(reqs, "request_id")


def list_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets each repository offers, from all landed ListSets pages; the name
    comes from the latest page listing the set."""
    rows = _discovery(spark, folder, "sets").where(F.col("setspec").isNotNull())
    g = rows.groupBy("repo_id", "setspec").agg(
        F.max_by("setname", F.struct("fetched_at", "response_id")).alias("setname")
    )
    return g


def list_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata formats each repository offers, from landed
    ListMetadataFormats pages (details from the latest page)."""
    rows = _discovery(spark, folder, "formats").where(F.col("metadata_prefix").isNotNull())
    order = F.struct("fetched_at", "response_id")
    return rows.groupBy("repo_id", "metadata_prefix").agg(
        F.max_by("schema", order).alias("schema"), F.max_by("metadata_namespace", order).alias("metadata_namespace")
    )


def identify_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Identity facts: one row per child of the latest usable Identify page
    of each repository."""
    rows = _discovery(spark, folder, "identify")
    latest_page = rows.groupBy("repo_id").agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    j = rows.join(latest_page, ["repo_id", "response_id"], "left_semi")
    return j.select("repo_id", "position", "name", "description")


def _strip(c) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def set_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sets whose declared names differ from the names the repository
    reports in its landed set lists."""
    declared = (
        tables.read(spark, folder, "repository_sets")
        .where(F.col("setname").isNotNull())
        .select("repo_id", "setspec", _strip(F.col("setname")).alias("name"))
        .groupBy("repo_id", "setspec")
        .agg(F.array_sort(F.collect_set("name")).alias("declared_names"))
    )
    reported = (
        _discovery(spark, folder, "sets")
        .where(F.col("setspec").isNotNull() & F.col("setname").isNotNull())
        .select("repo_id", "setspec", _strip(F.col("setname")).alias("name"))
        .groupBy("repo_id", "setspec")
        .agg(F.array_sort(F.collect_set("name")).alias("reported_names"))
    )
    j = declared.join(reported, ["repo_id", "setspec"])
    return j.where(F.col("declared_names") != F.col("reported_names")).select(
        "repo_id", "setspec", "declared_names", "reported_names"
    )


def scope_override(spark: SparkSession, folder: str) -> DataFrame:
    """Effective scope of each list request: its own arguments replace the
    default format (oai_dc), set (none), from (the repository's earliest
    datestamp) and until (none), one by one."""
    reqs = _requests(spark, folder).where(F.col("verb").isin("ListRecords", "ListIdentifiers"))
    repos = tables.read(spark, folder, "repositories").select("repo_id", "earliest_datestamp")
    j = reqs.join(repos, "repo_id", "left")
    from_ts = parse_datestamp(F.coalesce(F.col("from_arg"), F.col("earliest_datestamp")))
    until_ts = parse_until(F.col("until_arg"))
    out = j.select(
        "request_id",
        F.coalesce(F.col("metadata_prefix"), F.lit("oai_dc")).alias("metadata_prefix"),
        "setspec",
        from_ts.alias("from_ts"),
        until_ts.alias("until_ts"),
    )
    bad = F.coalesce(F.col("from_ts") > F.col("until_ts"), F.lit(False))
    return out.withColumn("bad_range", bad)


def missing_from_source(spark: SparkSession, folder: str) -> DataFrame:
    """Live local records that neither the change feed nor any usable
    landed page header mentions any more."""
    live = tables.read(spark, folder, "harvested_records").where(~F.col("deleted")).select("identifier", "repo_id", "datestamp")
    in_feed = tables.read(spark, folder, "record_changes").where(F.col("identifier").isNotNull()).select("identifier")
    rec_headers = P.usable_items(spark, folder, "headers", ("ListRecords", "GetRecord", "ListIdentifiers")).select("identifier")
    seen = in_feed.unionByName(rec_headers.where(F.col("identifier").isNotNull()))
    return live.join(seen, "identifier", "left_anti")


def complete_list_size_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared list size (resumption token ``completeListSize``) against
    the items landed, per list request."""
    ok = _chain_input(spark, folder, ("ListRecords", "ListIdentifiers"))
    first = earliest_by(
        ok.select("request_id", "request_token", "fetched_at", "response_id", "item_count", "complete_list_size"),
        ["request_id", "request_token"],
        ["fetched_at", "response_id"],
    )
    g = first.groupBy("request_id").agg(
        F.max("complete_list_size").alias("declared"), F.sum("item_count").cast("long").alias("received")
    )
    return g.select(
        "request_id", "declared", "received", F.when(F.col("declared").isNotNull(), F.col("received") == F.col("declared")).alias("matches")
    )


# ------------------------------------------------------------------ chains


def _chain_input(spark: SparkSession, folder: str, verbs, want: str = "none") -> DataFrame:
    reqs = _requests(spark, folder).where(F.col("verb").isin(*verbs)).select("request_id", F.col("verb").alias("req_verb"))
    landed = P.responses(spark, folder).drop("content_type").join(reqs, "request_id", "left_semi")
    parsed = P.parse_pages(landed, want).dropDuplicates(["response_id"])
    return parsed.join(reqs, "request_id").where(P.is_usable() & (F.col("verb") == F.col("req_verb")))


def order_page_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Page order of every landed list, rebuilt from its first page by
    following resumption tokens, with how the chain ends."""
    ok = _chain_input(spark, folder, ("ListRecords", "ListIdentifiers", "ListSets"))
    chains = chain_pages(ok.select("request_id", "response_id", "request_token", "fetched_at", "token", "item_count"))
    return chains.select("request_id", "page_no", "response_id", "item_count", "chain_status")


def number_records(spark: SparkSession, folder: str) -> DataFrame:
    """Number the records of each ListRecords request in arrival order:
    chain page order, then position within the page."""
    ok = _chain_input(spark, folder, ("ListRecords",), "headers")
    chains = chain_pages(ok.select("request_id", "response_id", "request_token", "fetched_at", "token", "item_count"))
    items = ok.select("response_id", F.explode("items").alias("item")).select(
        "response_id", F.col("item.position").alias("position"), F.col("item.identifier").alias("identifier")
    )
    j = chains.join(items, "response_id")
    return j.select("request_id", (F.col("items_before") + F.col("position")).cast("long").alias("row_no"), "identifier")


def harvest_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Harvest usable ListRecords / GetRecord pages in ``oai_dc`` into the
    local copy: one incoming row per identifier (latest datestamp, then
    latest fetch, then later position), merged by identifier."""
    from metaharvest.plans.harvest import COPY_COLUMNS, upsert

    reqs = _requests(spark, folder).where(F.col("metadata_prefix") == "oai_dc").select("request_id", "repo_id")
    items = _record_items(spark, folder, "records", requests=reqs)
    j = items.join(reqs, "request_id").where(F.col("identifier").isNotNull() & F.col("datestamp").isNotNull())
    rows = j.select(
        "identifier", "repo_id", "content", "sets", "datestamp", F.lit("oai_dc").alias("metadata_prefix"), "deleted",
        "fetched_at", "position",
    )
    target = tables.read(spark, folder, "harvested_records").select(*COPY_COLUMNS)
    return upsert(target, rows, order=("datestamp", "fetched_at", "position"))


def page_harvest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted and updated counts of a page harvest: incoming keys new to
    the local copy versus keys it already holds."""
    stored = tables.read(spark, folder, "harvested_records").select("identifier", F.lit(True).alias("stored"))
    items = _record_items(spark, folder, "records")
    reqs = _requests(spark, folder).where(F.col("metadata_prefix") == "oai_dc").select("request_id")
    keys = items.join(reqs, "request_id").where(F.col("identifier").isNotNull() & F.col("datestamp").isNotNull()).select("identifier").distinct()
    j = keys.join(stored, "identifier", "left")
    return j.agg(F.count_if(F.col("stored").isNull()).alias("inserted"), F.count_if(F.col("stored")).alias("updated"))



# Reference SQL (DuckDB, tables as views under their names).

_FROM_TS = duckdb_parse_datestamp("coalesce(q.from_arg, r.earliest_datestamp)")
_UNTIL_TS = duckdb_parse_datestamp("q.until_arg")

SCOPE_OVERRIDE_SQL = f"""
WITH s AS (
  SELECT q.request_id, coalesce(q.metadata_prefix, 'oai_dc') AS metadata_prefix, q.setspec,
         {_FROM_TS} AS from_ts,
         CASE WHEN regexp_matches(q.until_arg, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN {_UNTIL_TS} + INTERVAL '23:59:59'
              ELSE {_UNTIL_TS} END AS until_ts
  FROM harvest_requests q LEFT JOIN repositories r ON r.repo_id = q.repo_id
  WHERE q.verb IN ('ListRecords', 'ListIdentifiers'))
SELECT *, coalesce(from_ts > until_ts, false) AS bad_range FROM s
"""

REFUSED_IMPORTS_SQL = """
SELECT repo_id, 'repository does not offer metadata format oai_dc' AS error FROM repositories
WHERE repo_id NOT IN (SELECT repo_id FROM repository_formats WHERE metadata_prefix = 'oai_dc')
"""
