"""Reading many repositories over the protocol in one job.

``live_endpoints`` lists repositories with the scope of one read each, and
``recorded_exchanges`` holds what was sent to them and what came back.  Each
filter of a read (identifier, format, set, dates) is sent as an argument of its
requests.  A read that cannot be completed gives no rows at all; the reasons
are reported by jobs of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import session, tables
from metaharvest.functions.datestamps import parse_datestamp
from metaharvest.operators.latest import latest_by
from metaharvest.operators.windows import harvest_windows
from metaharvest.sources import exchanges as X

DISCOVERY = {"Identify": "identify", "ListSets": "sets", "ListMetadataFormats": "formats"}


def request_bound(bound: Column, granularity: Column) -> Column:
    """A date bound as a repository of this granularity understands it."""
    day = F.date_format(bound, "yyyy-MM-dd")
    return F.when(F.length(granularity) == 10, day).otherwise(F.date_format(bound, "yyyy-MM-dd'T'HH:mm:ss'Z'"))


def read_requests(endpoints: DataFrame) -> DataFrame:
    """The requests of each endpoint's read: one for a single record, else one
    per window of its date range, numbered in ``window_no`` from 1."""
    single = endpoints.where(F.col("identifier").isNotNull()).select(
        "*", F.lit(1).alias("window_no"), F.col("start_date").alias("window_from"), F.col("end_date").alias("window_until")
    )
    single = single.withColumnRenamed("identifier", "wanted").withColumn("setspec", F.lit(None).cast("string"))
    ranges = endpoints.where(F.col("identifier").isNull()).withColumnRenamed("endpoint_id", "run_id")
    windows = harvest_windows(ranges, tail=True).drop("step_seconds", "step_months")
    windows = windows.withColumnsRenamed({"run_id": "endpoint_id", "identifier": "wanted"})
    windowed = F.col("wanted").isNull()
    rows = windows.unionByName(single).withColumnsRenamed({"metadata_prefix": "prefix", "setspec": "in_set"})
    return X.requests(
        rows.select("endpoint_id", "window_no", "window_from", "window_until", "start_date", "end_date", "granularity", "prefix", "in_set", "wanted")
        .withColumn("request_id", F.concat_ws("/", "endpoint_id", "window_no")),
        F.col("endpoint_id"),
        F.when(windowed, F.lit("ListRecords")).otherwise(F.lit("GetRecord")),
        metadata_prefix=F.col("prefix"),
        setspec=F.col("in_set"),
        from_arg=F.when(windowed, request_bound(F.col("window_from"), F.col("granularity"))),
        until_arg=F.when(windowed, request_bound(F.col("window_until"), F.col("granularity"))),
        identifier=F.col("wanted"),
    )


def read_endpoints(endpoints: DataFrame, exchanges: DataFrame, after: int = 0) -> tuple[DataFrame, DataFrame]:
    """The records of every endpoint's requests and how each request ended.

    Records keep ``window_no``, ``page_no`` and ``number``, the order in which
    they arrived, and carry the parsed ``datestamp``.  Windows up to number
    ``after`` are not asked for again.
    """
    asked = read_requests(endpoints).where(F.col("window_no") > after).checkpoint()
    items, outcomes = X.answers(asked, exchanges.withColumnRenamed("endpoint_id", "source"), "records")
    scope = asked.select("request_id", "endpoint_id", "window_no", "window_from", "window_until", "prefix")
    records = items.join(scope, "request_id").select(
        "endpoint_id", "window_no", "window_from", "window_until", "page_no", "number", "identifier",
        parse_datestamp("datestamp_raw").alias("datestamp"), "sets", "deleted", "content", F.col("prefix").alias("metadata_prefix"),
    )
    return records, outcomes.join(scope, "request_id")


def _live(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    session.shared_dir(spark)
    return tables.read(spark, folder, "live_endpoints"), tables.read(spark, folder, "recorded_exchanges")


def complete_reads(endpoints: DataFrame, exchanges: DataFrame) -> DataFrame:
    """The records that each endpoint offers within its scope, each once.

    Bounds of neighbouring windows are inclusive, so a record dated on one
    arrives twice.  Endpoints with a failed request give no rows.
    """
    records, outcomes = read_endpoints(endpoints, exchanges)
    failed = outcomes.where(F.col("failure").isNotNull()).select("endpoint_id").distinct()
    # Bounds go out as whole seconds or days; the rest is cut off here.
    within = (F.col("datestamp") >= F.col("window_from")) & (F.col("datestamp") < F.col("window_until"))
    rows = latest_by(
        records.where(within).join(failed, "endpoint_id", "left_anti"),
        ["endpoint_id", "identifier", "datestamp"],
        ["window_no", "page_no", "number"],
    )
    return rows.select("endpoint_id", "identifier", "datestamp", "sets", "deleted", "content", "metadata_prefix")


def scan_repository_source(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all live endpoints whose read could be completed."""
    return complete_reads(*_live(spark, folder))


def failed_source_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Reads that could not be completed, with the window and the reason."""
    _, outcomes = read_endpoints(*_live(spark, folder))
    failed = outcomes.where(F.col("failure").isNotNull())
    return failed.select("endpoint_id", "window_no", "window_from", "window_until", "failure")


def discover(endpoints: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Identity facts, sets and metadata formats of repositories.

    One row per fact, set or format, numbered in order of arrival across pages.
    A verb that was not answered completely gives a single row at position 0
    with the protocol's error code, or ``failed``.
    """
    endpoints = endpoints.select("endpoint_id").distinct()
    exchanges = exchanges.withColumnRenamed("endpoint_id", "source")
    none = F.lit(None).cast("string")
    columns = {
        "Identify": (F.col("name"), F.col("description"), none),
        "ListSets": (F.col("setspec"), F.col("setname"), none),
        "ListMetadataFormats": (F.col("metadata_prefix"), F.col("metadata_namespace"), F.col("schema")),
    }
    found = []
    for verb, want in DISCOVERY.items():
        asked = X.requests(endpoints, F.col("endpoint_id"), F.lit(verb))
        items, outcomes = X.answers(asked, exchanges, want, "endpoint_id")
        outcomes = outcomes.withColumn("error", F.coalesce("code", F.when(F.col("failure").isNotNull(), F.lit("failed"))))
        name, value, schema = columns[verb]
        complete = outcomes.where(F.col("error").isNull()).select("endpoint_id")
        facts = items.join(complete, "endpoint_id").select(
            "endpoint_id", F.lit(verb).alias("verb"), F.col("number").alias("position"),
            name.alias("name"), value.alias("value"), schema.alias("schema"), none.alias("error"),
        )
        failed = outcomes.where(F.col("error").isNotNull()).select(
            "endpoint_id", F.lit(verb).alias("verb"), F.lit(0).alias("position"),
            none.alias("name"), none.alias("value"), none.alias("schema"), "error",
        )
        found.append(facts.unionByName(failed))
    return found[0].unionByName(found[1]).unionByName(found[2])


def repository_discovery_live(spark: SparkSession, folder: str) -> DataFrame:
    """What every live endpoint says about itself, its sets and its formats,
    and which of them could not answer."""
    return discover(*_live(spark, folder))


def look_up(wanted: DataFrame, exchanges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Single records of a table of identifiers, each from its own repository.

    ``wanted`` has ``repo_id``, ``metadata_prefix`` and ``identifier``;
    ``exchanges`` are GetRecord requests to ``source``.  Returns the records and
    the failed lookups with the reason.  Unknown identifiers are in neither.
    """
    wanted = wanted.dropna().distinct().withColumnsRenamed({"metadata_prefix": "prefix", "identifier": "wanted"})
    wanted = wanted.withColumn("request_id", F.to_json(F.struct("repo_id", "prefix", "wanted")))
    asked = X.requests(wanted, F.col("repo_id"), F.lit("GetRecord"), metadata_prefix=F.col("prefix"), identifier=F.col("wanted"))
    items, outcomes = X.answers(asked, exchanges, "records")
    failed = outcomes.where(F.col("failure").isNotNull())
    records = items.join(wanted, "request_id").join(failed, "request_id", "left_anti").where(F.col("identifier") == F.col("wanted"))
    records = records.select(
        "repo_id", F.col("prefix").alias("metadata_prefix"), "identifier", parse_datestamp("datestamp_raw").alias("datestamp"),
        "sets", "deleted", "content",
    )
    reasons = failed.join(wanted, "request_id").select(
        "repo_id", F.col("prefix").alias("metadata_prefix"), F.col("wanted").alias("identifier"), "failure"
    )
    return records, reasons


def _lookups(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    session.shared_dir(spark)
    asked = tables.read(spark, folder, "harvest_requests").where(F.col("verb") == "GetRecord")
    landed = tables.read(spark, folder, "oai_responses").join(
        asked.select("request_id", F.col("repo_id").alias("source"), "verb", *X.ARGUMENTS), "request_id"
    )
    landed = landed.dropDuplicates(["response_id"]).withColumn("exchange_id", F.struct("fetched_at", "response_id"))
    return look_up(asked.select("repo_id", "metadata_prefix", "identifier"), landed.drop("request_id", "response_id", "content_type"))


def lookup_live_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records that GetRecord requests asked for, as their repositories
    answered."""
    return _lookups(spark, folder)[0]


def failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Wanted records whose repository gave no usable answer, with the reason."""
    return _lookups(spark, folder)[1]
