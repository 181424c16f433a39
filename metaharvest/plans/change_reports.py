"""What changed at the source, and what that means for the local copy.

Differences between successive polls of a repository's identity, between
successive versions of a record, and between the headers last seen at the
source and the records held locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaharvest import session, tables
from metaharvest.functions import payload
from metaharvest.functions.datestamps import parse_datestamp
from metaharvest.operators.latest import latest_by
from metaharvest.sources import feed
from metaharvest.sources import pages as P

HEADER_VERBS = ("ListRecords", "ListIdentifiers", "GetRecord")


def _one_line(text: Column) -> Column:
    """Runs of XML white space as one blank, none at the ends."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\r\n]+", " "))


def repository_identity_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Identify facts that differ from the repository's previous usable poll.

    The values of a fact are compared as a multiset, so the order of elements
    does not matter; a fact that a poll lacks is null on that side.
    """
    polls = P.parse_pages(tables.read(spark, folder, "identify_polls"), "identify").where(P.is_usable(("Identify",)))
    facts = F.transform(
        F.array_distinct("items.name"),
        lambda name: F.struct(
            name.alias("name"),
            F.array_sort(
                F.transform(F.filter("items", lambda i: i["name"] == name), lambda i: _one_line(i["description"]))
            ).alias("values"),
        ),
    )
    in_order = Window.partitionBy("repo_id").orderBy("fetched_at", "poll_id")
    pairs = polls.select("repo_id", "poll_id", "fetched_at", facts.alias("new")).withColumn("old", F.lag("new").over(in_order))
    names = F.explode(F.array_union("old.name", "new.name"))
    changed = pairs.where("old is not null").select("*", names.alias("name"))

    def values(side: str) -> Column:
        return F.try_element_at(F.filter(side, lambda f: f["name"] == F.col("name")), F.lit(1))["values"]

    changed = changed.withColumns({"old_values": values("old"), "new_values": values("new")})
    changed = changed.where(~F.col("old_values").eqNullSafe(F.col("new_values")))
    return changed.select("repo_id", "poll_id", F.col("fetched_at").alias("changed_at"), "name", "old_values", "new_values")


def plan_record_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Records to ``fetch``, ``refresh`` or ``delete`` so that the local
    ``oai_dc`` copy agrees with the latest headers landed from the source."""
    reqs = tables.read(spark, folder, "harvest_requests").where(F.col("metadata_prefix") == feed.DUBLIN_CORE)
    reqs = reqs.select("request_id", "repo_id")
    headers = P.usable_items(spark, folder, "headers", HEADER_VERBS, reqs).join(reqs, "request_id")
    headers = headers.withColumn("source_datestamp", parse_datestamp("datestamp_raw"))
    headers = headers.where("identifier is not null and source_datestamp is not null").select(
        "identifier", "repo_id", "deleted", "source_datestamp", "fetched_at", "response_id", "position"
    )
    seen = latest_by(headers, ["identifier"], ["source_datestamp", "fetched_at", "response_id", "position"])
    stored = tables.read(spark, folder, "harvested_records").select(
        "identifier", F.col("datestamp").alias("local_datestamp"), F.col("deleted").alias("local_deleted"), F.lit(True).alias("stored")
    )
    gone, source, local = F.col("deleted"), F.col("source_datestamp"), F.col("local_datestamp")
    action = (
        F.when(F.col("stored").isNull() & ~gone, "fetch")
        .when(~gone & (source > local), "refresh")
        .when(gone & ~F.col("local_deleted") & (source >= local), "delete")
    )
    planned = seen.join(stored, "identifier", "left").withColumn("action", action).where("action is not null")
    return planned.select("identifier", "repo_id", "action", "source_datestamp", "local_datestamp")


def diff_record_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Dublin Core texts that each version of a record removed and added.

    A version that changed no text (the record was only re-stamped) gives one
    row without an element.  Versions are paired within a day, and the first
    of a day with the last of the record's day before, so a record that
    changes all the time is not sorted in one task.
    """
    session.shared_dir(spark)
    rows = feed.keyed(spark, folder).where((F.col("metadata_prefix") == feed.DUBLIN_CORE) & ~F.col("deleted"))
    rows = rows.where("content is not null").select("identifier", "ts", "change_id", payload.dublin_core_texts("content").alias("texts"))
    versions = rows.where("texts is not null").groupBy("identifier", "ts").agg(F.max_by("texts", "change_id").alias("texts"))
    versions = versions.select("identifier", F.to_date("ts").alias("day"), F.struct("ts", "texts").alias("version")).checkpoint()

    last = versions.groupBy("identifier", "day").agg(F.max_by("version", "version.ts").alias("last"))
    by_day = Window.partitionBy("identifier").orderBy("day")
    day_before = last.select("identifier", "day", F.lag("last").over(by_day).alias("day_before"))
    in_day = Window.partitionBy("identifier", "day").orderBy("version.ts")
    pairs = versions.withColumn("earlier", F.lag("version").over(in_day)).join(day_before, ["identifier", "day"])
    pairs = pairs.withColumn("earlier", F.coalesce("earlier", "day_before")).where("earlier is not null")

    # Each text carries its number among equal ones, so a set difference
    # respects repeats.
    changed = pairs.select(
        "identifier",
        F.col("version.ts").alias("datestamp"),
        F.col("earlier.ts").alias("previous_datestamp"),
        F.array_except("earlier.texts", "version.texts").alias("gone"),
        F.array_except("version.texts", "earlier.texts").alias("new"),
    )
    changed = changed.select("*", F.explode_outer(F.array_union("gone.element", "new.element")).alias("element"))

    def texts(side: str) -> Column:
        own = F.transform(F.filter(side, lambda t: t["element"] == F.col("element")), lambda t: t["text"])
        return F.when(F.size(own) > 0, F.array_sort(own))

    return changed.select(
        "identifier", "datestamp", "previous_datestamp", "element", texts("gone").alias("removed"), texts("new").alias("added")
    )


VERSION = ("repo_id", "identifier", "metadata_prefix", "ts")


def _same_version(a: str, b: str) -> Column:
    same = [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in VERSION]
    return same[0] & same[1] & same[2] & same[3]


def find_silent_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of records that were delivered in different states under one
    datestamp.  A harvest by date range does not ask for such a record again,
    so its copy may stay out of date.

    Payloads are parsed only for versions whose deliveries differ in writing.
    Many deliveries of one version are reduced to its states before they meet.
    """
    rows = feed.keyed(spark, folder).where("deleted or content is not null").select(
        *VERSION, "change_id", "received_at", F.coalesce("deleted", F.lit(False)).alias("deleted"),
        F.array_sort(F.array_distinct(F.coalesce("sets", F.array().cast("array<string>")))).alias("sets"),
        F.when(F.col("deleted"), None).otherwise(F.col("content")).alias("content"),
    )
    written = F.xxhash64("deleted", "sets", "content")
    several = rows.groupBy(*VERSION).agg(F.min(written).alias("least"), F.max(written).alias("most")).where("least <> most")
    differing = rows.alias("r").join(several.alias("s"), _same_version("r", "s"), "left_semi")

    read = differing.withColumn("digest", payload.content_digest("content")).where("deleted or digest is not null")
    states = read.groupBy(*VERSION, F.struct("deleted", "sets", "digest").alias("state")).agg(
        F.min("change_id").alias("change_id"), F.min_by("received_at", "change_id").alias("received_at")
    )

    def differs(part: str) -> Column:
        return F.coalesce(F.min(f"state.{part}") != F.max(f"state.{part}"), F.lit(False)).alias(f"{part}_changed")

    versions = states.groupBy(*VERSION).agg(
        F.min_by("state", F.struct("change_id", "state")).alias("first"), differs("deleted"), differs("sets"), differs("digest")
    )
    later = states.alias("r").join(versions.alias("s"), _same_version("r", "s") & (F.col("r.state") != F.col("s.first")))
    kinds = ("deleted_changed", "sets_changed", "digest_changed")
    found = later.select("s.*", "r.change_id", "r.received_at").groupBy(*VERSION, *kinds)
    return found.agg(F.min_by("received_at", "change_id").cast("timestamp_ntz").alias("changed_at")).select(
        "repo_id", "identifier", "metadata_prefix", F.col("ts").alias("datestamp"),
        "deleted_changed", "sets_changed", F.col("digest_changed").alias("content_changed"), "changed_at",
    )
