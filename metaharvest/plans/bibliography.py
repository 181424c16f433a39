"""Bibliographic tables over all repositories: one row per record whatever
its format, and one row per work.

Each payload is parsed once, after the feed is reduced to the version of the
record that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import session
from metaharvest.functions import payload
from metaharvest.functions.identifiers import strip_whitespace
from metaharvest.operators.graph import connected_components
from metaharvest.operators.latest import latest_by
from metaharvest.sources import feed

#: Column, its Dublin Core element, its MARC subfields, and whether it is a list.
BIBLIOGRAPHIC = (
    ("title", "title", ("245a",), False),
    ("creators", "creator", ("100a", "700a"), True),
    ("subjects", "subject", ("650a",), True),
    ("publisher", "publisher", ("264b",), False),
    ("date", "date", ("264c",), False),
    ("languages", "language", ("041a",), True),
    ("identifiers", "identifier", ("020a", "024a", "856u"), True),
)


def _element_texts(element: str) -> Column:
    """Non-empty texts of a Dublin Core element, in document order."""
    return F.transform(F.filter("texts", lambda t: (t.element == element) & (t.text != "")), lambda t: t.text)


def _subfield_texts(subfields: tuple[str, ...]) -> Column:
    """Trimmed, non-empty texts of MARC subfields, in document order."""
    found = F.filter("marc.fields", lambda f: F.concat(f.tag, f.code).isin(*subfields))
    return F.filter(F.transform(found, lambda f: strip_whitespace(f.value)), lambda t: t != "")


def unified_bibliography(spark: SparkSession, folder: str) -> DataFrame:
    """The current description of every record, Dublin Core and MARC alike.

    The latest version of a record counts whatever its format; a record
    whose latest version is deleted or unreadable has no row.  Single values
    are the first in the document, and absent ones are null.
    """
    rows = feed.keyed(spark, folder).select("identifier", "repo_id", "metadata_prefix", "content", "ts", "deleted", "change_id")
    live = latest_by(rows, ["identifier"], ["ts", "change_id"]).where(~F.col("deleted") & F.col("content").isNotNull())
    is_dc = F.col("metadata_prefix").eqNullSafe(feed.DUBLIN_CORE)
    parsed = live.select(
        "identifier", "repo_id", "metadata_prefix",
        payload.dublin_core_texts(F.when(is_dc, F.col("content"))).alias("texts"),
        payload.marc_record(F.when(~is_dc, F.col("content"))).alias("marc"),
    )
    readable = parsed.where(F.col("texts").isNotNull() | F.col("marc.is_marc"))
    columns = []
    for name, element, subfields, many in BIBLIOGRAPHIC:
        values = F.coalesce(_element_texts(element), _subfield_texts(subfields))
        columns.append((F.when(F.size(values) > 0, values) if many else F.get(values, F.lit(0))).alias(name))
    return readable.select("identifier", "repo_id", "metadata_prefix", *columns)


def union_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each work once, with its merged description and its holders.

    Live Dublin Core records belong to the same work if they share an
    identifier text, directly or through other records.  The work is named
    and titled after its first record; a record that shares no identifier is
    a work of its own.
    """
    session.shared_dir(spark)
    live = feed.dublin_core_batch(spark, folder).where(~F.col("deleted") & F.col("content").isNotNull())
    parsed = live.select("identifier", "repo_id", payload.dublin_core_texts("content").alias("texts"))
    records = parsed.where(F.col("texts").isNotNull()).checkpoint()
    works = connected_components(records.select("identifier", F.explode(_element_texts("identifier")).alias("value")), node="identifier")
    records = records.join(works, "identifier", "left").withColumn("work_id", F.coalesce("component", "identifier"))
    merged = records.groupBy("work_id").agg(
        F.max(F.when(F.col("identifier") == F.col("work_id"), F.get(_element_texts("title"), F.lit(0)))).alias("title"),
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("repo_id")).alias("repositories"),
    )
    merged_texts = ("creator", "subject", "language")
    texts = records.select("work_id", F.explode("texts").alias("t")).where(F.col("t.element").isin(*merged_texts) & (F.col("t.text") != ""))
    lists = [F.array_sort(F.collect_set(F.when(F.col("t.element") == e, F.col("t.text")))).alias(f"{e}s") for e in merged_texts]
    out = merged.join(texts.groupBy("work_id").agg(*lists), "work_id", "left")
    some = [F.when(F.size(f"{e}s") > 0, F.col(f"{e}s")).alias(f"{e}s") for e in merged_texts]
    return out.select("work_id", "title", *some, "records", "repositories")
