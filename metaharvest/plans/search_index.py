"""A full-text index over the current records of all repositories.

The index is a table with one row per term, field and record.  It is written
in folders by a hash of the term and sorted by term within them, so a search
reads the few row groups that hold its terms.
"""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaharvest import session
from metaharvest.functions import payload
from metaharvest.operators.latest import latest_by
from metaharvest.sources import feed

#: Each field with its MARC subfields; in Dublin Core it is the element of that name.
FIELDS = {"title": ("245a",), "creator": ("100a", "700a"), "subject": ("650a",), "description": ("520a",)}
#: Folders that the terms are dealt to.
FOLDERS = 64
#: How soon repeated terms stop adding to a score, and how much long fields lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


@F.pandas_udf(T.StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else unicodedata.normalize("NFC", t.casefold()) for t in texts], dtype=object)


# Keeps Catalyst from folding each text once per use of the result.
_folded = _folded.asNondeterministic()


def terms(text: Column) -> Column:
    """The runs of letters, marks and numbers in a text, without regard to case."""
    return F.regexp_extract_all(_folded(text), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))


def _folder(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(FOLDERS)).cast("int")


def _field_text(element: str, subfields: tuple[str, ...]) -> Column:
    elements = F.transform(F.filter("texts", lambda t: t.element == element), lambda t: t.text)
    marc = F.filter("marc.fields", lambda f: F.concat(f.tag, f.code).isin(*subfields))
    return F.array_join(F.coalesce(elements, F.transform(marc, lambda f: f.value)), "\n")


def field_texts(rows: DataFrame) -> DataFrame:
    """``identifier, field, text`` of readable payloads, all texts of a field as one."""
    is_dc = F.col("metadata_prefix").eqNullSafe(feed.DUBLIN_CORE)
    parsed = rows.select(
        "identifier",
        payload.dublin_core_texts(F.when(is_dc, F.col("content"))).alias("texts"),
        payload.marc_record(F.when(~is_dc, F.col("content"))).alias("marc"),
    )
    fields = [F.struct(F.lit(f).alias("field"), _field_text(f, subfields).alias("text")) for f, subfields in FIELDS.items()]
    return parsed.select("identifier", F.inline(F.array(*fields))).where("text <> ''")


def index_terms(texts: DataFrame) -> DataFrame:
    """The index of ``identifier, field, text`` rows, one row per field of a record.

    Terms are counted where their record is; common terms are counted in
    parts, and no task holds all records of one.
    """
    found = texts.select("identifier", "field", terms(F.col("text")).alias("terms"))
    found = found.select("identifier", "field", F.size("terms").cast("long").alias("field_terms"), F.explode("terms").alias("term"))
    postings = found.groupBy("term", "field", "identifier", "field_terms").agg(F.count("*").alias("occurrences"))
    records = postings.groupBy("term", "field").agg(F.count("*").alias("term_records"))
    return postings.join(records, ["term", "field"]).select("term", "field", "identifier", "occurrences", "field_terms", "term_records")


def write_index(texts: DataFrame, path: str) -> None:
    """Write the index of ``texts`` and the size of each field below ``path``.

    Rows are dealt by ranges, so a term that most records hold is split over
    several tasks and files.
    """
    order = ("folder", "term", "field", "identifier")
    index = index_terms(texts).withColumn("folder", _folder(F.col("term")))
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("folder").parquet(os.path.join(path, "terms"))
    written = texts.sparkSession.read.parquet(os.path.join(path, "terms"))
    sizes = written.groupBy("field", "identifier").agg(F.first("field_terms").alias("field_terms"))
    sizes = sizes.groupBy("field").agg(F.count("*").alias("records"), F.avg("field_terms").alias("mean_terms"))
    sizes.write.parquet(os.path.join(path, "fields"))


def search(spark: SparkSession, path: str, query: str, fields: tuple[str, ...] = tuple(FIELDS)) -> DataFrame:
    """``identifier, score`` of the records that hold a term of ``query`` in one
    of ``fields``, by BM25; order by score to rank them."""
    session.prepare(spark)
    asked = spark.createDataFrame([(query,)], "query string").select(F.explode(F.array_distinct(terms(F.col("query")))).alias("term"))
    # As literals, so that only the folders and row groups of these terms are read.
    wanted = asked.select("term", _folder(F.col("term")).alias("folder")).collect()
    rows = spark.read.parquet(os.path.join(path, "terms"))
    rows = rows.where(F.col("folder").isin([w.folder for w in wanted]) & F.col("term").isin([w.term for w in wanted]))
    rows = rows.where(F.col("field").isin(*fields)).join(spark.read.parquet(os.path.join(path, "fields")), "field")
    rarity = F.log1p((F.col("records") - F.col("term_records") + 0.5) / (F.col("term_records") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("field_terms") / F.col("mean_terms")
    weight = rarity * F.col("occurrences") * (SATURATION + 1) / (F.col("occurrences") + SATURATION * length)
    return rows.groupBy("identifier").agg(F.sum(weight).alias("score"))


def build_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """The written index over the latest version of every record, Dublin Core
    and MARC alike; deleted and unreadable records are not in it."""
    rows = feed.keyed(spark, folder).select("identifier", "metadata_prefix", "content", "ts", "deleted", "change_id")
    live = latest_by(rows, ["identifier"], ["ts", "change_id"]).where(~F.col("deleted") & F.col("content").isNotNull())
    path = session.new_location(spark, "search-index")
    write_index(field_texts(live), path)
    return spark.read.parquet(os.path.join(path, "terms")).drop("folder")
