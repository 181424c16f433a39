"""Landed protocol response pages as DataFrames.

``oai_responses`` holds one row per fetched page (the same page may have
landed twice, as identical rows with the same ``response_id``).  The jobs
here parse each page once inside an Arrow-batched Python task
(``mapInArrow``, narrow: no shuffle of page bodies), classify it the way a
harvester decides what is fatal, and explode the list items into rows.
Repeated landings are removed after parsing, on the small parsed rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaharvest import session, tables
from metaharvest.functions import xmldoc
from metaharvest.functions.datestamps import parse_datestamp

_STRINGS = T.ArrayType(T.StringType())

ITEM_TYPES = {
    "records": T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("identifier", T.StringType()),
            T.StructField("datestamp_raw", T.StringType()),
            T.StructField("sets", _STRINGS),
            T.StructField("deleted", T.BooleanType()),
            T.StructField("content", T.StringType()),
        ]
    ),
    "headers": T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("identifier", T.StringType()),
            T.StructField("datestamp_raw", T.StringType()),
            T.StructField("sets", _STRINGS),
            T.StructField("deleted", T.BooleanType()),
        ]
    ),
    "sets": T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("setspec", T.StringType()),
            T.StructField("setname", T.StringType()),
        ]
    ),
    "formats": T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("metadata_prefix", T.StringType()),
            T.StructField("schema", T.StringType()),
            T.StructField("metadata_namespace", T.StringType()),
        ]
    ),
    "identify": T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("description", T.StringType()),
        ]
    ),
}

# Pages whose items a task holds as Python objects at a time, which take many
# times the space of the pages.
PARSED_AT_ONCE = 20

# Item dict keys produced by the page parser, per item kind, in schema order.
_ITEM_KEYS = {
    "records": ("position", "identifier", "datestamp", "sets", "deleted", "content"),
    "headers": ("position", "identifier", "datestamp", "sets", "deleted"),
    "sets": ("position", "setspec", "setname"),
    "formats": ("position", "metadataPrefix", "schema", "metadataNamespace"),
    "identify": ("position", "name", "description"),
}

ENVELOPE_FIELDS = [
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("verb", T.StringType()),
    T.StructField("has_error", T.BooleanType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("complete_list_size", T.LongType()),
    T.StructField("item_count", T.IntegerType()),
]

# Which verbs answer with which kind of item.
VERBS_OF = {
    "records": ("ListRecords", "GetRecord"),
    "headers": ("ListIdentifiers",),
    "sets": ("ListSets",),
    "formats": ("ListMetadataFormats",),
    "identify": ("Identify",),
}


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """The landed response table."""
    return tables.read(spark, folder, "oai_responses")


def parse_pages(pages: DataFrame, want: str = "none") -> DataFrame:
    """Parse the ``body`` of every page answered with HTTP 200 (other pages
    are errors whatever they say); keeps all other columns.

    Adds the envelope columns (``well_formed``, ``verb``, ``has_error``,
    ``error_code``, ``token``, ``complete_list_size``, ``item_count``) and,
    unless ``want`` is ``"none"``, an ``items`` array of the page's list
    items of that kind.  The body itself is dropped, so nothing large
    travels further than the parsing task.
    """
    session.prepare(pages.sparkSession)
    keep = [f for f in pages.schema.fields if f.name != "body"]
    fields = list(keep) + list(ENVELOPE_FIELDS)
    item_type = ITEM_TYPES.get(want)
    if item_type is not None:
        fields.append(T.StructField("items", T.ArrayType(item_type)))
    out_schema = T.StructType(fields)
    keep_names = [f.name for f in keep]
    item_keys = _ITEM_KEYS.get(want)
    item_names = item_type.fieldNames() if item_type is not None else None

    def run(batches):
        from metaharvest.functions import xmldoc as _x

        parts = (batch.slice(at, PARSED_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, PARSED_AT_ONCE))
        for batch in parts:
            bodies = batch.column(batch.schema.get_field_index("body")).to_pylist()
            # A page answered with another HTTP status is an error whatever
            # its body says, so its body is not parsed.
            status_at = batch.schema.get_field_index("http_status")
            statuses = batch.column(status_at).to_pylist() if status_at >= 0 else [200] * len(bodies)
            cols = {n: [] for n in ("well_formed", "verb", "has_error", "error_code", "token", "complete_list_size", "item_count")}
            items_col = []
            for body, http in zip(bodies, statuses):
                parsed = _x.parse_page(body if http == 200 else None, want if item_keys is not None else "none")
                for n in cols:
                    cols[n].append(parsed[n])
                if item_keys is not None:
                    items = [dict(zip(item_names, (it.get(k) for k in item_keys))) for it in parsed["items"]]
                    items_col.append(items if parsed["well_formed"] else None)
            arrays = [batch.column(batch.schema.get_field_index(n)) for n in keep_names]
            arrays += [
                pa.array(cols["well_formed"], pa.bool_()),
                pa.array(cols["verb"], pa.string()),
                pa.array(cols["has_error"], pa.bool_()),
                pa.array(cols["error_code"], pa.string()),
                pa.array(cols["token"], pa.string()),
                pa.array(cols["complete_list_size"], pa.int64()),
                pa.array(cols["item_count"], pa.int32()),
            ]
            names = keep_names + [f.name for f in ENVELOPE_FIELDS]
            if item_keys is not None:
                arrays.append(pa.array(items_col, type=_arrow_items(want)))
                names.append("items")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return pages.mapInArrow(run, out_schema)


def _arrow_items(want: str) -> pa.DataType:
    kinds = {
        T.IntegerType: pa.int32(),
        T.StringType: pa.string(),
        T.BooleanType: pa.bool_(),
    }
    fields = []
    for f in ITEM_TYPES[want].fields:
        if isinstance(f.dataType, T.ArrayType):
            fields.append(pa.field(f.name, pa.list_(pa.string())))
        else:
            fields.append(pa.field(f.name, kinds[type(f.dataType)]))
    return pa.list_(pa.struct(fields))


def status_columns(http_status: Column | None = None) -> tuple[Column, Column]:
    """``(status, error_code)`` of parsed pages: ``ok``, ``empty`` or ``error``.

    An HTTP status other than 200 or a body that is not one well-formed
    document (no document type declaration) is an error without a code.  An
    error element with ``noRecordsMatch`` or ``idDoesNotExist`` means empty;
    any other code, or none, is an error.
    """
    http = F.col("http_status") if http_status is None else http_status
    broken = (http != 200) | ~F.coalesce(F.col("well_formed"), F.lit(False))
    code = F.when(~broken & F.col("has_error"), F.col("error_code"))
    status = (
        F.when(broken, F.lit("error"))
        .when(F.col("has_error") & F.col("error_code").isin(*xmldoc.EMPTY_ERROR_CODES), F.lit("empty"))
        .when(F.col("has_error"), F.lit("error"))
        .otherwise(F.lit("ok"))
    )
    return status, code


def is_usable(verbs=None) -> Column:
    """Page answered with HTTP 200, is well-formed, carries no error element
    and (when ``verbs`` is given) answers one of those verbs."""
    cond = (F.col("http_status") == 200) & F.col("well_formed") & ~F.col("has_error")
    if verbs is not None:
        cond = cond & F.col("verb").isin(*verbs)
    return cond


def triaged(spark: SparkSession, folder: str, want: str = "none") -> DataFrame:
    """Every distinct landed page, parsed and classified.

    Columns: the page columns without the body, the envelope columns,
    ``status`` and ``status_code`` and, for ``want`` other than ``"none"``,
    ``items``.
    """
    parsed = parse_pages(responses(spark, folder), want).dropDuplicates(["response_id"])
    status, code = status_columns()
    return parsed.withColumn("status", status).withColumn("status_code", code)


def usable_items(
    spark: SparkSession, folder: str, want: str, verbs=None, requests: DataFrame | None = None
) -> DataFrame:
    """One row per list item of every usable page answering ``verbs``.

    Keeps the page columns (``response_id``, ``request_id``,
    ``request_token``, ``fetched_at``) next to the item fields.  With
    ``requests``, only pages of those requests are parsed: the semi join
    runs before parsing (a broadcast when the requests are few), so page
    bodies of other requests are never parsed.
    """
    verbs = verbs or VERBS_OF[want]
    landed = responses(spark, folder).drop("content_type")
    if requests is not None:
        landed = landed.join(requests.select("request_id").distinct(), "request_id", "left_semi")
    pages = parse_pages(landed, want)
    pages = pages.where(is_usable(verbs)).dropDuplicates(["response_id"])
    items = pages.select(
        "response_id", "request_id", "request_token", "fetched_at", "verb", F.explode("items").alias("item")
    )
    return items.select("response_id", "request_id", "request_token", "fetched_at", "verb", "item.*")


def record_rows(items: DataFrame) -> DataFrame:
    """Header columns of record or header items, with the datestamp parsed."""
    return items.withColumn("datestamp", parse_datestamp("datestamp_raw"))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "harvest_requests")
