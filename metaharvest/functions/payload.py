"""Arrow-batched column functions over XML payloads.

Each function parses a payload once per row inside a Python worker and
hands typed columns back to the JVM; filtering, grouping and joining on the
results stay in Spark.  The parsing itself is in ``xmldoc``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaharvest.functions import xmldoc

_STRINGS = T.ArrayType(T.StringType())

DC_TYPE = T.StructType(
    [
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("titles", _STRINGS),
        T.StructField("creators", _STRINGS),
        T.StructField("subjects", _STRINGS),
        T.StructField("descriptions", _STRINGS),
        T.StructField("dates", _STRINGS),
        T.StructField("languages", _STRINGS),
        T.StructField("identifiers", _STRINGS),
        T.StructField("isbn_candidates", _STRINGS),
        T.StructField("elements", _STRINGS),
    ]
)

MARC_FIELD_TYPE = T.StructType(
    [
        T.StructField("field_no", T.IntegerType()),
        T.StructField("subfield_no", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("ind1", T.StringType()),
        T.StructField("ind2", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

MARC_TYPE = T.StructType(
    [
        T.StructField("is_marc", T.BooleanType()),
        T.StructField("leader", T.StringType()),
        T.StructField("fields", T.ArrayType(MARC_FIELD_TYPE)),
        T.StructField("control_001", T.StringType()),
        T.StructField("control_003", T.StringType()),
        T.StructField("host_links", _STRINGS),
        T.StructField("isbn_candidates", _STRINGS),
    ]
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(T.BooleanType())
def _well_formed(texts: pd.Series) -> pd.Series:
    return pd.Series([xmldoc.well_formed(t) if t is not None else None for t in texts], dtype=object)


@F.pandas_udf(T.BooleanType())
def _strict_document(texts: pd.Series) -> pd.Series:
    return pd.Series(
        [xmldoc.well_formed(t, allow_doctype=False, namespaces=True) if t is not None else None for t in texts],
        dtype=object,
    )


@F.pandas_udf(T.StringType())
def _digest(texts: pd.Series) -> pd.Series:
    return pd.Series([xmldoc.digest(t) for t in texts], dtype=object)


# Parsing is deterministic, but marking the functions otherwise keeps
# Catalyst from copying them into pushed-down filters, which would parse
# every payload twice.
_well_formed = _well_formed.asNondeterministic()
_strict_document = _strict_document.asNondeterministic()
_digest = _digest.asNondeterministic()


def well_formed(c) -> Column:
    """Whether a payload is a well-formed XML document (a document type
    declaration with an internal subset is allowed); null for null."""
    return _well_formed(_col(c))


def strict_document(c) -> Column:
    """Whether a payload is well-formed XML with one root and no document
    type declaration; null for null."""
    return _strict_document(_col(c))


def content_digest(c) -> Column:
    """Equal for payloads that say the same as XML, however they are written;
    null for missing or malformed ones."""
    return _digest(_col(c))


_DC_KEYS = ("title", "creator", "subject", "description", "date", "language", "identifier")


@F.pandas_udf(DC_TYPE)
def _dublin_core(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        parsed = xmldoc.dublin_core(text) if text is not None else None
        if parsed is None:
            rows.append((False if text is not None else None,) + (None,) * 9)
            continue
        values = [parsed[k] or None for k in _DC_KEYS]
        rows.append(
            (True, *values, parsed["isbn_candidates"] or None, parsed["present"] or None)
        )
    return pd.DataFrame(rows, columns=[f.name for f in DC_TYPE.fields])


_dublin_core = _dublin_core.asNondeterministic()


def dublin_core(c) -> Column:
    """Dublin Core elements of a payload as a struct.

    ``well_formed`` is false for malformed payloads (all lists null then)
    and null for a null payload.  Lists are in document order with repeats
    kept and are null when the element is absent.
    """
    return _dublin_core(_col(c))


DC_TEXTS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("element", T.StringType()),
            T.StructField("text", T.StringType()),
            T.StructField("nth", T.IntegerType()),
        ]
    )
)


@F.pandas_udf(DC_TEXTS_TYPE)
def _dublin_core_texts(texts: pd.Series) -> pd.Series:
    names = ("element", "text", "nth")
    found = (xmldoc.dublin_core_texts(t) for t in texts)
    return pd.Series([None if x is None else [dict(zip(names, e)) for e in x] for x in found], dtype=object)


_dublin_core_texts = _dublin_core_texts.asNondeterministic()


def dublin_core_texts(c) -> Column:
    """All Dublin Core elements of a payload with their trimmed texts; ``nth``
    numbers equal ones.  Null for missing or malformed payloads."""
    return _dublin_core_texts(_col(c))


@F.pandas_udf(MARC_TYPE)
def _marc(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        parsed = xmldoc.marc_record(text) if text is not None else None
        if parsed is None:
            rows.append((False if text is not None else None, None, None, None, None, None, None))
            continue
        fields = [dict(zip(MARC_FIELD_TYPE.fieldNames(), f)) for f in parsed["fields"]]
        control = parsed["control"]
        links = parsed["host_links"]
        rows.append(
            (
                True,
                parsed["leader"],
                fields,
                control.get("001"),
                control.get("003"),
                links or None,
                parsed["isbn_candidates"] or None,
            )
        )
    return pd.DataFrame(rows, columns=MARC_TYPE.fieldNames())


_marc = _marc.asNondeterministic()


def marc_record(c) -> Column:
    """MARCXML fields of a payload as a struct; ``is_marc`` is false unless
    the payload is a well-formed document with a MARC ``record`` root."""
    return _marc(_col(c))


@F.pandas_udf(_STRINGS)
def _isbn_candidates(texts: pd.Series) -> pd.Series:
    return pd.Series([xmldoc.isbn_candidates(t) if t is not None else None for t in texts], dtype=object)


_isbn_candidates = _isbn_candidates.asNondeterministic()


def isbn_candidates(c) -> Column:
    """ISBN candidate texts of a payload (Dublin Core identifiers typed as
    ISBN, MARC 020 $a); null for missing or malformed payloads."""
    return _isbn_candidates(_col(c))
