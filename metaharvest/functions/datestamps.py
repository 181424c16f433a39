"""Protocol datestamps as Spark column expressions (all JVM-side).

A datestamp is either a day (``YYYY-MM-DD``, meaning midnight) or a second
(``YYYY-MM-DD``, then ``T`` or one blank, ``hh:mm:ss``, an optional
fraction kept to microseconds and an optional ``Z``).  Dates and times must
exist; any other text gives null.  Values are UTC wall time, so the parsed
type is ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted datestamp forms: day, or day + time with optional fraction and Z.
DATESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?Z?)?\z"
# Canonical second-granularity output form.
CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datestamp(c) -> Column:
    """Parse a raw datestamp string to ``timestamp_ntz``; null if invalid."""
    c = _col(c)
    day = F.regexp_extract(c, DATESTAMP_PATTERN, 1)
    time = F.regexp_extract(c, DATESTAMP_PATTERN, 2)
    frac = F.regexp_extract(c, DATESTAMP_PATTERN, 3)
    text = F.concat(
        day,
        F.lit(" "),
        F.when(time == "", F.lit("00:00:00")).otherwise(time),
        F.when(frac != "", F.concat(F.lit("."), F.substring(frac, 1, 6))).otherwise(F.lit("")),
    )
    return F.when(c.rlike(DATESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def datestamp_granularity(c) -> Column:
    """``day`` for the date-only form, ``second`` otherwise, null if invalid."""
    c = _col(c)
    return F.when(parse_datestamp(c).isNull(), F.lit(None).cast("string")).when(
        F.regexp_extract(c, DATESTAMP_PATTERN, 2) == "", F.lit("day")
    ).otherwise(F.lit("second"))


def canonical_datestamp(ts) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ssZ`` (fraction dropped)."""
    return F.date_format(_col(ts), CANONICAL_FORMAT)


def parse_until(c) -> Column:
    """Parse an inclusive upper bound: a day-only bound covers its whole day,
    so it means 23:59:59 of that day."""
    c = _col(c)
    ts = parse_datestamp(c)
    is_day = F.regexp_extract(c, DATESTAMP_PATTERN, 2) == ""
    return F.when(is_day, ts + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")).otherwise(ts)


def duckdb_parse_datestamp(column: str) -> str:
    """The same datestamp parsing as a DuckDB SQL expression over ``column``
    (used by the reference SQL of the reports)."""
    pattern = DATESTAMP_PATTERN
    return (
        f"(CASE WHEN regexp_matches({column}, '{pattern}') THEN try_cast("
        f"regexp_extract({column}, '{pattern}', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({column}, '{pattern}', 2), ''), '00:00:00') || "
        f"coalesce('.' || nullif(left(regexp_extract({column}, '{pattern}', 3), 6), ''), '') AS TIMESTAMP) END)"
    )
