"""Latest row per key.

``groupBy(key).agg(max_by(struct(row), struct(order)))`` instead of a
``row_number`` window: the aggregate combines map-side, so a key that
changes millions of times (one record re-stamped over and over) is reduced
in every map task before the shuffle, and no task ever holds a whole key
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` columns compare left to right; nulls sort first, so a row with
    a null ordering column loses to any row with a value.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    if not values:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias("_latest")
    )
    return picked.select(*keys, *[F.col("_latest." + c).alias(c) for c in values])


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias("_first")
    )
    return picked.select(*keys, *[F.col("_first." + c).alias(c) for c in values])
