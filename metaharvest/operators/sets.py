"""Set-membership predicates on the ``sets`` array of a record.

They follow SQL array semantics: a null ``sets`` gives an unknown result,
which ``where`` drops.  Matching is exact and case-sensitive; order and
repeats inside ``sets`` do not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def contains_all(sets: Column, wanted: Sequence[str]) -> Column:
    """``sets @> wanted``: the record is in every listed set."""
    return F.forall(_array(wanted), lambda s: F.array_contains(sets, s))


def within(sets: Column, allowed: Sequence[str]) -> Column:
    """``sets <@ allowed``: the record is in no set outside the list."""
    allowed_arr = _array(allowed)
    return F.forall(sets, lambda s: F.array_contains(allowed_arr, s))


def overlaps(sets: Column, listed: Sequence[str]) -> Column:
    """``sets && listed``: the record is in at least one listed set."""
    return F.arrays_overlap(sets, _array(listed))


def distinct_members(sets: Column) -> Column:
    """Distinct set names of a record; null or empty ``sets`` give one null
    entry, so the record still counts under a null set when exploded."""
    return F.when(F.coalesce(F.size(sets), F.lit(0)) > 0, F.array_distinct(sets)).otherwise(
        F.array(F.lit(None).cast("string"))
    )
