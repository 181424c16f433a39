"""Reading corpus tables and drawing bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import session, tables


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder, with the session ready for Python workers."""
    session.prepare(spark)
    return tables.read(spark, folder, name)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so the sample is the same on every
    run and spread over the whole table.  Used only to fit models.
    """
    total = rows.count()
    if total <= limit:
        return rows
    scale = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(scale)) < int(scale * limit / total))


def excerpts(text: Column, count: int, length: int) -> Column:
    """``count`` pieces of ``length`` characters spread evenly over a text
    (the whole text as one piece where it is not longer than one)."""
    size = F.length(text)
    return F.when(size <= length, F.array(text)).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.lit(count - 1)),
            lambda i: text.substr((i * (size - length) / max(count - 1, 1)).cast("int") + 1, F.lit(length)),
        )
    )
