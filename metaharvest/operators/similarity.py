"""Approximate set-similarity join with MinHash and banding (LSH).

Every different token set gets ``bands * rows`` MinHash values.  Sets that
agree on all ``rows`` values of at least one band become candidate pairs
through an equi-join on the band's hash; candidates are then verified with
the exact Jaccard similarity.  A pair with similarity ``s`` is a candidate with
probability ``1 - (1 - s**rows)**bands``: with 20 bands of 4 rows that is
above 0.999999999 for ``s >= 0.9``, while dissimilar pairs rarely meet.

Rows with equal sets share one signature and meet without banding.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaharvest import session


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, each to a value of its own."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def band_hashes(tokens: pd.Series, bands: int, rows: int, seed: int = 7) -> pd.Series:
    """One hash per band of the MinHash values of each array of token hashes."""
    if tokens.empty:
        return tokens
    sizes = tokens.map(len).to_numpy()
    values = np.concatenate(tokens.to_numpy()).astype(np.int64).view(np.uint64)
    starts = np.cumsum(sizes) - sizes
    seeds = _mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) + np.uint64(seed << 32))
    found = np.zeros((len(tokens), bands), np.uint64)
    for i, key in enumerate(seeds):
        band = i // rows
        found[:, band] = _mixed(found[:, band] + np.minimum.reduceat(_mixed(values ^ key), starts) + key)
    return pd.Series(list(found.view(np.int64)))


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_sets(sets: DataFrame, threshold: float, bands: int = 20, rows: int = 4) -> DataFrame:
    """``id_a < id_b`` and ``similarity`` of different token sets (``id``,
    ``tokens``) with Jaccard >= ``threshold``."""

    @F.pandas_udf("array<long>")
    def hashes(tokens: pd.Series) -> pd.Series:
        return band_hashes(tokens, bands, rows)

    # Sets of n and more than n tokens have at most n / (n + 1) in common, so
    # the smallest sets are similar to equal ones only.
    size = F.size("tokens")
    able = sets.where(size / (size + 1) >= threshold)
    banded = able.select("id", size.alias("size"), F.explode(hashes(F.transform("tokens", lambda t: F.xxhash64(t)))).alias("bucket"))
    a = banded.select(F.col("id").alias("id_a"), F.col("size").alias("size_a"), "bucket")
    b = banded.select(F.col("id").alias("id_b"), F.col("size").alias("size_b"), "bucket")
    near = F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
    pairs = a.join(b, "bucket").where((F.col("id_a") < F.col("id_b")) & near).select("id_a", "id_b").distinct()
    pairs = pairs.join(sets.select(F.col("id").alias("id_a"), F.col("tokens").alias("t_a")), "id_a")
    pairs = pairs.join(sets.select(F.col("id").alias("id_b"), F.col("tokens").alias("t_b")), "id_b")
    scored = pairs.select("id_a", "id_b", jaccard(F.col("t_a"), F.col("t_b")).alias("similarity"))
    return scored.where(F.col("similarity") >= threshold)


def similar_pairs(
    sets: DataFrame,
    key: str,
    tokens: str,
    threshold: float,
    bands: int = 20,
    rows: int = 4,
    group: str | None = None,
) -> DataFrame:
    """Pairs ``key_a < key_b`` whose token sets have Jaccard >= ``threshold``.

    ``group`` (optional) restricts pairs to different group values (for
    example different repositories).  Returns ``key_a, key_b, similarity``.
    """
    session.shared_dir(sets.sparkSession)
    extra = [F.col(group).alias("group")] if group else []
    # The checkpoints keep the sets from being made again for each side of a join.
    filled = sets.where(F.size(tokens) > 0)
    members = filled.select(F.col(key).alias("key"), *extra, F.array_sort(F.array_distinct(tokens)).alias("tokens")).checkpoint()
    unique = members.groupBy("tokens").agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    members = members.join(unique.select("tokens", "id"), "tokens").drop("tokens")

    equal = unique.where(F.col("n") > 1).select(F.col("id").alias("id_a"), F.col("id").alias("id_b"), F.lit(1.0).alias("similarity"))
    links = similar_sets(unique.select("id", "tokens"), threshold, bands, rows).unionByName(equal)
    a = members.select(*[F.col(c).alias(c + "_a") for c in members.columns])
    b = members.select(*[F.col(c).alias(c + "_b") for c in members.columns])
    pairs = links.join(a, "id_a").join(b, "id_b")
    # Equal sets meet in both orders, others in one.
    pairs = pairs.where((F.col("key_a") < F.col("key_b")) | ((F.col("id_a") != F.col("id_b")) & (F.col("key_a") > F.col("key_b"))))
    if group:
        pairs = pairs.where(F.col("group_a") != F.col("group_b"))
    return pairs.select(F.least("key_a", "key_b").alias("key_a"), F.greatest("key_a", "key_b").alias("key_b"), "similarity")
