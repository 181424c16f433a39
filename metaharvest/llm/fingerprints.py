"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the ``SKETCH`` smallest hashes of a document's distinct
five-word shingles, in order.  Sketches of parts merge into the sketch of
the whole, and two of them estimate how much the documents resemble each
other, how much of one is contained in the other and how many distinct
shingles there are.  Everything here is built from Spark column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaharvest.llm import corpus

WORDS = 5
SKETCH = 256
#: Bits kept of each shingle hash, a multiple of eight.
HASH_BITS = 40
#: Documents that one range of ids should hold, and the most ranges there may be per level.
RANGE_ROWS = 2000
LEVEL_RANGES = 100


def sketch(text: Column) -> Column:
    """The sketch of a text as an ascending ``array<bigint>``.

    A text of fewer than five words counts as one shingle; a missing text or
    one without words has an empty sketch.
    """
    words = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        count = F.greatest(F.size(h) - (WORDS - 1), F.least(F.size(h), F.lit(1)))
        near = F.slice(h, F.lit(1), count)
        following = [lambda i, k=k: F.get(h, i + k) for k in range(1, WORDS)]
        mixed = F.transform(near, lambda x, i: F.shiftrightunsigned(F.xxhash64(x, *(f(i) for f in following)), 64 - HASH_BITS))
        return F.slice(F.sort_array(F.array_distinct(mixed)), 1, SKETCH)

    # The outer transform binds the word hashes to a variable, so they are computed once.
    return F.coalesce(F.get(F.transform(F.array(hashes), shingles), F.lit(0)), F.array().cast("array<bigint>"))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)


def _is_whole(a: Column) -> Column:
    return F.size(a) < SKETCH


def resemblance(a: Column, b: Column) -> Column:
    """Shared part of all distinct shingles of two documents, 0 to 1; exact
    where both sketches hold all shingles.  Two empty sketches give 1."""
    together = F.when(_is_whole(a) & _is_whole(b), F.array_union(a, b)).otherwise(merge(a, b))
    shared = F.size(F.array_intersect(F.array_intersect(a, b), together))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(shared / F.greatest(F.size(together), F.lit(1)))


def distinct_shingles(a: Column) -> Column:
    """Number of distinct shingles behind a sketch; exact below ``SKETCH``."""
    largest = F.get(a, F.lit(SKETCH - 1))
    return F.when(_is_whole(a), F.size(a).cast("double")).otherwise((SKETCH - 1) * float(1 << HASH_BITS) / largest)


def containment(a: Column, b: Column) -> Column:
    """Part of the shingles of ``a`` that ``b`` has too, 0 to 1; 0 for an empty ``a``."""
    common = resemblance(a, b) * distinct_shingles(merge(a, b))
    share = F.when(_is_whole(a) & _is_whole(b), F.size(F.array_intersect(a, b)) / F.size(a)).otherwise(common / distinct_shingles(a))
    return F.when(F.size(a) == 0, F.lit(0.0)).otherwise(F.least(share, F.lit(1.0)))


def to_text(a: Column) -> Column:
    """A sketch as text: its hashes as big-endian numbers in base 64."""
    digits = F.transform(a, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def _id_ranges(docs: DataFrame, key: str) -> Column:
    """Number of the range of ids that a row falls into, ascending.

    The ranges hold about equally many rows.  Their bounds are quantiles of
    the ids, kept on two levels so that few comparisons find a range.
    """
    rows = docs.count()
    levels = min(LEVEL_RANGES, max(1, int((rows / RANGE_ROWS) ** 0.5)))
    if levels == 1:
        return F.lit(0)
    steps = [i / levels**2 for i in range(1, levels**2)]
    bounds = docs.select(F.percentile_approx(key, steps, 4 * levels**2)).first()[0]
    coarse = F.array(*map(F.lit, bounds[levels - 1 :: levels]))
    fine = F.array(*(F.array(*map(F.lit, bounds[i * levels : (i + 1) * levels - 1])) for i in range(levels)))

    def passed(values: Column) -> Column:
        return F.size(F.filter(values, lambda bound: bound < F.col(key)))

    return passed(coarse) * levels + passed(F.get(fine, passed(coarse)))


def with_next_document(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Give each document the ``text`` and ``sketch`` of the next one in
    descending id order as ``next_text`` and ``next_sketch``.

    The document after the last is the first.  Ids are dealt into ranges;
    the first document of each range is also sent to the end of the range
    before it, so no task needs more than its own range.  Rows that share an
    id are ordered by text.
    """
    dealt = docs.withColumn("range", _id_ranges(docs, key))
    heads = dealt.groupBy("range").agg(F.max(key).alias(key))
    # At most LEVEL_RANGES squared rows: the ranges themselves.
    order = Window.orderBy(F.desc("range"))
    above = F.coalesce(F.lag("range").over(order), F.min("range").over(Window.partitionBy()))
    heads = heads.select(key, above.alias("sent_to"))
    copies = dealt.join(F.broadcast(heads), key).select(key, "text", F.col("sent_to").alias("range"), F.lit(1).alias("copy"))
    rows = dealt.select(key, "text", "range", F.lit(0).alias("copy")).unionByName(copies).repartition("range")
    rows = rows.withColumn("sketch", sketch(F.col("text")))
    following = Window.partitionBy("range").orderBy("copy", F.desc_nulls_last(key), "text")
    found = rows.select("*", F.lead("text").over(following).alias("next_text"), F.lead("sketch").over(following).alias("next_sketch"))
    return found.where("copy = 0").drop("copy", "range")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edit replaces the second half of the text with the beginning of the
    next document.  ``near_edited`` and ``near_next`` tell how much the
    document resembles its edited version and the next document.
    """
    docs = corpus.read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next_document(docs)
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), size - half), F.col("next_text").substr(F.lit(1), half))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    rows = rows.withColumn("edited_sketch", sketch(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        to_text(F.col("sketch")).alias("fingerprint"),
        to_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
