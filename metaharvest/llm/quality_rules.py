"""Rules that reject junk and boilerplate documents.

Rules on one document look at its length and at passages it repeats.  The
rule across documents looks for boilerplate: lines that many documents of
one host share.  Lines are normalised (ASCII case, digits and spacing do
not count) and hashed, each host's distinct texts that hold a line are
counted, and lines held by more than ``line_limit`` of them are taken out.
A line stays in the first document that has it, so nothing is lost for
good, and copies of a text count once, since copies are no boilerplate.
A document that loses too much of its text this way is rejected.

Missing and empty texts have no words and are rejected.  Documents without
a host form one host.  Other columns may have any names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import session
from metaharvest.llm import corpus

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
#: Bytes that continue a character in UTF-8.
_CONTINUED = bytes(range(0x80, 0xC0))
#: Words in a window looked up for repetition.
WINDOW = 8
#: Keys over which the documents of one frequent line are spread.
SPREAD = 32

_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")
_FACTORS = np.random.default_rng(8).integers(1, 1 << 62, WINDOW, dtype=np.uint64) | np.uint64(1)

_MEASURES = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("lines", pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())])))]
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur twice or more.

    Windows are found by a rolling hash; only those with equal hashes are
    compared word by word.
    """
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - WINDOW + 1
    mixed = np.zeros(count, np.uint64)
    for i, factor in enumerate(_FACTORS):
        mixed += hashes[i : i + count] * factor
    order = np.sort(mixed)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts: dict[tuple[bytes, ...], list[int]] = {}
    for i in np.flatnonzero(np.isin(mixed, twice)).tolist():
        starts.setdefault(tuple(words[i : i + WINDOW]), []).append(i)
    edges = np.zeros(len(words) + 1, np.int64)
    for found in starts.values():
        if len(found) > 1:
            edges[found] += 1
            edges[np.array(found) + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _measure(text: bytes) -> dict:
    words = text.split()
    seen: set[bytes] = set()
    again = 0
    lines: dict[bytes, int] = {}
    for line in text.split(b"\n"):
        parts = line.split()
        if parts:
            again += line in seen
            seen.add(line)
            plain = b" ".join(parts).translate(_PLAIN)
            lines[plain] = lines.get(plain, 0) + len(parts)
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, SPACES + _CONTINUED)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": again,
        "n_repeat_words": repeated_words(words),
        "lines": [
            {"line": int.from_bytes(hashlib.blake2b(line, digest_size=8).digest(), "big", signed=True), "words": n}
            for line, n in lines.items()
        ],
    }


def measures(text: Column) -> Column:
    """Words, characters in words, symbols, lines equal to an earlier one,
    words in repeated passages, and the hashed distinct lines of a text with
    the words in each."""

    @F.arrow_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "lines array<struct<line: long, words: long>>"
    )
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((_measure(x.as_py() or b"") for x in batch), _MEASURES)

    return measure(text.cast("binary"))


def judge(
    documents: DataFrame, key: str, text: str, host: str,
    least_words: int = 20, most_repeated: int = 30, line_limit: int = 20, least_left: int = 30,
) -> DataFrame:
    """The measures and the verdict on every document, by its ``key``.

    A document fails the rules on itself (``base_failed``) with fewer than
    ``least_words`` words or with more than ``most_repeated`` percent of them
    in repeated passages.  Among the others, those with less than
    ``least_left`` percent of their words outside of boilerplate lines are not
    ``kept``.  ``boilerplate_words`` counts the words in such lines.  Rows that
    repeat a key get a row each.
    """
    spark = documents.sparkSession
    path = session.new_location(spark, "document-lines")
    documents.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256).alias("digest"),
        measures(F.col(text)).alias("m"),
    ).select("key", "host", "digest", F.monotonically_increasing_id().alias("row"), "m.*").write.parquet(path)
    rows = spark.read.parquet(path)

    first = rows.groupBy("host", "digest").agg(F.min(F.struct("key", "row")).alias("first"))
    held = rows.join(first.select("first.row"), "row", "left_semi").select("key", "row", "host", F.explode("lines.line").alias("line"))
    frequent = held.groupBy("host", "line").agg(F.count("*").alias("texts"), F.min(F.struct("key", "row"))["row"].alias("row"))
    frequent = frequent.where(F.col("texts") > line_limit).select(
        "host", "line", F.col("row").alias("first_row"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    )
    lines = rows.select("row", "host", F.explode("lines").alias("l"), F.pmod(F.hash("row"), F.lit(SPREAD)).alias("part"))
    lost = (
        lines.select("row", "host", "part", "l.*")
        .join(frequent, ["host", "line", "part"])
        .where(F.col("row") != F.col("first_row"))
        .groupBy("row")
        .agg(F.sum("words").alias("lost"))
    )
    judged = rows.drop("lines", "host", "digest").join(lost, "row", "left").drop("row")
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    depleted = 100 * left < least_left * F.col("n_words")
    return judged.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
        F.coalesce("lost", F.lit(0)).alias("boilerplate_words"),
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document; its source is its host."""
    return judge(corpus.read(spark, folder, "documents"), "doc_id", "text", "source")
