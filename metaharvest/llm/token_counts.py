"""Token counts of texts under a byte-level BPE tokenizer.

Texts are cut before the gap of each word, where the tokenizer never
merges.  The number of tokens of each piece comes from two tables in the
worker: a fixed one with the lengths of frequent words, sent with the job,
and a cache that encodes each other word once.  No word is shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.llm import chunks, corpus

_GAP_AFTER_SPACE = re.compile(r"\s ")
#: A piece ends before a blank unless white space comes before that blank.
_PIECE = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]+)*(?: +\Z)?| +")
#: Words remembered by a worker besides the frequent ones.
REMEMBERED = 500_000


def cut(text: str) -> list[str]:
    """Pieces of a text that the tokenizer encodes independently.

    Runs of white space stay in one piece with what follows, because the
    tokenizer splits them by what comes after them.
    """
    if "\0" in text or _GAP_AFTER_SPACE.search(text):
        return _PIECE.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def _tokenizer(content: bytes):
    import tokenizers

    return tokenizers.Tokenizer.from_buffer(content)


def _lengths(tokenizer, pieces: list[str]) -> list[int]:
    return [len(x) for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


def frequent_lengths(content: bytes) -> dict[str, int]:
    """Token counts of the words in the tokenizer's own vocabulary.

    A BPE vocabulary lists the most frequent words of the language it was
    built for; the table is bounded by its size.
    """
    tokenizer = _tokenizer(content)
    words = [tokenizer.decode([i], skip_special_tokens=False) for i in json.loads(content)["model"]["vocab"].values()]
    words = sorted({w for w in words if w.strip().isalpha()})
    return dict(zip(words, _lengths(tokenizer, words), strict=True))


def count(text: Column, content: bytes) -> Column:
    """Number of tokens of a text, without added special tokens; 0 for a
    missing or empty text."""
    frequent = frequent_lengths(content)

    @F.arrow_udf("long")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(content)
        table = chunks.ChunkTable(lambda pieces: _lengths(tokenizer, pieces), frequent, REMEMBERED)
        for batch in batches:
            yield pa.array(map(sum, chunks.encode_texts((x.as_py() for x in batch), cut, table)), pa.int64())

    return measure(text)


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json", tokenizer_folder: str | None = None, limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = corpus.read(spark, folder, "documents")
    content = chunks.tokenizer_file(tokenizer, tokenizer_folder)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), count(F.col("text"), content).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
