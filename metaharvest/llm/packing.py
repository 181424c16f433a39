"""Packing of tokenised documents into sequences of fixed length.

Hierarchical best fit: each partition packs its own pieces by best fit,
largest first, and passes on the sequences that are nearly full.  The
others travel as items to fewer partitions, where they are packed with
each other, until another round would not reduce them.  A sequence has at
most as many pieces as tokens, so it always fits one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import session
from metaharvest.llm import chunks, corpus

CAPACITY = 2048
#: Pieces packed together in one go; bounds the memory of a task.
ITEMS = 200_000
#: A sequence with fewer free tokens than this is finished.
NEARLY_FULL = 8
#: A round that removes a smaller share of the sequences is the last one.
WORTHWHILE = 0.002

_SIMPLE = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")
#: Byte-level tokenizers spell bytes as letters: printable bytes as
#: themselves, the others by code points from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))
MEMBER = "struct<doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint, offset: bigint>"


def cut(text: str) -> list[str]:
    """Parts of a text that the tokenizer encodes independently.

    A text of common letters and signs is lower-cased and split by pattern,
    as the tokenizer would do.  Any other text is split into its words only.
    """
    if _SIMPLE.fullmatch(text) and "<|" not in text:  # which may start a special token
        return _TOKEN.findall(text.lower())
    return text.replace("\n", " ").split(" ")


@lru_cache(maxsize=1)  # kept by a worker from task to task
def _token_table(content: bytes) -> chunks.ChunkTable:
    """The token ids of parts of texts.  A part that is one token of the split
    pattern goes straight to the tokenizer's model, any other one through
    the whole tokenizer."""
    import tokenizers

    whole = tokenizers.Tokenizer.from_buffer(content)
    model = whole.model

    def encode(parts: list[str]) -> Iterator[bytes]:
        for part in parts:
            if _TOKEN.fullmatch(part):
                letters = part.encode().decode("latin-1").translate(_BYTE_LETTERS)
                yield chunks.id_bytes([token.id for token in model.tokenize(letters)])
            else:
                yield chunks.id_bytes(whole.encode(part, add_special_tokens=False).ids)

    return chunks.ChunkTable(encode)


def token_ids(text: Column, content: bytes, separator: int = 0) -> Column:
    """Token ids of a text followed by ``separator``, as little-endian
    unsigned 32-bit numbers.  The tokenizer must drop white space, so words
    are encoded one by one.  A missing text counts as empty."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, end = _token_table(content), chunks.id_bytes([separator])
        for batch in batches:
            found = chunks.encode_texts((x.as_py() for x in batch), cut, table)
            yield pa.array([b"".join(x) + end for x in found], pa.binary())

    return encode(text)


def pieces(docs: DataFrame, ids: str = "ids", capacity: int = CAPACITY) -> DataFrame:
    """Cut the ids of each document into pieces of at most ``capacity`` tokens."""
    tokens = (F.octet_length(ids) / 4).cast("long")
    last = ((tokens - 1) / capacity).cast("int")
    cut = docs.select("doc_id", ids, tokens.alias("tokens"), F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    start = F.col("piece").cast("long") * capacity
    return cut.select(
        "doc_id",
        "piece",
        start.alias("start"),
        F.least(F.lit(capacity), F.col("tokens") - start).cast("long").alias("length"),
        F.crc32(F.col(ids).substr(F.col("piece") * (4 * capacity) + 1, F.lit(4 * capacity))).alias("ids_crc32"),
    )


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item by best fit, largest items first."""
    bins = np.empty(len(sizes), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_sizes = count = 0  # bit i: some bin has i tokens free
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fitting := open_sizes >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                open_sizes &= ~(1 << room)
        else:
            room, chosen, count = capacity, count, count + 1
        bins[item] = chosen
        if left := room - size:
            free[left].append(chosen)
            open_sizes |= 1 << left
    return bins


def _merge(items: pa.Table, capacity: int) -> pa.RecordBatch:
    """Pack sequences with each other; their pieces get new places."""
    bins = best_fit(items["used"].to_numpy(), capacity)
    order = np.argsort(bins, kind="stable")
    packed = items["members"].combine_chunks().take(pa.array(order))
    counts = np.diff(packed.offsets.to_numpy())
    ends = np.cumsum(np.bincount(bins[order], weights=counts)).astype(np.int64)
    starts = np.concatenate(([0], ends[:-1]))
    members = packed.flatten()
    lengths = members.field("length").to_numpy()
    before = np.cumsum(lengths) - lengths
    offsets = before - np.repeat(before[starts], ends - starts)
    fields = [members.field(i) for i in range(members.type.num_fields - 1)] + [pa.array(offsets)]
    placed = pa.StructArray.from_arrays(fields, names=[members.type.field(i).name for i in range(members.type.num_fields)])
    used = np.add.reduceat(lengths, starts)
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]).astype(np.int32)), placed)
    return pa.RecordBatch.from_arrays([pa.array(used), lists], names=["used", "members"])


def _pack_partitions(items: DataFrame, capacity: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            waiting.append(batch)
            count += batch.num_rows
            if count >= ITEMS:
                yield _merge(pa.Table.from_batches(waiting), capacity)
                waiting, count = [], 0
        if count:
            yield _merge(pa.Table.from_batches(waiting), capacity)

    return items.mapInArrow(run, f"used bigint, members array<{MEMBER}>")


def pack(parts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces (``doc_id, piece, start, length, ids_crc32``) into as few
    sequences of ``capacity`` tokens as best fit finds.

    Returns the pieces with ``sequence_id`` and ``offset``.  An empty table
    gives an empty result.
    """
    session.shared_dir(parts.sparkSession)
    member = F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    bins = _pack_partitions(parts.select(F.col("length").alias("used"), F.array(member).alias("members")), capacity).checkpoint()
    finished = []
    underfull = F.col("used") <= capacity - NEARLY_FULL
    left = bins.where(underfull).count()
    while left:
        finished.append(bins.where(~underfull))
        # Spread by content, so that a repeated task sees the same items.
        groups = -(-left // ITEMS)
        items = bins.where(underfull).repartition(groups, F.xxhash64("members"))
        bins = _pack_partitions(items, capacity).checkpoint()
        before, left = left, bins.where(underfull).count()
        if bins.count() > (1 - WORTHWHILE) * before:
            break
    done = bins
    for part in finished:
        done = done.unionByName(part)
    numbered = done.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return numbered.select("sequence_id", F.explode("members").alias("m")).select("m.doc_id", "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "m.offset")


def pack_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenise documents and pack them into sequences."""
    session.shared_dir(docs.sparkSession)
    content = chunks.tokenizer_file(tokenizer, tokenizer_folder)
    parts = pieces(docs.select("doc_id", token_ids(F.col("text"), content).alias("ids")))
    # Written first, as tokenising and packing in one task would keep two
    # Python workers a core, each with a token table.
    return pack(parts.checkpoint())


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, piece by piece, in sequences of 2,048 tokens."""
    return pack_documents(corpus.read(spark, folder, "documents"))


def pack_kept(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every given document in sequences of 2,048 tokens."""
    session.prepare(spark)
    return pack_documents(docs)
