"""SentencePiece encoding and decoding of texts.

Where no piece of the model crosses a white-space marker, the marked words
of a text are segmented independently.  Each distinct marked word is then
segmented once per worker, and the ids are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.llm import chunks, corpus

MARKER = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")
#: Marked words remembered by a worker.
REMEMBERED = 400_000


def cut(text: str) -> list[str]:
    """The words of a text, each with the blanks before it.  The text starts
    with the blank that the model puts before every text."""
    if not text:
        return []
    text = " " + text.replace(MARKER, " ")  # the model reads blanks as markers
    if "\0" in text or "  " in text:
        return _MARKED_WORD.findall(text)
    return text.replace(" ", "\0 ").split("\0")[1:]


def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def check_model(model: bytes) -> None:
    """Raise for a model whose texts cannot be cut at white-space markers."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = proto.normalizer_spec
    if any(MARKER in p.piece.lstrip(MARKER) for p in proto.pieces):
        raise ValueError("the model has pieces that cross a white-space marker")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("the model changes texts before it segments them")


def encode(text: Column, model: bytes) -> Column:
    """Token ids of a text as ``array<int>``, without begin and end ids; an
    empty array for a missing or empty text."""
    check_model(model)

    @F.arrow_udf("array<int>")
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = _processor(model)

        def segment_words(words: list[str]) -> list[bytes]:
            # The processor adds the first blank itself.
            return [chunks.id_bytes(ids) for ids in processor.encode([w[1:] if len(w) > 1 else w for w in words], num_threads=1)]

        table = chunks.ChunkTable(segment_words, {" ": chunks.id_bytes([processor.piece_to_id(MARKER)])}, REMEMBERED)
        for batch in batches:
            found = [b"".join(x) for x in chunks.encode_texts((x.as_py() for x in batch), cut, table)]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))

    return segment(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of an array of token ids."""

    @F.arrow_udf("string")
    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = _processor(model)
        for batch in batches:
            yield pa.array([processor.decode(x.values.to_pylist()) if x.is_valid and len(x.values) else "" for x in batch], pa.string())

    return restore(ids)


def document_pieces(
    spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model", tokenizer_folder: str | None = None
) -> DataFrame:
    """Digests of the ids of every document and of the text decoded from them."""
    docs = corpus.read(spark, folder, "documents")
    content = chunks.tokenizer_file(model, tokenizer_folder)
    encoded = docs.select("doc_id", encode(F.col("text"), content).alias("ids"))
    decoded = encoded.withColumn("decoded", decode(F.col("ids"), content))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
