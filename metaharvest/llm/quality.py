"""Text quality from compression.

Two zstandard dictionaries are built from labelled text, one from good and
one from bad documents.  A text is compressed in small blocks with each of
them; the dictionary that knows its kind of writing makes it smaller.  The
normalised difference of the two compressed sizes, with the compression
ratio and the length, is calibrated into the probability that the text is
good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.llm import calibration, corpus

LEVEL = 1
#: Bytes compressed at a time.  Small blocks keep a text from teaching the
#: compressor its own words, which would hide the dictionary's part.
BLOCK = 256
DICTIONARY_BYTES = 1 << 16


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    calibrate: calibration.Calibration | None = None


class Compressor:
    """Compressed sizes of texts under both dictionaries of a model."""

    def __init__(self, model: QualityModel) -> None:
        self._good, self._bad = self._with(model.good), self._with(model.bad)

    @staticmethod
    def _with(samples: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(samples)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(
            level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
        )

    def features(self, text: str | None) -> list[float]:
        """What the calibration reads; an empty or missing text gives zeros."""
        data = (text or "").encode("utf-8", "replace")
        if not data:
            return [0.0] * 7
        good = bad = 0
        lowest = 1.0
        for start in range(0, len(data), BLOCK):
            block = data[start : start + BLOCK]
            a, b = len(self._good.compress(block)), len(self._bad.compress(block))
            good, bad, lowest = good + a, bad + b, min(lowest, (b - a) / max(a, b))
        difference, ratio, size = (bad - good) / max(good, bad), min(good, bad) / len(data), np.log1p(len(data)) / 10
        return [difference, lowest, ratio, ratio * difference, abs(ratio - 0.4), size, size * difference]


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; with too few samples to train one, their text itself."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return (b" ".join(samples)[-DICTIONARY_BYTES:]).ljust(8, b" ")


def train(excerpts: list[str], excerpt_labels: list[int]) -> QualityModel:
    """Dictionaries from labelled excerpts; the calibration is still to be fitted."""
    pairs = [(text.encode("utf-8", "replace"), label) for text, label in zip(excerpts, excerpt_labels, strict=True) if text]
    return QualityModel(_dictionary([x for x, label in pairs if label == 1]), _dictionary([x for x, label in pairs if label == 0]))


def _features(text: Column, model: QualityModel) -> Column:
    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = Compressor(model)
        for batch in batches:
            yield pa.array([compressor.features(x.as_py()) for x in batch], pa.list_(pa.float64()))

    return measure(text)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", sample: int = 10000) -> QualityModel:
    """Build dictionaries and calibration from about ``sample`` labelled rows.

    Dictionaries learn from excerpts of four fifths of them, the calibration
    from the whole texts of the rest.
    """
    known = corpus.bounded_sample(labels.where(F.col(label).isin(0, 1)).select(key, label), key, sample)
    rows = docs.select(key, "text").where(F.col("text").isNotNull()).join(F.broadcast(known), key)
    left_out = F.pmod(F.xxhash64(F.lit("calibration"), F.col(key)), F.lit(5)) == 0
    pieces = F.when(F.col(label) == 1, corpus.excerpts(F.col("text"), 2, 400)).otherwise(corpus.excerpts(F.col("text"), 4, 400))
    found = rows.where(~left_out).select(label, F.explode(pieces).alias("piece")).toArrow()
    model = train(found["piece"].to_pylist(), found[label].to_pylist())
    held = rows.where(left_out).select(label, _features(F.col("text"), model).alias("x")).toArrow()
    features = np.array(held["x"].to_pylist(), float).reshape(-1, 7)
    model.calibrate = calibration.fit(features, held[label].to_numpy().astype(float))
    return model


def score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good.  Missing and empty texts get the
    score that the calibration gives to a text without content."""

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = Compressor(model)
        for batch in batches:
            features = np.array([compressor.features(x.as_py()) for x in batch], float).reshape(-1, 7)
            yield pa.array(model.calibrate(features), pa.float64())

    return rate(text)


def document_quality(spark: SparkSession, folder: str, good_from: float = 0.3) -> DataFrame:
    """The quality score of every document.

    Trained on the labelled documents outside fold 0 of 5; ``held_out``
    marks that fold.  ``predicted`` is 1 from a score of ``good_from``.
    """
    docs, labels = corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "labels")
    held_out = corpus.fold("doc_id", 5) == 0
    model = fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))
