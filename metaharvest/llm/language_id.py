"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed letter n-grams, read
by a linear softmax.  Embeddings and softmax are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled rows.
Probabilities are calibrated with a temperature on rows left out of the
training, and predictions below a calibrated probability are rejected.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.llm import corpus

log = logging.getLogger(__name__)

UNDETERMINED = "und"
BUCKETS = 1 << 15
SIZES = (1, 2, 3, 4)
#: Code points hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 18

_LETTERS: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000))
    return _LETTERS[0]


def subword_ids(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the letter n-grams of a text, block by block.

    Case is ignored, and each run of other characters counts as one word
    boundary.  A text without letters gives nothing.
    """
    for start in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[start : start + BLOCK].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = _is_letter()[codes]
        if not letter.any():
            continue
        after_letter = np.concatenate(([True], letter[:-1]))
        codes = np.where(letter, codes, 0)[letter | after_letter].astype(np.uint64)
        codes = np.concatenate((np.zeros(1, np.uint64), codes, np.zeros(1, np.uint64)))
        grams = np.zeros(len(codes), np.uint64)
        for size in range(1, max(SIZES) + 1):
            grams = grams[: len(codes) - size + 1] * np.uint64(0x100000001B3) + codes[size - 1 :] + np.uint64(size)
            if size in SIZES and len(grams):
                yield ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)).astype(np.int32)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Embedding times softmax weights: what each bucket adds to each language.
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    #: Calibrated probability below which a prediction is rejected.
    reject_below: float = 0.4

    def evidence(self, text: str | None) -> np.ndarray | None:
        """The softmax input of each language; none for a text without letters."""
        total, count = np.zeros(len(self.languages)), 0
        for ids in subword_ids(text or ""):
            total += self.logits.take(ids, axis=0).sum(axis=0, dtype=np.float64)
            count += len(ids)
        return total / count + self.bias if count else None

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a
        missing text or one without letters."""
        z = self.evidence(text)
        if z is None:
            return UNDETERMINED, 0.0
        p = _softmax(z / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(z: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max())
    return p / p.sum()


def train(texts: list[str], languages: list[str], dimensions: int = 16, epochs: int = 3, rate: float = 8.0) -> LanguageModel:
    """Fit a model.  Every fifth text is kept for the calibration."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions))
    weights, bias = rng.normal(0, 0.1, (dimensions, len(names))), np.zeros(len(names))
    rows = []
    for k, (text, language) in enumerate(zip(texts, languages, strict=True)):
        if (blocks := list(subword_ids(text))) and k % 5:
            ids, counts = np.unique(np.concatenate(blocks), return_counts=True)
            rows.append((ids, counts / counts.sum(), names.index(language)))
    steps, step = max(1, epochs * len(rows)), 0
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            ids, share, label = rows[k]
            lr, step = rate * (1 - step / steps), step + 1
            mean = share @ embeddings[ids]
            gradient = _softmax(mean @ weights + bias)
            gradient[label] -= 1
            back = weights @ gradient
            weights -= lr * 0.1 * np.outer(mean, gradient)
            bias -= lr * 0.001 * gradient
            embeddings[ids] -= lr * share[:, None] * back
    model = LanguageModel(names, (embeddings @ weights).astype(np.float32), bias)
    model.temperature = _best_temperature(model, texts[::5], languages[::5])
    return model


def _best_temperature(model: LanguageModel, texts: list[str], languages: list[str]) -> float:
    """The temperature that gives left-out texts the least log loss."""
    found = [(model.evidence(text), names) for text, names in zip(texts, languages, strict=True)]
    rows = [(z, model.languages.index(name)) for z, name in found if z is not None]

    def loss(temperature: float) -> float:
        return -sum(np.log(max(_softmax(z / temperature)[label], 1e-12)) for z, label in rows)

    return min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss)


def fit(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", sample: int = 4000) -> LanguageModel:
    """Train on excerpts of about ``sample`` rows that carry a language."""
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    rows = corpus.bounded_sample(labelled, key, sample)
    # Two short excerpts and one longer one of each text, so that short texts are learned too.
    pieces = F.concat(corpus.excerpts(F.col(text), 2, 120), corpus.excerpts(F.col(text), 1, 1200))
    found = rows.select(F.col(language).alias("language"), F.explode(pieces).alias("piece")).toArrow()
    return train(found["piece"].to_pylist(), found["language"].to_pylist())


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct column ``language``, ``score``, ``rejected``.

    Missing texts and texts without letters are ``und`` with score 0 and
    rejected; other texts are rejected where the calibrated score is below
    the model's threshold.
    """

    @F.arrow_udf("struct<language: string, score: double, rejected: boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [model.predict(x.as_py()) for x in batch]
            names, scores = [x[0] for x in found], [x[1] for x in found]
            rejected = [name == UNDETERMINED or score < model.reject_below for name, score in found]
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=["language", "score", "rejected"],
            )

    return identify(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.

    Trained on the documents outside fold 2 of 4; ``held_out`` marks that
    fold.  One row per input row, repeated rows included.
    """
    docs = corpus.read(spark, folder, "documents")
    held_out = corpus.fold("doc_id", 4) == 2
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score", "p.rejected")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language is recognised with enough confidence.
    Where no document carries a language, none can be learned and all stay."""
    model = fit(corpus.read(spark, folder, "documents"))
    if model.languages == [UNDETERMINED]:
        log.warning("no languages to learn from: all documents stay")
        return docs
    return docs.where(~predict(F.col("text"), model)["rejected"])
