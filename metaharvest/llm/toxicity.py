"""Toxic documents, found with a lexicon that tolerates misspellings.

The lexicon is a trie of toxic terms learned from labelled documents: whole
words, and word stems that carry many endings.  Levenshtein automata are
intersected with the trie, so one walk over a word finds every term within
the edits that the term allows.  Each hit is weighed by the window around
it: a term inside quotation marks counts as quoted, not as abuse.  The sums
are calibrated into the probability that the document is toxic.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.llm import calibration, corpus

log = logging.getLogger(__name__)

WORD = re.compile(r"[^\W_]+")
#: Characters looked at on each side of a hit.
WINDOW = 60
QUOTES = "\"“”„«»‟‹›"
#: Marks the end of a word in the lexicon; entries without it are stems.
END = "$"
#: Words remembered by a worker before it starts afresh.
REMEMBERED = 300_000
BLOCK = 1 << 20
FEATURES = 7


def edits_allowed(term: str) -> int:
    """Misspellings are accepted in whole words of five letters or more; a
    stem or a short word with an edit meets too many innocent words."""
    return 1 if term.endswith(END) and len(term) > 5 else 0


class LexiconAutomaton:
    """Levenshtein automata of all terms, intersected with their trie.

    A state is a set of (trie node, edits used) and is built when first
    reached, so walking a word costs one dictionary lookup per letter.
    """

    def __init__(self, terms: dict[str, float]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._words: dict[int, tuple[float, int]] = {}
        self._stems: dict[int, tuple[float, int]] = {}
        self._allowed = [0]
        for term, weight in terms.items():
            node, allowed = 0, edits_allowed(term)
            self._allowed[0] = max(self._allowed[0], allowed)
            for letter in term.removesuffix(END):
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._allowed.append(0)
                node = self._children[node][letter]
                self._allowed[node] = max(self._allowed[node], allowed)
            (self._words if term.endswith(END) else self._stems)[node] = (weight, allowed)
        self._ids: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._next: list[dict[str, int]] = []
        self._at_end: list[tuple[float, int] | None] = []
        self._stem_hit: list[tuple[float, int] | None] = []
        self._start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        todo = list(reached)
        while todo:  # a letter of the term may be missing in the word
            node, edits = todo.pop()
            for child in self._children[node].values():
                if edits + 1 <= self._allowed[child] and (child, edits + 1) not in reached:
                    reached.add((child, edits + 1))
                    todo.append((child, edits + 1))
        key = frozenset(reached)
        if key not in self._ids:
            self._ids[key] = len(self._states)
            self._states.append(key)
            self._next.append({})
            self._at_end.append(self._best(self._words, key))
            self._stem_hit.append(self._best(self._stems, key))
        return self._ids[key]

    @staticmethod
    def _best(terms: dict[int, tuple[float, int]], state: frozenset) -> tuple[float, int] | None:
        """Weight and edits of the closest accepted term, the weightiest of those."""
        found = [(edits, -terms[node][0]) for node, edits in state if node in terms and edits <= terms[node][1]]
        return (-min(found)[1], min(found)[0]) if found else None

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self._states[state]:
            if (child := self._children[node].get(letter)) is not None:
                reached.add((child, edits))
            if edits + 1 <= self._allowed[node]:
                reached.add((node, edits + 1))
            reached.update((c, edits + 1) for c in self._children[node].values() if edits + 1 <= self._allowed[c])
        following = self._next[state][letter] = self._state(reached) if reached else -1
        return following

    def match(self, word: str) -> tuple[float, int] | None:
        """Weight of the term that a word stands for and the edits between
        them; none where no term is close enough."""
        state, stem = self._start, None
        for letter in word:
            following = self._next[state].get(letter)
            if following is None:
                following = self._step(state, letter)
            if following < 0:
                return stem
            state = following
            stem = self._stem_hit[state] or stem
        return self._at_end[state] or stem


@dataclass
class ToxicityModel:
    #: Term to weight; whole words end in ``$``, stems do not.
    terms: dict[str, float]
    calibrate: calibration.Calibration | None = None


@dataclass
class Scanner:
    """Reads documents with one model, remembering the words it has met."""

    model: ToxicityModel
    seen: set[str] = field(default_factory=set)
    hits: dict[str, tuple[float, int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.automaton = LexiconAutomaton(self.model.terms)

    def features(self, text: str | None) -> list[float]:
        """What the calibration reads; zeros for a text without words."""
        exact = edited = quoted = highest = 0.0
        terms: set[str] = set()
        count = 0
        for block in _blocks((text or "").lower()):
            words = WORD.findall(block)
            count += len(words)
            distinct = set(words)
            if len(self.seen) > REMEMBERED:
                self.seen.clear()
                self.hits.clear()
            for word in distinct - self.seen:
                if found := self.automaton.match(word):
                    self.hits[word] = found
            self.seen |= distinct
            if not (bad := distinct & self.hits.keys()):
                continue
            for place in WORD.finditer(block):
                if place[0] in bad:
                    weight, edits = self.hits[place[0]]
                    if in_quotation(block, place.start(), place.end()):
                        quoted += weight
                    elif edits:
                        edited += weight
                    else:
                        exact += weight
                        highest = max(highest, weight)
                        terms.add(place[0])
        return [
            math.log1p(exact), math.log1p(edited), math.log1p(quoted), highest,
            math.sqrt(exact / max(count, 1)), math.sqrt(edited / max(count, 1)), math.log1p(len(terms)),
        ]


def _blocks(text: str) -> Iterator[str]:
    """A long text in pieces that end between words."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + BLOCK)
        yield text[start : end if end >= 0 else len(text)]
        start = end if end >= 0 else len(text)


def in_quotation(text: str, start: int, end: int) -> bool:
    """Whether a quotation opens before a hit and closes after it, both on
    its line and within the window."""
    before = text[max(0, start - WINDOW) : start].rpartition("\n")[2]
    after = text[end : end + WINDOW].partition("\n")[0]
    return sum(map(before.count, QUOTES)) % 2 == 1 and any(mark in after for mark in QUOTES)


def choose_terms(counts: dict[str, tuple[int, int]], toxic: int, clean: int, least: int = 5, ratio: float = 6.0) -> dict[str, float]:
    """Pick the lexicon from counts of word beginnings and whole words.

    ``counts`` has, for each beginning (``$`` ends a whole word), its toxic
    and clean uses.  A term must be ``ratio`` times likelier in toxic
    documents.  Of a line of beginnings, the longest that still carries
    nearly all uses is taken: a word that comes with one ending is kept
    whole, one with many endings as its stem.
    """

    def weight(term: str) -> float:
        bad, good = counts[term]
        return math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))

    fit_terms = {t for t, (bad, _) in counts.items() if bad >= least and weight(t) >= math.log(ratio)}
    longer: dict[str, list[str]] = {}
    for term in fit_terms:
        longer.setdefault(term[:-1], []).append(term)
    chosen: dict[str, float] = {}
    todo = [t for t in fit_terms if t[:-1] not in fit_terms]
    while todo:
        term = todo.pop()
        main = [t for t in longer.get(term, []) if counts[t][0] >= 0.2 * counts[term][0]]
        if main and sum(counts[t][0] for t in main) >= 0.9 * counts[term][0]:
            todo += main
        else:
            chosen[term] = weight(term)
    return chosen


def _features(text: Column, model: ToxicityModel) -> Column:
    @F.arrow_udf("array<double>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(model)
        for batch in batches:
            yield pa.array([scanner.features(x.as_py()) for x in batch], pa.list_(pa.float64()))

    return scan(text)


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", sample: int = 16000, most_terms: int = 50000
) -> ToxicityModel:
    """Learn lexicon and calibration from about ``sample`` labelled rows.

    ``most_terms`` bounds the word beginnings considered, the most frequent
    in toxic documents first.
    """
    known = corpus.bounded_sample(labels.where(F.col(label).isin(0, 1)).select(key, label), key, sample)
    rows = docs.select(key, "text").where(F.col("text").isNotNull()).join(F.broadcast(known), key)
    classes = {x[label]: x["count"] for x in known.groupBy(label).count().collect()}
    words = rows.select(label, F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    bad, good = F.sum(label).alias("bad"), F.sum(1 - F.col(label)).alias("good")
    words = words.where("word <> ''").groupBy("word").agg(bad, good)
    marked = F.concat("word", F.lit(END))
    lengths = F.sequence(F.lit(3), F.greatest(F.lit(3), F.least(F.length(marked), F.lit(16))))
    starts = F.array_distinct(F.transform(lengths, lambda n: marked.substr(F.lit(1), n)))
    terms = words.select(F.explode(starts).alias("term"), "bad", "good").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    counts = terms.where("bad >= 5 and bad > good").orderBy(F.desc("bad"), "term").limit(most_terms).collect()
    model = ToxicityModel(choose_terms({x["term"]: (x["bad"], x["good"]) for x in counts}, classes.get(1, 0), classes.get(0, 0)))
    found = rows.select(label, _features(F.col("text"), model).alias("x")).toArrow()
    features = np.array(found["x"].to_pylist(), float).reshape(-1, FEATURES)
    model.calibrate = calibration.fit(features, found[label].to_numpy().astype(float))
    return model


def score(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic.  Missing and empty texts get the
    score of a text without any hit."""

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(model)
        for batch in batches:
            features = np.array([scanner.features(x.as_py()) for x in batch], float).reshape(-1, FEATURES)
            yield pa.array(model.calibrate(features), pa.float64())

    return rate(text)


def document_toxicity(spark: SparkSession, folder: str, toxic_from: float = 0.5) -> DataFrame:
    """The toxicity score of every document.

    Trained on the labelled documents outside fold 0 of 5; ``held_out``
    marks that fold.  ``predicted`` is 1 from a score of ``toxic_from``.
    """
    docs, labels = corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "labels")
    held_out = corpus.fold("doc_id", 5) == 0
    model = fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str, toxic_from: float = 0.5) -> DataFrame:
    """The documents whose toxicity score is below ``toxic_from``.  Where the
    labels do not show both toxic and clean documents, nothing can be learned
    and all documents stay."""
    labels = corpus.read(spark, folder, "labels")
    if labels.where(F.col("toxic").isin(0, 1)).select("toxic").distinct().count() < 2:
        log.warning("no labels to learn toxicity from: all documents stay")
        return docs
    model = fit(corpus.read(spark, folder, "documents"), labels)
    return docs.where(score(F.col("text"), model) < toxic_from)
