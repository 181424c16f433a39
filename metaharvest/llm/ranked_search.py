"""The best documents for each text of a query set, by their shared words.

Each document gets an exact integer score: rare words, frequent use and short
documents count for more.  The search reads all texts once and keeps only
the words that some query asks for.  Documents are then searched in blocks.
In a block, every word has a posting list in document order, with a table
that gives the highest value within any range of the list.  For a query, these
highest values add up to a bound on all scores in an interval of documents.
The most promising interval is taken first, the document with the highest
single value in it is scored, and the interval is split there.  Intervals
whose bound cannot reach the best documents found so far are given up, which
loses nothing.

Queries go to all tasks in groups of limited size, each with its own pass over
the texts.  Texts of the same query id form one query.  Missing and empty texts
find nothing and are not found.  Documents without an id are left out.
Repeated rows are documents of their own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaharvest import session
from metaharvest.llm import corpus

_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: Lower-cases ASCII letters and turns everything else in ASCII but digits to blanks.
_PLAIN = bytes(
    c if c >= 0x80 or c in _LETTERS else c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 32 for c in range(256)
)
#: Bytes of query text searched in one pass.
QUERY_BYTES = 4 << 20
#: Postings in a block of documents.
POSTINGS = 1_000_000
#: Share of a document's score that depends on its length, in percent.
LENGTH_SHARE = 75


def terms(text: bytes | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and other characters."""
    return (text or b"").translate(_PLAIN).split()


@dataclass
class Query:
    """The places of a query's terms in the vocabulary and their weights."""

    key: int
    terms: np.ndarray
    weights: np.ndarray


def postings(documents: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms ``n`` and, for those in the
    vocabulary, their places in it (``terms``) and their ``counts``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(vocabulary)
        for batch in batches:
            sizes, found = [], []
            for i, value in enumerate(batch.column(1)):
                words = terms(value.as_py())
                sizes.append(len(words))
                found.append(np.array([vocabulary[w] for w in words if w in vocabulary], np.int64) + i * width)
            places, counts = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
            ends = np.searchsorted(places, np.arange(len(sizes) + 1) * width).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (places % max(width, 1), counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["id", "n", "terms", "counts"]
            )

    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(read, "id long, n long, terms array<int>, counts array<int>")


class Block:
    """Posting lists of some documents with range-maximum tables."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray) -> None:
        """``lengths`` are the documents' length norms; the last three
        arrays have an entry for each posting."""
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.places = term.astype(np.int64) * len(ids) + place[doc]
        order = np.argsort(self.places)
        self.places = self.places[order]
        count = count[order].astype(np.int64)
        self.values = 1_000_000_000 * count // (1000 * count + 8 * lengths[doc[order]])
        longest = int(np.bincount(term).max()) if len(term) else 1
        self.best = np.empty((longest.bit_length(), len(count)), np.int32)
        self.best[0] = np.arange(len(count))
        for level in range(1, len(self.best)):
            below, half = self.best[level - 1], 1 << (level - 1)
            self.best[level] = below
            left, right = below[:-half], below[half:]
            self.best[level][:-half] = np.where(self.values[left] >= self.values[right], left, right)

    def _highest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of the highest value in each range that is not empty."""
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        last = max(self.best.shape[1] - 1, 0)
        left = self.best[level, np.minimum(start, last)]
        right = self.best[level, np.clip(end - (1 << level), 0, last)]
        return np.where(self.values[left] >= self.values[right], left, right)

    def search(self, query: Query, most: int, scores: np.ndarray, ids: np.ndarray, width: int = 16) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` best documents among those given, best first, and
        those of this block."""
        size = len(self.ids)
        lists = query.terms * size
        start = np.searchsorted(self.places, lists)[None]
        end = np.searchsorted(self.places, lists + size)[None]
        first = np.zeros(1, np.int64)

        def look(first: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
            highest = self._highest(start, end)
            values = np.where(end > start, self.values[highest] * query.weights, 0)
            top = np.take_along_axis(highest, values.argmax(axis=1)[:, None], 1)[:, 0]
            return [values.sum(axis=1), first, self.places[top] % size, start, end]

        if not len(self.places):
            return scores, ids
        waiting = look(first, start, end)
        while len(waiting[0]):
            if len(scores) == most:
                tie = (waiting[0] == scores[-1]) & (self.ids[np.minimum(waiting[1], size - 1)] < ids[-1])
                able = (waiting[0] > scores[-1]) | tie
            else:
                able = waiting[0] > 0
            waiting = [x[able] for x in waiting]
            if not len(waiting[0]):
                break
            order = np.argsort(-waiting[0], kind="stable")
            taken, waiting = [x[order[:width]] for x in waiting], [x[order[width:]] for x in waiting]
            _, first, doc, start, end = taken
            wanted = lists + doc[:, None]
            at = np.searchsorted(self.places, wanted)
            held = (at < end) & (self.places[np.minimum(at, len(self.places) - 1)] == wanted)
            score = np.where(held, self.values[np.minimum(at, len(self.places) - 1)] * query.weights, 0).sum(axis=1)
            scores, ids = np.append(scores, score), np.append(ids, self.ids[doc])
            best = np.lexsort((ids, -scores))[:most]
            scores, ids = scores[best], ids[best]
            parts = look(np.append(first, doc + 1), np.vstack([start, at + held]), np.vstack([at, end]))
            waiting = [np.concatenate(x) for x in zip(waiting, parts)]
            width = min(2 * width, 1024)
        return scores, ids


def _search_all(found: DataFrame, queries: list[Query], most: int, documents: int, words: int) -> DataFrame:
    """The best documents of each task for each query."""
    full = POSTINGS

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

        def add(rows: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(rows).combine_chunks()
            n = table["n"].to_numpy()
            norms = 100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // words
            lists = table["terms"].combine_chunks()
            doc = np.repeat(np.arange(len(n)), np.diff(lists.offsets.to_numpy()))
            counts = table["counts"].combine_chunks().flatten().to_numpy()
            block = Block(table["id"].to_numpy(), norms, doc, lists.flatten().to_numpy(), counts)
            for i, query in enumerate(queries):
                best[i] = block.search(query, most, *best[i])

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column(2).flatten())
            if size > full:
                add(waiting)
                waiting, size = [], 0
        if waiting:
            add(waiting)
        for query, (scores, ids) in zip(queries, best):
            keys = pa.array([query.key] * len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays([keys, pa.array(ids), pa.array(scores)], names=["query", "id", "score"])

    return found.where(F.size("terms") > 0).mapInArrow(search, "query long, id long, score long")


def _search_group(documents: DataFrame, key: str, text: str, rows: list[tuple[int, bytes]], most: int) -> DataFrame:
    spark = documents.sparkSession
    asked: dict[int, Counter] = {}
    for query, words in rows:
        asked.setdefault(query, Counter()).update(terms(words))
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*asked.values())))}
    path = session.new_location(spark, "postings")
    postings(documents, key, text, vocabulary).write.parquet(path)
    found = spark.read.parquet(path)
    total = found.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("words")).first()
    held = found.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[held["term"].to_numpy()] = held["count"].to_numpy()
    weight = [math.floor(1000 * math.log((2 * total.documents + 2) / (2 * int(df) + 1))) for df in frequency]
    queries = [
        Query(query, np.array([vocabulary[w] for w in words]), np.array([weight[vocabulary[w]] * n for w, n in words.items()]))
        for query, words in asked.items()
        if words
    ]
    return _search_all(found, queries, most, total.documents, total.words or 1)


def search(documents: DataFrame, queries: DataFrame, key: str, text: str, query_key: str, query_text: str, most: int = 10) -> DataFrame:
    """The ``most`` documents with the highest scores above 0 for each query:
    ``query``, ``rank`` from 1, ``id`` and ``score``.  Equal scores go by id."""
    rows = queries.where(F.col(query_key).isNotNull()).select(
        F.col(query_key).cast("long").alias("query"), F.coalesce(F.col(query_text), F.lit("")).cast("binary").alias("text")
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // QUERY_BYTES
    parts = []
    for group in range(groups):
        table = rows.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).toArrow()
        parts.append(_search_group(documents, key, text, list(zip(*(c.to_pylist() for c in table.columns))), most))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("query", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    documents, items = (corpus.read(spark, folder, name) for name in ("documents", "benchmark"))
    found = search(documents, items, "doc_id", "text", "item_id", "text")
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
