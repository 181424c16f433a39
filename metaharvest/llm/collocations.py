"""Frequent phrases of a corpus and how strongly their words belong together.

Phrases are mined by set-oriented passes over a relation of occurrences.  A
text is cut into pieces at punctuation and into words at blanks.  The
relation holds the occurrences of frequent phrases, in the order of pieces and
positions; occurrences that start at neighbouring words are stored together,
as the run of words they cover.  To extend phrases by a word, each
occurrence is merged with the one at the next position, the results are
counted by group, and only occurrences of frequent phrases go into the
relation for the next length.  Most merged phrases are rare, however often their
parts occur, so occurrences are first counted by hash, and phrases are written
out and counted only where their hash is frequent.

Both steps look phrases up in a bitmap of hashes.  Its size is limited, so
it can be sent to all tasks however large the corpus is.  A hash can let an
infrequent phrase through, which costs time but is sorted out by the exact
counts; it never drops a frequent one.

Missing and empty texts have no phrases; texts without a group share the
group ``und``.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaharvest import session
from metaharvest.llm import corpus

#: Lower-cases, and marks the ends of pieces with full stops.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9 + b" ")
#: Most bits in the bitmap of frequent phrases (16 MB).
BITS = 1 << 27
#: Hashes that are counted together.
PART = 1 << 16
#: Distinct words a task holds before it hands on their counts.
HELD = 600_000
#: Words that a task merges at a time.
CHUNK = 2_000_000
#: Keys over which the phrases of one group are spread.
SPREAD = 64
#: Odd factors that tell the places in a phrase apart.
_FACTORS = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % (1 << 64) | 1 for i in range(64)], np.uint64)


def cut(text: bytes) -> list[bytes]:
    """The words of a text in order, with a full stop between pieces."""
    return text.translate(_PLAIN).replace(b".", b" . ").split()


def _hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def _places(group: str, hashes: list[np.ndarray], size: int) -> np.ndarray:
    """The bits of phrases, given the hashes of their first, second ... words."""
    mixed = np.full(len(hashes[0]), _hash(group.encode()), np.uint64)
    for factor, hashed in zip(_FACTORS, hashes):
        mixed += hashed * factor
    return (mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)


def _marked(bitmap: np.ndarray, group: str, hashes: list[np.ndarray]) -> np.ndarray:
    bits = _places(group, hashes, 8 * len(bitmap))
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Words(dict):
    """Numbers the frequent words of a group from 1.  Other words and the ends
    of pieces have the number 0."""

    def __init__(self, group: str, bitmap: np.ndarray) -> None:
        super().__init__({b".": 0})
        self.group, self.texts, self.hashes = group, [b"."], [0]
        self._bitmap, self._start, self._factor = bitmap.tobytes(), _hash(group.encode()), int(_FACTORS[0])

    def __missing__(self, word: bytes) -> int:
        # The same bit as ``_places`` gives, without arrays for a single word.
        hashed, number = _hash(word), 0
        mixed = (self._start + hashed * self._factor) % (1 << 64)
        bit = (mixed ^ mixed >> 31) % (8 * len(self._bitmap))
        if self._bitmap[bit >> 3] >> (bit & 7) & 1:
            number = len(self.texts)
            self.texts.append(word)
            self.hashes.append(hashed)
        if number or len(self) < HELD:
            self[word] = number
        return number


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), (x.as_py() for x in batch.column(1)))


def _numbered(batches: Iterator[pa.RecordBatch], words: bytes, chunk: int) -> Iterator[tuple[_Words, np.ndarray]]:
    """The occurrences of frequent words by group, many texts at a time."""
    bitmap = np.frombuffer(words, np.uint8)
    tables: dict[str, _Words] = {}
    waiting: dict[str, list[np.ndarray]] = {}
    size = 0
    for group, text in _rows(batches):
        if group not in tables:
            tables[group] = _Words(group, bitmap)
        table = tables[group]
        found = cut(text)
        numbers = np.fromiter(map(table.__getitem__, found), np.int64, len(found))
        waiting.setdefault(group, []).extend((numbers, np.zeros(1, np.int64)))
        size += len(found)
        if size > chunk:
            yield from ((tables[group], np.concatenate(parts)) for group, parts in waiting.items())
            waiting, size = {}, 0
            if len(tables) > 100:
                tables = {}
    yield from ((tables[group], np.concatenate(parts)) for group, parts in waiting.items())


def _starts(numbers: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` frequent words follow each other in a piece."""
    count = max(len(numbers) - length + 1, 0)
    whole = np.ones(count, bool)
    for i in range(length):
        whole &= numbers[i : i + count] > 0
    return np.flatnonzero(whole)


def _hashes(table: _Words, numbers: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """The hashes of the first, second ... words of the phrases at ``starts``."""
    hashes = np.array(table.hashes, np.uint64)
    return [hashes[numbers[starts + i]] for i in range(length)]


def _counted(group: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.repeat(group, len(counts)), phrases, pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["group", "phrase", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of each word by group, before they are added up.  The count
    of all words stands with the empty phrase."""
    held = HELD

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def hand_on() -> Iterator[pa.RecordBatch]:
            for group, counter in counts.items():
                del counter[b"."]
                counter[b""] = counter.total()
                yield _counted(group, pa.array(counter.keys(), pa.string()), np.fromiter(counter.values(), np.int64))
            counts.clear()

        for group, text in _rows(batches):
            counts.setdefault(group, Counter()).update(cut(text))
            if sum(map(len, counts.values())) > held:
                yield from hand_on()
        yield from hand_on()

    return texts.mapInArrow(count, "group string, phrase string, n long")


def likely_extended(relation: DataFrame, words: bytes, length: int, least: int, occurrences: int) -> bytes:
    """The hashes that phrases of ``length`` words in the relation have
    ``least`` times or more, one bit each.  ``occurrences`` is about how many
    phrases there are."""
    chunk, part = CHUNK, PART
    size = min(BITS, 1 << max(16, (occurrences // 4).bit_length()))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, numbers in _numbered(batches, words, chunk):
            starts = _starts(numbers, length)
            places = np.sort(_places(table.group, _hashes(table, numbers, starts, length), size))
            parts, first = np.unique(places // np.uint64(part), return_index=True)
            found = [x.astype("<u2").tobytes() for x in np.split(places % np.uint64(part), first[1:])] if len(parts) else []
            yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int64)), pa.array(found, pa.binary())], names=["part", "places"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, places in zip(batch["part"].to_pylist(), batch["places"]):
                found = np.bincount(np.frombuffer(places.as_buffer(), "<u2"), minlength=min(part, size))
                # More than ``least`` need not be told apart.
                counts[number] = np.minimum(counts.get(number, 0) + found, least).astype(np.int32)
        bits = [np.packbits(x >= least, bitorder="little").tobytes() for x in counts.values()]
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(bits, pa.binary())], names=["part", "bits"])

    places = relation.mapInArrow(spread, "part long, places binary").repartition("part")
    filled = bytearray(size // 8)
    for row in places.mapInArrow(add, "part long, bits binary").collect():
        start = row["part"] * part // 8
        filled[start : start + len(row["bits"])] = row["bits"]
    return bytes(filled)


def count_extended(relation: DataFrame, words: bytes, length: int, likely: bytes = b"") -> DataFrame:
    """Occurrences of each phrase of ``length`` words that the relation of
    shorter frequent phrases allows, and whose hash is ``likely`` if that is given."""
    chunk = CHUNK

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, numbers in _numbered(batches, words, chunk):
            starts = _starts(numbers, length)
            if likely:
                starts = starts[_marked(np.frombuffer(likely, np.uint8), table.group, _hashes(table, numbers, starts, length))]
            # Phrases are told apart exactly, one word more at a time.
            same = numbers[starts]
            for i in range(1, length):
                _, first, same, counts = np.unique(
                    same * len(table.texts) + numbers[starts + i], return_index=True, return_inverse=True, return_counts=True
                )
            if len(starts):
                texts = pa.array(table.texts, pa.string())
                parts = [texts.take(pa.array(numbers[starts[first] + i])) for i in range(length)]
                yield _counted(table.group, pc.binary_join_element_wise(*parts, " "), counts)

    return relation.mapInArrow(count, "group string, phrase string, n long")


def extend(relation: DataFrame, words: bytes, phrases: bytes, length: int) -> DataFrame:
    """The relation of frequent phrases of ``length`` words.

    Occurrences at neighbouring positions are kept as the run of words they
    cover.  One that has no frequent neighbour cannot be extended and is left out.
    """
    chunk = CHUNK

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(phrases, np.uint8)
        for table, numbers in _numbered(batches, words, chunk):
            starts = _starts(numbers, length)
            starts = starts[_marked(bitmap, table.group, _hashes(table, numbers, starts, length))]
            breaks = np.flatnonzero(np.diff(starts) != 1)
            first, last = starts[np.append(0, breaks + 1)[: len(starts)]], starts[np.append(breaks, -1)[: len(starts)]]
            first, last = first[last > first], last[last > first]
            if not len(first):
                continue
            sizes = last - first + length + 1
            ends = np.cumsum(sizes)
            kept = np.append(numbers, 0)[np.arange(ends[-1]) - np.repeat(ends - sizes - first, sizes)]
            kept[ends - 1] = 0
            run = b" ".join(np.array(table.texts, object)[kept].tolist())
            yield pa.RecordBatch.from_arrays([pa.array([table.group]), pa.array([run], pa.binary())], names=["group", "run"])

    return relation.mapInArrow(merge, "group string, run binary")


def bitmap(frequent: DataFrame) -> bytes:
    """The hashes of frequent phrases, one bit each, with about 32 bits for
    each phrase while that stays below the size limit."""
    size = min(BITS, 1 << max(16, (32 * frequent.count()).bit_length()))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_places(g, [np.array([_hash(word)], np.uint64) for word in phrase.split(b" ")], size) for g, phrase in _rows(iter([batch]))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).astype(np.int64))], names=["bit"])

    places = frequent.select("group", F.col("phrase").cast("binary")).mapInArrow(bits, "bit long")
    words = places.groupBy(F.expr("bit div 64").alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
    filled = np.zeros(size // 64, "<i8")
    filled[words["place"].to_numpy()] = words["bits"].to_numpy()
    return filled.tobytes()


def frequent_phrases(documents: DataFrame, text: str, group: str, least: int, longest: int) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or
    more in a group: ``group``, ``phrase``, ``length`` and ``n``.  The empty
    phrase, of length 1, stands for all words."""
    spark = documents.sparkSession

    def keep(rows: DataFrame, name: str) -> DataFrame:
        path = session.new_location(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def frequent(counts: DataFrame, length: int) -> DataFrame:
        summed = counts.groupBy("group", "phrase").agg(F.sum("n").alias("n"))
        summed = summed.where((F.col("n") >= least) | (F.col("phrase") == ""))
        return keep(summed.withColumn("length", F.lit(length)), f"phrases-{length}")

    relation = documents.select(
        F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).cast("binary").alias("text")
    ).where(F.col("text").isNotNull())
    found = frequent(count_words(relation), 1)
    words, likely = bitmap(found), b""
    for length in range(2, longest + 1):
        if length > 2:
            likely = likely_extended(relation, words, length, least, longer.agg(F.sum("n")).first()[0] or 0)
        longer = frequent(count_extended(relation, words, length, likely), length)
        found = found.unionByName(longer)
        if length < longest:
            relation = keep(extend(relation, words, bitmap(longer), length), f"occurrences-{length}")
    return found


def _part(first: str, length: str) -> str:
    return f"array_join(slice(words, {first}, {length}), ' ')"


def collocations(
    documents: DataFrame, text: str = "text", group: str = "lang", least: int = 100, longest: int = 5, most: int = 2000
) -> DataFrame:
    """The ``most`` phrases of each group whose words belong together most.

    A phrase of 2 to ``longest`` words with ``a`` occurrences, cut in two parts
    with ``l`` and ``r`` occurrences, scores 1000 * a * n / (l * r), rounded
    down, where ``n`` counts the group's words; the cut with the lowest score
    counts, the first of equal ones.  Phrases that occur only within a longer
    frequent phrase are left out.  Equal scores go by occurrences, then by
    phrase.
    """
    found = frequent_phrases(documents, text, group, least, longest)
    part = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    totals = found.where(F.col("phrase") == "").select("group", F.col("n").alias("total"), part.alias("part"))
    parts = found.where(F.col("phrase") != "").select("group", "phrase", "n")
    longer = found.where(F.col("length") > 1).withColumn("words", F.split("phrase", " "))

    within = F.expr(
        "flatten(transform(sequence(2, length - 1), size -> transform(sequence(1, length - size + 1), "
        f"place -> {_part('place', 'size')})))"
    )
    covered = longer.where(F.col("length") > 2).select("group", F.explode(within).alias("phrase"), "n")
    covered = covered.groupBy("group", "phrase").agg(F.max("n").alias("longer"))
    alone = longer.join(covered, ["group", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) < F.col("n"))

    cuts = alone.select(
        "group", "phrase", "words", "length", F.col("n").alias("a"), F.pmod(F.hash("phrase"), F.lit(SPREAD)).alias("part"),
        F.explode(F.expr("sequence(1, length - 1)")).alias("k"),
    )
    cuts = cuts.withColumn("first", F.expr(_part("1", "k"))).withColumn("rest", F.expr(_part("k + 1", "length - k")))
    cuts = (
        cuts.join(parts.select("group", F.col("phrase").alias("first"), F.col("n").alias("l")), ["group", "first"])
        .join(parts.select("group", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["group", "rest"])
        .join(totals, ["group", "part"])
    )
    exact = "cast({} as decimal(19, 0))".format
    score = F.expr(f"(1000 * {exact('a')} * {exact('total')}) div ({exact('l')} * {exact('r')})")
    weakest = (
        cuts.withColumn("score", score)
        .groupBy("group", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.select(F.col("group").alias(group), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    found = collocations(corpus.read(spark, folder, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))
