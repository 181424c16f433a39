"""Exact similarity join of documents by the Jaccard index of their word shingles.

Grouped prefix join.  Shingles have one global order in which frequent ones
come last.  Documents can only be similar if the first quarter of their
shingles, the prefix, has one in common.  Documents with the same prefix and
size form a group that is posted once; group pairs are filtered by size and
by the places of the shingles they share, then expanded to their members.
Most pairs that do not link are told by small outlines of their sets; the rest
are verified on the texts.

The result is the connected components of the similarity links, so groups of
many similar documents need not be paired in full: every document is first
compared with one central partner, and only pairs that are still in
different components are searched exhaustively.  No link between different
components is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaharvest import session
from metaharvest.llm import corpus
from metaharvest.operators import graph

WORDS = 5
#: Documents link when 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: Bytes of text hashed at a time; a longer text is hashed alone.
BLOCK = 1 << 20
#: About how many of the most frequent shingles are put last in the order.
#: The number does not change the result, only the time to find it.
FREQUENT = 400_000
#: Up to so many keys of documents (24 bytes each) are broadcast.
BROADCAST = 500_000
#: Links between sets (16 bytes each) that one task joins into components.
LINKS_JOINED = 1_000_000
#: Shingles counted at a time within a task.
COUNTED = 4_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(count: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < count:
        for i, base in enumerate((_BASE, _INVERSE)):
            _POWERS[i] = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(count - 1, base))), dtype=np.uint64)
    return _POWERS


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z count as a-z, and words are separated by ASCII white space.  A text
    with fewer than five words has one shingle; a missing text or one
    without words has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        last = min(last, len(texts))
        ends = offsets[first : last + 1] - offsets[first]
        yield from _block_sets(data[offsets[first] : offsets[last]], ends)
        first = last


def _block_sets(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    letter = np.ones(len(data) + 1, bool)
    letter[:-1] = (data != 32) & ((data < 9) | (data > 13))
    letter[-1] = False
    new_text = np.zeros(len(data) + 1, bool)
    new_text[bounds] = True
    begins = letter & (new_text | ~np.concatenate(([False], letter[:-1])))
    after = np.concatenate(([False], letter[:-1])) & (new_text | ~letter)
    starts, stops = np.flatnonzero(begins), np.flatnonzero(after)
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    powers, inverses = _powers(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTERS[lower] * powers[: len(data)], dtype=np.uint64)))
    words = _mix((sums[stops] - sums[starts]) * inverses[starts])
    in_text = np.searchsorted(starts, bounds)
    whole = words * _PLACES[0]
    for k in range(1, WORDS):
        whole[:-k] += words[k:] * _PLACES[k]
    for a, b in zip(in_text[:-1].tolist(), in_text[1:].tolist(), strict=True):
        if b - a >= WORDS:
            yield np.unique(_mix(whole[a : b - WORDS + 1]))
        elif b > a:
            yield _mix(np.atleast_1d((words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64)) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def prefix_length(size: Column | int) -> Column | int:
    """Shingles that must be looked at so that no similar document is missed."""
    if isinstance(size, int):
        return size - -(-SIMILAR * size // 100) + 1
    return size - F.ceil(size * SIMILAR / 100) + 1


def _prefix(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The first shingles in the global order: by hash, then the frequent ones,
    the most frequent last.  ``frequent`` has their hashes in its first row,
    sorted, and their ranks in the second."""
    if not len(shingles):
        return shingles
    if frequent.shape[1]:
        place = np.minimum(np.searchsorted(frequent[0], shingles), frequent.shape[1] - 1)
        common = frequent[0][place] == shingles
        shingles = np.concatenate((shingles[~common], shingles[common][np.argsort(frequent[1][place[common]])]))
    return shingles[: prefix_length(len(shingles))]


def _digest(values: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def _each_batch(docs: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``run`` on the texts of each partition, with a key that tells texts apart."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, schema)


def _repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur more than once, with their counts.  Sorts
    ``values`` in place and needs little memory beside them."""
    values.sort()
    same = np.zeros(len(values) + 1, np.int8)
    same[1:-1] = values[1:] == values[:-1]
    steps = np.diff(same)
    first = np.flatnonzero(steps == 1)
    return values[first], np.flatnonzero(steps == -1) - first + 1


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """About ``FREQUENT`` shingles that occur in the most documents, as
    ``_prefix`` takes them.

    Every document is counted; a shingle that is alone among the documents
    that a task counts at a time is left out there, as it cannot be frequent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        waiting: list[np.ndarray] = []
        size = 0

        def count() -> pa.RecordBatch:
            values = np.concatenate(waiting)
            waiting.clear()
            shingles, counts = _repeated(values)
            return pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(counts)], names=["shingle", "docs"])

        for batch in batches:
            for key, shingles in zip(batch["text_key"].to_pylist(), shingle_sets(batch["text"]), strict=True):
                if key not in seen:
                    seen.add(key)
                    waiting.append(shingles)
                    size += len(shingles)
            if size > COUNTED:
                yield count()
                size = 0
        if waiting:
            yield count()

    counts = _each_batch(docs, run, "shingle bigint, docs bigint").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    counts = counts.checkpoint()
    total = counts.count()
    if total > FREQUENT:
        counts = counts.where(F.col("docs") > counts.agg(F.percentile_approx("docs", 1 - FREQUENT / total)).first()[0])
    top = counts.orderBy("docs", "shingle").toArrow()["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(top)
    return np.stack((top[order], order.astype(np.uint64)))


def describe(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per document: number of shingles, digest of its set, and its group,
    the digest of prefix and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"]))
            columns = [
                batch["doc_id"].cast(pa.int64()), batch["text_key"], pa.array([len(x) for x in sets], pa.int64()),
                pa.array([_digest(x) for x in sets], pa.int64()), pa.array([_group(x, frequent) for x in sets], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "size", "set", "group"])

    return _each_batch(docs, run, "doc_id bigint, text_key bigint, size bigint, set bigint, group bigint")


def _group(shingles: np.ndarray, frequent: np.ndarray) -> int:
    return _digest(np.append(_prefix(shingles, frequent), np.uint64(len(shingles))))


def postings(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The prefix shingles of each group with their places, at least once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        posted: set[int] = set()
        for batch in batches:
            shingles, groups, sizes = [], [], []
            for found in shingle_sets(batch["text"]):
                if len(found) and (group := _group(found, frequent)) not in posted:
                    posted.add(group)
                    shingles.append(_prefix(found, frequent))
                    groups.append(group)
                    sizes.append(len(found))
            if groups:
                lengths = [len(x) for x in shingles]
                columns = [
                    np.concatenate(shingles).view(np.int64), np.repeat(np.array(groups, np.int64), lengths),
                    np.repeat(np.array(sizes, np.int32), lengths), np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["shingle", "group", "size", "place"])

    return _each_batch(docs, run, "shingle bigint, group bigint, size int, place int")


@F.arrow_udf(T.BooleanType())
def similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two texts link."""
    found = []
    for x, y in zip(shingle_sets(a), shingle_sets(b), strict=True):
        shared = len(np.intersect1d(x, y, assume_unique=True))
        found.append(shared > 0 and 100 * shared >= SIMILAR * (len(x) + len(y) - shared))
    return pa.array(found, pa.bool_())


@F.arrow_udf(T.BinaryType())
def outline(texts: pa.Array) -> pa.Array:
    """The size of each text's set, then for each of at least as many bins
    whether the number of shingles in it is odd, one bit each."""
    found = []
    for shingles in shingle_sets(texts):
        bins = 1 << max(3, len(shingles).bit_length())
        odd = np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
        found.append(len(shingles).to_bytes(8, "little") + np.packbits(odd.astype(np.uint8)).tobytes())
    return pa.array(found, pa.binary())


@F.arrow_udf(T.BooleanType())
def may_link(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two texts can link, by their outlines.

    Two sets differ by at least as many shingles as their sizes do, and by one
    for each bin in which their outlines differ, so no link is missed.
    """
    found = []
    for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
        size_x, size_y = int.from_bytes(x[:8], "little"), int.from_bytes(y[:8], "little")
        bins = min(len(x), len(y)) - 8
        # With fewer bins, those that fall together add up.
        x, y = (np.bitwise_xor.reduce(np.frombuffer(side, np.uint8, offset=8).reshape(-1, bins)) for side in (x, y))
        different = max(abs(size_x - size_y), int(np.bitwise_count(x ^ y).sum()))
        found.append(different * (100 + SIMILAR) <= (size_x + size_y) * (100 - SIMILAR))
    return pa.array(found, pa.bool_())


def _row() -> Column:
    """Tells documents apart and orders them by id, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])


def _matching(pairs: DataFrame, sets: DataFrame, docs: DataFrame, content: Column, matches: Callable) -> DataFrame:
    """The pairs ``a, b`` of sets whose documents match by their ``content``."""
    pairs = pairs.checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = sets.select("set", "doc_id", "text_key").join(wanted, "set").checkpoint()
    # With few enough documents to compare, only their contents are moved.
    few = wanted.count() <= BROADCAST
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    texts = texts.join(F.broadcast(wanted) if few else wanted, _same_row(texts, wanted)).select("set", content.alias("content"))
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("set").alias(side), F.col("content").alias(f"content_{side}")), side)
    return pairs.where(matches("content_a", "content_b")).select("a", "b").distinct()


def _verify(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of sets whose documents link."""
    pairs = _matching(pairs, sets, docs, outline("text"), may_link)
    return _matching(pairs, sets, docs, F.col("text"), similar)


def _join_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set that a task's links touch, with the smallest one they lead to."""
    links = pa.Table.from_batches(list(batches), pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    sets, ends = np.unique(np.concatenate((links["a"].to_numpy(), links["b"].to_numpy())), return_inverse=True)
    a, b = ends[: links.num_rows], ends[links.num_rows :]
    root = np.arange(len(sets))
    while (root[a] != root[b]).any():
        above = root.copy()
        np.minimum.at(above, root[a], root[b])
        np.minimum.at(above, root[b], root[a])
        while (above != above[above]).any():
            above = above[above]
        root = above[root]
    yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(sets[root])], names=["set", "component"])


def _components(links: DataFrame) -> DataFrame:
    """``set, component`` of all linked sets; ``links`` come from a checkpoint.

    They are dealt evenly over tasks that each join at most about
    ``LINKS_JOINED``.  Where that takes several tasks, their results are links
    again, from each set to the smallest one of its task, and labels are spread
    along those.
    """
    tasks = max(1, -(-links.count() // LINKS_JOINED))
    joined = links.select("a", "b").repartition(tasks).mapInArrow(_join_links, "set bigint, component bigint")
    if tasks == 1:
        return joined
    return graph.connected_components(joined, "set", "component")


def _label(sets: DataFrame, links: DataFrame) -> DataFrame:
    return sets.join(_components(links), "set", "left").withColumn("component", F.coalesce("component", "set"))


def _enough(size_a: str, place_a: str, size_b: str, place_b: str) -> Column:
    """Whether what follows a shared shingle, at its places in two documents,
    suffices for the overlap that a link needs.  At the first shingle that two
    linked documents share, it does."""
    following = F.least(F.col(size_a) - F.col(place_a), F.col(size_b) - F.col(place_b))
    return following * (100 + SIMILAR) >= (F.col(size_a) + F.col(size_b)) * SIMILAR


def _central_pairs(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """One partner for each set: the first of its group, and for that one the
    first of a central group with which its own shares many prefix shingles.

    The central group of a shingle is the one with the fewest shingles of its
    own, as the least edited of many copies has.  Pairs that share too late a
    shingle to link are no partners, so their texts are never moved.
    """
    leaders = sets.groupBy("group").agg(F.min("set").alias("leader"))
    inside = sets.join(leaders, "group").where("set <> leader").select(F.col("set").alias("a"), F.col("leader").alias("b"))
    common = shared.groupBy("group", "size").count().select("group", (F.col("count") / prefix_length(F.col("size"))).alias("common"))
    centre = F.struct(F.col("group").alias("pivot"), F.col("size").alias("pivot_size"), F.col("place").alias("pivot_place"))
    central = shared.join(common.drop("size"), "group").groupBy("shingle").agg(F.max_by(centre, F.struct("common", "group")).alias("centre"))
    met = shared.join(central.select("shingle", "centre.*"), "shingle").where("group <> pivot")
    met = met.where(_enough("size", "place", "pivot_size", "pivot_place")).groupBy("group", "pivot").count()
    best = met.groupBy("group").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
    between = best.join(leaders, "group").withColumnRenamed("leader", "a").drop("group")
    between = between.join(leaders.select(F.col("group").alias("pivot"), F.col("leader").alias("b")), "pivot").select("a", "b")
    return inside.unionByName(between).distinct()


def _open_pairs(labelled: DataFrame, shared: DataFrame) -> DataFrame:
    """All pairs of sets in different components that may still link.

    Sets of one group share their first shingle, posted by others or not: a
    group that is in several components meets itself under its own digest.
    """
    units = labelled.select("group", "component").distinct()
    divided = labelled.groupBy("group").agg(F.first("size").alias("size"), F.min("component").alias("first"), F.max("component").alias("last")).where("first <> last")
    itself = divided.select(F.col("group").alias("shingle"), "group", "size", F.lit(0).alias("place"))
    rows = shared.unionByName(itself).join(units, "group")
    counts = rows.groupBy("shingle", "component").count()
    # The component most frequent at a shingle is never paired with itself.
    main = counts.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"))
    rows = rows.join(main.where("components > 1").drop("components"), "shingle")
    columns = ("group", "component", "size", "place")
    a = rows.where("component <> main").select("shingle", *(F.col(c).alias(f"{c}_a") for c in columns))
    b = rows.select("shingle", *(F.col(c).alias(f"{c}_b") for c in columns), (F.col("component") == F.col("main")).alias("is_main"))
    once = F.col("is_main") | (F.col("component_a") < F.col("component_b"))
    enough = _enough("size_a", "place_a", "size_b", "place_b")
    pairs = a.join(b, "shingle").where((F.col("component_a") != F.col("component_b")) & once & enough)
    pairs = pairs.select("group_a", "component_a", "group_b", "component_b").distinct()
    for side in "ab":
        members = labelled.select(F.col("group").alias(f"group_{side}"), F.col("component").alias(f"component_{side}"), F.col("set").alias(side))
        pairs = pairs.join(members, [f"group_{side}", f"component_{side}"])
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_key, kept`` of each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to; rows without
    an id link like others but give no component its id.  Documents
    without words link with nothing.  ``kept`` marks one text of each
    component; ``text_key`` tells apart documents that share an id.
    """
    session.shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    frequent = frequent_shingles(docs)
    described = describe(docs, frequent).checkpoint()
    least = F.min(_row()).alias("least")
    sets = described.where("size > 0").groupBy("set").agg(least, F.first("group").alias("group"), F.first("size").alias("size"))
    sets = sets.select("set", "group", "size", "least.doc_id", "least.text_key").checkpoint()
    # A group posts a quarter of its shingles, each once, so no shingle has more
    # than a small part of the rows.
    here = Window.partitionBy("shingle")
    posted = postings(docs, frequent).select("*", F.min("group").over(here).alias("first"), F.max("group").over(here).alias("last"))
    shared = posted.where("first <> last").drop("first", "last").distinct().checkpoint()
    links = _verify(_central_pairs(sets, shared), sets, docs).checkpoint()
    more = _verify(_open_pairs(_label(sets, links).checkpoint(), shared), sets, docs).checkpoint()
    labelled = _label(sets, links.unionByName(more)).checkpoint()
    places = labelled.join(labelled.groupBy("component").agg(least), "component").select("set", "least")
    found = described.withColumn("set", F.when(F.col("size") > 0, F.col("set"))).join(places, "set", "left")
    return found.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        "text_key",
        F.coalesce(F.col("least") == _row(), F.lit(True)).alias("kept"),
    )


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and similarity component of every document."""
    return link_documents(corpus.read(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each component: the one with the smallest id.  Of
    repeated rows, one stays; documents without words all stay."""
    session.prepare(spark)
    gone = link_documents(docs).where("not kept").select("doc_id", "text_key").distinct()
    # The documents' own columns are set apart, whatever their names.
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct(*docs.columns).alias("document"))
    return keyed.join(gone, _same_row(keyed, gone), "left_anti").dropDuplicates(["doc_id", "text_key"]).select("document.*")
