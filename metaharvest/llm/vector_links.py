"""Near-duplicate embeddings by NN-descent.

A neighbour graph starts from several orders of the vectors, each sorted by
the side of random planes on which they lie, so that close vectors come
close to each other.  It is refined by comparing each vector with the
neighbours of its neighbours until that adds nothing, and judged by comparing
a bounded set of query vectors with all rows: while links are missed, further
orders are added.  If that does not suffice, all vectors are compared.

Links are pairs with a cosine of ``SIMILAR`` or more.  Equal vectors are
searched as one.  A neighbour list that is full of links goes on below
``SIMILAR``, and all vectors that links connect within a block stay connected,
so dense groups do not hide their links to others.  Links are then counted
within each connected component, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaharvest import session
from metaharvest.llm import corpus
from metaharvest.operators import graph

SIMILAR = 0.95
#: Neighbours with a cosine from here on are followed: two vectors that link
#: with a third one are at least this similar.
FOLLOWED = 2 * SIMILAR**2 - 1
ORDERS = 12
NEIGHBOURS = 10
#: Vectors compared with each other at a time.
BLOCK = 512
#: Audit: number of query vectors, and the share of their links to be found,
#: on average over their components.
QUERIES = 1000
RECALL = 0.995
MOST_AUDITS = 8


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(rows: DataFrame) -> DataFrame:
    """One row per id with a vector that can be compared: finite and not zero.
    Of several vectors with one id, the largest in array order counts."""
    fine = rows.where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    return fine.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _distinct(vectors: DataFrame) -> DataFrame:
    """Each vector once, with the smallest of its ids and the number of them."""
    return vectors.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))


def _in_orders(vectors: DataFrame, first: int) -> DataFrame:
    """Each vector once per order, with its place in it: the sides of random
    planes as a binary number, then the distance from another plane."""
    planes = max(1, (max(vectors.count(), 2) // (BLOCK // 2)).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(_matrix(batch["embedding"]))
            for order in range(first, first + ORDERS):
                across = np.random.default_rng(order).normal(size=(unit.shape[1], planes + 1))
                side = unit @ across
                place = (side[:, :-1] > 0) @ (2.0 ** np.arange(planes)) + 0.5 + np.arctan(side[:, -1]) / np.pi
                numbers = pa.array(np.full(len(unit), order, np.int32))
                yield pa.RecordBatch.from_arrays([numbers, pa.array(place), batch["vec_id"], batch["embedding"]], names=["order", "place", "vec_id", "embedding"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, "order int, place double, vec_id bigint, embedding array<float>")


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all that ``linked`` connects, at most one from each row."""
    open_rows = np.ones(len(linked), bool)
    children, parents = [], []
    for start in range(len(linked)):
        waiting = [start] if open_rows[start] else []
        open_rows[start] = False
        while waiting:
            parent = waiting.pop()
            found = np.flatnonzero(linked[parent] & open_rows)
            open_rows[found] = False
            children.append(found)
            parents.append(np.full(len(found), parent))
            waiting.extend(found.tolist())
    return np.concatenate(children), np.concatenate(parents)


def _neighbours(ordered: DataFrame) -> DataFrame:
    """``a, b, cosine``: the best neighbours ``b`` of each vector ``a`` among
    those near it in an order, the best ones that do not link, and links that
    connect all that is connected there."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        unit, ids = _unit(_matrix(rows["embedding"].combine_chunks())), rows["vec_id"].to_numpy()
        cosines = unit @ unit.T
        cosines[ids[:, None] == ids[None, :]] = -1
        linked = cosines >= SIMILAR
        best = [np.argsort(-x, axis=1, kind="stable")[:, :NEIGHBOURS] for x in (cosines, np.where(linked, -1, cosines))]
        children, parents = _spanning(linked)
        at = np.concatenate([*(np.repeat(np.arange(len(ids)), x.shape[1]) for x in best), children])
        to = np.concatenate([*(x.ravel() for x in best), parents])
        near = cosines[at, to] >= FOLLOWED
        return pa.RecordBatch.from_arrays([pa.array(ids[at[near]]), pa.array(ids[to[near]]), pa.array(cosines[at, to][near])], names=["a", "b", "cosine"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            while waiting.num_rows >= BLOCK:  # blocks overlap by half
                yield compare(waiting.slice(0, BLOCK))
                waiting = waiting.slice(BLOCK // 2)
        if waiting is not None and waiting.num_rows:
            yield compare(waiting)

    dealt = ordered.repartitionByRange("order", "place", "vec_id").sortWithinPartitions("order", "place", "vec_id")
    return _once(dealt.select("vec_id", "embedding").mapInArrow(run, "a bigint, b bigint, cosine double"))


def _once(edges: DataFrame) -> DataFrame:
    """Each pair once; its cosine can differ in the last digits."""
    return edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))


def _cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    @F.arrow_udf("double")
    def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array((_unit(_matrix(a)) * _unit(_matrix(b))).sum(axis=1)) if len(a) else pa.array([], pa.float64())

    for side in "ab":
        pairs = pairs.join(vectors.select(F.col("vec_id").alias(side), F.col("embedding").alias(f"v_{side}")), side)
    return pairs.select("a", "b", cosine("v_a", "v_b").alias("cosine"))


def _descend(edges: DataFrame, components: DataFrame, vectors: DataFrame) -> DataFrame:
    """New edges from each vector to the neighbours of its neighbours.

    The best links and the best other neighbours of each vector are followed.
    Pairs that links connect already are not compared.
    """
    best = Window.partitionBy("a", F.col("cosine") >= SIMILAR).orderBy(F.desc("cosine"), "b")
    lists = edges.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEIGHBOURS).select("a", "b")
    for side in "ab":
        lists = lists.join(components.select(F.col("vec_id").alias(side), F.col("component").alias(f"in_{side}")), side, "left")
    lists = lists.select("a", "b", F.coalesce("in_a", "a").alias("in_a"), F.coalesce("in_b", "b").alias("in_b")).checkpoint()
    onward = lists.select(F.col("a").alias("by"), F.col("b").alias("to"), F.col("in_b").alias("in_to"))
    further = lists.withColumnRenamed("b", "by").join(onward, "by").where("in_a <> in_to")
    found = further.select("a", F.col("to").alias("b")).distinct().join(edges, ["a", "b"], "left_anti")
    return _cosines(found, vectors).where(F.col("cosine") >= FOLLOWED)


def _components(edges: DataFrame) -> DataFrame:
    links = edges.where(F.col("cosine") >= SIMILAR)
    nodes = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("value"))
    return graph.connected_components(nodes).withColumnRenamed("node", "vec_id")


def audit(vectors: DataFrame, components: DataFrame, turn: int) -> tuple[float, DataFrame]:
    """Search the links of some query vectors, others each turn, in all rows.

    Returns the share of links that lie within one component, averaged over
    the components of the queries so that a large one does not hide the
    others, and links to all components that were missed.
    """
    drawn = vectors.withColumn("draw", F.xxhash64(F.lit(turn), "vec_id"))
    queries = corpus.bounded_sample(drawn, "draw", QUERIES).select("vec_id", "embedding").toArrow()
    ids = queries["vec_id"].to_numpy()
    units = _unit(_matrix(queries["embedding"].combine_chunks())) if len(ids) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(ids):
                others, cosines = batch["vec_id"].to_numpy(), _unit(_matrix(batch["embedding"])) @ units.T
                row, query = np.nonzero((cosines >= SIMILAR) & (others[:, None] != ids))
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(others[row]), pa.array(cosines[row, query])], names=["a", "b", "cosine"])

    pairs = vectors.select("vec_id", "embedding").mapInArrow(run, "a bigint, b bigint, cosine double")
    for side in "ab":
        pairs = pairs.join(components.select(F.col("vec_id").alias(side), F.col("component").alias(f"in_{side}")), side, "left")
        pairs = pairs.withColumn(f"in_{side}", F.coalesce(f"in_{side}", side))
    met = pairs.groupBy("a", "in_a", "in_b").agg(F.max(F.struct("cosine", "b")).alias("best"), F.count("*").alias("links")).checkpoint()
    together = F.sum(F.when(F.col("in_a") == F.col("in_b"), F.col("links")).otherwise(0))
    recall = met.groupBy("in_a").agg((together / F.sum("links")).alias("found")).agg(F.avg("found")).first()[0]
    return 1.0 if recall is None else recall, met.where("in_a <> in_b").select("a", "best.b", "best.cosine")


def _in_block_pairs(places: DataFrame, vectors: DataFrame) -> DataFrame:
    """The vectors of each component, dealt so that any two of them meet in a
    group ``component, i, j`` of bounded size."""
    sizes = places.groupBy("component").agg(F.ceil(F.count("*") / (2 * BLOCK)).cast("int").alias("blocks"))
    rows = places.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.select("vec_id", "component", "block", other.alias("other"))
    rows = rows.select("vec_id", "component", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return rows.join(vectors, "vec_id")


def _compare_all(vectors: DataFrame) -> DataFrame:
    """Links that connect all that is connected, from comparing all vectors."""

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        unit, ids = _unit(np.stack(group["embedding"].to_numpy())), group["vec_id"].to_numpy()
        cosines = unit @ unit.T
        a, b = _spanning(cosines >= SIMILAR)
        return pd.DataFrame({"a": ids[a], "b": ids[b], "cosine": cosines[a, b]})

    dealt = _in_block_pairs(vectors.select("vec_id", F.lit(0).alias("component")), vectors)
    return dealt.groupBy("component", "i", "j").applyInPandas(connect, "a bigint, b bigint, cosine double")


def _count_links(vectors: DataFrame, components: DataFrame) -> DataFrame:
    """Number of links of each vector of a component, counted in block pairs.
    A vector links with its own copies, too."""

    def count(group: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(np.stack(group["embedding"].to_numpy()))
        block, ids = group["block"].to_numpy(), group["vec_id"].to_numpy()
        linked = unit @ unit.T >= SIMILAR
        np.fill_diagonal(linked, True)
        within = group["i"].iloc[0] == group["j"].iloc[0]
        if not within:  # pairs within a block have their own group
            linked &= block[:, None] != block[None, :]
        return pd.DataFrame({"vec_id": ids, "links": linked @ group["copies"].to_numpy() - int(within)})

    counted = _in_block_pairs(components, vectors).groupBy("component", "i", "j").applyInPandas(count, "vec_id bigint, links bigint")
    return counted.groupBy("vec_id").agg(F.sum("links").alias("n_links"))


def link_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of each distinct ``vec_id``.

    ``component_id`` is the smallest id that links lead to, and the vector
    with that id is kept.  Vectors that are missing, zero or not finite link
    with nothing, and vectors of different lengths do not link.
    """
    session.shared_dir(rows.sparkSession)
    rows = rows.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    given = usable(rows).checkpoint()
    lengths = [row[0] for row in given.select(F.size("embedding")).distinct().collect()]
    parts = [_link_length(given.where(F.size("embedding") == length)) for length in lengths or [0]]
    found = rows.select("vec_id").distinct().join(reduce(DataFrame.unionByName, parts), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _link_length(given: DataFrame) -> DataFrame:
    """``vec_id, component, n_links`` of vectors that have the same length."""
    vectors = _distinct(given).checkpoint()
    edges = None
    for turn in range(MOST_AUDITS):
        found = _neighbours(_in_orders(vectors, turn * ORDERS))
        edges = (found if edges is None else _once(edges.unionByName(found))).checkpoint()
        added = True
        while added:
            components = _components(edges)
            further = _descend(edges, components, vectors).checkpoint()
            edges, added = edges.unionByName(further), not further.isEmpty()
        recall, missed = audit(vectors, components, turn)
        edges = edges.unionByName(missed)
        if recall >= RECALL:
            break
    else:
        edges = _compare_all(vectors)
    components = _components(edges) if recall < 1 else components
    counts = _count_links(vectors, components)
    places = vectors.join(components, "vec_id", "left").join(counts, "vec_id", "left").select(
        "embedding", F.coalesce("component", "vec_id").alias("component"), F.coalesce("n_links", F.col("copies") - 1).alias("n_links")
    )
    return given.join(places, "embedding").select("vec_id", "component", "n_links")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link count and near-duplicate component of every embedding."""
    return link_vectors(corpus.read(spark, folder, "embeddings"))
