"""Distributed graph operators: connected components and root finding.

Both run as a short sequence of joins and grouped aggregates over edge
tables, with lineage cut by ``checkpoint()`` each round (the checkpoint
folder is the session's shared ``spark.checkpoint.dir``).  No vertex
neighbourhood is ever collected into one task: a value shared by millions
of records is reduced by a partial-aggregating ``min``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaharvest import session


def connected_components(edges: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """Components of the bipartite graph node -- value.

    ``edges`` holds (``node``, ``value``) pairs.  Returns one row per node
    with ``component`` = the smallest node id of its component.  Each round
    spreads the minimum label node -> value -> node (two grouped ``min``s)
    and then shortcuts labels through the label of the label (pointer
    jumping), which shortens long chains exponentially.  Rounds go on until
    no label changes, however long the chains are.
    """
    spark = edges.sparkSession
    session.shared_dir(spark)
    e = edges.select(F.col(node).alias("n"), F.col(value).alias("v")).distinct().checkpoint()
    labels = e.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    while True:
        via_value = e.join(labels, "n").groupBy("v").agg(F.min("label").alias("vl"))
        spread = e.join(via_value, "v").groupBy("n").agg(F.min("vl").alias("label"))
        jumped = spread.alias("a").join(
            spread.select(F.col("n").alias("ln"), F.col("label").alias("ll")), F.col("a.label") == F.col("ln"), "left"
        )
        new = jumped.select("n", F.least(F.col("label"), F.coalesce(F.col("ll"), F.col("label"))).alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "n").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def follow_to_root(links: DataFrame) -> DataFrame:
    """Follow ``child -> parent`` links to the top.

    ``links`` has one row per node with a resolved parent (``child``,
    ``parent``).  Returns ``child``, ``root`` (the last node reached) and
    ``depth`` (links followed); nodes on or leading into a cycle get a null
    root and depth 0.  Pointers are doubled each round (a node's pointer
    jumps to its pointer's pointer), so a chain of length L needs log2(L)
    rounds.  A round that brings no node to its root shows that all open
    ones lead into cycles.
    """
    session.shared_dir(links.sparkSession)
    state = links.select("child", F.col("parent").alias("ptr"), F.lit(1).cast("long").alias("depth")).checkpoint()
    before, open_nodes = None, state.count()
    while open_nodes and open_nodes != before:
        onward = state.select(F.col("child").alias("ptr"), F.col("ptr").alias("next"), F.col("depth").alias("more"))
        state = state.join(onward, "ptr", "left").select(
            "child",
            F.coalesce("next", "ptr").alias("ptr"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("open"),
        ).checkpoint()
        before, open_nodes = open_nodes, state.where("open").count()
    if before is None:
        return state.select("child", F.col("ptr").alias("root"), F.col("depth").cast("int").alias("depth"))
    return state.select(
        "child",
        F.when(~F.col("open"), F.col("ptr")).alias("root"),
        F.when(F.col("open"), 0).otherwise(F.col("depth")).cast("int").alias("depth"),
    )
