"""Resumption-token chains.

A list request is answered page by page: every page carries a resumption
token, and the next page is the one fetched with that token.  Landed pages
are unordered (retries and repeated landings included), so the page order
has to be rebuilt by following tokens from the first page.

Following a chain one page per step would take as many Spark jobs as the
longest chain has pages, and grouping a whole request into one task would
put a huge list on one executor.  Instead the successor pointers are
composed by doubling (``J_k(u)`` = the page ``2^k`` steps after ``u``,
with the number of items in between), and the pages of each chain are
then enumerated from its first page in ``log2(L)`` expansion rounds.  Every
round is an equi-join on page ids, distributed over all requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaharvest import session

STATUS_COMPLETE = "complete"
STATUS_EMPTY = "empty_stop"
STATUS_LOOP = "loop"
STATUS_BROKEN = "broken"

# Doubling rounds between two lineage cuts.
CHECKPOINT_EVERY = 3


def follow(starts: DataFrame, steps: DataFrame, longest: int) -> DataFrame:
    """Every page reached from the first page of each chain.

    ``starts`` holds ``chain`` and its first ``page``; ``steps`` holds for each
    page its ``next_page`` (null at the end) and its number of ``items``; no
    chain has more than ``longest`` different pages.  Returns ``chain, page,
    position, items_before, loop_at``: a chain that comes back to a page ends
    before it, with ``loop_at`` set to the position where that happened.
    """
    # Positions 0 .. 2^(levels+1)-1 are enumerated; a chain revisits a page
    # at the latest at position ``longest``, so that range must exceed it.
    levels = max(0, int(longest).bit_length() - 1)

    # jumps[k]: page 2^k steps ahead and the items on the 2^k pages from here.
    jump = steps.select("page", F.col("next_page").alias("to"), F.col("items").cast("long")).where(F.col("to").isNotNull())
    jumps = [jump]
    for level in range(1, levels + 1):
        prev = jumps[-1]
        jump = prev.alias("a").join(prev.alias("b"), F.col("a.to") == F.col("b.page")).select(
            F.col("a.page").alias("page"), F.col("b.to").alias("to"), (F.col("a.items") + F.col("b.items")).alias("items")
        )
        # Each level joins the previous one twice; cutting the lineage every
        # few levels keeps plans small without a checkpoint per round.
        if level % CHECKPOINT_EVERY == 0 or level == levels:
            jump = jump.checkpoint()
            if jump.isEmpty():  # all chains are shorter than this
                break
        jumps.append(jump)

    # Enumerate each chain from its first page, highest jump first.
    none = F.lit(0).cast("long")
    path = starts.select("chain", "page", none.alias("position"), none.alias("items_before"))
    for k in range(len(jumps) - 1, -1, -1):
        moved = path.join(jumps[k], "page").select(
            "chain",
            F.col("to").alias("page"),
            (F.col("position") + F.lit(1 << k)).alias("position"),
            (F.col("items_before") + F.col("items")).alias("items_before"),
        )
        path = path.unionByName(moved)
        if k % CHECKPOINT_EVERY == 0:
            path = path.checkpoint()

    # Cut each chain before the first page it revisits.
    first_seen = path.groupBy("chain", "page").agg(F.min("position").alias("first"))
    repeats = path.join(first_seen, ["chain", "page"]).where(F.col("position") > F.col("first"))
    cut = repeats.groupBy("chain").agg(F.min("position").alias("loop_at"))
    path = path.join(cut, "chain", "left")
    return path.where(F.col("loop_at").isNull() | (F.col("position") < F.col("loop_at")))


def chain_pages(pages: DataFrame) -> DataFrame:
    """Order the pages of every request chain.

    ``pages`` holds the usable pages, one row per page: ``request_id``,
    ``response_id``, ``request_token`` (token sent, null for the first
    page), ``fetched_at``, ``token`` (token returned) and ``item_count``.
    Where several pages answer the same token, the earliest fetched (then
    the smallest response_id) is taken.

    Returns ``request_id, page_no, response_id, item_count, items_before,
    chain_status``: one row per page of each chain that has a first page,
    ``items_before`` being the number of list items on earlier pages.
    """
    spark = pages.sparkSession
    session.shared_dir(spark)
    answers = (
        pages.groupBy("request_id", "request_token")
        .agg(
            F.min_by(
                F.struct("response_id", "token", "item_count"), F.struct("fetched_at", "response_id")
            ).alias("a")
        )
        .select("request_id", "request_token", "a.response_id", "a.token", "a.item_count")
    )

    # One step: where the page leads, or why it stops.
    targets = answers.where(F.col("request_token").isNotNull()).select(
        "request_id", F.col("request_token").alias("token"), F.col("response_id").alias("next_id")
    )
    continues = (F.col("item_count") > 0) & F.col("token").isNotNull() & (F.col("token") != "")
    step = answers.join(targets, ["request_id", "token"], "left")
    step = step.select(
        "request_id",
        "request_token",
        "response_id",
        "item_count",
        F.when(continues, F.col("next_id")).alias("next_id"),
        F.when(F.col("item_count") == 0, F.lit(STATUS_EMPTY))
        .when(F.col("token").isNull() | (F.col("token") == ""), F.lit(STATUS_COMPLETE))
        .when(F.col("next_id").isNull(), F.lit(STATUS_BROKEN))
        .alias("stop"),
    ).checkpoint()

    path = follow(
        step.where(F.col("request_token").isNull()).select(F.col("request_id").alias("chain"), F.col("response_id").alias("page")),
        step.select(F.col("response_id").alias("page"), F.col("next_id").alias("next_page"), F.col("item_count").alias("items")),
        step.groupBy("request_id").count().agg(F.max("count")).first()[0] or 0,
    )
    path = path.withColumnsRenamed({"chain": "request_id", "page": "response_id", "position": "pos"})
    path = path.join(step.select("response_id", "item_count", "stop"), "response_id")

    last = path.groupBy("request_id").agg(F.max_by("stop", "pos").alias("last_stop"), F.max("loop_at").alias("loop_at"))
    status = last.select(
        "request_id",
        F.when(F.col("loop_at").isNotNull(), F.lit(STATUS_LOOP)).otherwise(F.col("last_stop")).alias("chain_status"),
    )
    out = path.join(status, "request_id")
    return out.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("page_no"),
        "response_id",
        F.col("item_count").cast("int").alias("item_count"),
        "items_before",
        "chain_status",
    )
