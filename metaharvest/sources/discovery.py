"""Discovery of many repositories in one job.

For every repository row the three discovery requests (Identify,
ListSets, ListMetadataFormats) are issued by the page fetcher, token
chains included, and the landed pages are parsed into identity facts,
sets and formats.  Repositories are fetched in parallel; a repository
without a usable answer simply contributes no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaharvest.sources import pages as P
from metaharvest.sources.fetch import Fetch, fetch_requests

DISCOVERY_VERBS = ("Identify", "ListSets", "ListMetadataFormats")


def discovery_requests(repositories: DataFrame) -> DataFrame:
    """One request row per repository and discovery verb."""
    verbs = F.array(*[F.lit(v) for v in DISCOVERY_VERBS])
    rows = repositories.select("repo_id", F.posexplode(verbs).alias("_v", "verb"))
    none = F.lit(None).cast("string")
    return rows.select(
        (F.col("repo_id") * len(DISCOVERY_VERBS) + F.col("_v")).alias("request_id"),
        "repo_id",
        "verb",
        none.alias("metadata_prefix"),
        none.alias("setspec"),
        none.alias("from_arg"),
        none.alias("until_arg"),
        none.alias("identifier"),
    )


def discover(repositories: DataFrame, fetch: Fetch | None = None, backoff_s: float = 1.0) -> dict[str, DataFrame]:
    """Identity facts, sets and formats of every repository.

    Returns ``{"identity", "sets", "formats"}`` DataFrames keyed by
    ``repo_id``; the landed pages are checkpointed once so each list is
    parsed from the same fetch.
    """
    requests = discovery_requests(repositories)
    landed = fetch_requests(requests, repositories, fetch, backoff_s).join(
        requests.select("request_id", "repo_id"), "request_id"
    )
    # Landed pages get an id once; the checkpoint fixes it, and every list
    # below reads the same fetched pages.
    landed = landed.where(F.col("body").isNotNull()).withColumn("response_id", F.monotonically_increasing_id())
    landed = landed.checkpoint()
    out = {}
    for name, want in (("identity", "identify"), ("sets", "sets"), ("formats", "formats")):
        parsed = P.parse_pages(landed.drop("content_type", "error"), want).where(P.is_usable(P.VERBS_OF[want]))
        items = parsed.select("repo_id", "response_id", "fetched_at", F.explode("items").alias("item"))
        out[name] = items.select("repo_id", "response_id", "fetched_at", "item.*")
    out["sets"] = out["sets"].where(F.col("setspec").isNotNull()).groupBy("repo_id", "setspec").agg(
        F.max_by("setname", F.struct("fetched_at", "response_id")).alias("setname")
    )
    out["formats"] = out["formats"].where(F.col("metadata_prefix").isNotNull()).groupBy("repo_id", "metadata_prefix").agg(
        F.max_by("schema", F.struct("fetched_at", "response_id")).alias("schema"),
        F.max_by("metadata_namespace", F.struct("fetched_at", "response_id")).alias("metadata_namespace"),
    )
    out["identity"] = out["identity"].select("repo_id", "position", "name", "description")
    return out
