"""Answers of repositories, taken from recorded exchanges.

A read of a repository is a set of requests, each answered page by page.
Fetching lands every exchange (a request sent and what came back) as a row;
this module finds out afterwards, for any number of repositories in one job,
which rows answer which request, in which order, and whether the answer is
complete.  Reading from landed rows means that a lost task never sends a
request twice, and that a read either succeeds as a whole or reports why not.

Equal requests to one repository are attempts at the same thing.  An attempt
fails unless it brings a well-formed page with HTTP status 200; the first one
that does not fail is the answer, if it is among the allowed attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from metaharvest import session
from metaharvest.functions.xmldoc import EMPTY_ERROR_CODES
from metaharvest.operators.chains import follow
from metaharvest.sources import pages as P

#: What a first request sends; one that follows a token sends only verb and token.
ARGUMENTS = ("metadata_prefix", "setspec", "from_arg", "until_arg", "identifier")
#: Attempts after the first one.
RETRIES = 3

UNANSWERED = "request not answered"
REPEATED = "resumption token repeated"


def requests(rows: DataFrame, source: Column, verb: Column, **arguments: Column) -> DataFrame:
    """Requests to ``source``; arguments not given are not sent.  Other
    columns of ``rows`` are kept and may identify the request."""
    none = F.lit(None).cast("string")
    sent = [arguments.get(name, none).alias(name) for name in ARGUMENTS]
    return rows.select("*", source.alias("source"), verb.alias("verb"), *sent)


def _key(source: str, verb: str, token: str, *arguments: str) -> Column:
    """A request as text; arguments that were not sent are left out."""
    return F.to_json(F.struct(F.col(source).alias("source"), F.col(verb).alias("verb"), F.col(token).alias("token"), *arguments))


def answers(asked: DataFrame, exchanges: DataFrame, want: str, request: str = "request_id") -> tuple[DataFrame, DataFrame]:
    """The items that answer each request and how each request ended.

    ``asked`` comes from ``requests`` and has a unique column ``request``.
    ``exchanges`` has ``source``, ``verb``, the arguments, ``request_token``,
    ``http_status``, ``body`` and ``exchange_id``, which is unique and gives the
    order of attempts.  ``want`` names the kind of items.

    Returns the items, with ``request``, ``page_no`` and ``number`` (from 1, in
    order of arrival), and one row per request with ``code``, the protocol
    error it met, and ``failure``, null if the answer is complete.  Errors that
    mean "nothing to return" are no failures.  Items of failed requests are
    included, so that callers can decide what a failure takes with it.
    """
    spark = exchanges.sparkSession
    sources = asked.select("source", "verb").distinct()
    path = session.new_location(spark, "exchanges")
    landed = exchanges.join(sources, ["source", "verb"], "left_semi").withColumnRenamed("verb", "asked_verb")
    P.parse_pages(landed, want).write.parquet(path)
    landed = spark.read.parquet(path).drop("verb").withColumnRenamed("asked_verb", "verb")

    # The answer to each request: its first good attempt.
    good = (F.col("http_status") == 200) & F.col("well_formed")
    attempts = Window.partitionBy("key").orderBy("exchange_id")
    tried = landed.drop("items").withColumn("key", _key("source", "verb", "request_token", *ARGUMENTS))
    tried = tried.withColumn("attempt", F.row_number().over(attempts)).withColumn("goods", F.count_if(good).over(attempts))
    answered = tried.where(good & (F.col("goods") == 1) & (F.col("attempt") <= 1 + RETRIES)).select(
        "key", "source", "verb", F.col("exchange_id").alias("page"), "has_error", "error_code", "item_count",
        F.when(~F.col("has_error") & (F.col("token") != ""), F.col("token")).alias("token"),
    )
    steps = answered.withColumn("next", F.when(F.col("token").isNotNull(), _key("source", "verb", "token"))).alias("a").join(
        answered.select(F.col("key").alias("next"), F.col("page").alias("next_page")), "next", "left"
    )
    steps = steps.select(
        "key", "source", "verb", "page", "next_page", F.col("item_count").alias("items"),
        F.when(F.col("has_error"), F.col("error_code")).alias("code"),
        F.when(F.col("next").isNotNull() & F.col("next_page").isNull(), F.lit(UNANSWERED))
        .when(F.col("has_error") & ~F.coalesce(F.col("error_code").isin(*EMPTY_ERROR_CODES), F.lit(False)),
              F.concat(F.lit("protocol error "), F.coalesce("error_code", F.lit("without a code"))))
        .alias("failure"),
    ).checkpoint()

    sent = asked.withColumn("request_token", F.lit(None).cast("string"))
    sent = sent.select(F.col(request).alias("chain"), _key("source", "verb", "request_token", *ARGUMENTS).alias("key"))
    starts = sent.join(steps.select("key", "page"), "key").select("chain", "page")
    longest = steps.groupBy("source", "verb").count().agg(F.max("count")).first()[0] or 0
    reached = follow(starts, steps, longest).checkpoint()

    ends = reached.join(steps.select("page", "code", "failure"), "page").groupBy("chain").agg(
        F.max_by(F.struct("code", "failure"), "position").alias("end"), F.max("loop_at").alias("loop_at")
    )
    outcomes = sent.join(ends, "chain", "left").select(
        F.col("chain").alias(request),
        F.col("end.code").alias("code"),
        F.when(F.col("end").isNull(), F.lit(UNANSWERED))
        .when(F.col("loop_at").isNotNull(), F.lit(REPEATED))
        .otherwise(F.col("end.failure"))
        .alias("failure"),
    )
    items = landed.select(F.col("exchange_id").alias("page"), F.explode("items").alias("item"))
    items = reached.join(items, "page").select(
        F.col("chain").alias(request),
        (F.col("position") + 1).cast("int").alias("page_no"),
        (F.col("items_before") + F.col("item.position")).cast("int").alias("number"),
        "item.*",
    )
    return items, outcomes
