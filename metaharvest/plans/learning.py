"""Learned reports: subject class, record language and volume anomalies.

Models are Spark ML pipelines (hashed token or character-trigram counts
and multinomial naive Bayes) trained on the labelled part of the data and
applied to the rest; training is one distributed count aggregation and
scoring runs on the executors.  Every model also reports
its accuracy on a held-out split (records chosen by a hash of their
identifier, so the split is stable).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import tables
from metaharvest.functions import payload
from metaharvest.functions.identifiers import strip_whitespace
from metaharvest.plans import harvest
from metaharvest.sources import feed

# Held-out share of the labelled records, by identifier hash.
HOLDOUT_PERCENT = 20


def _holdout(identifier: F.Column) -> F.Column:
    return F.abs(F.xxhash64(identifier)) % 100 < HOLDOUT_PERCENT


def _text(dc: str = "dc") -> F.Column:
    parts = [
        F.array_join(F.coalesce(F.col(f"{dc}.titles"), F.array().cast("array<string>")), " "),
        F.array_join(F.coalesce(F.col(f"{dc}.subjects"), F.array().cast("array<string>")), " "),
        F.array_join(F.coalesce(F.col(f"{dc}.descriptions"), F.array().cast("array<string>")), " "),
    ]
    return F.concat_ws(" ", *parts)


def _max_probability(prob: F.Column) -> F.Column:
    from pyspark.ml.functions import vector_to_array

    return F.array_max(vector_to_array(prob))


# ------------------------------------------------------------ subject class


def top_level_class(sets: F.Column) -> F.Column:
    """The first top-level ``ddc`` class among a record's sets
    (``ddc:900:940`` gives ``ddc:900``); null when it has none."""
    ddc = F.filter(F.coalesce(sets, F.array().cast("array<string>")), lambda s: s.startswith("ddc:"))
    first = F.try_element_at(ddc, F.lit(1))
    return F.when(first.isNotNull(), F.concat(F.lit("ddc:"), F.split(first, ":", -1)[1]))


def _current_dc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Live records of the local copy merged with the change feed, with
    parsed Dublin Core."""
    merged = harvest.current_snapshot(spark, folder)
    with_dc = merged.where(F.col("content").isNotNull()).withColumn("dc", payload.dublin_core("content"))
    return with_dc.where(F.col("dc.well_formed"))


def _fit(labelled: DataFrame, stages: list):
    """Index the labels, then fit the feature and model stages.

    The labelled frame is persisted first: feature statistics and every
    optimiser iteration pass over it, and the payload parsing behind it
    should run once.  Returns ``(model, indexer)``; the model scores rows
    without a label, as the label indexer is not part of it.
    """
    data = labelled.persist()
    indexer = StringIndexer(inputCol="label_text", outputCol="label").fit(data)
    model = Pipeline(stages=stages).fit(indexer.transform(data))
    data.unpersist()
    return model, indexer


def _subject_stages() -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(modelType="multinomial", smoothing=1.0),
    ]


def _subject_data(spark: SparkSession, folder: str) -> DataFrame:
    recs = _current_dc_records(spark, folder)
    return recs.select("identifier", "repo_id", _text().alias("text"), top_level_class(F.col("sets")).alias("label_text"))


def classify_subject_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted top-level subject class for live records without one,
    learned from records whose sets carry a ``ddc`` class."""
    data = _subject_data(spark, folder)
    labelled = data.where(F.col("label_text").isNotNull())
    model, indexer = _fit(labelled, _subject_stages())
    labels = indexer.labels
    unlabelled = data.where(F.col("label_text").isNull())
    scored = model.transform(unlabelled)
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "identifier",
        "repo_id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_class"),
        _max_probability(F.col("probability")).alias("probability"),
    )


def subject_class_accuracy(spark: SparkSession, folder: str) -> float:
    """Accuracy of the subject-class model on held-out labelled records."""
    data = _subject_data(spark, folder).where(F.col("label_text").isNotNull())
    train = data.where(~_holdout(F.col("identifier")))
    test = data.where(_holdout(F.col("identifier")))
    model, indexer = _fit(train, _subject_stages())
    scored = model.transform(indexer.setHandleInvalid("skip").transform(test))
    row = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    return float(row["acc"] or 0.0)


# ------------------------------------------------------------ language


def _language_data(spark: SparkSession, folder: str) -> DataFrame:
    live = feed.live_dublin_core(spark, folder)
    text = F.concat_ws(
        " ",
        F.array_join(F.coalesce("dc.titles", F.array().cast("array<string>")), " "),
        F.array_join(F.coalesce("dc.descriptions", F.array().cast("array<string>")), " "),
    )
    return live.select(
        "identifier",
        "repo_id",
        F.lower(text).alias("text"),
        F.lower(strip_whitespace(F.try_element_at("dc.languages", F.lit(1)))).alias("label_text"),
    )


def _language_stages() -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="chars", pattern="", gaps=True, toLowercase=True),
        NGram(n=3, inputCol="chars", outputCol="trigrams"),
        HashingTF(inputCol="trigrams", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(modelType="multinomial", smoothing=0.5),
    ]


def detect_record_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of live Dublin Core records without a language
    element, from character trigrams of title and description, trained on
    records that have one."""
    data = _language_data(spark, folder)
    labelled = data.where(F.col("label_text").isNotNull() & (F.col("label_text") != ""))
    model, indexer = _fit(labelled, _language_stages())
    labels = indexer.labels
    unlabelled = data.where(F.col("label_text").isNull() | (F.col("label_text") == ""))
    scored = model.transform(unlabelled)
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "identifier",
        "repo_id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_language"),
        _max_probability(F.col("probability")).alias("probability"),
    )


def language_accuracy(spark: SparkSession, folder: str) -> float:
    """Accuracy of the language model on held-out records with a language."""
    data = _language_data(spark, folder).where(F.col("label_text").isNotNull() & (F.col("label_text") != ""))
    model, indexer = _fit(data.where(~_holdout(F.col("identifier"))), _language_stages())
    scored = model.transform(indexer.setHandleInvalid("skip").transform(data.where(_holdout(F.col("identifier")))))
    row = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    return float(row["acc"] or 0.0)


# ------------------------------------------------------------ volume anomalies


def harvest_volume_anomalies(spark: SparkSession, folder: str, threshold: float = 3.5, sparse: float = 5.0) -> DataFrame:
    """Days or weeks in which a repository's change volume departs from its
    normal pattern.

    Arrivals are laid on a grid of all days from the repository's first
    arrival to the last day of the whole feed, so a repository that went
    silent shows as such.  Repositories with fewer than ``sparse`` changes a
    day are judged by whole weeks, as single days say little about them.  The
    normal level is the median per repository (and weekday), with the median
    absolute deviation as spread; both ignore the outliers being looked for.
    Robust scores beyond ``threshold`` are flagged as ``spike`` (mass
    re-stamping, bulk loads) or ``drop`` (outages).  ``day`` is the first of
    the ``days`` days judged; error pages landed in them are reported too.
    """
    changes = feed.changes(spark, folder).select("repo_id", F.to_date("received_at").alias("day"))
    daily = changes.groupBy("repo_id", "day").agg(F.count(F.lit(1)).alias("changes"))
    pages = (
        tables.read(spark, folder, "oai_responses")
        .dropDuplicates(["response_id"])
        .select("request_id", F.to_date("fetched_at").alias("day"), (F.col("http_status") != 200).alias("failed"))
        .join(tables.read(spark, folder, "harvest_requests").select("request_id", "repo_id"), "request_id")
        .groupBy("repo_id", "day")
        .agg(F.count_if("failed").alias("failed_pages"))
    )
    span = daily.groupBy("repo_id").agg(F.min("day").alias("d0"), F.sum("changes").alias("total"))
    span = span.withColumn("d1", changes.agg(F.max("day")).scalar())
    weekly = F.col("total") < sparse * (F.date_diff("d1", "d0") + 1)
    grid = span.select("repo_id", weekly.alias("weekly"), F.explode(F.sequence("d0", "d1")).alias("day"))
    full = grid.join(daily, ["repo_id", "day"], "left").join(pages, ["repo_id", "day"], "left")
    first_day = F.when(F.col("weekly"), F.trunc("day", "week")).otherwise(F.col("day"))
    full = full.groupBy("repo_id", "weekly", first_day.alias("first_day")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum(F.coalesce("changes", F.lit(0))).alias("changes"),
        F.sum(F.coalesce("failed_pages", F.lit(0))).alias("failed_pages"),
    )
    full = full.where("not weekly or days = 7").withColumn("weekday", F.when(F.col("weekly"), 0).otherwise(F.dayofweek("first_day")))
    med = full.groupBy("repo_id", "weekday").agg(F.percentile_approx("changes", 0.5, 10000).alias("median"))
    dev = full.join(med, ["repo_id", "weekday"]).withColumn("absdev", F.abs(F.col("changes") - F.col("median")))
    mad = dev.groupBy("repo_id", "weekday").agg(F.percentile_approx("absdev", 0.5, 10000).alias("mad"))
    scored = dev.join(mad, ["repo_id", "weekday"]).withColumn(
        "score", (F.col("changes") - F.col("median")) / (F.col("mad") * F.lit(1.4826) + F.lit(1.0))
    )
    return scored.where(F.abs("score") > threshold).select(
        "repo_id",
        F.col("first_day").alias("day"),
        "changes",
        F.col("median").cast("double").alias("expected"),
        "score",
        F.when(F.col("score") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("kind"),
        "failed_pages",
        "days",
    )
