"""The learned reports: the model pipelines separate clearly separable,
made-up texts, and the reports score every unlabelled record once."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from metaharvest.plans import learning


def _texts(spark):
    rng = random.Random(5)
    vocab = {"en": ["the", "and", "of", "with", "library"], "de": ["der", "und", "mit", "von", "bibliothek"]}
    rows = []
    for i in range(400):
        label = "en" if i % 2 else "de"
        rows.append((f"r{i}", " ".join(rng.choice(vocab[label]) for _ in range(12)), label))
    return spark.createDataFrame(rows, "identifier string, text string, label_text string")


def test_language_model_separates_made_up_languages(spark):
    data = _texts(spark)
    train = data.where(F.abs(F.xxhash64("identifier")) % 100 >= 20)
    test = data.where(F.abs(F.xxhash64("identifier")) % 100 < 20)
    model, indexer = learning._fit(train, learning._language_stages())
    scored = model.transform(indexer.transform(test))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.95


def test_subject_model_separates_made_up_classes(spark):
    data = _texts(spark).withColumn("label_text", F.concat(F.lit("ddc:"), F.col("label_text")))
    model, indexer = learning._fit(data, learning._subject_stages())
    scored = model.transform(indexer.transform(data))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.95


def test_reports_score_unlabelled_records_once(spark, sf001):
    langs = learning.detect_record_language(spark, sf001)
    ids = [r.identifier for r in langs.collect()]
    assert len(ids) == len(set(ids))
    classes = learning.classify_subject_class(spark, sf001).collect()
    assert all(r.predicted_class.startswith("ddc:") for r in classes)
    assert all(0.0 <= r.probability <= 1.0 for r in classes)
