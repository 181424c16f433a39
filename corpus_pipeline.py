"""From raw documents to training sequences.

Each stage gets the documents that the stage before it kept: texts in a
recognised language, without toxic ones, one of each group of near
duplicates, packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaharvest import session
from metaharvest.llm import corpus, jaccard_join, language_id, packing, toxicity

#: Name and function ``(spark, docs, folder) -> DataFrame`` of each stage.
STAGES = [
    ("identify_language", language_id.keep_identified),
    ("drop_toxic", toxicity.drop_toxic),
    ("drop_near_duplicates", jaccard_join.keep_one_of_each),
    ("pack", packing.pack_kept),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a corpus folder; each stage's result is
    written to the shared folder and read again by the next."""
    docs = corpus.read(spark, folder, "documents")
    for name, stage in STAGES:
        path = session.new_location(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
