"""Corpus stages keep what they cannot judge and leave columns alone.
All texts and vectors are made up for the tests."""

from __future__ import annotations

from metaharvest import tables
from metaharvest.llm import jaccard_join, language_id, toxicity, vector_links


def test_stages_without_anything_to_learn_from_keep_all_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"some words of text {i}", None) for i in range(5)], "doc_id long, text string, lang string")
    docs.write.parquet(tables.table_path(str(tmp_path), "documents"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(tables.table_path(str(tmp_path), "labels"))
    for stage in (language_id.keep_identified, toxicity.drop_toxic):
        assert stage(spark, docs, str(tmp_path)).count() == 5
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_columns_of_documents_survive_near_duplicate_removal(spark):
    rows = [(1, "a b c d e f g", "mine"), (2, "a b c d e f g", "copy"), (3, "h i j k l m n", "other"), (4, None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    kept = jaccard_join.keep_one_of_each(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2], rows[3]]


def test_vectors_of_every_length_link(spark):
    rows = [(i, [1.0, float(i), 2.0]) for i in range(4)] + [(10, [1.0, 2.0]), (11, [2.0, 4.0]), (12, [-1.0, 0.0]), (13, None)]
    found = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    links = {row.vec_id: (row.n_links, row.component_id) for row in found.collect()}
    assert links[10] == links[11] == (1, 10)
    assert links[12] == (0, 12) and links[13] == (0, 13) and len(links) == 8
