"""Writers: what a job writes reads back as exactly what it computed."""

from __future__ import annotations

import os
import tempfile

import pytest

from metaharvest.plans import catalog, harvest, ingest, local_copy, page_reports
from tests.compare import rows_of_spark


def _fresh():
    return tempfile.mkdtemp(prefix="run-write-")


def test_new_version_never_overwrites(spark, sf001):
    root = _fresh()
    merged = harvest.harvest_upsert(spark, sf001)
    path = harvest.write_version(merged, root, "1")
    assert rows_of_spark(spark.read.parquet(path)) == rows_of_spark(merged)
    with pytest.raises(Exception):
        harvest.write_version(merged, root, "1")


def test_set_slices_and_repository_tables(spark, sf001):
    slices = local_copy.import_sets(spark, sf001)
    path = os.path.join(_fresh(), "sets")
    local_copy.write_set_slices(slices, path)
    back = spark.read.parquet(path).select(*slices.columns)
    assert rows_of_spark(back) == rows_of_spark(slices)
    imported = page_reports.import_repository(spark, sf001)
    path = os.path.join(_fresh(), "repos")
    page_reports.write_repository_tables(imported, path)
    assert rows_of_spark(spark.read.parquet(path).select(*imported.columns)) == rows_of_spark(imported)


def test_ingest_writes_clean_rows_and_quarantine(spark, sf001):
    path = _fresh()
    ingest.write_ingested(spark, sf001, path)
    clean = spark.read.parquet(os.path.join(path, "records"))
    bad = spark.read.parquet(os.path.join(path, "quarantine"))
    counts = ingest.ingest_counts(spark, sf001).first()
    assert clean.count() == counts.clean and bad.count() == counts.rejected
    assert set(clean.columns) >= {"change_id", "repo_id", "day"}


def test_discovery_tables(spark, sf001):
    paths = catalog.write_discovery_tables(spark, sf001, _fresh())
    assert set(paths) == {"identity", "sets", "formats"}
    assert spark.read.parquet(paths["sets"]).count() == page_reports.list_sets(spark, sf001).count()
