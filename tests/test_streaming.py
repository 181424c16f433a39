"""Streaming jobs: results split over micro-batches and across a restart
equal the batch computation over the whole feed."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from metaharvest import tables
from metaharvest.plans import harvest
from metaharvest.sources import feed
from metaharvest.streaming import harvest_stream
from tests.compare import rows_of_spark


def _landed_store(spark, source, parts):
    """A store whose change feed and pages land as several files.

    Returns the store folder and a function landing the next part."""
    store = tempfile.mkdtemp(prefix="run-store-")
    for name in ("harvested_records", "harvest_requests", "repositories", "repository_sets"):
        shutil.copy(tables.table_path(source, name), tables.table_path(store, name))
    staged = tempfile.mkdtemp(prefix="run-parts-")
    files = {}
    for name, key in (("record_changes", "change_id"), ("oai_responses", "response_id")):
        df = spark.read.parquet(tables.table_path(source, name))
        bounds = df.agg(F.min(key), F.max(key)).first()
        step = (bounds[1] - bounds[0]) // parts + 1
        files[name] = []
        for i in range(parts):
            lo = bounds[0] + i * step
            part = df.where((F.col(key) >= lo) & (F.col(key) < lo + step)).orderBy(key)
            out = os.path.join(staged, f"{name}-{i}")
            part.coalesce(1).write.parquet(out)
            files[name].append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
        os.makedirs(tables.table_path(store, name))

    def land(i):
        # The file source takes files in modification-time order; give the
        # parts increasing times so the feed arrives in change_id order.
        for name, parts_ in files.items():
            target = os.path.join(tables.table_path(store, name), f"part-{i:05d}.parquet")
            shutil.copy(parts_[i], target)
            stamp = 1_700_000_000 + 60 * i
            os.utime(target, (stamp, stamp))

    return store, land


@pytest.fixture(scope="module")
def split_store(spark, sf001):
    store, land = _landed_store(spark, sf001, 3)
    for i in range(3):
        land(i)
    return store, land


def test_harvest_stream_restart_equals_batch(spark, sf001):
    store, land = _landed_store(spark, sf001, 3)
    root = tempfile.mkdtemp(prefix="run-stream-")
    land(0)
    harvest_stream.harvest_stream(spark, store, root=root, max_files_per_trigger=1)
    land(1)
    land(2)
    got = harvest_stream.harvest_stream(spark, store, root=root, max_files_per_trigger=1)
    want = harvest.harvest_upsert(spark, sf001)
    assert rows_of_spark(got.drop("harvested_at")) == rows_of_spark(want)
