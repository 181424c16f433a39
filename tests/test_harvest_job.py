"""The harvest job on a small store made up for the test: every window is a
version of its own, and stopping anywhere changes nothing."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from metaharvest import tables
from metaharvest.operators.versioned_copy import VersionedCopy
from metaharvest.plans import harvest
from tests.protocol_replay import timestamp

def day(number, hour=0):
    return dt.datetime(2024, 1, number, hour)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("harvest-store"))
    runs = [
        (1, 1, None, day(1), day(5), True, True),
        (2, 1, "s", day(2), day(5), False, True),
        (3, 1, None, day(1), day(4), True, False),
        (4, 2, None, day(1), day(3), True, True),
        (5, 2, None, day(1), day(3), False, True),
        (6, 1, None, day(3), day(1), True, True),
    ]
    changes = [
        ("a", 1, "2024-01-01", "a1", ["s"]), ("a", 1, "2024-01-03T10:00:00Z", "a3", None), ("b", 1, "2024-01-02", "b2", ["s", "t"]),
        ("b", 1, "2024-01-02T05:00:00Z", "b2 later", ["s"]), ("old", 1, "2024-01-02", "older than the copy", ["s"]),
        (None, 1, "2024-01-02", "no identifier", None), ("c", 1, "2024-01-04 23:59:59", "c4", None), ("d", 1, "no date", "d", None),
        ("e", 2, "2024-01-02", "e2", None), ("b", 1, "2024-01-02", "b2", ["s", "t"]),
    ]
    stored = [("old", 1, "kept", None, day(9)), ("a", 1, "a0", None, day(1) - dt.timedelta(days=9))]
    written = {
        "harvest_runs": spark.createDataFrame(
            [(r, repo, "oai_dc", spec, "1 day", a, b, create, keyed) for r, repo, spec, a, b, create, keyed in runs],
            "run_id long, repo_id long, metadata_prefix string, setspec string, page_size string, start_date timestamp_ntz, "
            "end_date timestamp_ntz, create_table boolean, keyed boolean",
        ),
        "record_changes": spark.createDataFrame(
            [(i, ident, repo, stamp, "oai_dc", sets, i % 4 == 1, text, day(20)) for i, (ident, repo, stamp, text, sets) in enumerate(changes)],
            "change_id long, identifier string, repo_id long, datestamp string, metadata_prefix string, sets array<string>, "
            "deleted boolean, content string, received_at timestamp_ntz",
        ),
        "harvested_records": spark.createDataFrame(
            [(ident, repo, text, sets, stamp, "oai_dc", False, day(10)) for ident, repo, text, sets, stamp in stored],
            "identifier string, repo_id long, content string, sets array<string>, datestamp timestamp_ntz, "
            "metadata_prefix string, deleted boolean, harvested_at timestamp_ntz",
        ),
    }
    for name, rows in written.items():
        rows.write.parquet(tables.table_path(folder, name))
    return folder


def replayed(spark, folder, windows):
    """Each run's copy after a number of windows, one window at a time."""
    stored = tables.read(spark, folder, "harvested_records").collect()
    feed = [(timestamp(c.datestamp), c.change_id, c) for c in tables.read(spark, folder, "record_changes").collect() if c.identifier]
    copies = Counter()
    for run in tables.read(spark, folder, "harvest_runs").where("run_id < 5").collect():
        copy = [(s.identifier, s.content, s.deleted) for s in stored if s.repo_id == run.repo_id]
        for i in range(windows):
            start = run.start_date + dt.timedelta(days=i)
            if start + dt.timedelta(days=1) > run.end_date:
                break
            within = sorted(
                (t, n, c) for t, n, c in feed
                if t and start <= t < start + dt.timedelta(days=1) and c.repo_id == run.repo_id and (run.setspec is None or run.setspec in (c.sets or []))
            )
            for _, _, c in within:
                if run.keyed:
                    copy = [row for row in copy if row[0] != c.identifier]
                copy.append((c.identifier, c.content, c.deleted))
        copies.update((run.run_id, *row) for row in copy)
    return copies


def copies_of(spark, root, window=None):
    rows = harvest.harvested_copies(spark, root, window).select("run_id", "identifier", "content", "deleted").collect()
    return Counter(map(tuple, rows))


def test_every_window_is_a_version_and_a_stop_changes_nothing(spark, store, tmp_path):
    stopped, straight = str(tmp_path / "stopped"), str(tmp_path / "straight")
    for commits in (0, 1, 2):
        harvest.run_harvest(spark, store, stopped, max_commits=commits)
    counts = harvest.run_harvest(spark, store, stopped)
    harvest.run_harvest(spark, store, straight)
    assert harvest.run_copies(spark, stopped).versions() == [0, 1, 2, 3, 4]
    for window in range(5):
        expected = replayed(spark, store, window)
        assert copies_of(spark, stopped, window) == expected
        assert copies_of(spark, straight, window) == expected

    # A run may create its copy only if it says so; reversed dates are refused.
    errors = {r.run_id: r.error for r in spark.read.parquet(f"{stopped}/errors").collect()}
    assert set(errors) == {5, 6} and "create_table" in errors[5] and "after" in errors[6]
    totals = {r.run_id: (r.inserted, r.updated) for r in counts.collect() if r.window_from is None}
    assert totals == {1: (2, 3), 2: (1, 1), 3: (6, 0), 4: (1, 0)}


def test_a_change_writes_only_its_bucket(spark, tmp_path):
    schema = "key long, value string"
    copy = VersionedCopy(spark, str(tmp_path), schema, ["key"], buckets=8)
    copy.commit(0, spark.range(100).selectExpr("id as key", "'v0' as value"))
    state = dict.fromkeys(range(100), "v0")
    for version in range(1, 5):
        assert copy.commit(version, spark.createDataFrame([(7, f"v{version}")], schema))
        state[7] = f"v{version}"
    assert not copy.commit(4, spark.createDataFrame([(8, "again")], schema))
    written = [name for name in os.listdir(tmp_path / "changes") if name.startswith("version=00000004")]
    assert [len([b for b in os.listdir(tmp_path / "changes" / name) if b.startswith("bucket=")]) for name in written] == [1]
    assert dict(copy.read().collect()) == state
    # Merging rewrites the one bucket with many changes; older versions stay.
    assert len(copy.compact(most=3)) == 1 and copy.compact(most=3) == []
    assert dict(copy.read().collect()) == state
    assert dict(copy.read(2).collect()) == state | {7: "v2"}
    assert copy.commit(5, spark.createDataFrame([], schema)) and dict(copy.read().collect()) == state
