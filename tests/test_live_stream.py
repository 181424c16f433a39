"""Many repositories kept in one copy, against a serial client over the same
recorded exchanges, with and without a stop in between."""

from __future__ import annotations

import pytest

from metaharvest import tables
from metaharvest.operators.versioned_copy import VersionedCopy
from metaharvest.streaming import live_stream
from tests.protocol_replay import ReadFailed, canonical
from tests.test_live_reports import reads, recorded


def expected_copy(spark, folder):
    """The copy, and the window and reason with which each stream ended early."""
    client, offered, ended = recorded(spark, folder), {}, {}
    for endpoint in tables.read(spark, folder, "live_endpoints").where("identifier is null").collect():
        for number, (verb, arguments, start, end) in enumerate(reads(endpoint), 1):
            try:
                records = list(client.records(endpoint.endpoint_id, verb, *arguments))
            except ReadFailed as failure:
                ended[endpoint.endpoint_id] = (number, str(failure))
                break
            for place, (identifier, stamp, *rest) in enumerate(records):
                if stamp and start <= stamp < end:
                    rank = (stamp, endpoint.endpoint_id, number, place)
                    key = identifier, endpoint.metadata_prefix
                    offered[key] = max(offered.get(key, (rank, rest)), (rank, rest), key=lambda row: row[0])
    return {key: (rank[1], rank[0], *rest) for key, (rank, rest) in offered.items()}, ended


def copied(spark, root):
    rows = live_stream.live_copy(spark, root).read().collect()
    found = {(r.identifier, r.metadata_prefix): (r.endpoint_id, r.datestamp, r.sets, r.deleted, canonical(r.content)) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_copy_survives_a_stop_within_a_window(spark, request, tmp_path, monkeypatch, store):
    folder = request.getfixturevalue(store)
    endpoints, exchanges = (tables.read(spark, folder, name) for name in ("live_endpoints", "recorded_exchanges"))
    expected, ended = expected_copy(spark, folder)
    root, commit, commits = str(tmp_path), VersionedCopy.commit, []

    def stopping(self, version, rows):
        commits.append(version)
        if len(commits) == 4:  # the progress of window 2 is written, its rows are not
            raise KeyboardInterrupt
        return commit(self, version, rows)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedCopy, "commit", stopping)
        with pytest.raises(KeyboardInterrupt):
            live_stream.harvest_live(endpoints, exchanges, root)
    assert live_stream.live_copy(spark, root).versions() == [1]
    live_stream.harvest_live(endpoints, exchanges, root, max_commits=1)
    assert live_stream.live_copy(spark, root).versions() == [1, 2]
    live_stream.harvest_live(endpoints, exchanges, root)
    assert copied(spark, root) == expected

    progress = live_stream.live_progress(spark, root).read().collect()
    assert sum(row.inserted for row in progress) == len(expected)
    failures = {r.endpoint_id: (r.window_no, r.failure.removeprefix("protocol error ")) for r in progress if r.failure}
    assert failures == ended
    live_stream.harvest_live(endpoints, exchanges, root)
    assert copied(spark, root) == expected
