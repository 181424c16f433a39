"""Token chains and harvest windows on handmade rows, and the per-window
harvest counts against a serial replay of the harvest loop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from metaharvest.operators.chains import chain_pages
from metaharvest.operators.windows import harvest_windows
from metaharvest.plans import harvest
from metaharvest.sources import feed

T0 = dt.datetime(2024, 1, 1)


def _pages(spark, rows):
    schema = "request_id long, response_id long, request_token string, fetched_at timestamp_ntz, token string, item_count int"
    return spark.createDataFrame([(r[0], r[1], r[2], T0 + dt.timedelta(minutes=r[1]), r[3], r[4]) for r in rows], schema)


def test_chain_statuses(spark):
    rows = [
        # request 1: three pages, a failed retry of the second token landed twice
        (1, 1, None, "a", 2), (1, 2, "a", "b", 2), (1, 3, "a", "b", 2), (1, 4, "b", "", 1),
        # request 2: an empty middle page stops the chain even with a token
        (2, 10, None, "x", 3), (2, 11, "x", "y", 0), (2, 12, "y", None, 3),
        # request 3: the second page returns the first token again
        (3, 20, None, "p", 1), (3, 21, "p", "q", 1), (3, 22, "q", "p", 1),
        # request 4: nothing answers the token
        (4, 30, None, "z", 5),
        # request 5: no first page
        (5, 40, "k", None, 1),
    ]
    got = chain_pages(_pages(spark, rows)).orderBy("request_id", "page_no").collect()
    table = [(r.request_id, r.page_no, r.response_id, r.items_before, r.chain_status) for r in got]
    assert table == [
        (1, 1, 1, 0, "complete"), (1, 2, 2, 2, "complete"), (1, 3, 4, 4, "complete"),
        (2, 1, 10, 0, "empty_stop"), (2, 2, 11, 3, "empty_stop"),
        (3, 1, 20, 0, "loop"), (3, 2, 21, 1, "loop"), (3, 3, 22, 2, "loop"),
        (4, 1, 30, 0, "broken"),
    ]


def test_long_chain_is_ordered(spark):
    n = 300
    rows = [(9, i, None if i == 0 else f"t{i}", f"t{i + 1}" if i < n - 1 else "", 1) for i in range(n)]
    got = chain_pages(_pages(spark, rows)).orderBy("page_no").collect()
    assert [r.response_id for r in got] == list(range(n))
    assert [r.items_before for r in got] == list(range(n))


def test_month_windows_clamp_and_accumulate(spark):
    runs = spark.createDataFrame(
        [
            (1, "1 month", dt.datetime(2024, 1, 31), dt.datetime(2024, 5, 1)),
            (2, "1 day", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 10)),
            (3, "7 days", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)),
            (4, "6 hours", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1)),
        ],
        "run_id long, page_size string, start_date timestamp_ntz, end_date timestamp_ntz",
    )
    w = harvest_windows(runs).orderBy("run_id", "window_no").collect()
    month = [(r.window_from.date(), r.window_until.date()) for r in w if r.run_id == 1]
    assert month == [
        (dt.date(2024, 1, 31), dt.date(2024, 2, 29)),
        (dt.date(2024, 2, 29), dt.date(2024, 3, 29)),
        (dt.date(2024, 3, 29), dt.date(2024, 4, 29)),
    ]
    # Jan 1..10 by day: nine windows, the tail is never a window.
    assert len([r for r in w if r.run_id == 2]) == 9
    assert not [r for r in w if r.run_id in (3, 4)]


def _serial_counts(spark, folder):
    """Replay every run window by window in plain Python, as a serial
    harvest loop would, from the small tables."""
    runs = [r.asDict() for r in harvest.runs(spark, folder).collect()]
    windows = [r.asDict() for r in harvest.harvest_windows_report(spark, folder).collect()]
    rows = [r.asDict() for r in feed.dated(spark, folder).where(F.col("identifier").isNotNull()).collect()]
    stored = {(r.identifier, r.repo_id) for r in harvest.local_copy(spark, folder).select("identifier", "repo_id").collect()}
    out = {}
    for run in runs:
        if run["start_date"] > run["end_date"]:
            continue
        copy = {k for (k, repo) in stored if repo == run["repo_id"]}
        for w in sorted((w for w in windows if w["run_id"] == run["run_id"]), key=lambda w: w["window_no"]):
            src = [
                r for r in rows
                if r["repo_id"] == run["repo_id"] and r["metadata_prefix"] == run["metadata_prefix"]
                and (run["setspec"] is None or (r["sets"] is not None and run["setspec"] in r["sets"]))
                and w["window_from"] <= r["ts"] < w["window_until"]
            ]
            if run["keyed"]:
                keys = {r["identifier"] for r in src}
                ins = len(keys - copy)
                upd = len(keys) - ins
                copy |= keys
            else:
                ins, upd = len(src), 0
            out[(run["run_id"], w["window_from"])] = (w["window_until"], ins, upd)
    return out


def test_harvest_table_matches_serial_replay(spark, sf001):
    want = _serial_counts(spark, sf001)
    got = {
        (r.run_id, r.window_from): (r.window_until, r.inserted, r.updated)
        for r in harvest.harvest_table(spark, sf001).collect()
    }
    assert got == want


def test_harvest_counts_totals(spark, sf001):
    rows = harvest.harvest_counts(spark, sf001).collect()
    per_run = {}
    for r in rows:
        if r.window_from is not None:
            t = per_run.setdefault(r.run_id, [0, 0])
            t[0] += r.inserted
            t[1] += r.updated
    totals = {r.run_id: [r.inserted, r.updated] for r in rows if r.window_from is None}
    assert totals == per_run
