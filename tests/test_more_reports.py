"""More reports against brute-force Python over the same rows."""

from __future__ import annotations

import pytest

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from metaharvest import tables
from metaharvest.functions import xmldoc
from metaharvest.plans import learning, page_reports
from metaharvest.sources import feed


@pytest.mark.parametrize("store_name", ["sf001", "odd"])
def test_page_bookkeeping_brute_force(spark, request, store_name):
    sf001 = request.getfixturevalue(store_name)
    pages = {r.response_id: r for r in tables.read(spark, sf001, "oai_responses").collect()}
    outcome = {}
    for rid, r in pages.items():
        parsed = xmldoc.parse_page(r.body, "none")
        outcome[rid] = (xmldoc.page_status(parsed, r.http_status), parsed)
    groups = defaultdict(list)
    for rid, r in pages.items():
        groups[(r.request_id, r.request_token)].append((r.fetched_at, outcome[rid][0][0]))
    want = {}
    for key, attempts in groups.items():
        fails = [t for t, s in attempts if s == "error"]
        oks = [t for t, s in attempts if s != "error"]
        if not fails:
            continue
        rec = None
        if oks and min(oks) >= min(fails):
            rec = int((min(oks) - min(fails)).total_seconds() // 1)
        want[key] = (len(attempts), len(fails), bool(oks), rec)
    got = {
        (r.request_id, r.request_token): (r.attempts, r.failures, r.recovered, r.recovery_s)
        for r in page_reports.retry_recovery(spark, sf001).collect()
    }
    assert got == want
    cov = {r.request_id: r for r in page_reports.request_coverage(spark, sf001).collect()}
    for req in tables.read(spark, sf001, "harvest_requests").collect():
        mine = [rid for rid, r in pages.items() if r.request_id == req.request_id]
        c = cov[req.request_id]
        assert c.pages == len(mine)
        assert c.empty_pages == sum(outcome[rid][0][0] == "empty" for rid in mine)


def test_volume_anomalies_are_consistent(spark, sf001):
    rows = learning.harvest_volume_anomalies(spark, sf001, threshold=1.0).collect()
    for r in rows:
        assert abs(r.score) > 1.0
        assert (r.kind == "spike") == (r.score > 0)
        assert (r.changes > r.expected) == (r.kind == "spike")
    spans = tables.read(spark, sf001, "record_changes").groupBy("repo_id").agg(
        F.min(F.to_date("received_at")).alias("a"), F.max(F.to_date("received_at")).alias("b")
    ).collect()
    span = {s.repo_id: (s.a, s.b) for s in spans}
    assert all(span[r.repo_id][0] <= r.day <= span[r.repo_id][1] for r in rows)
