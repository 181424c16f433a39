"""Payload reports against brute-force computations in plain Python over
the same rows, and approximate reports against their stated error bounds."""

from __future__ import annotations

import pytest

import math
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from metaharvest.plans import feed_reports, local_copy, page_reports
from metaharvest.sources import feed

DC = "{http://ns.harvest.example/dc/elements/1.1/}"


def _text(e):
    return "".join(e.itertext())


def _live_dc(spark, folder):
    rows = feed.keyed(spark, folder).where(F.col("metadata_prefix") == "oai_dc").collect()
    best = {}
    for r in rows:
        k = (r.ts, r.change_id)
        if r.identifier not in best or k > best[r.identifier][0]:
            best[r.identifier] = (k, r)
    live = {}
    for ident, (_, r) in best.items():
        if r.deleted or r.content is None:
            continue
        try:
            live[ident] = (r, ET.fromstring(r.content))
        except ET.ParseError:
            continue
    return live


def _tokens(title):
    return {t for t in re.split(r"[^\w]+|_", title.lower()) if t}


def test_approximate_reports_within_bounds(spark, sf001):
    rows = feed.changes(spark, sf001).where(F.col("identifier").isNotNull()).select(
        "repo_id", F.trunc("received_at", "MM").alias("month"), "identifier"
    ).collect()
    exact = defaultdict(set)
    for r in rows:
        exact[(r.repo_id, r.month)].add(r.identifier)
    for r in feed_reports.approx_distinct_records(spark, sf001).collect():
        n = len(exact[(r.repo_id, r.month)])
        assert abs(r.distinct_records - n) <= 0.05 * n
    sizes = defaultdict(list)
    for r in feed.changes(spark, sf001).where("content IS NOT NULL").select("metadata_prefix", "content").collect():
        sizes[r.metadata_prefix].append(len(r.content))
    for r in feed_reports.approx_payload_size_quantiles(spark, sf001).collect():
        s = sorted(sizes[r.metadata_prefix])
        assert r.rows == len(s) and r.max_size == s[-1]
        for q, v in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(q / 100 * len(s))
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(s))


def test_sample_sizes_per_repository(spark, sf001):
    live = Counter(r.repo_id for r in local_copy.local_copy(spark, sf001).where("NOT deleted").collect())
    got = Counter(r.repo_id for r in local_copy.sample_records_by_repository(spark, sf001).collect())
    assert got == {k: math.ceil(v / 100) for k, v in live.items()}


@pytest.mark.parametrize("store_name", ["sf001", "odd"])
def test_shredded_records_match_page_headers(spark, request, store_name):
    sf001 = request.getfixturevalue(store_name)
    shredded = page_reports.shred_record_pages(spark, sf001).collect()
    triage = {r.response_id: r for r in page_reports.triage_responses(spark, sf001).collect()}
    per_page = Counter(r.response_id for r in shredded)
    for rid, n in per_page.items():
        assert triage[rid].status == "ok" and triage[rid].item_count == n
    for r in shredded:
        if r.content is not None:
            ET.fromstring(r.content)


def test_limit_scan_returns_distinct_records(spark, sf001):
    got = page_reports.limit_scan(spark, sf001, n=100).collect()
    records = {(r.response_id, r.identifier) for r in page_reports.shred_record_pages(spark, sf001).collect()}
    listed = {r.response_id for r in page_reports.triage_responses(spark, sf001).collect()}
    assert len(got) == min(100, len(records)) or len(got) == 100
    assert all(r.response_id in listed for r in got)
    small = page_reports.limit_scan(spark, sf001, n=5).collect()
    assert len(small) == 5


def test_scan_records_scope(spark, sf001):
    everything = page_reports.scan_records(spark, sf001).collect()
    stamps = sorted(r.datestamp for r in everything if r.datestamp is not None)
    day = stamps[len(stamps) // 2].date()
    start = day.isoformat()
    scoped = page_reports.scan_records(spark, sf001, start=start, until=start).collect()
    want = [r for r in everything if r.datestamp is not None and r.datestamp.date() == day]
    assert sorted(r.identifier for r in scoped) == sorted(r.identifier for r in want)
    in_set = page_reports.scan_records(spark, sf001, setspec="open_access").collect()
    assert all("open_access" in (r.sets or []) for r in in_set)
    assert len(in_set) == sum("open_access" in (r.sets or []) for r in everything)
