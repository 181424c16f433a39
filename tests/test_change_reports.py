"""Change reports against a plain reading of the same rows, and link following."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from metaharvest.operators.graph import follow_to_root
from metaharvest.plans import change_reports, page_reports
from tests.test_operators import _python_datestamp

STORES = pytest.mark.parametrize("store_name", ["sf001", "odd"])


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _local(element):
    return element.tag.rsplit("}", 1)[-1]


def _answer(status, body, verbs):
    """The verb element of a usable page, else None."""
    try:
        root = ET.fromstring(body) if status == 200 else None
    except ET.ParseError:
        return None
    if root is None or "<!DOCTYPE" in body or any(_local(e) == "error" for e in root):
        return None
    return next((e for e in root if _local(e) in verbs), None)


def _plain(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect())


@STORES
def test_identity_changes(spark, request, store_name):
    folder = request.getfixturevalue(store_name)
    polls = defaultdict(list)
    for x in _rows(folder, "identify_polls"):
        if (found := _answer(x["http_status"], x["body"], ("Identify",))) is not None:
            facts = defaultdict(list)
            for e in found:
                facts[_local(e)].append(re.sub("[ \t\r\n]+", " ", "".join(e.itertext())).strip(" "))
            polls[x["repo_id"]].append((x["fetched_at"], x["poll_id"], {k: tuple(sorted(v, key=str.encode)) for k, v in facts.items()}))
    want = Counter()
    for repo, pages in polls.items():
        pages.sort(key=lambda p: p[:2])
        for (_, _, old), (at, poll, new) in zip(pages, pages[1:]):
            want.update((repo, poll, at, k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k))
    assert want
    assert _plain(change_reports.repository_identity_changes(spark, folder)) == want


@STORES
def test_refetch_plan(spark, request, store_name):
    folder = request.getfixturevalue(store_name)
    repos = {x["request_id"]: x["repo_id"] for x in _rows(folder, "harvest_requests") if x["metadata_prefix"] == "oai_dc"}
    latest = {}
    for x in _rows(folder, "oai_responses"):
        if x["request_id"] not in repos or (found := _answer(x["http_status"], x["body"], change_reports.HEADER_VERBS)) is None:
            continue
        for place, header in enumerate(e for e in found.iter() if _local(e) == "header"):
            texts = {_local(e): e.text for e in header}
            stamp = _python_datestamp(texts.get("datestamp"))
            if texts.get("identifier") is not None and stamp is not None:
                seen = (stamp, x["fetched_at"], x["response_id"], place, header.get("status") == "deleted", repos[x["request_id"]])
                latest[texts["identifier"]] = max(seen, latest.get(texts["identifier"], seen))
    want = Counter()
    stored = defaultdict(list)
    for x in _rows(folder, "harvested_records"):
        stored[x["identifier"]].append((x["datestamp"], x["deleted"]))
    for key, (stamp, _, _, _, gone, repo) in latest.items():
        for at, deleted in stored.get(key, [(None, None)]):
            if at is None:
                action = None if gone else "fetch"
            elif gone:
                action = "delete" if not deleted and stamp >= at else None
            else:
                action = "refresh" if stamp > at else None
            if action:
                want[(key, repo, action, stamp, at)] += 1
    assert want
    assert _plain(change_reports.plan_record_refetch(spark, folder)) == want


def _texts(content):
    """Texts per Dublin Core element; None for a payload that does not parse."""
    try:
        root = ET.fromstring(content)
    except ET.ParseError:
        return None
    found = defaultdict(Counter)
    for e in root.iter():
        if isinstance(e.tag, str) and "/dc/elements/" in e.tag:
            found[_local(e)]["".join(e.itertext()).strip()] += 1
    return found


@STORES
def test_version_differences(spark, request, store_name):
    folder = request.getfixturevalue(store_name)
    versions = defaultdict(dict)
    for x in sorted(_rows(folder, "record_changes"), key=lambda x: x["change_id"]):
        if x["metadata_prefix"] != "oai_dc" or x["identifier"] is None or x["deleted"] is not False or x["content"] is None:
            continue
        stamp, texts = _python_datestamp(x["datestamp"]), _texts(x["content"])
        if stamp is not None and texts is not None:
            versions[x["identifier"]][stamp] = texts
    want = Counter()
    for key, by_date in versions.items():
        dates = sorted(by_date)
        for before, at in zip(dates, dates[1:]):
            old, new = by_date[before], by_date[at]
            changed = [k for k in old.keys() | new.keys() if old.get(k) != new.get(k)]
            for k in changed:
                sides = [a.get(k, Counter()) - b.get(k, Counter()) for a, b in ((old, new), (new, old))]
                want[(key, at, before, k, *(tuple(sorted(s.elements(), key=str.encode)) or None for s in sides))] += 1
            if not changed:
                want[(key, at, before, None, None, None)] += 1
    assert want
    assert _plain(change_reports.diff_record_versions(spark, folder)) == want


def test_links_lead_to_roots_and_cycles_to_none(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(37)]
    cycle = [("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    found = {x.child: (x.root, x.depth) for x in follow_to_root(spark.createDataFrame(chain + cycle, "child string, parent string")).collect()}
    assert found == {f"c{i}": ("c37", 37 - i) for i in range(37)} | {k: (None, 0) for k in ("a", "b", "c", "tail")}
    only_cycle = follow_to_root(spark.createDataFrame(cycle, "child string, parent string")).collect()
    assert {(x.root, x.depth) for x in only_cycle} == {(None, 0)}
    assert follow_to_root(spark.createDataFrame([], "child string, parent string")).collect() == []


def test_import_of_a_format_not_offered_fails(spark, sf001):
    refused = page_reports.refused_imports(spark, sf001, "marcxml").first().repo_id
    with pytest.raises(ValueError, match="does not offer"):
        page_reports.import_repository(spark, sf001, "marcxml", repo_id=refused)


def test_rejected_pages_are_stored(spark, sf001, tmp_path):
    path = str(tmp_path / "quarantine")
    page_reports.write_page_quarantine(spark, sf001, path)
    assert spark.read.parquet(path).count() == page_reports.quarantine_pages(spark, sf001).count() > 0
