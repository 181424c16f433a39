"""The page jobs against an independent ElementTree reading of the same
landed pages: triage outcome, item counts, header fields, and payloads
that are the same XML trees (namespace-aware) as in the page."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pytest

from metaharvest import tables
from metaharvest.plans import page_reports

EMPTY = ("noRecordsMatch", "idDoesNotExist")
ITEMS = {"ListRecords": "record", "GetRecord": "record", "ListIdentifiers": "header", "ListSets": "set",
         "ListMetadataFormats": "metadataFormat"}


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _tree_key(e):
    return (e.tag, sorted(e.attrib.items()), (e.text or "").strip(), [_tree_key(c) for c in e], (e.tail or "").strip())


def _read(body):
    if body is None or re.search(r"<!DOCTYPE", body):
        return None
    try:
        return ET.fromstring(body)
    except ET.ParseError:
        return None


@pytest.mark.parametrize("store_name", ["sf001", "odd"])
def test_triage_and_shredding_match_elementtree(spark, request, store_name):
    folder = request.getfixturevalue(store_name)
    pages = {r.response_id: r for r in tables.read(spark, folder, "oai_responses").collect()}
    triage = {r.response_id: r for r in page_reports.triage_responses(spark, folder).collect()}
    records = {(r.response_id, r.position): r for r in page_reports.shred_record_pages(spark, folder).collect()}
    assert set(triage) == set(pages)
    seen_records = set()
    for rid, page in pages.items():
        root = _read(page.body) if page.http_status == 200 else None
        got = triage[rid]
        if root is None:
            assert (got.status, got.error_code, got.item_count) == ("error", None, 0)
            continue
        errors = [c for c in root if _local(c.tag) == "error"]
        if errors:
            code = errors[0].get("code")
            status = "error" if code is None or code not in EMPTY else "empty"
            assert (got.status, got.error_code, got.item_count) == (status, code, 0)
            continue
        verb = next((c for c in root if _local(c.tag) in ITEMS or _local(c.tag) == "Identify"), None)
        items = [c for c in verb if _local(c.tag) == ITEMS.get(_local(verb.tag))] if verb is not None else []
        assert (got.status, got.item_count) == ("ok", len(items))
        if verb is None or _local(verb.tag) not in ("ListRecords", "GetRecord"):
            continue
        for pos, rec in enumerate(items, start=1):
            seen_records.add((rid, pos))
            row = records[(rid, pos)]
            header = next(c for c in rec if _local(c.tag) == "header")
            ident = next((c for c in header if _local(c.tag) == "identifier"), None)
            sets = [c.text or "" for c in header if _local(c.tag) == "setSpec"]
            assert row.identifier == (ident.text if ident is not None else None)
            assert row.sets == (sets or None)
            assert row.deleted == (header.get("status") == "deleted")
            meta = next((c for c in rec if _local(c.tag) == "metadata"), None)
            payload = next(iter(meta), None) if meta is not None else None
            if payload is None:
                assert row.content is None
            else:
                assert _tree_key(ET.fromstring(row.content)) == _tree_key(payload)
    assert set(records) == seen_records


@pytest.mark.parametrize("store_name", ["sf001", "odd"])
def test_page_chains_match_a_serial_walk(spark, request, store_name):
    from metaharvest.functions import xmldoc

    folder = request.getfixturevalue(store_name)
    verbs = {r.request_id: r.verb for r in tables.read(spark, folder, "harvest_requests").collect()
             if r.verb in ("ListRecords", "ListIdentifiers", "ListSets")}
    answers = {}
    for r in tables.read(spark, folder, "oai_responses").collect():
        if r.request_id not in verbs or r.http_status != 200:
            continue
        parsed = xmldoc.parse_page(r.body, "none")
        if not parsed["well_formed"] or parsed["has_error"] or parsed["verb"] != verbs[r.request_id]:
            continue
        key = (r.request_id, r.request_token)
        cand = (r.fetched_at, r.response_id, parsed["token"], parsed["item_count"])
        if key not in answers or cand[:2] < answers[key][:2]:
            answers[key] = cand
    want = []
    for req in verbs:
        if (req, None) not in answers:
            continue
        rows, sent, token, status = [], set(), None, None
        while True:
            _, rid, nxt, items = answers[(req, token)]
            rows.append((req, len(rows) + 1, rid, items))
            if items == 0:
                status = "empty_stop"
                break
            if not nxt:
                status = "complete"
                break
            if nxt in sent:
                status = "loop"
                break
            if (req, nxt) not in answers:
                status = "broken"
                break
            sent.add(nxt)
            token = nxt
        want += [row + (status,) for row in rows]
    got = [(r.request_id, r.page_no, r.response_id, r.item_count, r.chain_status)
           for r in page_reports.order_page_chains(spark, folder).collect()]
    assert sorted(got) == sorted(want)
