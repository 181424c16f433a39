"""Bibliographic tables and copy versions against a plain reading of the same rows."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

from metaharvest.plans import bibliography, harvest, harvest_versions
from tests.test_change_reports import STORES, _local, _plain, _rows
from tests.test_operators import _python_datestamp


def _latest(folder, prefix=None):
    """The latest dated row of each identifier."""
    latest = {}
    for x in _rows(folder, "record_changes"):
        at = _python_datestamp(x["datestamp"])
        if x["identifier"] is None or at is None or (prefix and x["metadata_prefix"] != prefix):
            continue
        if x["identifier"] not in latest or latest[x["identifier"]][0] < (at, x["change_id"]):
            latest[x["identifier"]] = ((at, x["change_id"]), x)
    return [x for _, x in latest.values() if not x["deleted"] and x["content"] is not None]


def _root(text):
    try:
        return ET.fromstring(text)
    except ET.ParseError:
        return None


def _texts(root, wanted):
    found = ("".join(e.itertext()).strip() for e in root.iter() if "/dc/elements/" in e.tag and _local(e) == wanted)
    return [t for t in found if t]


def _subfields(root, wanted):
    found = ("".join(s.itertext()).strip() for f in root for s in f if (f.get("tag"), s.get("code")) in wanted)
    return [t for t in found if t]


@STORES
def test_unified_bibliography(spark, request, store_name):
    folder = request.getfixturevalue(store_name)
    marc = {
        "title": [("245", "a")], "creator": [("100", "a"), ("700", "a")], "subject": [("650", "a")], "publisher": [("264", "b")],
        "date": [("264", "c")], "language": [("041", "a")], "identifier": [("020", "a"), ("024", "a"), ("856", "u")],
    }
    want = Counter()
    for x in _latest(folder):
        root = _root(x["content"])
        is_dc = x["metadata_prefix"] == "oai_dc"
        if root is None or not (is_dc or _local(root) == "record"):
            continue
        values = [_texts(root, e) if is_dc else _subfields(root, subfields) for e, subfields in marc.items()]
        single = (True, False, False, True, True, False, False)
        want[(x["identifier"], x["repo_id"], x["metadata_prefix"], *((v[0] if s else tuple(v)) if v else None for v, s in zip(values, single)))] += 1
    assert len({x[2] for x in want}) > 1
    assert _plain(bibliography.unified_bibliography(spark, folder)) == want


@STORES
def test_union_catalog(spark, request, store_name):
    folder = request.getfixturevalue(store_name)
    records = {x["identifier"]: (x["repo_id"], root) for x in _latest(folder, "oai_dc") if (root := _root(x["content"])) is not None}
    sharing = defaultdict(list)
    for name, (_, root) in records.items():
        for text in _texts(root, "identifier"):
            sharing[text].append(name)
    want, seen = Counter(), set()
    for name in sorted(records, key=str.encode):
        if name in seen:
            continue
        work, todo = {name}, [name]
        while todo:
            more = {n for text in _texts(records[todo.pop()][1], "identifier") for n in sharing[text]} - work
            work |= more
            todo += more
        seen |= work
        merged = (tuple(sorted({t for n in work for t in _texts(records[n][1], e)}, key=str.encode)) or None for e in ("creator", "subject", "language"))
        want[(name, next(iter(_texts(records[name][1], "title")), None), *merged, len(work), tuple(sorted({records[n][0] for n in work})))] += 1
    assert any(x[5] > 1 for x in want)
    assert _plain(bibliography.union_catalog(spark, folder)) == want


@STORES
def test_copy_versions_follow_a_replay(spark, request, store_name):
    folder = request.getfixturevalue(store_name)
    windows = defaultdict(list)
    for w in harvest.harvest_windows_report(spark, folder).orderBy("run_id", "window_no").collect():
        windows[w.run_id].append((w.window_from, w.window_until))
    changes = [(x, at) for x in _rows(folder, "record_changes") if x["identifier"] is not None and (at := _python_datestamp(x["datestamp"]))]
    want = Counter()
    for run in _rows(folder, "harvest_runs"):
        if run["start_date"] > run["end_date"]:
            continue
        copy = [(x["identifier"], x["datestamp"].replace(tzinfo=None), x["deleted"]) for x in _rows(folder, "harvested_records") if x["repo_id"] == run["repo_id"]]
        source = [
            (at, x["change_id"], x["identifier"], x["deleted"]) for x, at in changes
            if (x["repo_id"], x["metadata_prefix"]) == (run["repo_id"], run["metadata_prefix"]) and (run["setspec"] is None or run["setspec"] in (x["sets"] or []))
        ]
        source.sort()
        want[(run["run_id"], 0, None, None, len(copy), sum(d for *_, d in copy), None)] += 1
        for number, (start, end) in enumerate(windows[run["run_id"]], 1):
            new = [(name, at, deleted) for at, _, name, deleted in source if start <= at < end]
            if run["keyed"]:
                rows = {x[0]: x for x in copy} | {x[0]: x for x in new}
                copy = list(rows.values())
            else:
                copy = copy + new
            dated = sum(start <= at < end for _, at, _ in copy)
            want[(run["run_id"], number, start, end, len(copy), sum(d for *_, d in copy), dated)] += 1
    assert _plain(harvest_versions.harvest_table_versions(spark, folder)) == want
