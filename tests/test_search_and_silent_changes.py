"""The search index and silent changes against a plain reading of the same rows.
All texts written here are made up for the tests."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

from metaharvest.functions import xmldoc
from metaharvest.plans import change_reports, search_index
from tests.test_bibliography import _latest, _root
from tests.test_change_reports import STORES, _local, _plain, _rows
from tests.test_operators import _python_datestamp


def _terms(text):
    text = unicodedata.normalize("NFC", text.casefold())
    return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).split(" ")


@STORES
def test_search_index(spark, request, store_name):
    folder = request.getfixturevalue(store_name)
    marc = {"title": ["245a"], "creator": ["100a", "700a"], "subject": ["650a"], "description": ["520a"]}
    counts = defaultdict(Counter)
    for x in _latest(folder):
        root = _root(x["content"])
        if root is None:
            continue
        if x["metadata_prefix"] == "oai_dc":
            texts = [(_local(e), e) for e in root.iter() if "/dc/elements/" in e.tag and _local(e) in marc]
        else:
            texts = [(k, s) for f in root for s in f for k, v in marc.items() if f"{f.get('tag')}{s.get('code')}" in v]
        for field, element in texts:
            counts[x["identifier"], field].update(t for t in _terms("".join(element.itertext())) if t)
    holders = Counter((t, field) for (_, field), found in counts.items() for t in found)
    want = Counter((t, f, i, n, found.total(), holders[t, f]) for (i, f), found in counts.items() for t, n in found.items())
    assert len(want) > 100
    assert _plain(search_index.build_search_index(spark, folder)) == want


def test_search_ranks_records_and_reads_few_files(spark, tmp_path):
    rows = [("a", "title", "Straße und Haus"), ("b", "title", "STRASSE Strasse"), ("c", "title", "Café am Haus"), ("d", "description", "Haus " * 3)]
    rows += [(f"other {i}", "title", f"Titel {i}") for i in range(50)]
    path = str(tmp_path / "index")
    search_index.write_index(spark.createDataFrame(rows, "identifier string, field string, text string"), path)

    def ranked(query, **options):
        return [x.identifier for x in search_index.search(spark, path, query, **options).orderBy("score", ascending=False).collect()]

    assert ranked("strasse") == ["b", "a"]
    assert ranked("haus straße", fields=("title",))[0] == "a"
    assert ranked("CAFÉ") == ["c"] and ranked("cafe") == [] and ranked(" ?! ") == []
    plan = search_index.search(spark, path, "strasse")._jdf.queryExecution().executedPlan().toString()
    assert any("folder" in scan.split("]")[0] for scan in plan.split("PartitionFilters: [")[1:])


def _meaning(element):
    """An element as nested tuples, without white space between elements."""
    parts = [element.text if len(element) == 0 else (element.text or "").strip() and element.text]
    for child in element:
        parts += [_meaning(child), (child.tail or "").strip() and child.tail]
    return element.tag, tuple(sorted(element.attrib.items())), tuple(p or "" for p in parts)


@STORES
def test_silent_changes(spark, request, store_name):
    folder = request.getfixturevalue(store_name)
    versions = defaultdict(list)
    for x in _rows(folder, "record_changes"):
        at = _python_datestamp(x["datestamp"])
        root = None if x["deleted"] or x["content"] is None else _root(x["content"])
        if x["identifier"] is not None and at is not None and (x["deleted"] or root is not None):
            state = (bool(x["deleted"]), frozenset(x["sets"] or ()), None if root is None else _meaning(root))
            versions[x["repo_id"], x["identifier"], x["metadata_prefix"], at].append((x["change_id"], x["received_at"].replace(tzinfo=None), state))
    want = Counter()
    for key, rows in versions.items():
        rows.sort(key=lambda r: r[0])
        later = [at for _, at, state in rows if state != rows[0][2]]
        if later:
            parts = [{state[i] for *_, state in rows} - ({None} if i == 2 else set()) for i in range(3)]
            want[(*key, *(len(p) > 1 for p in parts), later[0])] += 1
    assert _plain(change_reports.find_silent_changes(spark, folder)) == want


def test_silent_changes_of_each_kind(spark, tmp_path):
    one, same, other = '<a xmlns:x="u"><x:b k="1" j="2">t</x:b></a>', '<a>\n <b j="2" k="1" xmlns="u">t</b> </a>', '<a xmlns:x="u"><x:b k="1" j="2">t </x:b></a>'
    assert xmldoc.digest(one) == xmldoc.digest(same) != xmldoc.digest(other)
    assert xmldoc.digest("<a><b/>") is None and xmldoc.digest("<p:a/>")
    rows = [
        (1, "same", ["s", "t"], False, one), (2, "same", ["t", "s", "s"], False, same), (3, "same", ["s", "t"], False, "<a>"),
        (4, "text", None, False, one), (5, "text", [], False, same), (6, "text", None, False, other),
        (7, "sets", None, False, one), (8, "sets", ["s"], False, one),
        (9, "gone", None, True, None), (10, "gone", None, False, one),
    ]
    rows = [(n, i, 1, "2024-01-01", "oai_dc", s, d, c, n) for n, i, s, d, c in rows]
    schema = "change_id long, identifier string, repo_id long, datestamp string, metadata_prefix string, sets array<string>, deleted boolean, content string, n int"
    changes = spark.createDataFrame(rows, schema).selectExpr("* except (n)", "timestamp_seconds(n) as received_at")
    changes.write.parquet(str(tmp_path / "record_changes.parquet"))
    found = {x.identifier: (x.deleted_changed, x.sets_changed, x.content_changed, x.changed_at.second) for x in change_reports.find_silent_changes(spark, str(tmp_path)).collect()}
    assert found == {"text": (False, False, True, 6), "sets": (False, True, False, 8), "gone": (True, False, False, 10)}
