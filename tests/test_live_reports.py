"""Reading many repositories at once, against a serial client over the same
recorded exchanges and on small exchanges made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from metaharvest import tables
from metaharvest.plans import live_reports
from tests.protocol_replay import Client, ReadFailed, canonical, local, texts, windows

EXCHANGE = "metadata_prefix, setspec, from_arg, until_arg, identifier, request_token, http_status, body"


def recorded(spark, folder):
    rows = tables.read(spark, folder, "recorded_exchanges").orderBy("exchange_id")
    return Client(rows.selectExpr("endpoint_id", "verb", *EXCHANGE.split(", ")).collect())


def reads(endpoint):
    if endpoint.identifier is not None:
        yield "GetRecord", (endpoint.metadata_prefix, None, None, None, endpoint.identifier), endpoint.start_date, endpoint.end_date
        return
    form = "%Y-%m-%d" if endpoint.granularity == "YYYY-MM-DD" else "%Y-%m-%dT%H:%M:%SZ"
    for start, end in windows(endpoint.start_date, endpoint.end_date, endpoint.page_size):
        yield "ListRecords", (endpoint.metadata_prefix, endpoint.setspec, start.strftime(form), end.strftime(form), None), start, end


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_scan_gives_complete_reads_only(spark, request, store):
    folder = request.getfixturevalue(store)
    client, expected, failed = recorded(spark, folder), {}, {}
    for endpoint in tables.read(spark, folder, "live_endpoints").collect():
        rows = {}
        try:
            for number, (verb, arguments, start, end) in enumerate(reads(endpoint), 1):
                for identifier, stamp, *rest in client.records(endpoint.endpoint_id, verb, *arguments):
                    if stamp and start <= stamp < end:
                        rows[endpoint.endpoint_id, identifier, stamp] = (*rest, endpoint.metadata_prefix)
        except ReadFailed as failure:
            failed[endpoint.endpoint_id] = (number, str(failure))
        else:
            expected.update(rows)
    found = live_reports.scan_repository_source(spark, folder).collect()
    assert len(found) == len(expected)
    assert {(r[0], r[1], r[2]): (r[3], r[4], canonical(r[5]), r[6]) for r in found} == expected

    first = {}
    for row in sorted(live_reports.failed_source_reads(spark, folder).collect(), key=lambda r: r.window_no):
        first.setdefault(row.endpoint_id, (row.window_no, row.failure.removeprefix("protocol error ")))
    assert first == failed


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_discovery_numbers_facts_and_reports_failures(spark, request, store):
    folder = request.getfixturevalue(store)
    client, expected = recorded(spark, folder), []
    fields = {"ListSets": ("setSpec", "setName"), "ListMetadataFormats": ("metadataPrefix", "metadataNamespace", "schema")}
    for (endpoint,) in tables.read(spark, folder, "live_endpoints").select("endpoint_id").collect():
        for verb in ("Identify", *fields):
            try:
                answers = [c for page in client.pages(endpoint, verb, *[None] * 5) for c in page if local(c) != "resumptionToken"]
            except ReadFailed as failure:
                code = str(failure) if " " not in str(failure) else "failed"
                expected.append((endpoint, verb, 0, None, None, None, code))
                continue
            for i, child in enumerate(answers, 1):
                if verb == "Identify":
                    facts = [local(child), "".join(child.itertext())]
                else:
                    facts = [(texts(child, name) or [None])[0] for name in fields[verb]]
                expected.append((endpoint, verb, i, *facts, *[None] * (4 - len(facts))))
    found = live_reports.repository_discovery_live(spark, folder).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_lookups_ask_each_repository_for_its_own_records(spark, request, store):
    folder = request.getfixturevalue(store)
    asked = tables.read(spark, folder, "harvest_requests").where("verb = 'GetRecord'")
    pages = tables.read(spark, folder, "oai_responses").dropDuplicates(["response_id"]).join(asked, "request_id")
    client = Client(pages.orderBy("fetched_at", "response_id").selectExpr("repo_id", "verb", *EXCHANGE.split(", ")).collect())
    expected, failed = {}, set()
    for repo, prefix, wanted in asked.select("repo_id", "metadata_prefix", "identifier").dropna().distinct().collect():
        try:
            for identifier, *rest in client.records(repo, "GetRecord", prefix, None, None, None, wanted):
                if identifier == wanted:
                    expected[repo, prefix, wanted] = tuple(rest)
        except ReadFailed:
            failed.add((repo, prefix, wanted))
    found = live_reports.lookup_live_records(spark, folder).collect()
    assert {tuple(r[:3]): (r[3], r[4], r[5], canonical(r[6])) for r in found} == expected and len(found) == len(expected)
    assert {tuple(r[:3]) for r in live_reports.failed_lookups(spark, folder).collect()} == failed


def page(verb, inner):
    return f"<OAI-PMH><request/>{inner if '<error' in inner else f'<{verb}>{inner}</{verb}>'}</OAI-PMH>"


def record(identifier, stamp):
    return f"<record><header><identifier>{identifier}</identifier><datestamp>{stamp}</datestamp></header></record>"


def test_retries_bounds_and_long_chains(spark):
    """Made-up exchanges: the fourth retry is one too many, a record on a window
    bound counts once, and a list of many pages is followed to its end."""
    endpoints, exchanges = [], []

    def endpoint(key, days=2):
        endpoints.append((key, "YYYY-MM-DD", "oai_dc", None, None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1 + days), "1 day"))

    def sent(key, start, body, token=None, status=200):
        first = ("oai_dc", f"2024-01-0{start}", f"2024-01-0{start + 1}") if token is None else (None, None, None)
        exchanges.append((len(exchanges), key, "ListRecords", first[0], None, first[1], first[2], None, token, status, body))

    endpoint(1)
    sent(1, 1, page("ListRecords", record("a", "2024-01-01") + record("b", "2024-01-02")))
    sent(1, 2, page("ListRecords", record("b", "2024-01-02") + record("c", "2024-01-03")))
    for key, failures in ((2, 3), (3, 4)):
        endpoint(key, 1)
        for _ in range(failures):
            sent(key, 1, "<html>busy</html>", status=503)
        sent(key, 1, page("ListRecords", record("d", "2024-01-01")))
    endpoint(4, 1)
    for i in range(40):
        more = f"<resumptionToken>t&amp;{i + 1}</resumptionToken>" if i < 39 else "<resumptionToken/>"
        items = record(f"e{i}", "2024-01-01") if i % 3 else ""
        sent(4, 1, page("ListRecords", items + more), f"t&{i}" if i else None)
    endpoint(5, 1)
    sent(5, 1, page("ListRecords", "<error code='noRecordsMatch'/>"))
    asked = spark.createDataFrame(
        endpoints,
        "endpoint_id long, granularity string, metadata_prefix string, setspec string, identifier string, "
        "start_date timestamp_ntz, end_date timestamp_ntz, page_size string",
    )
    landed = spark.createDataFrame(
        exchanges,
        "exchange_id long, endpoint_id long, verb string, metadata_prefix string, setspec string, from_arg string, "
        "until_arg string, identifier string, request_token string, http_status int, body string",
    )
    rows = live_reports.complete_reads(asked, landed).collect()
    found = sorted((r.endpoint_id, r.identifier) for r in rows)
    assert found == sorted([(1, "a"), (1, "b"), (2, "d"), *((4, f"e{i}") for i in range(40) if i % 3)])
