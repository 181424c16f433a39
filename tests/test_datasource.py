"""The ``oai`` data source over recorded responses (made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from metaharvest.sources import datasource

NS = 'xmlns="http://ns.harvest.example/oai/2.0/"'
DC = ('<oai_dc:dc xmlns:oai_dc="http://ns.harvest.example/oai/2.0/oai_dc/" '
      'xmlns:dc="http://ns.harvest.example/dc/elements/1.1/"><dc:title>{t}</dc:title></oai_dc:dc>')


def _record(ident, stamp, title, sets=()):
    spec = "".join(f"<setSpec>{s}</setSpec>" for s in sets)
    return (f"<record><header><identifier>{ident}</identifier><datestamp>{stamp}</datestamp>{spec}</header>"
            f"<metadata>{DC.format(t=title)}</metadata></record>")


def _page(verb, inner):
    return f'<OAI-PMH {NS}><responseDate>2024-01-01T00:00:00Z</responseDate><request verb="{verb}">u</request>{inner}</OAI-PMH>'


def _replay_file(entries):
    path = os.path.join(tempfile.mkdtemp(prefix="run-replay-"), "responses.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        for form, body in entries:
            fh.write(json.dumps({"form": form, "body": body}) + "\n")
    return path


def test_scan_follows_tokens_and_lookup_uses_get_record(spark):
    datasource.register(spark)
    p1 = _page("ListRecords", "<ListRecords>" + _record("a", "2024-01-01", "A", ["s"]) +
               _record("b", "2024-01-02T10:00:00Z", "B") + "<resumptionToken>t&amp;1</resumptionToken></ListRecords>")
    p2 = _page("ListRecords", "<ListRecords>" + _record("c", "2024-01-03", "C") + "<resumptionToken/></ListRecords>")
    get = _page("GetRecord", "<GetRecord>" + _record("b", "2024-01-02T10:00:00Z", "B") + "</GetRecord>")
    path = _replay_file([
        ({"verb": "ListRecords", "metadataPrefix": "oai_dc"}, p1),
        ({"verb": "ListRecords", "resumptionToken": "t&1"}, p2),
        ({"verb": "GetRecord", "metadataPrefix": "oai_dc", "identifier": "b"}, get),
    ])
    reader = spark.read.format("oai").option("url", "https://repo.example/oai").option("metadataPrefix", "oai_dc")
    df = reader.option("replay", path).load()
    rows = sorted(df.collect(), key=lambda r: r.identifier)
    assert [(r.identifier, r.sets, r.datestamp) for r in rows] == [
        ("a", ["s"], dt.datetime(2024, 1, 1)),
        ("b", None, dt.datetime(2024, 1, 2, 10)),
        ("c", None, dt.datetime(2024, 1, 3)),
    ]
    assert rows[0].content.startswith("<oai_dc:dc")
    one = df.where("identifier = 'b'").collect()
    assert [r.identifier for r in one] == ["b"]


def test_windows_partition_the_range(spark):
    datasource.register(spark)
    entries = []
    for day in range(1, 4):
        start = dt.datetime(2024, 1, day)
        form = {"verb": "ListRecords", "metadataPrefix": "oai_dc", "from": start.strftime("%Y-%m-%dT%H:%M:%SZ"),
                "until": (start + dt.timedelta(days=1) - dt.timedelta(seconds=1)).strftime("%Y-%m-%dT%H:%M:%SZ")}
        if day == 3:
            form["until"] = "2024-01-03T23:59:59Z"
        body = _page("ListRecords", "<ListRecords>" + _record(f"r{day}", f"2024-01-0{day}T12:00:00Z", "T") + "</ListRecords>")
        entries.append((form, body))
    path = _replay_file(entries)
    df = (
        spark.read.format("oai").option("url", "https://repo.example/oai").option("metadataPrefix", "oai_dc")
        .option("from", "2024-01-01").option("until", "2024-01-03").option("window", "1 day")
        .option("replay", path).load()
    )
    assert df.rdd.getNumPartitions() == 3
    assert sorted(r.identifier for r in df.collect()) == ["r1", "r2", "r3"]


def test_fetch_chain_retries_then_follows_tokens():
    from metaharvest.sources.fetch import fetch_chain

    p1 = _page("ListRecords", "<ListRecords>" + _record("a", "2024-01-01", "A") + "<resumptionToken>t</resumptionToken></ListRecords>")
    p2 = _page("ListRecords", "<ListRecords>" + _record("b", "2024-01-02", "B") + "</ListRecords>")
    calls = []

    def fetch(url, form, timeout):
        calls.append(dict(form))
        if form.get("resumptionToken") == "t" and len(calls) == 2:
            return 503, "text/html", "<html>busy</html>", "busy", 0
        return 200, "text/xml", p2 if "resumptionToken" in form else p1, None

    row = {"request_id": 7, "url": "https://repo.example/oai", "verb": "ListRecords", "metadata_prefix": "oai_dc",
           "setspec": None, "from_arg": None, "until_arg": None, "identifier": None, "timeout": 5, "retries": 2}
    pages = fetch_chain(row, fetch, backoff_s=0)
    assert [(p["request_token"], p["http_status"]) for p in pages] == [(None, 200), ("t", 503), ("t", 200)]
    assert calls[0] == {"verb": "ListRecords", "metadataPrefix": "oai_dc"}
    assert calls[1] == {"verb": "ListRecords", "resumptionToken": "t"}


def test_requests_are_sent_while_others_wait(monkeypatch):
    """The clock is made up for the test and moves only while the fetcher waits."""
    from metaharvest.sources import fetch as fetching

    clock, sent = [100.0], []
    monkeypatch.setattr(fetching.time, "monotonic", lambda: clock[0])
    monkeypatch.setattr(fetching.time, "sleep", lambda seconds: clock.__setitem__(0, clock[0] + seconds))

    def fetch(url, form, timeout):
        sent.append((url, form["identifier"], clock[0]))
        delay = (30.0,) if "busy" in url and len([s for s in sent if "busy" in s[0]]) == 1 else ()
        return None, None, None, "unreachable", *delay

    def rows(name, count):
        return [{"request_id": i, "url": f"https://{name}.example/oai", "verb": "GetRecord", "identifier": i, "timeout": 5, "retries": 2}
                for i in range(count)]

    pages = list(fetching.fetch_chains(iter(rows("gone", 500)), fetch, backoff_s=1.0))
    assert len(pages) == 1500 and clock[0] == 103.0  # not 500 times 3 seconds
    for i in (0, 499):
        assert [at for _, number, at in sent if number == i] == [100.0, 101.0, 103.0]

    # With few requests under way, all are still sent; a requested delay holds for the whole repository.
    sent.clear()
    assert len(list(fetching.fetch_chains(rows("gone", 7), fetch, backoff_s=1.0, most=2))) == 21
    sent.clear()
    start = clock[0]
    assert len(list(fetching.fetch_chains(rows("busy", 3) + rows("gone", 1), fetch, backoff_s=1.0))) == 12
    busy = [at - start for url, _, at in sent if "busy" in url]
    assert busy[0] == 0 and min(busy[1:]) == 30 and min(at - start for url, _, at in sent if "gone" in url) == 0


def test_discovery_of_several_repositories(spark):
    from metaharvest.sources import discovery

    ident = _page("Identify", "<Identify><repositoryName>R</repositoryName><granularity>YYYY-MM-DD</granularity></Identify>")
    sets1 = _page("ListSets", "<ListSets><set><setSpec>a</setSpec><setName>A</setName></set><resumptionToken>n</resumptionToken></ListSets>")
    sets2 = _page("ListSets", "<ListSets><set><setSpec>b</setSpec><setName>B</setName></set></ListSets>")
    fmts = _page("ListMetadataFormats", "<ListMetadataFormats><metadataFormat><metadataPrefix>oai_dc</metadataPrefix>"
                 "<schema>s</schema><metadataNamespace>n</metadataNamespace></metadataFormat></ListMetadataFormats>")

    # Made-up repository answers for the test.
    def fetch(url, form, timeout):
        if "one.example" not in url:
            return None, None, None, "unreachable"
        if form.get("resumptionToken") == "n":
            return 200, "text/xml", sets2, None
        return 200, "text/xml", {"Identify": ident, "ListSets": sets1, "ListMetadataFormats": fmts}[form["verb"]], None

    repos = spark.createDataFrame(
        [(1, "https://one.example/oai", 5, 0), (2, "https://two.example/oai", 5, 0)],
        "repo_id long, base_url string, connect_timeout int, connect_retry int",
    )
    out = discovery.discover(repos, fetch, backoff_s=0)
    assert sorted((r.repo_id, r.setspec, r.setname) for r in out["sets"].collect()) == [(1, "a", "A"), (1, "b", "B")]
    assert [(r.repo_id, r.metadata_prefix) for r in out["formats"].collect()] == [(1, "oai_dc")]
    assert sorted((r.position, r.name) for r in out["identity"].collect()) == [(1, "repositoryName"), (2, "granularity")]


def test_several_sets_are_read_once_each_and_merged(spark):
    p1 = _page("ListRecords", "<ListRecords>" + _record("a", "2024-01-01", "A", ["x", "y"]) + "</ListRecords>")
    p2 = _page("ListRecords", "<ListRecords>" + _record("a", "2024-01-01", "A", ["x", "y"]) +
               _record("b", "2024-01-02", "B", ["y"]) + "</ListRecords>")
    path = _replay_file([
        ({"verb": "ListRecords", "metadataPrefix": "oai_dc", "set": "x"}, p1),
        ({"verb": "ListRecords", "metadataPrefix": "oai_dc", "set": "y"}, p2),
    ])
    df = datasource.read_repository(spark, "https://repo.example/oai", "oai_dc", sets=["x", "y"], replay=path)
    assert sorted(r.identifier for r in df.collect()) == ["a", "b"]


def test_date_filters_and_pages_without_records(spark):
    datasource.register(spark)
    first = _page("ListRecords", "<ListRecords><resumptionToken>t1</resumptionToken></ListRecords>")
    second = _page("ListRecords", "<ListRecords>" + _record("a", "2024-01-01", "A") + _record("b", "2024-01-05", "B") + "</ListRecords>")
    path = _replay_file([
        ({"verb": "ListRecords", "metadataPrefix": "oai_dc"}, first),
        ({"verb": "ListRecords", "metadataPrefix": "oai_dc", "from": "2024-01-03T00:00:00Z"}, first),
        ({"verb": "ListRecords", "resumptionToken": "t1"}, second),
    ])
    df = spark.read.format("oai").option("url", "https://repo.example/oai").option("metadataPrefix", "oai_dc").option("replay", path).load()
    assert sorted(r.identifier for r in df.collect()) == ["a", "b"]
    assert [r.identifier for r in df.where("datestamp >= timestamp_ntz'2024-01-03'").collect()] == ["b"]


def test_a_missing_page_fails_the_read(spark):
    datasource.register(spark)
    only = _page("ListRecords", "<ListRecords>" + _record("a", "2024-01-01", "A") + "<resumptionToken>t1</resumptionToken></ListRecords>")
    path = _replay_file([({"verb": "ListRecords", "metadataPrefix": "oai_dc"}, only)])
    reader = spark.read.format("oai").option("url", "https://repo.example/oai").option("metadataPrefix", "oai_dc")
    with pytest.raises(Exception, match="incomplete"):
        reader.option("replay", path).option("connect_retry", "0").load().collect()


def _reader(spark, path, **options):
    datasource.register(spark)
    reader = spark.read.format("oai").option("url", "https://repo.example/oai").option("metadataPrefix", "oai_dc")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.option("replay", path).option("connect_retry", "0")


def _list(*records, token=""):
    return _page("ListRecords", "<ListRecords>" + "".join(records) + f"<resumptionToken>{token}</resumptionToken></ListRecords>")


def test_a_filter_outside_the_scope_sends_no_request(spark):
    df = _reader(spark, _replay_file([]), **{"from": "2024-01-01"}).load()
    assert df.where("datestamp <= timestamp_ntz'2020-05-05'").collect() == []


def test_records_in_several_sets_come_once_from_the_source_itself(spark):
    both, below = _record("a", "2024-01-01", "A", ["y", "x"]), _record("c", "2024-01-01", "C", ["x:sub", "y"])
    path = _replay_file([
        ({"verb": "ListRecords", "metadataPrefix": "oai_dc", "set": "x"}, _list(both, below)),
        ({"verb": "ListRecords", "metadataPrefix": "oai_dc", "set": "y"}, _list(both, below, _record("b", "2024-01-01", "B", ["y"]))),
    ])
    df = _reader(spark, path, set="x,y").load()
    assert sorted(r.identifier for r in df.collect()) == ["a", "b", "c"]


def test_month_windows_with_day_granularity(spark):
    bounds = [("2024-01-31", "2024-02-28"), ("2024-02-29", "2024-03-28"), ("2024-03-29", "2024-04-10")]
    path = _replay_file([
        ({"verb": "ListRecords", "metadataPrefix": "oai_dc", "from": a, "until": b}, _list(_record(f"r{i}", b, "T")))
        for i, (a, b) in enumerate(bounds)
    ])
    df = _reader(spark, path, window="1 month", granularity="YYYY-MM-DD", until="2024-04-10", **{"from": "2024-01-31"}).load()
    assert sorted(r.identifier for r in df.collect()) == ["r0", "r1", "r2"]


def test_protocol_errors_are_not_retried_and_pages_arrive_one_by_one():
    from metaharvest.sources.fetch import fetch_chain

    sent = []

    def fetch(url, form, timeout):
        sent.append(form.get("resumptionToken"))
        if len(sent) == 3:
            return 200, "text/xml", _page("ListRecords", "<error code='badResumptionToken'/>"), None
        return 200, "text/xml", _list(_record("a", "2024-01-01", "A"), token=f"t{len(sent)}"), None

    row = {"request_id": 1, "url": "https://repo.example/oai", "verb": "ListRecords", "timeout": 5, "retries": 3}
    pages = fetch_chain(row, fetch, backoff_s=0)
    next(pages)
    assert sent == [None]  # the next page is not requested before it is wanted
    assert len(list(pages)) == 2 and sent == [None, "t1", "t2"]


def test_connection_options_reach_the_request_but_no_text(spark, monkeypatch):
    """Made-up login data; the request is caught before it leaves."""
    import base64
    import urllib.request

    from metaharvest.sources.fetch import Connection

    connection = Connection(7, True, 2, "proxy.example:3128", "puser", "p@ss/1", "reader", "geheim")
    seen = {}

    def catch(self, request, data=None, timeout=None):
        seen.update(request=request, timeout=timeout, handlers=self.handlers)
        raise OSError("unreachable")

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", catch)
    answer = connection("https://repo.example/oai", {"verb": "Identify"}, 3)
    assert answer[0] is None and "unreachable" in answer[3]
    request = seen["request"]
    assert (request.data, request.get_method(), seen["timeout"]) == (b"verb=Identify", "POST", 3)
    assert request.unredirected_hdrs["Authorization"] == "Basic " + base64.b64encode(b"reader:geheim").decode()
    proxy = next(h for h in seen["handlers"] if isinstance(h, urllib.request.ProxyHandler))
    assert proxy.proxies["https"] == "http://puser:p%40ss%2F1@proxy.example:3128"
    redirects = next(h for h in seen["handlers"] if isinstance(h, urllib.request.HTTPRedirectHandler))
    again = redirects.redirect_request(request, None, 302, "Found", {}, "https://other.example/oai")
    assert again.data == request.data and not again.has_header("Authorization") and redirects.max_redirections == 2
    assert "geheim" not in repr(connection) and "p@ss" not in repr(connection)

    # Neither the plan nor the error of a failed read shows them.
    df = _reader(spark, _replay_file([]), user="reader", password="geheim", proxy_password="p@ss/1").load()
    plan = df._jdf.queryExecution().toString()
    with pytest.raises(Exception, match="incomplete") as failure:
        df.collect()
    assert "geheim" not in plan + str(failure.value) and "p@ss" not in plan + str(failure.value)


def test_a_stream_reads_each_change_once_across_a_restart(spark, tmp_path):
    datasource.register(spark)

    def run(until, bounds):
        path = _replay_file([
            ({"verb": "ListRecords", "metadataPrefix": "oai_dc", "from": f"{a}T00:00:00Z", "until": f"{b}T23:59:59Z"},
             _list(_record(f"r-{a}", a, "T"))) for a, b in bounds
        ])
        reader = spark.readStream.format("oai").option("url", "https://repo.example/oai").option("metadataPrefix", "oai_dc")
        stream = reader.option("from", "2024-01-01").option("until", until).option("replay", path).option("connect_retry", "0").load()
        query = (
            stream.select("identifier").writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
            .trigger(availableNow=True).start(str(tmp_path / "out"))
        )
        query.awaitTermination()

    run("2024-01-01", [("2024-01-01", "2024-01-01")])
    run("2024-01-03", [("2024-01-02", "2024-01-03")])
    assert sorted(r.identifier for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["r-2024-01-01", "r-2024-01-02"]
