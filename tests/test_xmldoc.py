"""Page and payload parsing on small handwritten documents.

All documents here are made up for the tests.
"""

from __future__ import annotations

from metaharvest.functions import xmldoc

ENVELOPE = (
    '<?xml version="1.0" encoding="UTF-8"?>'
    '<OAI-PMH xmlns="http://ns.harvest.example/oai/2.0/" xmlns:xsi="http://ns.harvest.example/XMLSchema-instance">'
    "<responseDate>2024-01-01T00:00:00Z</responseDate><request verb=\"{verb}\">https://a.example/oai</request>"
    "{inner}</OAI-PMH>"
)

DC = (
    '<oai_dc:dc xmlns:oai_dc="http://ns.harvest.example/oai/2.0/oai_dc/" '
    'xmlns:dc="http://ns.harvest.example/dc/elements/1.1/">'
    "<dc:title><![CDATA[A <b> title]]></dc:title><dc:title>Second</dc:title>"
    '<dc:identifier xsi:type="x:ISBN">978-0-306-40615-7</dc:identifier>'
    "<dc:subject>Tom &amp; Jerry</dc:subject></oai_dc:dc>"
)


def page(verb, inner):
    return ENVELOPE.format(verb=verb, inner=inner)


def test_list_records_headers_sets_and_payload():
    body = page(
        "ListRecords",
        "<ListRecords>"
        '<record><header status="deleted"><identifier>oai:a:1&amp;2</identifier>'
        "<datestamp>2024-01-02</datestamp></header></record>"
        "<record><header><identifier>oai:a:3</identifier><datestamp>2024-01-03T10:00:00Z</datestamp>"
        "<setSpec>s:1</setSpec><setSpec>s:2</setSpec></header>"
        f"<metadata>{DC}</metadata></record>"
        '<resumptionToken completeListSize="7">tok&amp;x=1</resumptionToken>'
        "</ListRecords>",
    )
    parsed = xmldoc.parse_page(body, "records")
    assert parsed["well_formed"] and parsed["verb"] == "ListRecords" and not parsed["has_error"]
    assert parsed["token"] == "tok&x=1" and parsed["complete_list_size"] == 7 and parsed["item_count"] == 2
    first, second = parsed["items"]
    assert first["identifier"] == "oai:a:1&2" and first["deleted"] and first["sets"] is None and first["content"] is None
    assert second["sets"] == ["s:1", "s:2"] and not second["deleted"]
    content = second["content"]
    # The payload keeps its own text and gains the envelope's namespaces.
    assert content.startswith("<oai_dc:dc ") and 'xmlns:xsi="http://ns.harvest.example/XMLSchema-instance"' in content
    dc = xmldoc.dublin_core(content)
    assert dc["title"] == ["A <b> title", "Second"]
    assert dc["subject"] == ["Tom & Jerry"]
    assert dc["isbn_candidates"] == ["978-0-306-40615-7"]


def test_nested_record_payload_and_blank_indicators():
    marc = (
        '<record xmlns="http://ns.harvest.example/marc21/slim"><leader>00000nam a2200000 c 4500</leader>'
        '<controlfield tag="001">42</controlfield>'
        '<datafield tag="245" ind1=" " ind2="0"><subfield code="a">T</subfield><subfield code="b">U</subfield></datafield>'
        '<datafield tag="773" ind1="0" ind2=" "><subfield code="w">(ORG)7</subfield></datafield></record>'
    )
    body = page("GetRecord", f"<GetRecord><record><header><identifier>x</identifier><datestamp>2024-01-01</datestamp>"
                f"</header><metadata>{marc}</metadata></record></GetRecord>")
    parsed = xmldoc.parse_page(body, "records")
    assert parsed["item_count"] == 1
    rec = xmldoc.marc_record(parsed["items"][0]["content"])
    assert rec["leader"] == "00000nam a2200000 c 4500"
    assert rec["fields"][0] == (0, 0, "LDR", None, None, None, "00000nam a2200000 c 4500")
    assert rec["fields"][1] == (1, 0, "001", None, None, None, "42")
    assert rec["fields"][2] == (2, 1, "245", " ", "0", "a", "T")
    assert rec["fields"][3] == (2, 2, "245", " ", "0", "b", "U")
    assert rec["host_links"] == ["(ORG)7"]


def test_errors_and_malformed_pages():
    no_match = xmldoc.parse_page(page("ListRecords", '<error code="noRecordsMatch">none</error>'))
    assert xmldoc.page_status(no_match, 200) == ("empty", "noRecordsMatch")
    bad_arg = xmldoc.parse_page(page("ListRecords", '<error code="badArgument">x</error>'))
    assert xmldoc.page_status(bad_arg, 200) == ("error", "badArgument")
    no_code = xmldoc.parse_page(page("ListRecords", "<error>x</error>"))
    assert xmldoc.page_status(no_code, 200) == ("error", None)
    html = xmldoc.parse_page("<html><body>Service unavailable</body>")
    assert xmldoc.page_status(html, 503) == ("error", None)
    truncated = xmldoc.parse_page(page("ListRecords", "<ListRecords><record>")[:-20])
    assert not truncated["well_formed"]
    two_roots = xmldoc.parse_page(page("Identify", "<Identify/>") + "<x/>")
    assert not two_roots["well_formed"]
    with_dtd = xmldoc.parse_page('<!DOCTYPE OAI-PMH [<!ENTITY e "v">]>' + page("Identify", "<Identify/>")[38:])
    assert not with_dtd["well_formed"]


def test_well_formed_payloads():
    assert xmldoc.well_formed(None) is None
    assert xmldoc.well_formed("<a><b/></a>")
    assert xmldoc.well_formed('<!DOCTYPE a [<!ENTITY x "y">]><a>&x;</a>')
    assert not xmldoc.well_formed('<!DOCTYPE a [<!ENTITY x "y">]><a>&x;</a>', allow_doctype=False)
    assert not xmldoc.well_formed("<a></a><b/>")
    assert not xmldoc.well_formed("<a>")
    assert not xmldoc.well_formed("<a>&undefined;</a>")
    assert xmldoc.dublin_core("<a>") is None


def test_discovery_items():
    sets_page = page(
        "ListSets",
        "<ListSets><set><setSpec>a:b</setSpec><setName>A &amp; B</setName></set>"
        "<set><setSpec>c</setSpec><setName></setName></set><resumptionToken/></ListSets>",
    )
    parsed = xmldoc.parse_page(sets_page, "sets")
    assert [(i["setspec"], i["setname"]) for i in parsed["items"]] == [("a:b", "A & B"), ("c", "")]
    assert parsed["token"] == ""
    ident = xmldoc.parse_page(
        page("Identify", "<Identify><repositoryName>R</repositoryName><description><x>1</x><y>2</y></description></Identify>"),
        "identify",
    )
    assert [(i["position"], i["name"], i["description"]) for i in ident["items"]] == [(1, "repositoryName", "R"), (2, "description", "12")]
    assert ident["item_count"] == 0


def test_few_pages_are_held_parsed_at_a_time(spark, monkeypatch):
    from types import SimpleNamespace

    import pyarrow as pa
    from pyspark.sql import types as T

    from metaharvest.sources import pages

    parsed, parse = [], xmldoc.parse_page
    monkeypatch.setattr(xmldoc, "parse_page", lambda body, want: parsed.append(body) or parse(body, want))
    schema = T.StructType().add("response_id", "long").add("http_status", "integer").add("body", "string")
    table = SimpleNamespace(sparkSession=spark, schema=schema, mapInArrow=lambda run, _: run)
    body = page("ListIdentifiers", "<ListIdentifiers><header><identifier>a</identifier></header></ListIdentifiers>")
    batch = pa.RecordBatch.from_pydict({"response_id": range(1000), "http_status": [200] * 1000, "body": [body] * 1000})
    out = pages.parse_pages(table, "headers")(iter([batch]))
    first = next(out)
    assert len(parsed) == first.num_rows <= 50
    rest = pa.Table.from_batches([first, *out])
    assert rest["response_id"].to_pylist() == list(range(1000)) and len(parsed) == 1000
