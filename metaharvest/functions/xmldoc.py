"""Per-document XML helpers that run inside Spark tasks.

Spark's own XML functions are lenient (they accept two roots or trailing
junk), are not namespace-aware and fail the job on malformed input, so the
few things that need a real XML parser live here: well-formedness checks,
namespace-aware Dublin Core and MARCXML extraction and the shredding of
protocol response pages.  Every function takes one document and returns
plain Python values; the Arrow-batched wrappers in ``payload`` and
``sources.pages`` call them once per row, and everything after that
(joins, grouping, ranking) is done by Spark.
"""

from __future__ import annotations

import hashlib
import re
import xml.etree.ElementTree as ET
import xml.parsers.expat as expat
from collections import Counter

# Namespace URIs of the formats this library understands.  Payloads are
# matched by namespace URI, never by prefix.  The first entry of each tuple
# is the published URI; the second is the one used by the example
# repositories in this project's data.
DC_NAMESPACES = (
    "http://purl.org/dc/elements/1.1/",
    "http://ns.harvest.example/dc/elements/1.1/",
)
MARC_NAMESPACES = (
    "http://www.loc.gov/MARC21/slim",
    "http://ns.harvest.example/marc21/slim",
)

# The six protocol verbs a response page can answer.
VERBS = (
    "Identify",
    "ListMetadataFormats",
    "ListSets",
    "ListIdentifiers",
    "ListRecords",
    "GetRecord",
)
# Child element of each list verb that makes one item of the list.
ITEM_ELEMENT = {
    "ListRecords": "record",
    "GetRecord": "record",
    "ListIdentifiers": "header",
    "ListSets": "set",
    "ListMetadataFormats": "metadataFormat",
}
# Error codes that mean "nothing to return" rather than a failure.
EMPTY_ERROR_CODES = ("noRecordsMatch", "idDoesNotExist")

DC_CORE_ELEMENTS = ("title", "creator", "subject", "description", "date", "language", "identifier")


def _local(name: str) -> str:
    return name.rsplit("}", 1)[-1]


def _ns(name: str) -> str | None:
    return name[1:].split("}", 1)[0] if name.startswith("{") else None


# ---------------------------------------------------------------- well-formed


def well_formed(text: str | None, allow_doctype: bool = True, namespaces: bool = False) -> bool | None:
    """True when ``text`` is one well-formed XML 1.0 document.

    ``None`` for ``None``.  A document type declaration (internal subset
    included) is accepted unless ``allow_doctype`` is false.  With
    ``namespaces``, every prefix must also be bound.
    """
    if text is None:
        return None
    parser = expat.ParserCreate(namespace_separator="}" if namespaces else None)
    seen = []
    parser.StartDoctypeDeclHandler = lambda *args: seen.append(True)
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return False
    return allow_doctype or not seen


def digest(text: str | None) -> str | None:
    """SHA-256 of what a document says, ``None`` if it is not well-formed.

    Namespace prefixes, the order of attributes, comments and white space
    between elements do not count; the order of elements and all other text do.
    Where a prefix is not bound, names count as they are written.
    """
    if text is None:
        return None
    for separator in ("}", None):
        found = hashlib.sha256()
        waiting: list[str] = []
        inside_leaf = False

        def add_text():
            value = "".join(waiting)
            waiting.clear()
            if value.strip(" \t\r\n") or (value and inside_leaf):
                found.update(repr(value).encode())

        def start(name, attributes):
            nonlocal inside_leaf
            inside_leaf = False
            add_text()
            inside_leaf = True
            found.update(repr((name, sorted(attributes.items()))).encode())

        def end(name):
            nonlocal inside_leaf
            add_text()
            inside_leaf = False
            found.update(b"/")

        parser = expat.ParserCreate(namespace_separator=separator)
        parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, waiting.append
        try:
            parser.Parse(text, True)
        except expat.ExpatError:
            continue
        return found.hexdigest()
    return None


def _tree(text: str | None):
    if text is None:
        return None
    parser = ET.XMLPullParser(events=("start-ns", "start"))
    bindings: dict[str, str] = {}
    root = None
    try:
        parser.feed(text)
        parser.close()
        for event, value in parser.read_events():
            if event == "start-ns":
                bindings.setdefault(value[0], value[1])
            elif root is None:
                root = value
    except ET.ParseError:
        return None
    if root is None:
        return None
    return root, bindings


def _text(elem) -> str:
    return "".join(elem.itertext())


# ---------------------------------------------------------------- Dublin Core


def _dublin_core_elements(root, bindings: dict[str, str], namespaces):
    uris = {bindings["dc"]} if "dc" in bindings else set(namespaces)
    for elem in root.iter():
        if isinstance(elem.tag, str) and _ns(elem.tag) in uris:
            yield _local(elem.tag), elem


def dublin_core_texts(text: str | None, namespaces=DC_NAMESPACES) -> list[tuple[str, str, int]] | None:
    """Every Dublin Core element of a payload as (local name, trimmed text,
    number among equal ones); ``None`` if the payload is not well-formed."""
    parsed = _tree(text)
    if parsed is None:
        return None
    seen: Counter = Counter()
    out = []
    for local, elem in _dublin_core_elements(*parsed, namespaces):
        value = (local, _text(elem).strip())
        seen[value] += 1
        out.append((*value, seen[value]))
    return out


def dublin_core(text: str | None, namespaces=DC_NAMESPACES) -> dict | None:
    """Dublin Core elements of a payload, or ``None`` if it is not well-formed.

    Elements are matched by namespace URI and local name at any depth: the
    URI the payload binds to prefix ``dc`` if it binds one, else any of
    ``namespaces``.  Values keep their text exactly (entities decoded,
    CDATA included, not trimmed), in document order, repeats kept.
    ``isbn_candidates`` holds identifier texts whose ``xsi:type`` ends in
    ``ISBN``; ``present`` lists the distinct local names found.
    """
    parsed = _tree(text)
    if parsed is None:
        return None
    out: dict[str, list] = {name: [] for name in DC_CORE_ELEMENTS}
    isbn: list[str] = []
    present: list[str] = []
    for local, elem in _dublin_core_elements(*parsed, namespaces):
        if local not in present:
            present.append(local)
        if local in out:
            value = _text(elem)
            out[local].append(value)
            if local == "identifier":
                for key, attr in elem.attrib.items():
                    if key.startswith("{") and key.endswith("}type") and attr.endswith("ISBN"):
                        isbn.append(value)
                        break
    out["isbn_candidates"] = isbn
    out["present"] = present
    return out


# ---------------------------------------------------------------- MARCXML


def marc_record(text: str | None, namespaces=MARC_NAMESPACES) -> dict | None:
    """Fields of a MARCXML record, or ``None`` unless the payload is a
    well-formed document whose root is ``record`` in a MARC namespace.

    ``fields`` has one tuple per output row:
    ``(field_no, subfield_no, tag, ind1, ind2, code, value)`` with the
    leader as field 0 (tag ``LDR``), control fields with subfield 0, and one
    row per subfield of each data field.  Attribute values are kept exactly,
    so a blank indicator stays one space.
    """
    parsed = _tree(text)
    if parsed is None:
        return None
    root, _ = parsed
    uri = _ns(root.tag)
    if uri not in namespaces or _local(root.tag) != "record":
        return None
    prefix = "{" + uri + "}"
    leader = None
    rows = []
    control: dict[str, str] = {}
    host_links: list[str] = []
    isbn: list[str] = []
    field_no = 0
    for child in root:
        tag = child.tag
        if not isinstance(tag, str):
            continue
        if tag == prefix + "leader":
            if leader is None:
                leader = _text(child)
                rows.append((0, 0, "LDR", None, None, None, leader))
        elif tag == prefix + "controlfield":
            field_no += 1
            value = _text(child)
            ftag = child.get("tag")
            rows.append((field_no, 0, ftag, None, None, None, value))
            if ftag is not None and ftag not in control:
                control[ftag] = value
        elif tag == prefix + "datafield":
            field_no += 1
            ftag = child.get("tag")
            sub_no = 0
            for sub in child:
                if sub.tag != prefix + "subfield":
                    continue
                sub_no += 1
                code = sub.get("code")
                value = _text(sub)
                rows.append((field_no, sub_no, ftag, child.get("ind1"), child.get("ind2"), code, value))
                if ftag == "773" and code == "w":
                    host_links.append(value)
                elif ftag == "020" and code == "a":
                    isbn.append(value)
    return {
        "leader": leader,
        "fields": rows,
        "control": control,
        "host_links": host_links,
        "isbn_candidates": isbn,
    }


# ---------------------------------------------------------------- response pages


def _tag_end(raw: bytes, start: int) -> int:
    """Index just past the ``>`` closing the start tag that begins at ``start``."""
    quote = 0
    i = start + 1
    n = len(raw)
    while i < n:
        ch = raw[i]
        if quote:
            if ch == quote:
                quote = 0
        elif ch in (0x22, 0x27):
            quote = ch
        elif ch == 0x3E:
            return i + 1
        i += 1
    return n


class _PageParser:
    """Streaming parser for one protocol response page.

    Collects the envelope (verb element, error code, resumption token) and
    the list items, and cuts each record payload out of the source text so
    the payload keeps its bytes; namespace declarations the payload inherits
    from the envelope are added to its root element.
    """

    def __init__(self, body: str, want: str):
        self.body = body
        self.raw = body.encode("utf-8")
        self.want = want
        self.depth = 0
        self.stack: list[str] = []
        self.ns_stack: list[dict] = []
        self.pending_ns: dict = {}
        self.doctype = False
        self.root = None
        self.verb = None
        self.verb_depth = None
        self.errors: list[str | None] = []
        self.token = None
        self.token_seen = False
        self.complete_list_size = None
        self.items: list[dict] = []
        self.item_count = 0
        self.capture: list[str] | None = None
        self.capture_key = None
        self.capture_depth = None
        self.item = None
        self.in_header = False
        self.in_metadata = False
        self.payload_start = None
        self.payload_ns = None
        self.payload_decl = None
        self.payload_done = False

    # expat callbacks -------------------------------------------------
    def ns_decl(self, prefix, uri):
        self.pending_ns[prefix] = uri

    def doctype_decl(self, *args):
        self.doctype = True

    def chars(self, data):
        if self.capture is not None:
            self.capture.append(data)

    def start(self, name, attrs):
        local = _local(name)
        self.depth += 1
        self.stack.append(local)
        declared = self.pending_ns
        self.pending_ns = {}
        self.ns_stack.append(declared)
        d = self.depth
        if d == 1:
            self.root = local
            return
        if d == 2:
            if local == "error":
                self.errors.append(attrs.get("code"))
            elif local in VERBS and self.verb is None:
                self.verb = local
                self.verb_depth = 2
            return
        if self.verb is None or self.stack[1] != self.verb:
            return
        verb = self.verb
        if d == 3:
            if local == "resumptionToken":
                self.token_seen = True
                size = attrs.get("completeListSize")
                if size is not None and size.strip().isdigit():
                    self.complete_list_size = int(size.strip())
                self._begin_capture("token")
                return
            if verb == "Identify":
                self.item = {"name": local, "position": len(self.items) + 1}
                self.items.append(self.item)
                self._begin_capture("description")
                return
            if local == ITEM_ELEMENT.get(verb):
                self.item_count += 1
                if self.want == "none":
                    self.item = None
                    return
                self.item = {"position": self.item_count}
                if verb == "ListIdentifiers":
                    self._begin_header(attrs)
                elif verb == "ListSets":
                    self.item.update(setspec=None, setname=None)
                elif verb == "ListMetadataFormats":
                    self.item.update(metadataPrefix=None, schema=None, metadataNamespace=None)
                else:
                    self.item.update(identifier=None, datestamp=None, sets=None, deleted=False, content=None)
                self.items.append(self.item)
            return
        item = self.item
        if item is None:
            return
        if verb in ("ListRecords", "GetRecord"):
            if d == 4:
                if local == "header" and not self.in_header and "status_seen" not in item:
                    self._begin_header(attrs)
                elif local == "metadata":
                    self.in_metadata = True
                    self.payload_done = False
            elif d == 5 and self.in_header:
                self._header_field(local)
            elif d == 5 and self.in_metadata and not self.payload_done and self.payload_start is None:
                if self.want == "records":
                    self.payload_start = self._index()
                    self.payload_decl = declared
                    inherited: dict = {}
                    for scope in self.ns_stack[:-1]:
                        inherited.update(scope)
                    self.payload_ns = inherited
        elif verb == "ListIdentifiers":
            if d == 4 and self.in_header:
                self._header_field(local)
        elif verb == "ListSets":
            if d == 4 and local in ("setSpec", "setName") and item.get(local.lower()) is None:
                self._begin_capture(local.lower())
        elif verb == "ListMetadataFormats":
            if d == 4 and local in ("metadataPrefix", "schema", "metadataNamespace") and item.get(local) is None:
                self._begin_capture(local)

    def end(self, name):
        d = self.depth
        local = self.stack.pop()
        self.ns_stack.pop()
        self.depth -= 1
        if self.capture is not None and self.capture_depth == d:
            self._end_capture()
        if self.verb is None or d < 3:
            return
        verb = self.verb
        if verb in ("ListRecords", "GetRecord"):
            if d == 5 and self.payload_start is not None and self.in_metadata:
                self.item["content"] = self._payload(self.payload_start, self._index())
                self.payload_start = None
                self.payload_done = True
            elif d == 4 and local == "header":
                self.in_header = False
            elif d == 4 and local == "metadata":
                self.in_metadata = False
            elif d == 3:
                self.item = None
        elif verb == "ListIdentifiers":
            if d == 3:
                self.in_header = False
                self.item = None
        elif d == 3:
            self.item = None

    # helpers ---------------------------------------------------------
    def _index(self):
        return self.parser.CurrentByteIndex

    def _begin_capture(self, key):
        self.capture = []
        self.capture_key = key
        self.capture_depth = self.depth

    def _end_capture(self):
        value = "".join(self.capture)
        key = self.capture_key
        self.capture = None
        if key == "token":
            self.token = value
        elif key == "description":
            self.item["description"] = value
        elif key == "setSpec_header":
            if self.item["sets"] is None:
                self.item["sets"] = []
            self.item["sets"].append(value)
        elif key in ("identifier", "datestamp"):
            if self.item.get(key) is None:
                self.item[key] = value
        else:
            if self.item is not None and self.item.get(key) is None:
                self.item[key] = value

    def _begin_header(self, attrs):
        self.in_header = True
        self.item["status_seen"] = True
        self.item["deleted"] = attrs.get("status") == "deleted"
        self.item.setdefault("identifier", None)
        self.item.setdefault("datestamp", None)
        self.item.setdefault("sets", None)

    def _header_field(self, local):
        if local == "identifier" and self.item.get("identifier") is None:
            self._begin_capture("identifier")
        elif local == "datestamp" and self.item.get("datestamp") is None:
            self._begin_capture("datestamp")
        elif local == "setSpec":
            self._begin_capture("setSpec_header")

    def _payload(self, start: int, end_index: int) -> str:
        raw = self.raw
        tag_end = _tag_end(raw, start)
        if raw[tag_end - 2 : tag_end] == b"/>" and end_index <= tag_end:
            stop = tag_end
        else:
            stop = raw.find(b">", end_index) + 1
        text = raw[start:stop].decode("utf-8")
        extra = []
        for prefix, uri in sorted(self.payload_ns.items(), key=lambda kv: kv[0] or ""):
            if prefix in self.payload_decl or not uri:
                continue
            attr = "xmlns" if prefix is None else "xmlns:" + prefix
            extra.append(f' {attr}="{_escape_attr(uri)}"')
        if extra:
            m = re.match(r"<[^\s/>]+", text)
            cut = m.end()
            text = text[:cut] + "".join(extra) + text[cut:]
        return text

    def run(self):
        parser = expat.ParserCreate(namespace_separator="}")
        parser.buffer_text = True
        parser.StartElementHandler = self.start
        parser.EndElementHandler = self.end
        parser.CharacterDataHandler = self.chars
        parser.StartNamespaceDeclHandler = self.ns_decl
        parser.StartDoctypeDeclHandler = self.doctype_decl
        self.parser = parser
        try:
            parser.Parse(self.body, True)
        except expat.ExpatError:
            return False
        return True


def _escape_attr(value: str) -> str:
    return value.replace("&", "&amp;").replace('"', "&quot;").replace("<", "&lt;")


def parse_page(body: str | None, want: str = "records") -> dict:
    """Shred one response page.

    ``want`` is ``"none"`` (envelope and item count only) or ``"records"``
    / ``"headers"`` / ``"sets"`` / ``"formats"`` / ``"identify"`` (also the
    items).  Returns a dict with ``well_formed`` (one root, no document type
    declaration), ``verb``, ``has_error``, ``error_code`` (of the first
    error element), ``token`` (resumption token text, ``None`` if absent),
    ``complete_list_size``, ``item_count`` and ``items``.
    """
    out = {
        "well_formed": False,
        "verb": None,
        "has_error": False,
        "error_code": None,
        "token": None,
        "complete_list_size": None,
        "item_count": 0,
        "items": [],
    }
    if body is None:
        return out
    page = _PageParser(body, want)
    ok = page.run()
    if not ok or page.doctype:
        return out
    out.update(
        well_formed=True,
        verb=page.verb,
        has_error=bool(page.errors),
        error_code=page.errors[0] if page.errors else None,
        token=page.token,
        complete_list_size=page.complete_list_size,
        item_count=page.item_count,
        items=page.items,
    )
    return out


def page_status(parsed: dict, http_status: int | None) -> tuple[str, str | None]:
    """Outcome of a page: ``ok``, ``empty`` or ``error`` with its error code."""
    if http_status != 200 or not parsed["well_formed"]:
        return "error", None
    if parsed["has_error"]:
        code = parsed["error_code"]
        if code is None:
            return "error", None
        return ("empty" if code in EMPTY_ERROR_CODES else "error"), code
    return "ok", None


def isbn_candidates(text: str | None, dc_namespaces=DC_NAMESPACES, marc_namespaces=MARC_NAMESPACES) -> list[str] | None:
    """ISBN candidates of a payload in one parse: Dublin Core identifier
    texts whose ``xsi:type`` ends in ``ISBN`` and subfield ``a`` of MARC
    data field 020.  ``None`` when the payload is not well-formed."""
    parsed = _tree(text)
    if parsed is None:
        return None
    root, bindings = parsed
    dc_uris = {bindings["dc"]} if "dc" in bindings else set(dc_namespaces)
    out: list[str] = []
    for elem in root.iter():
        tag = elem.tag
        if not isinstance(tag, str) or not tag.startswith("{"):
            continue
        uri, local = tag[1:].split("}", 1)
        if uri in dc_uris and local == "identifier":
            for key, attr in elem.attrib.items():
                if key.startswith("{") and key.endswith("}type") and attr.endswith("ISBN"):
                    out.append(_text(elem))
                    break
    root_uri = _ns(root.tag)
    if root_uri in marc_namespaces and _local(root.tag) == "record":
        prefix = "{" + root_uri + "}"
        for field in root.findall(prefix + "datafield"):
            if field.get("tag") == "020":
                for sub in field.findall(prefix + "subfield"):
                    if sub.get("code") == "a":
                        out.append(_text(sub))
    return out
