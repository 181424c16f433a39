"""A plain serial client over recorded exchanges, as an independent reading of
what a harvest of the live endpoints must give."""

from __future__ import annotations

import calendar
import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

NOTHING = ("noRecordsMatch", "idDoesNotExist")


class ReadFailed(Exception):
    pass


def local(element):
    return element.tag.rsplit("}", 1)[-1]


def texts(element, name):
    return ["".join(child.itertext()) for child in element if local(child) == name]


def canonical(payload):
    if payload is None:
        return None
    text = payload if isinstance(payload, str) else ET.tostring(payload, encoding="unicode")
    return ET.canonicalize(text, strip_text=True, rewrite_prefixes=True)


def timestamp(text):
    found = re.fullmatch(r"(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d)(?:\.\d+)?Z?)?", text or "")
    return dt.datetime.fromisoformat(f"{found[1]} {found[2] or '00:00:00'}") if found else None


def windows(start, end, size):
    count, unit = size.split()
    while start < end:
        if unit.startswith("mon"):
            year, month = divmod(start.year * 12 + start.month - 1 + int(count), 12)
            after = start.replace(year=year, month=month + 1, day=min(start.day, calendar.monthrange(year, month + 1)[1]))
        else:
            after = start + dt.timedelta(**{unit.rstrip("s") + "s": int(count)})
        yield start, min(after, end)
        start = after


class Client:
    """``exchanges``: (source, verb, arguments..., token, status, body) in order."""

    def __init__(self, exchanges):
        self.answers = defaultdict(list)
        for row in exchanges:
            self.answers[tuple(row[:8])].append(row[8:])

    def page(self, *request):
        for status, body in self.answers[request][:4]:
            if status == 200 and body is not None and "<!DOCTYPE" not in body:
                try:
                    return ET.fromstring(body)
                except ET.ParseError:
                    pass
        raise ReadFailed("request not answered")

    def pages(self, source, verb, *arguments):
        request, sent = (*arguments, None), set()
        while True:
            root = self.page(source, verb, *request)
            errors = [child.get("code") for child in root if local(child) == "error"]
            if errors:
                raise ReadFailed(errors[0])
            answer = next(child for child in root if local(child) == verb)
            yield answer
            token = "".join(texts(answer, "resumptionToken"))
            if not token:
                return
            if token in sent:
                raise ReadFailed("resumption token repeated")
            sent.add(token)
            request = (None,) * 5 + (token,)

    def records(self, source, verb, *arguments):
        try:
            pages = list(self.pages(source, verb, *arguments))
        except ReadFailed as failure:
            if str(failure) in NOTHING:
                return
            raise
        for record in (child for page in pages for child in page if local(child) == "record"):
            header = next(child for child in record if local(child) == "header")
            payload = [child[0] for child in record if local(child) == "metadata" and len(child)]
            yield (
                (texts(header, "identifier") or [None])[0],
                timestamp((texts(header, "datestamp") or [None])[0]),
                texts(header, "setSpec") or None,
                header.get("status") == "deleted",
                canonical(payload[0]) if payload else None,
            )
