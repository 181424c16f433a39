"""``spark.read.format("oai")``: a live repository as a DataFrame or a stream.

Scope: ``url`` (http or https) and ``metadataPrefix`` are required; ``set``
names one set or several separated by commas, ``from`` and ``until`` bound the
datestamps (a day as ``until`` is included), and ``headersOnly`` leaves out the
payloads.  ``window``, an interval such as ``6 hours`` or ``1 month``, cuts the
dates into parts that are fetched in parallel.  ``granularity`` is the form of
the repository's date bounds, ``YYYY-MM-DD`` or, by default, whole seconds.

Connection: ``connect_timeout``, ``request_timeout``, ``connect_retry``,
``request_redirect``, ``request_max_redirect``, ``http_proxy``, ``proxy_user``,
``proxy_password``, ``user`` and ``password``.

Filters on ``datestamp`` narrow the requests and an equality on ``identifier``
asks for that record only; filters never widen the scope and are checked again
by Spark.  A record that is in several of the sets appears once.  Pages are
turned into rows as they arrive, so a limit stops the reading early.  A read
that cannot be completed raises an error.

As a stream, each micro-batch reads the records changed since the last one.
``lookback`` (an interval) starts it a little earlier, for repositories that
show changes late; records read again that way replace themselves in a keyed
copy.

``replay`` names a file of recorded responses on the local machine, as JSON
lines (``{"form": ..., "body": ...}``), used in place of HTTP in tests.

Register once per session with ``register(spark)``.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re
import urllib.parse
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from metaharvest.operators.windows import FIXED_UNITS, MONTH_UNITS

RECORD_SCHEMA = (
    "identifier string, content string, sets array<string>, datestamp timestamp_ntz, "
    "metadata_prefix string, deleted boolean"
)
HEADER_SCHEMA = "identifier string, sets array<string>, datestamp timestamp_ntz, metadata_prefix string, deleted boolean"

_SCOPE = {"url", "metadataprefix", "set", "from", "until", "window", "granularity", "headersonly", "lookback", "replay", "path"}
_NUMBERS = {"connect_timeout": 300, "request_timeout": 0, "connect_retry": 3, "request_max_redirect": 0}
_TEXTS = {"request_redirect", "http_proxy", "proxy_user", "proxy_password", "user", "password"}
_MICROSECOND = dt.timedelta(microseconds=1)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(OaiDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def _parse_ts(text: str | None) -> dt.datetime | None:
    if not text:
        return None
    m = re.match(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?Z?)?$", text)
    if not m:
        raise ValueError(f"not a datestamp: {text!r}")
    value = dt.datetime.fromisoformat(m.group(1) + " " + (m.group(2) or "00:00:00"))
    if m.group(3):
        value = value.replace(microsecond=int(m.group(3)[:6].ljust(6, "0")))
    return value


def step(start: dt.datetime, interval: str) -> dt.datetime:
    """The time one interval after ``start``.  Months keep the day where they
    can and end on their last day otherwise."""
    found = re.fullmatch(r"\s*([1-9]\d*)\s*([a-z]+)\s*", interval.lower())
    count, unit = (int(found[1]), found[2]) if found else (0, "")
    if unit in FIXED_UNITS:
        return start + dt.timedelta(seconds=count * FIXED_UNITS[unit])
    if unit not in MONTH_UNITS:
        raise ValueError(f"not an interval: {interval!r}")
    year, month = divmod(start.year * 12 + start.month - 1 + count * MONTH_UNITS[unit], 12)
    return start.replace(year=year, month=month + 1, day=min(start.day, calendar.monthrange(year, month + 1)[1]))


@dataclass
class Part(InputPartition):
    """One request: datestamps from ``start`` up to but not including ``end``,
    in the set numbered ``place``, or a single record."""

    start: dt.datetime | None = None
    end: dt.datetime | None = None
    place: int = 0
    identifier: str | None = None
    nothing: bool = False


class OaiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "oai"

    def schema(self) -> str:
        return HEADER_SCHEMA if _Repository(self.options).headers_only else RECORD_SCHEMA

    def reader(self, schema):
        return OaiReader(_Repository(self.options))

    def streamReader(self, schema):
        return OaiStreamReader(_Repository(self.options))


class _Repository:
    """A repository with the scope and the connection given by options."""

    def __init__(self, options: dict) -> None:
        options = {key.lower(): value for key, value in options.items()}
        for key, value in options.items():
            if key not in _SCOPE | _NUMBERS.keys() | _TEXTS:
                raise ValueError(f"unknown option {key!r}")
            if value == "":
                raise ValueError(f"option {key!r} is empty")
            if key in _NUMBERS and not value.isdigit():
                raise ValueError(f"option {key!r} must be a number, 0 or more")
        if not re.match(r"https?://", options.get("url", ""), re.I):
            raise ValueError("option url must be an http or https URL")
        if "metadataprefix" not in options:
            raise ValueError("option metadataPrefix is required")
        self.options = options
        self.headers_only = options.get("headersonly", "false").lower() == "true"
        self.sets = [s.strip() for s in options.get("set", "").split(",") if s.strip()] or [None]
        self.start, self.end = _parse_ts(options.get("from")), _parse_ts(options.get("until"))
        if self.end is not None:
            self.end += dt.timedelta(days=1) if len(options["until"].strip()) == 10 else _MICROSECOND

    def parts(self, start: dt.datetime | None, end: dt.datetime | None) -> list[Part]:
        """The requests that cover ``start`` up to but not including ``end``."""
        if start is not None and end is not None and start >= end:
            return [Part(nothing=True)]
        if "window" not in self.options or start is None or end is None:
            return [Part(start, end, place) for place in range(len(self.sets))]
        found = []
        while start < end:
            after = step(start, self.options["window"])
            found += [Part(start, min(after, end), place) for place in range(len(self.sets))]
            start = after
        return found

    def _bound(self, bound: dt.datetime | None) -> str | None:
        day = len(self.options.get("granularity", "")) == 10
        return None if bound is None else bound.strftime("%Y-%m-%d" if day else "%Y-%m-%dT%H:%M:%SZ")

    def _fetcher(self):
        from metaharvest.sources.fetch import Connection

        get = self.options.get
        if get("replay"):
            return _replay(get("replay"))
        return Connection(
            float(get("request_timeout", 0)), get("request_redirect", "false").lower() in ("true", "1"), int(get("request_max_redirect", 0)),
            get("http_proxy"), get("proxy_user"), get("proxy_password"), get("user"), get("password"),
        )

    def read(self, part: Part) -> Iterator[tuple]:
        """The rows of one request, page by page."""
        from metaharvest.sources.fetch import fetch_chain

        if part.nothing:
            return
        single = part.identifier is not None
        row = {
            "request_id": 0,
            "url": self.options["url"],
            "verb": "GetRecord" if single else "ListIdentifiers" if self.headers_only else "ListRecords",
            "metadata_prefix": self.options["metadataprefix"],
            "setspec": None if single else self.sets[part.place],
            "from_arg": None if single else self._bound(part.start),
            "until_arg": None if single or part.end is None else self._bound(part.end - _MICROSECOND),
            "identifier": part.identifier,
            "timeout": float(self.options.get("connect_timeout", _NUMBERS["connect_timeout"])),
            "retries": int(self.options.get("connect_retry", _NUMBERS["connect_retry"])),
        }
        page = None
        for page in fetch_chain(row, self._fetcher(), want="headers" if self.headers_only else "records"):
            if page["parsed"] is not None and not page["parsed"]["has_error"]:
                yield from self._rows(part, page["parsed"]["items"])
        _require_complete(page)

    def _rows(self, part: Part, items: list[dict]) -> Iterator[tuple]:
        for item in items:
            stamp, sets = _safe_ts(item.get("datestamp")), item["sets"]
            if part.identifier is not None and self.sets != [None] and not any(_in_set(sets, s) for s in self.sets):
                continue
            # A record in several of the sets comes with the first one.
            if part.identifier is None and any(_in_set(sets, s) for s in self.sets[: part.place]):
                continue
            if part.start is not None and (stamp is None or stamp < part.start):
                continue
            if part.end is not None and (stamp is None or stamp >= part.end):
                continue
            content = () if self.headers_only else (item["content"],)
            yield (item["identifier"], *content, sets, stamp, self.options["metadataprefix"], item["deleted"])


class OaiReader(DataSourceReader):
    def __init__(self, repository: _Repository) -> None:
        self.repository = repository
        self.start, self.end, self.identifier = repository.start, repository.end, None

    def pushFilters(self, filters):
        for f in filters:
            value = getattr(f, "value", None)  # null checks have none
            if f.attribute == ("datestamp",) and isinstance(value, dt.datetime):
                value = value.replace(tzinfo=None)
                if isinstance(f, (GreaterThan, GreaterThanOrEqual, EqualTo)):
                    self.start = value if self.start is None else max(value, self.start)
                if isinstance(f, (LessThan, LessThanOrEqual, EqualTo)):
                    self.end = value + _MICROSECOND if self.end is None else min(value + _MICROSECOND, self.end)
            elif f.attribute == ("identifier",) and isinstance(f, EqualTo) and not self.repository.headers_only:
                self.identifier = value
            yield f

    def partitions(self):
        if self.identifier is None:
            return self.repository.parts(self.start, self.end)
        return [Part(self.start, self.end, identifier=self.identifier)]

    def read(self, partition):
        return self.repository.read(partition)


class OaiStreamReader(DataSourceStreamReader):
    """Reads up to the present, or up to ``until``; offsets are datestamps."""

    def __init__(self, repository: _Repository) -> None:
        if repository.start is None:
            raise ValueError("a stream needs the option from")
        self.repository = repository

    def initialOffset(self):
        return {"end": self.repository.start.isoformat()}

    def latestOffset(self):
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        end = now if self.repository.end is None else min(now, self.repository.end)
        return {"end": max(end, self.repository.start).isoformat()}

    def partitions(self, start, end):
        first, last = dt.datetime.fromisoformat(start["end"]), dt.datetime.fromisoformat(end["end"])
        lookback = self.repository.options.get("lookback")
        if lookback and first > self.repository.start:
            first = max(first - (step(first, lookback) - first), self.repository.start)
        return self.repository.parts(first, last)

    def read(self, partition):
        return self.repository.read(partition)


def _require_complete(last: dict) -> None:
    """Raise unless the last page of a chain was answered properly: a failure
    that its retries did not mend would leave the read incomplete."""
    from metaharvest.functions import xmldoc

    error = last["error"]
    if last["parsed"] is not None and not error:
        status, code = xmldoc.page_status(last["parsed"], 200)
        if status != "error":
            return
        error = code or "unreadable page"
    raise RuntimeError(f"the repository's answer is incomplete: {error or last['http_status']}")


def _in_set(sets: list[str] | None, wanted: str) -> bool:
    """Whether a record is in a set or in one below it."""
    return any(s == wanted or s.startswith(wanted + ":") for s in sets or [])


def read_repository(spark: SparkSession, url: str, metadata_prefix: str, sets=None, **options):
    """Read a repository with the ``oai`` source."""
    register(spark)
    reader = spark.read.format("oai").option("url", url).option("metadataPrefix", metadata_prefix)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.option("set", ",".join(sets)).load() if sets else reader.load()


def _safe_ts(text):
    try:
        return _parse_ts(text)
    except ValueError:
        return None


def form_key(form: dict) -> str:
    """Canonical text of a request form (sorted, URL-encoded)."""
    return urllib.parse.urlencode(sorted(form.items()))


def _replay(path: str):
    with open(path, encoding="utf-8") as fh:
        recorded = {}
        for line in fh:
            entry = json.loads(line)
            recorded[form_key(entry["form"])] = entry["body"]

    def fetch(url, form, timeout):
        body = recorded.get(form_key(form))
        if body is None:
            return 404, "text/plain", "not recorded", "no recorded response"
        return 200, "text/xml", body, None

    return fetch
