"""Fetching protocol pages over HTTP.

Each request is sent to its repository and the resumption-token chain is
followed to its end.  Pages are handed on one by one as they arrive, so a
task needs the memory of one page however long a list is, and every page is
landed as one row with the request it answers.  A repository is asked by a
limited number of tasks at a time, because token chains are serial and
repositories throttle parallel harvesters; different repositories are
fetched in parallel.  While a request waits to be tried again, its task sends
others.  The function that sends a request can be replaced, for
recorded responses or tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import functools
import heapq
import http.client
import itertools
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaharvest import session, tables
from metaharvest.functions import xmldoc
from metaharvest.plans.catalog import DEFAULT_CONNECT_RETRY, DEFAULT_CONNECT_TIMEOUT, normalize_url

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("request_token", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# A fetch function takes (url, form fields, timeout seconds) and returns
# (http status or None, content type, body text, error message) and may
# add a fifth item: the server's Retry-After delay in seconds.
Fetch = Callable[[str, dict, float], tuple]

#: Requests that a task has under way while some of them wait to be tried again.
MOST_OPEN = 1000


@dataclass(frozen=True)
class Connection:
    """How requests reach a repository.

    ``request_timeout`` limits a whole answer in seconds (0: no limit).
    Redirects are followed only if ``redirect`` is set, at most ``max_redirect``
    times (0: ten).  Names and passwords appear in no text made from this.
    """

    request_timeout: float = 0
    redirect: bool = False
    max_redirect: int = 0
    proxy: str | None = None
    proxy_user: str | None = field(default=None, repr=False)
    proxy_password: str | None = field(default=None, repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)

    @functools.lru_cache(maxsize=8)  # a new opener reads all trusted certificates
    def opener(self) -> urllib.request.OpenerDirector:
        proxies = {}
        if self.proxy:
            scheme, _, host = self.proxy.rpartition("://")
            if self.proxy_user:
                login = urllib.parse.quote(self.proxy_user, safe="") + ":" + urllib.parse.quote(self.proxy_password or "", safe="")
                host = f"{login}@{host}"
            proxies = dict.fromkeys(("http", "https"), f"{scheme or 'http'}://{host}")
        return urllib.request.build_opener(urllib.request.ProxyHandler(proxies), _Redirects(self))

    def __call__(self, url: str, form: dict, timeout: float) -> tuple:
        """POST the protocol arguments as a form; never raises."""
        request = urllib.request.Request(url, urllib.parse.urlencode(form).encode(), method="POST")
        if self.user is not None:
            login = base64.b64encode(f"{self.user}:{self.password or ''}".encode()).decode()
            # Not repeated after a redirect, which may lead to another host.
            request.add_unredirected_header("Authorization", f"Basic {login}")
        try:
            with self.opener().open(request, timeout=timeout or None) as answer:
                charset = answer.headers.get_content_charset() or "utf-8"
                return answer.status, answer.headers.get("Content-Type"), self._read(answer).decode(charset, "replace"), None
        except urllib.error.HTTPError as exc:
            wait = (exc.headers or {}).get("Retry-After") or ""
            body = exc.read().decode("utf-8", "replace") if exc.fp else None
            return exc.code, (exc.headers or {}).get("Content-Type"), body, str(exc), float(wait) if wait.strip().isdigit() else None
        except (OSError, ValueError, LookupError, http.client.HTTPException) as exc:
            return None, None, None, f"{type(exc).__name__}: {getattr(exc, 'reason', exc)}"

    def _read(self, answer) -> bytes:
        if not self.request_timeout:
            return answer.read()
        end, parts = time.monotonic() + self.request_timeout, []
        while part := answer.read1(1 << 16):
            parts.append(part)
            if time.monotonic() > end:
                raise TimeoutError(f"no complete answer within {self.request_timeout} seconds")
        return b"".join(parts)


class _Redirects(urllib.request.HTTPRedirectHandler):
    """Sends the same form again to the new address."""

    def __init__(self, connection: Connection) -> None:
        self._follow = connection.redirect
        self.max_redirections = connection.max_redirect or 10

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        if not self._follow or not newurl.lower().startswith(("http://", "https://")):
            return None
        return urllib.request.Request(newurl, req.data, method="POST", origin_req_host=req.origin_req_host, unverifiable=True)


http_post = Connection()


def request_form(row: dict) -> dict:
    """Form fields of the first request of a list or single request."""
    form = {"verb": row["verb"]}
    for key, arg in (
        ("metadata_prefix", "metadataPrefix"),
        ("setspec", "set"),
        ("from_arg", "from"),
        ("until_arg", "until"),
        ("identifier", "identifier"),
    ):
        if row.get(key) is not None:
            form[arg] = row[key]
    return form


def _page(row: dict, token: str | None, status: int | None, content_type: str | None, body: str | None, error: str | None) -> dict:
    return {
        "request_id": row["request_id"],
        "request_token": token,
        "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        "http_status": status,
        "content_type": content_type,
        "body": body,
        "error": error,
    }


class _Chain:
    """A request and how far its resumption tokens have been followed."""

    def __init__(self, row: dict) -> None:
        self.row, self.token, self.sent, self.failed = row, None, set(), 0
        #: Seconds to wait before the next attempt; None after the last page.
        self.pause: float | None = 0.0
        #: Whether the server asked for that wait.
        self.asked = False

    def send(self, fetch: Fetch, backoff_s: float, want: str = "none") -> dict:
        """The page that the next attempt gives."""
        row, token, url = self.row, self.token, self.row["url"]
        self.pause, self.asked = None, False
        if not isinstance(url, str) or not url.lower().startswith(("http://", "https://")):
            return _page(row, None, None, None, None, f"not an http or https address: {url}") | {"parsed": None}
        form = request_form(row) if token is None else {"verb": row["verb"], "resumptionToken": token}
        status, content_type, body, error, *delay = fetch(url, form, float(row["timeout"]))
        parsed = xmldoc.parse_page(body, want) if status == 200 else None
        if parsed is None or not parsed["well_formed"]:
            if self.failed < int(row["retries"]):
                self.asked = bool(delay) and delay[0] is not None
                self.pause = delay[0] if self.asked else backoff_s * 2**self.failed
                self.failed += 1
            return _page(row, token, status, content_type, body, error) | {"parsed": None}
        following = None if parsed["has_error"] else parsed["token"]
        if following and following in self.sent:
            error = "the repository handed out a resumption token twice"
        elif following:
            self.sent.add(following)
            self.token, self.failed, self.pause = following, 0, 0.0
        return _page(row, token, status, content_type, body, error) | {"parsed": parsed}


def fetch_chain(row: dict, fetch: Fetch, backoff_s: float = 1.0, want: str = "none") -> Iterator[dict]:
    """Send one request and follow its resumption tokens, page by page.

    A failed attempt (no answer, another HTTP status than 200, a page that is
    not well-formed) is landed and tried again with the same token up to
    ``retries`` times with exponential backoff, or after the server's
    ``Retry-After`` delay.  A protocol error is an answer and ends the chain.
    Pages without records are followed like others.  A token already sent ends
    the chain, with an error on its last page; an address that is not http or
    https gives one page with an error.  ``parsed`` holds the parsed page with
    the items that ``want`` names, or None.
    """
    chain = _Chain(row)
    while chain.pause is not None:
        time.sleep(chain.pause)
        yield chain.send(fetch, backoff_s, want)


def fetch_chains(rows: Iterable[dict], fetch: Fetch, backoff_s: float = 1.0, most: int = MOST_OPEN) -> Iterator[dict]:
    """The pages that ``fetch_chain`` gives for each of many requests.

    One attempt is made at a time, but while a request waits to be tried again
    others are sent, so that a repository that cannot be reached does not cost
    the sum of all waits.  A delay that a server asks for holds for all requests
    to its address.  At most ``most`` requests are under way at a time.
    """
    rows, waiting, quiet = enumerate(rows), [], {}
    while True:
        if len(waiting) < most and not (waiting and waiting[0][0] <= time.monotonic()):
            for number, row in itertools.islice(rows, 1):
                heapq.heappush(waiting, (0.0, number, _Chain(row)))
        if not waiting:
            return
        due, number, chain = heapq.heappop(waiting)
        url = chain.row["url"]
        if quiet.get(url, due) > due:
            heapq.heappush(waiting, (quiet[url], number, chain))
            continue
        time.sleep(max(0.0, due - time.monotonic()))
        yield chain.send(fetch, backoff_s)
        if chain.pause is not None:
            due = time.monotonic() + chain.pause
            if chain.asked:
                quiet[url] = max(due, quiet.get(url, due))
            heapq.heappush(waiting, (due, number, chain))


def fetch_requests(
    requests: DataFrame, repositories: DataFrame, fetch: Fetch | None = None, backoff_s: float = 1.0, per_repository: int = 1
) -> DataFrame:
    """Land every page of every request (see module docstring).  At most
    ``per_repository`` tasks ask one repository at a time."""
    session.prepare(requests.sparkSession)
    repos = repositories.select(
        "repo_id",
        normalize_url(F.col("base_url")).alias("url"),
        F.coalesce("connect_timeout", F.lit(DEFAULT_CONNECT_TIMEOUT)).alias("timeout"),
        F.coalesce("connect_retry", F.lit(DEFAULT_CONNECT_RETRY)).alias("retries"),
    )
    defaults = {"timeout": DEFAULT_CONNECT_TIMEOUT, "retries": DEFAULT_CONNECT_RETRY}
    work = requests.join(repos, "repo_id", "left").fillna(defaults)
    # An explicit partition count keeps adaptive execution from merging
    # the endpoints back into a few serial tasks.
    parts = max(1, requests.sparkSession.sparkContext.defaultParallelism)
    work = work.repartition(parts, F.col("repo_id"), F.pmod(F.hash("request_id"), F.lit(per_repository)))
    fn = fetch or http_post

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.to_dict("records"))
        for page in fetch_chains(rows, fn, backoff_s):
            yield pd.DataFrame([page], columns=PAGE_SCHEMA.fieldNames())

    return work.mapInPandas(run, PAGE_SCHEMA)


def fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Issue every recorded harvest request to its repository and land the
    response pages (offline, every attempt lands as a failed page)."""
    return fetch_requests(
        tables.read(spark, folder, "harvest_requests"), tables.read(spark, folder, "repositories"), backoff_s=0.2
    )
