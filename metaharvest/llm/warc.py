"""WARC archives written and read as tables of record chunks.

A payload travels as rows of record id and chunk number, so neither writer
nor reader holds more than one chunk of it at a time; both carry the digest
of the payload along.  Each writing task makes its own archive files below
the given folder and reports them; only files of successful tasks are in
the returned list, so repeated or lost tasks leave no trace in it.  As usual
for archives, each record is a gzip member of its own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest import session
from metaharvest.llm import corpus

#: Bytes of a payload per row.
CHUNK = 1 << 18
#: An archive file is closed once it is this large.
FILE_BYTES = 1 << 30
#: Smaller payloads are stored again rather than revisited.
REVISIT_FROM = 1000
#: Of gzip; higher ones take several times as long for little.
COMPRESSION = 3

FILES = "path string, records bigint"
RECORDS = "page_id bigint, chunk int, content binary, last boolean, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def plan_records(pages: DataFrame) -> DataFrame:
    """Digest and size of each page's payload, and which record it revisits.

    Of equal payloads of ``REVISIT_FROM`` bytes or more, the page with the
    largest id (all its rows, if repeated) is stored and the others refer to
    it.  A missing payload counts as empty.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    stored = known.where(F.col("size") >= REVISIT_FROM).groupBy("digest").agg(F.max("page_id").alias("first"), F.min("page_id").alias("other"))
    # Only payloads that occur on several pages need to be looked up.
    repeated = stored.where("first <> other").select("digest", "first")
    revisits = known.join(repeated, "digest").where("page_id <> first").select("page_id", "digest", F.col("first").alias("refers_to")).distinct()
    planned = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    return planned.join(revisits, ["page_id", "digest"], "left")


def _header(row: dict) -> bytes:
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    revisit = row["refers_to"] is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {''.join((row['url'] or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Payload-Length: {row['size']}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {0 if revisit else row['size']}",
    ]
    if revisit:
        lines.append(f"WARC-Refers-To: <urn:page:{row['refers_to']}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page and return the archive files (``path, records``).

    ``folder`` must be reachable by all executors.
    """
    planned = plan_records(pages).withColumn("size", F.octet_length("payload").cast("long"))
    last = F.when(F.col("refers_to").isNotNull() | (F.col("size") == 0), F.lit(0)).otherwise(F.floor((F.col("size") - 1) / CHUNK).cast("int"))
    rows = planned.select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    part = F.when(F.col("refers_to").isNull(), F.col("payload").substr(F.col("chunk") * CHUNK + 1, F.lit(CHUNK)))
    rows = rows.select("page_id", "url", "digest", "size", "refers_to", "chunk", part.alias("content"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        out, record, path, records, digest = None, None, "", 0, hashlib.sha1()
        expected = None

        def end_record() -> None:
            record.write(b"\r\n\r\n")
            record.close()

        def finish() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"path": path, "records": records}], pa.schema([("path", pa.string()), ("records", pa.int64())]))

        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if expected not in (None, digest.hexdigest()):
                        raise ValueError("a payload changed while it was written")
                    if out is not None:
                        end_record()
                    if out is not None and out.tell() >= FILE_BYTES:
                        yield finish()
                        out = None
                    if out is None:
                        system.create_dir(root, recursive=True)
                        path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(path, compression=None)
                    record = gzip.GzipFile("", "wb", COMPRESSION, out, mtime=0)
                    record.write(_header(row))
                    records += 1
                    digest, expected = hashlib.sha1(), None if row["refers_to"] is not None else row["digest"]
                if row["content"]:
                    digest.update(row["content"])
                    record.write(row["content"])
        if out is not None:
            end_record()
            yield finish()

    return rows.mapInArrow(run, FILES)


def _read_records(stream) -> Iterator[dict]:
    """The chunks of the records of one archive, in order."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        page, target = (fields.get(k, "").removeprefix("<urn:page:").rstrip(">") for k in ("warc-record-id", "warc-refers-to"))
        known = {
            "page_id": int(page) if page else None,
            "payload_bytes": int(fields["payload-length"]),
            "record_type": fields["warc-type"],
            "refers_to": int(target) if target else None,
        }
        stored = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        left, chunk, digest = int(fields["content-length"]), 0, hashlib.sha1()
        while True:
            content = stream.read(min(left, CHUNK))
            if left and not content:
                raise ValueError("the archive ends within a record")
            left -= len(content)
            digest.update(content)
            if not left and known["record_type"] == "response" and digest.hexdigest() != stored:
                raise ValueError(f"the payload of page {page} does not match its digest")
            yield known | {"chunk": chunk, "content": content, "last": not left, "payload_digest": digest.hexdigest() if left else stored}
            if not left:
                break
            chunk += 1


def read(files: DataFrame, folder: str, contents: bool = True) -> DataFrame:
    """Read archives back as record chunks.

    ``payload_digest`` is the digest of the payload up to and including the
    chunk; the row marked ``last`` has that of the whole payload.  With
    ``contents`` off, only the last row of each record is returned, without
    its content.
    """

    schema = pa.schema(
        [("page_id", pa.int64()), ("chunk", pa.int32()), ("content", pa.binary()), ("last", pa.bool_()), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(folder)
        rows: list[dict] = []
        for batch in batches:
            for path in batch["path"].to_pylist():
                with system.open_input_stream(path, compression=None, buffer_size=CHUNK) as raw, _records_of(raw) as stream:
                    for row in _read_records(stream):
                        if contents or row["last"]:
                            rows.append(row if contents else row | {"content": None})
                        if len(rows) >= (16 if contents else 1000):
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path").mapInArrow(run, RECORDS)


def _records_of(raw) -> io.BufferedReader:
    return io.BufferedReader(gzip.GzipFile(fileobj=raw), CHUNK)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and describe the records as read back."""
    pages = corpus.read(spark, folder, "pages").select("page_id", "url", "html")
    target = session.new_location(spark, "warc")
    # Written out before reading, so the archives are complete and written once.
    files = write(pages, target).checkpoint()
    spread = files.repartition(max(1, min(files.count(), spark.sparkContext.defaultParallelism * 4)), "path")
    records = read(spread, target, contents=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
