"""Web archives (WARC 1.1), written in parallel and read back in chunks.

A record's payload may be larger than a task's memory. The reader therefore streams it
as rows of record id and chunk number, each with the SHA-1 digest of the payload so far,
and holds no more than one chunk and one batch of rows at a time.

Archives are gzip files with one member per record. Writers name each file anew, and the
table of written files decides what counts, so the files of a failed or repeated task
are never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.staging import new_folder, stored

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = """record_id string, record_type string, refers_to string, target_uri string, chunk int, data binary,
    payload_bytes bigint, payload_digest string, last boolean"""


def opened(place: str):
    """The file system of a path or URI, and the path in it."""
    from pyarrow import fs

    if place.startswith("/"):
        return fs.LocalFileSystem(), place
    return fs.FileSystem.from_uri(place)


def _head(first: str, fields: dict[str, str | int | None]) -> bytes:
    """A header block; line breaks in values are percent-encoded, nulls left out."""
    lines = [first]
    for name, value in fields.items():
        if value is not None:
            lines.append(f"{name}: {str(value).replace('\r', '%0D').replace('\n', '%0A')}")
    return "\r\n".join([*lines, "", ""]).encode()


def record_parts(
    record_id: str, uri: str | None, payload: memoryview, refers_to: str | None, date: str
) -> Iterator[bytes | memoryview]:
    """The bytes of one record: a response with its payload, or a revisit without it."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    yield _head(
        "WARC/1.1",
        {
            "WARC-Type": RESPONSE if refers_to is None else REVISIT,
            "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
            "WARC-Refers-To": refers_to and f"<{refers_to}>",
            "WARC-Profile": refers_to and SAME_PAYLOAD,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http) + (len(payload) if refers_to is None else 0),
        },
    )
    yield http
    if refers_to is None:
        yield payload
    yield b"\r\n\r\n"


def write_archives(
    records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write ``records`` below ``folder`` and return the table of written files.

    ``records`` has the columns ``record_id`` (a URI), ``target_uri``, ``payload``
    (binary) and ``refers_to`` (the record with the same payload, null for a
    response). A null payload is empty; rows without an id are an error. Tasks start a
    new file after ``archive_bytes`` of payload. ``folder`` is any URI that
    ``pyarrow.fs`` opens and all executors reach.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(folder)
        store.create_dir(root, recursive=True)
        name, out, held, count = "", None, 0, 0

        def written() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})

        for batch in batches:
            columns = [batch.column(c) for c in ("record_id", "target_uri", "payload", "refers_to")]
            for record_id, uri, payload, refers_to in zip(*columns):
                if not record_id.is_valid:
                    raise ValueError("a record needs an id")
                if out is None:
                    name, held, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                body = memoryview(payload.as_buffer() if payload.is_valid else b"")
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                for part in record_parts(record_id.as_py(), uri.as_py(), body, refers_to.as_py(), date):
                    out.write(member.compress(part))
                out.write(member.flush())
                held, count = held + len(body), count + 1
                if held >= archive_bytes:
                    yield written()
                    out = None
        if out is not None:
            yield written()

    columns = ["record_id", "target_uri", F.col("payload").cast("binary").alias("payload"), "refers_to"]
    return stored(records.select(*columns).mapInArrow(write, "path string, records bigint"), "archives")


def _fields(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """The named fields up to an empty line, names in lower case, and the bytes read."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def sha1_hex(declared: str) -> str:
    """A declared digest in hexadecimal; empty if it is not SHA-1.

    Archives write SHA-1 in base 32 or in hexadecimal.
    """
    kind, _, value = declared.partition(":")
    if kind.lower() not in ("sha1", "sha-1"):
        return ""
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def record_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` for each record of an uncompressed stream, in order."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields, _ = _fields(stream)
        left = int(fields["content-length"])
        http = {}
        if fields.get("content-type", "").startswith("application/http"):
            http, size = _fields(stream)
            left -= size
        digest = hashlib.sha1()
        declared = sha1_hex(fields.get("warc-payload-digest", ""))
        named = [
            fields["warc-record-id"].strip("<>"),
            fields["warc-type"],
            fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            fields.get("warc-target-uri"),
        ]
        if fields["warc-type"] == REVISIT:
            stream.read(left)
            yield (*named, 0, b"", int(http.get("content-length", 0)), declared, True)
            continue
        chunk = total = 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if len(data) < min(left, chunk_bytes):
                raise EOFError(f"record {named[0]} is cut off")
            left, total = left - len(data), total + len(data)
            digest.update(data)
            if not left and declared and digest.hexdigest() != declared:
                raise ValueError(f"record {named[0]} does not match its digest")
            yield (*named, chunk, data, total, digest.hexdigest(), not left)
            chunk += 1
            if not left:
                break


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of the files in ``archives.path`` as rows of at most ``chunk_bytes``.

    Each record has chunks 0, 1 and so on, the last one marked; an empty payload has
    one empty chunk. ``payload_bytes`` and ``payload_digest`` (SHA-1, lower-case hex)
    cover the payload up to and with the chunk. A revisit has one empty chunk with the
    size and digest of the payload it refers to. Damaged records raise an error.
    """
    files = archives.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        types = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [column.split()[0] for column in CHUNKS.split(",")]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for paths in batches:
            for path in paths.column("path").to_pylist():
                store, name = opened(path)
                with store.open_input_stream(name, compression=None) as raw, gzip.open(raw) as stream:
                    rows, held = [], 0
                    for row in record_chunks(stream, chunk_bytes):
                        rows.append(row)
                        held += len(row[5])
                        if held >= 8 * chunk_bytes or len(rows) >= 5000:
                            yield batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch(rows)

    return archives.select("path").repartition(max(1, files)).mapInArrow(read, CHUNKS)


def revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """For pages whose html of at least so many bytes occurs again: ``digest`` and the greatest page id."""
    payload = F.encode("html", "UTF-8")
    return (
        pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
        .where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "response")
    )


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page below ``folder``; returns the table of written files.

    Pages with the same html of at least 1000 bytes share one response, that of the
    greatest ``page_id``; the others revisit it. Record ids are ``urn:page:<page_id>``.
    """
    first = stored(revisits(pages), "responses")
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    joined = rows.join(first, F.sha1("payload") == first.digest, "left")
    other = F.when(F.col("response") != F.col("page_id"), F.concat(F.lit("urn:page:"), "response"))
    return write_archives(
        joined.select(
            F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
            F.col("url").alias("target_uri"),
            "payload",
            other.alias("refers_to"),
        ),
        folder,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as archives and read back: size, digest and kind of each record."""
    archives = archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), new_folder(spark, "warc"))
    return (
        read_archives(archives)
        .where("last")
        .select(
            F.substring_index("record_id", ":", -1).cast("bigint").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            F.substring_index("refers_to", ":", -1).cast("bigint").alias("refers_to"),
            "target_uri",
            (F.col("chunk") + 1).alias("chunks"),
        )
    )
