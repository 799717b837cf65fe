"""Archives written and read back."""

from __future__ import annotations

import base64
import hashlib
import io
import os

import pytest
from pyspark.sql import functions as F

from salescope.llm.warc import archive_pages, read_archives, record_chunks, record_parts, write_archives

PAGES = "page_id bigint, url string, html string, payload string"


def test_round_trip_in_chunks(spark, workdir):
    payloads = [b"", b"a", os.urandom(2500), b"\r\n\r\nWARC/1.1\r\n" * 90, None, bytes(1000)]
    rows = [(f"urn:x:{i}", f"http://a/\n{i}", p, None) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "record_id string, target_uri string, payload binary, refers_to string")
    archives = write_archives(records.coalesce(2), workdir, archive_bytes=1000)
    assert archives.count() > 2 and archives.agg(F.sum("records")).first()[0] == len(rows)
    chunks = {}
    for r in read_archives(archives, 1000).orderBy("record_id", "chunk").collect():
        before = chunks.setdefault(r.record_id, [])
        before.append(r)
        data = b"".join(c.data for c in before)
        assert r.chunk == len(before) - 1 and len(r.data) <= 1000
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    for i, payload in enumerate(payloads):
        found = chunks[f"urn:x:{i}"]
        assert b"".join(c.data for c in found) == (payload or b"")
        assert [c.last for c in found] == [False] * (len(found) - 1) + [True]
        assert found[0].target_uri == f"http://a/%0A{i}"


def test_equal_pages_share_a_response(table, workdir):
    big, small = "é" * 500, "é" * 499
    rows = [(1, "u", big), (7, None, big), (3, "v", big), (4, "w", small), (5, "w", small), (6, "x", None), (8, "x", "")]
    pages = table([(*r, "clash") for r in rows], PAGES)
    got = {r.record_id.split(":")[-1]: r for r in read_archives(archive_pages(pages, workdir)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("revisit", "urn:page:7"),
        "3": ("revisit", "urn:page:7"),
        **{k: ("response", None) for k in "45678"},
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = got[str(page_id)]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_empty_table_and_damage(table, workdir):
    assert read_archives(archive_pages(table([], PAGES), workdir)).count() == 0
    record = b"".join(record_parts("urn:x:1", None, memoryview(b"payload"), None, "2020-01-01T00:00:00Z"))
    assert len(list(record_chunks(io.BytesIO(record * 3)))) == 3
    with pytest.raises(ValueError):
        list(record_chunks(io.BytesIO(record.replace(b"\r\n\r\npay", b"\r\n\r\npaY"))))
    with pytest.raises(EOFError):
        list(record_chunks(io.BytesIO(record[:-8])))


def test_digests_in_base_32():
    """Many archives write SHA-1 in base 32; other digests are not checked."""
    sha1 = hashlib.sha1(b"payload")
    record = b"".join(record_parts("urn:x:1", None, memoryview(b"payload"), None, "2020-01-01T00:00:00Z"))
    written = f"sha1:{sha1.hexdigest()}".encode()
    for digest in (b"sha1:" + base64.b32encode(sha1.digest()), b"SHA1:" + sha1.hexdigest().upper().encode(), b"md5:00"):
        ((*_, found, last),) = record_chunks(io.BytesIO(record.replace(written, digest)))
        assert last and found == sha1.hexdigest()
    with pytest.raises(ValueError):
        wrong = b"sha1:" + base64.b32encode(hashlib.sha1(b"other").digest())
        list(record_chunks(io.BytesIO(record.replace(written, wrong))))
