"""Tests for WARC records and derived records. All pages and corrupt records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql.types import BinaryType

from cabstand.llm.warc import read_records, write_records
from cabstand.llm.warc_derivatives import derive_records
from cabstand.schemas import build_schema
from cabstand.session import temporary_setting
from cabstand.sources.tables import small_table
from tests.builders import values
from tests.llm.corpora import with_extra_columns

PAGE_HTML = """<!DOCTYPE html><html><head><title>Caf&eacute;
 menu</title><META name='description' content="tea > coffee"><style>p {}</style>
<script>var end = "</p>";</script></head><body><!-- <p>hidden</p> -->
<p title="a > b">One <b>bold</b>ly   typed
line, 1 < 2 &amp;lt; 3<br/>é \U0001f600<ul><li>
<A class=x HREF="/next?a=1&amp;b&copy=2">Go <i>on</i></A>
<li><a href=plain>up<a name="top"></a></ul><script>never closed"""
PAGE_TEXT = "Café menu\nOne boldly typed line, 1 < 2 &lt; 3\né \U0001f600\nGo on\nup"


def sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_response_record(name, payload, *headers, status="200 OK", kind="response"):
    block = "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + payload
    fields = {
        "WARC-Type": kind,
        "warc-record-id": f"<urn:test:{name}>",
        "WARC-Date": "2024-05-01T10:00:00Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Payload-Digest": sha1_digest(payload),
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{field}: {value}" for field, value in fields.items())
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block


def parse_record(record):
    header, _, block = bytes(record).partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]),
        block,
    )


def create_records_df(spark, records):
    return small_table(
        spark, [(record,) for record in records], build_schema(record=BinaryType())
    )


def test_derived_records_link_to_source_and_preserve_headers_and_digests(spark):
    headers = (
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2;\r\n\tPath=/",
    )
    source = build_response_record("menu", PAGE_HTML.encode(), *headers)
    rows = {
        row.record_type: row
        for row in derive_records(create_records_df(spark, [source])).collect()
    }
    assert len({row.record_id for row in rows.values()}) == 2
    for record_type, row in rows.items():
        fields, block = parse_record(row.record)
        assert (fields["WARC-Type"], fields["WARC-Record-ID"]) == (
            record_type,
            row.record_id,
        )
        assert uuid.UUID(row.record_id.strip("<>")).version == 8
        assert fields["WARC-Refers-To"] == row.refers_to == "<urn:test:menu>"
        assert fields["WARC-Target-URI"] == row.target_uri == "https://example.org/menu"
        assert fields["WARC-Block-Digest"] == row.block_digest == sha1_digest(block)
        assert int(fields["Content-Length"]) == len(block)
        assert (row.source_digest, row.source_intact) == (
            sha1_digest(PAGE_HTML.encode()),
            True,
        )

    assert parse_record(rows["conversion"].record)[1].decode() == PAGE_TEXT
    envelope = json.loads(parse_record(rows["metadata"].record)[1])["Envelope"]
    http_metadata = envelope["HTTP-Response-Metadata"]
    source_fields = {
        header["name"]: header["value"] for header in envelope["WARC-Header-Metadata"]
    }
    assert source_fields == parse_record(source)[0]
    assert envelope["Conversion-Record-ID"] == rows["conversion"].record_id
    assert [header["value"] for header in http_metadata["Headers"]] == [
        "text/html",
        "a=1",
        "b=2; Path=/",
    ]
    assert http_metadata["HTML-Metadata"] == {
        "Title": "Café menu",
        "Metas": [{"name": "description", "content": "tea > coffee"}],
        "Links": [
            {"url": "/next?a=1&b&copy=2", "text": "Go on"},
            {"url": "plain", "text": "up"},
        ],
    }


def test_payloads_are_decompressed_and_decoded_or_yield_metadata_only(spark):
    compressed = gzip.compress("<p>é".encode())
    gzip_header = "Content-Encoding: gzip"
    chunked = b"5\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    expected = {
        build_response_record(
            0, chunked, gzip_header, "Transfer-Encoding: chunked"
        ): "é",
        build_response_record(
            1, b"<p>\xe9", "Content-Type: text/html; charset=ISO-8859-1"
        ): "é",
        build_response_record(2, b"<meta charset='windows-1251'>\xe9"): "й",
        build_response_record(
            3, b"\xe9", "Content-Type: text/html; charset=rot13"
        ): "\ufffd",
        build_response_record(4, "é".encode("utf-16")): "é",
        build_response_record(
            5, b"a <b>\r\n\r\n&lt;", "Content-Type: text/plain"
        ): "a <b>\r\n\r\n&lt;",
        build_response_record(6, b""): "",
        build_response_record(7, b"<p>word" * 50_000 + b"<a x='" * 50_000): "\n".join(
            ["word"] * 50_000
        ),
        build_response_record(8, compressed[:-12], gzip_header): None,
        build_response_record(9, b"\x89PNG\xff", "Content-Type: image/png"): None,
        build_response_record(10, b"&#" + b"9" * 5000): "\ufffd",
        build_response_record(11, b"<p>gone", status="404 Not Found"): None,
    }
    rows = derive_records(create_records_df(spark, expected)).collect()
    actual = {
        (row.refers_to, row.record_type): parse_record(row.record)[1].decode()
        for row in rows
    }
    for i, text in enumerate(expected.values()):
        assert actual.get((f"<urn:test:{i}>", "conversion")) == text
        assert json.loads(actual[f"<urn:test:{i}>", "metadata"])


def test_derive_records_handles_duplicate_corrupt_and_empty_input(spark):
    valid = build_response_record("a", b"<p>text")
    ignored = [
        None,
        b"",
        b"\xff no record",
        build_response_record("b", b"", kind="request"),
    ]
    corrupt = [
        valid[:-1],
        valid.replace(b">text", b">test"),
        b"WARC/1.1\r\nWARC-Type: response",
    ]
    records = create_records_df(spark, [valid, valid, *ignored, *corrupt])
    derived_df = derive_records(with_extra_columns(records, "warc", "page"))
    assert values(derived_df, "source_intact", "record_type") == [
        *[(False, "conversion")] * 2,
        *[(False, "metadata")] * 3,
        *[(True, "conversion")] * 2,
        *[(True, "metadata")] * 2,
    ]
    assert derive_records(create_records_df(spark, [])).isEmpty()


def test_write_read_round_trip_preserves_records(spark, tmp_path):
    nested = build_response_record("inner", b"\xff\x00") + b"\r\n\r\n"
    records = sorted(
        [
            build_response_record("a", PAGE_HTML.encode()),
            build_response_record("b", nested),
            build_response_record("c", b""),
        ]
    )
    (tmp_path / "crawl").mkdir()
    gzip_members = (gzip.compress(record + b"\r\n\r\n") for record in records[1:])
    (tmp_path / "crawl" / "1.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "crawl" / "2.warc").write_bytes(records[0])
    crawl_df = read_records(spark, str(tmp_path / "crawl"))
    assert values(crawl_df, "record") == records

    combined_df = crawl_df.select("record").union(
        derive_records(crawl_df).select("record")
    )
    write_records(combined_df, str(tmp_path / "copy"))
    reloaded_df = read_records(spark, str(tmp_path / "copy"))
    assert values(reloaded_df, "record") == values(combined_df, "record")


def test_read_preserves_bytes_across_arrow_batches_and_partitions(spark, tmp_path):
    rng = Random(3)
    fragments = [
        b"WARC/1.1\r\n",
        b"WAR",
        b"W",
        b"\r\n",
        b"\r\n\r\n",
        b"\xff\x00",
        b"\xef\xbb\xbf",
    ]
    records = [
        build_response_record(n, b"".join(rng.choices(fragments, k=n)))
        for n in range(600)
    ]
    serialized = [record + b"\r\n\r\n" for record in records]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, serialized)))
    (tmp_path / "plain.warc").write_bytes(b"".join(serialized))
    (tmp_path / "misnamed.warc").write_bytes(gzip.compress(b"".join(serialized)))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    with (
        temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "20000"),
        temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"),
    ):
        assert values(read_records(spark, str(tmp_path)), "record") == sorted(
            3 * records
        )


def test_truncated_gzip_file_raises_even_with_ignore_corrupt_files(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(build_response_record("a", PAGE_HTML.encode()))[:-20]
    )
    with (
        temporary_setting(spark, "spark.sql.files.ignoreCorruptFiles", "true"),
        pytest.raises(Py4JJavaError, match="cut.warc.gz"),
    ):
        read_records(spark, str(tmp_path)).collect()


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(build_response_record("a", b"<p>text")[:-3])
    with pytest.raises(PythonException, match="cut.warc has a damaged record"):
        read_records(spark, str(tmp_path)).collect()
