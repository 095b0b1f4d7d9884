"""Read, write, parse and build WARC records (ISO 28500).

Record DataFrames hold the raw bytes in a ``record`` column, without the separating blank lines.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    instr,
    length,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    split,
    struct,
    transform,
    translate,
    when,
)

from cabstand.llm.batches import SLICE_BYTES, limit_batch_bytes
from cabstand.llm.columns import bind_once

LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END

_RECORD_START = "WARC/"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*([0-9]+)")
# The base-32 alphabets of Spark's conv() and of RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``, with its source ``path``.

    ``*.gz`` files are decompressed as a stream, so a task holds only a few records in memory
    regardless of file size. Other files are loaded whole and are limited to 2 GB. A corrupt file
    fails the job, so records are never dropped silently.
    """
    limit_batch_bytes(spark)
    is_gzipped = col("_metadata.file_name").endswith(".gz")

    def read_chunks(file_filter: Column, **options: str | bool) -> DataFrame:
        scan = (
            spark.read.options(ignoreCorruptFiles=False, **options)
            .format("text")
            .load(path)
        )
        return scan.filter(file_filter).select(
            "_metadata.file_path", col("value").cast("binary")
        )

    # Spark never splits a gzipped file across tasks. It could split a plain one mid-payload.
    chunks = read_chunks(is_gzipped, lineSep=_RECORD_START).union(
        read_chunks(~is_gzipped, wholetext=True)
    )
    return chunks.mapInArrow(_parse_warc_files, "path string, record binary")


def write_records(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new directory of gzipped WARC files, one per partition."""
    text_df = records.select(col("record").cast("string")).dropna()
    text_df.write.text(path, compression="gzip", lineSep=BLANK_LINE)


def split_message(message: Column) -> Column:
    """Split a WARC record or HTTP message into ``head`` text and ``body`` bytes.

    The body is null if the message has no blank line.
    """

    def split_at(data: Column, end: Column) -> Column:
        head = when(end > 0, data.substr(lit(1), end - 1)).otherwise(data)
        body = when(end > 0, data.substr(end + len(BLANK_LINE), length(data)))
        return struct(
            make_valid_utf8(head.cast("string")).alias("head"), body.alias("body")
        )

    def find_blank_line(data: Column) -> Column:
        return instr(decode(data, "ISO-8859-1"), BLANK_LINE)

    return bind_once(
        message,
        lambda data: bind_once(find_blank_line(data), lambda end: split_at(data, end)),
    )


def get_header(head: Column, name: str) -> Column:
    """Return the first value of a header (case-insensitive), or null if it is missing or empty."""
    value = regexp_extract(head, rf"(?i)\n{name}:((?:[^\r\n]++|\r\n[ \t])*+)", 1)
    return nullif(_unfold_header(value), lit(""))


def parse_header_fields(head: Column) -> Column:
    """Parse headers into an array of ``name``/``value`` structs, keeping order and duplicates."""

    def parse_field(line: Column) -> Column:
        parts = split(line, ":", 2)
        return struct(parts[0].alias("name"), _unfold_header(parts[1]).alias("value"))

    pattern = r"\n([^\s:]++:(?:[^\r\n]++|\r\n[ \t])*+)"
    return transform(regexp_extract_all(head, lit(pattern), 1), parse_field)


def digest(data: Column) -> Column:
    """Return the SHA-1 digest of ``data`` in the ``sha1:<base32>`` format used by web archives."""

    def format_base32(hex_digest: Column) -> Column:
        groups = (
            conv(hex_digest.substr(start, 10), 16, 32) for start in range(1, 41, 10)
        )
        digits = concat(*(lpad(group, 8, "0") for group in groups))
        return concat(lit("sha1:"), translate(digits, _SPARK_DIGITS, _BASE32_DIGITS))

    return bind_once(sha1(data), format_base32)


def record_id(name: Column) -> Column:
    """Derive a deterministic UUIDv8 from ``name``, so task retries produce the same ID."""
    return regexp_replace(
        sha2(name, 256),
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def build_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a WARC record from ``block`` and the non-null ``fields``, adding Content-Length."""
    fields = {**fields, "Content-Length": length(block).cast("string")}
    lines = (
        concat(lit(f"{name}: "), regexp_replace(value, "[\r\n]+", " "))
        for name, value in fields.items()
    )
    head = concat_ws(LINE_END, lit("WARC/1.1"), *lines, lit(LINE_END))
    return concat(head.cast("binary"), block)


def _unfold_header(value: Column) -> Column:
    return btrim(regexp_replace(value, r"\r\n[ \t]+", " "), lit(" \t"))


class _ChunkStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on the record start marker."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = iter(chunks)
        self._current = io.BytesIO(next(self._pieces))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)):
            if (chunk := next(self._pieces, None)) is None:
                break
            self._current = io.BytesIO(_RECORD_START.encode() + chunk)
        return bytes_read


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for path, file_rows in groupby(rows, itemgetter(0)):
        for records in _iter_record_batches(
            path, io.BufferedReader(_ChunkStream(map(itemgetter(1), file_rows)))
        ):
            yield pa.record_batch(
                {"path": pa.repeat(path, len(records)), "record": records}
            )


def _iter_record_batches(path: str, stream: io.BufferedReader) -> Iterator[list[bytes]]:
    """Yield a file's records in size-bounded batches, using Content-Length to delimit records."""
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    batch, batch_bytes, head = [], 0, bytearray()
    for line in stream:
        head += line if head or line.strip() else b""
        if head and not line.strip():
            length_match = (
                _CONTENT_LENGTH_PATTERN.search(head)
                if head.startswith(b"WARC/")
                else None
            )
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                break
            batch.append(bytes(head) + block)
            batch_bytes += len(batch[-1])
            head.clear()
            if batch_bytes >= SLICE_BYTES:
                yield batch
                batch, batch_bytes = [], 0
    if head:
        raise ValueError(
            f"{path} has a damaged record that begins with {bytes(head[:80])!r}."
        )
    if batch:
        yield batch
