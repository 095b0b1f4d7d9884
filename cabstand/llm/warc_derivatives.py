"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each derived record references its response in ``WARC-Refers-To``, and the metadata record keeps
all of that response's WARC and HTTP headers, so any text in a corpus can be traced back to the
crawled bytes. Records are converted within their input partition, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract,
    struct,
    substring_index,
    to_json,
    trim,
    when,
)

from cabstand.llm import warc
from cabstand.llm.html_pages import parse_page

_HTML_TYPES = ("text/html", "application/xhtml+xml")


def derive_records(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record per response, plus a ``conversion`` record for text and HTML.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``target_uri``, ``block_digest``,
    ``source_digest`` (the response's payload digest), ``source_intact`` (whether the response
    matches its declared length and SHA-1 digests) and the new ``record``. Records inherit the
    response's date and their IDs are derived from its content, so reruns are byte-identical.

    Nulls, other record types and malformed records are skipped. A response that is not HTTP, has a
    non-2xx status, has another media type or cannot be decompressed yields only metadata. An empty
    page yields an empty conversion record, missing headers are omitted, and duplicate responses
    yield duplicate records. Columns other than ``record`` are ignored.
    """
    head = col("warc.head")
    http_head = col("http.head")
    payload = col("http.body")
    responses = _select_with_barrier(
        records, warc=warc.split_message(col("record"))
    ).filter(
        head.startswith("WARC/") & (warc.get_header(head, "WARC-Type") == "response")
    )
    responses = _select_with_barrier(
        responses, "warc", http=warc.split_message(col("warc.body"))
    )

    content_type = coalesce(
        warc.get_header(http_head, "Content-Type"), lit(_HTML_TYPES[0])
    )
    media_type = lower(trim(substring_index(content_type, ";", 1)))
    is_html = media_type.isin(*_HTML_TYPES)
    is_parsable = _http_status().between(200, 299) & (
        is_html | (media_type == "text/plain")
    )
    encodings = (
        warc.get_header(http_head, f"{name}-Encoding")
        for name in ("Content", "Transfer")
    )
    parsable_payload = when(is_parsable, payload)
    page = parse_page(
        parsable_payload, is_html, content_type, concat_ws(",", *encodings)
    )
    pages = _select_with_barrier(
        responses.withColumn("page", page),
        "warc",
        "http",
        "page",
        refers_to=warc.get_header(head, "WARC-Record-ID"),
        target_uri=warc.get_header(head, "WARC-Target-URI"),
        date=warc.get_header(head, "WARC-Date"),
        source_block_digest=warc.digest(col("warc.body")),
        source_digest=warc.digest(payload),
    )

    blocks = pages.select(
        "refers_to",
        "target_uri",
        "date",
        "source_digest",
        _is_intact().alias("source_intact"),
        inline(
            array(
                _build_derived_record(
                    "metadata", "application/json", _build_metadata_json()
                ),
                _build_derived_record(
                    "conversion", "text/plain; charset=utf-8", col("page.text")
                ),
            )
        ),
    )
    blocks = blocks.dropna(subset="block").withColumn(
        "block_digest", warc.digest(col("block"))
    )
    header_columns = {
        "WARC-Type": "record_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
    }
    record = warc.build_record(
        {name: col(column) for name, column in header_columns.items()}, col("block")
    )
    return blocks.select(
        "record_type",
        "record_id",
        "refers_to",
        "target_uri",
        "block_digest",
        "source_digest",
        "source_intact",
        record.alias("record"),
    )


def _select_with_barrier(
    df: DataFrame, *passthrough_cols: str, **computed_cols: Column
) -> DataFrame:
    """Select columns behind an optimizer barrier, so filter pushdown does not recompute them."""
    computed_struct = struct(
        *(column.alias(name) for name, column in computed_cols.items())
    )
    return df.select(*passthrough_cols, inline(array(computed_struct)))


def _http_status() -> Column:
    return regexp_extract("http.head", r"^HTTP/\S+ +([0-9]{3})", 1).try_cast("int")


def _derived_record_id(record_type: str) -> Column:
    return warc.record_id(
        concat_ws("\n", lit(record_type), "warc.head", "source_block_digest")
    )


def _build_derived_record(record_type: str, content_type: str, block: Column) -> Column:
    return struct(
        lit(record_type).alias("record_type"),
        _derived_record_id(record_type).alias("record_id"),
        lit(content_type).alias("content_type"),
        block.cast("binary").alias("block"),
    )


def _is_intact() -> Column:
    head = col("warc.head")
    intact = warc.get_header(head, "Content-Length").try_cast("long") == length(
        "warc.body"
    )
    for digest_type, digest_col in {
        "Block": "source_block_digest",
        "Payload": "source_digest",
    }.items():
        declared = regexp_extract(
            head, rf"(?i)\nWARC-{digest_type}-Digest: *(sha1:[A-Z2-7]{{32}})\b", 1
        )
        intact &= (declared == "") | (lower(declared) == lower(digest_col))
    return intact.eqNullSafe(True)


def _build_metadata_json() -> Column:
    head = col("warc.head")
    http_head = col("http.head")
    response = struct(
        _http_status().alias("Status"),
        substring_index(http_head, warc.LINE_END, 1).alias("Status-Line"),
        warc.parse_header_fields(http_head).alias("Headers"),
        length("http.body").alias("Entity-Length"),
        col("source_digest").alias("Entity-Digest"),
        col("page.metadata").alias("HTML-Metadata"),
    )
    envelope = struct(
        warc.parse_header_fields(head).alias("WARC-Header-Metadata"),
        col("source_block_digest").alias("Block-Digest"),
        when(isnotnull("page.text"), _derived_record_id("conversion")).alias(
            "Conversion-Record-ID"
        ),
        when(_http_status().isNotNull(), response).alias("HTTP-Response-Metadata"),
    )
    return to_json(struct(envelope.alias("Envelope")), {"ignoreNullFields": "true"})
