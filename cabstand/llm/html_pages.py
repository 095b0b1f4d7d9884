"""Extract visible text, title, links and meta tags from the pages in HTTP payloads.

Markup is tokenized in a single pass without backtracking, so malformed pages cost no more to parse
than well-formed ones. An unclosed tag, comment or script extends to the end of the page.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from cabstand.llm import batches
from cabstand.llm.http_payloads import decode_payload
from cabstand.schemas import STRING, build_schema

# HTML elements whose content is not rendered, and block elements, which start a new line.
HIDDEN_ELEMENTS = "script|style|template|noscript|svg"
BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|"
    "hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)

_PAGE_SCHEMA = build_schema(
    text=STRING,
    metadata=build_schema(
        Title=STRING,
        Metas=ArrayType(build_schema(name=STRING, content=STRING)),
        Links=ArrayType(build_schema(url=STRING, text=STRING)),
    ),
)
_PAGE_ARROW_TYPE = to_arrow_type(_PAGE_SCHEMA)

_MARKUP_PATTERN = re.compile(
    rf"""(?is)<(?:!--.*?(?:-->|\Z)|({HIDDEN_ELEMENTS})(?![^\s/>]).*?(?:</\1\s*>|\Z)"""
    rf"""|(?:(/?(?:{BLOCK_ELEMENTS})(?![^\s/>]))|([a-z/!?][^\s/>]*+))"""
    r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)"""
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{32,};?")


def parse_page(
    payload: Column, is_html: Column, content_type: Column, encodings: Column
) -> Column:
    """Parse a payload into ``text`` and, for HTML, ``metadata`` (null if null or undecodable)."""
    return batches.make_text_udf(_parse_page_batch, _PAGE_SCHEMA)(
        payload, content_type, encodings, is_html
    )


def _parse_page_batch(*columns: pa.Array) -> pa.Array:
    pages = []
    for *decode_args, is_html in zip(
        *(column.to_pylist() for column in columns), strict=True
    ):
        content = decode_payload(*decode_args)
        pages.append(
            _parse_html(content)
            if is_html and content is not None
            else {"text": content}
        )
    return pa.array(pages, _PAGE_ARROW_TYPE)


def _parse_html(html: str) -> dict:
    """Extract metadata and text, with one line per non-empty block and whitespace collapsed."""
    parts = _MARKUP_PATTERN.split(html)
    lines = [[parts[0]]]
    titles = []
    metas = []
    links = []
    anchor_texts = []
    for block_tag, inline_tag, attrs, text in zip(
        *(parts[n::5] for n in range(2, 6)), strict=True
    ):
        tag = (block_tag or inline_tag or "").lower()
        if block_tag:
            lines.append([])
        if tag == "title":
            titles.append(_normalize_text([text]))
        elif tag in ("a", "/a"):
            anchor_texts = []
            if url := _get_attribute(attrs, "href"):
                links.append((url, anchor_texts))
        elif tag == "meta" and (
            key := _get_attribute(attrs, "name", "property", "http-equiv")
        ):
            metas.append({"name": key, "content": _get_attribute(attrs, "content")})
        if text:
            lines[-1].append(text)
            anchor_texts.append(text)
    return {
        "text": "\n".join(filter(None, map(_normalize_text, filter(None, lines)))),
        "metadata": {
            "Title": next(iter(titles), None),
            "Metas": metas,
            "Links": [
                {"url": url, "text": _normalize_text(texts)} for url, texts in links
            ],
        },
    }


def _normalize_text(texts: list[str]) -> str:
    return " ".join(
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", "".join(texts))).split()
    )


def _get_attribute(attrs: str, *names: str) -> str | None:
    for name, *values in _ATTRIBUTE_PATTERN.findall(attrs):
        if name.lower() in names:
            # Only unescape entities that end in a semicolon, so "?a=1&copy=2" is preserved.
            return re.sub(
                r"&#?\w{1,32};", lambda match: unescape(match[0]), "".join(values)
            )
    return None
