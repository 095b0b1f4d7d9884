"""Small test corpora. All text is synthetic, including any PII and toxic language."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabstand.schemas import BIGINT, STRING, build_schema
from cabstand.sources.tables import small_table

DOCUMENTS_SCHEMA = build_schema(doc_id=BIGINT, text=STRING, lang=STRING, source=STRING)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "one",
    "nul\0byte no\u00a0break \U0001f600 İstanbul ÄÖ \u2028 \x1c",
    "x" * 50_000,
    " ".join(f"w{number * number % 30_011}" for number in range(40_000)),
]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_documents_df(
    spark: SparkSession, docs: Iterable[str | None | dict]
) -> DataFrame:
    """Create a documents DataFrame from strings or dicts. ``doc_id`` defaults to the row index."""
    records = (doc if isinstance(doc, dict) else {"text": doc} for doc in docs)
    indexed_records = (
        {"doc_id": index, **record} for index, record in enumerate(records)
    )
    rows = (
        [record.get(name) for name in DOCUMENTS_SCHEMA.names]
        for record in indexed_records
    )
    return small_table(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents() -> list[dict]:
    """Return documents covering edge-case texts, duplicate rows and null IDs."""
    docs = [
        {"doc_id": -1 - index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicates = [
        {"doc_id": -99, "text": "the same row twice"},
        {"doc_id": None, "text": "no id"},
    ]
    return docs + 2 * duplicates


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that could collide with an operator's internal ones, each set to its own name."""
    return docs.withColumns(
        {name: lit(name) for name in ("row", "count", "a.b`c", *names)}
    )


def assert_extra_columns_preserved(df: DataFrame, *names: str) -> None:
    """Assert that the columns added by ``with_extra_columns`` are unchanged in the first row."""
    row = df.first()
    assert all(row[name] == name for name in ("row", "count", "a.b`c", *names))


def generate_random_text(
    rng: Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate ``num_words`` space-separated random words from ``alphabet``."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def tokenize(
    text: str | None, pattern: str = r"[^ \t-\r]+", lower: bool = False
) -> list[str]:
    """Return all matches of ``pattern``, lowercasing ASCII letters first if ``lower`` is set."""
    return re.findall(
        pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {})
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
