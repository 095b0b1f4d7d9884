"""String column helpers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, translate, when


def lower_case(text: Column) -> Column:
    """Lowercase ``text``, with an ASCII fast path to skip ``lower``'s slow Unicode table load."""
    is_ascii = octet_length(text) == length(text)
    ascii_lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, ascii_lowered).otherwise(lower(text))
