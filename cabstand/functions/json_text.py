"""Strict JSON parsing, one nesting level at a time.

Values are returned as strings for the caller to cast, so a type mismatch invalidates only that
value rather than the whole document.
"""

from __future__ import annotations

import json
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, from_json, get, lit, transform, when
from pyspark.sql.types import ArrayType, DataType, StructType

from cabstand.schemas import STRING, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def json_list(text: Column) -> Column:
    """Split a JSON array into JSON strings; null unless ``text`` is exactly one valid array."""
    return _parse_json_strict(text, ArrayType(STRING), 0)


def parse_json_object(text: Column, *fields: str) -> Column:
    """Parse ``fields`` into a struct of strings; null unless ``text`` is exactly one object."""
    return _parse_json_strict(text, _build_string_schema(fields), fields[0])


def _build_string_schema(fields: tuple[str, ...]) -> StructType:
    return build_schema(**dict.fromkeys(fields, STRING))


def _parse_json_strict(text: Column, schema: DataType, token_key: int | str) -> Column:
    """Parse ``text``, returning null if there is trailing content after the first JSON value.

    ``from_json`` stops after one value, so the input is wrapped in an array that ends with a
    sentinel: a value holding a random token at ``token_key``, which the input cannot forge. The
    sentinel is the second element only if the input is exactly one value.
    """
    token = secrets.token_hex(16)
    sentinel = json.dumps(
        {token_key: token} if isinstance(schema, StructType) else [token]
    )
    wrapped = concat(lit("["), text, lit(f",{sentinel}]"))
    parsed = from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)

    def get_first_if_valid(values: Column) -> Column:
        second = get(values, 1)
        found = (
            second[token_key]
            if isinstance(schema, StructType)
            else get(second, token_key)
        )
        return when(found == token, get(values, 0))

    # Bind the result to a lambda variable so it can be referenced twice but is only parsed once.
    return get(transform(array(parsed), get_first_if_valid), 0)
