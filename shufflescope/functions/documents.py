"""Strict JSON parsing that rejects malformed documents instead of returning partial results.

On its own, ``from_json`` partially parses truncated documents, ignores content after the first value
and accepts a single object as an array. Each of these would let corrupt telemetry pass as valid.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"

# The key is random, so a document cannot close the envelope early or inject another one undetected.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def parse_json_object(column: str, struct_type: str) -> Column:
    """Parse a well-formed JSON object, or return null. Fields with a mismatched type become null."""
    is_object = f"{_strict_parse_sql(column, 'STRUCT<>')} IS NOT NULL"
    permissive_parse = f"from_json({column}, '{struct_type}', {_STRICT_JSON_OPTIONS})"
    return expr(
        f"coalesce({_strict_parse_sql(column, struct_type)}, IF({is_object}, {permissive_parse}, NULL))"
    )


def parse_json_array(column: str, element_type: str) -> Column:
    """Parse a well-formed JSON array of objects, or return null. Schema mismatches produce null fields."""
    elements = _strict_parse_sql(column, "ARRAY<STRING>")
    per_element_parse = f"transform({elements}, element -> from_json(element, '{element_type}', {_STRICT_JSON_OPTIONS}))"
    return expr(
        f"coalesce({_strict_parse_sql(column, f'ARRAY<{element_type}>')}, {per_element_parse})"
    )


def _strict_parse_sql(column: str, data_type: str) -> str:
    """Build SQL that parses the text inside a JSON envelope to verify that it is exactly one value.

    The envelope is parsed as a map to detect any extra entries the text injects by closing a bracket.
    """
    envelope = f"""from_json(
        concat('{{"{_SENTINEL}":{{"content":[', {column}, '],"{_SENTINEL}":[]}}}}'),
        '{_SENTINEL} MAP<STRING, ARRAY<{data_type}>>, damage STRING',
        {_STRICT_JSON_OPTIONS}
    )"""
    content = f"get(map_values(parsed.{_SENTINEL}), 0)"
    is_valid = f"parsed.damage IS NULL AND map_keys(parsed.{_SENTINEL}) = array('content', '{_SENTINEL}')"
    value = f"IF({is_valid} AND array_size({content}) = 1, get({content}, 0), NULL)"
    # Wrap the result in a single-element array so that all checks share one parse.
    return f"get(transform(array({envelope}), parsed -> {value}), 0)"
