"""Build, split and concatenate JSON strings.

Documents must be exactly reproducible, preserving member order, duplicate keys and caller-supplied
values. Map and variant types guarantee none of these, so JSON is serialized once with ``to_json``
and then modified only through string operations.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    concat_ws,
    create_map,
    expr,
    lit,
    octet_length,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)

from cataloom.functions.arrow import make_arrow_udf
from cataloom.functions.scalars import byte_slice

_MEMBERS_TYPE = pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))
_PLACEHOLDER_PATTERN = re.compile(r'"\$(\w+)"')

# JSON object delimiters, with optional surrounding whitespace.
_OPEN_BRACE = re.compile(r"[ \t\r\n]*\{[ \t\r\n]*")
_COLON = re.compile(r"[ \t\r\n]*:[ \t\r\n]*")
_COMMA = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")
_CLOSE_BRACE = re.compile(r"[ \t\r\n]*\}[ \t\r\n]*")
_WHITESPACE = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}

# Maps a JSON value's first character to its type; any other character starts a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def json_value(value: Column | str) -> Column:
    """Serialize an array or struct to compact JSON, keeping null fields. Null input stays null."""
    return to_json(value, {"ignoreNullFields": "false"})


def json_string(text: Column | str) -> Column:
    """Encode text as a JSON string. Null input becomes the JSON literal ``null``."""
    return btrim(to_json(array(text)), lit("[]"))


def render_template(template: Any) -> Column:
    """Render a Python value as JSON, treating each ``"$name"`` string as a placeholder.

    Each placeholder is replaced with the JSON in the named column, or ``null`` if that is null.
    """
    prefix, *tokens = _PLACEHOLDER_PATTERN.split(_to_compact_json(template))
    exprs = [_to_sql_literal(prefix)]
    for placeholder, literal in zip(tokens[::2], tokens[1::2]):
        exprs += [f"coalesce(`{placeholder}`, 'null')", _to_sql_literal(literal)]
    return expr(f"concat({', '.join(exprs)})")


def get_template_placeholders(template: Any) -> list[str]:
    """Return the names of the columns that :func:`render_template` reads."""
    return _PLACEHOLDER_PATTERN.findall(_to_compact_json(template))


def concat_members(columns: Mapping[str, str]) -> Column:
    """Build a fragment like ``"a":1,"b":2`` from a mapping of keys to JSON column names.

    Members whose column is null are omitted.
    """
    members = [
        f"{_to_sql_literal(_to_compact_json(key) + ':')} || `{column}`"
        for key, column in columns.items()
    ]
    return expr(f"concat_ws(',', {', '.join(members)})")


def json_member(key: Column | str, value: Column | str) -> Column:
    """Build a ``"key":value`` fragment from an unescaped key and a JSON-encoded value."""
    return concat(json_string(key), lit(":"), value)


def build_json_object(*members: Column | str) -> Column:
    """Build a JSON object from serialized members or arrays of them, skipping nulls."""
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def parse_object_members(text: Column | str) -> Column:
    """Parse an object's top-level members into an array of ``struct<key, value>``, in input order.

    Keys are unescaped and values keep their raw JSON text. Returns null unless the input is a
    single strictly valid JSON object. Uses Python's decoder because Spark's built-in JSON
    functions accept single quotes and trailing text, and reformat values.
    """
    return make_arrow_udf(_object_members, _MEMBERS_TYPE, _StrictDecoder())(text)


def register_json_functions(spark: SparkSession) -> None:
    """Register the SQL functions ``json_members(object)`` and ``json_merge(first, second)``.

    ``json_members`` is equivalent to :func:`parse_object_members`. ``json_merge`` concatenates the
    members of two objects, treating null as ``{}``. It returns null if there are no members or if
    either input is not an object.
    """
    spark.udf.register(
        "json_members", make_arrow_udf(_object_members, _MEMBERS_TYPE, _StrictDecoder())
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION json_merge(a STRING, b STRING) RETURNS STRING
        RETURN nullif('{' || array_join(transform(
            json_members(coalesce(a, '{}')) || json_members(coalesce(b, '{}')),
            member -> btrim(to_json(array(member.key)), '[]') || ':' || member.value
        ), ',') || '}', '{}')"""
    )


def serialize_members(members: Column | str) -> Column:
    """Serialize :func:`parse_object_members` output to an array of ``"key":value`` fragments."""
    return transform(members, lambda member: json_member(member.key, member.value))


def append_members(document: Column, members: Column) -> Column:
    """Append :func:`parse_object_members` output to a compact JSON object without parsing it."""
    prefix = byte_slice(document, 0, octet_length(document) - 1)
    separator = when(document == "{}", "").otherwise(",")
    merged = concat(
        prefix, separator, array_join(serialize_members(members), ","), lit("}")
    )
    return when(array_size(members) > 0, merged).otherwise(document)


def json_type(value: Column | str) -> Column:
    """Return the type of a valid JSON value: object, array, string, number, boolean or null."""
    type_map = create_map(
        *(lit(part) for pair in _TYPE_BY_FIRST_CHAR.items() for part in pair)
    )
    return coalesce(try_element_at(type_map, substring(value, 1, 1)), lit("number"))


def _to_compact_json(value: Any) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _to_sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


class _StrictDecoder(json.JSONDecoder):
    """JSON decoder that rejects NaN and Infinity and accepts numbers of any length."""

    def __init__(self) -> None:
        super().__init__(parse_int=str, parse_float=str, parse_constant=self._refuse)

    def __reduce__(self) -> tuple:
        return type(self), ()

    @staticmethod
    def _refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")


def _object_members(
    text: str, decoder: json.JSONDecoder
) -> list[tuple[bytes, str]] | None:
    if not (delimiter := _OPEN_BRACE.match(text)):
        return None
    members, end = [], delimiter.end()
    try:
        while delimiter and text.startswith('"', delimiter.end()):
            key, end = decoder.raw_decode(text, delimiter.end())
            if not (colon := _COLON.match(text, end)):
                return None
            end = _find_value_end(text, colon.end(), decoder)
            # Encoding rejects unpaired surrogates, which a string column cannot store.
            members.append((key.encode(), text[colon.end() : end]))
            delimiter = _COMMA.match(text, end)
    except ValueError:
        return None
    return members if _CLOSE_BRACE.fullmatch(text, end) else None


def _find_value_end(text: str, start: int, decoder: json.JSONDecoder) -> int:
    try:
        return decoder.raw_decode(text, start)[1]
    except RecursionError:
        return _find_value_end_iterative(text, start, decoder)


def _find_value_end_iterative(text: str, pos: int, decoder: json.JSONDecoder) -> int:
    """Find the end of an arbitrarily nested value using a bracket stack, decoding only scalars."""
    stack: list[str] = []
    while True:
        # Parse the next value, skipping its key first when inside an object.
        if stack and stack[-1] == "}":
            if not text.startswith('"', pos):
                raise ValueError("A key is missing")
            pos = _after(_COLON, text, decoder.raw_decode(text, pos)[1])
        if closing_bracket := _CLOSING_BRACKETS.get(text[pos : pos + 1]):
            stack.append(closing_bracket)
            pos = _after(_WHITESPACE, text, pos + 1)
            if not text.startswith(closing_bracket, pos):
                continue
        else:
            pos = decoder.raw_decode(text, pos)[1]
        while stack and text.startswith(
            stack[-1], pos := _after(_WHITESPACE, text, pos)
        ):
            pos += len(stack.pop())
        if not stack:
            return pos
        pos = _after(_COMMA, text, pos)


def _after(pattern: re.Pattern, text: str, pos: int) -> int:
    if not (match := pattern.match(text, pos)):
        raise ValueError("Punctuation is missing")
    return match.end()
