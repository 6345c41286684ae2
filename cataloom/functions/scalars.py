"""Conversions whose result does not depend on the session's settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring,
    unix_seconds,
)

_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)\s*\z"
_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
_SECONDS_PER_DAY = 86_400


def strict_int(text: Column | str) -> Column:
    """ASCII digits, with optional sign and surrounding white space, as a 32-bit integer.

    Anything else, such as ``75px``, ``400.0`` or a number out of range, gives null.
    """
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("int")


def words(text: Column | str) -> Column:
    """The longest runs of letters, marks and decimal digits in a text, in any script."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def utc_date(timestamp: Column | str) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def byte_slice(text: Column, start: Column | int, length: Column | int) -> Column:
    """``length`` bytes of a text, after skipping ``start``; both must fall between characters.

    Cutting a long text by characters would mean decoding all of it.
    """
    return substring(text.cast("binary"), start + 1, length).cast("string")
