"""Strict parsing of fields from text lines, and token formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    split,
    substring_index,
    when,
)

ID_DIGITS = "[0-9]{1,18}"
INT_DIGITS = "[0-9]{1,9}"
DECIMAL_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
INT_OR_MISSING = rf"(?:{INT_DIGITS}|\\N)"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the pattern. Anchoring with ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return when(matches(text, ID_DIGITS), text.try_cast("bigint"))


def split_fields(line: Column, separator: str = r"\s") -> Column:
    """Split a line on runs of ``separator`` (ASCII whitespace by default). A blank line gives an empty array."""
    return array_remove(split(line, separator), "")


def join_fields(*arrays: Column) -> Column:
    """Join the elements of all arrays into one space-separated line."""
    return array_join(concat(*[values.cast("array<string>") for values in arrays]), " ")


def to_token(domain: Column | str, value: Column) -> Column:
    """Format a domain value as a token, such as ``creative_id_42``."""
    return concat(lit(domain), lit("_"), value.cast("string"))


def token_value(domain: Column | str, token: Column) -> Column:
    """Parse the value from a token, returning null unless it round-trips through ``to_token``."""
    value = substring_index(token, "_", -1).try_cast("bigint")
    return when(to_token(domain, value) == token, value)
