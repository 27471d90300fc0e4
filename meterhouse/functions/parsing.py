"""Strict parsing of strings into typed values.

Spark's casts and JSON reader are lenient: they accept ``NaN``, ``1e3``, a bare year as a timestamp, or numbers in an
array of strings. Here the entire string must match a pattern first; invalid input parses to null instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, trim, when

# The accepted regex pattern for each type. Timestamps before 1900 are rejected.
TYPE_PATTERNS = {
    "timestamp_ntz": r"(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "bigint": r"-?[0-9]{1,9}",
    "double": r"-?[0-9]{1,9}(\.[0-9]{1,9})?",
}

# JSON grammar for a string array. Possessive quantifiers keep matching linear and avoid stack overflow on long input.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_STRING_ARRAY = rf"{_SPACE}\[{_SPACE}(?:{_STRING}{_SPACE}(?:,{_SPACE}{_STRING}{_SPACE})*+)?\]{_SPACE}"


def fits(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty. Tabs and newlines are preserved."""
    return nullif(trim(text), lit(""))


def parse_as(text: Column, type_name: str) -> Column:
    """Cast a string to ``type_name``, or return null if it does not match the type's entry in ``TYPE_PATTERNS``."""
    return when(fits(text, TYPE_PATTERNS[type_name]), text.try_cast(type_name))


def is_string_array(text: Column) -> Column:
    """Check whether the text is a JSON array containing only strings."""
    return coalesce(fits(text, _STRING_ARRAY), lit(False))
