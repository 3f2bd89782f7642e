"""Strict parsing of the text fields in logs and load files. Nothing is trimmed or unquoted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# "\z" rather than "$", which would also accept a trailing line separator.
_INTEGER = r"\A[+-]?[0-9]+\z"


def is_filled(text: Column) -> Column:
    """Check that the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def is_integer(text: Column) -> Column:
    """Check that the text is an optional sign followed by ASCII digits only, of any length."""
    return text.rlike(_INTEGER)


def parse_user_id(text: Column) -> Column:
    """Parse a user id as BIGINT, returning null unless the text is an integer that fits in 32 bits."""
    return F.when(is_integer(text), text.try_cast("int")).cast("bigint")


def count_fields(line: Column | str) -> Column:
    """Count the comma-separated fields. Every comma is a delimiter, even inside quotes."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def field(line: Column | str, position: int) -> Column:
    """Extract the field at a 1-based position. The line must have at least that many fields."""
    return F.substring_index(F.substring_index(line, ",", position), ",", -1)
