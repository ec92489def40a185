"""Parsers for lines, fields and values in device files. Invalid input yields null, not an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    floor,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    try_element_at,
    try_to_date,
    when,
)

HOUR = "(?:[01][0-9]|2[0-3])"
MINUTE = "[0-5][0-9]"


def split_lines(text: Column | str) -> Column:
    """Split file contents into lines, removing the byte order mark and carriage returns."""
    return split(replace(regexp_replace(text, "\\A\ufeff", ""), lit("\r")), "\n")


def split_fields(line: Column | str) -> Column:
    """Split a line into fields. Devices do not support quoting, so every comma is a delimiter."""
    return split(line, ",")


def first_field(line: Column | str) -> Column:
    """Return the record tag at the start of a line."""
    return substring_index(line, ",", 1)


def field_at(position: int, fields: Column | str = "fields") -> Column:
    """Return the field at a 1-based position, or null if it is out of range."""
    return get(fields, position - 1)


def number(text: Column, data_type: str = "int") -> Column:
    """Parse one to nine ASCII digits as a number. Signs, blanks and padding yield null."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast(data_type))


def short_date(text: Column) -> Column:
    """Parse a ``yyMMdd`` date in the years 2000 to 2099."""
    return try_to_date(text, "yyMMdd")


def long_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date."""
    return try_to_date(when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), text), "yyyyMMdd")


def second_of_day(text: Column) -> Column:
    """Parse an ``HHmmss`` time into seconds since midnight."""
    hhmmss = text.try_cast("int")
    seconds = (
        floor(hhmmss / 10000) * 3600 + floor(hhmmss / 100) % 100 * 60 + hhmmss % 100
    )
    return when(text.rlike(rf"\A{HOUR}{MINUTE}{MINUTE}\z"), seconds)


def lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up a column's value in a small literal map, returning null for missing keys."""
    literals = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*literals), key)
