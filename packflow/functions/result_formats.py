"""Validation and parsing for the fixed-width and CSV result formats.

Both formats share an interface. On the ``raw_line`` column, ``is_data`` distinguishes records from
headers, ``measure`` returns the line's size, ``fault`` returns the reason it is malformed, and
``record`` extracts the part that identifies a result. ``field`` and ``cells`` extract fields from
that part, which they read from the ``record_text`` column. ``read_whole`` indicates that a file
arrives as a single value and therefore always fits in one task.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    octet_length,
    replace,
    split,
    substring,
    when,
)

from packflow.domain import layouts
from packflow.domain.layouts import Field
from packflow.domain.routing import CSV_RESULT_FILE, TXT_RESULT_FILE
from packflow.functions.text import field_at, long_date, short_date, split_fields


@dataclass(frozen=True)
class FixedWidthFormat:
    """Result format for txt and smd devices: one fixed-width record per line, with no header."""

    layout: tuple[Field, ...]
    name = "txt"
    file_name = TXT_RESULT_FILE
    read_whole = False

    @property
    def width(self) -> int:
        return sum(field.width for field in self.layout)

    def is_data(self) -> Column:
        return lit(True)

    def measure(self) -> Column:
        return length("raw_line")

    def fault(self) -> Column:
        return when(col("raw_line") == "", "empty").when(
            self.measure() < self.width, "short"
        )

    def record(self) -> Column:
        fits_width = octet_length("raw_line") <= self.width
        return when(fits_width, col("raw_line")).otherwise(
            substring("raw_line", 1, self.width)
        )

    def field(self, name: str) -> Column:
        return expr(self._cut(self._spans()[name]))

    def date(self, text: Column) -> Column:
        return short_date(text)

    @property
    def cell_names(self) -> list[str]:
        return ["record_tag", *self._spans()]

    def cells(self) -> Column:
        """Split the record into untrimmed strings. ``transform`` keeps the generated code small."""
        spans = ", ".join(f"struct({span})" for span in self._spans().values())
        fields = expr(
            f"transform(array({spans}), span -> {self._cut('span.col1, span.col2')})"
        )
        return concat(array(lit(layouts.TXT_RECORD_TAG)), fields)

    def rejoin(self) -> Column:
        """Reconstruct the record from the ``cell_names`` columns."""
        return concat(*self._spans())

    def _spans(self) -> dict[str, str]:
        starts = accumulate((field.width for field in self.layout), initial=1)
        return {
            field.name: f"{start}, {field.width}"
            for field, start in zip(self.layout, starts)
        }

    def _cut(self, span: str) -> str:
        # Slicing by character scans from the start of the line. Nearly all records are ASCII, where
        # slicing by byte gives the same result at a fraction of the cost.
        return (
            f"if(octet_length(record_text) = {self.width}, "
            f"string(substring(binary(record_text), {span})), substring(record_text, {span}))"
        )


@dataclass(frozen=True)
class CsvFormat:
    """Result format for csv devices: a header line, then unquoted comma-separated records."""

    positions: Mapping[str, int]
    width: int = layouts.CSV_RESULT_WIDTH
    keep_empty_lines: bool = False
    name = "csv"
    file_name = CSV_RESULT_FILE
    read_whole = True

    def is_data(self) -> Column:
        is_after_header = col("line_no") > 1
        return (
            is_after_header
            if self.keep_empty_lines
            else is_after_header & (col("raw_line") != "")
        )

    def measure(self) -> Column:
        return (
            octet_length("raw_line") - octet_length(replace("raw_line", lit(","))) + 1
        )

    def fault(self) -> Column:
        return when(self.measure() > self.width, "too_wide")

    def record(self) -> Column:
        return col("raw_line")

    def field(self, name: str) -> Column:
        if name not in self.positions:
            return lit(None).cast("string")
        leading_fields = split("record_text", ",", max(self.positions.values()) + 1)
        return field_at(self.positions[name], leading_fields)

    def date(self, text: Column) -> Column:
        return long_date(text)

    @property
    def cell_names(self) -> list[str]:
        return [f"f{position:02d}" for position in range(1, self.width + 1)]

    def cells(self) -> Column:
        """Split the record into untrimmed strings. The array may be shorter than ``cell_names``."""
        return split_fields("record_text")

    def rejoin(self) -> Column:
        """Reconstruct the record from the ``cell_names`` columns."""
        return concat_ws(",", *self.cell_names)


ResultFormat = FixedWidthFormat | CsvFormat

TXT = FixedWidthFormat(layouts.TXT_RESULT)
CSV = CsvFormat(layouts.CSV_RESULT)
