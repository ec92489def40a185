"""Format and parse daily exchange log entries: ``HH:mm:ss^area^device_id^step^message``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    split,
    substring,
    when,
)

from packflow.domain.schemas import DEVICE_KEY
from packflow.functions.clock import time_of_day
from packflow.functions.measures import concat_ordered
from packflow.functions.text import HOUR, MINUTE, field_at
from packflow.operators.ordered import previous_non_null, scan_groups

ENTRY = ["logged_at", *DEVICE_KEY, "step", "message"]

_ENTRY_START = rf"\A{HOUR}:{MINUTE}:{MINUTE}\^[^^]*\^[^^]*\^[^^]*\^"


def format_entry() -> Column:
    """Format the ``ENTRY`` columns as a log line. Nothing is escaped; nulls become empty strings."""
    fields = array(time_of_day(col("logged_at")), *ENTRY[1:])
    return array_join(fields, "^", "")


def is_entry() -> Column:
    """Match raw lines that start an entry, as opposed to stack traces and empty lines."""
    return col("raw_line").rlike(_ENTRY_START)


def logged_at() -> Column:
    """Parse an entry's timestamp from ``log_date`` and the time at the start of the line."""
    timestamp_str = concat_ws(
        " ", col("log_date").cast("string"), substring("raw_line", 1, 8)
    )
    return timestamp_str.try_cast("timestamp_ntz")


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse entry lines into the ``ENTRY`` columns. Any extra carets remain in the message."""
    fields = split("raw_line", r"\^", len(ENTRY))
    text_cols = [
        field_at(position, fields).alias(name)
        for position, name in enumerate(ENTRY[1:], start=2)
    ]
    entries = lines.filter(is_entry())
    return entries.select(
        "log_id", "line_no", logged_at().alias("logged_at"), *text_cols
    )


def log_events(lines: DataFrame) -> DataFrame:
    """Parse log entries, appending any continuation lines to the preceding entry's message."""
    # Keep text only for the few continuation lines to reduce the shuffle size.
    projected = lines.select(
        "log_id",
        "line_no",
        when(~is_entry(), concat(lit("\n"), "raw_line")).alias("extra"),
    )
    extra_text = col("extra")
    with_entry_line = scan_groups(
        projected,
        ["log_id"],
        ["line_no"],
        owner=previous_non_null(when(extra_text.isNull(), col("line_no"))),
    )
    continuations = (
        with_entry_line.filter(extra_text.isNotNull() & col("owner").isNotNull())
        .groupBy("log_id", "owner")
        .agg(
            concat_ordered("line_no", extra_text).alias("extra"),
            count("*").cast("int").alias("extra_lines"),
        )
        .withColumnRenamed("owner", "line_no")
    )
    return (
        parse_entries(lines)
        .join(continuations, ["log_id", "line_no"], "left")
        .withColumn("message", concat_ws("", "message", "extra"))
        .fillna({"extra_lines": 0})
        .drop("extra")
    )


def summarise_logs(lines: DataFrame) -> DataFrame:
    """Return each log's size and last write time (its latest entry, or else the start of its day)."""
    written_at = when(is_entry(), logged_at()).otherwise(
        col("log_date").cast("timestamp_ntz")
    )
    return lines.groupBy("log_id").agg(
        F.max(written_at).alias("last_written_at"),
        count("*").alias("line_count"),
        F.sum(octet_length("raw_line")).alias("byte_count"),
    )
