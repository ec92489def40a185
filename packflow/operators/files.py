"""Filter exchanged files and parse them into lines and records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from packflow.functions.paths import is_temporary
from packflow.functions.text import first_field, split_fields, split_lines
from packflow.operators.keyed import with_pushdown_barrier


def sent(*file_names: str) -> Column:
    """Match files sent to a device with the given names (default: any non-temporary name)."""
    return _matches_transfer("sent", file_names)


def received(*file_names: str) -> Column:
    """Match files fetched from a device with the given names (default: any non-temporary name)."""
    return _matches_transfer("received", file_names)


def _matches_transfer(direction: str, file_names: tuple[str, ...]) -> Column:
    name_matches = col("file_name").isin(*file_names) if file_names else ~is_temporary()
    return (col("direction") == direction) & name_matches


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per physical line. An empty file still yields one row."""
    lines = posexplode(split_lines("file_text")).alias("line_no", "line_text")
    return (
        files.select("*", lines)
        .drop("file_text")
        .withColumn("line_no", col("line_no") + 1)
    )


def parse_tagged_records(files: DataFrame, tag: Column | str) -> DataFrame:
    """Parse the lines whose first field is ``tag`` into ``fields``. Headers never match."""
    records = explode_file_lines(files).filter(first_field("line_text") == tag)
    return with_pushdown_barrier(records, fields=split_fields("line_text"))
