"""Archive of exchanged payloads, stored as a table to scale better than one file per payload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from packflow.domain.schemas import DEVICE_FILE_KEY
from packflow.functions.paths import archive_path
from packflow.warehouse import Write, append, day_partition

ARCHIVE = "archive"


def partition_by_direction_and_day() -> dict[str, Column]:
    """Return the partition columns for tables of exchanged files."""
    return {"flow": col("direction"), "day": day_partition("saved_at")}


def archive_payloads(parts_df: DataFrame) -> Write:
    """Build a write that archives file parts unchanged, under a timestamp-prefixed name."""
    archive_df = parts_df.select(
        archive_path().alias("archive_path"),
        "file_id",
        *DEVICE_FILE_KEY,
        "direction",
        "saved_at",
        "part_no",
        "file_text",
    )
    return append(ARCHIVE, archive_df, **partition_by_direction_and_day())
