"""Exchange log sink: caret-delimited text, partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from packflow.operators.logs import format_entry
from packflow.warehouse import Write, day_partition

EXCHANGE_LOG = "exchange_log"


def append_log(log_df: DataFrame) -> Write:
    """Build a write that appends one log line per row.

    Expects ``logged_at``, ``area``, ``device_id``, ``step`` and ``message``. Each day's lines are
    sorted by timestamp, area, device and, if present, ``entry_no``.
    """
    sort_cols = [
        c for c in ("logged_at", "area", "device_id", "entry_no") if c in log_df.columns
    ]
    lines_df = log_df.withColumns(
        {"day": day_partition("logged_at"), "value": format_entry()}
    )
    lines_df = lines_df.orderBy("day", *sort_cols, "value").select("value", "day")
    partitions = {"day": col("day")}
    return Write(
        EXCHANGE_LOG, lines_df, partitions=partitions, file_format="text", in_place=True
    )
