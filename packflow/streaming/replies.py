"""Streaming aggregation of acknowledgements from CSV devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, to_date

from packflow.domain.schemas import DEVICE_KEY
from packflow.operators.acks import parse_ack_rows
from packflow.session import materialize
from packflow.sinks.merge import build_day_filter, merge_by_day
from packflow.sources.feeds import read_feed
from packflow.streaming.runner import run_stream
from packflow.warehouse import Warehouse, Write, append, day_partition

ACK_ERRORS = "ack_errors"

_REPORTING_DEVICES = "ack_errors_devices"
_ERROR_KEY = ["reply_date", "tag", "error_code", "is_fatal"]
_COUNT_COLUMNS = ["error_rows", "reply_files", "device_count"]


def stream_ack_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain exact device error counts by day, file type and code, however late a reply arrives."""
    stream = read_feed(spark, feed_dir, "exchange_files", batch_files)
    return run_stream(stream, data_dir, ACK_ERRORS, _count_errors, every).table(
        ACK_ERRORS
    )


def _count_errors(warehouse: Warehouse, batch: DataFrame) -> list[Write]:
    error_key = struct(
        to_date("saved_at").alias("reply_date"),
        "tag",
        "error_code",
        (col("row_class") == "fatal").alias("is_fatal"),
    )
    device_errors = materialize(
        parse_ack_rows(batch)
        .filter("row_class != 'summary'")
        .groupBy(error_key.alias("error"), *DEVICE_KEY)
        .agg(
            count("*").alias("error_rows"),
            count_distinct("file_id").alias("reply_files"),
            F.min("saved_at").alias("first_at"),
            F.max("saved_at").alias("last_at"),
        )
    )
    # A file arrives only once, but a device may report the same error in many micro-batches.
    new_devices = device_errors.select("error", *DEVICE_KEY)
    if warehouse.has(_REPORTING_DEVICES):
        day_filter = build_day_filter(device_errors, "error.reply_date")
        known_devices = warehouse.table(_REPORTING_DEVICES, day_filter)
        new_devices = new_devices.join(known_devices, new_devices.columns, "left_anti")
    increments = device_errors.unionByName(
        new_devices.withColumn("device_count", lit(1)), allowMissingColumns=True
    ).select("error.*", *_COUNT_COLUMNS, "first_at", "last_at")
    return [
        append(_REPORTING_DEVICES, new_devices, day=day_partition("error.reply_date")),
        merge_by_day(
            warehouse, ACK_ERRORS, increments, "reply_date", _aggregate_counts
        ),
    ]


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_ERROR_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
