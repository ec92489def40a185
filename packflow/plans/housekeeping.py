"""Batch closing and retention cleanup for backups and logs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    octet_length,
    when,
)

from packflow.domain import period, routing
from packflow.domain.schemas import DEVICE_KEY
from packflow.operators.logs import summarise_logs
from packflow.operators.orders import success_outcomes, pending
from packflow.operators.retention import retention_cutoff, with_expiry
from packflow.sinks.archive import ARCHIVE, partition_by_direction_and_day
from packflow.sinks.log import EXCHANGE_LOG
from packflow.sinks.merge import update_by_day
from packflow.sinks.orders import update_orders
from packflow.sources.digests import update_digests
from packflow.sources.register import EXPIRED_FILES, REGISTER_COLUMNS
from packflow.warehouse import (
    DayFilter,
    Warehouse,
    Write,
    append,
    day_partition,
    replace_days,
    truncate,
)


def close_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    days: int = period.RETENTION_DAYS,
) -> DataFrame:
    """Complete pending end-of-batch orders and delete their devices' expired backups.

    Returns a per-device summary of closed orders and batches, and of expired and retained files.
    """
    warehouse = Warehouse.open(spark, data_dir)
    cutoff = retention_cutoff(as_of or period.reporting_time(), days)
    end_batch_orders = pending(warehouse.table("work_orders"), routing.END_BATCH)
    closed_counts = end_batch_orders.groupBy(*DEVICE_KEY).agg(
        count("*").alias("orders_closed"),
        count_distinct("order_no").alias("batches_closed"),
    )
    is_expired = col("expired")
    is_sent = col("direction") == "sent"
    backup_stats = (
        with_expiry(warehouse.table("exchange_files"), "saved_at", cutoff)
        .groupBy(*DEVICE_KEY)
        .agg(
            count_if(is_expired & is_sent).alias("expired_sent"),
            count_if(is_expired & ~is_sent).alias("expired_received"),
            F.sum(when(is_expired, octet_length("file_text"))).alias("freed_bytes"),
            count_if(~is_expired).alias("kept_files"),
            F.min(when(~is_expired, col("saved_at"))).alias("oldest_kept_at"),
        )
    )
    order_update = update_orders(warehouse, success_outcomes(end_batch_orders))
    warehouse.commit(order_update, *expire_backups(warehouse, cutoff, end_batch_orders))
    return closed_counts.join(backup_stats, DEVICE_KEY, "left").fillna(0)


def expire_exchange_log(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    days: int = period.RETENTION_DAYS,
) -> DataFrame:
    """Delete logs with no writes in the last ``days`` days. Returns each log's expiry status."""
    warehouse = Warehouse.open(spark, data_dir)
    cutoff = retention_cutoff(as_of or period.last_noon(), days)
    logs = with_expiry(
        summarise_logs(warehouse.table("log_lines")), "last_written_at", cutoff
    )
    warehouse.commit(*expire_logs(warehouse, cutoff))
    return logs.select(
        "log_id", "last_written_at", "expired", "line_count", "byte_count"
    )


def expire_backups(
    warehouse: Warehouse, cutoff: datetime, devices: DataFrame | Column
) -> list[Write]:
    """Build writes that delete the devices' expired files from ``exchange_files`` and the archive.

    Only partitions containing expired files are rewritten. Each file's register entry is retained
    so that its order is not resent, and its effect on the device state is preserved.
    """

    def filter_expired(files: DataFrame) -> DataFrame:
        return (
            with_expiry(files, "saved_at", cutoff, devices)
            .filter("expired")
            .drop("expired")
        )

    def drop_expired(files: DataFrame) -> DataFrame:
        return (
            with_expiry(files, "saved_at", cutoff, devices)
            .filter("not expired")
            .drop("expired")
        )

    writes = update_digests(warehouse, filter_expired)
    partitioning = partition_by_direction_and_day()
    for table in filter(warehouse.has, ("exchange_files", ARCHIVE)):
        expired = filter_expired(warehouse.table(table, _days_up_to(cutoff)))
        writes.append(
            update_by_day(
                warehouse, table, expired, drop_expired, by_device=True, **partitioning
            )
        )
        if table != ARCHIVE:
            writes.append(
                append(EXPIRED_FILES, expired.select(*REGISTER_COLUMNS, "order_no"))
            )
    return writes


def expire_logs(warehouse: Warehouse, cutoff: datetime) -> list[Write]:
    """Build writes that delete whole expired logs from ``log_lines`` and old job log partitions."""
    day_filter = _days_up_to(cutoff)
    lines = warehouse.table("log_lines", day_filter)
    expired_logs = with_expiry(summarise_logs(lines), "last_written_at", cutoff).filter(
        "expired"
    )
    retained_lines = lines.join(expired_logs, "log_id", "left_anti")
    writes = [
        replace_days(
            "log_lines", retained_lines, day_filter, day=day_partition("log_date")
        )
    ]
    if warehouse.has(EXCHANGE_LOG):
        writes.append(
            truncate(EXCHANGE_LOG, lambda day: day < cutoff.date().isoformat())
        )
    return writes


def _days_up_to(cutoff: datetime) -> DayFilter:
    return lambda day: day <= cutoff.date().isoformat()
