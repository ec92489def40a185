"""Derive each device's expected state from all files sent to it, including expired files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from packflow.domain import period
from packflow.domain.schemas import DEVICE_KEY
from packflow.functions import clock
from packflow.operators.keyed import union_all
from packflow.operators.retention import retention_cutoff
from packflow.operators.sent_records import (
    MASTER_KEY,
    filter_after_last_clear,
    is_csv_record,
    is_deleted,
    master_file_states,
)
from packflow.plans.housekeeping import expire_backups
from packflow.sinks.archive import ARCHIVE
from packflow.sources.digests import (
    MASTER_RECORDS,
    REPLY_VERDICTS,
    TEXT_RECORDS,
    update_digests,
)
from packflow.sources.register import read_file_register, get_latest_clears
from packflow.warehouse import Warehouse, replace

DEVICE_MASTERS = "device_masters"
DEVICE_TXT_RECORDS = "device_txt_records"
MASTER_FILE_STATES = "master_file_states"


def device_master_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the master records currently expected on each CSV device.

    The latest record sent for each key is kept, and a delete removes the key.
    """
    warehouse = Warehouse.open(spark, data_dir)
    active_records = MASTER_RECORDS.current(warehouse).filter(
        is_csv_record() & ~is_deleted()
    )
    state = active_records.select(
        *MASTER_KEY, "last.file_id", "last.line_text", "times_sent"
    )
    return warehouse.commit(replace(DEVICE_MASTERS, state))[DEVICE_MASTERS]


def txt_records_after_clears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the records sent to text devices since their dataset was last cleared."""
    warehouse = Warehouse.open(spark, data_dir)
    clears = get_latest_clears(read_file_register(warehouse))
    records = filter_after_last_clear(TEXT_RECORDS.current(warehouse), clears).select(
        "file_id", "line_no", *DEVICE_KEY, "dataset", "line_text", "last_cleared_at"
    )
    writes = [replace(DEVICE_TXT_RECORDS, records)]
    if warehouse.has(TEXT_RECORDS.table):
        retained = filter_after_last_clear(TEXT_RECORDS.stored(warehouse), clears).drop(
            "last_cleared_at"
        )
        writes.append(replace(TEXT_RECORDS.table, retained))
    return warehouse.commit(*writes)[DEVICE_TXT_RECORDS]


def retain_send_state(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    days: int = period.RETENTION_DAYS,
    backlog_before: datetime | None = None,
) -> DataFrame:
    """Persist the state of every master record ever sent, then expire old backups for all devices.

    Returns each key's latest record, its send count, whether that record's backup is still
    retained, and its ``record_state``: deleted, cleared, ok, rejected, or sent with no response.
    Files are processed incrementally, so only new ones are read. Responses and clears that arrive
    after a file has expired still update the state of its records.

    The first run processes the backlog in two steps, the first as of ``backlog_before``.
    """
    warehouse = Warehouse.open(spark, data_dir)
    as_of = as_of or period.reporting_time()
    cutoff = retention_cutoff(as_of, days)
    if not warehouse.has(MASTER_FILE_STATES):
        backlog_as_of = min(backlog_before or period.two_weeks_ago(), as_of)
        _apply_retention(
            warehouse, retention_cutoff(backlog_as_of, days), backlog_as_of
        )
    _apply_retention(warehouse, cutoff)

    backup_tables = ["exchange_files", *filter(warehouse.has, [ARCHIVE])]
    retained_file_ids = union_all(
        warehouse.table(name).select("file_id") for name in backup_tables
    )
    state = (
        when(is_deleted(), "deleted").otherwise(col("file_state")).alias("record_state")
    )
    return (
        MASTER_RECORDS.stored(warehouse)
        .withColumn("file_id", col("last.file_id"))
        .join(warehouse.table(MASTER_FILE_STATES), "file_id")
        .join(
            retained_file_ids.distinct().withColumn("backup_kept", lit(True)),
            "file_id",
            "left",
        )
        .select(
            *MASTER_KEY, "file_id", "last.line_text", "times_sent", state, "backup_kept"
        )
        .fillna({"backup_kept": False})
    )


def _apply_retention(
    warehouse: Warehouse, cutoff: datetime, before: datetime | None = None
) -> None:
    """Update the send state from files and events, and only then expire old backups.

    If ``before`` is given, only files and events prior to it are processed.
    """

    def is_in_range(timestamp_column: str) -> Column:
        return col(timestamp_column) < clock.at(before) if before else lit(True)

    digests = (MASTER_RECORDS, REPLY_VERDICTS)
    file_filter = is_in_range("saved_at")
    warehouse.commit(
        *update_digests(
            warehouse, lambda files: files.filter(file_filter), digests, merge=True
        )
    )
    register = read_file_register(warehouse).filter(file_filter)
    latest_file_ids = (
        warehouse.table(MASTER_RECORDS.table).select("last.file_id").distinct()
    )
    states = master_file_states(
        register.join(latest_file_ids, "file_id", "left_semi"),
        get_latest_clears(register),
        REPLY_VERDICTS.stored(warehouse),
        warehouse.table("transfer_events").filter(is_in_range("event_at")),
    )
    retention_writes = expire_backups(warehouse, cutoff, lit(True))
    warehouse.commit(replace(MASTER_FILE_STATES, states), *retention_writes)
