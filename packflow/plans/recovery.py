"""Recover from database loss using only the data exchanged with the devices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from packflow.domain import routing
from packflow.domain.routing import DONE, FAILED, PENDING
from packflow.domain.schemas import (
    DELETE,
    DEVICE_KEY,
    FILE_ORDER,
    INSTRUCTION_KEY,
    INSTRUCTION_VALUES,
    DEVICE_INSTRUCTION_KEY,
)
from packflow.functions.result_formats import CSV, TXT
from packflow.functions.text import lookup
from packflow.operators.acks import ack_verdicts, latest_verdicts
from packflow.operators.devices import with_device
from packflow.operators.files import sent
from packflow.operators.instructions import DEVICE_TIER, current_instructions, in_tier
from packflow.operators.keyed import last_per_key, union_all
from packflow.operators.orders import apply_order_status, no_file_reason
from packflow.operators.sent_records import instruction_records
from packflow.operators.transfers import track_deliveries
from packflow.plans.collect import validate_pulls
from packflow.plans.history import merge_history
from packflow.session import materialize, scratch_table, use_small_partitions
from packflow.sinks.merge import update_by_device
from packflow.sources import production
from packflow.sources.changes import FEED_MARKS
from packflow.sources.register import read_file_register, get_latest_clears
from packflow.warehouse import Warehouse


def rebuild_state_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild result history, send state and order status by replaying the exchanged files.

    History tables are rebuilt from all pulls. Instructions still on the devices are restored to
    staging as confirmed, rejected or unacknowledged, so the next cycle sends no duplicates. Pending
    orders are closed when the files establish their outcome. Finished orders are left unchanged,
    since their files may have expired. Returns each order's recorded status, its rebuilt status
    and the ``evidence`` for the rebuilt status.
    """
    warehouse = Warehouse.open(spark, data_dir)
    with use_small_partitions(spark):
        _rebuild_histories(warehouse)
        return _rebuild_sends(warehouse)


def _rebuild_sends(warehouse: Warehouse) -> DataFrame:
    files = warehouse.table("exchange_files")
    orders = warehouse.table("work_orders")
    file_statuses = scratch_table(_infer_file_statuses(warehouse))
    order_statuses = materialize(
        _infer_order_statuses(
            with_device(orders, warehouse.table("devices")), file_statuses
        )
    )
    outcomes = order_statuses.filter(col("rebuilt_status") != PENDING).select(
        "order_id",
        col("rebuilt_status").alias("order_status"),
        concat(lit("recovered: "), "evidence").alias("memo"),
    )
    on_devices = _infer_device_instructions(
        files, read_file_register(warehouse), file_statuses
    )
    changes = warehouse.table("instruction_changes")
    warehouse.commit(
        update_by_device(
            warehouse, "work_orders", order_statuses, apply_order_status, outcomes
        ),
        update_by_device(
            warehouse,
            "staged_instructions",
            file_statuses,
            _restore_staged_rows,
            on_devices,
            changes,
        ),
        **dict.fromkeys(FEED_MARKS),
    )
    return order_statuses


def _rebuild_histories(warehouse: Warehouse) -> None:
    writes = []
    for fmt in (TXT, CSV):
        lines, pull_writes = validate_pulls(
            production.read_unloaded_lines(warehouse, fmt), fmt
        )
        writes += [*merge_history(warehouse, fmt, lines), *pull_writes]
    warehouse.commit(*writes)


def _infer_file_statuses(warehouse: Warehouse) -> DataFrame:
    """Return each sent file with its status in ``fate``: ok, rejected or sent (no reply yet)."""
    files = warehouse.table("exchange_files")
    pulls = (
        production.read_all_pulls(warehouse)
        .groupBy("order_id", "file_name")
        .agg(bool_and("broken").alias("failed"))
    )
    replies = union_all([latest_verdicts(ack_verdicts(files), "failed"), pulls])
    replies = replies.select(
        "order_id", col("file_name").alias("awaited_file"), "failed"
    )
    deliveries = (
        track_deliveries(warehouse.table("transfer_events"))
        .groupBy("file_id")
        .agg(bool_and(col("delivery_status") == "stuck").alias("stuck"))
    )
    has_failed = coalesce("failed", "stuck")
    status = (
        when(has_failed, "rejected")
        .when(~has_failed | col("awaited_file").isNull(), "ok")
        .otherwise("sent")
    )
    return (
        files.filter(sent())
        .withColumn("awaited_file", lookup("file_name", routing.EXPECTED_ACK_FILES))
        .join(replies, ["order_id", "awaited_file"], "left")
        .join(deliveries, "file_id", "left")
        .select(
            "file_id",
            *DEVICE_KEY,
            "order_id",
            "file_name",
            "saved_at",
            status.alias("fate"),
        )
    )


def _infer_order_statuses(orders: DataFrame, file_statuses: DataFrame) -> DataFrame:
    last_attempts = last_per_key(file_statuses, ["order_id", "file_name"], FILE_ORDER)
    file_status = col("fate")
    file_name = col("file_name")
    file_counts = last_attempts.groupBy("order_id").agg(
        count("*").alias("sent_files"),
        count_if(file_status == "ok").alias("accepted_files"),
        count_if(file_status == "rejected").alias("rejected_files"),
        count_if(file_name.isin(routing.TXT_PURGE_FILE, routing.CSV_PURGE_FILE)).alias(
            "purges"
        ),
    )
    activity = file_statuses.groupBy(*DEVICE_KEY).agg(
        F.max("saved_at").alias("last_served_at")
    )
    # Batch start and end orders produce no file, but are processed with any send to their device.
    is_implicitly_done = (no_file_reason() == "no_file") & expr(
        "last_served_at >= created_at"
    )
    is_purge_pending = (col("order_type") == routing.COLLECT_AND_PURGE) & (
        col("purges") == 0
    )
    evidence = (
        when(is_implicitly_done, "device_served_since")
        .when(col("sent_files") == 0, coalesce(no_file_reason(), lit("never_sent")))
        .when(col("rejected_files") > 0, "rejected")
        .when(
            (col("accepted_files") < col("sent_files")) | is_purge_pending,
            "awaiting_answer",
        )
        .otherwise("accepted")
    )
    status_map = {"device_served_since": DONE, "accepted": DONE, "rejected": FAILED}
    return (
        orders.join(file_counts, "order_id", "left")
        .fillna(0, file_counts.columns[1:])
        .join(activity, DEVICE_KEY, "left")
        .withColumn("evidence", evidence)
        .select(
            "order_id",
            *DEVICE_KEY,
            "order_type",
            "sent_files",
            "accepted_files",
            "rejected_files",
            col("order_status").alias("recorded_status"),
            coalesce(lookup("evidence", status_map), lit(PENDING)).alias(
                "rebuilt_status"
            ),
            "evidence",
        )
    )


def _infer_device_instructions(
    files: DataFrame, register: DataFrame, file_statuses: DataFrame
) -> DataFrame:
    """Return each instruction's latest send, unless a clear marker or delete record followed it."""
    records = instruction_records(files).dropna(subset=DEVICE_INSTRUCTION_KEY)
    is_delete = col("action_code").eqNullSafe(DELETE)
    sort_key = ["sent_at", "file_id", "line_no"]
    sends = records.filter(~is_delete & col("order_no").isNotNull())
    deletes = records.filter(is_delete).groupBy(*DEVICE_INSTRUCTION_KEY)
    deletes = deletes.agg(F.max(struct(*sort_key)).alias("deleted"))
    clears = get_latest_clears(register).filter("dataset = 'instructions'")
    return (
        last_per_key(sends, INSTRUCTION_KEY, sort_key)
        .join(deletes, DEVICE_INSTRUCTION_KEY, "left")
        .join(clears, DEVICE_KEY, "left")
        .filter(col("deleted").isNull() | (struct(*sort_key) > col("deleted")))
        .filter("cleared is null or sent_at > cleared.saved_at")
        .join(
            file_statuses.selectExpr("file_id", "file_name", "fate as send_state"),
            "file_id",
        )
    )


def _restore_staged_rows(
    staged: DataFrame, on_devices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return all staged rows, upserting on-device instructions whose send state was lost.

    A file contains only some of the five value columns. If those match the expected values, the
    remaining columns are backfilled from the expected values. Otherwise the next staging run
    detects the row as changed and it is resent.
    """
    values = struct(*INSTRUCTION_VALUES)
    stored = staged.filter(in_tier()).select(*INSTRUCTION_KEY, values, "send_state")
    host = current_instructions(changes).select(*INSTRUCTION_KEY, values.alias("host"))
    expected = coalesce("stored", "host")
    is_csv = col("file_name").endswith(".csv")

    def matches(column: str) -> Column:
        return col(column).eqNullSafe(expected[column])

    # A CSV record has no price if its product's pricing mode is unknown.
    price_matches = matches("unit_price") | (is_csv & col("unit_price").isNull())
    format_field_matches = when(is_csv, matches("run_no")).otherwise(
        matches("special_price")
    )
    all_match = (
        expected.isNotNull()
        & matches("process_date")
        & matches("qty")
        & price_matches
        & format_field_matches
    )
    restored = scratch_table(
        on_devices.join(
            stored.toDF(*INSTRUCTION_KEY, "stored", "state"), INSTRUCTION_KEY, "left"
        )
        .join(host, INSTRUCTION_KEY, "left")
        .filter(col("stored").isNull() | (all_match & (col("state") == "new")))
        .withColumns(
            {
                "tier": lit(DEVICE_TIER),
                "values": when(all_match, expected).otherwise(values),
            }
        )
        .select("tier", *INSTRUCTION_KEY, "values.*", "send_state", "file_id")
    )
    return staged.join(restored, ["tier", *INSTRUCTION_KEY], "left_anti").unionByName(
        restored
    )
