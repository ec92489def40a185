"""The main job, which processes the open orders of the whole fleet in a single pass."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    when,
)

from packflow.domain import period, routing
from packflow.domain.schemas import DEVICE_KEY, DEVICE_FILE_KEY
from packflow.functions import clock
from packflow.operators import exports, pickups
from packflow.operators.commands import to_file_parts, clear_markers
from packflow.operators.devices import in_scope, with_device
from packflow.operators.files import sent
from packflow.operators.keyed import union_all
from packflow.operators.orders import (
    resolve_order_batches,
    assign_publish_steps,
    queue_tasks,
    no_file_reason,
    route_orders,
    unfinished,
)
from packflow.operators.retention import retention_cutoff
from packflow.plans.collect import build_collect_requests
from packflow.plans.delivery import Export, Shipment, resume_interrupted_publish
from packflow.plans.dispatch import validate_scope, build_operator_order
from packflow.plans.housekeeping import expire_backups, expire_logs
from packflow.plans.in_flight import FILES_IN_FLIGHT, files_in_flight
from packflow.plans.staging import stage_for_devices
from packflow.session import run_concurrently, materialize, scratch_table
from packflow.sinks.log import append_log
from packflow.sinks.orders import update_orders
from packflow.sources.register import read_file_register
from packflow.warehouse import Warehouse, Write, replace

_ENDS_BATCH_PREDICATE = f"order_type = {routing.END_BATCH} and outcome = 'no_file'"


def run_exchange_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    area: str | None = None,
    device_id: str | None = None,
    manual_type: int | None = None,
    hold: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Stage instructions, publish the files of all open orders, and return each order's outcome.

    The run is scoped to the fleet, an area or a single device. For a single device,
    ``manual_type`` adds an operator order. The job never blocks on a device: an order whose files
    were sent stays pending until a settle job processes the response, and is not resent. An order
    with nothing to send completes immediately.

    Orders of the same type share one file per device. A clear and a send of the same CSV dataset
    also share a file, in step order, because a second file would overwrite the first before the
    device had read it. A device whose instructions are cleared receives the requested batches
    in full.

    With ``hold``, an order whose files would overwrite unread files from an earlier run is
    ``held``: it stays pending and its rows stay unsent. This requires the transport's events to be
    imported. Without ``hold``, :func:`packflow.plans.in_flight.requeue_lost_sends` requeues the
    overwritten sends.

    Files, order statuses, log entries and retention changes are committed atomically, so an
    interrupted run is safe to retry.
    """
    validate_scope(area, device_id, manual_type)
    warehouse, as_of = Warehouse.open(spark, data_dir), as_of or period.now()
    label = repr(("cycle", area, device_id, manual_type))
    resumed = resume_interrupted_publish(warehouse) == label
    manual_orders = []
    if manual_type is not None and not resumed:
        manual_orders.append(
            build_operator_order(warehouse, area, device_id, manual_type, as_of)
        )
    orders = union_all([warehouse.table("work_orders"), *manual_orders])
    scope = in_scope(area, device_id)
    open_orders = unfinished(orders).filter(scope)
    unread_files = scratch_table(files_in_flight(warehouse, as_of)) if hold else None

    staged, (outcomes, routed) = run_concurrently(
        spark,
        lambda: stage_for_devices(warehouse, open_orders, scope),
        lambda: _dispatch(warehouse, open_orders, unread_files),
    )
    (export, data_parts), command_parts, retention_writes = run_concurrently(
        spark,
        lambda: _build_data_files(warehouse, routed),
        lambda: _build_command_files(warehouse, routed),
        lambda: _build_retention_writes(warehouse, outcomes, as_of),
    )
    updated_outcomes = _with_status(
        outcomes, exports.summarise_order_records(routed, export.records)
    )
    shipment, outcomes = run_concurrently(
        spark,
        lambda: Shipment(
            warehouse, union_all([data_parts, command_parts]), routed, as_of
        ),
        lambda: scratch_table(updated_outcomes),
    )
    shipment.send(
        update_orders(warehouse, outcomes, *manual_orders),
        *export.staging_writes(shipment),
        *retention_writes,
        *([_build_ledger_write(unread_files, shipment)] if hold else []),
        append_log(_build_log_entries(outcomes, staged, shipment.files, as_of)),
        label=label,
    )
    return outcomes.select(
        "order_id",
        *DEVICE_KEY,
        "order_type",
        "earlier_files",
        "outcome",
        "order_status",
    )


def _dispatch(
    warehouse: Warehouse, orders: DataFrame, unread_files: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return each order's outcome and the routed files of the issued orders."""
    status = warehouse.table("workspace_status")
    sent_counts = read_file_register(warehouse).filter(sent()).groupBy("order_id")
    sent_counts = sent_counts.agg(count("*").alias("earlier_files"))
    wait_reason = when(col("earlier_files") > 0, "awaiting_answer")
    orders = with_device(orders, warehouse.table("devices"))
    if unread_files is not None:
        holds = pickups.find_blocking_files(orders, unread_files).select(
            "order_id", "held"
        )
        orders = orders.join(holds, "order_id", "left")
        wait_reason = wait_reason.when(holds.held, "held")
    outcomes = scratch_table(
        orders.join(sent_counts, "order_id", "left")
        .fillna({"earlier_files": 0})
        .withColumn("outcome", coalesce(no_file_reason(), wait_reason, lit("issued")))
    )
    issued = outcomes.filter("outcome = 'issued'")
    is_purge = col("file_name").isin(routing.TXT_PURGE_FILE, routing.CSV_PURGE_FILE)
    is_deferred_purge = is_purge & (col("device_family") != "smd")
    routed = route_orders(resolve_order_batches(issued, status)).filter(
        ~is_deferred_purge
    )
    steps = assign_publish_steps(queue_tasks(issued, status))
    return outcomes, scratch_table(routed.join(steps, [*DEVICE_KEY, "order_type"]))


def _with_status(outcomes: DataFrame, record_summary: DataFrame) -> DataFrame:
    """Set ``order_status``, completing the orders that will never receive a response.

    These are the orders without records, including marker orders.
    """
    outcome = col("outcome")
    has_dataset = col("order_type").isin(*routing.SEND_TYPES, *routing.CLEAR_TYPES)
    is_empty_order = (outcome == "issued") & has_dataset & col("has_records").isNull()
    is_done = (outcome == "no_file") | is_empty_order
    status = (
        when(outcome == "bad_device", col("order_status"))
        .when(is_done, routing.DONE)
        .otherwise(routing.PENDING)
    )
    joined = outcomes.join(
        record_summary.selectExpr("order_id", "true has_records"), "order_id", "left"
    )
    return joined.withColumns(
        {"order_status": status, "memo": when(is_done, "").otherwise(col("memo"))}
    )


def _build_data_files(
    warehouse: Warehouse, routed: DataFrame
) -> tuple[Export, DataFrame]:
    export = Export(warehouse, routed, refill=True)
    sections = routed.select(
        *DEVICE_FILE_KEY, exports.action().alias("action"), "step_no"
    ).distinct()
    records_with_step = export.records.join(sections, [*DEVICE_FILE_KEY, "action"])
    return export, exports.pack_parts(
        exports.number_records(records_with_step, "step_no")
    )


def _build_command_files(warehouse: Warehouse, routed: DataFrame) -> DataFrame:
    commands = union_all(
        [build_collect_requests(warehouse, routed), clear_markers(routed)]
    )
    return materialize(to_file_parts(commands))


def _build_ledger_write(unread_files: DataFrame, shipment: Shipment) -> Write:
    published = shipment.files.filter(
        col("publishable") & pickups.is_pickup_observable()
    )
    published = published.withColumnRenamed("lead_order_id", "order_id").select(
        *pickups.LEDGER_COLUMNS
    )
    return replace(FILES_IN_FLIGHT, unread_files.unionByName(published))


def _build_retention_writes(
    warehouse: Warehouse, outcomes: DataFrame, as_of: datetime
) -> list[Write]:
    end_batch_orders = outcomes.filter(_ENDS_BATCH_PREDICATE)
    if end_batch_orders.isEmpty():
        return []
    cutoff = retention_cutoff(as_of, period.RETENTION_DAYS)
    return [
        *expire_backups(warehouse, cutoff, end_batch_orders),
        *expire_logs(warehouse, cutoff),
    ]


def _build_log_entries(
    outcomes: DataFrame, staged: DataFrame, files: DataFrame, as_of: datetime
) -> DataFrame:
    def to_log_entries(df: DataFrame, step: str, message: Column) -> DataFrame:
        return df.select(*DEVICE_KEY, lit(step).alias("step"), message.alias("message"))

    def format_message(is_error: Column, template: str, *columns: str) -> Column:
        return concat_ws(
            " ", when(is_error, "ERROR:"), format_string(template, *columns)
        )

    devices = outcomes.select(*DEVICE_KEY).distinct()
    end_batch_devices = (
        outcomes.filter(_ENDS_BATCH_PREDICATE).select(*DEVICE_KEY).distinct()
    )
    change_counts = staged.filter("effect != 'kept'").groupBy(*DEVICE_KEY).count()
    is_rejected = col("outcome").isin("bad_device", "unroutable")
    order_message = format_message(
        is_rejected, "order %d of type %d: %s", "order_id", "order_type", "outcome"
    )
    file_message = format_message(
        ~col("publishable"), "%d records in %s", "records", "path"
    )
    step_logs = [
        to_log_entries(
            devices, "enter", format_string("arguments: %s,%s,", *DEVICE_KEY)
        ),
        to_log_entries(
            change_counts, "stage", format_string("%d instructions staged", "count")
        ),
        to_log_entries(outcomes, "dispatch", order_message),
        to_log_entries(files, "publish", file_message),
        to_log_entries(
            end_batch_devices, "retention", lit("old backups and logs expired")
        ),
    ]
    numbered = (
        df.withColumn("entry_no", lit(index)) for index, df in enumerate(step_logs)
    )
    return union_all(numbered).withColumn("logged_at", clock.at(as_of))
