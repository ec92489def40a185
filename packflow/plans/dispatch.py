"""Build each device's task queue from work orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from packflow.domain import period, routing
from packflow.domain.schemas import BATCH_KEY, DEVICE_KEY
from packflow.operators.devices import current_batches, in_scope, with_device
from packflow.operators.instructions import in_tier, is_unsent
from packflow.operators.orders import (
    build_manual_orders,
    pending,
    queue_tasks,
    unfinished,
)
from packflow.session import materialize, scratch_table
from packflow.warehouse import Warehouse, append, replace

TASKS = "tasks"


def dispatch_work_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    area: str | None = None,
    device_id: str | None = None,
    manual_type: int | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write and return the ``tasks`` table, which lists pending orders in execution order.

    Host orders with the same batch and type are grouped into one task. ``manual_type`` first adds
    an operator order for the given device. If a task cannot run, ``problem`` holds the reason.
    """
    validate_scope(area, device_id, manual_type)
    warehouse = Warehouse.open(spark, data_dir)
    orders = warehouse.table("work_orders")
    writes = []
    if manual_type is not None:
        manual_order = build_operator_order(
            warehouse, area, device_id, manual_type, as_of or period.now()
        )
        orders = orders.unionByName(manual_order)
        writes = [append("work_orders", manual_order)]
    pending_orders = pending(orders).filter(in_scope(area, device_id))
    problem = (
        when(col("device_family").isNull(), "unknown_device")
        .when(~col("usable"), "unusable_device")
        .when(col("priority").isNull(), "unroutable")
    )
    queued = queue_tasks(pending_orders, warehouse.table("workspace_status"))
    tasks = with_device(queued, warehouse.table("devices")).withColumn(
        "problem", problem
    )
    tasks = tasks.select(
        "task_id",
        *BATCH_KEY,
        "order_type",
        "guids",
        "priority",
        "pass_no",
        "step_no",
        "problem",
    )
    return warehouse.commit(replace(TASKS, tasks), *writes)[TASKS]


def order_missing_sends(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Add manual send orders for instructions that would otherwise never be delivered.

    An order is added for each usable device whose current batch has new or rejected rows but no
    open send order, such as after a rejection. Returns the added orders with their ``unsent_rows``.
    """
    warehouse = Warehouse.open(spark, data_dir)
    open_sends = unfinished(warehouse.table("work_orders"))
    open_sends = open_sends.filter(col("order_type") == routing.SEND_INSTRUCTIONS)
    batches = current_batches(warehouse.table("workspace_status")).toDF(*BATCH_KEY)
    unsent_counts = (
        warehouse.table("staged_instructions")
        .filter(in_tier() & is_unsent())
        .groupBy(*BATCH_KEY)
        .agg(count("*").alias("unsent_rows"))
        .join(batches, BATCH_KEY)
        .join(open_sends, BATCH_KEY, "left_anti")
    )
    missing_sends = scratch_table(
        with_device(unsent_counts, warehouse.table("devices")).filter("usable")
    )
    requests = missing_sends.select(
        *DEVICE_KEY, lit(routing.SEND_INSTRUCTIONS).alias("order_type")
    )
    manual_orders = _materialize_manual_orders(
        warehouse, requests, as_of or period.now()
    )
    warehouse.commit(append("work_orders", manual_orders))
    return manual_orders.join(missing_sends, BATCH_KEY).select(
        "order_id", *BATCH_KEY, "order_type", "unsent_rows"
    )


def validate_scope(
    area: str | None, device_id: str | None, manual_type: int | None = None
) -> None:
    """Raise ``ValueError`` if the scope is empty or ambiguous, or the manual order is invalid."""
    if area == "" or device_id == "":
        raise ValueError("area and device_id must not be empty")
    if device_id is not None and area is None:
        raise ValueError(
            "a device_id is only unique within its area, so name the area too"
        )
    if manual_type is not None and device_id is None:
        raise ValueError("a manual order needs an area and a device_id")
    if manual_type is not None and manual_type not in routing.ORDER_TYPES:
        raise ValueError(f"manual_type must be one of {sorted(routing.ORDER_TYPES)}")


def build_operator_order(
    warehouse: Warehouse, area: str, device_id: str, order_type: int, as_of: datetime
) -> DataFrame:
    """Build the ``work_orders`` row for an operator order."""
    request = warehouse.spark.range(1).select(
        lit(area), lit(device_id), lit(order_type)
    )
    return _materialize_manual_orders(
        warehouse, request.toDF(*DEVICE_KEY, "order_type"), as_of
    )


def _materialize_manual_orders(
    warehouse: Warehouse, requests: DataFrame, as_of: datetime
) -> DataFrame:
    orders = warehouse.table("work_orders")
    status = warehouse.table("workspace_status")
    return materialize(build_manual_orders(requests, orders, status, as_of))
