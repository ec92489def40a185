"""Select, queue, route and close work orders."""

from collections.abc import Callable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    size,
    struct,
    substring,
    uuid,
    when,
)

from packflow.domain import routing
from packflow.domain.schemas import BATCH_KEY, DEVICE_KEY
from packflow.functions import clock
from packflow.functions.measures import sorted_set
from packflow.functions.text import lookup
from packflow.operators.devices import current_batches, with_device
from packflow.operators.keyed import update_rows
from packflow.operators.ordered import row_number, scan_groups

_ROUTE_SCHEMA = (
    "device_family string, device_version int, order_type int, file_seq int, "
    "file_name string, awaited_file string"
)


def pending(orders: DataFrame, *order_types: int) -> DataFrame:
    """Return pending orders, optionally filtered to the given types."""
    pending_orders = orders.filter(col("order_status") == routing.PENDING)
    return (
        pending_orders.filter(col("order_type").isin(*order_types))
        if order_types
        else pending_orders
    )


def unfinished(orders: DataFrame) -> DataFrame:
    """Return orders that are pending or not yet staged."""
    return orders.filter(col("order_status").isin(*routing.OPEN_STATUSES))


def priority() -> Column:
    """Return the priority of ``order_type``, or null for an unknown type."""
    return lookup(
        "order_type",
        {code: spec.priority for code, spec in routing.ORDER_TYPES.items()},
    )


def no_file_reason() -> Column:
    """Return the reason an order sends no files, or null. Requires the device's ``usable`` flag."""
    return (
        when(~col("usable"), "bad_device")
        .when(~col("order_type").isin(*routing.ORDER_TYPES), "unroutable")
        .when(col("order_type").isin(routing.START_BATCH, routing.END_BATCH), "no_file")
    )


def build_manual_orders(
    requests: DataFrame, orders: DataFrame, device_status: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a pending order with no guid for each device and ``order_type`` in ``requests``.

    Each targets its device's current batch. IDs continue from the highest ID in ``orders``.
    """
    new_orders = _to_pending_orders(
        requests, [*DEVICE_KEY, "order_type"], orders, as_of
    )
    manual_orders = new_orders.withColumn("guid", lit(None).cast("string"))
    return _assign_current_batch(manual_orders, device_status).select(*orders.columns)


def build_follow_up_orders(
    requests: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the columns of a new pending order to each batch and ``order_type`` in ``requests``.

    IDs continue from the highest ID in ``orders``, sorted by the request columns. Each order gets a
    new guid, which ties it to its batch; a request without a batch becomes a manual order.
    """
    guid = when(col("order_no").isNotNull(), uuid())
    return _to_pending_orders(requests, requests.columns, orders, as_of).withColumn(
        "guid", guid
    )


def resolve_order_batches(orders: DataFrame, device_status: DataFrame) -> DataFrame:
    """Set each manual order's ``order_no`` to its device's current batch, or null if there is none."""
    order_no = expr("if(guid is null, current_batch, order_no)")
    with_batch = orders.join(current_batches(device_status), DEVICE_KEY, "left")
    return with_batch.withColumn("order_no", order_no).drop("current_batch")


def group_tasks(orders: DataFrame, device_status: DataFrame) -> DataFrame:
    """Group host orders into one task per batch and type. Each manual order is a separate task."""
    is_manual = col("guid").isNull()
    host_tasks = (
        orders.filter(~is_manual)
        .groupBy(*BATCH_KEY, "order_type")
        .agg(F.min("order_id").alias("task_id"), sorted_set("guid").alias("guids"))
    )
    manual_tasks = _assign_current_batch(
        orders.filter(is_manual), device_status
    ).select(
        *BATCH_KEY,
        "order_type",
        col("order_id").alias("task_id"),
        array().cast("array<string>").alias("guids"),
    )
    return host_tasks.unionByName(manual_tasks)


def queue_tasks(orders: DataFrame, device_status: DataFrame) -> DataFrame:
    """Return each device's tasks with their ``priority``, ``pass_no`` and ``step_no``.

    Scheduling is round-robin per device: each pass takes the oldest task of every priority, so one
    long queue cannot starve the others. Manual tasks go last in their queue. Tasks of unknown types
    get a null ``step_no``.
    """
    device_keys = orders.select(*DEVICE_KEY)
    tasks = group_tasks(orders, device_status).withColumns(
        {"priority": priority(), "manual": size("guids") == 0}
    )
    tasks = scan_groups(
        tasks,
        [*DEVICE_KEY, "priority"],
        ["manual", "task_id"],
        weigh=device_keys,
        pass_no=row_number(),
    )
    tasks = tasks.withColumn("pass_no", _position_if_prioritised("pass_no"))
    tasks = scan_groups(
        tasks,
        DEVICE_KEY,
        ["pass_no", "priority"],
        weigh=device_keys,
        step_no=row_number(),
    )
    return tasks.withColumn("step_no", _position_if_prioritised("step_no")).drop(
        "manual"
    )


def assign_publish_steps(tasks: DataFrame) -> DataFrame:
    """Assign one ``step_no`` per device and order type, since those tasks share their files.

    Each type is ordered by its earliest task, with two exceptions. A send moves after a clear of its
    dataset queued between its tasks, which would otherwise delete the sent data. Instructions move
    after every master that was ordered before any of their tasks.
    """
    order_type = col("order_type")
    step = col("step_no")
    first_step = col("first_step")
    last_step = col("last_step")
    # Leave gaps so that a step can be inserted after any other. A device has at most one row per type.
    type_steps = tasks.groupBy(*DEVICE_KEY, order_type).agg(
        (4 * F.min(step)).alias("first_step"), (4 * F.max(step)).alias("last_step")
    )
    device_steps = collect_list(struct(order_type, first_step, step)).over(
        Window.partitionBy(*DEVICE_KEY)
    )

    def schedule_after(
        df: DataFrame, depends_on: Callable[[Column], Column]
    ) -> DataFrame:
        dependencies = F.filter(
            device_steps,
            lambda other: depends_on(other) & (other.first_step < last_step),
        )
        return df.withColumn(
            "step_no", greatest(step, array_max(dependencies.step_no) + 1)
        )

    clear_type = lookup(order_type, dict(zip(routing.SEND_TYPES, routing.CLEAR_TYPES)))
    type_steps = schedule_after(
        type_steps.withColumn("step_no", first_step),
        lambda other: other.order_type == clear_type,
    )
    sends_instructions = order_type == routing.SEND_INSTRUCTIONS
    type_steps = schedule_after(
        type_steps,
        lambda other: sends_instructions & other.order_type.isin(*routing.MASTER_TYPES),
    )
    return type_steps.select(*DEVICE_KEY, order_type, step)


def route_orders(orders: DataFrame, how: str = "inner") -> DataFrame:
    """Expand orders into one row per file. Requires the device's family and version columns."""
    # Broadcast the route table, which is static and has about a hundred rows.
    routes = broadcast(_route_table(orders.sparkSession))
    return orders.join(routes, ["device_family", "device_version", "order_type"], how)


def files_for_orders(
    orders: DataFrame, devices: DataFrame, families: tuple[str, ...]
) -> DataFrame:
    """Return one row per order and file to send, for usable devices in the given families."""
    eligible_orders = with_device(orders, devices).filter(
        col("device_family").isin(*families)
    )
    return route_orders(eligible_orders)


def success_outcomes(orders: DataFrame) -> DataFrame:
    """Build an outcome row that marks each order as done."""
    return orders.select(
        "order_id",
        *DEVICE_KEY,
        lit(routing.DONE).alias("order_status"),
        lit("").alias("memo"),
    )


def apply_order_status(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update ``order_status`` and ``memo`` from the matching outcomes. Return all orders.

    Finished orders are never reopened. ``changed`` flags the orders that were modified.
    """
    memo = substring("memo", 1, routing.MEMO_LENGTH).alias("memo")
    is_open = col("order_status").isin(*routing.OPEN_STATUSES)
    updates = outcomes.select("order_id", "order_status", memo)
    return update_rows(orders, is_open, updates, ["order_id"])


def _to_pending_orders(
    requests: DataFrame, sort_cols: list[str], orders: DataFrame, as_of: datetime
) -> DataFrame:
    max_order_id = orders.agg(coalesce(F.max("order_id"), lit(0))).scalar()
    new_cols = {
        "order_id": max_order_id + col("place"),
        "order_status": lit(routing.PENDING),
        "memo": lit(None).cast("string"),
        "created_at": clock.at(as_of),
    }
    return scan_groups(requests, [], sort_cols, place=row_number()).withColumns(
        new_cols
    )


def _assign_current_batch(orders: DataFrame, device_status: DataFrame) -> DataFrame:
    with_batch = orders.join(current_batches(device_status), DEVICE_KEY, "left")
    return with_batch.withColumn("order_no", coalesce("current_batch", lit("")))


def _position_if_prioritised(position_col: str) -> Column:
    return when(col("priority").isNotNull(), col(position_col).cast("int"))


def _route_table(spark: SparkSession) -> DataFrame:
    routes = pa.Table.from_pylist([route._asdict() for route in routing.routes()])
    return spark.createDataFrame(routes, _ROUTE_SCHEMA)
