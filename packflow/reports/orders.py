"""Reports on work orders and batches: backlog, routing and outcomes."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from packflow.domain import period, routing
from packflow.domain.schemas import BATCH_KEY, DEVICE_KEY
from packflow.functions import clock
from packflow.operators.batches import close_intervals
from packflow.operators.devices import resolve_devices, with_device
from packflow.operators.ordered import next_non_null, scan_groups
from packflow.operators.orders import pending, no_file_reason, route_orders
from packflow.sources.tables import read_table
from packflow.warehouse import Warehouse


def select_pending_orders(
    spark: SparkSession,
    source: str,
    *,
    table: str = "work_orders",
    status: int = routing.PENDING,
    order_types: Sequence[int] = routing.SEND_TYPES,
    area: str | None = None,
    device_id: str | None = None,
) -> DataFrame:
    """Filter orders by status and type, and optionally by area or device.

    ``source`` may also be a JDBC URL. The defaults select orders with data waiting to be sent.
    """
    filters = dict(
        order_status=status, order_type=order_types, area=area, device_id=device_id
    )
    orders = read_table(spark, source, table, filters, like="work_orders")
    return orders.select("order_id", *BATCH_KEY, "order_type", "guid", "created_at")


def resolve_order_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its device's family, version, address and current batch."""
    warehouse = Warehouse.open(spark, data_dir)
    orders = warehouse.table("work_orders").select("order_id", *DEVICE_KEY)
    resolved = resolve_devices(
        orders, warehouse.table("devices"), warehouse.table("workspace_status")
    )
    device_cols = [
        "device_family",
        "device_version",
        "address",
        "current_batch",
        "problem",
    ]
    return resolved.select("order_id", *DEVICE_KEY, *device_cols)


def route_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each pending order's request and expected reply files, or the reason it has none."""
    warehouse = Warehouse.open(spark, data_dir)
    orders = with_device(
        pending(warehouse.table("work_orders")), warehouse.table("devices")
    )
    return route_orders(orders, "left").select(
        "order_id",
        coalesce("file_seq", lit(0)).alias("file_seq"),
        coalesce(no_file_reason(), lit("file")).alias("route"),
        col("file_name").alias("request_file"),
        "awaited_file",
    )


def batch_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's active interval, closed by its end order or the device's next start."""
    return close_intervals(Warehouse.open(spark, data_dir).table("work_orders"))


def order_backlog(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Count pending requests per device and age bucket, deduplicated by GUID and order type."""
    as_of = as_of or period.reporting_time()
    orders = pending(Warehouse.open(spark, data_dir).table("work_orders"))
    is_manual = col("guid").isNull()
    requests = (
        orders.filter(col("created_at") <= clock.at(as_of))
        .groupBy(
            *DEVICE_KEY,
            "order_type",
            "guid",
            when(is_manual, col("order_id")).alias("own_id"),
        )
        .agg(F.min("created_at").alias("created_at"))
    )
    is_under_1h, is_under_1d, is_under_3d = (
        col("created_at") > clock.at(as_of - timedelta(hours=hours))
        for hours in (1, 24, 72)
    )
    return requests.groupBy(*DEVICE_KEY).agg(
        count("*").alias("pending"),
        count_if(is_manual).alias("manual"),
        count_if(is_under_1h).alias("under_1h"),
        count_if(is_under_1d & ~is_under_1h).alias("under_1d"),
        count_if(is_under_3d & ~is_under_1d).alias("under_3d"),
        count_if(~is_under_3d).alias("older"),
        F.min("created_at").alias("oldest_at"),
    )


def order_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed orders per device, with their time to recovery."""
    orders = Warehouse.open(spark, data_dir).table("work_orders")
    status = col("order_status")
    sort_cols = ["created_at", "order_id"]
    # Failures belong to the same streak if they share the same next successful order.
    orders_with_recovery = scan_groups(
        orders.filter(status.isin(routing.DONE, routing.FAILED)).drop(
            "guid", "order_no"
        ),
        DEVICE_KEY,
        sort_cols,
        recovery=next_non_null(when(status == routing.DONE, struct(*sort_cols))),
    )
    streaks = (
        orders_with_recovery.filter(status == routing.FAILED)
        .groupBy(*DEVICE_KEY, "recovery")
        .agg(
            F.min(struct(*sort_cols, "memo")).alias("first"),
            count("*").alias("failures"),
            F.max("created_at").alias("last_failed_at"),
        )
    )
    return streaks.select(
        col("first.order_id").alias("first_order_id"),
        *DEVICE_KEY,
        "failures",
        col("first.created_at").alias("first_failed_at"),
        "last_failed_at",
        col("first.memo").alias("first_memo"),
        col("recovery.created_at").alias("recovered_at"),
        clock.seconds_between("first.created_at", "recovery.created_at").alias(
            "recovery_seconds"
        ),
    )
