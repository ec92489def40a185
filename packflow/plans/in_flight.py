"""Hold sends that would overwrite unread files, and requeue sends lost between cycles."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from packflow.domain import period, routing
from packflow.domain.schemas import BATCH_KEY, DEVICE_FILE_KEY
from packflow.functions import clock
from packflow.functions.text import lookup
from packflow.operators import pickups
from packflow.operators.devices import with_device
from packflow.operators.files import sent
from packflow.operators.instructions import is_awaiting_answer, take_back
from packflow.operators.keyed import first_per_key
from packflow.operators.orders import build_follow_up_orders, pending
from packflow.operators.transfers import MARKER_GONE_SECONDS
from packflow.plans.delivery import resume_interrupted_publish
from packflow.plans.settle import build_order_close_writes
from packflow.session import scratch_table
from packflow.sinks.tiers import STAGED, update_batches_awaiting_files
from packflow.sources.register import read_file_register, sent_files
from packflow.warehouse import Warehouse, append, replace

FILES_IN_FLIGHT = "files_in_flight"


def hold_sends_in_flight(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Write the ``files_in_flight`` table and report which unsent orders those files block.

    An order is ``held`` while one of its files would overwrite a file the device has not picked
    up. It is released once that file is picked up or the older file's orders are settled.
    :func:`packflow.plans.cycle.run_exchange_cycle` enforces these holds when ``hold`` is set.
    """
    warehouse = Warehouse.open(spark, data_dir)
    unread_files = files_in_flight(warehouse, as_of or period.reporting_time())
    in_flight = warehouse.commit(replace(FILES_IN_FLIGHT, unread_files))[
        FILES_IN_FLIGHT
    ]
    unsent = pending(warehouse.table("work_orders"))
    unsent = unsent.join(
        read_file_register(warehouse).filter(sent()), "order_id", "left_anti"
    )
    return pickups.find_blocking_files(
        with_device(unsent, warehouse.table("devices")), in_flight
    )


def files_in_flight(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the unread files of pending orders, at most one per device and file name."""
    register = read_file_register(warehouse)
    pending_files = register.join(
        pending(warehouse.table("work_orders")), "order_id", "left_semi"
    )
    events = warehouse.table("transfer_events")
    return pickups.in_flight(sent_files(register), pending_files, events, as_of)


def requeue_lost_sends(
    spark: SparkSession,
    data_dir: str,
    *,
    timeout_seconds: int = MARKER_GONE_SECONDS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Requeue sends that never reached their device. Returns all unconfirmed sends.

    A send is tracked while its order is pending or staged rows are waiting on it. It is lost if it
    was ``overwritten`` before being read, or is ``stuck`` past the timeout; otherwise it is
    ``in_flight``. The staged rows of a lost send are reset to new. Each of its orders is marked
    failed if still pending, and gets a follow-up order if it was pending or rows were requeued.
    All changes are written in a single commit.

    Run this before the settle jobs: they treat a file whose marker was never seen as delivered,
    even if it was overwritten.
    """
    if timeout_seconds < 0:
        raise ValueError("the timeout must not be negative")
    warehouse = Warehouse.open(spark, data_dir)
    as_of = as_of or period.reporting_time()
    resume_interrupted_publish(warehouse)
    orders = warehouse.table("work_orders")
    register = scratch_table(read_file_register(warehouse))
    sends = scratch_table(
        _unconfirmed_sends(warehouse, register, timeout_seconds, as_of)
    )
    sends_to_retry = scratch_table(
        sends.filter("finding != 'in_flight'")
        .select("file_id", "file_name", "finding", "requeued_rows")
        .join(register.select("file_id", "order_id"), "file_id")
        .join(orders, "order_id")
        .filter((col("order_status") == routing.PENDING) | (col("requeued_rows") > 0))
    )
    memo_by_finding = {
        "overwritten": "replaced before the device had read it; ordered again",
        "stuck": f"not picked up within {timeout_seconds} s; ordered again",
    }
    failed = first_per_key(
        sends_to_retry, ["order_id"], ["file_name", "file_id"]
    ).withColumns(
        {
            "order_status": lit(routing.FAILED),
            "memo": lookup("finding", memo_by_finding),
        }
    )
    requests = failed.select(col("order_id").alias("follows"), *BATCH_KEY, "order_type")
    follow_up_orders = build_follow_up_orders(requests, orders, as_of).select(
        *orders.columns
    )
    warehouse.commit(
        update_batches_awaiting_files(
            warehouse, sends.filter("requeued_rows > 0"), take_back
        ),
        *build_order_close_writes(warehouse, failed, as_of),
        append("work_orders", follow_up_orders),
    )
    retried_files = sends_to_retry.selectExpr("file_id", "true as reordered").distinct()
    return sends.join(retried_files, "file_id", "left").fillna({"reordered": False})


def _unconfirmed_sends(
    warehouse: Warehouse, register: DataFrame, timeout_seconds: int, as_of: datetime
) -> DataFrame:
    unacked_rows = warehouse.table(STAGED).filter(is_awaiting_answer())
    row_counts = scratch_table(unacked_rows.groupBy("file_id").count())
    send_orders = pending(warehouse.table("work_orders"), *routing.SEND_TYPES)
    pending_ids = register.join(send_orders, "order_id", "left_semi").select("file_id")
    sends = pickups.with_replacement(
        sent_files(register), pending_ids.union(row_counts.select("file_id"))
    )
    finding = (
        when(col("replaced_by").isNotNull(), "overwritten")
        .when(
            col("saved_at") < clock.at(as_of - timedelta(seconds=timeout_seconds)),
            "stuck",
        )
        .otherwise("in_flight")
    )
    requeued_expr = "if(finding = 'in_flight', 0, nvl(count, 0)) as requeued_rows"
    events = warehouse.table("transfer_events")
    return (
        pickups.find_unconfirmed_sends(
            scratch_table(sends), register, events, timeout_seconds
        )
        .join(row_counts, "file_id", "left")
        .withColumn("finding", finding)
        .selectExpr(
            "file_id",
            *DEVICE_FILE_KEY,
            "order_id",
            "replaced_by",
            "finding",
            requeued_expr,
        )
    )
