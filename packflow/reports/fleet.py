"""Reports on device connectivity and health."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from packflow.domain import period
from packflow.domain.schemas import DEVICE_KEY
from packflow.functions import clock
from packflow.operators.components import connected_components
from packflow.operators.keyed import salted_join
from packflow.operators.transfers import REPLY_SECONDS, match_replies
from packflow.session import materialize
from packflow.warehouse import Warehouse


def match_requests_to_replies(
    spark: SparkSession, data_dir: str, *, timeout_seconds: int = REPLY_SECONDS
) -> DataFrame:
    """Match each request to its reply, or mark it as superseded or timed out."""
    events = Warehouse.open(spark, data_dir).table("transfer_events")
    return match_replies(events, timeout_seconds).drop("file_id")


def silent_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    quiet_hours: int = 72,
) -> DataFrame:
    """Report the last outbound and inbound event times of each device, registered or not.

    A device is ``idle`` if it has no traffic, ``silent`` if its latest outbound events got no
    response, and ``quiet`` if it has had no inbound events for ``quiet_hours``.
    """
    warehouse = Warehouse.open(spark, data_dir)
    as_of = as_of or period.reporting_time()
    event_kind = col("event_kind")
    event_at = col("event_at")
    last_heard_at = col("last_heard_at")
    is_outbound = event_kind.isin("request", "sent")
    is_inbound = event_kind.isin("reply", "marker_seen", "marker_gone")
    events = warehouse.table("transfer_events").filter(event_at <= clock.at(as_of))
    last_activity = events.groupBy(*DEVICE_KEY).agg(
        F.max(when(is_outbound, event_at)).alias("last_called_at"),
        F.max(when(is_inbound, event_at)).alias("last_heard_at"),
    )
    outbound_events = events.filter(is_outbound).select(
        *DEVICE_KEY, "event_id", "event_at"
    )
    unanswered_counts = (
        salted_join(outbound_events, last_activity, DEVICE_KEY)
        .filter(last_heard_at.isNull() | (event_at > last_heard_at))
        .groupBy(*DEVICE_KEY)
        .agg(count_distinct("event_id").alias("unanswered_calls"))
    )
    health = (
        when(col("last_called_at").isNull() & last_heard_at.isNull(), "idle")
        .when(col("unanswered_calls") > 0, "silent")
        .when(last_heard_at <= clock.at(as_of - timedelta(hours=quiet_hours)), "quiet")
        .otherwise("active")
    )
    return (
        warehouse.table("devices")
        .select(*DEVICE_KEY, lit(True).alias("registered"))
        .distinct()
        .join(
            last_activity.join(unanswered_counts, DEVICE_KEY, "left"),
            DEVICE_KEY,
            "full",
        )
        .fillna({"registered": False, "unanswered_calls": 0})
        .withColumn("health", health)
    )


def shared_controller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices that may share a controller and therefore must not be served concurrently.

    Groups are the connected components of devices linked by a shared ID or address.
    """
    devices = Warehouse.open(spark, data_dir).table("devices")
    # Use one node per device ID, and link the nodes at each address only to the lowest one.
    nodes = devices.groupBy("device_id").agg(F.min("device_row").alias("node"))
    device_nodes = materialize(devices.join(nodes, "device_id"))
    hubs = device_nodes.groupBy("address").agg(F.min("node").alias("hub"))
    components = connected_components(
        device_nodes.join(hubs, "address").select("node", "hub")
    )
    members = (
        device_nodes.select(*DEVICE_KEY, "node")
        .distinct()
        .join(components, "node", "left")
        .select(*DEVICE_KEY, coalesce("root", "node").alias("group_row"))
    )
    group_sizes = members.groupBy("group_row").agg(
        count("*").alias("group_devices"), count_distinct("area").alias("group_areas")
    )
    return members.join(group_sizes, "group_row").select(
        *DEVICE_KEY, *group_sizes.columns
    )
