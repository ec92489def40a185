"""Track whether devices have picked up the files published to their folders.

A device holds one file per name, so a new file overwrites an unread file with the same name.
``files`` always has one row per sent file; see :func:`packflow.sources.register.sent_files`.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, regexp_replace, size

from packflow.domain.routing import ACK_SUFFIX, CSV_REQUEST_FILE
from packflow.domain.schemas import DEVICE_KEY, DEVICE_FILE_KEY
from packflow.functions import clock
from packflow.functions.measures import sorted_set
from packflow.functions.paths import file_key
from packflow.operators.acks import is_ack
from packflow.operators.keyed import last_per_key
from packflow.operators.ordered import next_non_null, scan_groups
from packflow.operators.orders import route_orders
from packflow.operators.transfers import (
    CHANNEL_KEY,
    MARKER_SEEN_SECONDS,
    track_file_deliveries,
)
from packflow.session import scratch_table

LEDGER_COLUMNS = [*DEVICE_FILE_KEY, "file_id", "order_id", "saved_at"]

_SENDING_ORDER = ["moment", "file_id"]


def is_pickup_observable() -> Column:
    """Match files whose pickup is observable, via a marker for text data or a reply otherwise."""
    return col("file_name").rlike(r"\AHST(?:00[0-9]{2}|0201)\.TXT\z|\.csv\z")


def in_flight(
    files: DataFrame, pending_ids: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the latest file per device and name, if it is in ``pending_ids`` and still unread.

    Text data counts as picked up once its marker is removed, however late, or if no marker appeared
    before the timeout. Any other file counts as picked up once the device replies to its file key.
    """
    latest = last_per_key(
        files.filter(is_pickup_observable()), DEVICE_FILE_KEY, _SENDING_ORDER
    )
    latest = scratch_table(latest.join(pending_ids, "file_id", "left_semi"))
    latest = latest.withColumn("file_key", file_key())
    has_marker = col("file_name").rlike(r"\AHST00.*\.TXT\z")
    timeout_elapsed = col("sent_at") <= clock.at(
        as_of - timedelta(seconds=MARKER_SEEN_SECONDS)
    )
    consumed = track_file_deliveries(
        latest.filter(has_marker), events, gone_seconds=None
    ).filter(col("gone_at").isNotNull() | (col("seen_at").isNull() & timeout_elapsed))
    replies = events.filter("event_kind = 'reply'").groupBy(*CHANNEL_KEY)
    return (
        latest.join(consumed, ["file_id", *CHANNEL_KEY], "left_anti")
        .join(replies.agg(F.max("event_at").alias("replied_at")), CHANNEL_KEY, "left")
        .filter(has_marker | expr("replied_at is null or replied_at < saved_at"))
        .select(*LEDGER_COLUMNS)
    )


def find_blocking_files(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find the in-flight files blocking each order. Orders need their device family and version."""
    blocking = ledger.select(*DEVICE_FILE_KEY, file_key().alias("busy_key"), "saved_at")
    return (
        route_orders(orders)
        .join(blocking, DEVICE_FILE_KEY, "left")
        .groupBy("order_id", *DEVICE_KEY, "order_type")
        .agg(
            sorted_set("busy_key").alias("busy_keys"),
            F.min("saved_at").alias("waiting_since"),
        )
        .withColumn("held", size("busy_keys") > 0)
    )


def with_replacement(files: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Return the files in ``file_ids``, with ``replaced_by`` and ``replaced_at`` added."""
    selected = files.join(file_ids, "file_id", "left_semi")
    selected_keys = scratch_table(selected.select("file_id", *DEVICE_FILE_KEY))
    scanned = scan_groups(
        files.join(selected_keys, DEVICE_FILE_KEY, "left_semi"),
        DEVICE_FILE_KEY,
        _SENDING_ORDER,
        replaced_by=next_non_null(col("file_id")),
        replaced_at=next_non_null(col("saved_at")),
    )
    return scanned.join(selected_keys, "file_id", "left_semi")


def find_unconfirmed_sends(
    sends: DataFrame, register: DataFrame, events: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Filter the output of :func:`with_replacement` to files with no confirmed delivery.

    A CSV file is confirmed if one of its orders has been acknowledged since it was sent. Any other
    file is confirmed if a delivery finished, without getting stuck, by the time it was replaced.
    """
    name = col("file_name")
    ack_name = regexp_replace(name, r"\AS(.*)\.csv\z", f"R$1{ACK_SUFFIX}").alias(
        "file_name"
    )
    csv_sends = sends.filter(name.rlike(r"\AS.*\.csv\z") & (name != CSV_REQUEST_FILE))
    acknowledged = (
        csv_sends.select("file_id", ack_name, col("saved_at").alias("sent_at"))
        .join(register.select("file_id", "order_id"), "file_id")
        .join(register.filter(is_ack()).drop("file_id"), ["order_id", "file_name"])
        .filter("saved_at >= sent_at")
    )
    text_sends = sends.filter(~name.endswith(".csv")).select("file_id", "replaced_at")
    read_at = coalesce("gone_at", col("sent_at") + clock.seconds(MARKER_SEEN_SECONDS))
    consumed = (
        track_file_deliveries(text_sends, events, timeout_seconds)
        .filter("delivery_status != 'stuck'")
        .join(text_sends, "file_id")
        .filter(col("replaced_at").isNull() | (col("replaced_at") >= read_at))
    )
    confirmed_ids = acknowledged.select("file_id").union(consumed.select("file_id"))
    return sends.join(confirmed_ids, "file_id", "left_anti")
