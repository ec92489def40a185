"""Derive transfer status from events in device folders, without blocking on the transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from packflow.domain.schemas import DEVICE_KEY
from packflow.functions import clock
from packflow.functions.text import lookup
from packflow.operators.keyed import salted_join
from packflow.operators.ordered import next_non_null, scan_groups
from packflow.session import scratch_table

CHANNEL_KEY = [*DEVICE_KEY, "file_key"]

# Event kinds, listed in tie-break order for events with the same timestamp.
EXCHANGE_KINDS = ("request", "reply")
DELIVERY_KINDS = ("sent", "marker_seen", "marker_gone")

REPLY_SECONDS = 120
MARKER_SEEN_SECONDS = 30
MARKER_GONE_SECONDS = 300


def match_replies(events: DataFrame, timeout_seconds: int = REPLY_SECONDS) -> DataFrame:
    """Match each request to the first reply within its timeout and before the next request."""
    kind = col("event_kind")
    event_at = col("event_at")
    scanned = scan_groups(
        _with_kind_rank(events, EXCHANGE_KINDS, CHANNEL_KEY),
        CHANNEL_KEY,
        ["event_at", "kind_rank", "event_id"],
        weigh=events.select(*CHANNEL_KEY),
        next_request_at=next_non_null(when(kind == "request", event_at)),
        reply=next_non_null(when(kind == "reply", struct("event_at", "event_id"))),
    )
    deadline = event_at + clock.seconds(timeout_seconds)
    replied_at = col("reply.event_at")
    next_request_at = col("next_request_at")
    is_answered = (replied_at <= deadline) & coalesce(
        replied_at < next_request_at, lit(True)
    )
    outcome = (
        when(is_answered, "answered")
        .when(next_request_at <= deadline, "superseded")
        .otherwise("timed_out")
    )
    return scanned.filter(kind == "request").select(
        col("event_id").alias("request_id"),
        *CHANNEL_KEY,
        "file_id",
        event_at.alias("requested_at"),
        when(is_answered, col("reply.event_id")).alias("reply_id"),
        when(is_answered, clock.seconds_between(event_at, replied_at)).alias(
            "wait_seconds"
        ),
        outcome.alias("outcome"),
    )


def track_deliveries(
    events: DataFrame,
    channel_key: list[str] = CHANNEL_KEY,
    gone_seconds: int | None = MARKER_GONE_SECONDS,
) -> DataFrame:
    """Classify each file sent to a text device as consumed, stuck or never seen.

    Text devices do not reply. They create a marker while reading a file, and may finish before it
    is observed. ``gone_seconds`` is the timeout for marker removal; ``None`` disables it.
    """
    kind = col("event_kind")
    event_at = col("event_at")
    scanned = scan_groups(
        _with_kind_rank(events, DELIVERY_KINDS, channel_key),
        channel_key,
        ["event_at", "kind_rank"],
        weigh=events.select(*channel_key),
        gone_at=next_non_null(when(kind == "marker_gone", event_at)),
        marker=next_non_null(
            when(kind == "marker_seen", struct("event_at", "gone_at"))
        ),
    )
    seen_at = _time_if_within_limit("marker.event_at", MARKER_SEEN_SECONDS)
    gone_at = when(
        seen_at.isNotNull(), _time_if_within_limit("marker.gone_at", gone_seconds)
    )
    status = (
        when(seen_at.isNull(), "never_seen")
        .when(gone_at.isNull(), "stuck")
        .otherwise("consumed")
    )
    return scanned.filter(kind == "sent").select(
        "event_id",
        *channel_key,
        "file_id",
        event_at.alias("sent_at"),
        seen_at.alias("seen_at"),
        gone_at.alias("gone_at"),
        status.alias("delivery_status"),
    )


def track_file_deliveries(
    files: DataFrame, events: DataFrame, gone_seconds: int | None = MARKER_GONE_SECONDS
) -> DataFrame:
    """Track deliveries of ``files``, sorting only their channels' events since they were sent."""
    sends = events.filter("event_kind = 'sent'").join(files, "file_id", "left_semi")
    start_times = scratch_table(
        sends.groupBy(*CHANNEL_KEY).agg(F.min("event_at").alias("since"))
    )
    relevant = salted_join(events, start_times, CHANNEL_KEY).filter("event_at >= since")
    return track_deliveries(relevant, gone_seconds=gone_seconds).join(
        files, "file_id", "left_semi"
    )


def _with_kind_rank(
    events: DataFrame, kinds: tuple[str, ...], channel_key: list[str]
) -> DataFrame:
    filtered = events.filter(col("event_kind").isin(*kinds))
    deduped = filtered.select(
        "event_id", *channel_key, "event_kind", "event_at", "file_id"
    ).distinct()
    return deduped.withColumn(
        "kind_rank", lookup("event_kind", dict(zip(kinds, range(len(kinds)))))
    )


def _time_if_within_limit(timestamp_col: str, limit_seconds: int | None) -> Column:
    if limit_seconds is None:
        return col(timestamp_col)
    return when(
        col(timestamp_col) <= col("event_at") + clock.seconds(limit_seconds),
        col(timestamp_col),
    )
