"""Event-time streaming jobs for transfer events.

Events may be duplicated and up to an hour out of order. The watermark only advances with new
events, so the last hour stays pending. An idle feed should send a heartbeat: an event of kind
``heartbeat`` whose other string fields are empty. For a feed that has ended, pass ``close``: the job
drains it and then finalizes all pending results. Events that arrive for the closed period
afterwards are treated as late data.
"""

from bisect import bisect_left
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    inline,
    lit,
    unix_seconds,
    when,
)

from packflow import storage
from packflow.functions import clock
from packflow.operators import transfers
from packflow.operators.transfers import CHANNEL_KEY, DELIVERY_KINDS
from packflow.session import materialize, scratch_table
from packflow.sources.feeds import read_feed
from packflow.streaming.runner import Update, run_stream
from packflow.streaming.timers import (
    MAX_OUT_OF_ORDER_SECONDS,
    SLOT_MICROS,
    Event,
    evaluate_slots,
    slot_end,
)
from packflow.warehouse import Warehouse, Write, append, replace

HEARTBEAT = "heartbeat"
REPLY_MATCHES = "reply_matches"
DELIVERIES = "deliveries"
DELIVERY_ALARMS = "delivery_alarms"

_ALARM_FIELDS = "event_id: bigint, sent_at: bigint, seen_at: bigint"
_SEEN_MICROS = transfers.MARKER_SEEN_SECONDS * clock.MICROS_PER_SECOND
_GONE_MICROS = transfers.MARKER_GONE_SECONDS * clock.MICROS_PER_SECOND


def stream_match_replies(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str,
    timeout_seconds: int = transfers.REPLY_SECONDS,
    every: str | None = None,
    batch_files: int | None = None,
    close: bool = False,
) -> DataFrame:
    """Join each request to every reply within its timeout, keeping unmatched requests.

    Requests are evicted from state once the watermark passes their timeout. The join key includes
    a time slot, which reduces skew by spreading a high-volume device across many tasks.
    """
    feed = _EventFeed(spark, data_dir, feed_dir, REPLY_MATCHES, batch_files)
    slot = floor(unix_seconds("instant") / timeout_seconds)

    def get_distinct_events(kind: str) -> DataFrame:
        return feed.watermarked(kind).dropDuplicates(["event_id", "instant"])

    requests = get_distinct_events("request").withColumn("slot", slot).alias("request")
    replies = (
        get_distinct_events("reply")
        .withColumn("slot", explode(array(slot, slot - 1)))
        .alias("reply")
    )
    timeout = f"interval {timeout_seconds} second"
    time_bounds = (
        f"reply.{name} between request.{name} and request.{name} + {timeout}"
        for name in ("instant", "event_at")
    )
    key_conditions = (
        f"reply.{name} = request.{name}" for name in (*CHANNEL_KEY, "slot")
    )
    matches = requests.join(
        replies, expr(" and ".join([*key_conditions, *time_bounds])), "left"
    ).select(
        col("request.event_id").alias("request_id"),
        col("reply.event_id").alias("reply_id"),
        *(f"request.{name}" for name in (*CHANNEL_KEY, "event_kind")),
        col("request.event_at").alias("requested_at"),
        col("reply.event_at").alias("replied_at"),
    )

    def append_batch(warehouse: Warehouse, batch: DataFrame) -> list[Write]:
        return [
            append(
                REPLY_MATCHES, batch.filter("event_kind = 'request'").drop("event_kind")
            )
        ]

    return feed.run(
        matches, append_batch, every, close_after=timeout_seconds if close else None
    )


def stream_delivery_status(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str,
    alarm_seconds: int = transfers.MARKER_GONE_SECONDS,
    every: str | None = None,
    batch_files: int | None = None,
    close: bool = False,
) -> DataFrame:
    """Record the final status of each delivery to a text device: consumed, stuck or never seen.

    Events are buffered in sliding windows twice as long as the maximum delivery time, and are
    emitted together when the watermark closes a window. A delivery is evaluated in the window whose
    first half it falls into, which contains all of its relevant markers. State is one row per event
    and window, so a high-volume device does not create a hot key.

    This adds an hour of latency, or an unbounded delay on an idle feed. A long-running stream
    therefore also lists a delivery as provisionally stuck in ``delivery_alarms`` if its marker is
    still present ``alarm_seconds`` after the delivery was reported. A late event retracts the alarm.
    """
    slide_seconds = transfers.MARKER_GONE_SECONDS
    feed = _EventFeed(spark, data_dir, feed_dir, DELIVERIES, batch_files)
    events = feed.watermarked(*DELIVERY_KINDS)
    window = F.window(
        "instant", f"{2 * slide_seconds} seconds", f"{slide_seconds} seconds"
    )
    windowed = events.groupBy(window, *events.drop("instant").columns).count()

    def append_batch(warehouse: Warehouse, batch: DataFrame) -> list[Write]:
        window_events = materialize(
            batch.withColumn("opens", unix_seconds("window.start"))
        )
        deliveries = transfers.track_deliveries(window_events, [*CHANNEL_KEY, "opens"])
        first_half = deliveries.filter(
            clock.to_seconds("sent_at") < col("opens") + slide_seconds
        )
        return [append(DELIVERIES, first_half.drop("opens", "file_id"))]

    alarms = (
        {DELIVERY_ALARMS: (_detect_alarms(feed.events, alarm_seconds), _update_alarms)}
        if every
        else {}
    )
    return feed.run(
        windowed, append_batch, every, 2 * slide_seconds if close else None, **alarms
    )


def _detect_alarms(events: DataFrame, alarm_seconds: int) -> DataFrame:
    """Detect alarms per slot. Markers are copied to the previous slot, which may hold their delivery."""
    kind = col("event_kind")
    offsets = when(kind == "sent", lit([0])).otherwise(lit([0, SLOT_MICROS]))
    slotted = events.filter(kind.isin(*DELIVERY_KINDS)).withColumn(
        "back", explode(offsets)
    )
    slotted = slotted.withColumn("slot_end", slot_end() - col("back"))
    return evaluate_slots(
        slotted, CHANNEL_KEY, _find_overdue_deliveries, _ALARM_FIELDS, alarm_seconds
    )


def _find_overdue_deliveries(events: list[Event]) -> Iterator[tuple]:
    times = {
        kind: [event.at for event in events if event.kind == kind]
        for kind in DELIVERY_KINDS
    }

    def find_first_time(kind: str, earliest: int, latest: int) -> int | None:
        index = bisect_left(times[kind], earliest)
        return next((at for at in times[kind][index : index + 1] if at <= latest), None)

    for sent in (event for event in events if event.kind == "sent" and event.overdue):
        seen_at = find_first_time("marker_seen", sent.at, sent.at + _SEEN_MICROS)
        if (
            seen_at is not None
            and find_first_time("marker_gone", seen_at, sent.at + _GONE_MICROS) is None
        ):
            yield sent.event_id, sent.at, seen_at


def _update_alarms(warehouse: Warehouse, batch: DataFrame) -> list[Write]:
    """Replace the alarms of re-evaluated slots, and drop those of slots whose status is final."""
    slots = scratch_table(batch)
    slot_key = [*CHANNEL_KEY, "slot_end"]
    watermark_micros = slots.agg(F.max("settled")).first()[0]
    if watermark_micros is None and warehouse.has(DELIVERY_ALARMS):
        return []
    timestamps = {name: clock.from_micros(col(name)) for name in ("sent_at", "seen_at")}
    alarms = slots.select(*slot_key, inline("findings")).withColumns(timestamps)
    alarms = alarms.withColumn("delivery_status", lit("stuck"))
    if warehouse.has(DELIVERY_ALARMS):
        active_alarms = warehouse.table(DELIVERY_ALARMS).filter(
            col("slot_end") > watermark_micros
        )
        alarms = alarms.unionByName(active_alarms.join(slots, slot_key, "left_anti"))
    return [replace(DELIVERY_ALARMS, alarms)]


class _EventFeed:
    """A feed's events, unioned with the heartbeats that the job writing ``table`` sends to close it."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        feed_dir: str,
        table: str,
        batch_files: int | None,
    ):
        self._warehouse = Warehouse.open(spark, data_dir)
        self._feed_dir, self._table = feed_dir, table
        self._heartbeat_dir = self._warehouse.path(f"_streams/{table}_heartbeats")
        filesystem, path = storage.resolve_filesystem(self._heartbeat_dir)
        filesystem.create_dir(path)
        heartbeats = read_feed(spark, self._heartbeat_dir, "transfer_events")
        self.events = read_feed(spark, feed_dir, "transfer_events", batch_files).union(
            heartbeats
        )

    def watermarked(self, *kinds: str) -> DataFrame:
        events = self.events.filter(col("event_kind").isin(*kinds, HEARTBEAT))
        timestamped = events.withColumn("instant", clock.to_utc_instant("event_at"))
        return timestamped.withWatermark(
            "instant", f"{MAX_OUT_OF_ORDER_SECONDS} seconds"
        )

    def run(
        self,
        stream: DataFrame,
        update: Update,
        every: str | None,
        close_after: int | None,
        **extra_streams,
    ) -> DataFrame:
        """Run the stream, then optionally advance the watermark ``close_after`` seconds past the feed."""
        if every and close_after is not None:
            raise ValueError("a stream that keeps running cannot be closed")
        warehouse = run_stream(
            stream, self._warehouse, self._table, update, every, extra_streams
        )
        if close_after is not None and self._send_heartbeat(close_after):
            warehouse = run_stream(stream, warehouse, self._table, update)
        return warehouse.table(self._table)

    def _send_heartbeat(self, seconds: int) -> bool:
        spark = self._warehouse.spark
        reader = spark.read.schema(self.events.schema).option(
            "recursiveFileLookup", True
        )
        (last_event_at,) = reader.parquet(self._feed_dir).agg(F.max("event_at")).first()
        if last_event_at is not None:
            heartbeat_at = last_event_at + timedelta(
                seconds=MAX_OUT_OF_ORDER_SECONDS + seconds + 2
            )
            heartbeat = spark.range(1, numPartitions=1).select(
                col("id").alias("event_id"),
                *(lit("").alias(name) for name in CHANNEL_KEY),
                lit(HEARTBEAT).alias("event_kind"),
                clock.at(heartbeat_at).alias("event_at"),
            )
            heartbeat.write.mode("append").parquet(self._heartbeat_dir)
        return last_event_at is not None
