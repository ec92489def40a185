"""Outage alerts for unresponsive devices.

A request or marker starts a *wait*, and the device's next reply or marker removal ends all its
pending waits. Waits that end together form a *wait interval*. Keyed state splits each of a device's
time slots into interval segments, and each micro-batch merges the segments not yet finalized.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, inline, lit, posexplode

from packflow.domain import period
from packflow.domain.schemas import DEVICE_KEY
from packflow.functions import clock
from packflow.functions.measures import sorted_set
from packflow.operators.ordered import next_non_null, scan_groups
from packflow.session import scratch_table
from packflow.sources.feeds import read_feed
from packflow.streaming.runner import run_stream
from packflow.streaming.timers import (
    MAX_OUT_OF_ORDER_SECONDS,
    Event,
    evaluate_slots,
    slot_end,
    get_timer_session,
)
from packflow.warehouse import Warehouse, Write, folder_values, replace

DEVICE_OUTAGES = "device_outages"

_SEGMENTS_TABLE = "device_outages_pieces"
_BEGINS = ("request", "marker_seen")
_ENDS = ("reply", "marker_gone")
_SEGMENT_FIELDS = "since: bigint, until: bigint, waits: bigint, file_keys: array<string>, overdue: boolean"


def stream_device_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str,
    timeout_seconds: int = 300,
    every: str | None = None,
    batch_files: int | None = None,
    close: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Maintain the ``device_outages`` table of wait intervals that exceeded the timeout.

    A long-running stream emits an alert (an outage with a null ``back_at``) as soon as the timeout
    expires in processing time or event time, even if no further event arrives. Later events close
    the outage, and events up to an hour late correct or retract it.

    A job that stops after processing the available files emits the alerts due at ``as_of``. Set
    ``close`` if the feed has ended, to treat every pending wait as an outage.
    """
    if timeout_seconds <= 0:
        raise ValueError("the timeout must be positive")
    if every and close:
        raise ValueError("a stream that keeps running cannot be closed")
    session = get_timer_session(spark, keeps_running=bool(every))
    events = read_feed(session, feed_dir, "transfer_events", batch_files)
    events = events.filter(col("event_kind").isin(*_BEGINS, *_ENDS))
    split_slot = partial(
        _split_into_segments, timeout_seconds * clock.MICROS_PER_SECOND
    )
    slotted = events.withColumn("slot_end", slot_end())
    slots = evaluate_slots(
        slotted, DEVICE_KEY, split_slot, _SEGMENT_FIELDS, timeout_seconds
    )
    update = partial(_update_outages, timeout_seconds)
    warehouse = run_stream(
        slots, Warehouse.open(spark, data_dir), DEVICE_OUTAGES, update, every
    )
    if not every:
        cutoff = (as_of or period.reporting_time()) - timedelta(seconds=timeout_seconds)
        is_due = lit(close) | (col("since") < clock.at(cutoff))
        segments = warehouse.table(_SEGMENTS_TABLE).withColumn(
            "overdue", col("overdue") | is_due
        )
        warehouse.commit(
            *_merge_segments(segments, timeout_seconds, settled=lit(False))
        )
    return warehouse.table(DEVICE_OUTAGES)


def _split_into_segments(timeout_micros: int, events: list[Event]) -> Iterator[tuple]:
    """Yield segments for a slot's first end event, timed-out intervals and pending waits.

    The first end event is always emitted because it may close an interval from an earlier slot.
    """

    def build_segment(until: int | None) -> tuple:
        since, overdue = (waits[0].at, waits[0].overdue) if waits else (None, False)
        return (
            since,
            until,
            len(waits),
            sorted({wait.file_key for wait in waits}),
            overdue,
        )

    waits, seen_end_event = [], False
    for event in sorted(events, key=lambda event: (event.at, event.kind in _ENDS)):
        if event.kind in _BEGINS:
            waits.append(event)
            continue
        if not seen_end_event or (waits and event.at - waits[0].at > timeout_micros):
            yield build_segment(event.at)
        waits, seen_end_event = [], True
    if waits:
        yield build_segment(None)


def _update_outages(
    timeout_seconds: int, warehouse: Warehouse, batch: DataFrame
) -> list[Write]:
    slots = scratch_table(batch)
    slot_key = [*DEVICE_KEY, "slot_end"]
    watermark = slots.agg(F.max("settled")).first()[0]
    if watermark is None and warehouse.has(DEVICE_OUTAGES):
        return []
    timestamps = {name: clock.from_micros(col(name)) for name in ("since", "until")}
    segments = slots.select(*slot_key, inline("findings")).withColumns(timestamps)
    if warehouse.has(_SEGMENTS_TABLE):
        segments = segments.unionByName(
            warehouse.table(_SEGMENTS_TABLE).join(slots, slot_key, "left_anti")
        )
    # The cutoff is the feed's latest event time minus the timeout.
    cutoff = clock.from_micros(
        lit((watermark or 0) + MAX_OUT_OF_ORDER_SECONDS * clock.MICROS_PER_SECOND)
    )
    segments = segments.withColumn("overdue", col("overdue") | (col("since") < cutoff))
    return _merge_segments(
        segments, timeout_seconds, slot_end("back_at") <= (watermark or 0)
    )


def _merge_segments(
    segments: DataFrame, timeout_seconds: int, settled: Column
) -> list[Write]:
    """Return writes that replace provisional outages, append final ones and drop final segments."""
    merged = scan_groups(
        segments,
        DEVICE_KEY,
        ["slot_end", "until"],
        next_end=next_non_null(col("until")),
    )
    merged = merged.withColumn("back_at", coalesce("until", "next_end"))
    merged = merged.withColumn("settled", settled.eqNullSafe(True))
    exceeds_timeout = col("back_at") > col("down_since") + clock.seconds(
        timeout_seconds
    )
    duration = clock.seconds_between("down_since", "back_at").alias("down_seconds")
    outages = (
        merged.select("*", posexplode("file_keys").alias("place", "file_key"))
        .groupBy(*DEVICE_KEY, "back_at", "settled")
        .agg(
            F.min("since").alias("down_since"),
            F.sum(expr("if(place = 0, waits, 0)")).alias("waits"),
            sorted_set("file_key").alias("file_keys"),
            bool_or("overdue").alias("overdue"),
        )
        .filter(coalesce(exceeds_timeout, "overdue"))
        .select(
            *DEVICE_KEY,
            "down_since",
            "back_at",
            duration,
            "waits",
            "file_keys",
            "settled",
        )
    )

    def is_provisional(partition_dir: str) -> bool:
        return folder_values(partition_dir).get("settled") == "false"

    return [
        Write(DEVICE_OUTAGES, outages, is_provisional, {"settled": col("settled")}),
        replace(
            _SEGMENTS_TABLE, merged.filter("not settled").select(*segments.columns)
        ),
    ]
