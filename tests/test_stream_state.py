"""Tests for stateful streams: timeout alarms on idle feeds and deduplication state expiry."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

from packflow.streaming.outages import DEVICE_OUTAGES, stream_device_outages
from packflow.streaming.results import DEDUPLICATED_LINES, stream_dedup_results
from packflow.streaming.transfers import DELIVERY_ALARMS, stream_delivery_status
from tests.support import NOON, after_noon, make_event, make_pull, result_line, values

WAIT_TIMEOUT_SECONDS = 180


@contextmanager
def running(spark, site, job, **options):
    """Run a stream in the background and yield a function that polls a table for expected rows."""

    def wait_for(table: str, columns: tuple[str, ...], expected_rows: list) -> None:
        deadline = time.monotonic() + WAIT_TIMEOUT_SECONDS
        while not (
            site.warehouse.has(table) and site.stored(table, *columns) == expected_rows
        ):
            assert not future.done(), future.exception()
            assert time.monotonic() < deadline
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            site.run, job, feed_dir=site.feed, every="1 second", **options
        )
        try:
            yield wait_for
        finally:
            for query in spark.streams.active:
                query.stop()


def test_idle_feed_raises_outage_and_late_reply_retracts_it_after_restart(spark, plant):
    env = plant()
    columns = ("device_id", "down_since", "down_seconds")
    other_device = {"device_id": "D2"}
    env.deliver(
        "transfer_events",
        [make_event(1, "request", 0), make_event(2, "request", 0, **other_device)],
    )
    with running(spark, env, stream_device_outages, timeout_seconds=2) as wait_for:
        wait_for(DEVICE_OUTAGES, columns, [("D1", NOON, None), ("D2", NOON, None)])
    env.deliver(
        "transfer_events",
        [make_event(3, "reply", 2), make_event(4, "reply", 700.5, **other_device)],
    )
    outages_df = env.run(stream_device_outages, feed_dir=env.feed, timeout_seconds=2)
    assert values(outages_df, *columns) == [("D2", NOON, 700)]


def test_idle_feed_raises_provisional_stuck_alarm_and_late_marker_retracts_it(
    spark, plant
):
    env = plant()
    columns = ("event_id", "seen_at", "delivery_status")
    env.deliver(
        "transfer_events",
        [make_event(1, "sent", 599), make_event(2, "marker_seen", 601)],
    )
    with running(spark, env, stream_delivery_status, alarm_seconds=2) as wait_for:
        wait_for(DELIVERY_ALARMS, columns, [(1, after_noon(seconds=601), "stuck")])
        env.deliver("transfer_events", [make_event(3, "marker_gone", 899)])
        wait_for(DELIVERY_ALARMS, columns, [])
    status_df = env.run(stream_delivery_status, feed_dir=env.feed, close=True)
    assert values(status_df, "delivery_status") == ["consumed"]


def test_late_events_update_outage_until_finalized(plant):
    env = plant()

    def detect_outages(*events: dict, now: int = 0) -> list:
        env.deliver("transfer_events", list(events))
        outages_df = env.run(
            stream_device_outages, feed_dir=env.feed, as_of=after_noon(seconds=now)
        )
        return values(outages_df, "down_since", "down_seconds", "waits", "file_keys")

    marker = make_event(2, "marker_seen", 1300)
    assert (
        detect_outages(make_event(1, "request", 100, file_key="SFD001"), now=400) == []
    )
    merged = [(after_noon(seconds=100), 1900, 2, ["HST0023", "SFD001"])]
    assert detect_outages(marker, marker, make_event(3, "marker_gone", 2000)) == merged
    corrected = [(after_noon(seconds=1300), 700, 2, ["HST0023"])]
    assert (
        detect_outages(
            make_event(4, "reply", 400), make_event(5, "request", 2000), marker
        )
        == corrected
    )
    assert detect_outages(make_event(6, "reply", 9000)) == corrected
    assert detect_outages(make_event(7, "reply", 9001), marker) == corrected
    assert env.stored("device_outages_pieces", "until") == [after_noon(seconds=9000)]


def test_dedup_state_expires(spark, plant):
    def count_state_rows() -> int:
        checkpoint = env.warehouse.path(f"_streams/{DEDUPLICATED_LINES}")
        return spark.read.load(checkpoint, "statestore").count()

    env = plant()
    lines = [result_line(machine_no=f"0{n}") for n in range(4)]
    env.deliver("result_lines", make_pull(1, *lines[:3]))
    env.run(stream_dedup_results, feed_dir=env.feed)
    assert count_state_rows() == 3
    env.deliver(
        "result_lines",
        [
            *make_pull(2, lines[0]),
            *make_pull(3, lines[3], loaded_at=after_noon(days=4)),
        ],
    )
    with env.unreadable(*env.warehouse.folders(DEDUPLICATED_LINES)):
        deduped_df = env.run(stream_dedup_results, feed_dir=env.feed)
    assert (count_state_rows(), values(deduped_df, "record_text")) == (1, lines)


def test_outage_state_row_count_is_bounded_for_large_fleet(spark, plant):
    env = plant()
    fleet = [f"D{index:03d}" for index in range(200)]
    event_ids = count()
    for kind, offsets in (("request", [0] * 200), ("reply", [400] * 100 + [200] * 100)):
        events = [
            make_event(next(event_ids), kind, offset, device_id=device)
            for device, offset in zip(fleet, offsets)
        ]
        env.deliver("transfer_events", events)
        outages_df = env.run(stream_device_outages, feed_dir=env.feed)
    assert values(outages_df, "device_id", "down_seconds") == [
        (device, 400) for device in fleet[:100]
    ]
    checkpoint = env.warehouse.path(f"_streams/{DEVICE_OUTAGES}")
    assert spark.read.load(checkpoint, "statestore").count() == 16


def test_devices_sharing_state_key_are_deduplicated_independently(spark, plant):
    env = plant()
    fleet = [f"D{index:03d}" for index in range(300)]
    for hours, devices in enumerate((fleet[:200], fleet)):
        pulls = (
            make_pull(
                1000 * hours + index,
                result_line(),
                device_id=device,
                loaded_at=after_noon(hours=hours),
            )
            for index, device in enumerate(devices)
        )
        env.deliver("result_lines", [line for lines in pulls for line in lines])
        deduped_df = env.run(stream_dedup_results, feed_dir=env.feed)
    assert values(deduped_df, "device_id") == fleet
    checkpoint = env.warehouse.path(f"_streams/{DEDUPLICATED_LINES}")
    assert spark.read.load(checkpoint, "statestore").count() <= 64
