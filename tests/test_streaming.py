"""Tests for streaming jobs that are stopped and restarted between input batches."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from packflow.cli import discover_jobs
from packflow.session import run_concurrently
from packflow.streaming import results, transfers
from packflow.streaming.instructions import LATEST_CHANGES, stream_instruction_changes
from packflow.streaming.outages import stream_device_outages
from packflow.streaming.replies import stream_ack_errors
from packflow.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    Plant,
    ack,
    after_noon,
    make_event,
    make_pull,
    result_line,
    values,
)

ONE, TWO, FOUR = (result_line(actual_qty=packs) for packs in (1, 2, 4))


def replay(env, job, table, *batches):
    for rows in batches:
        env.deliver(table, rows)
        result_df = env.run(job, feed_dir=env.feed)
    return result_df


def heartbeat() -> dict:
    return make_event(0, transfers.HEARTBEAT, 86400, area="", device_id="", file_key="")


def test_empty_source_folder_produces_empty_table(spark, tmp_path):
    def count_rows(name: str) -> int:
        env = Plant(spark, tmp_path / name)
        source_option = (
            "landing_dir" if name == "stream_collect_results" else "feed_dir"
        )
        return env.run(discover_jobs()[name], **{source_option: env.feed}).count()

    streams = [name for name in discover_jobs() if name.startswith("stream_")]
    assert run_concurrently(
        spark, *(partial(count_rows, name) for name in streams)
    ) == [0] * len(streams)


@pytest.mark.parametrize(
    ("job", "table", "arrival"),
    [
        (results.stream_plan_progress, "result_lines", ("loaded_at", "pull_id")),
        (stream_instruction_changes, "instruction_changes", ("change_id",)),
        (transfers.stream_delivery_status, "transfer_events", ("event_at", "event_id")),
        (results.stream_dedup_results, "result_lines", ("loaded_at", "pull_id")),
        (stream_device_outages, "transfer_events", ("event_at", "event_id")),
    ],
)
def test_backlog_result_is_independent_of_micro_batch_size(
    spark, tmp_path, job, table, arrival
):
    tables = generate_edge_case_tables(seed=2)
    arrival_key = itemgetter(*arrival)
    groups = [
        list(rows)
        for _, rows in groupby(sorted(tables[table], key=arrival_key), arrival_key)
    ]

    def process_backlog(batch_files: int) -> list:
        env = Plant(spark, tmp_path / str(batch_files), **tables)
        for index, file_groups in enumerate(batched(groups, len(groups) // 3 + 1)):
            env.deliver(table, [row for group in file_groups for row in group])
            os.utime(env.feed / f"{index}.parquet", (index + 1, index + 1))
        return values(env.run(job, feed_dir=env.feed, batch_files=batch_files))

    single_batch, multi_batch = run_concurrently(
        spark, lambda: process_backlog(3), lambda: process_backlog(1)
    )
    assert single_batch == multi_batch != []


def test_landed_pulls_merge_when_arriving_out_of_order(plant):
    env = plant()
    env.land(1, "DEV0301.TXT", f"{ONE}\n{TWO}\n", at=after_noon(days=9))
    env.land(2, "DEV0301.TXT.tmp", FOUR)
    env.run(results.stream_collect_results, landing_dir=env.landing)
    env.land(3, "DEV0301.TXT", ONE)
    os.utime(next(env.landing.rglob("*~3~*")), (1, 1))
    env.land(4, "DEV0301.TXT", f"{FOUR}\n\n")
    history_df = env.run(results.stream_collect_results, landing_dir=env.landing)
    assert values(history_df, "record_text", "pull_id", "times_pulled") == [
        (ONE, 3, 2),
        (TWO, 1, 1),
    ]
    assert env.stored("txt_result_quarantine", "reason") == ["empty", "same_file"]


def test_dropped_duplicate_does_not_extend_state_ttl(spark, tmp_path):
    hours = [0, 71, 72, 73, 145, 146]
    rows = [
        row
        for h in hours
        for row in make_pull(h, ONE, "short", loaded_at=after_noon(hours=h))
    ]

    def run_dedup(split: int) -> list:
        env = Plant(spark, tmp_path / str(split))
        batches = [rows[: 2 * split], rows[2 * split :]]
        job = results.stream_dedup_results
        return values(
            replay(env, job, "result_lines", *filter(None, batches)), "loaded_at"
        )

    actual = run_concurrently(
        spark, *(partial(run_dedup, split) for split in (1, 3, 6))
    )
    assert actual == [[after_noon(hours=h) for h in (0, 73, 146)]] * 3


def test_hourly_totals_include_late_results_and_ignore_duplicates(plant):
    overnight_line = result_line(label_start="235959", label_end="000001")
    batches = [
        make_pull(1, ONE, overnight_line),
        make_pull(2, ONE, FOUR, loaded_at=after_noon(days=9)),
    ]
    totals_df = replay(
        plant(), results.stream_hourly_production, "result_lines", *batches
    )
    assert values(totals_df, "hour_start", "records", "packs") == [
        (datetime(2024, 2, 20, 8), 2, 5),
        (datetime(2024, 2, 21, 0), 1, 2),
    ]


def test_progress_preserves_time_plan_was_first_reached(plant):
    env = plant(instruction_changes=[{"qty": 2}, {"qty": 1, "shift_no": 2}])
    progress_df = replay(
        env,
        results.stream_plan_progress,
        "result_lines",
        make_pull(1, ONE, result_line(product_code="999999")),
        make_pull(2, ONE, TWO, loaded_at=after_noon(days=1)),
        make_pull(3, FOUR, loaded_at=after_noon(days=2)),
    )
    assert values(
        progress_df, "planned_qty", "packed_qty", "remaining_qty", "reached_at"
    ) == [
        (None, 2, None, None),
        (3, 7, 0, after_noon(days=1)),
    ]


def test_late_change_does_not_overwrite_newer_update_or_delete(plant):
    def make_change(change_id: int, shift: int, day: int, action: int = 2) -> dict:
        changed_at = after_noon(days=day)
        return dict(
            change_id=change_id,
            shift_no=shift,
            changed_at=changed_at,
            action_code=action,
        )

    current_df = replay(
        plant(),
        stream_instruction_changes,
        "instruction_changes",
        [
            make_change(1, 1, 5),
            make_change(2, 2, 5, action=3),
            make_change(3, 3, 6, action=3),
        ],
        [
            make_change(4, 1, 1),
            make_change(5, 2, 1),
            make_change(6, 3, 9),
            make_change(6, 3, 9),
        ],
    )
    assert values(current_df, "shift_no", "change_id") == [(1, 1), (3, 6)]


def test_running_stream_processes_files_as_they_arrive(spark, plant):
    env = plant()
    with ThreadPoolExecutor(1) as pool:
        options = {"feed_dir": env.feed, "every": "1 second"}
        future = pool.submit(env.run, stream_instruction_changes, **options)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for change_id in (1, 2):
                env.deliver("instruction_changes", [{"change_id": change_id}])
                while env.warehouse.mark(LATEST_CHANGES) != change_id - 1:
                    query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "change_id") == [2]


def test_replayed_micro_batch_is_counted_once(plant, monkeypatch):
    # The replies are synthetic test data.
    env, original_commit = plant(), Warehouse.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped")

    env.deliver("exchange_files", [ack("RFD001", "9,1,no code,", "0,,", file_id=1)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "commit", commit_then_fail)
        env.run(stream_ack_errors, feed_dir=env.feed)
    late_acks = [ack("RFD001", "9", file_id=2, saved_at=after_noon(hours=-1))]
    assert values(replay(env, stream_ack_errors, "exchange_files", late_acks)) == [
        (date(2024, 2, 20), "RFD001", None, True, 3, 2, 1, after_noon(hours=-1), NOON)
    ]


def test_replies_within_timeout_match_even_when_arriving_an_hour_late(plant):
    matches_df = replay(
        plant(),
        transfers.stream_match_replies,
        "transfer_events",
        [
            make_event(1, "request", 0),
            make_event(2, "reply", 120),
            make_event(3, "request", 3600),
        ],
        [
            make_event(4, "reply", 0),
            make_event(2, "reply", 120),
            make_event(5, "reply", 120.5),
            heartbeat(),
        ],
    )
    assert values(matches_df, "request_id", "reply_id") == [(1, 2), (1, 4), (3, None)]


def test_delivery_status_is_emitted_only_after_watermark_passes(plant):
    env = plant()
    job = transfers.stream_delivery_status
    sent_events = [
        make_event(1, "sent", 299),
        make_event(2, "sent", 1000),
        make_event(3, "sent", 3000),
    ]
    assert replay(env, job, "transfer_events", sent_events).isEmpty()
    markers = [
        make_event(4, "marker_gone", 599),
        make_event(5, "marker_seen", 329),
        make_event(6, "marker_seen", 1000),
    ]
    status_df = replay(
        env, job, "transfer_events", [*markers, sent_events[0], heartbeat()]
    )
    assert values(status_df, "event_id", "delivery_status") == [
        (1, "consumed"),
        (2, "stuck"),
        (3, "never_seen"),
    ]


def test_closing_feed_flushes_pending_events_once(plant):
    env = plant()
    env.deliver(
        "transfer_events", [make_event(1, "request", 0.5), make_event(2, "sent", 0)]
    )
    for _ in range(2):
        matches_df = env.run(
            transfers.stream_match_replies, feed_dir=env.feed, close=True
        )
        assert values(matches_df, "request_id", "reply_id") == [(1, None)]
    status_df = env.run(transfers.stream_delivery_status, feed_dir=env.feed, close=True)
    assert values(status_df, "event_id", "delivery_status") == [(2, "never_seen")]


def test_single_key_micro_batch_does_not_rewrite_other_device_partitions(
    plant, device_buckets
):
    env, job = plant(), stream_instruction_changes
    replay(
        env,
        job,
        "instruction_changes",
        [{"device_id": device} for device in ("D1", "D2", "D3")],
    )
    folders_before = env.warehouse.folders(LATEST_CHANGES)
    current_df = replay(env, job, "instruction_changes", [{"change_id": 9, "qty": 5}])
    assert values(current_df, "device_id", "qty") == [
        ("D1", 5),
        ("D2", None),
        ("D3", None),
    ]
    untouched_df = env.warehouse.table(
        LATEST_CHANGES, where=folders_before.__contains__
    )
    assert values(untouched_df, "device_id") == ["D2", "D3"]
