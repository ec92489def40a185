"""Tests for the order, device, transfer and log reports against hand-computed results."""

from datetime import date, datetime

from packflow.reports import fleet, logs, orders, replies
from packflow.reports.files import transfer_counts
from tests.support import NOON, ack, after_noon, sent_file, values

FATAL_ACK_ROW = "9,2,made-up fault (730001),"


def make_event(kind: str, seconds: float, **columns) -> dict:
    return dict(event_kind=kind, event_at=after_noon(seconds=seconds), **columns)


def make_log_lines(*lines: str, log_id: int = 1) -> list[dict]:
    base_row = {"log_id": log_id, "log_date": date(2024, 2, 20)}
    return [
        dict(base_row, line_no=line_no, raw_line=line)
        for line_no, line in enumerate(lines, 1)
    ]


def test_device_lookup_uses_first_row_and_matches_smd_by_area(plant):
    site = plant(
        devices=[
            {"address": "first"},
            {"address": "second", "device_family": "smd"},
            {
                "address": "own",
                "device_family": "smd",
                "device_id": "S",
                "device_version": None,
            },
        ],
        workspace_status=[
            {"order_no": None},
            {},
            {"area": "A9", "device_id": "S", "order_no": "B9"},
        ],
        work_orders=[
            {"order_type": 15, "device_id": device_id}
            for device_id in ("D1", "S", "d1")
        ],
    )
    columns = ("order_id", "device_family", "address", "current_batch", "problem")
    assert values(site.run(orders.resolve_order_devices), *columns) == [
        (1, "txt", "first", "", None),
        (2, "smd", "second", "B9", "bad_version"),
        (3, None, None, "", "unknown_device"),
    ]


def test_orders_are_routed_by_family_and_version(plant):
    cases = [("D1", 15), ("D2", 120), ("D1", 21), ("D1", 99), ("D9", 99)]
    site = plant(
        devices=[{"device_version": 2}, {"device_id": "D2", "device_family": "csv"}],
        work_orders=[
            {"device_id": device, "order_type": kind} for device, kind in cases
        ],
    )
    assert values(site.run(orders.route_order_files)) == [
        (1, 1, "file", "HST0025.TXT", "HST0025.DEV"),
        (2, 1, "file", "SFD002.csv", "RFD100.csv"),
        (2, 2, "file", "SFD003.csv", "RFD003_ANS.csv"),
        (3, 0, "no_file", None, None),
        (4, 0, "unroutable", None, None),
        (5, 0, "bad_device", None, None),
    ]


def test_batch_interval_closes_at_end_order_or_next_start(plant):
    steps = [
        ("A", 10, 0),
        ("A", 10, 1),
        ("A", 21, 2),
        ("B", 10, 2),
        ("B", 21, 1),
        ("C", 10, 3),
    ]
    steps += [("D", 21, 4), (None, 10, 5)]
    rows = [
        dict(order_no=batch, order_type=kind, created_at=after_noon(hours=h))
        for batch, kind, h in steps
    ]
    intervals_df = plant(work_orders=rows).run(orders.batch_intervals)
    assert values(intervals_df, "order_no", "opened_at", "closed_at", "closed_by") == [
        ("A", NOON, after_noon(hours=2), "end"),
        ("B", after_noon(hours=2), after_noon(hours=3), "next_start"),
        ("C", after_noon(hours=3), None, "open"),
    ]


def test_only_completed_order_ends_failure_streak(plant):
    steps = [(3, 0), (1, 1), (3, 2), (2, 2.9), (3, 2.9)]
    rows = [
        dict(order_type=15, order_status=status, created_at=after_noon(seconds=s))
        for status, s in steps
    ]
    streaks_df = plant(work_orders=rows).run(orders.order_failure_streaks)
    assert values(
        streaks_df, "first_order_id", "failures", "first_memo", "recovery_seconds"
    ) == [
        (1, 2, None, 2),
        (5, 1, None, None),
    ]


def test_reply_matches_one_request_within_timeout(plant):
    events = [
        make_event("request", 0),
        make_event("reply", 120),
        make_event("request", 200),
        make_event("request", 320),
    ]
    events += [
        make_event("reply", 320),
        make_event("request", 600),
        make_event("reply", 720.5),
    ]
    site = plant(transfer_events=[*events, {**events[0], "event_id": 1}])
    matches_df = site.run(fleet.match_requests_to_replies)
    assert values(matches_df, "request_id", "reply_id", "wait_seconds", "outcome") == [
        (1, 2, 120, "answered"),
        (3, None, None, "superseded"),
        (4, 5, 0, "answered"),
        (6, None, None, "timed_out"),
    ]


def test_classifies_devices_as_idle_silent_quiet_or_active(plant):
    events = [
        make_event("request", 0, device_id="quiet"),
        make_event("reply", 0, device_id="quiet"),
        make_event("marker_seen", 1, device_id="active"),
        make_event("sent", 0, device_id="silent"),
        make_event("reply", 72 * 3600 + 1, device_id="silent"),
    ]
    site = plant(devices=[{"device_id": "idle"}], transfer_events=events)
    health_df = site.run(fleet.silent_devices, as_of=after_noon(hours=72))
    assert values(
        health_df, "device_id", "health", "registered", "unanswered_calls"
    ) == [
        ("active", "active", False, 0),
        ("idle", "idle", True, 0),
        ("quiet", "quiet", False, 0),
        ("silent", "silent", False, 1),
    ]


def test_controllers_are_grouped_transitively_by_id_and_address(plant):
    rows = [
        ("A1", "a", None),
        ("A1", "b", "x"),
        ("A2", "a", "y"),
        ("A2", "a", "x"),
        ("A1", "c", None),
    ]
    site = plant(
        devices=[dict(zip(("area", "device_id", "address"), row)) for row in rows]
    )
    assert values(site.run(fleet.shared_controller_groups)) == [
        ("A1", "a", 1, 3, 2),
        ("A1", "b", 1, 3, 2),
        ("A1", "c", 5, 1, 1),
        ("A2", "a", 1, 3, 2),
    ]


def test_successful_last_ack_masks_earlier_failure(plant):
    files = [
        ack("RFM009", FATAL_ACK_ROW, order_id=1),
        ack("RFM009", order_id=1),
        ack("RFM006", FATAL_ACK_ROW, order_id=1),
    ]
    site = plant(
        exchange_files=[
            *files,
            ack("RFM001", FATAL_ACK_ROW, order_id=2),
            ack("RFM001", FATAL_ACK_ROW),
        ]
    )
    assert values(site.run(replies.order_outcomes)) == [
        (1, 2, 1, True, "RFM006_ANS.csv", False, True),
        (2, 1, 1, True, "RFM001_ANS.csv", True, False),
    ]


def test_error_is_traced_to_latest_file_sent_before_reply(plant):
    files = [
        sent_file("SFM001.csv", "\nolder\n"),
        sent_file("SFM001.csv", "﻿\r\nrecord\r\n"),
        sent_file("SFM001.csv", "\nlater\n", saved_at=after_noon(seconds=1)),
        ack("RFM001", FATAL_ACK_ROW, "9,1,(500050),", "9,x,(1),", "0,,,1"),
        ack("RFM002", FATAL_ACK_ROW),
    ]
    traced_df = plant(exchange_files=files).run(replies.trace_rejected_records)
    assert values(
        traced_df, "file_id", "line_no", "row_class", "sent_file_id", "sent_line"
    ) == [
        (4, 2, "fatal", 2, "record"),
        (4, 3, "tolerated", 2, None),
        (4, 4, "fatal", 2, None),
        (5, 2, "fatal", None, None),
    ]


def test_transfer_counts_include_duplicates_and_txt_reply_counts_are_null(plant):
    files = [
        *[sent_file("HST0021.TXT", "CS,1\nCS,1\nother\n")] * 2,
        sent_file("HST0121.TXT", "CS"),
        sent_file("SFM001.csv", "\nSFM001,2\n"),
        sent_file("SFM002.csv"),
        ack("RFM001", "0,,,4", "0,,,x", FATAL_ACK_ROW),
    ]
    counts_df = (
        plant(exchange_files=files).run(transfer_counts).drop("area", "device_id")
    )
    assert values(counts_df) == [
        ("HST0021", 2, 4, None, None, None),
        ("SFM001", 1, 1, 1, 4, 1),
        ("SFM002", 1, 0, 0, 0, 0),
    ]


def test_wait_stats_parse_both_message_formats_and_compute_exact_median(plant):
    waits = ["共花費:1", "共花費:1", "並等待消失. 共花費:4", "共花費:09", "共花費:-1"]
    site = plant(
        log_lines=make_log_lines(
            *(f"12:00:00^^^send^ 下傳 a.TXT {wait} 秒" for wait in waits)
        )
    )
    assert values(site.run(logs.transfer_wait_stats)) == [
        ("", "", "a.TXT", 4, 2.5, 9, 15)
    ]


def test_interleaved_runs_are_separated_and_do_not_span_logs(plant):
    first_log = make_log_lines(
        "11:00:00^A1^D1^early^before any start",
        "12:00:00^^^enter^arguments: A1,D1,",
        "12:00:01^^^enter^arguments: A1,D2,",
        "12:00:09^A1^D1^send^ERROR: a^b",
        "12:00:05^A1^D1^close^done",
    )
    site = plant(
        log_lines=first_log + make_log_lines("13:00:00^A1^D1^send^x", log_id=2)
    )
    runs_df = site.run(logs.program_runs_from_log)
    assert values(
        runs_df, "line_no", "device_id", "run_end", "entries", "errors", "last_step"
    ) == [
        (2, "D1", datetime(2024, 2, 20, 12, 0, 9), 2, 1, "close"),
        (3, "D2", datetime(2024, 2, 20, 12, 0, 1), 0, 0, None),
    ]
