"""Tests for log writing and parsing, and log and backup retention. Log entries are synthetic."""

from datetime import date, datetime

from packflow.plans.housekeeping import close_batches, expire_exchange_log
from packflow.plans.logs import parse_exchange_log, write_exchange_log
from packflow.sources.register import read_file_register
from tests.support import NOON, after_noon, sent_file, values


def test_stack_traces_are_appended_to_preceding_log_entry(plant):
    site = plant()
    lines = [
        "lost",
        "08:00:00^A1^D1^send^a^b",
        "  at Frame()",
        "",
        "25:00:00^^^^",
        "08:00:01^^^^",
    ]
    (site.landing / "20240220.txt").write_bytes("\r\n".join([*lines, ""]).encode())
    (site.landing / "notes.txt").write_text("08:00:00^A1^D1^send^not a log")
    events_df = site.run(parse_exchange_log, log_dir=site.landing)
    assert values(
        events_df, "line_no", "logged_at", "area", "message", "extra_lines"
    ) == [
        (2, datetime(2024, 2, 20, 8), "A1", "a^b\n  at Frame()\n\n25:00:00^^^^", 3),
        (6, datetime(2024, 2, 20, 8, 0, 1), "", "", 0),
    ]
    assert site.warehouse.folders("log_events")[0].endswith("day=2024-02-20")


def test_log_write_round_trips_and_is_idempotent(plant):
    completed = {"order_type": 15, "order_status": 2}
    failed = {
        "order_type": 20,
        "order_status": 3,
        "memo": "x^y\nz",
        "created_at": after_noon(days=1),
    }
    site = plant(work_orders=[completed, completed, failed, {"order_type": 15}])
    site.run(write_exchange_log)
    site.run(write_exchange_log)
    events_df = site.run(
        parse_exchange_log, log_dir=site.root / "tables" / "exchange_log"
    )
    assert values(events_df, "logged_at", "step", "message") == [
        (NOON, "order_15", ""),
        (NOON, "order_15", ""),
        (after_noon(days=1), "order_20", "x^y\nz"),
    ]


def test_entire_log_expires_based_on_latest_entry(plant):
    logs = {1: ["12:00:00", "09:00:00"], 2: ["09:00:00", "12:00:01"], 3: ["no entry"]}
    site = plant(
        log_lines=[
            dict(
                log_id=log_id,
                line_no=n,
                log_date=date(2024, 2, 20),
                raw_line=f"{entry_time}^^^^",
            )
            for log_id, entry_times in logs.items()
            for n, entry_time in enumerate(entry_times, start=1)
        ]
    )
    first_run_df = site.run(expire_exchange_log, as_of=after_noon(days=2), days=2)
    second_run_df = site.run(expire_exchange_log, as_of=after_noon(days=2), days=2)
    assert values(first_run_df, "log_id", "expired") == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert values(second_run_df, "log_id", "expired") == [(2, False)]
    assert site.stored("log_lines", "log_id") == [2, 2]


def test_backups_expire_at_exactly_three_days_but_remain_in_file_register(plant):
    site = plant(
        work_orders=[{"order_type": 21}, {"order_type": 21, "order_no": None}],
        exchange_files=[
            sent_file("a.TXT", "é"),
            sent_file("a.TXT", saved_at=after_noon(seconds=1)),
            sent_file("a.TXT", device_id="D2"),
        ],
    )
    closed_df = site.run(close_batches, as_of=after_noon(days=3))
    assert values(closed_df) == [("A1", "D1", 2, 1, 1, 0, 2, 1, after_noon(seconds=1))]
    assert site.run(close_batches, as_of=after_noon(days=9)).isEmpty()
    assert site.stored("exchange_files", "file_id") == [2, 3]
    assert values(read_file_register(site.warehouse), "file_id") == [1, 2, 3]
