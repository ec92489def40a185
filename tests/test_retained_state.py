"""Tests that device state is retained after backups expire. All files are synthetic."""

import pytest

from packflow.plans import device_state
from packflow.plans.cycle import run_exchange_cycle
from packflow.plans.device_state import (
    device_master_state,
    retain_send_state,
    txt_records_after_clears,
)
from packflow.plans.housekeeping import close_batches
from packflow.plans.send import send_product_master_csv
from packflow.plans.send_state import confirm_sent_masters, order_rejected_masters
from packflow.reports.drift import stale_device_prices
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    ack,
    after_noon,
    assert_matches_sql,
    make_event,
    sent_file,
    stop,
    values,
)

FATAL_ACK_ROW = "9,2,full (730001),"
STATE_JOBS = (
    confirm_sent_masters,
    device_master_state,
    txt_records_after_clears,
    stale_device_prices,
)


def run_state_jobs(site) -> list[list]:
    return [values(site.run(job)) for job in STATE_JOBS]


def test_closing_batches_preserves_device_state(plant):
    tables = generate_edge_case_tables(seed=1)
    devices = {(row["area"], row["device_id"]) for row in tables["exchange_files"]}
    end_orders = [
        dict(area=area, device_id=device, order_type=21) for area, device in devices
    ]
    site = plant(**{**tables, "work_orders": end_orders})
    before = run_state_jobs(site)
    site.run(close_batches, as_of=after_noon(days=400))
    assert site.stored("exchange_files") == []
    assert run_state_jobs(site) == before and all(before)


def test_retain_send_state_handles_out_of_order_files_and_is_idempotent(
    plant, awkward_dir
):
    tables = generate_edge_case_tables(seed=1)
    files = [
        {"file_id": n, **row} for n, row in enumerate(tables["exchange_files"], start=1)
    ]
    site = plant(exchange_files=files[::2])
    site.run(retain_send_state)
    site.add("exchange_files", files)
    site.add("transfer_events", tables["transfer_events"])
    assert assert_matches_sql(
        retain_send_state, site.run(retain_send_state), awkward_dir
    )
    before = site.contents()
    site.run(retain_send_state)
    assert site.contents() == before


def test_late_acks_and_clears_apply_to_expired_files_and_tombstones_persist(
    plant, monkeypatch
):
    site = plant(
        exchange_files=[
            sent_file("SFM002.csv", "SFM002,2,a\nSFM002,3,b\n", order_id=1),
            sent_file("HST0021.TXT", "CS,c,\nCS,c,again\nCS,,\n"),
            sent_file("HST0031.TXT", "CS,d,\n"),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(device_state, "expire_backups", stop)
        site.run(retain_send_state, backlog_before=after_noon(days=1))
    initial_df = site.run(retain_send_state, as_of=after_noon(days=3))
    assert values(
        initial_df, "record_key", "record_state", "times_sent", "backup_kept"
    ) == [
        ("a", "sent", 1, False),
        ("b", "deleted", 1, False),
        ("c", "sent", 2, False),
        ("d", "sent", 1, False),
    ]
    late_files = [
        ack("RFM002", FATAL_ACK_ROW, file_id=4, order_id=1),
        sent_file(
            "SFM002.csv", "SFM002,2,b\n", file_id=5, saved_at=after_noon(days=-1)
        ),
        sent_file("HST0121.TXT", file_id=6),
        sent_file("HST0021.TXT", "CS,e,\n", file_id=7, saved_at=after_noon(seconds=1)),
    ]
    site.add("exchange_files", late_files)
    site.add("transfer_events", [make_event(1, "sent", 0, file_id=3)])
    updated_df = site.run(retain_send_state, as_of=after_noon(days=3))
    assert values(
        updated_df, "record_key", "record_state", "times_sent", "backup_kept"
    ) == [
        ("a", "rejected", 1, False),
        ("b", "deleted", 2, False),
        ("c", "cleared", 2, False),
        ("d", "ok", 1, False),
        ("e", "sent", 1, True),
    ]
    assert site.stored("exchange_files", "file_id") == [7]


def test_rejected_master_is_resent_after_backup_expires(plant):
    site = plant(
        devices=[{"device_family": "csv"}],
        products=[{}],
        staged_instructions=[{}],
        work_orders=[{"order_type": 11}, {"order_type": 21}],
    )
    site.run(send_product_master_csv, as_of=NOON)
    published_files = site.take_outbox()
    site.add("exchange_files", [ack("RFM001", FATAL_ACK_ROW, order_id=1)])
    site.run(close_batches, as_of=after_noon(days=3))
    assert site.stored("archive") == site.stored("exchange_files") == []

    assert values(site.run(order_rejected_masters)) == [
        ("A1", "D1", 11, "B1", ["000111"], None, "ordered", 3)
    ]
    rerun_df = site.run(order_rejected_masters)
    assert values(rerun_df, "open_order_id", "decision") == [(3, "already_ordered")]
    site.run(run_exchange_cycle, as_of=after_noon(days=4))
    assert site.take_outbox() == published_files
    assert values(site.run(device_master_state), "times_sent") == [2]
    assert values(site.run(confirm_sent_masters), "send_state") == ["sent"]
