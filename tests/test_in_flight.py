"""Tests that no instruction is lost when a device is slow to consume its files."""

import pytest

from packflow.plans.cycle import run_exchange_cycle
from packflow.plans.in_flight import hold_sends_in_flight, requeue_lost_sends
from packflow.plans.settle import settle_txt_orders
from packflow.warehouse import Warehouse
from tests.support import NOON, ack, after_noon, make_event, sent_file, stop, values

SECOND_ORDER = {"order_id": 2, "order_type": 15, "order_no": "B2"}


@pytest.fixture
def unread(plant):
    """Return a site with shift 1 unread in the outbox and a new order for shift 2 (batch B2)."""
    site = plant(
        devices=[{}],
        products=[{}],
        instruction_changes=[{}, {"order_no": "B2", "shift_no": 2}],
        work_orders=[{"order_type": 15}],
    )
    site.run(run_exchange_cycle, as_of=NOON)
    site.add("work_orders", [SECOND_ORDER])
    return site


def consumed_shifts(site) -> list[int]:
    lines = site.take_outbox().get("A1/D1/HST0023.TXT", b"").splitlines()
    return [int(line.split(b",")[1]) for line in lines]


def test_held_order_is_sent_after_in_flight_file_is_consumed(unread):
    outcomes_df = unread.run(run_exchange_cycle, hold=True, as_of=after_noon(minutes=1))
    assert values(outcomes_df, "outcome", "order_status") == [
        ("awaiting_answer", 1),
        ("held", 1),
    ]
    states = unread.stored("staged_instructions", "shift_no", "send_state")
    assert states == [(1, "sent"), (2, "new")]
    assert consumed_shifts(unread) == [1]

    (file_id,) = unread.stored("files_in_flight", "file_id")
    marker_events = [make_event(2, "marker_seen", 70), make_event(3, "marker_gone", 80)]
    unread.add(
        "transfer_events", [make_event(1, "sent", 65, file_id=file_id), *marker_events]
    )
    unread.run(run_exchange_cycle, hold=True, as_of=after_noon(minutes=2))
    assert consumed_shifts(unread) == [2]
    assert unread.stored("files_in_flight", "order_id", "saved_at") == [
        (2, after_noon(minutes=2))
    ]


def test_overwritten_send_is_requeued_exactly_once_despite_crash(unread, monkeypatch):
    unread.run(run_exchange_cycle, as_of=NOON)
    assert consumed_shifts(unread) == [2]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Warehouse, "_record", stop)
        unread.run(requeue_lost_sends, as_of=NOON)
    findings_df = unread.run(requeue_lost_sends, as_of=NOON)
    assert values(findings_df, "order_id", "finding", "requeued_rows", "reordered") == [
        (1, "overwritten", 1, True),
        (2, "in_flight", 0, False),
    ]
    orders = unread.stored("work_orders", "order_id", "order_no", "order_status")
    assert orders == [(1, "B1", 3), (2, "B2", 1), (3, "B1", 1)]
    assert (
        sum(
            "ERROR: HST0023.TXT" in line
            for line in unread.stored("exchange_log", "value")
        )
        == 1
    )

    snapshot = unread.contents()
    assert values(unread.run(requeue_lost_sends, as_of=NOON), "finding") == [
        "in_flight"
    ]
    assert unread.contents() == snapshot
    assert values(unread.run(hold_sends_in_flight), "order_id", "held") == [(3, True)]
    unread.run(run_exchange_cycle, as_of=after_noon(minutes=1))
    assert consumed_shifts(unread) == [1]


def test_resends_rows_of_order_that_failed_as_stuck(unread):
    (file_id,) = unread.stored("shipments", "file_id")
    stuck_events = [
        make_event(1, "sent", 0, file_id=file_id),
        make_event(2, "marker_seen", 1),
    ]
    unread.add("transfer_events", stuck_events)
    assert values(unread.run(settle_txt_orders), "order_status") == [3]
    findings_df = unread.run(requeue_lost_sends, as_of=after_noon(seconds=301))
    assert values(findings_df, "finding", "requeued_rows", "reordered") == [
        ("stuck", 1, True)
    ]
    unread.run(run_exchange_cycle, hold=True, as_of=after_noon(minutes=6))
    assert consumed_shifts(unread) == [1, 2]


def test_lost_file_shared_by_clear_and_send_requeues_both_in_order(plant):
    site = plant(
        devices=[{"device_family": "csv"}],
        products=[{}],
        stores=[{}],
        staged_instructions=[{"send_state": "ok"}],
        work_orders=[{"order_type": 115}, {"order_type": 15}],
    )
    site.run(run_exchange_cycle, as_of=NOON)
    findings_df = site.run(
        requeue_lost_sends, timeout_seconds=5, as_of=after_noon(seconds=6)
    )
    assert values(findings_df, "order_id", "finding", "requeued_rows") == [
        (1, "stuck", 1)
    ]
    orders = site.stored("work_orders", "order_id", "order_type", "order_status")
    assert orders == [(1, 115, 3), (2, 15, 3), (3, 115, 1), (4, 15, 1)]


def test_file_consumption_is_inferred_from_transfer_events(plant):
    events_by_device = {
        "unmoved": [],
        "just_moved": [("sent", 3571)],
        "never_marked": [("sent", 3570)],
        "reading": [("sent", 0), ("marker_gone", 29), ("marker_seen", 30)],
        "slow": [("sent", 0), ("marker_seen", 30), ("marker_gone", 9000)],
        "csv_silent": [("reply", -1)],
        "csv_replied": [("reply", 0)],
    }
    tables = {
        name: []
        for name in ("devices", "work_orders", "exchange_files", "transfer_events")
    }
    for index, (name, specs) in enumerate(events_by_device.items(), start=1):
        device = {"device_id": name}
        is_csv = name.startswith("csv")
        file_name = "SFD001.csv" if is_csv else "HST0025.TXT"
        event_fields = dict(device, file_key=file_name[:-4], file_id=index)
        family = "csv" if is_csv else "txt"
        tables["devices"].append(dict(device, device_family=family, device_version=2))
        tables["work_orders"] += [dict(device, order_type=15)] * 2
        tables["exchange_files"].append(
            sent_file(file_name, order_id=2 * index, **device)
        )
        events = [
            make_event(9 * index + n, *spec, **event_fields)
            for n, spec in enumerate(specs)
        ]
        tables["transfer_events"] += events
    holds_df = plant(**tables).run(hold_sends_in_flight, as_of=after_noon(hours=1))
    assert holds_df.count() == len(events_by_device)
    assert values(
        holds_df.filter("held"), "device_id", "busy_keys", "waiting_since"
    ) == [
        ("csv_silent", ["SFD001"], NOON),
        *((name, ["HST0025"], NOON) for name in ("just_moved", "reading", "unmoved")),
    ]


def test_send_is_delivered_only_if_read_before_overwrite(plant):
    def make_sent_file(seconds: int, file_name: str, order_id: int) -> dict:
        return sent_file(
            file_name, order_id=order_id, saved_at=after_noon(seconds=seconds)
        )

    site = plant(
        work_orders=[{"order_type": 15}] * 6,
        exchange_files=[
            *(
                make_sent_file(seconds, "HST0023.TXT", n)
                for n, seconds in enumerate((0, 30, 59), start=1)
            ),
            make_sent_file(0, "SFD001.csv", 4),
            make_sent_file(58, "SFD001.csv", 5),
            make_sent_file(99, "SFD001.csv.tmp", 6),
            ack("RFD001", order_id=4),
            ack("RFD001", order_id=5),
        ],
        transfer_events=[
            make_event(1, "sent", 0, file_id=1),
            make_event(2, "sent", 30, file_id=2),
        ],
    )
    findings_df = site.run(requeue_lost_sends, as_of=after_noon(seconds=359))
    assert values(findings_df, "file_id", "replaced_by", "finding") == [
        (2, 3, "overwritten"),
        (3, None, "in_flight"),
        (5, None, "stuck"),
    ]
