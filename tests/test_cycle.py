"""Test work order dispatch and end-to-end exchange cycles, from host changes to settled orders."""

import pytest

from packflow.plans import delivery
from packflow.plans.archive import ingest_landed_files
from packflow.plans.collect import collect_txt_results
from packflow.plans.cycle import run_exchange_cycle
from packflow.plans.dispatch import dispatch_work_orders, order_missing_sends
from packflow.plans.purge import collect_then_purge
from packflow.plans.send_state import reset_cleared_instructions
from packflow.plans.settle import (
    confirm_sent_instructions,
    settle_collect_orders,
    settle_csv_orders,
)
from tests.support import NOON, after_noon, result_line, sent_file, values


def test_dispatches_one_task_per_priority_per_pass_with_manual_tasks_last(plant):
    env = plant(
        devices=[{}],
        workspace_status=[{"order_no": "NOW"}, {"order_no": "STALE"}],
        work_orders=[
            *({"order_type": order_type} for order_type in (11, 12, 15, 99)),
            {"order_type": 11, "guid": "a"},
            {"order_type": 20, "device_id": "D2"},
        ],
    )
    tasks_df = env.run(dispatch_work_orders, area="A1", device_id="D1", manual_type=15)
    assert values(
        tasks_df, "step_no", "task_id", "order_type", "order_no", "guids", "problem"
    ) == [
        (None, 4, 99, "B1", ["g"], "unroutable"),
        (1, 1, 11, "B1", ["a", "g"], None),
        (2, 3, 15, "B1", ["g"], None),
        (3, 2, 12, "B1", ["g"], None),
        (4, 7, 15, "NOW", [], None),
    ]
    assert env.stored("work_orders", "order_id")[-1] == 7


def test_creates_missing_send_orders_once_for_unsent_instructions(plant):
    devices = [{"device_id": device_id} for device_id in ("D1", "D2", "D3")]
    env = plant(
        devices=devices,
        workspace_status=devices,
        staged_instructions=[
            *devices,
            {"order_no": "OLD"},
            {"shift_no": 2, "send_state": "ok"},
        ],
        work_orders=[{"order_type": 15, "device_id": "D2"}],
    )
    new_orders_df = env.run(order_missing_sends)
    assert values(new_orders_df, "order_id", "device_id", "unsent_rows") == [
        (2, "D1", 1),
        (3, "D3", 1),
    ]
    assert env.run(order_missing_sends).isEmpty()


@pytest.mark.parametrize(
    "arguments",
    [
        {"area": ""},
        {"device_id": "D1"},
        {"area": "A1", "manual_type": 15},
        {"area": "A1", "device_id": "D1", "manual_type": 99},
    ],
)
def test_rejects_invalid_arguments_before_reading_data(arguments):
    with pytest.raises(ValueError):
        run_exchange_cycle(None, "nowhere", **arguments)


def test_cycle_and_responses_close_orders_end_to_end(plant):
    csv_device = {"device_id": "D2"}
    env = plant(
        devices=[{}, {**csv_device, "device_family": "csv"}],
        products=[{"pricing_mode": "1"}],
        stores=[{}],
        instruction_changes=[{**csv_device, "qty": 6}],
        staged_instructions=[
            {**csv_device, "order_no": "OLD", "send_state": "ok", "file_id": 1}
        ],
        exchange_files=[
            sent_file("HST0021.TXT", saved_at=after_noon(days=-4), order_id=8)
        ],
        work_orders=[
            {**csv_device, "order_type": 15, "order_status": 0},
            {**csv_device, "order_type": 115},
            {"order_type": 20},
            {"order_type": 120},
            {"order_type": 111},
            {"order_type": 21},
            {"order_type": 15, "device_id": "unlisted", "order_status": 0},
            {"order_type": 11},
        ],
    )
    outcomes = values(env.run(run_exchange_cycle, as_of=NOON), "order_id", "outcome")
    expected = ["issued"] * 5 + ["no_file", "bad_device", "awaiting_answer"]
    assert [outcome for _, outcome in outcomes] == expected
    outbox = env.take_outbox()
    records = outbox.pop("A1/D2/SFD001.csv").decode().split()[1:]
    assert [record[:8] for record in records] == ["SFD001,3", "SFD001,2"]
    assert outbox == {
        "A1/D1/HST0124.TXT": b"CS,0,\n",
        "A1/D1/HST0201.TXT": b"",
        "A1/D1/HST0121.TXT": b"CS",
    }
    assert env.stored("exchange_files") == []
    steps = {line.split("^")[3] for line in env.stored("exchange_log", "value")}
    assert steps == {"enter", "stage", "dispatch", "publish", "retention"}

    assert "issued" not in values(env.run(run_exchange_cycle, as_of=NOON), "outcome")
    assert env.take_outbox() == {}

    env.land(21, "RFD001_ANS.csv", "RFD001,0,,,2", order_id=1, device="D2")
    env.land(22, "DEV0301.TXT", result_line(), order_id=4)
    for job in (confirm_sent_instructions, settle_csv_orders, collect_txt_results):
        env.run(job, landing_dir=env.landing)
    env.run(ingest_landed_files, landing_dir=env.landing)
    env.run(reset_cleared_instructions)
    env.run(settle_collect_orders)
    env.run(collect_then_purge)
    assert env.take_outbox() == {"A1/D1/HST0125.TXT": b"CS"}
    states = env.stored("staged_instructions", "order_no", "send_state")
    assert states == [("B1", "ok"), ("OLD", "new")]
    statuses = [
        status for _, status in env.stored("work_orders", "order_id", "order_status")
    ]
    assert statuses == [2, 2, 2, 2, 2, 2, 0, 1]


def test_shared_files_are_published_in_dispatch_pass_order(plant):
    queues = {
        "master first": ([(11, "B1"), (15, "B1"), (11, "B2")], "0021 0023"),
        "later master": ([(11, "B1"), (15, "B1"), (12, "B1")], "0021 0023 0022"),
        "needed master": (
            [(11, "B1"), (15, "B1"), (12, "B2"), (15, "B2")],
            "0021 0022 0023",
        ),
        "clear between": (
            [(112, "B1"), (11, "B1"), (15, "B1"), (111, "B1"), (11, "B2")],
            "0122 0121 0021 0023",
        ),
        "clear after": ([(112, "B1"), (11, "B1"), (111, "B1")], "0122 0021 0121"),
    }
    env = plant(
        devices=[{"device_id": name} for name in queues],
        products=[{}],
        stores=[{}],
        staged_instructions=[
            dict(device_id=d, order_no=b) for d in queues for b in ("B1", "B2")
        ],
        work_orders=[
            {"device_id": name, "order_type": order_type, "order_no": batch}
            for name, (orders, _) in queues.items()
            for order_type, batch in orders
        ],
    )
    env.run(run_exchange_cycle)
    published = sorted(
        set(env.stored("shipments", "device_id", "position", "file_name"))
    )
    for name, (_, expected) in queues.items():
        assert [
            file[3:7] for device, _, file in published if device == name
        ] == expected.split()


def test_empty_datasets_close_orders_and_clear_triggers_resend(plant):
    cleared_device = {"device_id": "D2"}
    env = plant(
        devices=[{}, cleared_device],
        workspace_status=[{"order_no": "NOW"}],
        products=[{}],
        staged_instructions=[
            {"send_state": "ok", **row} for row in ({"order_no": "NOW"}, cleared_device)
        ],
        work_orders=[
            {"order_type": 11},
            {"order_type": 11, "guid": None},
            {"order_type": 15, "order_no": "NOW"},
            {"order_type": 13},
            {"order_type": 15, **cleared_device},
            {"order_type": 115, **cleared_device},
        ],
    )
    statuses = values(env.run(run_exchange_cycle), "order_id", "order_status")
    assert [status for _, status in statuses] == [2, 1, 2, 2, 1, 2]
    assert set(env.take_outbox()) == {
        "A1/D1/HST0021.TXT",
        "A1/D2/HST0123.TXT",
        "A1/D2/HST0023.TXT",
    }
    states = values(env.run(reset_cleared_instructions), "device_id", "send_state")
    assert states == [("D1", "ok"), ("D2", "sent")]


def test_single_device_cycle_does_not_rewrite_other_partitions(plant, device_buckets):
    devices = [{"device_id": device_id} for device_id in ("D1", "D2", "D3")]
    env = plant(
        devices=devices,
        workspace_status=devices,
        products=[{}],
        instruction_changes=devices,
        work_orders=[{"order_type": 15, **device} for device in devices],
    )
    env.run(run_exchange_cycle)
    before = env.warehouse
    env.add("instruction_changes", [{"change_id": 9, "qty": 1}])
    env.run(run_exchange_cycle, area="A1", device_id="D1", manual_type=115)
    for table in ("staged_instructions", "work_orders"):
        rewritten_df = env.warehouse.table(
            table, where=lambda folder: folder not in before.folders(table)
        )
        assert set(values(rewritten_df, "device_id")) == {"D1"}
        assert set(env.stored(table, "device_id")) == {"D1", "D2", "D3"}


def test_interrupted_cycle_resumes_without_duplicate_sends(plant, monkeypatch):
    env = plant(devices=[{}])
    manual_options = {"area": "A1", "device_id": "D1", "manual_type": 20}
    release_files = delivery.release_files

    def release_one_then_fail(files, *args, **kwargs):
        release_files(files.filter("file_name = 'HST0124.TXT'"), *args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(delivery, "release_files", release_one_then_fail)
        env.run(run_exchange_cycle, **manual_options)
    assert list(env.take_outbox()) == ["A1/D1/HST0124.TXT"]
    assert values(env.run(run_exchange_cycle, **manual_options), "outcome") == [
        "awaiting_answer"
    ]
    assert list(env.take_outbox()) == ["A1/D1/HST0201.TXT"]
