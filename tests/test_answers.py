"""Test processing all device responses in one run. Responses and malformed lines are synthetic."""

import pytest

from packflow.plans import delivery, purge
from packflow.plans.answers import run_answer_cycle
from packflow.plans.cycle import run_exchange_cycle
from tests.support import (
    NOON,
    ack,
    after_noon,
    make_event,
    make_pull,
    result_line,
    sent_file,
    stop,
    values,
)

ONE = result_line(actual_qty=1)
TWO = result_line(actual_qty=2)
COUNT_COLUMNS = ("order_status", "stored_results", "confirmed_rows", "rejected_rows")


@pytest.fixture
def answered(plant):
    csv_device = {"device_id": "D2"}
    empty_device = {"device_id": "D3"}
    return plant(
        devices=[
            {},
            *(
                {**device, "device_family": "csv"}
                for device in (csv_device, empty_device)
            ),
        ],
        work_orders=[
            *({"order_type": order_type} for order_type in (20, 120, 20, 15, 120)),
            *({"order_type": order_type, **csv_device} for order_type in (120, 15)),
            {"order_type": 120, **empty_device},
        ],
        result_lines=[
            *make_pull(1, ONE, order_id=1),
            *make_pull(2, ONE, ONE, TWO, order_id=2),
            *make_pull(3, "cut", order_id=3),
            *make_pull(4, result_line(actual_qty=9)),
        ],
        exchange_files=[
            sent_file("HST0023.TXT", order_id=4),
            sent_file("SFD001.csv", order_id=7, **csv_device),
            ack("RFD001", "9,2,full (730001),", order_id=7, **csv_device),
            dict(
                csv_device,
                file_name="RFD100.csv",
                file_text="header\nRFD100,01,000111\n",
                order_id=6,
            ),
            dict(empty_device, file_name="RFD100.csv", order_id=8),
        ],
        transfer_events=[make_event(1, "sent", 0, file_id=1)],
        staged_instructions=[
            {"send_state": "sent", "file_id": 1},
            {"send_state": "sent", "file_id": 2, **csv_device},
        ],
    )


def test_answer_cycle_settles_all_order_types_and_is_idempotent(answered):
    assert values(
        answered.run(run_answer_cycle), "order_id", *COUNT_COLUMNS, "nothing_to_purge"
    ) == [
        (1, 2, 1, 0, 0, False),
        (2, 2, 2, 0, 0, False),
        (3, 3, 0, 0, 0, False),
        (4, 2, 0, 1, 0, False),
        (5, 1, 0, 0, 0, False),
        (6, 1, 1, 0, 0, False),
        (7, 3, 0, 0, 1, False),
        (8, 2, 0, 0, 0, True),
    ]
    assert set(answered.take_outbox()) == {"A1/D1/HST0125.TXT", "A1/D2/SFD003.csv"}
    assert answered.stored("staged_instructions", "send_state") == ["ok", "rejected"]
    assert answered.stored("txt_result_quarantine", "pull_id", "reason") == [
        (3, "short")
    ]
    assert (
        sum("^ERROR: " in line for line in answered.stored("exchange_log", "value"))
        == 2
    )
    before = answered.contents()
    assert values(answered.run(run_answer_cycle), "order_id") == [5, 6]
    assert (answered.contents(), answered.take_outbox()) == (before, {})


def test_single_device_run_purges_exactly_once_after_interruptions(
    answered, monkeypatch
):
    scope = {"area": "A1", "device_id": "D1"}
    for module, step in ((purge, "merge_history"), (delivery, "release_files")):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(module, step, stop)
            answered.run(run_answer_cycle, **scope)
        assert answered.take_outbox() == {}
    answered.run(run_answer_cycle, **scope)
    assert answered.take_outbox() == {"A1/D1/HST0125.TXT": b"CS"}
    assert len(answered.stored("txt_result_history")) == 3
    assert answered.stored("staged_instructions", "send_state") == ["ok", "sent"]


def test_csv_purge_from_request_to_acknowledgement(plant):
    env = plant(
        devices=[{"device_family": "csv"}],
        work_orders=[{"order_type": 20}, {"order_type": 120}],
    )
    env.run(run_exchange_cycle, as_of=NOON)
    env.take_outbox()
    env.land(1, "RFD100.csv", "header\nRFD100,01,000111\n", order_id=2, drop="drop=1")
    env.announce("drop=1")
    first_run_df = env.run(
        run_answer_cycle, landing_dir=env.landing, as_of=after_noon(minutes=1)
    )
    assert values(first_run_df, "order_id", "order_status") == [(1, 2), (2, 1)]
    assert list(env.take_outbox()) == ["A1/D1/SFD003.csv"]
    env.land(
        2, "RFD003_ANS.csv", "", at=after_noon(minutes=2), order_id=2, drop="drop=2"
    )
    env.announce("drop=2")
    assert values(
        env.run(run_answer_cycle, landing_dir=env.landing), "order_status"
    ) == [2]
    assert env.take_outbox() == {}
