"""Tests for parsing acknowledgements and settling orders and instructions. Replies are synthetic."""

import pytest

from packflow.plans import settle
from packflow.plans.send import send_instructions_csv
from packflow.reports.replies import ack_file_verdicts, parse_acknowledgements
from tests.support import NOON, ack, after_noon, sent_file, values

FATAL = "9,7,bad value (123456),"
TOLERATED = "9,3,exists (500050),"
SUMMARY = "0,,,10"


def test_rows_are_classified_by_status_and_error_code(plant):
    expected = {
        "9,1,done (400040),": ("400040", "tolerated"),
        "9,1,500030)": ("500030", "tolerated"),
        "9,1,a) (500060),": (None, "fatal"),
        "9,1,wide （500060）,": (None, "fatal"),
        "9,1,( 500060),": (" 500060", "fatal"),
        "9": (None, "fatal"),
        "0,,(500060),4": (None, "summary"),
        "0,,": (None, "fatal"),
    }
    env = plant()
    env.land(
        1, "RFM001_ANS.csv", ack("RFM001", *expected)["file_text"] + "RFD001,9,1,other,"
    )
    parsed_df = env.run(parse_acknowledgements, landing_dir=env.landing)
    assert values(parsed_df, "line_no", "error_code", "row_class") == [
        (line_no, *verdict)
        for line_no, verdict in enumerate(expected.values(), start=2)
    ]


def test_legacy_verdict_depends_on_line_order(plant):
    replies = [
        ack("RFM001", TOLERATED, SUMMARY),
        ack("RFM001"),
        ack("RFM001", FATAL, SUMMARY),
        ack("RFM001", SUMMARY, FATAL),
        ack("RFM001", FATAL, SUMMARY, order_id=1),
    ]
    env = plant(exchange_files=replies, work_orders=[{"order_type": 111}])
    verdicts_df = env.run(ack_file_verdicts)
    assert values(
        verdicts_df, "file_id", "failed", "legacy_failed", "legacy_write_back"
    ) == [
        (1, False, False, "SFM001OK"),
        (2, False, False, "SFM001OK"),
        (3, True, False, "SFD001NO"),
        (4, True, True, "SFM001OK"),
        (5, True, True, None),
    ]


def test_csv_orders_are_settled_once_from_landed_replies(plant):
    sends = [(1, "SFM001"), (2, "SFM001"), (3, "SFM006"), (3, "SFM007")]
    env = plant(
        work_orders=[*[{"order_type": 11}] * 3, {"order_type": 11, "order_status": 0}],
        exchange_files=[
            sent_file(f"{key}.csv", order_id=order) for order, key in sends
        ],
    )
    env.land(11, "RFM001_ANS.csv", f"RFM001,{FATAL}", order_id=1)
    env.land(12, "RFM001_ANS.csv", "", order_id=1)
    env.land(13, "RFM001_ANS.csv", f"RFM001,{FATAL}\n" * 6, order_id=2)
    env.land(14, "RFM006_ANS.csv", "", order_id=3)
    env.land(15, "RFM001_ANS.csv", "", order_id=4)
    expected_memo = ("ERROR: Line:7 Msg:bad value (123456)\n" * 6)[:200]

    first_run_df = env.run(
        settle.settle_csv_orders, landing_dir=env.landing, as_of=NOON
    )
    rerun_df = env.run(settle.settle_csv_orders, landing_dir=env.landing)
    assert values(first_run_df) == [
        (1, 2, "", True),
        (2, 3, expected_memo, True),
        (3, 1, None, False),
        (4, 0, None, False),
    ]
    assert values(rerun_df) == [(*row[:3], False) for row in values(first_run_df)]
    log_entries = [line for line in env.stored("exchange_log", "value") if "^" in line]
    assert log_entries == [
        "12:00:00^A1^D1^order_11^ERROR: Line:7 Msg:bad value (123456)"
    ]


@pytest.mark.parametrize(("legacy", "status"), [(False, 3), (True, 2)])
def test_only_legacy_mode_ignores_error_in_earlier_file(plant, legacy, status):
    replies = [ack("RFM006", FATAL, order_id=1), ack("RFM009", SUMMARY, order_id=1)]
    env = plant(work_orders=[{"order_type": 14}], exchange_files=replies)
    assert values(env.run(settle.settle_csv_orders, legacy=legacy), "order_status") == [
        status
    ]


def test_txt_orders_fail_only_on_stuck_file(plant):
    def make_delivery_events(file_id: int, *markers: tuple[str, int]) -> list[dict]:
        device = {"device_id": f"D{file_id}"}
        events = [
            dict(device, event_kind=kind, event_at=after_noon(seconds=s))
            for kind, s in markers
        ]
        return [dict(device, event_kind="sent", file_id=file_id), *events]

    env = plant(
        work_orders=[{"order_type": 15}] * 3,
        exchange_files=[
            sent_file("HST0023.TXT", order_id=order) for order in (1, 2, 3)
        ],
        staged_instructions=[
            dict(shift_no=n, send_state="sent", file_id=n) for n in (1, 2, 3)
        ],
        transfer_events=[
            *make_delivery_events(1, ("marker_seen", 30), ("marker_gone", 300)),
            *make_delivery_events(2, ("marker_seen", 31)),
            *make_delivery_events(
                3, ("marker_gone", 0), ("marker_seen", 1), ("marker_gone", 301)
            ),
        ],
    )
    settled_df = env.run(settle.settle_txt_orders)
    assert values(
        settled_df, "order_id", "unseen", "stuck", "order_status", "confirmed_rows"
    ) == [
        (1, 0, 0, 2, 1),
        (2, 1, 0, 2, 1),
        (3, 0, 1, 3, 0),
    ]
    assert env.run(settle.settle_txt_orders).isEmpty()
    assert env.stored("staged_instructions", "send_state") == ["ok", "ok", "sent"]


def test_fatal_row_rejects_all_instructions_in_file(plant):
    env = plant(
        exchange_files=[
            *(sent_file("SFD001.csv", order_id=order) for order in (1, 2, 3)),
            ack("RFD001", TOLERATED, order_id=1),
            ack("RFD001", FATAL, SUMMARY, order_id=2),
        ],
        staged_instructions=[
            dict(shift_no=n, send_state="sent", file_id=n) for n in (1, 2, 3)
        ],
    )
    env.run(settle.confirm_sent_instructions)
    rerun_df = env.run(settle.confirm_sent_instructions)
    assert values(rerun_df, "file_id", "send_state", "changed") == [
        (1, "ok", False),
        (2, "rejected", False),
        (3, "sent", False),
    ]


def test_only_timed_out_request_fails_order_and_rejects_instructions(plant):
    def make_request(file_id: int, seconds: int) -> dict:
        event_at = after_noon(seconds=seconds)
        return dict(
            device_id=f"D{file_id}",
            event_kind="request",
            file_id=file_id,
            event_at=event_at,
        )

    env = plant(
        work_orders=[{"order_type": 15}] * 3,
        exchange_files=[sent_file("SFD001.csv", order_id=order) for order in (1, 2, 3)],
        staged_instructions=[
            dict(shift_no=n, send_state="sent", file_id=n) for n in (1, 2, 3)
        ],
        transfer_events=[
            make_request(1, 0),
            {"event_kind": "reply"},
            make_request(2, 0),
            make_request(3, 80),
        ],
    )
    failed_df = env.run(settle.fail_unanswered_orders, as_of=after_noon(seconds=200))
    assert values(failed_df, "order_id", "order_status") == [(2, 3)]
    assert env.stored("staged_instructions", "file_id", "send_state") == [
        (1, "sent"),
        (2, "rejected"),
        (3, "sent"),
    ]


def test_superseded_request_also_fails_its_order(plant):
    requests = [
        dict(event_kind="request", file_id=n, event_at=after_noon(minutes=n))
        for n in (1, 2)
    ]
    env = plant(
        work_orders=[{"order_type": 11}] * 2,
        exchange_files=[sent_file("SFM001.csv", order_id=order) for order in (1, 2)],
        transfer_events=requests,
    )
    assert values(env.run(settle.fail_unanswered_orders), "order_id") == [1, 2]


def test_ack_does_not_match_file_published_after_it(plant):
    env = plant(
        devices=[{"device_family": "csv"}],
        products=[{}],
        stores=[{}],
        staged_instructions=[{}],
        work_orders=[{"order_type": 15}] * 2,
        exchange_files=[ack("RFD001", order_id=1, saved_at=after_noon(hours=-6))],
    )
    env.run(send_instructions_csv, as_of=NOON)
    assert values(env.run(settle.confirm_sent_instructions), "send_state") == ["sent"]
    assert values(env.run(settle.settle_csv_orders), "order_id", "order_status") == [
        (1, 2),
        (2, 1),
    ]

    env.land(9, "RFD001_ANS.csv", "", at=NOON, order_id=1)
    options = {"landing_dir": env.landing}
    assert values(
        env.run(settle.confirm_sent_instructions, **options), "send_state"
    ) == ["ok"]
    assert values(env.run(settle.settle_csv_orders, **options), "order_status") == [
        2,
        2,
    ]


def test_unsendable_and_empty_orders_are_settled_once(plant):
    csv_device = {"device_id": "D2"}
    cases = [
        ({"order_type": 11}, "waiting"),
        ({"order_type": 11, "order_no": "BAD"}, "unsendable"),
        ({"order_type": 12}, "empty"),
        ({"order_type": 15, "order_no": "NONE"}, "waiting"),
        ({"order_type": 115}, None),
        ({"order_type": 13, **csv_device}, "unsendable"),
        ({"order_type": 113, **csv_device}, "waiting"),
        ({"order_type": 115, **csv_device}, "empty"),
        ({"order_type": 15, **csv_device}, "empty"),
        ({"order_type": 12, **csv_device}, None),
    ]
    env = plant(
        devices=[{}, {**csv_device, "device_family": "csv"}],
        products=[{}, {"product_code": "000999", "product_name": "ham, sliced"}],
        label_texts=[{"text_kind": "origin", "text_code": 1, "label_text": "farm\n"}],
        instruction_changes=[{}, {"order_no": "BAD", "product_code": "000999"}],
        work_orders=[order for order, _ in cases],
        exchange_files=[
            sent_file("SFM002.csv", order_id=10),
            sent_file("x.tmp", order_id=3),
        ],
    )
    expected = [
        (order_id, outcome) for order_id, (_, outcome) in enumerate(cases, 1) if outcome
    ]
    assert (
        values(env.run(settle.settle_unsendable_orders), "order_id", "outcome")
        == expected
    )
    stored_orders = env.stored("work_orders", "order_id", "order_status")
    assert [status for _, status in stored_orders] == [1, 3, 2, 1, 1, 3, 1, 2, 2, 1]
    assert set(values(env.run(settle.settle_unsendable_orders), "outcome")) == {
        "waiting"
    }
    logged_files = [line.split(": ")[1] for line in env.stored("exchange_log", "value")]
    assert logged_files == ["HST0021.TXT", "SFM005.csv"] and env.take_outbox() == {}
