"""Tests for rebuilding state from archived exchange files. All files are synthetic."""

from packflow.plans.cycle import run_exchange_cycle
from packflow.plans.recovery import rebuild_state_from_archive
from tests.support import ack, after_noon, make_pull, result_line, sent_file, values


def test_rebuilds_order_status_send_state_and_history_from_archive(plant):
    csv = {"device_id": "D2"}
    template = "SFD001,{},4,000111,{},1,000111,,20240220,000222,1,5,1,1,1,6,0,70\n"
    site = plant(
        devices=[{}, {**csv, "device_family": "csv"}],
        work_orders=[
            {"order_type": 15},
            {"order_type": 15, **csv},
            {"order_type": 115, **csv},
            {"order_type": 20},
            {"order_type": 120},
            {"order_type": 10},
            {"order_type": 11, "order_status": 2},
        ],
        exchange_files=[
            sent_file(
                "HST0023.TXT",
                "CS,2,000111,000222\n",
                order_id=1,
                saved_at=after_noon(hours=2),
            ),
            sent_file("HST0023.TXT", "CS,1,000111,000222\n"),
            sent_file("HST0123.TXT", saved_at=after_noon(hours=1)),
            sent_file(
                "SFD001.csv",
                template.format(2, 3) + template.format(2, 4),
                order_id=2,
                **csv
            ),
            ack("RFD001", "9,2,full (730001),", order_id=2, **csv),
            sent_file(
                "SFD001.csv",
                template.format(3, 4),
                order_id=3,
                saved_at=after_noon(days=1),
                **csv
            ),
            sent_file("HST0201.TXT", order_id=4),
            sent_file("HST0201.TXT", order_id=5),
        ],
        result_lines=[
            *make_pull(1, result_line(), order_id=4),
            *make_pull(2, result_line(), order_id=5),
        ],
        transfer_events=[{"event_kind": "sent", "file_id": 1}],
    )
    rebuilt_df = site.run(rebuild_state_from_archive)
    assert values(rebuilt_df, "order_id", "rebuilt_status", "evidence") == [
        (1, 2, "accepted"),
        (2, 3, "rejected"),
        (3, 1, "awaiting_answer"),
        (4, 2, "accepted"),
        (5, 1, "awaiting_answer"),
        (6, 2, "device_served_since"),
        (7, 1, "never_sent"),
    ]
    statuses = [
        status for _, status in site.stored("work_orders", "order_id", "order_status")
    ]
    assert statuses == [2, 3, 1, 2, 1, 2, 2]
    assert site.stored("staged_instructions", "shift_no", "send_state", "file_id") == [
        (2, "ok", 1),
        (3, "rejected", 4),
    ]
    assert site.stored("txt_result_history", "pull_id", "times_pulled") == [(1, 2)]


def test_cycle_after_recovery_sends_only_changed_records(plant):
    template = "SFD001,{},4,000111,{},1,000111,,20240220,000222,1,5,1,1,1,6,0,70\n"
    instruction = {"run_no": 1, "qty": 6, "unit_price": 70, "special_price": 9}
    # Delete and reinsert the shift 1 record, as files generated by an exchange cycle do.
    text = template.format(3, 1) + template.format(2, 1) + template.format(2, 2)
    site = plant(
        devices=[{"device_family": "csv"}],
        products=[{"pricing_mode": "1"}],
        stores=[{}],
        work_orders=[{"order_type": 15}] * 2,
        instruction_changes=[instruction, {**instruction, "shift_no": 2, "qty": 7}],
        exchange_files=[
            sent_file("SFD001.csv", text, order_id=1),
            ack("RFD001", order_id=1),
        ],
    )
    site.run(rebuild_state_from_archive)
    restored = site.stored(
        "staged_instructions", "shift_no", "special_price", "send_state"
    )
    assert restored == [(1, 9, "ok"), (2, None, "ok")]
    site.run(run_exchange_cycle)
    (resent_record,) = site.take_outbox()["A1/D1/SFD001.csv"].decode().split()[1:]
    assert resent_record.startswith("SFD001,2,4,000111,02,")
