"""Tests for send confirmation, device clears and read-backs. All files are synthetic."""

import pytest

from packflow.plans.clear import clear_datasets_txt
from packflow.plans.read_backs import read_back_stores, request_read_backs
from packflow.plans.send import send_instructions_txt, send_masters_txt
from packflow.plans.send_state import confirm_sent_masters, reset_cleared_instructions
from tests.support import NOON, ack, after_noon, sent_file, values

FATAL_ACK_ROW = "9,2,full (730001),"


def test_only_accepted_clears_at_or_after_send_reset_instructions(plant):
    def make_delete_file(shift: str, order_id: int, hours: int) -> dict:
        text = f"SFD001,3,4,000111,{shift},,,,,000222\n"
        return sent_file(
            "SFD001.csv", text, order_id=order_id, saved_at=after_noon(hours=hours)
        )

    site = plant(
        work_orders=[*[{"order_type": 115}] * 3, {"order_type": 15}],
        exchange_files=[
            sent_file("SFD001.csv"),
            sent_file("HST0123.TXT", saved_at=after_noon(seconds=-1)),
            *(
                sent_file("HST0123.TXT", device_id="D2", saved_at=after_noon(hours=h))
                for h in (1, 0)
            ),
            *(
                make_delete_file(f"0{order}", order, hours=order)
                for order in (1, 2, 3, 4)
            ),
            ack("RFD001", order_id=1, saved_at=after_noon(hours=1)),
            ack("RFD001", FATAL_ACK_ROW, order_id=2, saved_at=after_noon(hours=9)),
            ack("RFD001", order_id=3),
            ack("RFD001", order_id=4, saved_at=after_noon(hours=9)),
        ],
        staged_instructions=[
            *(
                dict(shift_no=shift, send_state="ok", file_id=1)
                for shift in (1, 2, 3, 4)
            ),
            dict(device_id="D2", shift_no=5, send_state="sent", file_id=1),
            dict(device_id="D2", shift_no=6, send_state="rejected", file_id=1),
            dict(device_id="D2", shift_no=7, send_state="ok", file_id=4),
            dict(device_id="D2", shift_no=8, send_state="ok", file_id=99),
        ],
    )
    reset_df = site.run(reset_cleared_instructions).filter("changed")
    assert values(reset_df, "shift_no", "send_state", "file_id", "cleared_at") == [
        (1, "new", None, after_noon(hours=1)),
        (5, "new", None, NOON),
        (7, "new", None, after_noon(hours=1)),
    ]
    assert values(site.run(reset_cleared_instructions), "changed") == [False] * 8


def test_instructions_are_resent_after_clear_in_same_second(plant):
    site = plant(
        devices=[{}],
        products=[{}],
        staged_instructions=[{"qty": 3}, {"tier": "downstream", "send_state": None}],
        work_orders=[{"order_type": 15}, {"order_type": 115}],
    )
    site.run(send_instructions_txt, as_of=NOON)
    initial_outbox = site.take_outbox()
    site.run(clear_datasets_txt, as_of=NOON)
    site.take_outbox()
    assert values(site.run(reset_cleared_instructions), "send_state") == ["new"]
    site.run(send_instructions_txt, as_of=NOON)
    assert site.take_outbox() == initial_outbox
    assert values(site.run(reset_cleared_instructions), "send_state") == ["sent"]
    assert site.stored("staged_instructions", "tier", "qty") == [
        ("device", 3),
        ("downstream", None),
    ]


def test_master_record_send_state_comes_from_latest_file(plant):
    csv = {"device_id": "D2"}
    site = plant(
        devices=[{}],
        products=[{}],
        staged_instructions=[{}],
        work_orders=[{"order_type": 11}],
        exchange_files=[
            sent_file("HST0021.TXT", "CS,cleared,\n"),
            sent_file("HST0121.TXT"),
            sent_file("HST0022.TXT", "CS,delivered,\nCS,,\nheader,x\n"),
            sent_file(
                "SFM001.csv",
                "SFM001,2,4,ok\nSFM001,2,4,x\nSFM001,3,4,x\n",
                order_id=5,
                **csv,
            ),
            sent_file(
                "SFM002.csv", "SFM002,2,refused\nSFM002,2,resent\n", order_id=6, **csv
            ),
            sent_file(
                "SFM002.csv",
                "SFM002,2,resent\n",
                order_id=6,
                saved_at=after_noon(hours=1),
                **csv,
            ),
            ack("RFM001", FATAL_ACK_ROW, order_id=5),
            ack("RFM001", order_id=5),
            ack("RFM002", FATAL_ACK_ROW, order_id=6),
        ],
        transfer_events=[{"event_kind": "sent", "file_id": 3}],
    )
    site.run(send_masters_txt, as_of=after_noon(hours=2))
    assert values(
        site.run(confirm_sent_masters), "dataset", "record_code", "send_state"
    ) == [
        ("products", "000111", "sent"),
        ("products", "ok", "ok"),
        ("stores", "delivered", "ok"),
        ("stores", "refused", "rejected"),
        ("stores", "resent", "sent"),
    ]
    assert site.stored("master_send_states") == values(site.run(confirm_sent_masters))


def test_read_back_is_requested_unless_dataset_was_read_after_last_change(plant):
    site = plant(
        devices=[{}, {"device_id": "D2", "device_family": "csv"}],
        exchange_files=[
            *(sent_file(f"HST{key}.TXT") for key in ("0021", "0122", "0025")),
            sent_file("HST0021.TXT", device_id="D2"),
            {"file_name": "DEV0321.TXT", "saved_at": after_noon(seconds=1)},
        ],
        read_back_files=[{"file_name": "DEV0322.TXT"}, {"file_name": "DEV0333.TXT"}],
    )
    assert values(
        site.run(request_read_backs), "dataset", "last_changed_at", "last_read_at"
    ) == [
        ("instructions", NOON, None),
        ("stores", NOON, NOON),
    ]
    assert site.take_outbox() == {"A1/D1/HST0222.TXT": b"", "A1/D1/HST0223.TXT": b""}
    site.run(request_read_backs, area="A1", dataset="additives", regardless=True)
    assert site.take_outbox() == {"A1/D1/HST0229.TXT": b""}
    assert len(site.stored("exchange_log")) == 3
    with pytest.raises(ValueError, match="dataset"):
        site.run(request_read_backs, dataset="trays")


def test_latest_read_back_is_compared_with_host_data(plant):
    def make_label(kind: str, text: str) -> dict:
        return {"text_kind": kind, "text_code": 1, "label_text": text}

    site = plant(
        stores=[{"store_code": code, "store_seq": 1} for code in "abcde"],
        label_texts=[
            make_label("additive", "salt"),
            make_label("origin", "farm"),
            make_label("shift", "early"),
        ],
        staged_instructions=[{"store_code": "d"}, {"store_code": "unknown"}],
    )
    site.land(
        1, "DEV0322.TXT", "CS,a,9,\nCS,a,01\nCS,b,x,\nCS,c,1, \nCS,z,1,\nCS,,1,\n"
    )
    site.land(2, "DEV0322.TXT.tmp", "")
    site.land(3, "DEV0329.TXT", "CS,1,farm,\nCS,01,farm,\n")
    site.land(4, "DEV0333.TXT", "CS,1,early,\n")
    site.land(5, "DEV0333.TXT", "")
    comparison_df = site.run(read_back_stores, landing_dir=site.landing)
    assert values(comparison_df, "read_back_id", "record_code", "finding") == [
        (1, "a", "same"),
        (1, "b", "seq_differs"),
        (1, "c", "text_differs"),
        (1, "d", "host_only"),
        (1, "z", "device_only"),
        (3, "01", "device_only"),
        (3, "1", "same"),
        (5, "1", "host_only"),
    ]
    assert len(site.stored("master_snapshots")) == 6
