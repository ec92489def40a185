"""Tests for sent device data and host/device drift reports, using hand-computed expected rows."""

from packflow.operators.keyed import bag_diff
from packflow.plans.clear import clear_instructions_csv
from packflow.plans.device_state import device_master_state, txt_records_after_clears
from packflow.plans.send import send_store_master_csv
from packflow.plans.staging import instruction_history
from packflow.reports import drift
from packflow.reports.files import diff_consecutive_sends, diff_sent_lines
from tests.support import NOON, after_noon, make_pull, result_line, sent_file, values

CSV_DEVICE = {"device_family": "csv"}


def test_store_master_is_deduplicated_in_loading_order_with_nulls_as_empty_fields(
    plant,
):
    site = plant(
        devices=[CSV_DEVICE],
        work_orders=[{"order_type": 12}],
        stores=[
            {"store_code": "a"},
            {
                "store_code": "b",
                "store_name": " B ",
                "store_seq": 7,
                "route_code": "r",
                "label_b": "z",
            },
            {"store_code": "unused", "store_name": "x,y"},
        ],
        staged_instructions=[
            dict(store_code=code, shift_no=n) for n, code in enumerate("abbq")
        ],
    )
    constants = "1,1,3,3,1,1,0,0,0,0,0,0,,,,"
    assert values(
        site.run(send_store_master_csv), "line_no", "line_text", "publishable"
    ) == [
        (1, f"SFM002,2,b, B ,,1,7,r,{constants},,z", True),
        (2, f"SFM002,2,a,,,1,,,{constants},,", True),
    ]


def test_clear_emits_trimmed_delete_records_for_sent_instructions(plant):
    sent_row = {"order_no": "OLD", "send_state": "ok", "store_code": "　s ", "qty": 3}
    site = plant(
        devices=[CSV_DEVICE],
        work_orders=[{"order_type": 115}],
        staged_instructions=[{}, sent_row],
    )
    assert values(site.run(clear_instructions_csv), "line_text") == [
        "SFD001,3,4,000111,01,,000111,20240221,20240220,s,1,,1,1,,3,0,0,0,0,0,0,0,1,2,20,000111,1"
    ]


def test_master_state_keeps_latest_record_per_key_and_applies_deletes(plant):
    files = [
        sent_file("SFM002.csv", "SFM002,2,a,newest\n", saved_at=after_noon(hours=1)),
        sent_file(
            "SFM002.csv",
            "SFM002,2,a,old\nSFM002,2,b\nSFM002,3,c\nSFM002,2,c\nSFM002,2\n",
        ),
        sent_file("SFM002.csv", "SFM002,3,b\n"),
        sent_file("SFM008.csv", "SFM008,2,1,2,tray\n"),
    ]
    state_df = plant(exchange_files=files).run(device_master_state)
    assert values(state_df, "record_key", "file_id", "line_text", "times_sent") == [
        ("1/2", 4, "SFM008,2,1,2,tray", 1),
        ("a", 1, "SFM002,2,a,newest", 2),
        ("c", 2, "SFM002,2,c", 2),
    ]


def test_clear_marker_drops_records_of_its_dataset_up_to_its_timestamp(plant):
    files = [
        sent_file("HST0023.TXT", "CS,same time\n"),
        sent_file("HST0123.TXT"),
        sent_file("HST0025.TXT", "header\nCS,later\n", saved_at=after_noon(seconds=1)),
        sent_file("HST0021.TXT", "CS,never cleared\n"),
    ]
    records_df = plant(exchange_files=files).run(txt_records_after_clears)
    assert values(records_df, "file_id", "line_no", "dataset", "last_cleared_at") == [
        (3, 2, "instructions", NOON),
        (4, 1, "products", None),
    ]


def test_diffs_consecutive_sends_including_empty_files(plant):
    texts = [
        "CS,1,p,s,5\nCS,2,p,s,5\n",
        "CS,1,p,s,9\nCS,1,p,s,5\nCS,2,p,s,6\nCS,01,p,s\nCS,3,p\n",
        "",
    ]
    site = plant(exchange_files=[sent_file("HST0023.TXT", text) for text in texts])
    assert values(
        site.run(diff_consecutive_sends), "file_id", "shift_text", "change_kind"
    ) == [
        (2, "01", "added"),
        (2, "1", "unchanged"),
        (2, "2", "changed"),
        *((3, shift, "removed") for shift in ("01", "1", "2")),
    ]


def test_instruction_confirmation_requires_matching_values_and_ok_state(plant):
    states = ["ok", "ok", "rejected", "sent", None]
    staged = [
        dict(shift_no=shift, send_state=state) for shift, state in enumerate(states)
    ]
    changes = [{"shift_no": shift} for shift in range(7)]
    site = plant(
        instruction_changes=[
            *changes,
            {"shift_no": 1, "qty": 4},
            {"shift_no": 6, "action_code": 3},
        ],
        staged_instructions=[
            *staged,
            {"shift_no": 5, "tier": "downstream", "send_state": "ok"},
        ],
    )
    assert values(site.run(drift.unconfirmed_instructions), "shift_no", "reason") == [
        (1, "content_changed"),
        (2, "rejected"),
        (3, "awaiting_answer"),
        (4, "not_sent"),
        (5, "not_staged"),
    ]


def test_precheck_can_report_multiple_faults_per_change(plant):
    started_at = after_noon(hours=-4)
    actions = [
        (3, after_noon(hours=-6)),
        (1, after_noon(hours=-5)),
        (1, after_noon(hours=-5)),
        (3, started_at),
        (3, NOON),
    ]
    changes = [
        dict(action_code=action, changed_at=timestamp) for action, timestamp in actions
    ]
    site = plant(
        products=[{}],
        stores=[{}],
        instruction_changes=[*changes, {"product_code": "x", "store_code": "y"}],
        result_lines=make_pull(1, result_line()),
    )
    assert values(
        site.run(drift.precheck_instruction_changes), "change_id", "fault_code"
    ) == [
        (1, "500030"),
        (3, "500050"),
        (4, "400040"),
        (5, "400040"),
        (5, "500030"),
        (6, "500060"),
    ]


def test_latest_instruction_readback_is_compared_with_host_batch(plant):
    lines = ["1,{},9,,,9", "1,{},x,,,2", "2,{},,,,3", "4,{},,,,2", "5,{},cut"]
    text = "".join(f"CS,{line.format('000111,000222')}\n" for line in lines)
    site = plant(
        instruction_changes=[{"shift_no": shift, "qty": 2} for shift in (1, 2, 3)],
        exchange_files=[
            {"file_name": "DEV0323.TXT"},
            {"file_name": "DEV0323.TXT", "file_text": text},
            {"file_name": "DEV0323.TXT", "order_no": None},
        ],
    )
    assert values(site.run(drift.diff_host_against_device), "shift_no", "finding") == [
        (1, "same"),
        (2, "differs"),
        (3, "host_only"),
        (4, "device_only"),
    ]


def test_price_is_stale_when_last_sent_value_differs_from_host(plant):
    def make_record(code: str, mode: str, price: int, action: int = 2) -> str:
        return f"SFM001,{action},4,{code}{',' * 60}{mode},0,{price}\n"

    sent = [
        ("a", "1", 4),
        ("a", "1", 5),
        ("b", "1", 6),
        ("c", "0", 5),
        ("d", "1", 5),
        ("e", "1", 5, 3),
    ]
    site = plant(
        products=[
            {"product_code": code, "pricing_mode": "1", "unit_price": 5}
            for code in "abc"
        ],
        exchange_files=[
            sent_file("SFM001.csv", "".join(make_record(*fields) for fields in sent))
        ],
    )
    stale_df = site.run(drift.stale_device_prices)
    assert values(stale_df, "product_code", "device_price", "reason") == [
        ("b", 6, "price"),
        ("c", 0, "mode"),
        ("d", 5, "not_in_master"),
    ]


def test_instruction_version_is_closed_by_value_change_or_delete(plant):
    actions = [(1, None, 0), (2, None, 1), (2, 5, 2), (3, 5, 2), (1, 5, 3)]
    changes = [
        dict(action_code=action, qty=qty, changed_at=after_noon(hours=h))
        for action, qty, h in actions
    ]
    site = plant(instruction_changes=[*changes, {**changes[0], "change_id": 1}])
    versions_df = site.run(instruction_history)
    assert values(versions_df, "version_no", "change_id", "valid_to", "ended_by") == [
        (1, 1, after_noon(hours=2), "change"),
        (2, 3, after_noon(hours=2), "delete"),
        (3, 5, None, None),
    ]


def test_sent_files_are_compared_as_multisets_of_lines(plant):
    texts = ["\ufeffa\r\na\nb\n\n", "A\na\na\na", "", "b\n"]
    files = [sent_file("HST0021.TXT", text) for text in texts]
    other_files = [sent_file("HST0022.TXT", "a"), sent_file("HST0021.TXT.tmp")]
    site = plant(exchange_files=[*files, *other_files])
    columns = ("file_id", "previous_file_id", "line_text", "kept", "added", "removed")
    assert values(site.run(diff_sent_lines), *columns) == [
        (2, 1, "A", 0, 1, 0),
        (2, 1, "a", 2, 1, 0),
        (2, 1, "b", 0, 0, 1),
        (3, 2, "A", 0, 0, 1),
        (3, 2, "a", 0, 0, 3),
        (4, 3, "b", 0, 1, 0),
    ]


def test_bag_diff_matches_null_safe_multiset_operations(spark):
    old, new = (
        spark.range(size).selectExpr(
            f"nullif(id % {cardinality}, 0) as a", "nullif(id % 2, 1) as b"
        )
        for size, cardinality in ((20, 3), (26, 5))
    )
    expected = dict(
        kept=old.intersectAll(new), added=new.exceptAll(old), removed=old.exceptAll(new)
    )
    for column, expected_df in expected.items():
        diff_df = bag_diff(old, new).filter(f"{column} > 0")
        assert (
            values(diff_df, "a", "b", column)
            == values(expected_df.groupBy("a", "b").count())
            != []
        )
