"""Test requesting, loading, casting and purging results. The corrupted lines are synthetic."""

from datetime import date, datetime

import pytest

from packflow.plans import collect, purge
from packflow.plans.collect import collect_csv_results, collect_txt_results
from packflow.plans.purge import collect_then_purge
from packflow.plans.settle import settle_collect_orders
from packflow.reports.audits import audit_result_purges
from packflow.reports.production import production_rollup, type_results
from tests.support import (
    NOON,
    after_noon,
    make_pull,
    result_line,
    sent_file,
    stop,
    values,
)

ONE = result_line(actual_qty=1)
TWO = result_line(actual_qty=2)
CSV_LINE = "RFD100,01,000111,01,000222,20240220,1,50,2,0,100,235959,000001"


def text(*lines: str) -> str:
    return "".join(f"{line}\r\n" for line in lines)


def test_parses_fixed_width_fields_by_character_offset(plant):
    fields = (
        "07|123456|機2|654321|00150|0099|C|opn|0012|00003456|0|S|00000518|240229|P|dep|-0000001|R|"
        "00140|0013|05|240303|06|235950|000010|F|D|11111111|22222222|0001|ser0|5"
    ).split("|")
    env = plant(result_lines=make_pull(1, "".join(fields) + "ignored"))
    assert values(env.run(collect_txt_results)) == [
        (1, 1, 1, "CS", *fields, "A1", "D1", "B1", NOON)
    ]
    typed_row = env.run(type_results).first()
    assert (typed_row.shift_no, typed_row.actual_weight, typed_row.expiry_date) == (
        7,
        3456,
        date(2024, 3, 3),
    )
    assert (typed_row.ended_at, typed_row.seconds) == (
        datetime(2024, 3, 1, 0, 0, 10),
        20,
    )


def test_deduplication_keeps_earliest_result_regardless_of_load_order(plant):
    env = plant()
    env.land(5, "DEV0301.TXT", text(ONE, ONE, TWO), at=after_noon(hours=1))
    env.land(6, "DEV0301.TXT", text(result_line(actual_qty=9), ONE[:127]))
    env.land(7, "DEV0301.TXT.tmp", text(result_line(actual_qty=9)))
    env.run(collect_txt_results, landing_dir=env.landing)
    env.land(8, "DEV0301.TXT", text(TWO + "tail", ONE))
    history_df = env.run(collect_txt_results, landing_dir=env.landing)

    assert values(history_df, "actual_qty", "occurrence", "pull_id", "line_no") == [
        ("0001", 1, 8, 2),
        ("0001", 2, 5, 2),
        ("0002", 1, 8, 1),
    ]
    assert env.stored("txt_result_quarantine", "pull_id", "reason") == [
        (6, "same_file"),
        (6, "short"),
    ]
    assert values(env.run(production_rollup).filter("total_level = 4"), "packs") == [4]


def test_failed_merge_raises_and_completes_on_rerun(plant, monkeypatch):
    env = plant(result_lines=make_pull(1, ONE, TWO))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(collect, "merge_history", stop)
        env.run(collect_txt_results)
    assert env.run(type_results).count() == 2
    env.run(collect_txt_results)
    assert env.stored("txt_result_history", "times_pulled") == [1, 1]
    assert env.stored("txt_result_staging") == []


def test_csv_lines_are_staged_as_positional_fields(plant, monkeypatch):
    env = plant()
    env.land(1, "RFD100.csv", text("header", "a,,c"))
    monkeypatch.setattr(collect, "merge_history", stop)
    with pytest.raises(RuntimeError):
        env.run(collect_csv_results, landing_dir=env.landing)
    assert env.stored("csv_result_staging", "f01", "f02", "f03", "f36") == [
        ("a", "", "c", None)
    ]


@pytest.mark.parametrize(
    ("legacy", "extra"), [(False, []), (True, [(1, 5, "", None, None)])]
)
def test_csv_parsing_treats_quotes_as_literals(plant, legacy, extra):
    env = plant()
    env.land(1, "RFD100.csv", text("", '"a,b"', "x" + "," * 35, '"a,b"'))
    env.land(2, "RFD100.csv", text("header", "fine", "," * 36))
    history_df = env.run(collect_csv_results, landing_dir=env.landing, legacy=legacy)
    assert values(history_df, "file_id", "line_no", "f01", "f02", "f36") == [
        (1, 2, '"a', 'b"', None),
        (1, 3, "x", "", ""),
        (1, 4, '"a', 'b"', None),
        *extra,
    ]


def test_row_scope_accepts_valid_lines_from_malformed_pull(plant):
    env = plant(result_lines=make_pull(1, ONE, ""))
    assert values(env.run(collect.quarantine_result_lines, scope="row"), "reason") == [
        "empty"
    ]
    assert env.stored("accepted_lines", "line_text") == [ONE]


def test_csv_positions_can_be_remapped(plant):
    env = plant(
        exchange_files=[{"file_name": "RFD100.csv", "file_text": text("h", "P7,12")}]
    )
    unified_df = env.run(
        collect.unify_results, csv_positions={"product_code": 1, "actual_qty": 2}
    )
    assert values(unified_df, "source", "product_code", "actual_qty", "store_code") == [
        ("csv", "P7", 12, None)
    ]


def test_request_skips_results_collected_since_last_purge(plant):
    env = plant(
        devices=[{}, {"device_id": "D2", "device_family": "csv"}],
        work_orders=[
            {"order_type": 20},
            {"order_type": 20},
            {"order_type": 20, "device_id": "D2"},
        ],
        exchange_files=[sent_file("HST0125.TXT")],
        result_lines=[
            *make_pull(1, result_line(actual_qty=7), ONE),
            *make_pull(2, ONE, ONE, loaded_at=after_noon(hours=1)),
            *make_pull(3, ONE, TWO, loaded_at=after_noon(hours=2)),
        ],
    )
    env.run(collect.request_results)
    assert env.take_outbox() == {
        "A1/D1/HST0124.TXT": b"CS,3,\n",
        "A1/D1/HST0201.TXT": b"",
        "A1/D2/SFD002.csv": b"\xef\xbb\xbf\nSFD002,2,00,,,,,,,\n",
    }


@pytest.fixture
def purging(plant):
    families = {"D1": "txt", "D2": "csv", "D3": "smd", "D4": "txt", "D5": "txt"}
    csv_pull = {
        "file_name": "RFD100.csv",
        "file_text": text("header", CSV_LINE, CSV_LINE),
    }
    return plant(
        devices=[
            {"device_id": device_id, "device_family": family}
            for device_id, family in families.items()
        ],
        work_orders=[
            {"device_id": device_id, "order_type": 120} for device_id in families
        ],
        result_lines=[
            *make_pull(1, ONE, order_id=1),
            *make_pull(2, "cut", order_id=4, device_id="D4"),
        ],
        exchange_files=[{**csv_pull, "order_id": 2, "device_id": "D2"}],
    )


def test_purges_only_stored_results_exactly_once(purging):
    decisions = values(purging.run(collect_then_purge), "order_id", "decision")
    assert decisions[2:] == [(3, "purge"), (4, "hold_broken"), (5, "hold_missing")]
    assert purging.stored("txt_result_history", "record_text") == [ONE]
    assert purging.take_outbox() == {
        "A1/D1/HST0125.TXT": b"CS",
        "A1/D2/SFD003.csv": b"\xef\xbb\xbf\nSFD003,3,01,,000111,,,,,\n",
        "A1/D3/HST0125.TXT": b"",
    }
    purging.run(collect_then_purge, legacy=True)
    assert set(purging.take_outbox()) == {"A1/D4/HST0125.TXT", "A1/D5/HST0125.TXT"}
    assert purging.stored("csv_result_history", "times_pulled") == [1, 1]


def test_failed_history_write_prevents_purge(purging, monkeypatch):
    monkeypatch.setattr(purge, "merge_history", stop)
    with pytest.raises(RuntimeError):
        purging.run(collect_then_purge)
    assert purging.take_outbox() == {}


def test_staged_pull_from_interrupted_load_is_merged_before_purge(plant, monkeypatch):
    env = plant(devices=[{}], work_orders=[{"order_type": 120}])
    env.land(1, "DEV0301.TXT", text(ONE), order_id=1)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(collect, "merge_history", stop)
        env.run(collect_txt_results, landing_dir=env.landing)
    env.run(collect_then_purge)
    assert env.stored("txt_result_history", "record_text") == [ONE]
    assert list(env.take_outbox()) == ["A1/D1/HST0125.TXT"]


def test_purge_does_not_reuse_pull_from_collect_only_order(plant):
    env = plant(
        devices=[{}],
        work_orders=[{"order_type": 20}, {"order_type": 120}, {"order_type": 20}],
        result_lines=make_pull(1, ONE, order_id=1, loaded_at=after_noon(days=-1)),
    )
    env.run(collect.request_results, as_of=NOON)
    assert set(env.stored("shipments", "lead_order_id")) == {2}
    assert values(env.run(collect_then_purge), "decision") == ["hold_missing"]
    assert values(env.run(settle_collect_orders), "order_id") == [1]

    env.land(2, "DEV0301.TXT", text(ONE), at=after_noon(minutes=1), order_id=2)
    env.run(collect_txt_results, landing_dir=env.landing)
    assert values(env.run(collect_then_purge), "decision") == ["purge"]
    assert values(env.run(settle_collect_orders), "order_id") == [3]


def test_empty_pull_closes_order_without_csv_purge_file(plant):
    csv_device = {"device_id": "D2"}
    env = plant(
        devices=[{}, {**csv_device, "device_family": "csv"}],
        work_orders=[{"order_type": 20}, {"order_type": 120, **csv_device}],
        exchange_files=[{"file_name": "RFD100.csv", "order_id": 2, **csv_device}],
    )
    env.land(1, "DEV0301.TXT", "", order_id=1)
    env.run(collect_txt_results, landing_dir=env.landing)
    settled_df = env.run(settle_collect_orders)
    assert values(settled_df, "order_id", "collected_lines", "order_status") == [
        (1, 0, 2)
    ]
    assert values(env.run(collect_then_purge), "decision", "purge_file") == [
        ("purge", None)
    ]
    assert env.take_outbox() == {}
    assert env.stored("work_orders", "order_status") == [2, 2]


def test_purge_audit_uses_pulls_since_previous_purge(plant):
    env = plant(
        exchange_files=[
            sent_file("HST0125.TXT", order_id=7, saved_at=after_noon(hours=hour))
            for hour in (0, 0, 1, 2)
        ],
        result_lines=[
            *make_pull(1, ONE, order_id=7),
            *make_pull(2, "cut"),
            *make_pull(3, ONE, loaded_at=after_noon(minutes=59, seconds=0.5)),
            *make_pull(4, ONE, order_id=7, loaded_at=after_noon(minutes=90)),
            *make_pull(5, "cut", loaded_at=after_noon(minutes=91)),
            *make_pull(6, ONE, loaded_at=after_noon(hours=3)),
        ],
    )
    columns = ("file_id", "good_pulls", "broken_pulls", "exposed_seconds", "finding")
    assert values(env.run(audit_result_purges), *columns) == [
        (1, 1, 1, 0, "safe"),
        (2, 0, 0, None, "nothing_collected"),
        (3, 1, 0, 59, "no_forced_pull"),
        (4, 1, 1, 1800, "last_pull_broken"),
    ]


def test_load_is_staged_atomically_and_idempotently_under_its_batch(plant):
    lines = make_pull(
        1, ONE, ONE, result_line(actual_qty="  x "), loaded_at=datetime(2024, 2, 6)
    )
    lines[0]["order_no"] = None
    env = plant(
        result_lines=[
            *lines,
            *make_pull(2, TWO, order_no=None),
            *make_pull(3, ONE, "cut"),
        ]
    )
    env.run(collect.stage_result_loads)
    loads_df = env.run(collect.stage_result_loads)
    assert values(
        loads_df, "pull_id", "order_no", "staged_rows", "distinct_rows", "packs"
    ) == [
        (1, "B1", 3, 2, 2),
        (2, None, 1, 1, 2),
    ]


def test_undecodable_pull_loads_on_retry_with_correct_code_page(plant):
    env = plant()
    line = result_line(machine_no="機器")
    env.land(1, "DEV0301.TXT", "")
    (landed_file,) = env.landing.rglob("*.TXT")
    landed_file.write_bytes(text(ONE, line).encode("cp950"))
    assert env.run(collect_txt_results, landing_dir=env.landing).isEmpty()
    assert env.stored("unreadable_files", "reason") == ["undecodable"]
    history_df = env.run(
        collect_txt_results, landing_dir=env.landing, code_page="cp950"
    )
    assert values(history_df, "machine_no") == ["01", "機器"]
