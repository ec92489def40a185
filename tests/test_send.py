"""Tests for the exact bytes published to devices and the state recorded for each send."""

from packflow.operators import exports
from packflow.plans import clear, send
from packflow.plans.read_backs import read_back_products
from packflow.sinks.files import publish_files
from tests.support import NOON, files_under, values

CSV_DEVICE = {"device_family": "csv"}
PORK = {
    "product_name": " 豬肉\u3000",
    "pricing_mode": "1",
    "unit_price": 90,
    "unit_cost": 40,
    "nominal_weight": 300,
    "shelf_days": 3,
    "origin_code": 1,
}
LINE = {"run_no": 2, "qty": 6, "unit_price": 75}


def to_csv_bytes(*records: str) -> bytes:
    return b"\xef\xbb\xbf\n" + "".join(f"{record}\n" for record in records).encode()


def label(kind: str, code: int, text: str | None) -> dict:
    return {"text_kind": kind, "text_code": code, "label_text": text}


def test_txt_instructions_are_published_archived_and_marked_sent(plant):
    site = plant(
        devices=[{"device_version": 2}],
        work_orders=[{"order_type": 15}, {"order_type": 15}],
        products=[PORK],
        staged_instructions=[
            {**LINE, "shift_no": 10, "process_date": None},
            {**LINE, "shift_no": 9, "send_state": "rejected", "special_price": 70},
            {**LINE, "send_state": "ok"},
            {**LINE, "product_code": "999999"},
        ],
    )
    site.run(send.send_instructions_txt, as_of=NOON)
    expected = (
        "CS,9,000111,000222,75,40,70,6,DD,DDDD,DDDD,1,0,0,,0,03,200001110000,20240220,3,"
        "0,,,0,,,,,,,\n"
        "CS,10,000111,000222,75,40,,6,DD,DDDD,DDDD,1,0,0,,0,03,200001110000,,3,"
        "0,,,0,,,,,,,\n"
    )
    assert site.take_outbox() == {"A1/D1/HST0025.TXT": expected.encode()}
    [(file_id, path, archived)] = site.stored(
        "archive", "file_id", "archive_path", "file_text"
    )
    assert (path, archived) == (
        "A1/D1/SendDataBackup/20240220120000HST0025.TXT",
        expected,
    )
    assert site.stored("staged_instructions", "send_state", "file_id") == [
        ("new", None),
        ("ok", None),
        ("sent", file_id),
        ("sent", file_id),
    ]
    assert site.stored("left_out_instructions", "product_code", "left_out") == [
        ("999999", "unknown_product")
    ]
    assert site.run(send.send_instructions_txt).isEmpty() and site.take_outbox() == {}


def test_invalid_value_quarantines_file_for_affected_device_only(plant):
    other = {"device_id": "D2"}
    site = plant(
        devices=[CSV_DEVICE, {**CSV_DEVICE, **other}],
        work_orders=[{"order_type": 15}, {"order_type": 15, **other}],
        products=[PORK],
        stores=[{"store_seq": 5}, {"store_code": "1,2"}],
        staged_instructions=[
            LINE,
            {**LINE, **other},
            {**LINE, **other, "store_code": "1,2"},
        ],
    )
    lines_df = site.run(send.send_instructions_csv)
    assert values(lines_df, "device_id", "publishable") == [
        ("D1", True),
        ("D2", False),
        ("D2", False),
    ]
    assert site.take_outbox() == {
        "A1/D1/SFD001.csv": to_csv_bytes(
            "SFD001,2,4,000111,01,2,000111,20240221,20240220,000222,1,5,1,1,1,6,0,75,"
            "0,0,0,0,0,1,2,20,000111,1"
        )
    }
    assert list(files_under(site.root / "withheld")) == ["A1/D2/SFD001.csv"]
    assert site.stored("archive", "device_id") == ["D1"]
    assert site.stored("staged_instructions", "send_state") == ["new", "new", "sent"]

    site.run(send.send_formats, formats=[exports.CSV_INSTRUCTIONS], legacy=True)
    assert list(site.take_outbox()) == ["A1/D2/SFD001.csv"]


def test_product_name_is_untrimmed_with_label_on_send_and_trimmed_on_delete(plant):
    site = plant(
        devices=[CSV_DEVICE],
        work_orders=[{"order_type": 11}, {"order_type": 111, "order_no": None}],
        products=[PORK],
        label_texts=[label("origin", 1, "台灣"), label("additive", 1, "salt")],
        staged_instructions=[LINE, {**LINE, "shift_no": 2}],
    )
    template = (
        "SFM001,{},4,000111,300,7,0,0,1,08,14,1,3,1,4,,,,0,6,1,0,0,0,0,0,1,2,1,,1,1,3,1,0000,3,2,,"
        "1,1,2,1,,1,1,3,1,1200,3,2,,2,1,2,20,000111,1,,,0,0,0,,1,0,90,0,2,0,0,0,0,0,0,,,,0,,,,,,,{}"
    )
    assert len(template.split(",")) == 85
    site.run(send.send_product_master_csv)
    labelled_record = template.format(2, " 豬肉\u3000＞產地：台灣＞保存條件：")
    assert site.take_outbox() == {"A1/D1/SFM001.csv": to_csv_bytes(labelled_record)}
    site.run(clear.clear_masters_csv)
    assert site.take_outbox() == {
        "A1/D1/SFM001.csv": to_csv_bytes(template.format(3, "豬肉"))
    }


def test_label_files_use_device_family_ordering(plant):
    site = plant(
        devices=[CSV_DEVICE, {"device_id": "D2", "device_family": "smd"}],
        work_orders=[{"order_type": 14}, {"order_type": 14, "device_id": "D2"}],
        label_texts=[
            *(label("shift", code, None) for code in (2, 10)),
            *(label("tray_group", code, "g") for code in (2, 1)),
            label("tray", 7, "0123456789cut"),
            label("message", 1, "hello"),
        ],
    )
    site.run(send.send_label_masters_csv)
    assert site.take_outbox() == {
        "A1/D1/SFM007.csv": to_csv_bytes("SFM007,2,10,1,", "SFM007,2,2,1,"),
        "A1/D1/SFM008.csv": to_csv_bytes(
            "SFM008,2,1,7,0123456789", "SFM008,2,2,7,0123456789"
        ),
    }
    site.run(send.send_label_masters_txt)
    ordered_paths = [site.root / f"outbox/A1/D2/HST00{key}.TXT" for key in (33, 32, 27)]
    publish_times = [path.stat().st_ctime_ns for path in ordered_paths]
    assert publish_times == sorted(publish_times)
    assert ordered_paths[0].read_bytes() == b"CS,2,,\nCS,10,,\n"


def test_txt_masters_support_custom_layout_and_code_page(plant):
    site = plant(
        devices=[{}],
        work_orders=[{"order_type": 11}],
        products=[{"product_name": "豬🍖"}],
        staged_instructions=[LINE],
    )
    files_df = site.run(
        send.send_masters_txt, product_layout="CS,{product_name},", code_page="cp950"
    )
    assert site.take_outbox() == {"A1/D1/HST0021.TXT": b"CS,\xbd\xde?,\n"}
    assert values(files_df, "records", "byte_count") == [(1, 8)]


def test_multipart_file_has_single_preamble(slicing_spark, tmp_path):
    products_df = slicing_spark.range(10, 35).selectExpr(
        "'A' as area", "'D' as device_id", "string(id) as product_code"
    )
    lines_df = exports.number_records(exports.result_purge_records(products_df))
    parts_df = exports.pack_parts(lines_df, part_records=2).withColumnRenamed(
        "file_name", "path"
    )
    publish_files(parts_df, str(tmp_path))
    expected = to_csv_bytes(*(f"SFD003,3,01,,{code},,,,," for code in range(10, 35)))
    assert parts_df.count() == 13 and files_under(tmp_path) == {"SFD003.csv": expected}


def test_clear_markers_close_their_orders_and_are_published_once(plant):
    site = plant(
        devices=[{}, {"device_id": "D2", "device_family": "smd"}],
        work_orders=[
            {"order_type": 115},
            {"order_type": 111, "device_id": "D2"},
            {"order_type": 11},
        ],
    )
    site.run(clear.clear_datasets_txt)
    assert site.take_outbox() == {"A1/D1/HST0123.TXT": b"CS", "A1/D2/HST0121.TXT": b""}
    assert site.stored("work_orders", "order_id", "order_status") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]
    assert site.run(clear.clear_datasets_txt).isEmpty() and site.take_outbox() == {}


def test_read_backs_are_requested_and_compared_using_custom_layout(plant):
    site = plant(products=[PORK])
    site.land(1, "DEV0321.TXT", "CS,stale,1,1,000111\r\n")
    site.land(
        2,
        "DEV0321.TXT",
        "CS,a,90,1,000111\r\nCS,b,80,1,000111\r\nCS,c,90,0,000111\r\nCS",
    )
    comparison_df = site.run(
        read_back_products,
        landing_dir=site.landing,
        request_from=[("A1", "D7")],
        layout={
            "product_name": 2,
            "unit_price": 3,
            "pricing_mode": 4,
            "product_code": 5,
        },
    )
    assert [finding for _, finding in values(comparison_df, "line_no", "finding")] == [
        "same",
        "price_differs",
        "mode_differs",
        "not_in_master",
    ]
    assert site.take_outbox() == {"A1/D7/HST0221.TXT": b""}
    assert site.stored("products_snapshots", "file_id") == [2] * 4
