"""Generate small random edge-case tables that satisfy key constraints but few others.

Values are drawn from small pools, so ties, duplicates, nulls and boundary values are frequent.
All names and malformed text are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from operator import itemgetter

from packflow.domain.routing import ORDER_TYPES
from packflow.domain.schemas import INSTRUCTION_KEY
from tests.support import ack, make_pull, result_line, sent_file

_DEVICES = [
    ("A1", "D1", "txt", 1),
    ("A1", "D2", "csv", 2),
    ("../up", "_d/3 *", "smd", 2),
    ("區~+%41", "D1", "csv", 1),
    ("A1", "", "smd", 1),
    ("A2", "old", "txt", 3),
    ("A2", "odd", "xml", 1),
]
_TIMESTAMPS = [
    datetime(2024, 2, 16, 8, 58),
    datetime(2024, 2, 19),
    datetime(2024, 2, 19, 8, 58),
    datetime(2024, 3, 1),
    datetime(2024, 3, 3, 23),
    datetime(2024, 3, 4),
    datetime(2024, 3, 10, 2, 30),
]
_OFFSETS = [0, 0, 0, 0.5, 1, 30, 30.5, 120, 120.5, 300, 301]
_TEXTS = [
    None,
    "",
    "plain",
    "plain",
    "\u3000pad\t",
    'say "hi"',
    "🍖" * 11 + ",",
    "tail\n",
]
_PRODUCTS = ["000001", "000002", "000003", "000004", "999999"]
_STORES = ["000010", "000020", "000030", "888888"]
_NUMBERS = ["1", "01", "2", "5", "5", "", " 2", "-1", "+3", "２", "1.0", "1234567890"]
_CLOCK_TIMES = [
    "085800",
    "085800",
    "085959",
    "090000",
    "090459",
    "090500",
    "235959",
    "000001",
    "240000",
]
_MESSAGES = [
    "x (400040)",
    "(500030)(1)",
    "500050)",
    "a) (500060)",
    "（500060）",
    "(7)",
    "()",
    "none",
]
_KINDS = [
    "origin",
    "additive",
    "storage",
    "shift",
    "tray",
    "tray_group",
    "advert",
    "message",
]


class _RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def device(self) -> dict:
        area, device_id, *_ = self.choice(
            [*_DEVICES[:4] * 4, *_DEVICES, ("A9", "unlisted")]
        )
        return {"area": area, "device_id": device_id}

    def batch(self, *extra_order_nos) -> dict:
        return {
            **self.device(),
            "order_no": self.pick("B1", "B1", "B1", "B/2", *extra_order_nos),
        }

    def moment(self) -> datetime:
        return self.choice(_TIMESTAMPS) + timedelta(seconds=self.choice(_OFFSETS))

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def record(self, fields: list[str]) -> str:
        return ",".join(
            fields[: self.pick(*[len(fields)] * 5, self.randint(1, len(fields)))]
        )

    def file_text(self, lines: list[str]) -> str:
        eol = self.pick("\n", "\r\n")
        body = eol.join(
            [*self.pick([], [""], ["header"]), *lines, *self.pick([], [""], lines[:1])]
        )
        return self.pick("", "\ufeff") + body + self.pick("", eol)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    changes = [
        _generate_change(rng, index) for index in rng.sample(range(1, 2000), 700)
    ]
    events = [_generate_event(rng, index) for index in rng.sample(range(1, 2000), 700)]
    staged = [_generate_staged_instruction(rng) for _ in range(400)]
    collect_orders = [
        dict(_generate_order(rng), order_type=rng.pick(20, 120)) for _ in range(25)
    ]
    staged_key = itemgetter("tier", *INSTRUCTION_KEY)
    tables = {
        "devices": _generate_devices(rng),
        "workspace_status": [rng.batch("B5", "B5", "B5", None) for _ in range(7)],
        "work_orders": [*collect_orders, *(_generate_order(rng) for _ in range(500))],
        "products": [_generate_product(rng, code) for code in _PRODUCTS[:-1]],
        "stores": [_store(rng, code) for code in _STORES[:-1]],
        "label_texts": [
            {"text_kind": kind, "text_code": code, "label_text": rng.choice(_TEXTS)}
            for kind in _KINDS
            for code in rng.sample([1, 2, 10, 11], 3)
        ],
        "instruction_changes": changes + rng.sample(changes, 40),
        "staged_instructions": list({staged_key(row): row for row in staged}.values()),
        "result_lines": _generate_pulls(rng),
        "exchange_files": _generate_files(rng),
        "transfer_events": events + rng.sample(events, 40),
        "log_lines": _generate_logs(rng),
        "read_back_files": [_generate_read_back(rng) for _ in range(50)],
    }
    tables["exchange_files"] += [
        file for n in range(600, 620) for file in _generate_rejection(rng, n)
    ]
    return tables


def _generate_devices(rng: _RandomDataGenerator) -> list[dict]:
    extra_devices = [
        ("A1", "D1", "csv", None),
        ("A1", "D2", "smd", 1),
        ("A3", "idle", "txt", 1),
    ]
    columns = ("area", "device_id", "device_family", "device_version")
    return [
        dict(zip(columns, row), address=rng.pick(None, *"abcdef"))
        for row in _DEVICES + extra_devices
    ]


def _generate_order(rng: _RandomDataGenerator) -> dict:
    return {
        **rng.batch("B3", None),
        "order_type": rng.pick(*ORDER_TYPES, 10, 21, 99),
        "guid": rng.pick(None, "g1", "g2", "G2"),
        "order_status": rng.pick(0, 1, 1, 1, 2, 3, 3),
        "memo": rng.pick(None, "", "a^b\nc"),
        "created_at": rng.moment(),
    }


def _generate_product(rng: _RandomDataGenerator, code: str) -> dict:
    return {
        "product_code": code,
        "product_name": rng.choice(_TEXTS),
        "pricing_mode": rng.pick("0", "1", "2", None),
        **{
            name: rng.pick(None, 2, 5)
            for name in ("unit_price", "unit_cost", "shelf_days")
        },
        **{name: rng.pick(None, 1, 10, 77) for name in ("origin_code", "storage_code")},
        "nominal_weight": rng.pick(None, 0, 400, 400),
    }


def _store(rng: _RandomDataGenerator, code: str) -> dict:
    text_columns = ("store_name", "store_note", "route_code", "label_a", "label_b")
    return {
        "store_code": code,
        "store_seq": rng.pick(None, 2, 2, 10),
        **{name: rng.choice(_TEXTS[:6] * 3 + _TEXTS) for name in text_columns},
    }


def _generate_instruction(rng: _RandomDataGenerator) -> dict:
    return {
        **rng.batch("B5"),
        "shift_no": rng.pick(1, 1, 1, 10),
        "product_code": rng.choice(_PRODUCTS),
        "store_code": rng.choice(_STORES),
        "run_no": rng.pick(1, 1, 1, None),
        "process_date": rng.pick(*[date(2024, 2, 19)] * 4, date(2024, 2, 29), None),
        "qty": rng.pick(2, 2, 2, 5, 0, -1, None),
        "unit_price": rng.pick(5, 5, 5, 2, None),
        "special_price": None,
    }


def _generate_change(rng: _RandomDataGenerator, change_id: int) -> dict:
    action = rng.pick(1, 1, 2, 2, 3, 7)
    changed_at = rng.moment()
    return dict(
        _generate_instruction(rng),
        change_id=change_id,
        action_code=action,
        changed_at=changed_at,
    )


def _generate_staged_instruction(rng: _RandomDataGenerator) -> dict:
    return {
        **_generate_instruction(rng),
        "tier": rng.pick("device", "device", "downstream"),
        "send_state": rng.pick("new", "sent", "sent", "ok", "rejected", None),
        "file_id": rng.pick(None, *range(1, 120)),
    }


def _generate_event(rng: _RandomDataGenerator, event_id: int) -> dict:
    return {
        **rng.device(),
        "event_id": event_id,
        "file_key": rng.pick("HST0023", "SFD001"),
        "event_kind": rng.pick(
            "request", "reply", "sent", "marker_seen", "marker_gone", "other"
        ),
        "event_at": rng.moment(),
        "file_id": rng.pick(None, *range(1, 60)),
    }


def _generate_pulls(rng: _RandomDataGenerator) -> list[dict]:
    line_pool = [
        result_line(
            shift_no=rng.pick(1, 1, 1, 10, " 1"),
            product_code=rng.choice(_PRODUCTS),
            machine_no=rng.pick("01", "01", "機🍖"),
            store_code=rng.choice(_STORES),
            unit_price=rng.pick(2, 5, 5, "+0005"),
            unit_cost=rng.pick(1, 9, "    "),
            actual_qty=rng.pick(0, 2, 2, 3, "-002"),
            actual_weight=rng.pick(0, 799, 1600, 2400, "0000８000"),
            pricing_mode=rng.pick("0", "0", "1", " "),
            actual_amount=rng.pick(4, 6, 10, 10, "000010.0"),
            process_date=rng.pick(
                *["240219"] * 4, "240229", "240310", "230229", "000000"
            ),
            expiry_date=rng.pick("240221", "240224", "991231", "24022 "),
            label_start=rng.choice(_CLOCK_TIMES),
            label_end=rng.choice(_CLOCK_TIMES[:6] * 3 + _CLOCK_TIMES + ["023000"]),
        )
        for _ in range(70)
    ]
    rows = []
    for pull_id in range(1, 90):
        lines = [
            rng.choice(line_pool) + rng.pick("", "", "more")
            for _ in range(rng.randint(1, 14))
        ]
        lines += rng.pick(*[[]] * 5, lines[:2], lines[:2], [""], ["é" * 127])
        common_fields = dict(rng.batch(None), order_id=rng.pick(None, *range(1, 60)))
        rows += make_pull(pull_id, *lines, **common_fields, loaded_at=rng.moment())
    return rows


def _generate_files(rng: _RandomDataGenerator) -> list[dict]:
    def pick_number() -> str:
        return rng.choice(_NUMBERS)

    def pick_date() -> str:
        return rng.pick("20240219", "20240219", "20240229", "20230229", "240219", "")

    def pick_codes() -> list[str]:
        return [rng.choice(_PRODUCTS), rng.choice(_STORES)]

    def make_csv_result() -> list[str]:
        product, store = pick_codes()
        counts = [pick_number() for _ in range(4)]
        times = rng.choices(_CLOCK_TIMES, k=2)
        fields = [
            "RFD100",
            pick_number(),
            product,
            rng.pick("01", ""),
            store,
            pick_date(),
            rng.pick(*"01"),
        ]
        return [*fields, *counts, *times, *['"'] * rng.pick(*[23] * 12, 24)]

    def make_txt_instruction(_: str) -> list[str]:
        shift = rng.pick("1", "1", "01", "x")
        return [
            "CS",
            shift,
            *pick_codes(),
            *(pick_number() for _ in range(14)),
            pick_date(),
        ]

    def make_csv_instruction(tag: str) -> list[str]:
        product, store = pick_codes()
        fields = [
            tag,
            rng.pick(*"223"),
            "4",
            product,
            pick_number(),
            "1",
            product,
            pick_date(),
            pick_date(),
            store,
        ]
        return [
            *fields,
            *"1111",
            rng.pick(*"012"),
            pick_number(),
            pick_number(),
            pick_number(),
        ]

    def make_csv_master(tag: str) -> list[str]:
        fields = [
            tag,
            rng.pick("2", "2", "3", " 3"),
            rng.pick(*"12"),
            rng.choice(_PRODUCTS),
        ]
        return [*fields, *[""] * 59, rng.pick(*"012"), pick_number(), pick_number()]

    def make_txt_master(_: str) -> list[str]:
        return [
            "CS",
            rng.choice(_PRODUCTS),
            rng.pick("0", "1", ""),
            pick_number(),
            " name",
            "",
        ]

    def make_ack(tag: str) -> list[str]:
        tag = rng.pick(*[tag.removesuffix("_ANS")] * 8, "RXX")
        return [
            tag,
            rng.pick(*"9990"),
            pick_number(),
            rng.choice(_MESSAGES),
            pick_number(),
        ]

    results = [make_csv_result() for _ in range(40)]
    file_specs = [
        ("received", ["RFD100.csv"], lambda _: rng.choice(results)),
        ("received", ["RFD001_ANS.csv", "RFM001_ANS.csv", "RFM008_ANS.csv"], make_ack),
        ("received", ["RFD001_ANS.csv"], make_ack),
        ("received", ["DEV0321.TXT"], make_txt_master),
        ("received", ["DEV0323.TXT"], make_txt_instruction),
        ("sent", ["HST0023.TXT", "HST0025.TXT"], make_txt_instruction),
        ("sent", ["SFD001.csv"], make_csv_instruction),
        (
            "sent",
            ["SFM001.csv"] * 2 + ["SFM002.csv", "SFM008.csv", "SFD002.csv"],
            make_csv_master,
        ),
        (
            "sent",
            ["HST0021.TXT"] * 8 + ["HST0121.TXT", "HST0123.TXT", "HST0125.TXT"],
            make_txt_master,
        ),
    ]
    files = []
    for direction, names, make_fields in rng.choices(file_specs, k=450):
        name = rng.choice(names)
        lines = rng.some(lambda: rng.record(make_fields(name.split(".")[0])), 7)
        files.append(
            {
                **rng.batch(None),
                "order_id": rng.pick(None, *range(1, rng.pick(40, 500))),
                "direction": rng.pick(*[direction] * 18, "sent", "received", "../lost"),
                "file_name": name + rng.pick(*[""] * 15, ".tmp", ".TMP"),
                "saved_at": rng.moment(),
                "file_text": rng.file_text(lines),
            }
        )
    return files


def _generate_rejection(rng: _RandomDataGenerator, order_id: int) -> list[dict]:
    file_type = rng.pick(1, 2, 6)
    common_fields = dict(rng.batch("B7", None), saved_at=rng.moment())
    records = "".join(
        f"SFM00{file_type},2,{code},{code}\n" for code in (order_id, rng.pick("", "r"))
    )
    return [
        sent_file(f"SFM00{file_type}.csv", records, order_id=order_id, **common_fields),
        ack(f"RFM00{file_type}", "9,1,full,", order_id=order_id, **common_fields),
    ]


def _generate_read_back(rng: _RandomDataGenerator) -> dict:
    def make_line() -> str:
        code = rng.pick(*_STORES, "1", "01", "10", "")
        third_field = rng.pick(*_NUMBERS, "plain", "10")
        return rng.record(
            ["CS", code, third_field, rng.pick("plain", "", " plain"), ""]
        )

    return {
        **rng.device(),
        "file_name": rng.pick(
            "DEV0322.TXT", "DEV0329.TXT", "DEV0333.TXT", "DEV0322.TXT.tmp"
        ),
        "saved_at": rng.moment(),
        "file_text": rng.pick("", *[rng.file_text(rng.some(make_line, 12))] * 4),
    }


def _generate_logs(rng: _RandomDataGenerator) -> list[dict]:
    def make_line() -> str:
        log_time = rng.pick(
            "11:59:59", "12:00:00", "12:00:00", "02:30:00", "24:00:00", "1:00:00"
        )
        device = rng.pick("D1", "D2")
        elapsed_text = f"{rng.pick('', '並等待消失. ')}共花費:{rng.choice(_NUMBERS)} 秒"
        return rng.pick(
            f"{log_time}^^^enter^arguments: A1,{device},{rng.pick('', '', '', '15,')}",
            f"{log_time}^A1^{device}^send^ 下傳 {rng.pick('a.TXT', 'a^b', 'a b')} {elapsed_text}",
            f"{log_time}^A1^{device}^send^ 下傳 a.TXT {elapsed_text}",
            f"{log_time}^A1^{device}^{rng.pick('', 'fetch')}^ERROR: x^y",
            f"{log_time}^only^three^carets",
            rng.pick("", "   at Some.Frame()"),
        )

    rows = []
    for log_id in range(1, 13):
        log_date = rng.pick(date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 10))
        line_numbers = range(1, rng.pick(2, 50, 50), rng.pick(1, 1, 1, 2))
        rows += [
            dict(log_id=log_id, line_no=n, log_date=log_date, raw_line=make_line())
            for n in line_numbers
        ]
    return rows
