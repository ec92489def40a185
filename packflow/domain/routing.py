"""Order types, their priorities, and the files that each one exchanges with a device."""

from collections.abc import Iterator
from typing import NamedTuple

TEXT_FAMILIES = ("txt", "smd")
FAMILIES = (*TEXT_FAMILIES, "csv")
VERSIONS = (1, 2)

NOT_STAGED, PENDING, DONE, FAILED = 0, 1, 2, 3
OPEN_STATUSES = (NOT_STAGED, PENDING)
MEMO_LENGTH = 200

START_BATCH, END_BATCH = 10, 21
COLLECT, COLLECT_AND_PURGE = 20, 120
SEND_PRODUCTS = 11
SEND_STORES = 12
SEND_ADDITIVES = 13
SEND_LABELS = 14
SEND_INSTRUCTIONS = 15
CLEAR_PRODUCTS = 111
CLEAR_STORES = 112
CLEAR_ADDITIVES = 113
CLEAR_SHIFTS, CLEAR_INSTRUCTIONS = 114, 115

MASTER_TYPES = (SEND_PRODUCTS, SEND_STORES, SEND_ADDITIVES, SEND_LABELS)
SEND_TYPES = (*MASTER_TYPES, SEND_INSTRUCTIONS)
CLEAR_TYPES = (
    CLEAR_PRODUCTS,
    CLEAR_STORES,
    CLEAR_ADDITIVES,
    CLEAR_SHIFTS,
    CLEAR_INSTRUCTIONS,
)


class OrderType(NamedTuple):
    """An order type's priority (1 runs first) and its file keys, in send order."""

    priority: int
    txt: tuple[str, ...] = ()
    csv: tuple[str, ...] = ()


# Order types and file keys defined by the host-device protocol.
ORDER_TYPES = {
    COLLECT: OrderType(1, ("HST0124", "HST0201"), ("SFD002",)),
    COLLECT_AND_PURGE: OrderType(
        2, ("HST0124", "HST0201", "HST0125"), ("SFD002", "SFD003")
    ),
    CLEAR_PRODUCTS: OrderType(3, ("HST0121",), ("SFM001",)),
    CLEAR_STORES: OrderType(3, ("HST0122",), ("SFM002",)),
    CLEAR_ADDITIVES: OrderType(3, ("HST0129",), ("SFM005",)),
    CLEAR_SHIFTS: OrderType(3, ("HST0133",), ("SFM007",)),
    CLEAR_INSTRUCTIONS: OrderType(3, ("HST0123",), ("SFD001",)),
    START_BATCH: OrderType(4),
    SEND_PRODUCTS: OrderType(5, ("HST0021",), ("SFM001",)),
    SEND_STORES: OrderType(5, ("HST0022",), ("SFM002",)),
    SEND_ADDITIVES: OrderType(5, ("HST0029",), ("SFM005",)),
    SEND_LABELS: OrderType(
        5,
        ("HST0031", "HST0033", "HST0032", "HST0030"),
        ("SFM006", "SFM007", "SFM008", "SFM009"),
    ),
    SEND_INSTRUCTIONS: OrderType(6, ("HST0023",), ("SFD001",)),
    END_BATCH: OrderType(7),
}

# Overrides of the txt file keys above for smd and version 2 devices.
SMD_KEYS = {
    COLLECT_AND_PURGE: ("HST0125",),
    SEND_LABELS: (*ORDER_TYPES[SEND_LABELS].txt, "HST0027"),
}
VERSION_2_KEYS = {"HST0023": "HST0025"}

OFFSET_FILE = "HST0124.TXT"
TRIGGER_FILE = "HST0201.TXT"
TXT_RESULT_FILE = "DEV0301.TXT"
CSV_REQUEST_FILE = "SFD002.csv"
CSV_RESULT_FILE = "RFD100.csv"
TXT_PURGE_FILE = "HST0125.TXT"
CSV_PURGE_FILE = "SFD003.csv"
TXT_INSTRUCTION_FILES = ("HST0023.TXT", "HST0025.TXT")
CSV_INSTRUCTION_FILE = "SFD001.csv"
ACK_SUFFIX = "_ANS.csv"


class TextDataset(NamedTuple):
    """The files used to load, clear and read back one dataset on a text device."""

    data_files: tuple[str, ...]
    clear_file: str
    read_back_request: str
    read_back_reply: str


TEXT_DATASETS = {
    "products": TextDataset(
        ("HST0021.TXT",), "HST0121.TXT", "HST0221.TXT", "DEV0321.TXT"
    ),
    "stores": TextDataset(
        ("HST0022.TXT",), "HST0122.TXT", "HST0222.TXT", "DEV0322.TXT"
    ),
    "additives": TextDataset(
        ("HST0029.TXT",), "HST0129.TXT", "HST0229.TXT", "DEV0329.TXT"
    ),
    "shifts": TextDataset(
        ("HST0033.TXT",), "HST0133.TXT", "HST0233.TXT", "DEV0333.TXT"
    ),
    "instructions": TextDataset(
        TXT_INSTRUCTION_FILES, "HST0123.TXT", "HST0223.TXT", "DEV0323.TXT"
    ),
}


class Route(NamedTuple):
    """An order's outbound file and the response file that confirms the device processed it."""

    device_family: str
    device_version: int
    order_type: int
    file_seq: int
    file_name: str
    awaited_file: str | None


def routes() -> Iterator[Route]:
    """Yield a route for each file of each order type, per supported device family and version."""
    for family in FAMILIES:
        for version in VERSIONS:
            for order_type in ORDER_TYPES:
                for seq, key in enumerate(
                    _file_keys(family, version, order_type), start=1
                ):
                    file_name = f"{key}.csv" if family == "csv" else f"{key}.TXT"
                    yield Route(
                        family,
                        version,
                        order_type,
                        seq,
                        file_name,
                        _expected_ack_file(key),
                    )


def _file_keys(family: str, version: int, order_type: int) -> list[str]:
    spec = ORDER_TYPES[order_type]
    keys_by_family = {
        "csv": spec.csv,
        "txt": spec.txt,
        "smd": SMD_KEYS.get(order_type, spec.txt),
    }
    overrides = VERSION_2_KEYS if version == 2 else {}
    return [overrides.get(key, key) for key in keys_by_family[family]]


def _expected_ack_file(key: str) -> str | None:
    if key == "HST0201":
        return TXT_RESULT_FILE
    if key == "SFD002":
        return CSV_RESULT_FILE
    if key.startswith("SF"):
        return f"R{key[1:]}{ACK_SUFFIX}"
    return f"{key}.DEV" if key.startswith("HST00") else None


EXPECTED_ACK_FILES = {
    route.file_name: route.awaited_file for route in routes() if route.awaited_file
}
