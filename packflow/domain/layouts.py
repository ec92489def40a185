"""Record layouts of the files that devices write and read."""

from typing import NamedTuple

BY_WEIGHT, PER_PACK = "0", "1"
PRICE_UNIT_GRAMS = 1000

TXT_RECORD_TAG = "CS"
CSV_PREAMBLE = "\ufeff\n"


class Field(NamedTuple):
    """A fixed-width field, with its width in characters and its parsed data type."""

    name: str
    width: int
    kind: str = "text"


# Layout of the 128-character result record from txt and smd devices, in field order.
TXT_RESULT = (
    Field("shift_no", 2, "int"),
    Field("product_code", 6),
    Field("machine_no", 2),
    Field("store_code", 6),
    Field("unit_price", 5, "bigint"),
    Field("unit_cost", 4, "bigint"),
    Field("close_flag", 1),
    Field("opening", 3),
    Field("actual_qty", 4, "bigint"),
    Field("actual_weight", 8, "bigint"),
    Field("pricing_mode", 1),
    Field("special_price_flag", 1),
    Field("actual_amount", 8, "bigint"),
    Field("process_date", 6, "date"),
    Field("process_flag", 1),
    Field("department_no", 3),
    Field("barcode", 8),
    Field("result_flag", 1),
    Field("special_price", 5, "bigint"),
    Field("instructed_qty", 4, "bigint"),
    Field("process_hour", 2, "int"),
    Field("expiry_date", 6, "date"),
    Field("expiry_hour", 2, "int"),
    Field("label_start", 6, "time"),
    Field("label_end", 6, "time"),
    Field("fixed_price_flag", 1),
    Field("discount_mode", 1),
    Field("calculated_weight", 8, "bigint"),
    Field("label_weight", 8, "bigint"),
    Field("remaining_qty", 4, "bigint"),
    Field("serial_no", 4),
    Field("system_type", 1),
)

# 1-based positions of the known fields, used when parsing comma-separated records.
CSV_RESULT_WIDTH = 36
CSV_RESULT = {
    "shift_no": 2,
    "product_code": 3,
    "machine_no": 4,
    "store_code": 5,
    "process_date": 6,
    "pricing_mode": 7,
    "unit_price": 8,
    "actual_qty": 9,
    "actual_weight": 10,
    "actual_amount": 11,
    "label_start": 12,
    "label_end": 13,
}
TXT_PRODUCT_FIELDS = {
    "product_code": 2,
    "pricing_mode": 3,
    "unit_price": 4,
    "product_name": 5,
}
TXT_STORE_FIELDS = {"store_code": 2, "store_seq": 3, "store_name": 4}
TXT_LABEL_FIELDS = {"text_code": 2, "label_text": 3}
TXT_INSTRUCTION_FIELDS = {
    "shift_no": 2,
    "product_code": 3,
    "store_code": 4,
    "unit_price": 5,
    "special_price": 7,
    "qty": 8,
    "process_date": 19,
}
CSV_INSTRUCTION_FIELDS = {
    "action": 2,
    "product_code": 4,
    "shift_no": 5,
    "run_no": 6,
    "process_date": 9,
    "store_code": 10,
    "pricing_mode": 15,
    "qty": 16,
    "weight_price": 17,
    "pack_price": 18,
}
CSV_PRODUCT_FIELDS = {
    "action": 2,
    "product_code": 4,
    "pricing_mode": 64,
    "weight_price": 65,
    "pack_price": 66,
}

# Output record templates. Each placeholder in braces is filled from the column of that name;
# everything else is a literal that the devices expect.
TXT_INSTRUCTION = (
    "CS,{shift_no},{product_code},{store_code},{unit_price},{unit_cost},{special_price},{qty},"
    "DD,DDDD,DDDD,{pricing_mode},0,0,,0,03,20{product_code}0000,{process_date},{shelf_days},"
    "0,,,0,,,,,,,"
)
TXT_PRODUCT = "CS,{product_code},{pricing_mode},{unit_price},{product_name},"
TXT_STORE = "CS,{store_code},{store_seq},{store_name},"
TXT_LABEL = "CS,{text_code},{label_text},"
TXT_OFFSET = "CS,{start_position},"
CSV_INSTRUCTION = (
    "SFD001,{action},4,{product_code},{shift_text},{run_no},{product_code},{delivery_date},"
    "{process_date},{store_code},1,{store_seq},1,1,{pricing_mode},{qty},{weight_price},"
    "{pack_price},0,0,0,0,0,1,2,20,{product_code},1"
)
CSV_PRODUCT = (
    "SFM001,{action},4,{product_code},{nominal_weight},7,0,0,1,08,14,1,3,1,4,,,,0,6,1,0,0,0,0,0,"
    "1,2,1,,1,1,{shelf_days},1,0000,{shelf_days},2,,1,1,2,1,,1,1,{shelf_days},1,1200,{shelf_days},"
    "2,,2,1,2,20,{product_code},1,,,0,0,0,,{pricing_mode},{weight_price},{pack_price},"
    "0,2,0,0,0,0,0,0,,,,0,,,,,,,{label}"
)
CSV_PRODUCT_LABEL = "{product_name}＞產地：{origin}＞保存條件：{storage}"
CSV_STORE = (
    "SFM002,{action},{store_code},{store_name},{store_note},1,{store_seq},{route_code},"
    "1,1,3,3,1,1,0,0,0,0,0,0,,,,,{label_a},{label_b}"
)
CSV_LABEL = "{file_key},{action},{text_code},{label_text}"
CSV_SHIFT = "SFM007,{action},{text_code},1,{label_text}"
CSV_TRAY = "SFM008,{action},{group_code},{text_code},{label_text}"
CSV_RESULT_REQUEST = "SFD002,2,00,,,,,,,"
CSV_RESULT_PURGE = "SFD003,3,01,,{product_code},,,,,"

TRAY_TEXT_LENGTH = 10

# Label text kinds included in each file.
LABEL_KINDS = {
    "HST0027.TXT": ("message",),
    "HST0029.TXT": ("origin", "additive"),
    "HST0030.TXT": ("advert",),
    "HST0031.TXT": ("storage",),
    "HST0032.TXT": ("tray",),
    "HST0033.TXT": ("shift",),
    "SFM005.csv": ("origin", "additive"),
    "SFM006.csv": ("storage",),
    "SFM007.csv": ("shift",),
    "SFM008.csv": ("tray",),
    "SFM009.csv": ("advert",),
}

# Error codes in an acknowledgement that do not fail the file.
ALREADY_PRODUCED = "400040"
DELETE_TARGET_NOT_FOUND = "500030"
ALREADY_REGISTERED = "500050"
NOT_IN_MASTER = "500060"
TOLERATED_CODES = (
    ALREADY_PRODUCED,
    DELETE_TARGET_NOT_FOUND,
    ALREADY_REGISTERED,
    NOT_IN_MASTER,
)
