"""Input table schemas and join keys."""

DEVICE_KEY = ["area", "device_id"]
MACHINE_KEY = [*DEVICE_KEY, "machine_no"]
BATCH_KEY = [*DEVICE_KEY, "order_no"]
DEVICE_FILE_KEY = [*DEVICE_KEY, "file_name"]
INSTRUCTION_KEY = [*BATCH_KEY, "shift_no", "product_code", "store_code"]
# Devices do not track batches, so they identify instructions by these columns only.
DEVICE_INSTRUCTION_KEY = [*DEVICE_KEY, "shift_no", "product_code", "store_code"]
INSTRUCTION_VALUES = ["run_no", "process_date", "qty", "unit_price", "special_price"]

# Sort keys, oldest first. Each ends with an id as a tiebreaker.
CHANGE_ORDER = ["changed_at", "change_id"]
FILE_ORDER = ["saved_at", "file_id"]

# Action codes used in the host's change feed and in records sent to CSV devices.
ADD, CHANGE, DELETE = 1, 2, 3

_INSTRUCTION_SCHEMA = (
    "area string, device_id string, order_no string, shift_no int, product_code string, "
    "store_code string, run_no int, process_date date, qty int, unit_price int, special_price int"
)

TABLE_SCHEMAS = {
    "devices": (
        "device_row bigint, area string, device_id string, device_family string, "
        "address string, device_version int"
    ),
    "workspace_status": "status_row bigint, area string, device_id string, order_no string",
    "work_orders": (
        "order_id bigint, area string, device_id string, order_no string, order_type int, "
        "guid string, order_status int, memo string, created_at timestamp_ntz"
    ),
    "products": (
        "product_code string, product_name string, pricing_mode string, unit_price int, "
        "unit_cost int, nominal_weight int, shelf_days int, origin_code int, storage_code int"
    ),
    "stores": (
        "store_code string, store_name string, store_note string, store_seq int, "
        "route_code string, label_a string, label_b string"
    ),
    "label_texts": "text_kind string, text_code int, label_text string",
    "instruction_changes": (
        f"change_id bigint, {_INSTRUCTION_SCHEMA}, action_code int, changed_at timestamp_ntz"
    ),
    "staged_instructions": f"tier string, {_INSTRUCTION_SCHEMA}, send_state string, file_id bigint",
    "result_lines": (
        "pull_id bigint, line_no int, area string, device_id string, order_id bigint, "
        "order_no string, loaded_at timestamp_ntz, raw_line string"
    ),
    "exchange_files": (
        "file_id bigint, area string, device_id string, order_id bigint, order_no string, "
        "direction string, file_name string, saved_at timestamp_ntz, file_text string"
    ),
    "transfer_events": (
        "event_id bigint, area string, device_id string, file_key string, event_kind string, "
        "event_at timestamp_ntz, file_id bigint"
    ),
    "log_lines": "log_id bigint, line_no int, log_date date, raw_line string",
    "read_back_files": (
        "read_back_id bigint, area string, device_id string, file_name string, "
        "saved_at timestamp_ntz, file_text string"
    ),
}
