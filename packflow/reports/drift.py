"""Detect drift between the host and the devices or their staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    explode,
    lit,
    size,
    struct,
    when,
)

from packflow.domain import layouts
from packflow.domain.routing import TEXT_DATASETS
from packflow.domain.schemas import (
    ADD,
    BATCH_KEY,
    CHANGE,
    CHANGE_ORDER,
    DELETE,
    DEVICE_KEY,
    FILE_ORDER,
    INSTRUCTION_KEY,
    INSTRUCTION_VALUES,
)
from packflow.functions.text import field_at, lookup, number
from packflow.operators.files import received, parse_tagged_records
from packflow.operators.instructions import (
    current_instructions,
    in_tier,
    filter_by_batches,
)
from packflow.operators.keyed import last_per_key, snapshot_diff
from packflow.operators.ordered import previous_non_null, scan_groups
from packflow.session import scratch_table
from packflow.sources.digests import MASTER_RECORDS
from packflow.sources.production import read_txt_results
from packflow.warehouse import Warehouse

_FINDING_BY_CHANGE_TYPE = {
    "added": "device_only",
    "removed": "host_only",
    "unchanged": "same",
    "changed": "differs",
}


def unconfirmed_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return host instructions whose current values no device has confirmed, with the reason."""
    warehouse = Warehouse.open(spark, data_dir)
    values = struct(*INSTRUCTION_VALUES)
    staged = warehouse.table("staged_instructions").filter(in_tier())
    staged = staged.select(*INSTRUCTION_KEY, values.alias("staged"), "send_state")
    state = col("send_state")
    reason = (
        when(col("staged").isNull(), "not_staged")
        .when(col("staged") != values, "content_changed")
        .when(state == "ok", None)
        .when(state == "rejected", "rejected")
        .when(state == "sent", "awaiting_answer")
        .otherwise("not_sent")
    )
    return (
        current_instructions(warehouse.table("instruction_changes"))
        .join(staged, INSTRUCTION_KEY, "left")
        .select(*INSTRUCTION_KEY, "change_id", "qty", reason.alias("reason"))
        .dropna(subset="reason")
    )


def precheck_instruction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that a device would reject with a non-fatal fault, one row per fault."""
    warehouse = Warehouse.open(spark, data_dir)
    feed = warehouse.table("instruction_changes")
    action = col("action_code")
    prev_action = col("previous_action")
    changes = scan_groups(
        feed.select(*INSTRUCTION_KEY, *CHANGE_ORDER, "action_code").distinct(),
        INSTRUCTION_KEY,
        CHANGE_ORDER,
        weigh=feed.select(*INSTRUCTION_KEY),
        previous_action=previous_non_null(action),
    )
    production_starts = (
        read_txt_results(
            warehouse, "shift_no", "product_code", "store_code", "started_at"
        )
        .groupBy(*INSTRUCTION_KEY)
        .agg(F.min("started_at").alias("started_at"))
    )
    enriched = changes.join(production_starts, INSTRUCTION_KEY, "left")
    for master_table, key_col in (
        ("products", "product_code"),
        ("stores", "store_code"),
    ):
        codes = warehouse.table(master_table).select(
            key_col, lit(True).alias(f"in_{master_table}")
        )
        enriched = enriched.join(codes, key_col, "left")
    has_started = col("started_at") <= col("changed_at")
    fault_conditions = {
        layouts.ALREADY_PRODUCED: action.isin(CHANGE, DELETE) & has_started,
        layouts.DELETE_TARGET_NOT_FOUND: (action == DELETE)
        & (prev_action.isNull() | (prev_action == DELETE)),
        layouts.ALREADY_REGISTERED: (action == ADD) & (prev_action != DELETE),
        layouts.NOT_IN_MASTER: col("in_products").isNull() | col("in_stores").isNull(),
    }
    fault_codes = array(
        *(when(condition, code) for code, condition in fault_conditions.items())
    )
    return enriched.select(
        "change_id",
        explode(fault_codes).alias("fault_code"),
        *INSTRUCTION_KEY,
        "action_code",
    ).dropna(subset="fault_code")


def diff_host_against_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's latest read-back with the host's instructions for the same batch."""
    warehouse = Warehouse.open(spark, data_dir)
    positions = layouts.TXT_INSTRUCTION_FIELDS
    read_backs = (
        warehouse.table("exchange_files")
        .filter(received(TEXT_DATASETS["instructions"].read_back_reply))
        .dropna(subset="order_no")
        .select(*BATCH_KEY, *FILE_ORDER, "file_text")
    )
    latest_read_backs = scratch_table(last_per_key(read_backs, DEVICE_KEY, FILE_ORDER))
    code_cols = ("product_code", "store_code")
    numeric_cols = ("shift_no", "qty", "unit_price")
    records = (
        parse_tagged_records(latest_read_backs, layouts.TXT_RECORD_TAG)
        .filter(size("fields") >= positions["qty"])
        .select(
            *BATCH_KEY,
            "line_no",
            *(field_at(positions[name]).alias(name) for name in code_cols),
            *(number(field_at(positions[name])).alias(name) for name in numeric_cols),
        )
        .dropna(subset="shift_no")
    )
    value_cols = ["qty", "unit_price"]
    on_device = last_per_key(records, INSTRUCTION_KEY, ["line_no"])
    current = current_instructions(warehouse.table("instruction_changes"), value_cols)
    on_host = filter_by_batches(current, latest_read_backs).select(
        *INSTRUCTION_KEY, *value_cols
    )
    return snapshot_diff(on_host, on_device, INSTRUCTION_KEY).select(
        *INSTRUCTION_KEY,
        col("old.qty").alias("host_qty"),
        col("new.qty").alias("device_qty"),
        col("old.unit_price").alias("host_price"),
        col("new.unit_price").alias("device_price"),
        lookup("change_kind", _FINDING_BY_CHANGE_TYPE).alias("finding"),
    )


def stale_device_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose latest price or pricing mode sent to a CSV device is stale."""
    warehouse = Warehouse.open(spark, data_dir)
    products = MASTER_RECORDS.current(warehouse).filter("record_type = 'SFM001'")
    device_prices = products.filter("not priced.deletes").selectExpr(
        *DEVICE_KEY,
        "record_key as product_code",
        "priced.moment.saved_at as sent_at",
        "priced.mode as device_mode",
        "priced.price as device_price",
    )
    host_prices = warehouse.table("products").select(
        "product_code",
        col("pricing_mode").alias("host_mode"),
        col("unit_price").alias("host_price"),
        lit(True).alias("known"),
    )
    reason = (
        when(col("known").isNull(), "not_in_master")
        .when(~equal_null("device_mode", "host_mode"), "mode")
        .when(~equal_null("device_price", "host_price"), "price")
    )
    comparison_cols = ["device_mode", "host_mode", "device_price", "host_price"]
    return (
        device_prices.join(host_prices, "product_code", "left")
        .select(
            *DEVICE_KEY,
            "product_code",
            "sent_at",
            *comparison_cols,
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )
