"""Sync each device's send state with its acknowledgements and clear operations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, max_by, struct, when

from packflow.domain import layouts, period, routing
from packflow.domain.schemas import (
    DELETE,
    DEVICE_KEY,
    INSTRUCTION_KEY,
    DEVICE_INSTRUCTION_KEY,
)
from packflow.functions.measures import sorted_set
from packflow.functions.paths import file_key
from packflow.functions.text import field_at, lookup, number
from packflow.operators.acks import match_acks_to_files
from packflow.operators.devices import with_device
from packflow.operators.files import sent, parse_tagged_records
from packflow.operators.instructions import (
    DEVICE_TIER,
    in_tier,
    is_on_device,
    mark_unsent,
)
from packflow.operators.keyed import last_per_key, union_all
from packflow.operators.ordered import next_non_null, scan_groups
from packflow.operators.orders import build_follow_up_orders, unfinished
from packflow.operators.sent_records import is_deleted, master_file_states
from packflow.session import scratch_table
from packflow.sinks.tiers import update_tier
from packflow.sources.digests import MASTER_RECORDS, REPLY_VERDICTS
from packflow.sources.register import (
    read_file_batches,
    read_file_register,
    get_latest_clears,
    sending_order,
    read_sent_parts,
)
from packflow.warehouse import Warehouse, append, replace

MASTER_SEND_STATES = "master_send_states"

# The dataset for each master record type tracked by code, and the order type that sends it.
_DATASETS = {
    "HST0021": "products",
    "HST0022": "stores",
    "SFM001": "products",
    "SFM002": "stores",
}
_SEND_TYPES = {"products": routing.SEND_PRODUCTS, "stores": routing.SEND_STORES}


def reset_cleared_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark instructions cleared from their device as unsent, so the next send includes them.

    A text device clears all instructions on a clear marker. A CSV device clears the records deleted
    by a clear order once it has accepted that file. In both cases, only rows sent at or before the
    clear are reset. Returns every device-tier row with the time it was cleared, if any.
    """
    warehouse = Warehouse.open(spark, data_dir)
    register = scratch_table(read_file_register(warehouse))
    send_moments = register.select("file_id", "moment").distinct()
    staged = warehouse.table("staged_instructions").filter(in_tier() & is_on_device())
    on_device = scratch_table(
        staged.select(*INSTRUCTION_KEY, "file_id").join(send_moments, "file_id")
    )
    clear_markers = register.filter(
        sent(routing.TEXT_DATASETS["instructions"].clear_file)
    )
    cleared = [
        _first_clear(on_device, clear_markers, DEVICE_KEY),
        _first_clear(
            on_device, _accepted_deletes(warehouse, register), DEVICE_INSTRUCTION_KEY
        ),
    ]
    resets = union_all(cleared).dropna().groupBy(*INSTRUCTION_KEY)
    resets = scratch_table(resets.agg(F.min("cleared_at").alias("cleared_at")))
    warehouse.commit(update_tier(warehouse, DEVICE_TIER, resets, mark_unsent, resets))
    states = warehouse.table("staged_instructions").filter(in_tier())
    changed = col("cleared_at").isNotNull().alias("changed")
    return states.join(resets, INSTRUCTION_KEY, "left").select(
        *INSTRUCTION_KEY, "send_state", "file_id", "cleared_at", changed
    )


def confirm_sent_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the send state (ok, rejected or sent) of each product and store per device.

    Uses the latest record sent for each code, dropping it if it is a delete or its dataset has since
    been cleared. A CSV device's acknowledgement applies to the whole file. Text devices never reject
    a file, so it is ok once delivered without getting stuck. Expired files are still included.
    """
    warehouse = Warehouse.open(spark, data_dir)
    states = _master_send_states(
        warehouse, scratch_table(read_file_register(warehouse))
    )
    return warehouse.commit(replace(MASTER_SEND_STATES, states))[MASTER_SEND_STATES]


def order_rejected_masters(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Create send orders to retry the products and stores that a device rejected.

    Returns the rejected record codes per device, order type and batch. ``decision`` is
    ``bad_device`` for an unusable device, ``already_ordered`` if a matching open order has not sent
    anything yet, and ``ordered`` otherwise. New orders are open and unsent, so a rerun adds none.
    """
    warehouse = Warehouse.open(spark, data_dir)
    orders = warehouse.table("work_orders")
    register = scratch_table(read_file_register(warehouse))
    # Wrap the join key in a struct so that null batch numbers compare equal.
    send_key = struct(*DEVICE_KEY, "order_type", "order_no").alias("send")
    unsent_orders = unfinished(orders).join(
        register.filter(sent()), "order_id", "left_anti"
    )
    rejected = (
        _master_send_states(warehouse, register)
        .filter("send_state = 'rejected'")
        .join(read_file_batches(warehouse), "file_id")
        .withColumn("order_type", lookup("dataset", _SEND_TYPES))
        .groupBy(send_key)
        .agg(sorted_set("record_code").alias("record_codes"))
        .join(
            unsent_orders.groupBy(send_key).agg(
                F.min("order_id").alias("open_order_id")
            ),
            "send",
            "left",
        )
    )
    decision = (
        when(~col("usable"), "bad_device")
        .when(col("open_order_id").isNotNull(), "already_ordered")
        .otherwise("ordered")
    )
    decisions = with_device(rejected.select("*", "send.*"), warehouse.table("devices"))
    decisions = scratch_table(decisions.withColumn("decision", decision))
    requests = decisions.filter("decision = 'ordered'").select("send.*")
    new_orders = build_follow_up_orders(requests, orders, as_of or period.now()).select(
        *orders.columns
    )
    new_orders = warehouse.commit(append("work_orders", new_orders))["work_orders"]
    new_ids = new_orders.select(send_key, col("order_id").alias("new_order_id"))
    return decisions.join(new_ids, "send", "left").select(
        "send.*", "record_codes", "open_order_id", "decision", "new_order_id"
    )


def _master_send_states(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    key_cols = [*DEVICE_KEY, "dataset", "record_code"]
    records = (
        MASTER_RECORDS.current(warehouse)
        .filter(col("record_type").isin(*_DATASETS) & (col("record_key") != ""))
        .select(*DEVICE_KEY, lookup("record_type", _DATASETS), "record_key", "last")
        .toDF(*key_cols, "last")
    )
    latest = (
        last_per_key(records, key_cols, ["last"])
        .filter(~is_deleted())
        .select(*key_cols, "last.file_id")
    )
    latest = scratch_table(latest)
    file_states = master_file_states(
        register.join(latest, "file_id", "left_semi"),
        get_latest_clears(register),
        REPLY_VERDICTS.current(warehouse),
        warehouse.table("transfer_events"),
    )
    record_states = latest.join(
        file_states.filter("file_state != 'cleared'"), "file_id"
    )
    return record_states.selectExpr(*key_cols, "file_id", "file_state as send_state")


def _accepted_deletes(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    """Return one row per deleted instruction in each accepted clear-order file."""
    file_name = routing.CSV_INSTRUCTION_FILE
    positions = layouts.CSV_INSTRUCTION_FIELDS
    orders = warehouse.table("work_orders").filter(
        col("order_type") == routing.CLEAR_INSTRUCTIONS
    )
    verdicts = REPLY_VERDICTS.current(warehouse)
    sent_at = col("moment.saved_at")
    accepted = match_acks_to_files(
        register.filter(sent(file_name)), verdicts, sent_at
    ).filter("not failed")
    files = accepted.join(
        register.join(orders, "order_id", "left_semi"), "file_id", "left_semi"
    )
    parts = read_sent_parts(warehouse, file_name).join(
        scratch_table(files), "file_id", "left_semi"
    )
    is_delete = field_at(positions["action"]).eqNullSafe(str(DELETE))
    keys = parse_tagged_records(parts, file_key()).groupBy(
        *DEVICE_KEY,
        number(field_at(positions["shift_no"])).alias("shift_no"),
        field_at(positions["product_code"]).alias("product_code"),
        field_at(positions["store_code"]).alias("store_code"),
        "file_id",
        "saved_at",
        "release",
    )
    keys = keys.agg(
        bool_or(is_delete).alias("deleted"),
        max_by(~is_delete, struct("part_no", "line_no")).alias("added_again"),
    )
    # A published file may delete and then re-add a record. If so, sort the delete one turn earlier.
    delete_turn = col("release.turn") - col("added_again").cast("int")
    return keys.filter("deleted").withColumn(
        "release", col("release").withField("turn", delete_turn)
    )


def _first_clear(on_device: DataFrame, clears: DataFrame, keys: list[str]) -> DataFrame:
    """Return the time each on-device row was first cleared, at or after its send ``moment``.

    A file clears its own rows only if a job published those rows before the clear.
    """
    exempt_file_id = when(col("release").isNull(), col("file_id")).alias("spares")
    clear = struct("saved_at", exempt_file_id).alias("clear")
    moment = sending_order(last_in_ties=True).alias("moment")
    clears = scratch_table(clears.select(*keys, moment, clear).distinct())
    is_clear = col("clear").isNotNull()
    scanned = scan_groups(
        union_all([on_device.join(clears, keys, "left_semi"), clears]).withColumn(
            "is_clear", is_clear
        ),
        keys,
        ["moment", "is_clear", "clear"],
        next_at=next_non_null(col("clear.saved_at")),
        first=next_non_null(
            when(is_clear, struct("clear.saved_at", "clear.spares", "next_at"))
        ),
    )
    cleared_at = expr("if(first.spares = file_id, first.next_at, first.saved_at)")
    return scanned.filter(~is_clear).select(
        *INSTRUCTION_KEY, cleared_at.alias("cleared_at")
    )
