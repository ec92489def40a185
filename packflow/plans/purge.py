"""Purge a device's results only after they are committed to the history table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from packflow.domain import routing
from packflow.domain.schemas import DEVICE_KEY
from packflow.functions.result_formats import CSV, TXT, ResultFormat
from packflow.operators.commands import to_file_parts, clear_markers
from packflow.operators.devices import with_device
from packflow.operators.exports import number_records, pack_parts, result_purge_records
from packflow.operators.orders import success_outcomes, pending, route_orders
from packflow.operators.results import quarantine_malformed, with_pull_counts
from packflow.plans.delivery import Shipment
from packflow.plans.history import merge_history, reset_result_counts
from packflow.session import materialize, scratch_table
from packflow.sinks.orders import update_orders
from packflow.sources import production
from packflow.sources.register import read_file_register
from packflow.warehouse import Warehouse, Write, append


def collect_then_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    legacy: bool = False,
    as_of: datetime | None = None
) -> DataFrame:
    """Store the full pull for each pending purge order, then purge the device's results.

    Returns the decision for each order. Orders with a missing or malformed pull are held, unless
    ``legacy`` forces the purge. Devices in the smd family are purged without a pull. Text device
    orders complete immediately, while CSV device orders wait for an acknowledgement. CSV devices
    are purged per product, so if one has no stored products, its order completes without a file.
    """
    warehouse = Warehouse.open(spark, data_dir)
    orders = pending(warehouse.table("work_orders"), routing.COLLECT_AND_PURGE)
    orders = with_device(orders, warehouse.table("devices")).filter("usable")
    order_pulls = store_order_pulls(warehouse, orders)
    plan = PurgePlan(
        warehouse, with_pull_counts(orders, order_pulls), regardless=legacy
    )
    order_update = update_orders(
        warehouse, success_outcomes(plan.decided.filter("finished"))
    )
    plan.publish(
        read_file_register(warehouse).filter("release is not null"), as_of, order_update
    )
    count_columns = ["good_pulls", "broken_pulls", "stored_lines"]
    return plan.decided.select(
        "order_id",
        *DEVICE_KEY,
        "device_family",
        *count_columns,
        "decision",
        "purge_file"
    )


def store_order_pulls(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Merge the pulls matching ``orders`` into the history and return the order-to-pull matches.

    Malformed pulls are quarantined. Rows left in staging by an interrupted load are also merged.
    """
    pulls = scratch_table(production.read_all_pulls(warehouse))
    order_pulls = scratch_table(
        production.match_pulls_to_orders(warehouse, orders, pulls)
    )
    matched_pulls = pulls.join(order_pulls, ["source", "pull_id"], "left_semi")

    def build_writes(fmt: ResultFormat) -> list[Write]:
        pulls_table, quarantine_table = (
            production.table_name(fmt, role) for role in ("pulls", "quarantine")
        )
        format_pulls = matched_pulls.filter(col("source") == fmt.name).drop(
            "source", "file_name"
        )
        new_pulls = scratch_table(
            production.exclude_existing_pulls(warehouse, pulls_table, format_pulls)
        )
        lines = production.read_raw_lines(warehouse, fmt).join(
            new_pulls, "pull_id", "left_semi"
        )
        accepted, rejected = quarantine_malformed(
            lines, fmt, broken=new_pulls.filter("broken")
        )
        history_writes = merge_history(warehouse, fmt, accepted)
        return [
            *history_writes,
            append(pulls_table, new_pulls),
            append(quarantine_table, rejected),
        ]

    warehouse.commit(*build_writes(TXT), *build_writes(CSV))
    return order_pulls


class PurgePlan:
    """Purge decisions for orders, based on the counts of their pulls already in the history.

    ``decided`` contains each order's ``decision`` and ``purge_file``. A purged order is marked
    ``finished`` unless it needs an acknowledgement from a CSV device. No acknowledgement is
    expected when there is ``nothing_to_purge``.
    """

    def __init__(
        self, warehouse: Warehouse, orders: DataFrame, regardless: bool = False
    ):
        is_csv = col("device_family") == "csv"
        can_purge = (
            (col("device_family") == "smd") | (col("good_pulls") > 0) | lit(regardless)
        )
        orders = scratch_table(orders)
        self._warehouse = warehouse
        self._products = _stored_products(warehouse, orders.filter(can_purge & is_csv))
        devices_with_products = self._products.select(
            *DEVICE_KEY, lit(True).alias("stocked")
        ).distinct()
        nothing_to_purge = can_purge & is_csv & col("stocked").isNull()
        hold_reason = when(col("broken_pulls") > 0, "hold_broken").otherwise(
            "hold_missing"
        )
        purge_file = when(is_csv, routing.CSV_PURGE_FILE).otherwise(
            routing.TXT_PURGE_FILE
        )
        self.decided = orders.join(
            devices_with_products, DEVICE_KEY, "left"
        ).withColumns(
            {
                "decision": when(can_purge, "purge").otherwise(hold_reason),
                "purge_file": when(can_purge & ~nothing_to_purge, purge_file),
                "nothing_to_purge": nothing_to_purge,
                "finished": (can_purge & ~is_csv) | nothing_to_purge,
            }
        )

    def publish(
        self, already_sent: DataFrame, as_of: datetime | None, *writes: Write
    ) -> None:
        """Send the purge files and commit ``writes`` with them.

        Files that match ``already_sent`` on order ID and file name are skipped, because a second
        purge would delete results the device has produced since its pull.
        """
        routed = route_orders(self.decided).filter("file_name = purge_file")
        routed = scratch_table(
            routed.join(already_sent, ["order_id", "file_name"], "left_anti")
        )
        products = self._products.join(routed, DEVICE_KEY, "left_semi")
        records = number_records(materialize(result_purge_records(products)))
        parts = to_file_parts(clear_markers(routed)).unionByName(pack_parts(records))
        shipment = Shipment(self._warehouse, parts, routed, as_of)
        shipment.send(reset_result_counts(self._warehouse, shipment.published), *writes)


def _stored_products(warehouse: Warehouse, devices: DataFrame) -> DataFrame:
    return scratch_table(
        warehouse.table(production.table_name(CSV, "history"))
        .join(devices, DEVICE_KEY, "left_semi")
        .select(*DEVICE_KEY, CSV.field("product_code").alias("product_code"))
        .filter(col("product_code") != "")
        .distinct()
    )
