"""Clear datasets on devices.

A text device drops a whole dataset when it finds a marker file. A CSV device has no such command,
so its records are resent with the delete action.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from packflow.domain import routing
from packflow.operators import exports
from packflow.operators.commands import to_file_parts, clear_markers
from packflow.operators.orders import apply_order_status, success_outcomes
from packflow.plans.delivery import Shipment, pending_files
from packflow.plans.send import send_formats
from packflow.sinks.merge import update_by_device
from packflow.warehouse import Warehouse


def clear_instructions_csv(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Delete all sent or confirmed instructions from CSV devices and return the delete records."""
    return send_formats(spark, data_dir, [exports.CSV_INSTRUCTION_DELETES], as_of).lines


def clear_masters_csv(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Delete products, stores, additives or shifts from CSV devices and return the delete records."""
    return send_formats(spark, data_dir, exports.CSV_MASTER_DELETES, as_of).lines


def clear_datasets_txt(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Publish and return the markers that clear datasets on text devices.

    Markers are never acknowledged, so their orders are closed immediately.
    """
    warehouse = Warehouse.open(spark, data_dir)
    routed = pending_files(
        warehouse, *routing.CLEAR_TYPES, families=routing.TEXT_FAMILIES
    )
    markers = clear_markers(routed)
    close_write = update_by_device(
        warehouse, "work_orders", routed, apply_order_status, success_outcomes(routed)
    )
    Shipment(warehouse, to_file_parts(markers), routed, as_of).send(close_write)
    return markers
