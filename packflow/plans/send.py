"""Send instructions and master data to devices that have a pending order for them.

Each job publishes one file per device and dataset as ``outbox/area/device_id/file_name`` and
archives it. Devices do not support quoting, so if any value contains a comma or a line break, the
entire file is withheld and reported with ``publishable`` set to false. Orders stay pending until
they are settled.
"""

import dataclasses
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit

from packflow.domain import layouts
from packflow.domain.schemas import DEVICE_FILE_KEY
from packflow.functions.measures import concat_ordered
from packflow.operators import exports
from packflow.plans.delivery import Export, Shipment, pending_files
from packflow.warehouse import Warehouse


class SendResult(NamedTuple):
    """Result of a send: the files routed for each order, their records and the shipment."""

    routed: DataFrame
    lines: DataFrame
    shipment: Shipment


def send_instructions_txt(
    spark: SparkSession,
    data_dir: str,
    *,
    code_page: str = "utf-8",
    as_of: datetime | None = None,
) -> DataFrame:
    """Send the new and rejected instructions of the requested batches to text devices.

    Returns all records. Published rows are marked as sent in staging; rows with an unknown product
    are reported in ``left_out_instructions``.
    """
    return send_formats(
        spark, data_dir, [exports.TXT_INSTRUCTIONS], as_of, code_page
    ).lines


def send_instructions_csv(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Send each batch's new and rejected instructions to CSV devices, in loading order.

    Returns all records. Published rows are marked as sent in staging; rows with an unknown product
    or store are reported in ``left_out_instructions``.
    """
    return send_formats(spark, data_dir, [exports.CSV_INSTRUCTIONS], as_of).lines


def send_product_master_csv(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Send the products used by the requested batches to CSV devices. Returns all records."""
    return send_formats(spark, data_dir, [exports.CSV_PRODUCTS], as_of).lines


def send_store_master_csv(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Send the stores used by the requested batches to CSV devices. Returns all records."""
    return send_formats(spark, data_dir, [exports.CSV_STORES], as_of).lines


def send_label_masters_csv(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Send the additive, storage, shift, tray and advert texts to CSV devices.

    Returns all records. The tray file lists every combination of tray and tray group.
    """
    return send_formats(spark, data_dir, exports.CSV_LABELS, as_of).lines


def send_masters_txt(
    spark: SparkSession,
    data_dir: str,
    *,
    product_layout: str = layouts.TXT_PRODUCT,
    store_layout: str = layouts.TXT_STORE,
    code_page: str = "utf-8",
    as_of: datetime | None = None,
) -> DataFrame:
    """Send the products and stores used by the requested batches to text devices.

    Layouts and code page vary by installation. Characters the code page cannot encode are written
    as question marks. Returns each file's record count, size and checksum.
    """
    formats = [
        dataclasses.replace(exports.TXT_PRODUCTS, layout=product_layout),
        dataclasses.replace(exports.TXT_STORES, layout=store_layout),
    ]
    files = send_formats(spark, data_dir, formats, as_of, code_page).shipment.files
    return files.select(
        *DEVICE_FILE_KEY, "records", "byte_count", "sha256", "publishable"
    )


def send_label_masters_txt(
    spark: SparkSession,
    data_dir: str,
    *,
    code_page: str = "utf-8",
    as_of: datetime | None = None,
) -> DataFrame:
    """Send the code-to-text lookup files to text devices, in the sequence they expect.

    Returns each file with its text, whose size is bounded by the label master.
    """
    result = send_formats(spark, data_dir, [exports.TXT_LABELS], as_of, code_page)
    files = result.shipment.parts.groupBy(*DEVICE_FILE_KEY).agg(
        F.sum("records").alias("records"),
        concat_ordered("part_no", col("file_text")).alias("file_text"),
        bool_and("well_formed").alias("publishable"),
    )
    file_sequence = result.routed.select(
        *DEVICE_FILE_KEY, "order_type", "file_seq"
    ).distinct()
    return file_sequence.join(files, DEVICE_FILE_KEY)


def send_formats(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[exports.RecordFormat],
    as_of: datetime | None = None,
    code_page: str = "utf-8",
    legacy: bool = False,
) -> SendResult:
    """Send files in the given formats to every usable device with a pending order for them.

    With ``legacy``, files are published even if a value corrupts them, as older installations do.
    """
    warehouse = Warehouse.open(spark, data_dir)
    routed = pending_files(
        warehouse, *{order_type for fmt in formats for order_type, _ in fmt.routes}
    )
    export = Export(warehouse, routed, formats)
    lines = exports.number_records(export.records)
    if legacy:
        lines = lines.withColumn("well_formed", lit(True))
    shipment = Shipment(warehouse, exports.pack_parts(lines), routed, as_of, code_page)
    shipment.send(*export.staging_writes(shipment))
    publish_flags = shipment.files.select(*DEVICE_FILE_KEY, "publishable")
    lines = lines.select(*DEVICE_FILE_KEY, "line_no", "line_text").join(
        publish_flags, DEVICE_FILE_KEY
    )
    return SendResult(routed, lines, shipment)
