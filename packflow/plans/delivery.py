"""Exactly-once file delivery, kept consistent with the tables that track it.

Files are spooled first. A single commit then stores their archive copies, their ``shipments`` rows
and the job's own writes, and records the spool location. Only then are the files moved to the
outbox. If a job fails before the commit, nothing is sent; if it fails after the commit, the next
job finishes publishing.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat_ws, lit, struct, when, xxhash64

from packflow.domain import period, routing
from packflow.domain.schemas import CHANGE, DEVICE_KEY, DEVICE_FILE_KEY, INSTRUCTION_KEY
from packflow.functions import clock
from packflow.functions.paths import outbox_path
from packflow.operators import exports
from packflow.operators.exports import LabelFormat, MasterFormat, RecordFormat
from packflow.operators.instructions import DEVICE_TIER, in_tier, mark_sent
from packflow.operators.keyed import union_all
from packflow.operators.orders import files_for_orders, pending
from packflow.session import run_concurrently, materialize, scratch_table
from packflow.sinks.archive import archive_payloads
from packflow.sinks.files import Spool, release_files, spool_files
from packflow.sinks.tiers import update_tier
from packflow.sources.register import SHIPMENTS
from packflow.warehouse import Warehouse, Write, append

OUTBOX, WITHHELD = "outbox", "withheld"
LEFT_OUT_INSTRUCTIONS = "left_out_instructions"

_INT64_MAX = 2**63 - 1


def pending_files(
    warehouse: Warehouse,
    *order_types: int,
    families: tuple[str, ...] = routing.FAMILIES,
) -> DataFrame:
    """Return one row per pending order and file, for the given order types and usable devices."""
    orders = pending(warehouse.table("work_orders"), *order_types)
    return scratch_table(files_for_orders(orders, warehouse.table("devices"), families))


class Export:
    """The ``records`` to send for a set of routed orders.

    ``formats`` defaults to all formats the orders request. With ``refill``, a device that is being
    cleared is sent instructions regardless of their state.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        routed: DataFrame,
        formats: Sequence[RecordFormat] = (),
        refill: bool = False,
    ):
        self._warehouse = warehouse
        self._sent_instructions = None
        formats = formats or _requested_formats(routed)
        datasets = exports.Datasets(
            staged=warehouse.table("staged_instructions").filter(in_tier()),
            products=warehouse.table("products"),
            stores=warehouse.table("stores"),
            label_texts=warehouse.table("label_texts"),
        )
        builders = []
        if master_formats := [
            fmt for fmt in formats if isinstance(fmt, MasterFormat | LabelFormat)
        ]:
            builders.append(
                partial(exports.master_records, routed, datasets, master_formats)
            )
        if instruction_formats := [fmt for fmt in formats if fmt not in master_formats]:
            builders.append(
                partial(
                    self._instruction_records,
                    routed,
                    datasets,
                    instruction_formats,
                    refill,
                )
            )
        self.records = materialize(
            union_all(run_concurrently(warehouse.spark, *builders))
        )

    def staging_writes(self, shipment: "Shipment") -> list[Write]:
        """Return the writes that mark published instructions as sent and report excluded ones."""
        if self._sent_instructions is None:
            return []
        instructions = self._sent_instructions
        is_included = col("left_out").isNull()
        included = instructions.filter(is_included).select(
            *INSTRUCTION_KEY, "file_name"
        )
        published = scratch_table(included.join(shipment.published, DEVICE_FILE_KEY))
        tier_write = update_tier(
            self._warehouse, DEVICE_TIER, published, mark_sent, published
        )
        reported_at = clock.at(shipment.as_of).alias("reported_at")
        excluded = instructions.filter(~is_included).select(
            *INSTRUCTION_KEY, "left_out", reported_at
        )
        return [tier_write, append(LEFT_OUT_INSTRUCTIONS, excluded)]

    def _instruction_records(
        self,
        routed: DataFrame,
        datasets: exports.Datasets,
        formats: list[RecordFormat],
        refill: bool,
    ) -> DataFrame:
        instructions = scratch_table(
            exports.instructions_for_orders(routed, datasets, formats, refill)
        )
        if any(fmt.action == CHANGE for fmt in formats):
            self._sent_instructions = instructions.filter(col("action") == CHANGE)
        return exports.instruction_records(instructions, formats)


class Shipment:
    """Spooled files that are ready to be sent.

    ``parts`` holds the packed files and ``routed`` the orders they belong to. Each device's files
    are published in order of ``step_no`` (or order type, if that column is absent), then
    ``file_seq``. A file with a malformed record goes to the ``withheld`` folder instead of
    the outbox.

    The response to a file is tagged with its ``lead_order_id``. Purge orders take precedence as
    the lead order, so only a pull requested for a purge can cause a device to be purged.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        parts: DataFrame,
        routed: DataFrame,
        as_of: datetime | None = None,
        code_page: str = "utf-8",
    ):
        resume_interrupted_publish(warehouse)
        self._warehouse, self._routed = warehouse, routed
        self._spool = Spool(warehouse.root)
        self.as_of = as_of or period.now()
        self.parts = materialize(parts)
        self.files = scratch_table(self._spool_and_describe(code_page))

    @property
    def published(self) -> DataFrame:
        """The files that are published to the outbox."""
        return self.files.filter("publishable").select(
            *DEVICE_FILE_KEY, "file_id", "saved_at"
        )

    def send(self, *extra_writes: Write, label: str = "") -> None:
        """Commit the shipment together with ``extra_writes``, then publish its files."""
        file_orders = self._routed.select(
            *DEVICE_FILE_KEY, "order_id", "order_no", "awaited_file"
        )
        payloads = self.parts.join(self.published, DEVICE_FILE_KEY)
        self._warehouse.commit(
            append(SHIPMENTS, self.files.join(file_orders, DEVICE_FILE_KEY)),
            archive_payloads(payloads.withColumn("direction", lit("sent"))),
            *extra_writes,
            unreleased={
                "shipment": self._spool.name,
                "spool": self._spool.folder,
                "label": label,
            },
        )
        _release(self._warehouse, self.files, self._spool.folder)
        self._spool.remove()

    def _spool_and_describe(self, code_page: str) -> DataFrame:
        step_column = "step_no" if "step_no" in self._routed.columns else "order_type"
        position = struct(col(step_column).alias("step_no"), "file_seq").alias(
            "position"
        )
        lead_order_priority = struct(
            col("order_type") != routing.COLLECT_AND_PURGE, "order_id"
        ).alias("claim")
        file_attributes = union_all(
            [
                self._routed.select(*DEVICE_FILE_KEY, lead_order_priority, position),
                self.parts.select(*DEVICE_FILE_KEY, "records", "well_formed"),
            ]
        )
        file_metadata = file_attributes.groupBy(*DEVICE_FILE_KEY).agg(
            F.sum("records").alias("records"),
            bool_and("well_formed").alias("publishable"),
            F.max("position").alias("position"),
            F.min("claim")["order_id"].alias("lead_order_id"),
        )
        shipment_id = lit(self._spool.name)
        saved_at = clock.at(self.as_of).alias("saved_at")
        release_seq = lit(self._warehouse.version << 32).cast("bigint") + col(
            "position.step_no"
        )
        folder = when(col("publishable"), OUTBOX).otherwise(WITHHELD)
        spooled = spool_files(
            self.parts, DEVICE_FILE_KEY, self._spool.folder, code_page
        )
        return spooled.join(file_metadata, DEVICE_FILE_KEY).withColumns(
            {
                "shipment": shipment_id,
                "file_id": xxhash64(shipment_id, *DEVICE_FILE_KEY).bitwiseAND(
                    _INT64_MAX
                ),
                "saved_at": saved_at,
                "release": struct(saved_at, release_seq.alias("turn")),
                "path": concat_ws("/", folder, outbox_path()),
            }
        )


def _requested_formats(routed: DataFrame) -> list[RecordFormat]:
    """Return the formats the orders request or, if none, a fallback that yields an empty result."""
    # Safe to collect: the set of routes limits this to a few dozen rows.
    routes = {
        tuple(row)
        for row in routed.select("order_type", "file_name").distinct().collect()
    }
    return [fmt for fmt in exports.ALL_FORMATS if fmt.routes & routes] or [
        exports.TXT_LABELS
    ]


def resume_interrupted_publish(warehouse: Warehouse) -> str | None:
    """Finish publishing a committed shipment, if one was interrupted, and return its label."""
    marker = warehouse.mark("unreleased")
    if marker is None:
        return None
    shipment_files = warehouse.table(SHIPMENTS).filter(
        col("shipment") == marker["shipment"]
    )
    _release(
        warehouse, shipment_files.filter("order_id <=> lead_order_id"), marker["spool"]
    )
    return marker["label"]


def _release(warehouse: Warehouse, files: DataFrame, spool_dir: str) -> None:
    release_files(
        files, spool_dir, warehouse.root, queue=DEVICE_KEY, order=["position"]
    )
    warehouse.commit(unreleased=None)
