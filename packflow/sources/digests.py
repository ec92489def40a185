"""Data extracted from exchanged files and retained after the files expire.

A digest is a derived table that processes each file once; ``digested_files`` tracks the processed
files. Aggregation is order-independent, so files may arrive late and in any grouping. Every job
that expires files first processes them in the same commit, and readers union in unprocessed files.
A digest therefore returns the same results before and after retention cleanup.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from packflow.domain.schemas import DEVICE_FILE_KEY, FILE_ORDER
from packflow.operators import sent_records
from packflow.operators.acks import ack_verdicts, is_ack
from packflow.operators.devices import Transform
from packflow.operators.keyed import union_all
from packflow.session import scratch_table
from packflow.sinks.merge import merge_by_device
from packflow.sources.register import read_sent_parts
from packflow.warehouse import Warehouse, Write, append

DIGESTED_FILES = "digested_files"


@dataclass(frozen=True)
class Digest:
    """A table of rows extracted from ``files``; ``combine`` merges rows with the same key."""

    table: str
    files: Callable[[Warehouse], DataFrame]
    extract: Transform
    combine: Transform | None = None

    def unseen(self, warehouse: Warehouse) -> DataFrame:
        """Return the unprocessed files. Their IDs are found without reading file contents."""
        files_df = self.files(warehouse)
        if not warehouse.has(DIGESTED_FILES):
            return files_df
        seen_df = warehouse.table(DIGESTED_FILES).filter(col("digest") == self.table)
        new_ids_df = scratch_table(
            files_df.select("file_id").join(seen_df, "file_id", "left_anti")
        )
        return files_df.join(new_ids_df, "file_id", "left_semi")

    def stored(self, warehouse: Warehouse) -> DataFrame:
        """Return the digest of the files processed so far."""
        return self.combined(warehouse.table(self.table))

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Return the digest of all files, including expired and unprocessed ones."""
        existing_dfs = (
            [warehouse.table(self.table)] if warehouse.has(self.table) else []
        )
        return self.combined(
            union_all([*existing_dfs, self.extract(self.unseen(warehouse))])
        )

    def combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df) if self.combine else df


MASTER_RECORDS = Digest(
    "sent_master_records",
    lambda warehouse: read_sent_parts(warehouse, *sent_records.MASTER_FILES),
    sent_records.master_records,
    sent_records.fold_master_records,
)
TEXT_RECORDS = Digest(
    "sent_text_records",
    lambda warehouse: read_sent_parts(warehouse, *sent_records.DATASET_OF_FILE),
    sent_records.text_records,
)
REPLY_VERDICTS = Digest(
    "reply_verdicts",
    lambda warehouse: warehouse.table("exchange_files").filter(is_ack()),
    lambda df: ack_verdicts(df).select(
        *FILE_ORDER, *DEVICE_FILE_KEY, "order_id", "failed"
    ),
)
DIGESTS = (MASTER_RECORDS, TEXT_RECORDS, REPLY_VERDICTS)


def update_digests(
    warehouse: Warehouse,
    filter_files: Transform,
    digests: tuple[Digest, ...] = DIGESTS,
    merge: bool = False,
) -> list[Write]:
    """Build the writes that add the unprocessed files selected by ``filter_files`` to each digest.

    New rows are appended by default. With ``merge``, they are upserted by device into digests that
    define ``combine``, which keeps one row per key.
    """
    writes, processed_dfs = [], []
    for digest in digests:
        files_df = filter_files(digest.unseen(warehouse))
        extracted_df = digest.extract(files_df)
        if merge and digest.combine:
            writes.append(
                merge_by_device(warehouse, digest.table, extracted_df, digest.combine)
            )
        else:
            writes.append(append(digest.table, digest.combined(extracted_df)))
        processed_dfs.append(
            files_df.select(lit(digest.table).alias("digest"), "file_id")
        )
    return [*writes, append(DIGESTED_FILES, union_all(processed_dfs).distinct())]
