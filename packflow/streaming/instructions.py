"""Streaming ingestion of the host's instruction changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from packflow.domain.schemas import DELETE, INSTRUCTION_KEY, INSTRUCTION_VALUES
from packflow.operators.instructions import latest_changes
from packflow.sinks.merge import merge_by_batch
from packflow.sources.feeds import read_feed
from packflow.streaming.runner import run_stream
from packflow.warehouse import Warehouse, Write

LATEST_CHANGES = "latest_instruction_changes"


def stream_instruction_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Upsert changes, which may arrive out of order, and return the current instructions.

    Deletes are stored as tombstones, so a late-arriving older change cannot restore a deleted key.
    Each micro-batch merges only the instruction batches it affects; inactive ones are not rewritten.
    """

    def merge(warehouse: Warehouse, batch: DataFrame) -> list[Write]:
        return [merge_by_batch(warehouse, LATEST_CHANGES, batch, latest_changes)]

    stream = read_feed(spark, feed_dir, "instruction_changes", batch_files)
    latest = run_stream(stream, data_dir, LATEST_CHANGES, merge, every).table(
        LATEST_CHANGES
    )
    return latest.filter(col("action_code") != DELETE).select(
        *INSTRUCTION_KEY, *INSTRUCTION_VALUES, "change_id", "changed_at"
    )
