"""Staged instruction updates whose cost scales with the active batches, not the table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from packflow.domain.schemas import INSTRUCTION_KEY
from packflow.operators.instructions import DEVICE_TIER, is_awaiting_answer
from packflow.sinks.buckets import KeyBuckets
from packflow.sinks.merge import update_by_batch
from packflow.warehouse import Warehouse, Write

STAGED = "staged_instructions"
TIER_BUCKETS_SETTING = "spark.packflow.tierBuckets"


def update_tier(
    warehouse: Warehouse,
    tier: str,
    batches_df: DataFrame,
    update: Callable[..., DataFrame],
    *args
) -> Write:
    """Build a write that replaces the given batches' rows in ``tier`` with ``update(df, *args)``.

    If ``spark.packflow.tierBuckets`` is set, rows are stored in that many buckets. They are hashed
    on the full instruction key, so a batch of any size is distributed across all buckets.
    """
    num_buckets = int(warehouse.spark.conf.get(TIER_BUCKETS_SETTING, "0"))
    by_key = (
        KeyBuckets(warehouse, INSTRUCTION_KEY, num_buckets) if num_buckets else None
    )
    return update_by_batch(
        warehouse, STAGED, batches_df, update, *args, by_key=by_key, tier=tier
    )


def update_batches_awaiting_files(
    warehouse: Warehouse,
    files_df: DataFrame,
    update: Callable[[DataFrame, DataFrame], DataFrame],
) -> Write:
    """Build a write that applies ``update(df, files_df)`` to the batches waiting on those files."""
    pending_df = warehouse.table(STAGED).filter(is_awaiting_answer())
    batches_df = pending_df.join(files_df, "file_id", "left_semi")
    return update_tier(warehouse, DEVICE_TIER, batches_df, update, files_df)
