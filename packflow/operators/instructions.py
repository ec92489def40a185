"""Stage packing instructions from the host's change feed and track their send state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from packflow.domain.schemas import (
    BATCH_KEY,
    CHANGE_ORDER,
    DELETE,
    INSTRUCTION_KEY,
    INSTRUCTION_VALUES,
)
from packflow.operators.keyed import full_join, last_per_key, update_rows

DEVICE_TIER = "device"
DOWNSTREAM_TIER = "downstream"


def in_tier(tier: str = DEVICE_TIER) -> Column:
    """Match staged rows in the given tier."""
    return col("tier") == tier


def latest_changes(
    changes: DataFrame, values: list[str] = INSTRUCTION_VALUES
) -> DataFrame:
    """Return the latest change for each instruction key, including deletes."""
    projected = changes.select(*INSTRUCTION_KEY, *CHANGE_ORDER, "action_code", *values)
    return last_per_key(projected, INSTRUCTION_KEY, CHANGE_ORDER)


def current_instructions(
    changes: DataFrame, values: list[str] = INSTRUCTION_VALUES
) -> DataFrame:
    """Return the host's current instructions: the latest change per key, excluding deleted keys."""
    return (
        latest_changes(changes, values)
        .filter(col("action_code") != DELETE)
        .drop("action_code")
    )


def filter_by_batches(instructions: DataFrame, batches: DataFrame) -> DataFrame:
    """Filter instructions to the given batches. Apply after selecting the latest change per key.

    Spark pushes this filter below that aggregate if the batches are small enough to broadcast.
    Always filtering first would leave a skewed batch to be aggregated by a single task.
    """
    return instructions.join(batches.select(*BATCH_KEY), BATCH_KEY, "left_semi")


def merge_tier(staged: DataFrame, tier: str, changes: DataFrame) -> DataFrame:
    """Merge upserts and deletes, at most one per key, into the staged rows of one tier.

    Each output row has an ``effect`` of inserted, updated or kept. A change with identical values
    preserves the row and its send state, so the merge is idempotent.
    """
    values = struct(*INSTRUCTION_VALUES)
    existing = staged.select(
        *INSTRUCTION_KEY, values.alias("old"), "send_state", "file_id"
    )
    incoming = changes.select(*INSTRUCTION_KEY, values.alias("new"), "action_code")
    old, new = col("old"), col("new")
    effect = (
        when(old.isNull(), "inserted").when(old != new, "updated").otherwise("kept")
    )
    is_unchanged = col("effect") == "kept"
    initial_state = "new" if tier == DEVICE_TIER else None
    return (
        full_join(existing, incoming, INSTRUCTION_KEY)
        .filter(~col("action_code").eqNullSafe(DELETE))
        .withColumns({"effect": effect, "values": coalesce(new, old)})
        .select(
            lit(tier).alias("tier"),
            *INSTRUCTION_KEY,
            "values.*",
            when(is_unchanged, col("send_state"))
            .otherwise(initial_state)
            .alias("send_state"),
            when(is_unchanged, col("file_id")).alias("file_id"),
            "effect",
        )
    )


def is_unsent() -> Column:
    """Match staged rows that have not been sent or that the device rejected."""
    return col("send_state").isin("new", "rejected")


def is_on_device() -> Column:
    """Match staged rows that a device has accepted or may have accepted."""
    return col("send_state").isin("ok", "sent")


def is_awaiting_answer() -> Column:
    """Match staged rows that were sent to a device and are awaiting a response."""
    return in_tier() & (col("send_state") == "sent")


def mark_sent(staged: DataFrame, published: DataFrame) -> DataFrame:
    """Mark the ``published`` keys as sent and record their ``file_id``. Return all staged rows."""
    updates = published.select(
        *INSTRUCTION_KEY, lit("sent").alias("send_state"), "file_id"
    )
    return update_rows(staged, in_tier(), updates, INSTRUCTION_KEY)


def mark_unsent(staged: DataFrame, cleared: DataFrame) -> DataFrame:
    """Reset the ``cleared`` keys to new with a null ``file_id``. Return all staged rows."""
    updates = cleared.selectExpr(
        *INSTRUCTION_KEY, "'new' as send_state", "bigint(null) as file_id"
    )
    return update_rows(staged, in_tier() & is_on_device(), updates, INSTRUCTION_KEY)


def take_back(staged: DataFrame, lost: DataFrame) -> DataFrame:
    """Reset rows to new if they await a response to a ``lost`` file. Return all staged rows."""
    awaiting_response = staged.filter(is_awaiting_answer())
    return mark_unsent(staged, awaiting_response.join(lost, "file_id", "left_semi"))


def record_answers(staged: DataFrame, answers: DataFrame) -> DataFrame:
    """Mark sent rows as confirmed or rejected based on device responses. Return all staged rows.

    ``answers`` has one row per sent ``file_id``, with a ``failed`` flag.
    """
    send_state = when(col("failed"), "rejected").otherwise("ok").alias("send_state")
    return update_rows(
        staged, is_awaiting_answer(), answers.select("file_id", send_state), ["file_id"]
    )
