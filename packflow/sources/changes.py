"""Incremental reads from the host's change feed.

Each job tracks two kinds of watermark: the last feed commit it has scanned, and a row per batch
with the commit and change ID to resume from. Folders from older commits are pruned, and the change
ID predicate is pushed down to the Parquet scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from packflow.domain.schemas import BATCH_KEY
from packflow.operators.instructions import latest_changes, filter_by_batches
from packflow.session import scratch_table
from packflow.warehouse import Warehouse, Write, replace, get_commit_version

CHANGES = "instruction_changes"
STAGING_MARKS, FORWARDING_MARKS = FEED_MARKS = "staging_marks", "forwarding_marks"

_BOUNDS = ("commit", "id")


class ChangeFeed:
    """Pending changes for the batches in ``requested_df``, given the watermarks under ``name``.

    ``batches`` holds the batches with pending changes, and ``latest`` holds the latest change for
    each key that may have changed. With ``replay``, all changes are treated as pending. Commit
    ``write`` and ``marks`` atomically with the rows derived from the changes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        requested_df: DataFrame,
        replay: bool = False,
    ):
        flags_df = requested_df.select(*BATCH_KEY, lit(True).alias("ordered"))
        watermarks_df = scratch_table(
            _batch_watermarks(warehouse, name).join(flags_df, BATCH_KEY, "left")
        )
        start_commit, start_id = (
            f"{'first' if replay else 'resume'}_{bound}" for bound in _BOUNDS
        )
        self.batches = watermarks_df.filter(
            F.col("ordered") & F.col(start_id).isNotNull()
        )
        commit, min_id = self.batches.agg(F.min(start_commit), F.min(start_id)).first()
        recent_df = _read_changes_since(warehouse, commit or 0).filter(
            F.col("change_id") >= min_id
        )
        latest_df = filter_by_batches(latest_changes(recent_df), self.batches)
        # The global lower bounds also match already applied changes, so filter again per batch.
        pending_df = latest_df.join(self.batches, BATCH_KEY).filter(
            F.col("change_id") >= F.col(start_id)
        )
        self.latest = scratch_table(pending_df.select(*latest_df.columns))
        resume_cols = {
            f"resume_{bound}": expr(f"if(ordered, null, resume_{bound})")
            for bound in _BOUNDS
        }
        self.write: Write = replace(
            name, watermarks_df.withColumns(resume_cols).drop("ordered")
        )
        self.marks = {name: warehouse.version}


def _batch_watermarks(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the stored per-batch watermarks, updated with newly arrived changes.

    If new changes are out of order by ID or timestamp, the batch must be reread from its first
    change to determine which ones apply.
    """
    last_commit = warehouse.mark(name)
    start_commit = 0 if last_commit is None else last_commit + 1
    changes_by_batch = _read_changes_since(warehouse, start_commit).groupBy(*BATCH_KEY)
    bounds_df = changes_by_batch.agg(
        lit(start_commit).alias("first_commit"),
        F.min("change_id").alias("first_id"),
        F.max("change_id").alias("last_id"),
        F.min("changed_at").alias("oldest_at"),
        F.max("changed_at").alias("newest_at"),
    )
    if last_commit is None:
        resume_cols = {f"resume_{bound}": F.col(f"first_{bound}") for bound in _BOUNDS}
        return bounds_df.drop("oldest_at").withColumns(resume_cols)
    is_late = "new.first_id <= old.last_id or new.oldest_at < old.newest_at"
    joined_df = (
        warehouse.table(name)
        .alias("old")
        .join(bounds_df.alias("new"), BATCH_KEY, "full")
    )
    return joined_df.selectExpr(
        *BATCH_KEY,
        *(
            f"least(old.first_{bound}, new.first_{bound}) as first_{bound}"
            for bound in _BOUNDS
        ),
        *(
            f"greatest(old.{col}, new.{col}) as {col}"
            for col in ("last_id", "newest_at")
        ),
        *(
            f"least(if({is_late}, old.first_{bound}, old.resume_{bound}), new.first_{bound}) as resume_{bound}"
            for bound in _BOUNDS
        ),
    )


def _read_changes_since(warehouse: Warehouse, commit: int) -> DataFrame:
    return warehouse.table(
        CHANGES, where=lambda folder: get_commit_version(folder) >= commit
    )
