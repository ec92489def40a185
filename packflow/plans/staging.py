"""Propagate the host's instruction changes through the staging tiers."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from packflow.domain import period, routing
from packflow.domain.schemas import (
    BATCH_KEY,
    CHANGE,
    CHANGE_ORDER,
    DELETE,
    INSTRUCTION_KEY,
    INSTRUCTION_VALUES,
)
from packflow.operators.devices import Transform, apply_versioned, in_scope, with_device
from packflow.operators.instructions import (
    DEVICE_TIER,
    DOWNSTREAM_TIER,
    in_tier,
    merge_tier,
    filter_by_batches,
)
from packflow.operators.keyed import union_all
from packflow.operators.ordered import (
    next_non_null,
    previous_non_null,
    running_total,
    scan_groups,
)
from packflow.operators.orders import unfinished
from packflow.operators.retention import retention_cutoff
from packflow.plans.dispatch import validate_scope
from packflow.plans.housekeeping import expire_backups, expire_logs
from packflow.session import scratch_table
from packflow.sinks.merge import commit_update
from packflow.sinks.tiers import STAGED, update_tier
from packflow.sources.changes import FORWARDING_MARKS, STAGING_MARKS, ChangeFeed
from packflow.warehouse import Warehouse, Write, replace

REFUSED_BATCHES = "refused_batches"
INSTRUCTION_HISTORY = "instruction_history"


def stage_instructions(
    spark: SparkSession,
    data_dir: str,
    *,
    by_version: Mapping[int, Transform] | None = None,
    replay: bool = False,
) -> DataFrame:
    """Merge host changes for batches with open orders into the device tier, and return that tier.

    Inserted and updated rows are marked unsent. Devices in the smd family are staged by another
    system. Batches for unusable devices are reported in ``refused_batches``. ``by_version`` maps
    device versions to transforms that are applied to the changes before the merge.

    Reads are incremental, covering only new changes and newly ordered batches. Set ``replay`` to
    reprocess all changes for the batches, which is required after changing ``by_version``.
    """
    warehouse = Warehouse.open(spark, data_dir)
    orders = unfinished(warehouse.table("work_orders"))
    stored = stage_for_devices(warehouse, orders, by_version=by_version, replay=replay)
    return stored.filter(in_tier()).drop("tier")


def stage_for_devices(
    warehouse: Warehouse,
    orders: DataFrame,
    scope: Column | None = None,
    by_version: Mapping[int, Transform] | None = None,
    replay: bool = False,
) -> DataFrame:
    """Stage and commit the orders' batches, and return the full staging table.

    If ``orders`` is filtered, pass the filter as ``scope`` to preserve refused batches outside it.
    """
    batches = scratch_table(
        with_device(_distinct_batches(orders), warehouse.table("devices"))
    )
    family = col("device_family")
    accepted = batches.filter(col("usable") & (family != "smd")).select(
        *BATCH_KEY, "device_version"
    )
    feed = ChangeFeed(warehouse, STAGING_MARKS, accepted, replay)
    latest = feed.latest
    if by_version:
        latest = scratch_table(
            apply_versioned(latest.join(accepted, BATCH_KEY), by_version)
        )
    reason = (
        when(family.isNull(), "unknown_device")
        .when(family.isin(*routing.FAMILIES), "bad_version")
        .otherwise("unknown_family")
    )
    refused = batches.filter("not usable").select(*BATCH_KEY, reason.alias("reason"))
    if scope is not None and warehouse.has(REFUSED_BATCHES):
        refused = refused.union(warehouse.table(REFUSED_BATCHES).filter(~scope))
    merge_write = _merge(warehouse, DEVICE_TIER, feed.batches, latest)
    refused_write = replace(REFUSED_BATCHES, refused)
    return commit_update(
        warehouse,
        merge_write,
        refused_write,
        feed.write,
        marks=feed.marks,
        effect="kept",
    )


def forward_downstream(
    spark: SparkSession,
    data_dir: str,
    *,
    area: str | None = None,
    device_id: str | None = None,
    clean_up: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge batches with open orders into the device and downstream tiers, and return the latter.

    Each tier is updated in one idempotent commit, so an interrupted run is safe to retry.
    ``clean_up`` then expires old logs, as well as old backups for the devices in scope.
    """
    validate_scope(area, device_id)
    warehouse = Warehouse.open(spark, data_dir)
    scope = in_scope(area, device_id)
    batches = scratch_table(
        _distinct_batches(unfinished(warehouse.table("work_orders")).filter(scope))
    )
    feed = ChangeFeed(warehouse, FORWARDING_MARKS, batches)
    warehouse.commit(_merge(warehouse, DEVICE_TIER, feed.batches, feed.latest))

    upserts = filter_by_batches(warehouse.table(STAGED).filter(in_tier()), batches)
    deletes = feed.latest.filter(col("action_code") == DELETE)
    changes = scratch_table(
        union_all([upserts.withColumn("action_code", lit(CHANGE)), deletes])
    )
    merge_write = _merge(warehouse, DOWNSTREAM_TIER, batches, changes)
    stored = commit_update(
        warehouse, merge_write, feed.write, marks=feed.marks, effect="kept"
    )

    if clean_up:
        cutoff = retention_cutoff(as_of or period.now(), period.RETENTION_DAYS)
        warehouse.commit(
            *expire_backups(warehouse, cutoff, scope), *expire_logs(warehouse, cutoff)
        )
    downstream = stored.filter(in_tier(DOWNSTREAM_TIER))
    return downstream.select(*INSTRUCTION_KEY, *INSTRUCTION_VALUES, "effect")


def instruction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every instruction version with its validity interval (SCD Type 2).

    A change starts a new version unless it is a delete or repeats the previous values. A version
    is valid until the next version or a delete.
    """
    warehouse = Warehouse.open(spark, data_dir)
    changes = warehouse.table("instruction_changes")
    is_delete = col("action_code") == DELETE
    content = struct(is_delete.alias("deletes"), *INSTRUCTION_VALUES)
    is_new_version = ~is_delete & ~content.eqNullSafe(col("before"))
    end_event = struct(
        "changed_at", when(is_delete, "delete").otherwise("change").alias("kind")
    )
    scanned = scan_groups(
        changes.distinct(),
        INSTRUCTION_KEY,
        CHANGE_ORDER,
        weigh=changes.select(*INSTRUCTION_KEY),
        before=previous_non_null(content),
        version_no=running_total(is_new_version.cast("int")),
        ending=next_non_null(when(is_new_version | is_delete, end_event)),
    )
    versions = scanned.filter(is_new_version).select(
        "change_id",
        *INSTRUCTION_KEY,
        *INSTRUCTION_VALUES,
        col("version_no").cast("int"),
        col("changed_at").alias("valid_from"),
        col("ending.changed_at").alias("valid_to"),
        col("ending.kind").alias("ended_by"),
    )
    return warehouse.commit(replace(INSTRUCTION_HISTORY, versions))[INSTRUCTION_HISTORY]


def _merge(
    warehouse: Warehouse, tier: str, batches: DataFrame, changes: DataFrame
) -> Write:
    return update_tier(warehouse, tier, batches, merge_tier, tier, changes)


def _distinct_batches(orders: DataFrame) -> DataFrame:
    return orders.filter(col("order_no").isNotNull()).select(*BATCH_KEY).distinct()
