"""Incremental updates to large tables that rewrite only the affected partition folders.

Tables are partitioned by day, by device bucket, or by whether a batch is in progress. A folder that
is not partitioned by one of these may contain any value of it, so seeded and appended rows are
partitioned when they are first updated.
"""

import dataclasses
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract, xxhash64

from packflow.domain.schemas import BATCH_KEY, DEVICE_KEY
from packflow.operators.keyed import union_all
from packflow.session import fits_broadcast, scratch_table, stored_bytes
from packflow.sinks.buckets import KeyBuckets
from packflow.warehouse import (
    DayFilter,
    Warehouse,
    Write,
    day_partition,
    folder_values,
    replace,
)

BUCKETS_SETTING = "spark.packflow.deviceBuckets"

# Maps a minimum table size in bytes to the bucket count used from that size on.
_BUCKET_COUNT_BY_MIN_BYTES = {0: 1, 1 << 26: 16, 1 << 34: 256, 1 << 40: 4096}


def device_bucket_partition(warehouse: Warehouse, table: str) -> dict[str, Column]:
    """Return the device bucket partition column, named after the bucket count so the count can change.

    Unless configured, the count grows with the table size, and small tables are not bucketed.
    """
    num_buckets = int(warehouse.spark.conf.get(BUCKETS_SETTING, "0"))
    if not num_buckets:
        size = stored_bytes(warehouse.table(table)) if warehouse.folders(table) else 0
        num_buckets = max(
            n for min_size, n in _BUCKET_COUNT_BY_MIN_BYTES.items() if size >= min_size
        )
    return (
        {f"bucket{num_buckets}": pmod(xxhash64(*DEVICE_KEY), lit(num_buckets))}
        if num_buckets > 1
        else {}
    )


def build_day_filter(df: DataFrame, time_col: Column | str) -> DayFilter:
    """Build a filter for the ``day`` partitions of ``df``. Collects only one row per distinct day."""
    days = {day for (day,) in df.select(day_partition(time_col)).distinct().collect()}
    return lambda day: day in days


def update_by_device(
    warehouse: Warehouse,
    table: str,
    devices: DataFrame,
    update_fn: Callable[..., DataFrame],
    *args,
) -> Write:
    """Build a write that applies ``update_fn(df, *args)`` to the buckets containing ``devices``."""
    partitions = device_bucket_partition(warehouse, table)
    is_affected = build_partition_filter(devices, partitions)
    return Write(
        table,
        update_fn(warehouse.table(table, where=is_affected), *args),
        is_affected,
        partitions,
    )


def update_by_batch(
    warehouse: Warehouse,
    table: str,
    batches: DataFrame,
    update_fn: Callable[..., DataFrame],
    *args,
    by_key: KeyBuckets | None = None,
    **filters: str,
) -> Write:
    """Build a write that replaces the rows of the given batches with ``update_fn(df, *args)``.

    Updated batches are partitioned separately from the other batches in the same folders. Finished
    batches therefore end up in folders that no later job rewrites, and a new batch only adds a
    folder. ``filters`` restricts the rows to one value per given column, and the table is then also
    partitioned by those columns.

    If the DataFrames in ``args`` can be broadcast, an update that only joins them needs no shuffle:
    existing rows are written directly from their old files to the new ones. Rows bucketed with
    ``by_key`` also avoid a shuffle when joined on that key with a table of any size.
    """
    keys = batches.select(
        *BATCH_KEY, *(lit(value).alias(name) for name, value in filters.items())
    )
    keys = keys.distinct() if fits_broadcast(keys) else scratch_table(keys.distinct())
    bucket = device_bucket_partition(warehouse, table)
    in_bucket = build_partition_filter(keys, bucket)

    def is_candidate(folder: str) -> bool:
        spec = folder_values(folder)
        matches_filters = all(
            spec.get(f"of_{name}", value) == value for name, value in filters.items()
        )
        return matches_filters and in_bucket(folder)

    is_affected = build_key_folder_filter(warehouse, table, keys, is_candidate)
    existing_df = (
        by_key.read(table, is_affected)
        if by_key
        else warehouse.table(table, where=is_affected)
    )
    updated_df = update_fn(existing_df.join(keys, keys.columns, "left_semi"), *args)
    unchanged_df = existing_df.join(keys, keys.columns, "left_anti")
    output_df = union_all([updated_df.withColumn("in_work", lit(True)), unchanged_df])
    partitions = {f"of_{name}": F.col(name) for name in filters}
    partitions |= {"in_work": F.col("in_work").isNotNull(), **bucket}
    join_dfs = [keys, *(arg for arg in args if isinstance(arg, DataFrame))]
    if by_key:
        return by_key.bucketed(
            Write(table, output_df, is_affected, partitions), join_dfs
        )
    specs = map(folder_values, filter(is_affected, warehouse.folders(table)))
    skip_shuffle = all(map(fits_broadcast, join_dfs)) and all(
        spec.keys() == partitions.keys() for spec in specs
    )
    return Write(
        table, output_df, is_affected, partitions, in_place=skip_shuffle or not bucket
    )


def update_by_day(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
    by_device: bool = False,
    **partitions: Column,
) -> Write:
    """Build a write that applies ``update_fn`` to the ``partitions`` affected by ``changes``.

    With ``by_device``, a day that is updated again is further partitioned by device bucket.
    """
    bucket = device_bucket_partition(warehouse, table) if by_device else {}
    is_affected = build_partition_filter(changes, partitions | bucket)
    if all(
        "day" in folder_values(folder)
        for folder in filter(is_affected, warehouse.folders(table))
    ):
        partitions |= bucket
    return Write(
        table,
        update_fn(warehouse.table(table, where=is_affected)),
        is_affected,
        partitions,
    )


def merge_by_device(
    warehouse: Warehouse,
    table: str,
    incoming_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> Write:
    """Build a write that upserts ``incoming_df`` into a table whose key includes the device.

    ``merge_fn`` reduces the union of existing and incoming rows to the rows to keep.
    """
    if not warehouse.has(table):
        return replace(
            table, merge_fn(incoming_df), **device_bucket_partition(warehouse, table)
        )
    return update_by_device(
        warehouse,
        table,
        incoming_df,
        lambda existing_df: merge_fn(union_all([existing_df, incoming_df])),
    )


def merge_by_batch(
    warehouse: Warehouse,
    table: str,
    incoming_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> Write:
    """Like :func:`merge_by_device`, but for a table whose key includes the batch."""

    def merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return merge_fn(union_all([existing_df, new_df]))

    if not warehouse.has(table):
        return merge_by_device(warehouse, table, incoming_df, merge_fn)
    write = update_by_batch(warehouse, table, incoming_df, merge, incoming_df)
    return dataclasses.replace(
        write, in_place=not device_bucket_partition(warehouse, table)
    )


def merge_by_day(
    warehouse: Warehouse,
    table: str,
    incoming_df: DataFrame,
    time_col: Column | str,
    merge_fn: Callable[[DataFrame], DataFrame],
    by_device: bool = False,
) -> Write:
    """Build a write that upserts ``incoming_df`` into a table partitioned by the day of ``time_col``.

    ``merge_fn`` reduces the union of existing and incoming rows to the rows to keep. Rows that it
    merges must belong to the same day.
    """
    if not warehouse.has(table):
        return replace(table, merge_fn(incoming_df), day=day_partition(time_col))
    incoming_df = scratch_table(incoming_df)

    def merge(existing_df: DataFrame) -> DataFrame:
        return merge_fn(union_all([existing_df, incoming_df]))

    return update_by_day(
        warehouse, table, incoming_df, merge, by_device, day=day_partition(time_col)
    )


def commit_update(
    warehouse: Warehouse,
    write: Write,
    *other_writes: Write,
    marks: Mapping | None = None,
    **defaults,
) -> DataFrame:
    """Commit the writes and return the full target table of ``write``, with the columns it wrote.

    Unchanged rows get ``defaults`` for the newly added columns.
    """
    unchanged_df = warehouse.table(
        write.table, where=lambda folder: not write.supersedes(folder)
    )
    unchanged_df = unchanged_df.withColumns(
        {name: lit(value) for name, value in defaults.items()}
    )
    written_df = warehouse.commit(write, *other_writes, **(marks or {}))[write.table]
    return written_df.fillna(defaults).unionByName(unchanged_df)


def build_key_folder_filter(
    warehouse: Warehouse,
    table: str,
    keys: DataFrame,
    is_candidate: Callable[[str], bool],
) -> Callable[[str], bool]:
    """Build a filter for candidate folders that may contain ``keys``, by scanning the key columns."""

    def is_partitioned(folder: str) -> bool:
        return bool(folder_values(folder))

    @cache
    def find_matching_folders() -> set[str]:
        df = warehouse.table(
            table, where=lambda folder: is_partitioned(folder) and is_candidate(folder)
        )
        folder = regexp_extract("_metadata.file_path", f".*/(tables/{table}/.*)/", 1)
        matched_df = df.select(*keys.columns, folder.alias("folder")).join(
            keys, keys.columns, "semi"
        )
        return {row.folder for row in matched_df.select("folder").distinct().collect()}

    def may_contain_keys(folder: str) -> bool:
        return (
            not is_partitioned(folder)
            or folder.removeprefix(f"{warehouse.root}/") in find_matching_folders()
        )

    return lambda folder: is_candidate(folder) and may_contain_keys(folder)


def build_partition_filter(
    df: DataFrame, partitions: Mapping[str, Column]
) -> Callable[[str], bool]:
    """Build a filter for folders that may contain rows in the same partitions as ``df``.

    The number of rows collected to the driver is bounded by the number of days and buckets.
    """
    partition_cols = [
        col.cast("string").alias(name) for name, col in partitions.items()
    ]
    collect_partitions = cache(lambda: df.select(*partition_cols).distinct().collect())

    @cache
    def get_partition_values(names: tuple[str, ...]) -> set[tuple]:
        return {tuple(row[name] for name in names) for row in collect_partitions()}

    def may_contain_rows(folder: str) -> bool:
        spec = {
            name: value
            for name, value in folder_values(folder).items()
            if name in partitions
        }
        return not spec or tuple(spec.values()) in get_partition_values(tuple(spec))

    return may_contain_rows
