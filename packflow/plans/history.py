"""Append to the result history and maintain the small index tables that avoid scanning it.

Each format has four tables, which are always updated in a single commit:

- ``history`` has one row per result, taken from its earliest copy, partitioned by production day.
- ``repulls`` has the duplicates of existing results that arrived in later loads.
- ``filter`` is a Bloom filter of results per device and day. A result that misses the filter is
  new. Only possible matches are looked up in the history, and only in their day partitions.
- ``tally`` counts each device's results by the time they were last pulled.

An existing folder is rewritten only when an earlier copy of one of its results arrives late.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from packflow.domain.schemas import DEVICE_KEY
from packflow.functions.result_formats import TXT, ResultFormat
from packflow.operators.bloom import build_bloom_filter, might_contain
from packflow.operators.commands import since_purge
from packflow.operators.keyed import union_all
from packflow.operators.results import (
    RESULT_IDENTITY_KEY,
    deduplicate_results,
    distinct_results,
    production_day,
    quarantine_malformed,
    result_copies,
)
from packflow.session import fits_broadcast, scratch_table
from packflow.sinks.merge import (
    build_key_folder_filter,
    build_partition_filter,
    update_by_device,
)
from packflow.sources.production import (
    read_staged_lines,
    table_name,
    read_unmerged_lines,
)
from packflow.warehouse import Warehouse, Write, append, day_partition, truncate

_BLOOM_GROUP_COLUMNS = ["made_on", *DEVICE_KEY]


def merge_history(
    warehouse: Warehouse, fmt: ResultFormat, *new_lines: DataFrame
) -> list[Write]:
    """Return the writes that merge newly accepted lines and any staged lines into the history."""
    sources, writes = list(new_lines), []
    if warehouse.has(table_name(fmt, "staging")):
        sources.append(read_staged_lines(warehouse, fmt))
        writes.append(truncate(table_name(fmt, "staging")))
    new_results, repulls = _split_new_and_existing(warehouse, fmt, union_all(sources))
    if repulls is not None:
        late_arrivals, duplicates = (
            repulls.filter(cond).select(*new_results.columns)
            for cond in ("wins", "not wins")
        )
        writes += [
            append(table_name(fmt, "repulls"), duplicates, **_day_partitioning(fmt)),
            append(table_name(fmt, "tally"), _count_deltas(repulls)),
        ]
        if not late_arrivals.isEmpty():
            writes.append(_merge_late_arrivals(warehouse, fmt, late_arrivals))
    history_table = table_name(fmt, "history")
    build_indexes = partial(_build_index_writes, fmt)
    return [
        *writes,
        Write(
            history_table,
            new_results,
            partitions=_day_partitioning(fmt),
            derived=build_indexes,
        ),
    ]


def pulled_results(warehouse: Warehouse, fmt: ResultFormat) -> DataFrame:
    """Return the history with ``times_pulled`` and ``last_loaded_at`` aggregated over all loads."""
    history = warehouse.table(table_name(fmt, "history"))
    repulls_table = table_name(fmt, "repulls")
    if not warehouse.folders(repulls_table):
        return history
    return deduplicate_results(history.unionByName(warehouse.table(repulls_table)))


def pulled_result_counts(warehouse: Warehouse, devices: DataFrame) -> DataFrame:
    """Return ``results`` counts by device and ``last_loaded_at`` for the given text devices.

    A key can have several rows, which must be summed. Pulls not yet merged into the history
    are included.
    """
    lines = read_unmerged_lines(warehouse, TXT).join(devices, DEVICE_KEY, "left_semi")
    if not warehouse.has(table_name(TXT, "history")):
        return _count_results(deduplicate_results(result_copies(lines, TXT)))
    _ensure_indexed(warehouse, TXT)
    counts = [
        warehouse.table(table_name(TXT, "tally")).join(devices, DEVICE_KEY, "left_semi")
    ]
    if not lines.isEmpty():
        accepted, _ = quarantine_malformed(lines, TXT)
        new_results, repulls = _split_new_and_existing(warehouse, TXT, accepted)
        counts += (
            [_count_results(new_results)]
            if repulls is None
            else [_count_results(new_results), _count_deltas(repulls)]
        )
    return union_all(counts)


def reset_result_counts(warehouse: Warehouse, published: DataFrame) -> Write:
    """Return the write that drops result counts predating the purge files in ``published``."""
    purges = published.withColumn("direction", lit("sent"))
    return update_by_device(
        warehouse, table_name(TXT, "tally"), purges, since_purge, purges
    )


def _split_new_and_existing(
    warehouse: Warehouse, fmt: ResultFormat, accepted: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split the accepted lines into new results and results already in the history.

    Existing results get ``pulled_before`` (their latest stored load time) and ``wins`` (true if
    the incoming copy predates the stored one). The second value is ``None`` if the history is
    empty or the Bloom filter rules out any match.
    """
    results = distinct_results(accepted, fmt)
    if not warehouse.folders(table_name(fmt, "history")):
        return results, None
    _ensure_indexed(warehouse, fmt)
    results = scratch_table(results)
    keys = _bloom_filter_keys(fmt, results)
    bloom_filters = warehouse.table(
        table_name(fmt, "filter"), where=_day_partition_filter(keys)
    )
    candidates = scratch_table(might_contain(bloom_filters, keys, _BLOOM_GROUP_COLUMNS))
    if candidates.isEmpty():
        return results, None
    tables = (table_name(fmt, role) for role in ("history", "repulls"))
    day_filter = _day_partition_filter(candidates)
    stored = union_all(
        warehouse.table(name, where=day_filter)
        for name in filter(warehouse.has, tables)
    )
    load_order = struct("loaded_at", "pull_id")
    existing = scratch_table(
        stored.withColumn("key", xxhash64(*RESULT_IDENTITY_KEY))
        .join(candidates, "key", "left_semi")
        .groupBy(*RESULT_IDENTITY_KEY)
        .agg(
            F.min(load_order).alias("first"),
            F.max("last_loaded_at").alias("pulled_before"),
        )
    )
    joined = results.join(existing, RESULT_IDENTITY_KEY, "left")
    if not fits_broadcast(existing):
        # Materialize the join so that each downstream write does not reshuffle both sides.
        joined = scratch_table(joined)
    first_load = col("first")
    repulls = joined.filter(first_load.isNotNull()).withColumn(
        "wins", load_order < first_load
    )
    return joined.filter(first_load.isNull()).select(*results.columns), repulls


def _merge_late_arrivals(
    warehouse: Warehouse, fmt: ResultFormat, late_arrivals: DataFrame
) -> Write:
    """Return the write that merges late-arriving earlier copies into only the affected folders."""
    history_table = table_name(fmt, "history")
    late_arrivals = scratch_table(late_arrivals)
    day_filter = build_partition_filter(late_arrivals, _day_partitioning(fmt))
    folder_filter = build_key_folder_filter(
        warehouse, history_table, late_arrivals.select(*RESULT_IDENTITY_KEY), day_filter
    )
    stored = warehouse.table(history_table, where=folder_filter)
    corrected = deduplicate_results(
        stored.join(late_arrivals, RESULT_IDENTITY_KEY, "left_semi").unionByName(
            late_arrivals
        )
    )
    merged = corrected.unionByName(
        stored.join(late_arrivals, RESULT_IDENTITY_KEY, "left_anti")
    )
    return Write(history_table, merged, folder_filter, _day_partitioning(fmt))


def _build_index_writes(fmt: ResultFormat, results: DataFrame) -> list[Write]:
    bloom_filters = build_bloom_filter(
        _bloom_filter_keys(fmt, results), _BLOOM_GROUP_COLUMNS
    )
    return [
        append(table_name(fmt, "filter"), bloom_filters, day=col("made_on")),
        append(table_name(fmt, "tally"), _count_results(results)),
    ]


def _ensure_indexed(warehouse: Warehouse, fmt: ResultFormat) -> None:
    """Backfill the ``filter`` and ``tally`` tables, which earlier releases did not write."""
    if not warehouse.has(table_name(fmt, "filter")):
        warehouse.commit(
            *_build_index_writes(fmt, warehouse.table(table_name(fmt, "history")))
        )


def _count_results(results: DataFrame) -> DataFrame:
    return results.groupBy(*DEVICE_KEY, "last_loaded_at").agg(
        count("*").alias("results")
    )


def _count_deltas(repulls: DataFrame) -> DataFrame:
    """Return count deltas that move re-pulled results from their old load time to the new one."""
    updated = repulls.filter("last_loaded_at > pulled_before")
    old_counts = _count_results(
        updated.withColumn("last_loaded_at", col("pulled_before"))
    )
    return _count_results(updated).union(
        old_counts.withColumn("results", -col("results"))
    )


def _bloom_filter_keys(fmt: ResultFormat, results: DataFrame) -> DataFrame:
    production_date = day_partition(production_day(fmt)).alias("made_on")
    return results.select(
        production_date, *DEVICE_KEY, xxhash64(*RESULT_IDENTITY_KEY).alias("key")
    )


def _day_partition_filter(keys: DataFrame) -> Callable[[str], bool]:
    return build_partition_filter(keys, {"day": col("made_on")})


def _day_partitioning(fmt: ResultFormat) -> dict[str, Column]:
    return {"day": day_partition(production_day(fmt))}
