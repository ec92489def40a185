"""Generic helpers for deduplicating, joining, updating, comparing and conforming DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from packflow.session import fits_broadcast

TASK_ROWS_SETTING = "spark.packflow.taskRows"

_DEFAULT_TASK_ROWS = 250_000
_MIN_SALTS = 8


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in sort order.

    This uses an aggregate rather than a window, so a hot key is reduced to one row per task before
    the shuffle. Select only the required columns beforehand.
    """
    return _one_per_key(rows, keys, order_by, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row in sort order; see :func:`first_per_key`."""
    return _one_per_key(rows, keys, order_by, F.max)


def _one_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns and block predicate pushdown through them.

    Spark pushes a filter through a projection by inlining the column expressions, once per
    reference. It cannot push a filter through a generator, so the columns are emitted by one.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    generator_expr = f"inline(array(struct({', '.join(columns)})))"
    return rows.withColumns(columns).selectExpr(*other_cols, generator_expr)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, sizing partitions by row count. This triggers a count.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory needed to sort or
    group repetitive rows.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, rows.count() // rows_per_task + 1
    )
    return rows.repartition(num_partitions, *keys)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join, salting the keys unless ``lookup_df`` can be broadcast.

    Spark splits a skewed join key automatically, but not if an aggregate on the same key follows
    and relies on the join's partitioning. Use this function in that case. A key with a third of all
    rows gets a third of the cluster's cores.
    """
    if fits_broadcast(lookup_df):
        return rows.join(lookup_df, list(keys), how)
    num_salts = max(_MIN_SALTS, rows.sparkSession.sparkContext.defaultParallelism // 3)
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), num_salts))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def full_join(existing: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Perform a full outer join, without shuffling ``existing`` if ``changes`` can be broadcast.

    Spark cannot broadcast either side of a full outer join, but it can for the equivalent left join
    and anti join.
    """
    if not fits_broadcast(changes):
        return existing.join(changes, keys, "full")
    unmatched = changes.join(
        existing.join(changes, keys, "left_semi"), keys, "left_anti"
    )
    return union_all([existing.join(changes, keys, "left"), unmatched])


def update_rows(
    rows: DataFrame, condition: Column, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the non-key columns of ``updates``, by key, to the rows that match ``condition``.

    Other rows bypass the join and are returned as is. ``changed`` flags rows whose values changed.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    condition = condition.eqNullSafe(True)
    old = struct(*update_cols)
    new = coalesce("_update", old)
    updated = (
        rows.filter(condition)
        .join(updates.select(*keys, old.alias("_update")), list(keys), "left")
        .withColumns(
            {**{name: new[name] for name in update_cols}, "changed": new != old}
        )
    )
    unchanged = rows.filter(~condition).withColumn("changed", lit(False))
    return unchanged.unionByName(updated.drop("_update"))


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two snapshots that have the same columns and one row per key.

    Returns the keys, each side's non-key columns as the structs ``old`` and ``new``, and a
    ``change_kind`` of added, removed, changed or unchanged. Key and value comparisons are null-safe.
    """
    value_cols = [name for name in old.columns if name not in keys]

    def to_key_value(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(struct(*keys).alias("_key"), struct(*value_cols).alias(name))

    before, after = col("old"), col("new")
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before == after, "unchanged")
        .otherwise("changed")
    )
    joined = to_key_value(old, "old").join(to_key_value(new, "new"), "_key", "full")
    return joined.select("_key.*", "old", "new", change_kind.alias("change_kind"))


def bag_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two tables without a key as multisets of rows, using null-safe equality.

    Returns each distinct row with counts of its occurrences ``kept``, ``added`` and ``removed``.
    This computes ``intersectAll`` and both directions of ``exceptAll`` in a single shuffle of counts.
    """
    tagged_dfs = [
        df.withColumn("_new", lit(is_new)) for df, is_new in ((old, False), (new, True))
    ]
    old_count = count_if(~col("_new"))
    new_count = count_if("_new")
    common_count = least(old_count, new_count)
    counts = {
        "kept": common_count,
        "added": new_count - common_count,
        "removed": old_count - common_count,
    }
    grouped = tagged_dfs[0].unionByName(tagged_dfs[1]).groupBy(*old.columns)
    return grouped.agg(*(count.alias(name) for name, count in counts.items()))


def conform_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match ``schema``. Missing trailing columns are null."""
    num_cols = len(rows.columns)
    if num_cols > len(schema):
        raise ValueError(f"{num_cols} columns do not fit a target of {len(schema)}")
    return rows.toDF(*schema.names[:num_cols]).select(
        *(
            (col(field.name) if index < num_cols else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for index, field in enumerate(schema)
        )
    )
