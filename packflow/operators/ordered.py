"""Skew-tolerant window computations for groups of any size.

A window processes each group in one task, and one device may account for a third of all rows, so
group sizes are estimated first. Regular groups use plain windows. Skewed groups are sorted globally
and split into slices; each slice is scanned independently and then adjusted with a one-row summary
of the preceding slices. Both paths give the same result, so skew detection only affects performance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    expr,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from packflow.session import materialize, scratch_table

SKEW_THRESHOLD_SETTING = "spark.packflow.heavyGroupRows"
_DEFAULT_SKEW_THRESHOLD = 100_000
_SAMPLES_PER_SKEWED_GROUP = 50
_MAX_NAMED_GROUPS = 1000


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(_DEFAULT_SKEW_THRESHOLD)))


def detect_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the rows of skewed groups, or ``None`` if there are none.

    Group sizes are estimated from a sample of the keys. A small number of skewed groups are inlined
    as literals; if there are many, the predicate looks them up in a table.
    """
    threshold = get_skew_threshold(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SKEWED_GROUP / threshold)
    key_hash = xxhash64(*keys)
    sample_counts = (
        rows.select(key_hash.alias("group"))
        .sample(fraction, seed=0)
        .groupBy("group")
        .count()
    )
    skewed_df = sample_counts.filter(col("count") > threshold * fraction)
    skewed_groups = skewed_df.take(_MAX_NAMED_GROUPS + 1)
    if len(skewed_groups) > _MAX_NAMED_GROUPS:
        # A non-nullable column lets Spark plan the negated predicate as a regular join too.
        return key_hash.isin(scratch_table(skewed_df).select(coalesce("group", lit(0))))
    return (
        key_hash.isin([row.group for row in skewed_groups]) if skewed_groups else None
    )


@dataclass(frozen=True)
class NearestNonNull:
    """Scan for the nearest non-null value before or after the current row."""

    value: Column
    ahead: bool

    def within(self, window: WindowSpec) -> Column:
        return self.carried(self.value, window)

    def summary(self, position: Column) -> Column:
        agg_func = min_by if self.ahead else max_by
        return agg_func(self.value, when(self.value.isNotNull(), position))

    def carried(self, summary: Column, window: WindowSpec) -> Column:
        return last(summary, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, slice_result: Column, carry: Column) -> Column:
        return coalesce(slice_result, carry)


@dataclass(frozen=True)
class RunningTotal:
    """Scan for the cumulative sum up to and including the current row."""

    value: Column
    ahead = False

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, position: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, slice_result: Column, carry: Column) -> Column:
        return slice_result + coalesce(carry, lit(0))


Scan = NearestNonNull | RunningTotal


def previous_non_null(value: Column) -> Scan:
    """Return the last non-null value in preceding rows. Wrap ``value`` in a struct for a plain lag."""
    return NearestNonNull(value, ahead=False)


def next_non_null(value: Column) -> Scan:
    """Return the first non-null value in following rows. Wrap ``value`` in a struct for a plain lead."""
    return NearestNonNull(value, ahead=True)


def running_total(value: Column) -> Scan:
    """Return the cumulative sum, treating null as 0."""
    return RunningTotal(coalesce(value, lit(0)))


def row_number() -> Scan:
    """Return the 1-based row number within each group."""
    return RunningTotal(lit(1))


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    weigh: DataFrame | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, computed over each group in ascending order with nulls last.

    Without keys, all rows form one group. A scan may reference the columns added by earlier scans.

    If ``rows`` is expensive to compute, pass a cheaper proxy for skew detection as ``weigh``. Its
    columns must be a subset of the keys, with at least as many rows per key value as ``rows``.
    ``rows`` is then checked for skew only if the proxy has a skewed group.
    """
    if not keys:
        return _scan_sliced(rows, keys, order, scans)
    if weigh is not None:
        if detect_skewed_groups(weigh, weigh.columns) is None:
            return _scan_unsliced(rows, keys, order, scans)
        rows = materialize(rows)
    is_skewed = detect_skewed_groups(rows, keys)
    if is_skewed is None:
        return _scan_unsliced(rows, keys, order, scans)
    non_skewed = _scan_unsliced(rows.filter(~is_skewed), keys, order, scans)
    return non_skewed.unionByName(
        _scan_sliced(rows.filter(is_skewed), keys, order, scans)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_order: Sequence[str],
    *,
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    ``right_order`` is the right side's time column, followed by its tie-breakers. The matching row
    is added as the struct ``match``, which is null if there is none. Null keys and times never
    match. Both sides are unioned and scanned in time order, so no candidate pairs are generated.
    """
    other_cols = [name for name in right.columns if name not in (*keys, *right_order)]
    candidates = right.dropna(subset=[*keys, right_order[0]]).select(
        *keys,
        col(right_order[0]).alias(left_time),
        struct(*right_order, *other_cols).alias("_offer"),
    )
    merged = left.unionByName(candidates, allowMissingColumns=True)
    candidate = col("_offer")
    scanned = scan_groups(
        merged,
        keys,
        [left_time, "_offer"],
        weigh=weigh,
        match=previous_non_null(candidate),
    )
    match = when(col(left_time).isNotNull(), col("match"))
    return scanned.filter(candidate.isNull()).withColumn("match", match).drop("_offer")


def _window(keys: Sequence[str], order: Sequence[str], scan: Scan) -> WindowSpec:
    direction = desc_nulls_first if scan.ahead else asc_nulls_last
    return Window.partitionBy(*keys).orderBy(*map(direction, order))


def _scan_unsliced(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    for name, scan in scans.items():
        rows = rows.withColumn(name, scan.within(_window(keys, order, scan)))
    return rows


def _scan_sliced(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    rows_per_slice = get_skew_threshold(rows.sparkSession)
    slice_keys = ["_group", "_slice"]
    rows = (
        rows.orderBy(*keys, *map(asc_nulls_last, order))
        .withColumn("_position", monotonically_increasing_id())
        .withColumn("_group", struct(*keys) if keys else lit(0))
        .withColumn("_slice", expr(f"_position div {rows_per_slice}"))
    )
    for name, scan in scans.items():
        # Materialize so that the summaries and the rows they adjust use the same positions.
        rows = materialize(rows)
        summaries = rows.groupBy(*slice_keys).agg(
            scan.summary(col("_position")).alias("_summary")
        )
        carry = scan.carried(col("_summary"), _window(["_group"], ["_slice"], scan))
        slice_result = scan.within(_window(slice_keys, ["_position"], scan))
        rows = (
            rows.join(
                summaries.select(*slice_keys, carry.alias("_carried")), slice_keys
            )
            .withColumn(name, scan.combine(slice_result, col("_carried")))
            .drop("_carried")
        )
    return rows.drop("_position", *slice_keys)
