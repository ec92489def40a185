"""Streaming jobs for fixed-width pulls. Each pull arrives complete, in a single file.

A full pull replays lines that are days old and machine clocks drift, so the timestamps inside a
line are not watermarked: no line is dropped because of its event time.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, when

from packflow.domain.schemas import BATCH_KEY, DEVICE_KEY
from packflow.functions import clock
from packflow.functions.measures import total
from packflow.functions.result_formats import TXT
from packflow.operators.instructions import current_instructions
from packflow.operators.ordered import running_total, scan_groups
from packflow.operators.results import (
    RESULT_IDENTITY_KEY,
    distinct_results,
    production_day,
    quarantine_malformed,
    parse_typed_fields,
)
from packflow.plans.collect import validate_pulls
from packflow.plans.history import merge_history, pulled_results
from packflow.session import materialize, scratch_table, setting, use_small_partitions
from packflow.sinks.merge import build_day_filter, merge_by_batch, merge_by_day
from packflow.sources import production
from packflow.sources.feeds import read_feed
from packflow.sources.folders import LISTING_TASKS_SETTING
from packflow.sources.landing import TXT_PULLS, Landing, has_drops, watch_landing
from packflow.streaming.repeats import deduplicate_within_horizon
from packflow.streaming.runner import run_stream
from packflow.warehouse import Warehouse, Write, append, day_partition

DEDUPLICATED_LINES = "passed_lines"
HOURLY_PRODUCTION = "hourly_production"
PLAN_PROGRESS = "plan_progress"

_HOURLY_SUMS = {
    "packs": "actual_qty",
    "weight": "actual_weight",
    "amount": "actual_amount",
}
_PROGRESS_KEY = [*BATCH_KEY, "product_code"]


def stream_collect_results(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str,
    code_page: str = "utf-8",
    every: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Merge result files into the history as they arrive, and quarantine malformed ones.

    Uses the same tables as the batch collect job, so either can take over from the other. If files
    are delivered in drops, only the drop announcements are watched, and ``batch_files`` counts
    drops. Otherwise empty pulls are not detected and are left to the batch job.
    """

    def merge_batch(warehouse: Warehouse, batch: DataFrame) -> list[Write]:
        landing = Landing.news(warehouse, landing_dir, TXT_PULLS, code_page, seen=batch)
        files = production.filter_unloaded_pulls(warehouse, TXT, landing.txt_pulls())
        accepted, registration = validate_pulls(landing.read_lines(files), TXT, files)
        return [
            *merge_history(warehouse, TXT, accepted),
            *registration,
            *landing.report(warehouse),
        ]

    stream = watch_landing(spark, landing_dir, TXT_PULLS, batch_files)
    name = "collect_drops" if has_drops(landing_dir) else "collect_results"
    with setting(spark, LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism):
        warehouse = run_stream(
            stream, Warehouse.open(spark, data_dir), name, merge_batch, every
        )
    return pulled_results(warehouse, TXT).select(
        *DEVICE_KEY,
        "record_text",
        "occurrence",
        "pull_id",
        "order_no",
        "loaded_at",
        "times_pulled",
    )


def stream_dedup_results(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str,
    horizon_hours: int = 72,
    late_hours: int = 1,
    every: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Emit each line unless a duplicate was emitted within the last ``horizon_hours``.

    Pulls must arrive in load-time order; a pull more than ``late_hours`` behind the others is
    ignored. Emitted lines expire from the state store after the horizon, so state size stays
    bounded. Short lines are dropped individually, without rejecting the rest of the pull.
    """

    def append_batch(warehouse: Warehouse, batch: DataFrame) -> list[Write]:
        return [append(DEDUPLICATED_LINES, batch, day=day_partition("loaded_at"))]

    stream = read_feed(spark, feed_dir, "result_lines", batch_files)
    lines, _ = quarantine_malformed(stream, TXT, scope="row")
    hour = clock.SECONDS_PER_HOUR
    deduped = deduplicate_within_horizon(lines, horizon_hours * hour, late_hours * hour)
    return run_stream(deduped, data_dir, DEDUPLICATED_LINES, append_batch, every).table(
        DEDUPLICATED_LINES
    )


def stream_hourly_production(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain totals by area and labelling end hour, however late a result arrives."""
    stream = read_feed(spark, feed_dir, "result_lines", batch_files)
    warehouse = run_stream(
        stream, data_dir, HOURLY_PRODUCTION, _update_hourly_production, every
    )
    return warehouse.table(HOURLY_PRODUCTION)


def stream_plan_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Track packed against planned quantity per batch and product, and when the plan was reached.

    Pulls must arrive in load-time order. The plan is read once, at startup.
    """
    changes = Warehouse.open(spark, data_dir).table("instruction_changes")
    plan = current_instructions(changes, ["qty"]).groupBy(*_PROGRESS_KEY)
    stream = read_feed(spark, feed_dir, "result_lines", batch_files)
    with use_small_partitions(spark):
        plan = scratch_table(plan.agg(F.sum("qty").alias("planned_qty")))
    warehouse = run_stream(
        stream,
        data_dir,
        PLAN_PROGRESS,
        partial(_update_plan_progress, plan=plan),
        every,
    )
    return warehouse.table(PLAN_PROGRESS).drop("loaded_at")


def _deduplicate_results(
    warehouse: Warehouse, target: str, batch: DataFrame
) -> tuple[DataFrame, Write]:
    """Return results not yet counted in the ``target`` table, and the write that marks them seen."""
    seen_table = f"{target}_seen"
    production_date = production_day(TXT)
    accepted, _ = quarantine_malformed(batch, TXT)
    results = distinct_results(accepted, TXT)
    if warehouse.has(seen_table):
        day_filter = build_day_filter(
            batch.withColumn("record_text", TXT.record()), production_date
        )
        results = results.join(
            warehouse.table(seen_table, day_filter), RESULT_IDENTITY_KEY, "left_anti"
        )
    with use_small_partitions(results.sparkSession):
        results = scratch_table(
            results.select(*RESULT_IDENTITY_KEY, "order_no", "loaded_at")
        )
    return results, append(
        seen_table,
        results.select(*RESULT_IDENTITY_KEY),
        day=day_partition(production_date),
    )


def _update_hourly_production(warehouse: Warehouse, batch: DataFrame) -> list[Write]:
    results, seen_write = _deduplicate_results(warehouse, HOURLY_PRODUCTION, batch)
    increments = (
        parse_typed_fields(results, TXT, "ended_at", *_HOURLY_SUMS.values())
        .dropna(subset="ended_at")
        .groupBy("area", clock.hour_start("ended_at").alias("hour_start"))
        .agg(
            count("*").alias("records"),
            *(total(field).alias(name) for name, field in _HOURLY_SUMS.items()),
        )
    )

    def sum_totals(totals: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("records", *_HOURLY_SUMS)]
        return totals.groupBy("area", "hour_start").agg(*sums)

    return [
        seen_write,
        merge_by_day(
            warehouse, HOURLY_PRODUCTION, increments, "hour_start", sum_totals
        ),
    ]


def _update_plan_progress(
    warehouse: Warehouse, batch: DataFrame, plan: DataFrame
) -> list[Write]:
    results, seen_write = _deduplicate_results(warehouse, PLAN_PROGRESS, batch)
    load_totals = materialize(
        parse_typed_fields(
            results.dropna(subset="order_no"), TXT, "product_code", "actual_qty"
        )
        .groupBy(*_PROGRESS_KEY, "loaded_at")
        .agg(total("actual_qty").alias("packed_qty"))
        .withColumn("reached_at", lit(None).cast("timestamp_ntz"))
    )

    def aggregate_progress(increments: DataFrame) -> DataFrame:
        """Aggregate loads, treating a stored row as one earlier load with the cumulative quantity."""
        planned = col("planned_qty")
        packed = col("packed_qty")
        increments = scan_groups(
            increments.select(*load_totals.columns),
            _PROGRESS_KEY,
            ["loaded_at", "reached_at"],
            weigh=load_totals.select(*_PROGRESS_KEY),
            so_far=running_total(packed),
        )
        reached_at = when(col("so_far") >= planned, coalesce("reached_at", "loaded_at"))
        return (
            increments.join(plan, _PROGRESS_KEY, "left")
            .groupBy(*_PROGRESS_KEY, "planned_qty")
            .agg(
                F.sum(packed).alias("packed_qty"),
                (planned - least(planned, F.sum(packed))).alias("remaining_qty"),
                F.min(reached_at).alias("reached_at"),
                F.max("loaded_at").alias("loaded_at"),
            )
        )

    return [
        seen_write,
        merge_by_batch(warehouse, PLAN_PROGRESS, load_totals, aggregate_progress),
    ]
