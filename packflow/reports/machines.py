"""Reports on machine runs, utilisation and clock anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from packflow.domain.schemas import MACHINE_KEY
from packflow.functions import clock
from packflow.functions.measures import total
from packflow.operators.ordered import previous_non_null, running_total, scan_groups
from packflow.sources.production import read_result_lineage, read_txt_results
from packflow.warehouse import Warehouse


def machine_runs(
    spark: SparkSession, data_dir: str, *, max_pause_seconds: int = 300
) -> DataFrame:
    """Sessionise each machine's results into single-product runs, with the gaps between runs."""
    warehouse = Warehouse.open(spark, data_dir)
    device_keys = read_result_lineage(warehouse)
    fields = ("machine_no", "product_code", "actual_qty", "started_at", "ended_at")
    sort_cols = ["started_at", "ended_at", "pull_id", "line_no"]
    results = read_txt_results(warehouse, *fields).dropna(
        subset=["started_at", "ended_at"]
    )
    is_same_product = col("before.product_code") == col("product_code")
    is_within_max_pause = (
        clock.seconds_between("before.ended_at", "started_at") <= max_pause_seconds
    )
    results_with_run = scan_groups(
        results.select(*MACHINE_KEY, *sort_cols, "product_code", "actual_qty"),
        MACHINE_KEY,
        sort_cols,
        weigh=device_keys,
        before=previous_non_null(struct("product_code", "ended_at")),
        run_seq=running_total(
            when(is_same_product & is_within_max_pause, 0).otherwise(1)
        ),
    )
    runs = results_with_run.groupBy(
        *MACHINE_KEY, col("run_seq").cast("int"), "product_code"
    ).agg(
        F.min("started_at").alias("run_start"),
        F.max("ended_at").alias("run_end"),
        count("*").alias("records"),
        total("actual_qty").alias("packs"),
    )
    previous_run = previous_non_null(struct("product_code", "run_end"))
    return scan_groups(
        runs, MACHINE_KEY, ["run_seq"], weigh=device_keys, before=previous_run
    ).select(
        *runs.columns,
        clock.seconds_between("before.run_end", "run_start").alias("gap_seconds"),
        coalesce(~is_same_product, lit(False)).alias("is_changeover"),
    )


def machine_hourly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each clock hour a machine spent labelling, counting overlaps once."""
    results = read_txt_results(
        Warehouse.open(spark, data_dir), "machine_no", "started_at", "seconds"
    )
    start = col("start")
    end = col("end")
    hour = col("hour")
    hours = sequence(
        start - start % clock.SECONDS_PER_HOUR, end - 1, lit(clock.SECONDS_PER_HOUR)
    )
    intervals = (
        results.filter("seconds > 0")
        .withColumn("start", clock.to_seconds("started_at"))
        .withColumn("end", start + col("seconds"))
        .withColumn("hour", explode(hours))
        .groupBy(*MACHINE_KEY, "hour", greatest(start, hour).alias("start"))
        .agg(
            F.max(least(end, hour + clock.SECONDS_PER_HOUR)).alias("end"),
            count("*").alias("records"),
        )
    )
    # With one interval per start second, each window partition has at most 3,600 rows.
    hour_window = Window.partitionBy(*MACHINE_KEY, "hour").orderBy("start")
    prev_max_end = F.max(end).over(
        hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "new_seconds", greatest(end - greatest(start, prev_max_end), lit(0))
        )
        .groupBy(*MACHINE_KEY, "hour")
        .agg(
            F.sum("new_seconds").alias("busy_seconds"),
            F.sum("records").alias("records"),
        )
        .select(
            *MACHINE_KEY,
            clock.from_seconds(hour).alias("hour_start"),
            "busy_seconds",
            "records",
            (col("busy_seconds") / clock.SECONDS_PER_HOUR).alias("utilisation"),
        )
    )


def machine_clock_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order and future-dated results per machine.

    A result is out of order if it ends before the previous result in its pull, and future-dated
    if it ends after its load time.
    """
    warehouse = Warehouse.open(spark, data_dir)
    ended_at = col("ended_at")
    results = scan_groups(
        read_txt_results(warehouse, "machine_no", "ended_at")
        .dropna(subset="ended_at")
        .select("pull_id", "line_no", *MACHINE_KEY, "loaded_at", "ended_at"),
        ["pull_id"],
        ["line_no"],
        weigh=read_result_lineage(warehouse, ["pull_id"]),
        previous_end=previous_non_null(ended_at),
    )
    is_future = ended_at > col("loaded_at")
    seconds_ahead = when(is_future, clock.seconds_between("loaded_at", "ended_at"))
    return results.groupBy(*MACHINE_KEY).agg(
        count("*").alias("records"),
        count_if(ended_at < col("previous_end")).alias("out_of_order"),
        count_if(is_future).alias("future_records"),
        F.max(seconds_ahead).alias("max_ahead_seconds"),
    )
